"""Command-line interface. Paths can point to any location that Spark can read or write."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stationlens.jobs import analyses, archive, cities, feed
from stationlens.jobs.faults import InputError
from stationlens.operators import reports
from stationlens.operators.clear_sky import collect_cities_per_year
from stationlens.operators.lookup import Lookup
from stationlens.plans import get_query_catalogue
from stationlens.plans.dataset import Dataset
from stationlens.rules import ClearSkyRule, SeasonRule
from stationlens.session import get_spark_session
from stationlens.sources import coordinate_files
from stationlens.sources.outputs import Outputs
from stationlens.sources.tables import SCHEMAS, read_table
from stationlens.sources.text import read_lines
from stationlens.sources.wide_files import WideFiles
from stationlens.streaming import landing, monitors, runner

# Job name -> (job, source reader, optional function that loads an extra job argument from the table directory).
_STREAMING_JOBS = {
    "description-files": (landing.ingest_description_files, runner.watch_text, None),
    "landing": (landing.land_feed, runner.watch_feed, None),
    "latest-conditions": (monitors.track_latest_conditions, runner.watch_feed, None),
    "station-sessions": (monitors.track_station_sessions, runner.watch_feed, None),
    "clear-sky": (monitors.track_clear_sky_cities, runner.watch_feed, Dataset.clock),
    "seasonal-ranking": (
        monitors.track_seasonal_ranking,
        runner.watch_feed,
        Dataset.national_clock,
    ),
    "nation-windows": (
        monitors.track_nation_windows,
        runner.watch_feed,
        lambda data: Lookup(data.nations(), "city"),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 for invalid input in strict mode and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stationlens").setLevel(logging.INFO)
    try:
        options.run(get_spark_session(f"stationlens {options.command}"), options)
    except InputError as error:
        print(f"stationlens: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"no such path: {error.getMessageParameters()['path']}")
    return 0


def _validate_options(options: argparse.Namespace) -> None:
    """Run the option checks that do not need a SparkSession, and build the command's rule."""
    if "rule_type" in options:
        values = {
            field.name: getattr(options, field.name)
            for field in fields(options.rule_type)
        }
        options.rule = options.rule_type(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in values.items()
            }
        )
    if (
        options.command == "stream"
        and _STREAMING_JOBS[options.job][2]
        and not options.tables
    ):
        raise ValueError(f"the stream {options.job} needs --tables")
    if options.command == "query":
        options.extras = {
            name: getattr(options, name)
            for name in ("output", "strict")
            if getattr(options, name)
        }
        for name in (
            options.extras.keys()
            - inspect.signature(get_query_catalogue()[options.name]).parameters.keys()
        ):
            raise ValueError(f"the query {options.name} does not take --{name}")


def _run_clear_sky(spark: SparkSession, options: argparse.Namespace) -> None:
    attributes, anchors, rejected_dfs = _read_coordinates(spark, options)
    files = WideFiles(read_lines(spark, options.files))
    outputs = analyses.find_clear_sky_cities(
        files,
        attributes,
        anchors,
        options.output,
        options.rule,
        options.strict,
        rejected_dfs,
    )
    if options.print:
        _print_lines(
            reports.format_year_lines(
                collect_cities_per_year(outputs.read("cities"))
            ).orderBy("line_no")
        )
    _print_summary(outputs)


def _run_seasonal_ranking(spark: SparkSession, options: argparse.Namespace) -> None:
    known_nations = read_table(spark, "known_nations", options.nations)
    if options.gazetteer:
        gazetteer = read_table(spark, "gazetteer", options.gazetteer)
    else:
        gazetteer = spark.createDataFrame([], SCHEMAS["gazetteer"])
    attributes, anchors, rejected_dfs = _read_coordinates(spark, options)
    files = WideFiles(read_lines(spark, options.files))
    outputs = analyses.rank_seasonal_differences(
        files,
        attributes,
        anchors,
        known_nations,
        gazetteer,
        options.output,
        options.rule,
        options.strict,
        rejected_dfs,
    )
    if options.print:
        _print_lines(
            reports.format_ranking_lines(outputs.read("ranking"), options.rule).orderBy(
                "nation", "line_no"
            )
        )
    _print_summary(outputs)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = get_query_catalogue()[options.name](
        spark, options.tables, **options.extras
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=80)


def _run_import_zones(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = cities.import_zone_table(
        read_lines(spark, options.table), options.output, options.strict
    )
    _print_summary(outputs, "anchor_file")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    archive.load_new_text_files(spark, options.files, options.output)


def _run_upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    feed.upsert_readings(read_table(spark, "readings", options.batch), options.output)


def _run_add_totals(spark: SparkSession, options: argparse.Namespace) -> None:
    batch = read_table(spark, "readings", options.batch)
    clock = Dataset(spark, options.tables).national_clock()
    feed.refresh_seasonal_totals(batch, options.name, clock, options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, read_stream, load_lookup = _STREAMING_JOBS[options.job]
    extra_args = [load_lookup(Dataset(spark, options.tables))] if load_lookup else []
    writer = job(read_stream(spark, options.inbox), options.output, *extra_args)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        runner.run_available_now(writer)


def _list_outputs(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    for name in outputs.names:
        for folder in (
            outputs.superseded_folders(name)
            if options.superseded
            else outputs.folders(name)
        ):
            print(f"{name}\t{folder}")


def _read_coordinates(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    attributes = coordinate_files.parse_attributes(
        read_lines(spark, options.attributes)
    )
    anchors = coordinate_files.parse_anchors(read_lines(spark, options.anchors))
    rejected_dfs = [
        coordinate_files.get_rejected_lines(parsed) for parsed in (attributes, anchors)
    ]
    return (
        coordinate_files.get_attribute_entries(attributes),
        coordinate_files.get_anchor_entries(anchors),
        rejected_dfs,
    )


def _print_lines(lines: DataFrame) -> None:
    for row in lines.toLocalIterator():
        print(row.line)


def _print_summary(outputs: Outputs, output_name: str = "report") -> None:
    for row in (
        outputs.read("quarantine").groupBy("reason").count().orderBy("reason").collect()
    ):
        print(f"quarantined as {row.reason}: {row['count']}", file=sys.stderr)
    print(f"{output_name}: {outputs.folders(output_name)[0]}", file=sys.stderr)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationlens", description="Weather-station analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_clear_sky_arguments(
        add_command(
            "clear-sky", _run_clear_sky, "list each year's cities with a clear spring"
        )
    )
    _add_ranking_arguments(
        add_command(
            "seasonal-ranking",
            _run_seasonal_ranking,
            "rank cities by summer minus winter temperature",
        )
    )

    query_help = "\n".join(
        f"  {name}\n      {query.__doc__}"
        for name, query in get_query_catalogue().items()
    )
    help_kwargs = {
        "epilog": f"queries:\n{query_help}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query = add_command(
        "query", _run_query, "run a named query on a folder of tables", **help_kwargs
    )
    query.add_argument("name", choices=get_query_catalogue(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    query.add_argument(
        "--save",
        help="a new Parquet folder for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--output", help="the output folder, if the query stores tables or reports"
    )
    query.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input, if the query has a quarantine",
    )

    zones = add_command(
        "import-zones", _run_import_zones, "make the anchor file from a time zone table"
    )
    zones.add_argument(
        "table",
        help="a file in the layout of zone.tab, such as /usr/share/zoneinfo/zone.tab",
    )
    zones.add_argument("--output", required=True, help="the job's output folder")
    zones.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of quarantining it",
    )

    load = add_command(
        "load",
        _run_load,
        "add the wide temperature files that are not loaded yet to a long table",
    )
    load.add_argument(
        "files",
        nargs="+",
        metavar="FILE",
        help="wide temperature files, folders or globs",
    )
    load.add_argument("--output", required=True, help="the job's output folder")

    upsert = add_command(
        "upsert",
        _run_upsert,
        "merge a batch of the feed into the stored current readings",
    )
    totals = add_command(
        "add-totals",
        _run_add_totals,
        "add a batch of the feed to the stored seasonal totals",
    )
    for batch_parser in (upsert, totals):
        batch_parser.add_argument("batch", help="feed rows, as .parquet or CSV")
        batch_parser.add_argument(
            "--output", required=True, help="the job's output folder"
        )
    totals.add_argument(
        "--name", required=True, help="the batch's name; a name is only ever added once"
    )
    totals.add_argument(
        "--tables", required=True, help="the folder of tables that place the cities"
    )

    stream = add_command(
        "stream",
        _run_stream,
        "run a streaming job on the files that arrive in a folder",
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--inbox", required=True, help="the folder to watch")
    stream.add_argument(
        "--output",
        required=True,
        help="the job's output folder; it resumes from what is there",
    )
    stream.add_argument("--tables", help="the folder of tables that place the cities")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else catch up and stop",
    )

    outputs = add_command(
        "outputs",
        _list_outputs,
        "list where the current tables and reports of an output folder lie",
    )
    outputs.add_argument("output", help="a job's output folder")
    outputs.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer used instead",
    )
    return parser


def _add_analysis_arguments(
    parser: argparse.ArgumentParser, measure: str, rule_type: type
) -> None:
    parser.set_defaults(rule_type=rule_type, **vars(rule_type()))
    parser.add_argument(
        "files",
        nargs="+",
        metavar="FILE",
        help=f"wide {measure} files, folders or globs",
    )
    parser.add_argument(
        "--attributes",
        required=True,
        help="a header, then name,latitude,longitude lines",
    )
    parser.add_argument(
        "--anchors",
        required=True,
        help="zone;latitude;longitude lines without a header",
    )
    parser.add_argument(
        "--output", required=True, help="the output folder; a rerun replaces its report"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    parser.add_argument("--print", action="store_true", help="also print the report")


def _add_clear_sky_arguments(parser: argparse.ArgumentParser) -> None:
    _add_analysis_arguments(parser, "description", ClearSkyRule)
    parser.add_argument(
        "--condition", help="the description that counts (default: %(default)s)"
    )
    parser.add_argument(
        "--min-readings",
        type=int,
        help="such readings that make a day clear (default: %(default)s)",
    )
    parser.add_argument(
        "--min-days",
        type=int,
        help="clear days needed in each month (default: %(default)s)",
    )
    parser.add_argument(
        "--months", type=_parse_int_list, help="the required months (default: 3,4,5)"
    )


def _add_ranking_arguments(parser: argparse.ArgumentParser) -> None:
    _add_analysis_arguments(parser, "temperature", SeasonRule)
    parser.add_argument(
        "--nations",
        required=True,
        help="the lookup of city and nation, as .parquet or CSV",
    )
    parser.add_argument(
        "--gazetteer",
        help="places that give the nation of other cities, as .parquet or CSV",
    )
    parser.add_argument(
        "--year", type=int, help="the year to rank (default: %(default)s)"
    )
    parser.add_argument(
        "--previous-year",
        type=int,
        help="the year to compare with (default: %(default)s)",
    )
    parser.add_argument(
        "--top", type=int, help="cities listed per nation (default: %(default)s)"
    )
    parser.add_argument(
        "--hours",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="local midday (default: 12 15)",
    )
    parser.add_argument(
        "--summer-months", type=_parse_int_list, help="default: 6,7,8,9"
    )
    parser.add_argument(
        "--winter-months", type=_parse_int_list, help="default: 1,2,3,4"
    )
    parser.add_argument(
        "--valid-range",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="default: 173.15 373.15",
    )


def _parse_int_list(text: str) -> tuple[int, ...]:
    try:
        return tuple(int(number) for number in text.split(","))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a list of numbers such as 3,4,5"
        ) from None
