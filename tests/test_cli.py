"""End-to-end CLI tests, from text files to reports. The malformed lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationlens.cli import main
from stationlens.plans.sql import get_query_sql
from stationlens.sources.outputs import Outputs
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_table_equal,
    make_reading,
    run_sql,
    sample_folder,
    select,
)


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_report(spark, output: Path) -> dict[str, list[str]]:
    (folder,) = Outputs(spark, str(output)).folders("report")
    return {
        file.parent.name: file.read_text(encoding="utf-8").splitlines()
        for file in Path(folder).rglob("*.txt")
    }


@pytest.fixture
def places(tmp_path) -> list[str]:
    attributes = write(
        tmp_path / "cities.csv",
        "City,Lat,Lon",
        "Alder,50,50",
        "St. Birch,1,1",
        "Alder,2,2",
    )
    anchors = write(tmp_path / "zones.csv", "Asia/Tokyo;0;0", "America/New_York;50;50")
    return [
        "--attributes",
        attributes,
        "--anchors",
        anchors,
        "--output",
        str(tmp_path / "out"),
    ]


def test_clear_sky_applies_rule_options_and_rerun_overwrites_report(
    spark, tmp_path, places, capsys
):
    lines = [
        "t,St. Birch,Alder,Cedar",
        "2017-05-31 15:00:00,fog,fog,fog",
        "2016-06-01 00:00:00,fog,rain,",
        "junk",
    ]
    command = [
        "clear-sky",
        write(tmp_path / "weather.csv", *lines),
        *places,
        "--months",
        "6",
    ]
    command += ["--min-readings", "1", "--min-days", "1"]

    assert main([*command, "--condition", "fog", "--print"]) == 0
    captured = capsys.readouterr()
    assert (
        captured.out
        == "Year: 2016  Cities: <  St. Birch   >\nYear: 2017  Cities: <  Alder   St. Birch   >\n"
    )
    assert "bad_time: 1" in captured.err and "no_position: 1" in captured.err

    assert main([*command, "--condition", "rain"]) == 0
    assert main([*command, "--condition", "fog", "--strict"]) == 1
    assert "weather.csv, line 1, column 3: 'Cedar'" in capsys.readouterr().err
    assert list(read_report(spark, tmp_path / "out").values()) == [
        ["Year: 2016  Cities: <  Alder   >"]
    ]


def test_seasonal_ranking_applies_rule_options(spark, tmp_path, places):
    lines = [
        "t,Alder,St. Birch",
        "2013-07-01 00:00:00,30,25",
        "2013-12-01 00:00:00,5,-5",
        "2013-12-02 00:00:00,N/A,99",
    ]
    rule_options = "--year 2013 --previous-year 2012 --top 1 --hours 9 9 --summer-months 7 --winter-months 12,1"
    nations = write(
        tmp_path / "nations.csv", "city,nation", "Alder,Avalon", "St. Birch,Avalon"
    )
    command = [
        "seasonal-ranking",
        write(tmp_path / "celsius.csv", *lines),
        *places,
        "--nations",
        nations,
    ]

    assert main([*command, *rule_options.split(), "--valid-range", "-50", "60"]) == 0
    report_lines = read_report(spark, tmp_path / "out")["nation=Avalon"]
    assert report_lines[0] == "Nation: Avalon   Ranking Year 2013"
    assert report_lines[4:-1] == ["   1       St. Birch      30.00          - "]
    quarantine = Outputs(spark, str(tmp_path / "out")).read("quarantine")
    assert_rows_equal(quarantine.drop("file_name"), [(4, 1, "not_number", "N/A")])


def test_cities_without_nation_are_quarantined(spark, tmp_path, places, capsys):
    nations = write(tmp_path / "nations.csv", "city,nation", "Alder,Avalon")
    weather = write(
        tmp_path / "kelvin.csv", "t,Alder,St. Birch", "2017-07-01 03:00:00,300,300"
    )
    command = ["seasonal-ranking", weather, *places, "--nations", nations]

    assert main(command) == 0
    quarantine = Outputs(spark, str(tmp_path / "out")).read("quarantine")
    assert_rows_equal(quarantine.drop("file_name"), [(1, 2, "no_nation", "St. Birch")])
    assert main([*command, "--strict"]) == 1
    assert "kelvin.csv, line 1, column 2: 'St. Birch'" in capsys.readouterr().err


def test_import_zones_converts_zone_table_to_anchor_file(spark, tmp_path):
    valid_lines = [
        "# zones",
        "",
        "AA\t+4230+00145\tEurope/Andorra\ta remark",
        "BB\t-003036-1791500\tNope/Zone",
    ]
    invalid_lines = ["CC\t?\tUTC", "DD\t+4230+0014500\tUTC", "EE\t+4230+00145\t", "FF"]
    assert (
        main(
            [
                "import-zones",
                write(tmp_path / "zone.tab", *valid_lines, *invalid_lines),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    outputs = Outputs(spark, str(tmp_path / "out"))
    (file,) = Path(outputs.folders("anchor_file")[0]).glob("*.txt")
    assert file.read_text() == "Europe/Andorra;42.5;1.75\nNope/Zone;-0.51;-179.25\n"
    assert_rows_equal(
        outputs.read("quarantine").select("raw"), [(line,) for line in invalid_lines]
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> Path:
    """Export the sample tables as raw text files and return their root directory."""
    tables_dir = sample_folder("sf0.01")
    raw_dir = tmp_path_factory.mktemp("raw")
    for table in ("temperature_lines", "description_lines"):
        for name, lines in select(
            tables_dir,
            f"SELECT file_name, list(line ORDER BY line_no) FROM {table} GROUP BY 1",
        ):
            write(raw_dir / table / name, *lines)
    cities = select(
        tables_dir,
        "SELECT entry_no, concat(city, ',', lat, ',', lon) FROM city_attributes",
    )
    zones = select(
        tables_dir,
        "SELECT anchor_no, concat_ws(';', time_zone, lat, lon) FROM zone_anchors",
    )
    write(
        raw_dir / "city_attributes" / "cities.csv",
        "City,Lat,Lon",
        *[line for _, line in cities],
    )
    write(raw_dir / "zone_anchors" / "zones.csv", *[line for _, line in zones])
    return raw_dir


def test_ranking_from_text_files_matches_ranking_from_tables(
    spark, tmp_path, raw, capsys
):
    tables_dir = sample_folder("sf0.01")
    command = f"""
        seasonal-ranking {raw}/temperature_lines/*.csv --attributes {raw}/city_attributes --anchors {raw}/zone_anchors
        --nations {tables_dir}/known_nations.parquet --gazetteer {tables_dir}/gazetteer.parquet --output {tmp_path} --print
    """
    assert main(command.split()) == 0
    nations = [
        line.split("   Ranking")[0]
        for line in capsys.readouterr().out.splitlines()
        if "Ranking Year" in line
    ]
    assert len(nations) > 10 and nations == sorted(nations)
    assert_table_equal(
        Outputs(spark, str(tmp_path)).read("ranking"),
        run_sql(tables_dir, get_query_sql("seasonal_ranking")),
    )


def test_named_query_runs_on_raw_files(spark, tmp_path, raw):
    assert (
        main(
            f"query clear_sky_cities --tables {raw} --save {tmp_path}/result --output {tmp_path}/out".split()
        )
        == 0
    )
    expected = run_sql(sample_folder("sf0.01"), get_query_sql("clear_sky_cities"))
    assert_table_equal(spark.read.parquet(f"{tmp_path}/result"), expected)
    (lines,) = read_report(spark, tmp_path / "out").values()
    assert [line[:10] for line in lines] == ["Year: 2016", "Year: 2017"]


def test_batches_are_applied_to_stored_tables(spark, tmp_path):
    tables_dir = sample_folder("sf0.001")
    assert (
        main(
            f"add-totals {tables_dir}/readings.parquet --name all --tables {tables_dir} --output {tmp_path}".split()
        )
        == 0
    )
    assert_table_equal(
        Outputs(spark, str(tmp_path)).read("totals"),
        run_sql(tables_dir, get_query_sql("seasonal_totals")),
    )

    row = make_reading("Alder", "2017-03-12 02:30:00")
    batch = write(
        tmp_path / "batch.csv", ",".join(row._fields), ",".join(map(str, row))
    )
    assert main(["upsert", batch, "--output", str(tmp_path)]) == 0
    assert_rows_equal(Outputs(spark, str(tmp_path)).read("readings"), [row])


def test_stream_processes_backlog_and_outputs_command_lists_tables(
    spark, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("readings", [make_reading("Alder", "2017-01-01", 281.0)]),
        inbox / "first.parquet",
    )
    assert (
        main(["stream", "latest-conditions", "--inbox", str(inbox), "--output", output])
        == 0
    )
    assert main(["outputs", output]) == 0
    table_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert list(table_paths) == ["conditions", "records"]
    assert_rows_equal(
        spark.read.parquet(table_paths["conditions"]).select("city", "temperature"),
        [("Alder", 281.0)],
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["clear-sky"], "required"),
        (["clear-sky", "weather.csv", "--months", "3,13"], "between 1 and 12"),
        (["clear-sky", "weather.csv", "--months", "spring"], "not a list of numbers"),
        (["clear-sky", "/no/such/weather.csv"], "no such path"),
        (["seasonal-ranking", "weather.csv"], "--nations"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, places, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, *places])
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
