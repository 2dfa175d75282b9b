"""Command-line interface for the corpus queries. Paths can point to any location that Spark can read or write."""

import argparse
from collections.abc import Sequence

from stationlens.llm import queries
from stationlens.session import get_spark_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.substring_dedup,
        queries.exact_dedup,
        queries.near_dedup,
        queries.toxicity,
        queries.url_filter,
        queries.lm_scoring,
        queries.source_mixing,
        queries.token_output,
        queries.best_fit_packing,
        queries.top_k_search,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in _QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m stationlens.llm",
        description="Run a corpus query on a folder of tables.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=_QUERIES, metavar="NAME")
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--save", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--output", help="for token_output, the folder of the token files"
    )
    options = parser.parse_args(argv)
    if bool(options.output) != (options.name == "token_output"):
        parser.error("--output goes with token_output, and only with that")
    query_kwargs = {"output": options.output} if options.output else {}
    result = _QUERIES[options.name](
        get_spark_session(options.name), options.tables, **query_kwargs
    )
    result.write.parquet(options.save)


if __name__ == "__main__":
    main()
