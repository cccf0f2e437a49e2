"""Command-line interface for running jobs and for running or listing predefined queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tailback.plans import batch_jobs, catalog, stream_jobs
from tailback.session import build_session
from tailback.settings import Settings
from tailback.streaming.sinks import AVAILABLE_NOW, await_all


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def _write_or_show(result: DataFrame | None, arguments: Namespace) -> None:
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _run_stream(arguments: Namespace) -> None:
    settings = Settings.load(arguments.settings)
    if arguments.once:
        settings.trigger = AVAILABLE_NOW
    spark = build_session(f"tailback {arguments.command}", settings.spark)
    await_all(arguments.job(spark, settings))


def _run_batch(arguments: Namespace) -> None:
    settings = Settings.load(arguments.settings)
    spark = build_session(f"tailback {arguments.command}", settings.spark)
    _write_or_show(arguments.job(spark, settings), arguments)


def _run_query(arguments: Namespace) -> None:
    spark = build_session(f"tailback {arguments.name}")
    _write_or_show(
        catalog.get_all_queries()[arguments.name](spark, arguments.data_dir), arguments
    )


def _list_queries(_: Namespace) -> None:
    for package in catalog.QUERY_PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<29}{_get_doc_summary(query)}")


def _build_parser() -> ArgumentParser:
    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    stream_parser.set_defaults(action=_run_stream)
    batch_parser = ArgumentParser(add_help=False)
    batch_parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of printing it"
    )
    batch_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    batch_parser.set_defaults(action=_run_batch)

    parser = ArgumentParser(
        prog="tailback", description="Road-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job_module, parent_parser in (
        (stream_jobs, stream_parser),
        (batch_jobs, batch_parser),
    ):
        for name, job in catalog.get_public_functions(job_module).items():
            job_parser = subparsers.add_parser(
                name, help=_get_doc_summary(job), parents=[parent_parser]
            )
            job_parser.add_argument(
                "settings", help="TOML file with the deployment's settings"
            )
            job_parser.set_defaults(job=job)
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a data folder.", parents=[batch_parser]
    )
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder with the four source tables")
    query_parser.set_defaults(action=_run_query)
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
