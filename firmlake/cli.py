"""Command-line interface. Run ``python -m firmlake COMMAND --help`` for usage."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake import queries
from firmlake.entities import ENTITIES
from firmlake.functions.delimited import SEPARATOR
from firmlake.plans import bronze, corrections, crawl, monthly_load, silver, takeover
from firmlake.session import build_session
from firmlake.sources.inputs import Inputs
from firmlake.sources.web import WebClient
from firmlake.storage import csv_file, scratch
from firmlake.storage.database import DatabaseTable
from firmlake.storage.lake import GOLD_NAME, Lake

_ENTITIES = {entity.kind: entity for entity in ENTITIES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load or import is rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmlake").setLevel(options.log_level.upper())
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        with scratch.cleaned_up():
            options.command(spark, options)
    except (monthly_load.RequestRefused, takeover.ImportRefused) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in :mod:`firmlake.queries`, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one company shard and one partner shard for a month through all layers."""
    lake = Lake(spark, options.lake)
    request_args = (
        options.site,
        options.month,
        options.company_shard,
        options.partner_shard,
    )
    if options.inputs:
        tables = Inputs(spark, options.inputs)
        pages = tables["index_pages"]
        downloads = tables["zip_downloads"]
    else:
        request = monthly_load.build_month_request(spark, *request_args)
        crawl.fetch_requested_archives(lake, request, WebClient(), options.reissue)
        pages = lake.pages.read()
        downloads = lake.downloads.read()
    monthly_load.load_month(
        lake,
        *request_args,
        pages,
        downloads,
        _get_database_table(spark),
        options.reissue,
    )


def _load_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every request in an input directory, resuming any interrupted load first."""
    deliveries = Inputs(spark, options.inputs).deliveries()
    monthly_load.load_requests(
        Lake(spark, options.lake), *deliveries, _get_database_table(spark)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append delimited files, or zip archives of them, to bronze."""
    entity = _ENTITIES[options.kind]
    table = Lake(spark, options.lake).bronze(entity)
    ingest_args = options.files, options.month, options.shard
    if options.zipped:
        bronze.ingest_archives(table, entity, *ingest_args)
    else:
        bronze.ingest_files(
            table, entity, *ingest_args, options.separator, options.encoding
        )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill silver from bronze for the selected months, then rebuild and export gold."""
    lake = Lake(spark, options.lake)
    for entity in ENTITIES:
        silver.backfill(
            lake.silver(entity), entity, lake.bronze(entity).read(), options.months
        )
    monthly_load.publish_gold(lake, _get_database_table(spark))


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete one load from bronze, roll it back in silver and gold, and export gold."""
    lake = Lake(spark, options.lake)
    load_args = _ENTITIES[options.kind], options.month, options.shard, options.time
    corrections.withdraw(lake, [corrections.BronzeLoad(*load_args)])
    if database := _get_database_table(spark):
        database.replace_rows(lake.gold.read())


def _import_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy bronze and silver from a lake in another table format, and build gold."""
    lake = Lake(spark, options.lake)
    takeover.import_lake(lake, options.old_lake, options.format, dict(options.option))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that accumulate in a table over many loads."""
    Lake(spark, options.lake).layers()[options.table].compact()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query on the input files that have arrived since its last run."""
    get_named_queries()[options.name](spark, options.inputs, Lake(spark, options.lake))


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print sample rows from a lake table, or export them to a single CSV file."""
    table = Lake(spark, options.lake).layers()[options.table]
    df = bronze.read_month(table, options.month) if options.month else table.read()
    if options.csv:
        csv_file.export_sample(df, options.csv, options.rows or csv_file.SAMPLE_ROWS)
    else:
        df.show(options.rows or 20, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a lake or a directory of input tables."""
    result_df = get_named_queries()[options.name](spark, options.inputs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _get_database_table(spark: SparkSession) -> DatabaseTable | None:
    return DatabaseTable.from_settings(spark, GOLD_NAME)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmlake")
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="NAME=VALUE"
    )
    parser.add_argument("--log-level", default="info")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the lake"
            )
        return subparser

    load = add_command("load", _load)
    load.add_argument("month", help="YYYY-MM")
    load.add_argument("company_shard")
    load.add_argument("partner_shard")
    load.add_argument("--site", required=True, help="address of the publishing site")
    load.add_argument(
        "--inputs", help="use the listings and downloads in this folder; fetch none"
    )
    load.add_argument(
        "--reissue", action="store_true", help="the archives have been corrected"
    )

    add_command("load-requests", _load_requests).add_argument("--inputs", required=True)

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("kind", choices=_ENTITIES)
    ingest.add_argument("month", help="YYYY-MM")
    ingest.add_argument("shard")
    ingest.add_argument("files", nargs="+")
    ingest.add_argument(
        "--zipped", action="store_true", help="the files are zip archives"
    )
    ingest.add_argument(
        "--separator", default=SEPARATOR, help="of files that are not zipped"
    )
    ingest.add_argument(
        "--encoding", default="UTF-8", help="or ISO-8859-1, if not zipped"
    )

    add_command("backfill", _backfill).add_argument(
        "--months", nargs="+", help="by default all"
    )

    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument("kind", choices=_ENTITIES)
    withdraw.add_argument("month", help="YYYY-MM")
    withdraw.add_argument("shard")
    withdraw.add_argument(
        "time", type=datetime.fromisoformat, help="data_carga, with an offset"
    )

    import_lake = add_command("import-lake", _import_lake)
    import_lake.add_argument(
        "old_lake", help="the folder that holds bronze/ and silver/"
    )
    import_lake.add_argument(
        "--format", required=True, help="delta, orc or any other of Spark's"
    )
    import_lake.add_argument("--option", action="append", default=[], type=_setting)

    add_command("compact", _compact).add_argument("table", choices=monthly_load.STEPS)

    named_queries = dict(sorted(get_named_queries().items()))
    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=[name for name in named_queries if name.startswith("stream_")]
    )
    stream.add_argument("--inputs", required=True)

    show = add_command("show", _show)
    show.add_argument("table", choices=[*monthly_load.STEPS, "gold"])
    show.add_argument("--month", help="only this month of a bronze or silver table")
    show.add_argument("--rows", type=int)
    show.add_argument("--csv", help="the file to write")

    query = add_command("query", _query, needs_lake=False)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in named_queries.items()
    )
    query.add_argument("name", choices=named_queries, metavar="NAME")
    query.add_argument("--inputs", required=True)
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser
