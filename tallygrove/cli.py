"""Command-line interface: run a job or a named query, and print its tables or publish them as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrove.datasets import REPORT_YEAR, read_table, get_sensor_names
from tallygrove.operators.frequency import group_count
from tallygrove.plans.deliveries.validation import TrialStore
from tallygrove.plans.registry.snapshots import merge_snapshots
from tallygrove.plans.reports.catalog_report import report_from_catalog
from tallygrove.plans.reports.fault_classification import (
    classify_fault_files,
    score_fault_files,
)
from tallygrove.plans.reports.fault_profile import profile_fault_files
from tallygrove.plans.reports.header_models import score_by_header, train_by_header
from tallygrove.plans.reports.reconciliation import reconcile
from tallygrove.plans.reports.table_profile import profile_files
from tallygrove.plans.reports.trial_report import (
    report_from_archives,
    report_from_files,
)
from tallygrove.queries import named_queries
from tallygrove.session import build_session
from tallygrove.sources.archives import read_uploads, stage_members
from tallygrove.sources.catalog import DEFAULT_DATABASE
from tallygrove.sources.delimited import read_lines
from tallygrove.sources.published import publish_tables
from tallygrove.storage import materialize
from tallygrove.streaming import faults, ingest, registry
from tallygrove.streaming.live import LiveTable, read_stream

# Maps each stream name to its source table and builder function.
STREAMS: dict[str, tuple[str, Callable[..., LiveTable]]] = {
    "distinct-studies": ("trials", registry.live_distinct_studies),
    "type-frequencies": ("trials", registry.live_type_frequencies),
    "condition-counts": ("trials", registry.live_condition_counts),
    "non-pharma-sponsors": ("trials", registry.live_non_pharma_sponsors),
    "completed-per-month": ("trials", registry.live_completed_per_month),
    "fault-rates": ("fault_readings", faults.live_fault_rates),
    "predictions": ("fault_readings", faults.live_predictions),
    "archives": ("zip_uploads", ingest.live_archive_ingest),
}

_COMMON_OPTIONS = {
    "--output": {"help": "publish the tables as a new version of this folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print of each table (default: %(default)s)",
    },
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}
_OPTIONS = _COMMON_OPTIONS | {
    "--year": {
        "type": int,
        "default": REPORT_YEAR,
        "help": "year to report on (default: %(default)s)",
    },
    "--database": {
        "dest": "database_name",
        "default": DEFAULT_DATABASE,
        "help": "database (default: %(default)s)",
    },
    "--by-header": {
        "action": "store_true",
        "help": "find columns by their titles and not by their positions",
    },
    "--separator": {"default": ",", "help": "field separator (default: a comma)"},
    "--sensors": {
        "type": lambda n: get_sensor_names(int(n)),
        "help": "how many (default: all columns but the last)",
    },
    "--replace": {
        "dest": "replace_model",
        "action": "store_true",
        "help": "allow replacing a saved model",
    },
    "--model": {"help": "folder of the saved model, for the predictions"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every INTERVAL, such as '1 minute'",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = vars(_build_parser().parse_args(argv))
    if "job" not in args:
        for name, query in sorted(named_queries().items()):
            print(f"{name:32} {_get_docstring_summary(query)}")
        return

    job = args.pop("job")
    output = args.pop("output")
    max_rows = args.pop("rows")
    spark = build_session(
        args.pop("master"), dict(setting.split("=", 1) for setting in args.pop("conf"))
    )
    tables = job(spark, **args)
    if output:
        tables = publish_tables(spark, tables, output)
    for name, df in tables.items():
        print(name)
        df.show(max_rows, truncate=False)


def run_query(spark: SparkSession, name: str, data_dir: str) -> dict[str, DataFrame]:
    """Run a named query on the tables in a data folder."""
    return {name: named_queries()[name](spark, data_dir)}


def run_staging(
    spark: SparkSession, location: str, folder: str
) -> dict[str, DataFrame]:
    """Extract every archive into a staging folder and list its members."""
    return {"staged": materialize(stage_members(read_uploads(spark, location), folder))}


def run_validated_load(
    spark: SparkSession, location: str, folder: str
) -> dict[str, DataFrame]:
    """Load valid records from trial files into a store and quarantine invalid lines."""
    store = TrialStore(spark, folder)
    store.load(read_lines(spark, location))
    return {
        "outcomes": group_count(store.outcomes(), "outcome"),
        "quarantine": store.quarantine(),
    }


def run_merge(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Upsert the registry snapshots into a table with the current version of every study."""
    current_df = merge_snapshots(read_table(spark, data_dir, "trials"), folder)
    return {"studies_by_last_snapshot": group_count(current_df, "file_year")}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str,
    year: int,
    model: str | None,
    every: str | None,
) -> dict[str, DataFrame]:
    """Update a live table from newly arrived files, either once or on a trigger interval."""
    source, build_stream = STREAMS[name]
    if name == "predictions" and not model:
        raise SystemExit("The predictions stream needs --model")
    get_extra_args = {
        "non-pharma-sponsors": lambda: [read_table(spark, data_dir, "pharma")],
        "completed-per-month": lambda: [year],
        "predictions": lambda: [model],
    }.get(name, list)
    live_table = build_stream(
        read_stream(spark, data_dir, source), *get_extra_args(), folder
    )
    if every:
        live_table.start(every).awaitTermination()
    return {name: live_table.catch_up()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrove", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *options: str, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        subparser.set_defaults(job=job)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        for option in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    trials_help = "pipe-separated trial files"
    pharma_help = "comma-separated company files"
    archives_help = "zip files"
    readings_help = "comma-separated sensor values, each line ending in a label"
    model_help = "folder of the saved model"
    data_dir_help = "folder of the Parquet tables"
    result_help = "where the result is kept from run to run"
    delivery_args = {"trial_location": trials_help, "pharma_location": pharma_help}

    add_command(
        "report-files", report_from_files, "--year", "--by-header", **delivery_args
    )
    add_command(
        "report-archives", report_from_archives, "--year", location=archives_help
    )
    add_command(
        "report-catalog",
        report_from_catalog,
        "--year",
        "--database",
        "--by-header",
        **delivery_args,
    )
    add_command("reconcile", reconcile, "--year", **delivery_args)
    add_command(
        "stage-uploads", run_staging, location=archives_help, folder=result_help
    )
    add_command(
        "load-trials", run_validated_load, location=trials_help, folder=result_help
    )
    add_command(
        "merge-snapshots", run_merge, data_dir=data_dir_help, folder=result_help
    )
    add_command(
        "profile",
        profile_files,
        "--separator",
        location="delimited files with a header",
    )
    add_command(
        "profile-faults", profile_fault_files, "--sensors", location=readings_help
    )
    add_command(
        "classify-faults",
        classify_fault_files,
        "--sensors",
        "--replace",
        location=readings_help,
        model_location=model_help,
    )
    add_command(
        "score-faults",
        score_fault_files,
        location=readings_help,
        model_location=model_help,
    )
    header_csv_help = "comma-separated sensor values under a header that names them"
    add_command(
        "train-by-header",
        train_by_header,
        "--replace",
        location=header_csv_help,
        model_location="folder for both models",
    )
    add_command(
        "score-by-header",
        score_by_header,
        location=header_csv_help,
        model_location=model_help,
    )

    stream_parser = add_command("stream", run_stream, "--year", "--model", "--every")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("data_dir", help=data_dir_help)
    stream_parser.add_argument("folder", help=result_help)
    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those that 'list' prints",
    )
    query_parser.add_argument("data_dir", help=data_dir_help)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.partition("\n")[0].replace("``", "")
