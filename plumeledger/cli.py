"""Join facility greenhouse-gas reports to pollution-prevention plans. Paths may be any URI Spark supports."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from plumeledger.config import DATASET_HEADERS, HeaderMap
from plumeledger.corrections.jobs import (
    apply_download,
    apply_revisions,
    update_registry,
)
from plumeledger.jobs import (
    clean,
    documents,
    fetch,
    panel,
    publish,
    reconcile,
    refresh,
    tables,
    warehouse,
)
from plumeledger.jobs.inputs import Inputs
from plumeledger.ledger import Ledger
from plumeledger.plans.catalog import QUERIES
from plumeledger.session import build_session
from plumeledger.sources.extracts import read_table, stream_table
from plumeledger.sources.stored import Store
from plumeledger.streaming import facilities, registry, revisions
from plumeledger.streaming.runner import await_all

_MAX_DISPLAY_ROWS = 40

# Stream name -> (start function, raw source table). Some streams also compare new rows with the static gas reports.
_STREAMS = {
    "pages": (registry.start_page_ingest, "p2_pages"),
    "facilities": (facilities.start_facility_dimension, "gas_reports"),
    "trend": (facilities.start_three_year_trend, "gas_reports"),
    "plan-gap": (registry.start_plan_gap, "p2_records"),
    "alerts": (revisions.start_threshold_alerts, "gas_revisions"),
    "activity": (revisions.start_revision_activity, "gas_revisions"),
}
_STREAMS_WITH_LEDGER = ("plan-gap", "alerts")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run every stage from the raw extracts to the published views, resuming an interrupted run."""
    refresh.run_scheduled_refresh(
        Store(spark, args.output),
        _build_inputs(args),
        args.database,
        resume=not args.afresh,
    )


def _refresh_files(spark: SparkSession, args: Namespace) -> None:
    """Build the enriched table from a folder of delivered CSV files of any layout."""
    refresh.refresh_from_folder(Store(spark, args.output), args.input, args.headers)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Flatten the landed registry pages of complete downloads into a CSV extract."""
    fetch.fetch_p2_extract(
        Store(spark, args.output), read_table(spark, args.input, "p2_pages")
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write the clean layer from the three raw extracts."""
    store = Store(spark, args.output)
    clean.prepare_clean_layer(store, _build_inputs(args).open(store)).show()


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema from the clean layer."""
    store = Store(spark, args.output)
    warehouse.load_warehouse(store)
    warehouse.summarize_load(store).show(truncate=False)


def _load_documents(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the P2 documents from the clean layer."""
    documents.load_p2_documents(Store(spark, args.output))


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the enriched table from the star schema and the documents, and log the summary metrics."""
    reconcile.reconcile_facilities(Store(spark, args.output))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse tables and the four views in the catalog, and refresh the dashboard's copies."""
    store = Store(spark, args.output)
    publish.publish_views(store, args.database)
    publish.import_dashboard(store, args.database)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the top-emitter report from the enriched table."""
    store = Store(spark, args.output)
    publish.export_top_emitters(
        store, store[tables.ENRICHED].read(), args.province, args.date
    )
    print(*store[publish.TOP_EMITTERS_REPORT].folders())


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Merge published revisions into the revised tables, and preview the facilities that changed."""
    apply_revisions(
        Store(spark, args.output), Ledger.open(spark, args.input), args.after
    ).show(_MAX_DISPLAY_ROWS)


def _merge_download(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed registry downloads into the revised P2 documents."""
    apply_download(Store(spark, args.output), Ledger.open(spark, args.input)).groupBy(
        "origin"
    ).count().show()


def _update_registry(spark: SparkSession, args: Namespace) -> None:
    """Apply the landed registry downloads to the stored documents, then update the enriched table and its views."""
    update_registry(
        Store(spark, args.output), read_table(spark, args.input, "p2_pages")
    )


def _panel(spark: SparkSession, args: Namespace) -> None:
    """Write the panel table, with one row per facility for each year of its history."""
    panel.write_panel(Store(spark, args.output), Ledger.open(spark, args.input))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files land in its raw source table."""
    start, table = _STREAMS[args.stream]
    kwargs = (
        {"ledger": Ledger.open(spark, args.input)}
        if args.stream in _STREAMS_WITH_LEDGER
        else {}
    )
    await_all(
        start(
            Store(spark, args.output),
            stream_table(spark, args.input, table),
            every=args.every,
            **kwargs
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or save the full result as Parquet."""
    result_df = QUERIES[args.query](spark, args.input)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_inputs(args: Namespace) -> Inputs:
    return Inputs(
        args.input, args.csv, args.headers, args.from_pages, args.blank_is_true
    )


def _load_header_maps(path: str) -> dict[str, HeaderMap]:
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        dataset: {**headers, **overrides.get(dataset, {})}
        for dataset, headers in DATASET_HEADERS.items()
    }


_ARGUMENTS = {
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "stream": {"choices": _STREAMS},
    "input": {"help": "the folder of raw inputs"},
    "output": {"help": "the folder of stored tables"},
    "--csv": {
        "action": "store_true",
        "help": "read <table>.csv as published instead of <table>.parquet",
    },
    "--headers": {
        "type": _load_header_maps,
        "default": DATASET_HEADERS,
        "help": 'a JSON file of reworded headers, such as {"gas": {"report_year": "Year"}}',
    },
    "--from-pages": {
        "action": "store_true",
        "help": "take the registry records from the fetched extract",
    },
    "--blank-is-true": {
        "action": "store_true",
        "help": "count a blank plan or activity flag as true",
    },
    "--database": {"help": "the catalog database for lasting views"},
    "--afresh": {
        "action": "store_true",
        "help": "start a new run even if the last one did not finish",
    },
    "--province": {
        "action": "append",
        "help": "a province to list; may be repeated; all by default",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the run date to print; today in UTC by default",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "help": "skip the applied releases up to this instant",
    },
    "--every": {
        "help": 'keep running and look for input this often, such as "5 minutes"'
    },
    "--save": {"help": "a new folder for the result as Parquet"},
}
_INPUT_OPTIONS = ("--csv", "--headers", "--from-pages", "--blank-is-true")
_COMMANDS = {
    "refresh": (_refresh, "input", "output", *_INPUT_OPTIONS, "--database", "--afresh"),
    "refresh-files": (_refresh_files, "input", "output", "--headers"),
    "fetch": (_fetch, "input", "output"),
    "clean": (_clean, "input", "output", *_INPUT_OPTIONS),
    "load-warehouse": (_load_warehouse, "output"),
    "load-documents": (_load_documents, "output"),
    "reconcile": (_reconcile, "output"),
    "publish": (_publish, "output", "--database"),
    "report": (_report, "output", "--province", "--date"),
    "revise": (_revise, "input", "output", "--after"),
    "merge-download": (_merge_download, "input", "output"),
    "update-registry": (_update_registry, "input", "output"),
    "panel": (_panel, "input", "output"),
    "stream": (_stream, "stream", "input", "output", "--every"),
    "query": (_query, "query", "input", "--save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="plumeledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumeledger").setLevel(logging.INFO)
    args.run(build_session(), args)
