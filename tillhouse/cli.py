"""Run warehouse jobs from the command line. Exits with status 1 when a job raises a TillhouseError."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.errors import TillhouseError
from tillhouse.history.jobs import merge_raw
from tillhouse.ingest.discovery import load_candidates, pending_files
from tillhouse.ingest.irregularities import CONTENT_DIGEST, find_duplicate_files
from tillhouse.ingest.loader import load_files, preview_load
from tillhouse.ingest.validation import (
    get_column_findings,
    files_per_status,
    validate_folder,
)
from tillhouse.plans import upkeep
from tillhouse.plans.catch_up import catch_up
from tillhouse.plans.nightly import RunFolders, run_nightly
from tillhouse.plans.on_demand import ANALYSES, run_analysis
from tillhouse.plans.run_log import run_events
from tillhouse.quality.gate import require_gate
from tillhouse.quality.jobs import audit_all_sales, check_sources, regrade
from tillhouse.quality.rules import RULES
from tillhouse.quality.thresholds import seed_thresholds, threshold_rows
from tillhouse.registry import SOURCES, SOURCES_BY_NAME, Source, apply_source_overrides
from tillhouse.reports.lasting import (
    PUBLIC_REPORTS,
    SECURE_REPORTS,
    publish_reports,
    read_report,
    refresh_published_reports,
)
from tillhouse.reports.views import publish_views
from tillhouse.session import build_session, map_concurrently
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.deliveries import DeliveryFolder
from tillhouse.sources.folders import Folder
from tillhouse.sources.snapshots import Snapshots
from tillhouse.sources.warehouse import Extract, Warehouse
from tillhouse.star.aggregates import refresh_aggregates
from tillhouse.star.assertions import (
    reconciliation,
    record_shared_keys,
    require_sound_star,
)
from tillhouse.star.jobs import load_star
from tillhouse.star.model import STAR_TABLES
from tillhouse.streaming.feeds import ROW_JOBS, arrivals_feed, start_row_job
from tillhouse.streaming.files import start_file_ingest

_ARGUMENTS: dict[str, dict[str, Any]] = {
    # Command targets.
    "run_id": {"help": "the run's id; ids must sort in time order"},
    "process_date": {"help": "the day whose files to load, as yyyyMMdd"},
    "snapshot": {"help": "the snapshot's name"},
    "statement": {"help": "a Spark SQL query"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "report": {"choices": [*PUBLIC_REPORTS, *SECURE_REPORTS]},
    "job": {"choices": ROW_JOBS},
    "--run-id": {"help": "only this run (default: all runs)"},
    "--sources": {
        "nargs": "+",
        "choices": list(SOURCES_BY_NAME),
        "default": list(SOURCES_BY_NAME),
    },
    # Folders.
    "--incoming": {"required": True, "help": "the folder that sites deliver to"},
    "--validated": {
        "required": True,
        "help": "the folder of the files that pass validation",
    },
    "--rejected": {
        "required": True,
        "help": "the folder of the files that fail validation",
    },
    "--extract": {"help": "a folder of <table>.parquet to start the tables from"},
    "--feeds": {
        "required": True,
        "help": "the folder that producers add Parquet files to, in a subfolder per feed",
    },
    "--site-root": {
        "default": "",
        "help": "the path of the sites' folders within the incoming folder",
    },
    "--open-reports": {
        "required": True,
        "help": "the folder of the reports that show names and emails",
    },
    "--secure-reports": {
        "required": True,
        "help": "the folder of the masked reports, and of nothing else",
    },
    # File selection and processing options.
    "--subfolder": {
        "default": "",
        "help": "only the files below this path inside the folder, such as one site's",
    },
    "--process-dates": {
        "nargs": "+",
        "help": "only the files of these days, as yyyyMMdd",
    },
    "--only-process-date": {
        "action": "store_true",
        "help": "do not validate the files of other days",
    },
    "--max-files": {"type": int, "help": "only the first files in path order"},
    "--registry": {
        "type": Path,
        "help": "a TOML file that amends the columns that sources must and may have",
    },
    "--force": {
        "action": "store_true",
        "help": "also load the files that the ledger shows as loaded",
    },
    "--dry-run": {"action": "store_true", "help": "only tell what would be loaded"},
    "--fail-on-rejected": {
        "action": "store_true",
        "help": "fail if any file is rejected",
    },
    "--fail-on-error": {
        "action": "store_true",
        "help": "fail if any file cannot be loaded",
    },
    # Data quality threshold settings.
    "source": {"choices": list(SOURCES_BY_NAME)},
    "rule": {"help": "the rule's code"},
    "--warn-above": {
        "type": Decimal,
        "required": True,
        "help": "the percentage of failed rows that passes silently",
    },
    "--fail-above": {
        "type": Decimal,
        "required": True,
        "help": "the percentage of failed rows that passes at all",
    },
    "--max-rows": {
        "type": int,
        "help": "the number of failed rows that passes at all (default: any)",
    },
    "--severity": {"choices": ["MEDIUM", "HIGH", "CRITICAL"], "default": "HIGH"},
    "--inactive": {
        "action": "store_true",
        "help": "store the threshold, but do not grade by it",
    },
    # Execution and output options.
    "--stop-after": {"help": "the last step to run in this start"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--output": {
        "help": "a new folder to write all rows to as Parquet, instead of showing the first"
    },
}


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the audit tables and default thresholds if they do not exist."""
    if args.extract:
        warehouse.adopt(Extract(warehouse.spark, args.extract))
    upkeep.prepare_warehouse(warehouse, args.now)


def _nightly(warehouse: Warehouse, args: Namespace) -> dict[str, Any]:
    """Run the pipeline for one day's files, from validation to star schema reconciliation."""
    folders = RunFolders(args.incoming, args.validated, args.rejected, args.warehouse)
    run_args = (args.run_id, args.process_date, args.now)
    return run_nightly(
        warehouse.spark, folders, *run_args, validate_all=not args.only_process_date
    )


def _catch_up(warehouse: Warehouse, args: Namespace) -> dict[str, Any]:
    """Check all loaded runs and merge those that pass. Rerun with the same --now to resume."""
    return catch_up(warehouse, args.now, args.stop_after)


def _validate(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    """Validate incoming files and route them to the validated or rejected folder."""
    folders = (
        DeliveryFolder(warehouse.spark, path)
        for path in (args.incoming, args.validated, args.rejected)
    )
    file_filters = {
        "subfolder": args.subfolder,
        "process_dates": args.process_dates,
        "max_files": args.max_files,
    }
    manifest_df = validate_folder(
        warehouse,
        *folders,
        args.run_id,
        args.now,
        fail_on_rejected=args.fail_on_rejected,
        **file_filters,
    )
    return files_per_status(manifest_df)


def _findings(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the columns that caused validation errors or warnings in a run."""
    return get_column_findings(warehouse.table("file_manifest").read([args.run_id]))


def _pending(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List validated files that have not been loaded yet, with their previous load attempts."""
    files = DeliveryFolder(warehouse.spark, args.validated).list_files(args.subfolder)
    candidates = load_candidates(
        files, warehouse.read("processed_files"), process_dates=args.process_dates
    )
    return pending_files(candidates, args.max_files).drop("skip_reason")


def _duplicate_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List incoming files with identical content."""
    folder = DeliveryFolder(warehouse.spark, args.incoming)
    opened_files = folder.open(folder.list_files())
    return find_duplicate_files(
        opened_files.summarised(
            opened_files.contents(), digest=f"first({CONTENT_DIGEST})"
        )
    )


def _load(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    """Load validated files into the raw tables."""
    folder = DeliveryFolder(warehouse.spark, args.validated)
    load_args = (warehouse, folder, args.run_id, args.now)
    load_options = {
        "files": folder.list_files(args.subfolder),
        "process_dates": args.process_dates,
        "max_files": args.max_files,
        "force": args.force,
        "sources": (
            apply_source_overrides(args.registry.read_text())
            if args.registry
            else SOURCES
        ),
    }
    if args.dry_run:
        return files_per_status(preview_load(*load_args, **load_options))
    return load_files(
        *load_args, fail_on_error=args.fail_on_error, **load_options
    ).files_per_status


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Apply row-level quality rules, quarantine failed rows and grade the batches."""
    check_sources(warehouse, args.now, args.run_id, _get_selected_sources(args))


def _threshold(warehouse: Warehouse, args: Namespace) -> None:
    """Set the thresholds for one rule. Previously graded runs keep their grades until they are regraded."""
    rule_codes = [rule.code for rule in RULES[SOURCES_BY_NAME[args.source]].rules]
    if args.rule not in rule_codes:
        raise TillhouseError(
            f"{args.source} have no rule {args.rule}; their rules are {', '.join(rule_codes)}"
        )
    thresholds = {
        args.source: [
            (args.rule, args.severity, args.warn_above, args.fail_above, args.max_rows)
        ]
    }
    seed_thresholds(
        warehouse,
        threshold_rows(warehouse.spark, thresholds, active=not args.inactive),
        args.now,
    )


def _regrade(warehouse: Warehouse, args: Namespace) -> None:
    """Regrade stored batches against the current thresholds."""
    regrade(warehouse, args.now, _get_selected_sources(args))


def _audit_sales(warehouse: Warehouse, args: Namespace) -> dict[str, str]:
    """Audit the raw sales table across all runs."""
    return {"run_id": audit_all_sales(warehouse, args.now)}


def _gate(warehouse: Warehouse, args: Namespace) -> list[dict[str, Any]]:
    """Fail unless the run passes the quality gate for merging into history."""
    return [summary.asDict() for summary in require_gate(warehouse, args.run_id)]


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Snapshot the history tables and merge valid raw rows into them, bypassing the quality gate."""
    Snapshots(warehouse).take(
        [source.history_table for source in _get_selected_sources(args)], args.now
    )
    map_concurrently(
        warehouse.spark,
        lambda source: merge_raw(warehouse, source, args.now, args.run_id),
        _get_selected_sources(args),
    )


def _star(warehouse: Warehouse, args: Namespace) -> None:
    """Snapshot the star schema, load it from history and refresh the daily aggregates."""
    Snapshots(warehouse).take(STAR_TABLES, args.now)
    load_star(warehouse, args.now)
    refresh_aggregates(warehouse)


def _assert(warehouse: Warehouse, _args: Namespace) -> list[dict[str, Any]]:
    """Assert that the star schema is valid, record surrogate key collisions and reconcile against history."""
    require_sound_star(warehouse)
    record_shared_keys(warehouse)
    return [row.asDict() for row in reconciliation(warehouse).collect()]


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the reports for other sessions. Subsequent star schema loads refresh them."""
    publish_reports(warehouse, args.open_reports, args.secure_reports)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Read a published report. Pass the folder it was published to as --warehouse."""
    return read_report(warehouse.spark, args.warehouse, args.report)


def _snapshots(warehouse: Warehouse, _args: Namespace) -> dict[str, Any]:
    """List the snapshots."""
    return {
        snapshot.name: snapshot.to_document()
        for snapshot in Snapshots(warehouse).catalog()
    }


def _restore(warehouse: Warehouse, args: Namespace) -> None:
    """Restore a table from a snapshot."""
    Snapshots(warehouse).restore(args.snapshot)
    refresh_published_reports(warehouse)


def _run_maintenance(warehouse: Warehouse, args: Namespace) -> dict[str, list[str]]:
    """Compact tables, expire snapshots and list unused folders that can be deleted."""
    compacted = upkeep.compact_tables(warehouse)
    expired = upkeep.reclaim_storage(warehouse, args.now)
    unused = upkeep.unused_folders(warehouse)
    return {
        "expired_snapshots": expired,
        "compacted_tables": compacted,
        "unused_folders": unused,
    }


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on raw rows, resuming from its last checkpoint."""
    feeds = Folder(warehouse.spark, args.feeds)
    start_row_job(
        args.job, warehouse, feeds, args.clock, args.interval
    ).awaitTermination()


def _stream_files(warehouse: Warehouse, args: Namespace) -> None:
    """Load incoming files as they appear in the arrivals feed, resuming from the last checkpoint."""
    arrivals = arrivals_feed(Folder(warehouse.spark, args.feeds))
    incoming = DeliveryFolder(warehouse.spark, args.incoming)
    start_file_ingest(
        warehouse, arrivals, incoming, args.run_id, args.clock, args.interval
    ).awaitTermination()


def _analyse(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run an on-demand audit, report, estimate or model."""
    return run_analysis(args.analysis, warehouse, args.now, args.site_root)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables, views and run_log."""
    derived_tables = [
        table
        for table in warehouse.stored_tables()
        if table.spec.name not in TABLES and table.exists()
    ]
    for table in (*map(warehouse.table, TABLES), *derived_tables):
        table.read().createOrReplaceTempView(table.spec.name)
    publish_views(warehouse)
    run_events(warehouse).createOrReplaceTempView("run_log")
    return warehouse.spark.sql(args.statement)


_FOLDER_OPTIONS = ("--incoming", "--validated", "--rejected")
_FILE_SELECTION_OPTIONS = ("--subfolder", "--process-dates", "--max-files")
_LOAD_OPTIONS = ("--registry", "--force", "--dry-run", "--fail-on-error")
_THRESHOLD_OPTIONS = (
    "--warn-above",
    "--fail-above",
    "--max-rows",
    "--severity",
    "--inactive",
)
_OUTPUT_OPTIONS = ("--rows", "--output")

_COMMANDS: dict[str, tuple[Callable[[Warehouse, Namespace], Any], tuple[str, ...]]] = {
    "setup": (_setup, ("--extract",)),
    "nightly": (
        _nightly,
        ("run_id", "process_date", *_FOLDER_OPTIONS, "--only-process-date"),
    ),
    "catch-up": (_catch_up, ("--stop-after",)),
    "validate": (
        _validate,
        ("run_id", *_FOLDER_OPTIONS, *_FILE_SELECTION_OPTIONS, "--fail-on-rejected"),
    ),
    "findings": (_findings, ("run_id", *_OUTPUT_OPTIONS)),
    "pending": (_pending, ("--validated", *_FILE_SELECTION_OPTIONS, *_OUTPUT_OPTIONS)),
    "duplicate-files": (_duplicate_files, ("--incoming", *_OUTPUT_OPTIONS)),
    "load": (
        _load,
        ("run_id", "--validated", *_FILE_SELECTION_OPTIONS, *_LOAD_OPTIONS),
    ),
    "check": (_check, ("--run-id", "--sources")),
    "threshold": (_threshold, ("source", "rule", *_THRESHOLD_OPTIONS)),
    "regrade": (_regrade, ("--sources",)),
    "audit-sales": (_audit_sales, ()),
    "gate": (_gate, ("run_id",)),
    "merge": (_merge, ("--run-id", "--sources")),
    "star": (_star, ()),
    "assert": (_assert, ()),
    "publish": (_publish, ("--open-reports", "--secure-reports")),
    "report": (_report, ("report", *_OUTPUT_OPTIONS)),
    "snapshots": (_snapshots, ()),
    "restore": (_restore, ("snapshot",)),
    "tidy": (_run_maintenance, ()),
    "stream": (_stream, ("job", "--feeds", "--interval")),
    "stream-files": (_stream_files, ("run_id", "--incoming", "--feeds", "--interval")),
    "analyse": (_analyse, ("analysis", "--site-root", *_OUTPUT_OPTIONS)),
    "sql": (_sql, ("statement", *_OUTPUT_OPTIONS)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, output its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    args.clock = lambda: args.fixed_time or datetime.now(UTC)
    args.now = args.clock()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        report = args.command(Warehouse(build_session(), args.warehouse), args)
    except TillhouseError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if report is not None:
        _output_report(report, args)
    return 0


def _output_report(report: Any, args: Namespace) -> None:
    if not isinstance(report, DataFrame):
        print(json.dumps(report, indent=2, default=str))
    elif args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--now",
        dest="fixed_time",
        metavar="TIME",
        type=datetime.fromisoformat,
        help="the job's time, in UTC unless it names a zone (default: the present)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_selected_sources(args: Namespace) -> list[Source]:
    return [SOURCES_BY_NAME[name] for name in dict.fromkeys(args.sources)]
