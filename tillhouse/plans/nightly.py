"""The nightly pipeline: load one process date's files through to a reconciled star schema."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.ingest.loader import load_files
from tillhouse.ingest.validation import files_per_status, validate_folder
from tillhouse.plans.merging import merge_phases, run_report
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.upkeep import prepare_warehouse
from tillhouse.quality.gate import require_gate
from tillhouse.quality.jobs import check_sources
from tillhouse.reports.views import publish_views
from tillhouse.sources.deliveries import DeliveryFolder
from tillhouse.sources.snapshots import Snapshots
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.aggregates import refresh_aggregates
from tillhouse.star.assertions import (
    reconciliation,
    record_shared_keys,
    require_sound_star,
)


@dataclass(frozen=True)
class RunFolders:
    """Paths of the sites' landing folder, the validated and rejected folders, and the warehouse."""

    incoming: str
    validated: str
    rejected: str
    warehouse: str


def run_nightly(
    spark: SparkSession,
    folders: RunFolders,
    run_id: str,
    process_date: str,
    now: datetime,
    *,
    validate_all: bool = True,
) -> dict[str, Any]:
    """Validate, load, check, merge and publish; return the results of the steps.

    Raises ``LoadFailed`` or ``GateFailed`` before history or the star schema is modified, and ``StarValidationFailed``
    if a final assertion fails. After fixing the cause, rerun with the same run id: every step runs again, so
    late-arriving files are picked up, and every step is idempotent.

    Every incoming file gets a validation status, so misnamed files are detected, but only new and changed files are
    opened. Set ``validate_all=False`` to consider only the files for the process date.
    """
    warehouse = Warehouse(spark, folders.warehouse)
    run_log = RunLog(warehouse, run_id)
    incoming, validated, rejected = (
        DeliveryFolder(spark, path)
        for path in (folders.incoming, folders.validated, folders.rejected)
    )

    def validate() -> dict[str, int]:
        dates = None if validate_all else [process_date]
        manifest = validate_folder(
            warehouse, incoming, validated, rejected, run_id, now, process_dates=dates
        )
        return files_per_status(manifest)

    def load() -> dict[str, int]:
        passed_files = (
            warehouse.table("file_manifest").read([run_id]).filter("status = 'PASSED'")
        )
        return load_files(
            warehouse,
            validated,
            run_id,
            now,
            files=passed_files,
            process_dates=[process_date],
            fail_on_error=True,
        ).files_per_status

    def enforce_quality_gate() -> dict[str, str]:
        return {
            batch.source_name: batch.batch_status
            for batch in require_gate(warehouse, run_id)
        }

    def publish_reports() -> None:
        refresh_aggregates(warehouse)
        publish_views(warehouse)

    run_log.run(
        [
            {
                "prepare": lambda: prepare_warehouse(warehouse, now),
                "validate_files": validate,
            },
            {"load_files": load},
            {"check_rows": lambda: check_sources(warehouse, now, run_id)},
            {"gate": enforce_quality_gate},
            *merge_phases(warehouse, run_log, lambda: [run_id], now),
            {
                "publish_reports": publish_reports,
                "reconcile": lambda: [
                    row.asDict() for row in reconciliation(warehouse).collect()
                ],
                "assert_star": lambda: require_sound_star(warehouse),
                "shared_keys": lambda: record_shared_keys(warehouse),
            },
            {"expire_snapshots": lambda: Snapshots(warehouse).drop_expired(now)},
        ]
    )
    return run_report(run_log)
