"""Validate the name, header and content of delivered files before loading."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from tillhouse.errors import FilesRejected
from tillhouse.functions import csv_text
from tillhouse.functions.sql import labels_where, literal, with_columns
from tillhouse.functions.times import timestamp_literal
from tillhouse.ingest.headers import (
    FILE_NAME,
    HeaderTests,
    as_day,
    column_names,
    occurrences,
)
from tillhouse.operators.frames import union_all
from tillhouse.registry import SOURCES, SOURCES_BY_NAME
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import DeliveryFolder
from tillhouse.sources.scratch import materialize, releasing_scratch
from tillhouse.sources.warehouse import Warehouse

# File names follow the pattern <source>_<load type>_<yyyyMMdd>.csv.
_NAME_PATTERN = literal(
    rf"(?i)^({'|'.join(SOURCES_BY_NAME)})_(full|delta)_([0-9]{{8}})\.csv\z"
)
_SEPARATOR = " | "
_BYTE_ORDER_MARK = literal(r"\A\x{FEFF}")
_FILE_COLUMNS = (
    "object_path",
    "size_bytes",
    "modified_at",
    "file_name",
    "entity",
    "load_type",
    "load_date",
)

# Header error and warning codes, each mapped to an expression listing the affected columns.
_HEADER = HeaderTests("entity", SOURCES)
_COLUMN_ERRORS = {
    "DUPLICATE_COLUMNS": _HEADER.repeated,
    "MISSING_MANDATORY_COLUMNS": _HEADER.missing,
}
_COLUMN_WARNINGS = {
    "ALLOWED_SCHEMA_DRIFT_COLUMNS": _HEADER.optional,
    "UNEXPECTED_EXTRA_COLUMNS": _HEADER.new,
}


@releasing_scratch()
def validate_folder(
    warehouse: Warehouse,
    incoming: DeliveryFolder,
    validated: DeliveryFolder,
    rejected: DeliveryFolder,
    run_id: str,
    now: datetime,
    *,
    subfolder: str = "",
    process_dates: Sequence[str] | None = None,
    max_files: int | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Validate the incoming files, copy each to ``validated`` or ``rejected``, and return the run's manifest.

    Paths are preserved, so identical file names from different sites do not collide. ``subfolder`` limits the run to
    one folder (e.g. a site), ``process_dates`` to validly named files for those dates, and ``max_files`` to the first
    files in path order. A file routed by the previous run reuses its result without being opened, provided its size
    and modification time are unchanged.
    """
    files = with_file_name_fields(incoming.list_files(subfolder))
    if process_dates is not None:
        files = files.filter(col("load_date").isin(list(process_dates)))
    if max_files is not None:
        files = files.orderBy("object_path").limit(max_files)

    def build_uri(folder: DeliveryFolder) -> Column:
        return concat(lit(f"{folder.uri}/"), "object_path")

    table = warehouse.table("file_manifest")
    passed = col("status") == "PASSED"
    state, reused_results = table.state(), []
    if "last_run" in state.notes and validated.exists() and rejected.exists():
        previous = table.rows_of(state, [state.notes["last_run"]]).filter(
            col("source_uri") == build_uri(incoming)
        )
        routed = union_all(
            dst.list_files().withColumn("target_uri", build_uri(dst))
            for dst in (validated, rejected)
        )
        unchanged = previous.join(
            files, ["object_path", "size_bytes", "modified_at"], "left_semi"
        )
        reused_results = [
            materialize(
                unchanged.join(routed, ["target_uri", "size_bytes"], "left_semi")
            )
        ]
        files = files.join(reused_results[0], "object_path", "left_anti")

    new_results = materialize(get_validation_results(incoming, files))
    entries = union_all([new_results, *reused_results]).withColumns(
        {
            "run_id": lit(run_id),
            "source_uri": build_uri(incoming),
            "target_uri": when(passed, build_uri(validated)).otherwise(
                build_uri(rejected)
            ),
            "processed_at": expr(timestamp_literal(now)),
        }
    )
    draft, _, _ = run_concurrently(
        warehouse.spark,
        lambda: table.draft(entries, replacing=[run_id], base=state),
        lambda: incoming.copy_to(validated, new_results.filter(passed)),
        lambda: incoming.copy_to(rejected, new_results.filter(~passed)),
    )
    table.publish(draft.noting(last_run=run_id))
    manifest = table.read([run_id])
    if fail_on_rejected and (rejected_count := manifest.filter(~passed).count()):
        raise FilesRejected(
            f"{rejected_count} files were rejected in {run_id}; file_manifest tells why"
        )
    return manifest


def get_column_findings(manifest: DataFrame) -> DataFrame:
    """Explode the manifest's column findings into one row per file, code and column, for the sender to fix."""
    return manifest.selectExpr(
        "object_path", "entity", "status", "inline(column_findings)"
    )


def files_per_status(files: DataFrame) -> dict[str, int]:
    """Count files by ``status``."""
    return dict(files.groupBy("status").count().collect())


def with_file_name_fields(files: DataFrame) -> DataFrame:
    """Parse entity, load type and date from each file name. Invalid names get empty fields and a ``name_error``."""

    def extract_group(group: int) -> str:
        return f"regexp_extract(file_name, {_NAME_PATTERN}, {group})"

    name_error = f"""CASE
        WHEN digits = '' THEN 'INVALID_FILE_NAME_PATTERN'
        WHEN {as_day("digits")} IS NULL THEN 'INVALID_LOAD_DATE'
    END"""
    return (
        files.selectExpr("*", f"{FILE_NAME} AS file_name")
        .selectExpr("*", f"{extract_group(3)} AS digits")
        .selectExpr("*", f"{name_error} AS name_error")
        .selectExpr(
            "object_path",
            "size_bytes",
            "modified_at",
            "file_name",
            f"IF(name_error IS NULL, lower({extract_group(1)}), '') AS entity",
            f"IF(name_error IS NULL, upper({extract_group(2)}), '') AS load_type",
            "IF(name_error IS NULL, digits, '') AS load_date",
            "name_error",
        )
    )


def get_validation_results(folder: DeliveryFolder, files: DataFrame) -> DataFrame:
    """Return a pass/fail result for each file, given the output of ``with_file_name_fields``.

    An invalid name or unreadable content is reported as the file's only error, since no other check can run. Columns
    beyond the mandatory ones only produce warnings, because the loader accepts them.
    """

    def build_findings(severity: str, code: str, names_expr: str) -> str:
        fields = f"'{severity}' AS severity, '{code}' AS code, name AS column_name"
        return f"transform({names_expr}, name -> struct({fields}, bigint({occurrences('name')}) AS occurrences))"

    def build_conditions(codes: dict[str, str]) -> dict[str, str]:
        return {
            code: f"array_contains(column_findings.code, '{code}')" for code in codes
        }

    findings = [build_findings("ERROR", *check) for check in _COLUMN_ERRORS.items()]
    findings += [
        build_findings("WARNING", *check) for check in _COLUMN_WARNINGS.items()
    ]
    errors = build_conditions(_COLUMN_ERRORS) | {
        "EMPTY_DATAFRAME": "records = 0",
        "ROW_COUNT_LESS_THAN_1": "records = 0",
    }
    profiled = files.join(
        _profile_files(folder, files.filter("name_error IS NULL")),
        "object_path",
        "left",
    )
    flagged = with_columns(
        profiled, fatal="coalesce(name_error, IF(readable, NULL, 'FILE_READ_ERROR'))"
    )
    with_findings = with_columns(
        flagged,
        column_findings=f"IF(fatal IS NULL, concat({', '.join(findings)}), array())",
    )
    return with_columns(
        with_findings, errors=f"coalesce(fatal, {labels_where(errors, _SEPARATOR)})"
    ).selectExpr(
        *_FILE_COLUMNS,
        "IF(fatal IS NULL, records, 0L) AS row_count",
        "IF(fatal IS NULL, size(header), 0L) AS column_count",
        "IF(errors = '', 'PASSED', 'FAILED') AS status",
        "errors",
        f"{labels_where(build_conditions(_COLUMN_WARNINGS), _SEPARATOR)} AS warnings",
        "column_findings",
    )


def _profile_files(folder: DeliveryFolder, files: DataFrame) -> DataFrame:
    """Return each file's ``header``, its number of ``records``, and whether it is ``readable`` as CSV.

    Files are parsed line by line, so the number of tasks scales with file size. A line that ends inside quotes may be
    part of a multiline record and cannot be parsed on its own, so any file containing one is reread as a whole.
    """
    opened_files = folder.open(files)
    lines = with_columns(
        opened_files.lines(), outline=csv_text.outline("line", quoted_line_breaks=False)
    )
    line_stats = materialize(
        opened_files.summarised(
            lines.filter("line IS DISTINCT FROM ''"),
            first_record="min_by(line, position)",
            records="count(*) - 1",
            widest=f"max({csv_text.field_count('outline')})",
            is_text="count(line) = count(*)",
            open_quote=f"bool_or({csv_text.has_open_quote('outline')})",
        )
    )
    profiles = [line_stats.filter("is_text AND NOT open_quote")]
    if (multiline := folder.open(line_stats.filter("is_text AND open_quote"))).uris:
        texts = with_columns(
            multiline.contents(),
            text=f"regexp_replace(string(content), {_BYTE_ORDER_MARK}, '')",
        )
        with_outline = with_columns(
            texts, outline=csv_text.outline("text", quoted_line_breaks=True)
        )
        multiline_stats = multiline.summarised(
            with_columns(with_outline, widths=csv_text.field_counts("outline")),
            first_record=f"first({csv_text.first_record('text')})",
            records="first(size(widths)) - 1L",
            widest="first(array_max(widths))",
            open_quote=f"first({csv_text.has_open_quote('outline')})",
        )
        profiles.append(materialize(multiline_stats))
    parsed = with_columns(
        union_all(profiles), header=column_names(csv_text.fields("first_record"))
    )
    return parsed.selectExpr(
        "object_path",
        "header",
        "records",
        "NOT open_quote AND widest = size(header) AS readable",
    )
