"""Reference implementation of per-file validation and loading with Python's ``csv`` module, to verify the Spark jobs."""

import csv
import io
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date

from tests.building import Row, read_extract
from tillhouse.functions.text import WHITE_SPACE
from tillhouse.registry import SOURCES_BY_NAME


@dataclass
class LoadResult:
    source_name: str
    status: str
    reason: str | None
    header: list[str] = field(default_factory=list)
    records: list[Row] = field(default_factory=list)


def read_incoming_files(data_dir: str) -> dict[str, str]:
    files = read_extract(data_dir, "incoming_files")
    return {
        file["object_path"]: file["content"]
        for file in files
        if not file["object_path"].endswith("/")
    }


def parse_csv(text: str) -> list[list[str]] | None:
    """Return the non-empty records, or ``None`` if an unterminated quote consumes the ``END`` sentinel."""
    *records, last_record = csv.reader(io.StringIO(text + "\nEND", newline=""))
    return [record for record in records if record] if last_record == ["END"] else None


def validate(object_path: str, text: str) -> tuple:
    """Validate a file and return its expected manifest row."""
    name = object_path.rpartition("/")[2]
    match = re.fullmatch(
        r"(customers|products|stores|sales)_(full|delta)_([0-9]{8})\.csv",
        name,
        re.IGNORECASE,
    )
    if not match:
        return (
            object_path,
            name,
            "",
            "",
            "",
            0,
            0,
            "FAILED",
            "INVALID_FILE_NAME_PATTERN",
            "",
        )
    try:
        date.fromisoformat(match[3])
    except ValueError:
        return object_path, name, "", "", "", 0, 0, "FAILED", "INVALID_LOAD_DATE", ""
    file_metadata = (object_path, name, match[1].lower(), match[2].upper(), match[3])
    records = parse_csv(text)
    if not records or any(len(record) > len(records[0]) for record in records):
        return *file_metadata, 0, 0, "FAILED", "FILE_READ_ERROR", ""
    source = SOURCES_BY_NAME[file_metadata[2]]
    header = _normalize_column_names(records[0])
    errors = _join_matching_codes(
        DUPLICATE_COLUMNS=len(set(header)) < len(header),
        MISSING_MANDATORY_COLUMNS=set(source.mandatory) - set(header),
        EMPTY_DATAFRAME=not records[1:],
        ROW_COUNT_LESS_THAN_1=not records[1:],
    )
    warnings = _join_matching_codes(
        ALLOWED_SCHEMA_DRIFT_COLUMNS=set(header) & set(source.optional),
        UNEXPECTED_EXTRA_COLUMNS=set(header) - set(source.columns),
    )
    return (
        *file_metadata,
        len(records) - 1,
        len(header),
        "FAILED" if errors else "PASSED",
        errors,
        warnings,
    )


def expected_column_findings(object_path: str, text: str) -> list[tuple]:
    """Return the expected column-level errors and warnings for a file."""
    _, _, entity, _, _, _, column_count, status, _, _ = validate(object_path, text)
    if not column_count:
        return []
    source = SOURCES_BY_NAME[entity]
    header = Counter(_normalize_column_names(parse_csv(text)[0]))
    columns_by_code = {
        ("ERROR", "DUPLICATE_COLUMNS"): [name for name in header if header[name] > 1],
        ("ERROR", "MISSING_MANDATORY_COLUMNS"): set(source.mandatory) - set(header),
        ("WARNING", "ALLOWED_SCHEMA_DRIFT_COLUMNS"): set(header) & set(source.optional),
        ("WARNING", "UNEXPECTED_EXTRA_COLUMNS"): set(header) - set(source.columns),
    }
    return [
        (object_path, entity, status, *code, name, header[name])
        for code in columns_by_code
        for name in columns_by_code[code]
    ]


def load(object_path: str, text: str, already_loaded: bool = False) -> LoadResult:
    """Return the expected result of loading a file."""
    source_name = object_path.rpartition("/")[2].partition("_")[0].lower()
    lines = re.split(r"\r?\n", text)
    header = _normalize_column_names(lines[0].split(","))
    parsed = [parse_csv(line) for line in lines[1:] if line]
    source = SOURCES_BY_NAME.get(source_name)
    load_checks = [
        ("SKIPPED", "UNKNOWN_SOURCE", source is None),
        ("SKIPPED", "ALREADY_PROCESSED", already_loaded),
        ("FAILED", "EMPTY_FILE", text == ""),
        ("REJECTED", "DUPLICATE_COLUMNS", len(set(header)) < len(header)),
        (
            "REJECTED",
            "INVALID_COLUMN_NAMES",
            not all(name.isascii() and name.isidentifier() for name in header),
        ),
        (
            "REJECTED",
            "MISSING_MANDATORY_COLUMNS",
            source and set(source.mandatory) - set(header),
        ),
        (
            "FAILED",
            "BAD_RECORD",
            any(line is None or len(line[0]) > len(header) for line in parsed),
        ),
    ]
    for status, reason, applies in load_checks:
        if applies:
            return LoadResult(source_name, status, reason)
    records = [
        {name: value for name, value in zip(header, line[0]) if value}
        for line in parsed
    ]
    return LoadResult(source_name, "SUCCESS", None, header, records)


def load_all(data_dir: str, skip_processed: bool = True) -> dict[str, LoadResult]:
    """Return the expected load result for each CSV file in an extract."""
    entries = read_extract(data_dir, "processed_files") if skip_processed else []
    loaded_paths = {
        entry["gcs_uri"] for entry in entries if entry["status"] == "SUCCESS"
    }
    files = read_incoming_files(data_dir).items()
    return {
        path: load(path, text, path in loaded_paths)
        for path, text in files
        if path.lower().endswith(".csv")
    }


def expected_raw_rows(
    data_dir: str, loads: dict[str, LoadResult]
) -> dict[str, list[Row]]:
    """Return each source's raw rows after successful loads replace existing rows from the same files."""
    tables = {}
    for name, source in SOURCES_BY_NAME.items():
        successful_loads = {
            path: result
            for path, result in loads.items()
            if (result.source_name, result.status) == (name, "SUCCESS")
        }
        retained_rows = [
            row
            for row in read_extract(data_dir, source.raw_table)
            if row["source_file_name"] not in successful_loads
        ]
        tables[name] = retained_rows + [
            row | {"source_file_name": path}
            for path, result in successful_loads.items()
            for row in result.records
        ]
    return tables


def count_rows_per_file(tables: dict[str, list[Row]]) -> Counter:
    return Counter(
        (name, row["source_file_name"]) for name, rows in tables.items() for row in rows
    )


def _normalize_column_names(fields: list[str]) -> list[str]:
    return [name.strip(WHITE_SPACE).lower() for name in fields]


def _join_matching_codes(**conditions: object) -> str:
    return " | ".join(code for code, applies in conditions.items() if applies)
