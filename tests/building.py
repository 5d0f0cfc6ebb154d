"""Builders for test rows, files and extracts. All names, addresses and malformed text are synthetic."""

import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.registry import SOURCES, SOURCES_BY_NAME, WALK_IN_CUSTOMER
from tillhouse.sources.catalog import TABLES

Row = dict[str, Any]

LOADED = datetime(2026, 3, 1, 20, 30, tzinfo=UTC)
EARLIER = datetime(2026, 2, 1, 20, 30, tzinfo=UTC)

# Broadcast thresholds that make Spark plan joins on small tables as if they were large.
BROADCAST_DISABLED = "-1"
KEYS_ONLY_BROADCAST_THRESHOLD = "5k"

_EXTRACT_COLUMNS = {
    "incoming_files": "object_path string, updated_at timestamp, content string",
    **{
        name: TABLES[name].columns
        for name in ("dq_rule_thresholds", "processed_files", "load_audit_log")
    },
    **{source.raw_table: TABLES[source.raw_table].columns for source in SOURCES},
    **{
        source.history_table: TABLES[source.history_table].columns.replace(
            "pipeline_run_id string, ", ""
        )
        for source in SOURCES
    },
}

_LOAD_METADATA = {
    "load_type": "DELTA",
    "source_file_name": "f.csv",
    "batch_id": "b",
    "load_timestamp": LOADED,
}
_COLUMN_PARSERS = {
    "quantity": int,
    "created_date": date.fromisoformat,
    "sale_date": date.fromisoformat,
} | dict.fromkeys(
    ("price", "unit_price", "discount_amount", "tax_amount", "sale_amount"), Decimal
)


def _make_row_factory(key_column: str, **defaults: str) -> Callable[..., Row]:
    def make_row(
        business_id: str | None, run_id: str | None = "r1", **overrides: Any
    ) -> Row:
        return {
            key_column: business_id,
            **defaults,
            **_LOAD_METADATA,
            "pipeline_run_id": run_id,
            **overrides,
        }

    return make_row


# Each factory builds a raw row whose defaults pass every data quality rule.
make_customer = _make_row_factory(
    "customer_id",
    customer_name="Ada",
    email="ada@post.example",
    city="Ely",
    state="Fens",
    created_date="2026-01-05",
)
make_product = _make_row_factory(
    "product_id",
    product_name="Tea",
    category="Drinks",
    brand="Leaf",
    price="10.00",
    created_date="2026-01-05",
)
make_store = _make_row_factory(
    "store_id",
    store_name="Corner",
    city="Ely",
    state="Fens",
    region="East",
    created_date="2026-01-05",
)
make_sale = _make_row_factory(
    "order_id",
    customer_id="C1",
    product_id="P1",
    store_id="S1",
    quantity="2",
    unit_price="10.00",
    discount_amount="0",
    tax_amount="1.00",
    sale_amount="21.00",
    sale_date="2026-03-01",
    payment_method="CARD",
)


def in_history(raw_row: Row) -> Row:
    """Convert a raw row to the history row that an earlier merge would have written."""
    typed_row = {
        name: (
            _COLUMN_PARSERS[name](value)
            if name in _COLUMN_PARSERS and value is not None
            else value
        )
        for name, value in raw_row.items()
    }
    return {**typed_row, "history_created_at": EARLIER, "history_updated_at": EARLIER}


def make_raw_masters(*run_ids: str) -> dict[str, list[Row]]:
    """Build raw tables with the master data that a default ``make_sale`` row references, once per run."""
    run_ids = run_ids or ("r1",)
    return {
        "customers_raw": [make_customer("C1", run_id) for run_id in run_ids],
        "products_raw": [make_product("P1", run_id) for run_id in run_ids],
        "stores_raw": [make_store("S1", run_id) for run_id in run_ids],
    }


def make_history_masters() -> dict[str, list[Row]]:
    """Build history tables with the master data that a default ``make_sale`` row references."""
    return {
        name.replace("_raw", "_history"): list(map(in_history, rows))
        for name, rows in make_raw_masters().items()
    }


def make_threshold(
    source_name: str,
    rule_name: str,
    warning_pct: str,
    failure_pct: str,
    max_failures: int | None = None,
    **overrides: Any,
) -> Row:
    return {
        "source_name": source_name,
        "rule_name": rule_name,
        "severity": "HIGH",
        "warning_percentage": Decimal(warning_pct),
        "failure_percentage": Decimal(failure_pct),
        "max_failed_records": max_failures,
        "active_flag": True,
        "created_at": EARLIER,
        "updated_at": EARLIER,
        **overrides,
    }


def make_csv(source_name: str, *rows: Row, extra: tuple[str, ...] = ()) -> str:
    """Build CSV text with the source's mandatory columns plus the ``extra`` columns."""
    columns = (*SOURCES_BY_NAME[source_name].mandatory, *extra)
    lines = [columns, *([row.get(column) or "" for column in columns] for row in rows)]
    return "".join(",".join(line) + "\n" for line in lines)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for object_path, content in files.items():
        (folder / object_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / object_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_df(spark: SparkSession, rows: list[Row], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    )


def write_extract(folder: Path, **tables: list[Row]) -> str:
    """Write the given rows as a Parquet extract. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in _EXTRACT_COLUMNS.items():
        pq.write_table(
            _to_arrow_table(tables.pop(name, []), schema_ddl),
            folder / f"{name}.parquet",
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def read_extract(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def _to_arrow_table(rows: list[Row], schema_ddl: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))


_BLANKS = [None, "", " ", "\t", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"]
_RUNS = ["r1", "r2", "r3", "r4", "r5"]
_TIMES = [
    LOADED,
    LOADED + timedelta(hours=3, minutes=30),
    LOADED + timedelta(days=2),
    EARLIER,
]
_DAYS = [
    "2025-12-29",
    "2026-01-31",
    "2026-02-01",
    "2026-02-09",
    "2026-03-01",
    "2026-03-02",
    "2026-04-07",
]
_NUMBERS = ["10.00", "10", "0.005", "21.004999999", "1234567.123456789"]
_EDGE_CASE_NUMBERS = [
    *_BLANKS,
    "0",
    "-5",
    " 10\t",
    "1e1",
    "+.5",
    "5.",
    "1,249.00",
    "NaN",
    "1e40",
    "0.0000000004",
    "١٢",
]
_EDGE_CASE_DAYS = [
    *_BLANKS,
    "2026-3-1",
    " 2026-03-01\t",
    "2026-04-08",
    "2026-02-30",
    "2026-03",
    "2026-03-01 10:00:00",
]
_EDGE_CASE_TEXTS = [
    *_BLANKS,
    " Ada",
    "ada",
    "Žofie",
    "\N{GRINNING FACE}x",
    "\N{FULLWIDTH TILDE}",
    "x" * 3000,
]

# Maps each column to (valid values, edge-case values).
_CHOICES = {
    "customer_id": (
        [*(f"C{n}" for n in range(30)), WALK_IN_CUSTOMER],
        [*_BLANKS, " C1", "c1"],
    ),
    "product_id": ([f"P{n}" for n in range(14)], [*_BLANKS, "P1 "]),
    "store_id": ([f"S{n}" for n in range(7)], [*_BLANKS, "s1"]),
    "order_id": ([f"O{n}" for n in range(300)], [*_BLANKS, "O1 "]),
    "email": (
        [f"user{n}@post.example" for n in range(400)],
        [
            *_BLANKS,
            " USER1@Post.Example",
            "user1@post.example",
            "@post.example",
            "a@b@c",
            "@@",
            "none",
            "a\nb@c.de",
        ],
    ),
    "region": (["East", " north", "SOUTH"], [*_BLANKS, "Middle"]),
    "payment_method": (["CARD", "upi", " UPI"], [*_BLANKS, "BARTER"]),
    "load_type": (["DELTA", "FULL", " full"], [*_BLANKS, "PART"]),
    "quantity": (["1", "2", "3"], [*_BLANKS, "0", "-1", "+2", " 2 ", "2.0", "9" * 20]),
    "source_file_name": (["a.csv", "b.csv"], _BLANKS),
    "batch_id": (["b1", "b2"], _BLANKS),
    "pipeline_run_id": (_RUNS, [None]),
    "load_timestamp": (_TIMES, [None]),
    **dict.fromkeys(("created_date", "sale_date"), (_DAYS, _EDGE_CASE_DAYS)),
    **{
        name: (_NUMBERS, _EDGE_CASE_NUMBERS)
        for name, parser in _COLUMN_PARSERS.items()
        if parser is Decimal
    },
}


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate all extract tables from low-cardinality values, so duplicate IDs and sort key ties are common."""
    rng = random.Random(seed)

    def sample_raw_value(column: str) -> Any:
        valid_values, edge_cases = _CHOICES.get(
            column, (["Ada", "Bo"], _EDGE_CASE_TEXTS)
        )
        return rng.choice(edge_cases if rng.random() < 0.06 else valid_values)

    def sample_history_value(column: str) -> Any:
        if column not in _COLUMN_PARSERS:
            return sample_raw_value(column)
        edge_cases = [None] if column.endswith("_date") else [None, "0", "-5"]
        return rng.choice(edge_cases if rng.random() < 0.06 else _CHOICES[column][0])

    tables = {}
    for source, row_count in zip(SOURCES, (120, 60, 40, 900)):
        columns = (*source.columns, *_LOAD_METADATA, "pipeline_run_id")
        rows = [
            {column: sample_raw_value(column) for column in columns}
            for _ in range(row_count)
        ]
        near_duplicates = [
            row | {(column := rng.choice(columns)): sample_raw_value(column)}
            for row in rows[: row_count // 3]
        ]
        tables[source.raw_table] = rows + rows[: row_count // 10] + near_duplicates
        ids = [*_CHOICES[source.key][0][2:], " ", "only in history"]
        tables[source.history_table] = [
            in_history(
                {column: sample_history_value(column) for column in columns}
                | {source.key: business_id}
            )
            for business_id in rng.sample(ids, len(ids) * 5 // 6)
        ]
    tables["stores_raw"] = [
        row for row in tables["stores_raw"] if row["pipeline_run_id"] != "r2"
    ]
    tables["sales_raw"] += [
        make_sale("O1", "r3", customer_id="never delivered"),
        make_sale("O2", "r0"),
    ]
    tables["dq_rule_thresholds"] = [
        make_threshold("sales", "DUPLICATE_ORDER_ID", "10", "90"),
        make_threshold("sales", "INVALID_QUANTITY", "4", "50", 15),
        make_threshold("sales", "INVALID_SALE", "0", "0", 0),
        make_threshold("sales", "INVALID_STORE_FK", "0", "0", active_flag=False),
        make_threshold("customers", "INVALID_EMAIL_FORMAT", "0", "50", 100),
        make_threshold("stores", "INVALID_REGION", "10", "80"),
        make_threshold("Stores", "INVALID_REGION", "0", "0"),
    ]
    return tables | _generate_edge_case_deliveries(rng)


def _generate_edge_case_deliveries(rng: random.Random) -> dict[str, list[Row]]:
    files = {
        f"in/{index}/{name}": text
        for index in range(160)
        for name, text in [_generate_edge_case_file(rng)]
    }
    files |= {
        "in/0/": "",
        "a.csv": "",
        "in//../sales_full_20260401.csv": make_csv("sales", make_sale("O1")),
    }
    statuses = ["SUCCESS", "FAILED", "REJECTED", "success"]
    paths = [*rng.sample(sorted(files), 20), "a.csv", "b.csv"]
    processed_files, audit_events = [], []
    for index in range(60):
        common_fields = {
            "source_name": rng.choice(["sales", "stores"]),
            "target_table": "t",
            "row_count": rng.randrange(3),
        }
        entry = {
            "file_name": "f",
            "gcs_uri": rng.choice(paths),
            "batch_id": f"b{rng.randrange(4)}",
        }
        processed_files.append(
            common_fields
            | entry
            | {
                "status": rng.choice(statuses),
                "processed_timestamp": rng.choice(_TIMES),
            }
        )
        attempt = {
            "source_file_name": rng.choice(paths),
            "load_start_time": rng.choice(_TIMES),
        }
        for step, status in enumerate(
            ["STARTED", *rng.choices(statuses, k=rng.randrange(3))]
        ):
            end_time = rng.choice(
                [None, LOADED + timedelta(days=3, microseconds=rng.randrange(2))]
            )
            event = {
                "audit_id": f"a{index}-{step}",
                "status": status,
                "load_end_time": end_time,
                "rows_loaded": step,
            }
            audit_events.append(common_fields | attempt | event)
    return {
        "incoming_files": [
            {"object_path": path, "updated_at": LOADED, "content": text}
            for path, text in files.items()
        ],
        "processed_files": processed_files + processed_files[:9],
        "load_audit_log": audit_events + audit_events[:9],
    }


def _generate_edge_case_file(rng: random.Random) -> tuple[str, str]:
    def maybe_inject(
        edge_cases: list[Any], default: Any, probability: float = 0.15
    ) -> Any:
        return rng.choice(edge_cases) if rng.random() < probability else default

    source = rng.choice(SOURCES)
    name = f"{source.name}_delta_{maybe_inject(['20260230', '00000101', '20260407'], '20260401')}.csv"
    name = maybe_inject(
        [
            name.upper(),
            f"{name}.gz",
            f"_{name}",
            f"{source.name}_20260401.csv",
            "sales_a b:%41*.csv",
        ],
        name,
    )
    header = [
        *source.mandatory,
        *rng.sample([*source.optional, "select", "note", "batch_id"], rng.randrange(3)),
    ]
    rng.shuffle(header)
    header[0] = maybe_inject(
        [f" {header[0].upper()}\t", f'"{header[0]}"', header[1], "", '"a,\nb"'],
        header[0],
        0.25,
    )
    header += maybe_inject([["9lives"], [""]], [], 0.05)
    edge_case_fields = [
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"a"b"c',
        'a"b',
        ' "a"',
        '""""',
        "é",
        " x ",
    ]
    lines = [*maybe_inject([[""]], [], 0.05), ",".join(header)]
    for _ in range(rng.randrange(4)):
        field_count = maybe_inject([0, 1, 3, len(header) + 1], len(header))
        lines.append(
            ",".join(
                maybe_inject(
                    ['"open', '"a\nb"', '"a""'],
                    maybe_inject(edge_case_fields, "v"),
                    0.01,
                )
                for _ in range(field_count)
            )
        )
    line_end = rng.choice(["\n", "\r\n"])
    return name, maybe_inject(
        ["", "\n\r\n"], line_end.join(lines) + rng.choice(["", line_end]), 0.05
    )
