"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = {
    "en": "th he in er an re on at en nd st ing".split(),
    "de": "sch ung ei ch ge ü ä keit ver zu ach pf".split(),
    "fi": "kka ssa ää lla uu ko mi ja yy tta vi oi".split(),
}
_STOP_WORDS = {
    "en": "the of and to a".split(),
    "de": "der die und von".split(),
    "fi": "ja on ei".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "two\twords",
    " two words ",
    "12345 !!! ???",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x",
    "no break   and  em　\n\nspace  x\x85 \x1c y",
    "中文没有空格。日本語 한국어 😀😀 🧑‍🚀 \U0010ffff �",
    "nul\x00byte \x00 and ▁sign ▁▁ x▁ y",
    "<s> <unk></s> a<|endoftext|>b \n\n<|endoftext|>  <|startoftext|> <0x41>",
    "it's I'LL don't 's\r\n};\r\n\r\r\n    indented\n\n\n" + " " * 37 + "far",
    "- a\n- a\n\n \n* b...\n• c…\n- a\r\n#tag <b>&amp;</b> 5% $3 a|b",
    "a b c a b c a b d A b c",
    "a" * 700,
    "ab " * 300,
]


def prose(seed: int, words: int = 120, language: str = "en") -> str:
    """Generate sentences of synthetic words mixed with real stop words."""
    rng = random.Random(f"{language}{seed}")

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS[language])
        return "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def make_edge_case_rows() -> Rows:
    """Build rows covering edge-case texts, prose, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows: Rows = list(
        enumerate([*EDGE_CASE_TEXTS, *map(prose, range(8)), prose(99, 40_000)])
    )
    return [
        *rows,
        *[(100, prose(20))] * 2,
        (101, prose(21)),
        (101, prose(22)),
        (None, prose(0)),
        (None, "x"),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Rows,
    conflicting_columns: Iterable[str] = (),
    partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame with extra string columns that deliberately collide with operator column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (
        "key",
        "document",
        "original",
        "place",
        "count",
        "odd.name",
        *conflicting_columns,
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit("mine") for name in extra_columns})
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_after_last_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def read_document_rows(data_dir: str) -> Rows:
    """Read (doc_id, text) rows from ``documents.parquet`` in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
