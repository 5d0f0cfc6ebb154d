"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, sha2, substring, unhex

from tillhouse.llm.corpus import (
    filter_by_keys,
    row_key,
    steps,
    text_or_empty,
    with_group_stats,
)
from tillhouse.sources.scratch import materialize


def find_exact_duplicates(documents: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key`` for each document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space, without trimming.
    The smallest id in each group is kept. Null and empty texts form one group. A duplicated row counts twice in
    ``group_size``, and rows that tie for the smallest id are all marked ``kept``.

    The group hash is the first ``hash_bytes`` bytes of the SHA-256. A shorter hash is slower but gives the same result.
    """
    texts = documents.select(row_key().alias("key"), "text")
    digest = unhex(sha2(_normalised_text(), 256)).alias("digest")
    group_hash = substring("digest", 1, hash_bytes).alias("hash")
    with steps(documents) as stage:
        digests = stage(texts.select("key", digest))
        groups = stage(with_group_stats(digests.select("*", group_hash), "hash"))

        # Compare only texts that share a hash. Each task deduplicates its texts before the shuffle.
        candidates = texts.join(
            groups.filter("group_size > 1").select("key", "hash").distinct(), "key"
        )
        candidates = candidates.select(
            "key", "hash", digest, _normalised_text().alias("content")
        )
        distinct_texts = candidates.select("hash", "content").distinct()
        collisions = stage(distinct_texts.groupBy("hash").count().filter("count > 1"))
        if not collisions.isEmpty():
            colliding_texts = candidates.join(collisions, "hash", "left_semi")
            resolved_groups = with_group_stats(
                stage(colliding_texts), "hash", "content"
            ).drop("content")
            groups = groups.join(collisions, "hash", "left_anti").unionByName(
                resolved_groups
            )

        return materialize(
            groups.selectExpr(
                "key.doc_id",
                "first_id AS keep_id",
                "group_size",
                "key.doc_id <=> first_id AS kept",
                "lower(hex(digest)) AS text_sha256",
                "key",
            )
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by ``find_exact_duplicates``, unchanged. Duplicate rows appear once."""
    return filter_by_keys(documents, find_exact_duplicates(documents).filter("kept"))


def _normalised_text() -> Column:
    # Match every whitespace run except a single space, which is by far the most common and needs no replacement.
    return regexp_replace(text_or_empty(), r"[\x09-\x0D]\s*| \s+", " ").cast("binary")
