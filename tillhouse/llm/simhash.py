"""Near-duplicate detection using 64-bit SimHash and multi-index hashing.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two fingerprints
within ``d`` bits are within ``d // 2`` bits in their low half, or else within ``(d - 1) // 2`` bits in their high half.
Each half is therefore indexed and probed with a small Hamming ball, and candidates are filtered on the full distance.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    shiftrightunsigned,
)

from tillhouse.llm.corpus import (
    filter_by_keys,
    row_key,
    steps,
    text_or_empty,
    with_group_stats,
)
from tillhouse.llm.tasks import with_computed_columns
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import materialize, releasing_scratch

_SEED = 42
_SEGMENT_BITS = 32
# Hamming balls grow about eightfold with each additional bit of distance.
_MAX_HAMMING_DISTANCE = 4
_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near duplicates. Return ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and ``key`` per document.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id in the component.
    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle; a null text or one with no words has fingerprint 0. Tied bit votes resolve to 0. Duplicate rows get
    identical results. Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    hashed = with_computed_columns(
        texts,
        col("text"),
        partial(_fingerprints, words=shingle_words),
        "fingerprint bigint",
    )
    with steps(documents) as step:
        fingerprints = step(hashed.drop("text"))
        with releasing_scratch():
            edges = find_hamming_pairs(
                materialize(fingerprints.select("fingerprint").distinct()), max_distance
            )
            components = connected_components(
                edges, "fingerprint", "other"
            ).withColumnRenamed("node", "fingerprint")
            # The right side is unique on the join key, so AQE can split partitions skewed by a frequent fingerprint.
            clustered = fingerprints.join(components, "fingerprint", "left")
            clustered = step(
                clustered.withColumn("component", coalesce("component", "fingerprint"))
            )
        with_stats = with_group_stats(clustered, "component")
        return materialize(
            with_stats.selectExpr(
                "key.doc_id", "fingerprint", "first_id AS component_id", "key"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component. Duplicate rows are kept once."""
    components = find_near_duplicates(documents, shingle_words, max_distance)
    return filter_by_keys(documents, components.filter("doc_id <=> component_id"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int | None = None
) -> DataFrame:
    """Return each pair (``fingerprint``, ``other``) of distinct fingerprints within ``max_distance``, at least once.

    Buckets larger than ``skew_threshold`` use exact neighbour lookups instead of pairwise comparison. The threshold
    defaults to the size at which lookups become cheaper. It bounds the work per fingerprint and never changes results.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    if skew_threshold is None:
        skew_threshold = sum(
            comb(_SEGMENT_BITS, bits) for bits in range(max_distance + 1)
        )
    fingerprint = col("fingerprint")
    other = col("other")
    buckets = array(_bucket(fingerprint, 0), _bucket(fingerprint, 1))
    index = fingerprints.select(
        fingerprint, posexplode(buckets).alias("segment", "bucket")
    )
    hot_buckets = materialize(
        index.groupBy("bucket").count().filter(col("count") > skew_threshold)
    )

    probe_masks = array(
        _hamming_ball_masks(max_distance // 2),
        _hamming_ball_masks((max_distance - 1) // 2),
    )
    flips = index.select("*", explode(probe_masks[col("segment")]).alias("flip"))
    probe_bucket = col("bucket").bitwiseXOR(col("flip"))
    # Pairs are symmetric, so only probe from the higher bucket to the lower one.
    probes = flips.filter(probe_bucket <= col("bucket")).withColumn(
        "bucket", probe_bucket
    )

    unskewed_index = index.join(hot_buckets, "bucket", "left_anti").select(
        "bucket", fingerprint.alias("other")
    )
    candidates = probes.join(unskewed_index, "bucket").select(fingerprint, other)
    if not hot_buckets.isEmpty():
        # Near duplicates of one text skew a few buckets. Avoid a pairwise join by enumerating the other segment's
        # Hamming ball for the remaining distance. This yields full fingerprints, each matching at most one row.
        other_masks = array(*map(_hamming_ball_masks, range(max_distance + 1)))[
            max_distance - bit_count("flip")
        ]
        expanded = probes.join(hot_buckets, "bucket", "left_semi").select(
            "*", explode(other_masks).alias("rest")
        )
        mask_sql = f"shiftleft(flip, {_SEGMENT_BITS} * segment) | shiftleft(rest, {_SEGMENT_BITS} * (1 - segment))"
        lookups = expanded.selectExpr(
            "fingerprint", f"fingerprint ^ ({mask_sql}) AS other"
        )
        candidates = candidates.unionByName(
            lookups.join(fingerprints.toDF("other"), "other", "left_semi")
        )
    return candidates.filter(
        bit_count(fingerprint.bitwiseXOR(other)).between(1, max_distance)
    )


def _fingerprints(texts: pa.Array, words: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        tokens = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(tokens, offset, None)
                    for offset in range(min(words, len(tokens)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * votes > len(hashes)
    return [np.packbits(majority_bits).view("<i8")]


def _bucket(fingerprint: Column, segment: int) -> Column:
    """Return the bucket key: one half of the fingerprint, with the segment index in the high bits."""
    half = shiftrightunsigned(fingerprint, _SEGMENT_BITS * segment).bitwiseAND(
        (1 << _SEGMENT_BITS) - 1
    )
    return half.bitwiseOR(segment << _SEGMENT_BITS)


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all segment bitmasks with at most ``radius`` bits set."""
    bit_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    )
    masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_positions)
    return expr(f"CAST(array({masks}) AS ARRAY<BIGINT>)")
