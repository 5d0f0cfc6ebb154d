import random
import re
import string

import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicates,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_simhash_dedup(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = []
    for value in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any((value ^ other).bit_count() <= 2 for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{value}.union(*adjacent)]
    for component in components:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{value:016x}", component_id) for doc_id, value in members
        )


def test_simhash_dedup_query_matches_reference(spark, sample_dir):
    assert_same_rows(
        collect_tuples(queries.simhash_dedup(spark, sample_dir)),
        reference_simhash_dedup(read_document_rows(sample_dir)),
    )


def test_edge_cases_and_transitive_near_duplicates_match_reference(spark):
    words = prose(7, 900).split()
    rows = make_edge_case_rows() + [
        (1000 - size, " ".join(words[:size])) for size in range(700, 800)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, ["fingerprint", "component"])
    )
    result_df = result_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )
    assert_same_rows(collect_tuples(result_df), reference_simhash_dedup(rows))


@pytest.mark.parametrize(
    "distance, crowded_above",
    [(0, None), (1, 2), (2, None), (2, 3), (3, None), (3, 10)],
)
def test_finds_all_hamming_pairs_regardless_of_bucket_skew(
    spark, distance, crowded_above
):
    rng = random.Random(distance)
    bit_masks = [1 << bit for bit in (0, 1, 7, 30, 31, 32, 33, 50, 62)] + [-(1 << 63)]
    centres = (0, -1, rng.getrandbits(63))
    values = {
        centre ^ sum(rng.sample(bit_masks, rng.randint(0, 4)))
        for centre in centres
        for _ in range(90)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    actual = {
        frozenset(pair)
        for pair in collect_tuples(
            find_hamming_pairs(fingerprints_df, distance, crowded_above)
        )
    }
    hamming_distances = {
        frozenset((left, right)): ((left ^ right) % (1 << 64)).bit_count()
        for left in values
        for right in values
    }
    assert actual == {
        pair
        for pair, pair_distance in hamming_distances.items()
        if 1 <= pair_distance <= distance
    }


def test_drop_near_duplicates_keeps_min_id_per_component(spark):
    text = prose(1, 3000)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (9, text + " more"),
        (7, prose(2)),
        (8, None),
        (6, " "),
    ]
    assert collect_tuples(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "key"
    ) == [(2, "mine"), (6, "mine"), (7, "mine")]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
