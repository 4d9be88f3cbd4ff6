"""Tests for SimHash clustering and vantage-point search against a brute-force pairwise reference."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from rainloom.llm import queries, simhash, vantage
from rainloom.llm.components import connected_components
from rainloom.llm.rows import HOT_KEY_THRESHOLD, salted_join
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose


def _reference_simhash(text: str | None) -> int:
    words = corpus.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    return corpus.majority_bits(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def _expected_clusters(rows: list[tuple]) -> Counter:
    fingerprints = [_reference_simhash(text) for _, text in rows]
    clusters = corpus.find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= 2
        ],
    )
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_ids = {
        cluster: min((i for i, value in docs_with_id if value in cluster), default=None)
        for cluster in clusters.values()
    }
    return Counter(
        (doc_id, value, min_ids[clusters[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def _make_fingerprints() -> np.ndarray:
    """Generate random fingerprints, near neighbours for half of them, one dense cluster and a chain."""
    rng = np.random.default_rng(3)

    def make_flip_masks(n_flips: int, n_bits: int, size: int) -> np.ndarray:
        return np.bitwise_xor.reduce(1 << rng.integers(0, n_bits, (n_flips, size)))

    base = rng.integers(-(1 << 63), 1 << 63, 1200)
    neighbours = np.concatenate(
        [
            base[:300] ^ make_flip_masks(2, 64, 300),
            base[300:600] ^ make_flip_masks(3, 64, 300),
        ]
    )
    cluster = base[0] ^ make_flip_masks(4, 18, 900)
    chain = base[1] ^ np.bitwise_xor.accumulate(make_flip_masks(2, 64, 60))
    return np.unique(np.concatenate([base, neighbours, cluster, chain, [0, -1, 1]]))


def _table(spark, fingerprints):
    return create_local_dataframe(
        spark, zip(fingerprints, fingerprints), "node long, fingerprint long"
    )


def _brute_force_pairs(fingerprints: np.ndarray, radius: int) -> list[tuple]:
    within_radius = np.triu(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius,
        1,
    )
    return list(map(tuple, fingerprints[np.argwhere(within_radius)].tolist()))


@pytest.mark.parametrize(("radius", "shard_size"), [(2, 200), (3, 1000), (2, None)])
def test_sharded_near_pair_search_matches_brute_force(spark, radius, shard_size):
    fingerprints = _make_fingerprints()
    result_df = vantage.find_near_pairs(_table(spark, fingerprints), radius, shard_size)
    assert sorted(map(tuple, result_df.collect())) == _brute_force_pairs(
        fingerprints, radius
    )


def test_spanning_edges_preserve_components_with_fewer_rows(spark):
    fingerprints = _make_fingerprints().tolist()
    pairs = _brute_force_pairs(_make_fingerprints(), 2)
    edges = vantage.find_spanning_edges(
        _table(spark, fingerprints), 2, shard_size=1000
    ).collect()
    assert corpus.find_connected_components(
        fingerprints, edges
    ) == corpus.find_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("finishing_links", [100, 10_000])
def test_connected_components_are_labelled_by_minimum_node(spark, finishing_links):
    rng = np.random.default_rng(7)
    chain = rng.permutation(500).tolist()
    random_edges = rng.integers(5000, 5400, (200, 2)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((3000, i) for i in range(1000, 3000)),
        *(e for e in random_edges if e[0] != e[1]),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, edges[0], (9000, 9000)], "a long, b long"
    )
    components = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, min(component)) for node, component in components.items())
    assert sorted(connected_components(edges_df, finishing_links).collect()) == expected


def test_salted_join_preserves_all_hot_key_rows(spark):
    skewed_df = spark.range(5 * HOT_KEY_THRESHOLD).selectExpr(
        "id", "least(id, 3) AS key"
    )
    lookup_df = (
        skewed_df.filter("key > 0")
        .groupBy("key")
        .count()
        .selectExpr("key", "count AS n_rows", "-key AS value")
    )
    actual = Counter(
        row.value
        for row in salted_join(skewed_df, lookup_df, ["key"], "left").collect()
    )
    assert actual == {None: 1, -1: 1, -2: 1, -3: 5 * HOT_KEY_THRESHOLD - 3}


def test_query_matches_brute_force(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.simhash_components(spark, small_tables).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    assert Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in actual
    ) == _expected_clusters(rows)


LONG_TEXT = prose("long", 20_000)
EDGE_CASE_ROWS = [
    *[
        (9, LONG_TEXT),
        (4, corpus.replace_word(LONG_TEXT, 7, "changed")),
        (None, LONG_TEXT.upper()),
    ],
    *[(3, None), (2, ""), (8, " \t\n\x0b")],
    *[
        (5, "Two words"),
        (5, "Two words"),
        (6, "two\r\nWORDS "),
        (5, "É is not lowered"),
        (7, "é is not lowered"),
    ],
    (None, "no\xa0id"),
]


def test_assigns_edge_case_rows_to_expected_clusters(spark):
    actual = simhash.near_duplicates(
        corpus.with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == _expected_clusters(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated = simhash.drop_near_duplicates(
        corpus.with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {
        4: 1,
        2: 1,
        5: 2,
        7: 1,
        None: 1,
    }
    assert corpus.preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).isEmpty()
