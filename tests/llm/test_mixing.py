"""Tests for source mixing: target sizes against a water-filling reference, and Pareto sampling properties."""

import random
from collections import Counter

import numpy as np
import pytest

from rainloom.llm import mixing, queries
from tests.llm import corpus
from tests.llm.corpus import make_documents, split_words


def _compute_target_sizes(sizes: dict, weights: tuple = (5, 2, 1)) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }, {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if level * weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: level * weight for source, weight in uncapped.items()
            }
        uncapped, targets = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }, targets | capped


def test_query_meets_source_targets_within_tolerance(spark, tables, document_table):
    mix = (
        queries.source_mix(spark, tables)
        .toPandas()
        .merge(document_table.fillna({"source": "\uffff"}))
    )
    assert len(mix) == len(document_table) and mix["size"].tolist() == [
        len(split_words(text)) for text in mix.text
    ]
    targets = _compute_target_sizes(mix.groupby("source")["size"].sum().to_dict())
    for source, rows in mix.groupby("source"):
        assert set(rows.source_size) == {rows["size"].sum()} and np.allclose(
            rows.target, targets[source]
        )
        assert abs(rows.taken.sum() - targets[source]) <= min(
            0.05 * targets[source], rows["size"].max()
        )
        sampling_rate = targets[source] / rows["size"].sum()
        assert (
            rows.copies[rows["size"] > 0]
            .between(np.floor(sampling_rate), np.ceil(sampling_rate))
            .all()
        )
    assert (mix.taken == mix.copies * mix["size"]).all()


def test_sample_is_fixed_size_length_weighted_and_independent_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(4)
    # Sizes 64 to 76 fall in the same length bucket.
    docs = make_documents(
        spark, [(i, "w " * rng.choice((64, 76))) for i in range(12_000)]
    )
    plans = (mixing.plan_mix(docs, [1], budget=0.4, seed=seed) for seed in (0, 1))
    first, second = (plan.toPandas().sort_values("doc_id") for plan in plans)
    assert (
        first.copies.sum() == second.copies.sum() == 4800
        and first.copies.tolist() != second.copies.tolist()
    )
    inclusion_rates = (
        first.groupby("size").copies.mean() + second.groupby("size").copies.mean()
    ) / 2
    assert inclusion_rates.tolist() == pytest.approx(
        [0.4 * 64 / 70, 0.4 * 76 / 70], abs=0.012
    )

    monkeypatch.setattr(mixing, "ROWS_PER_BAND", 50_000)
    single_band_plan = (
        mixing.plan_mix(docs.repartition(5), [1], budget=0.4)
        .toPandas()
        .sort_values("doc_id")
    )
    assert single_band_plan.copies.tolist() == first.copies.tolist()


def test_handles_edge_cases_and_capped_sources(spark):
    sizes = {"B": 4, "a": 900, "": 60, "é": 30_000, "😀": 0, "\uffee": 2500, None: 700}
    rows = [
        (i, "w " * size or None, None, source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    rows += [(None, "w", "en", "B"), (None, "w", "en", "B"), (20, "", "en", "B")]
    docs = corpus.with_conflicting_columns(make_documents(spark, rows))
    plan_rows = mixing.plan_mix(docs, (5, 2, 1)).collect()
    targets = _compute_target_sizes(sizes | {"B": 6})
    by_id = {row.doc_id: row for row in plan_rows}
    assert [by_id[i].target for i in range(len(sizes))] == pytest.approx(
        [targets[source] for source in sizes]
    )
    assert len(plan_rows) == len(rows) and (
        by_id[None].copies,
        by_id[20].copies,
        by_id[4].copies,
    ) == (3, 0, 0)

    mixed = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert corpus.preserves_conflicting_columns(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    plan_rows = mixing.plan_mix(make_documents(spark, rows), [1]).collect()
    assert [(row.target, row.taken) for row in plan_rows] == [(0, 0)] * len(rows)
