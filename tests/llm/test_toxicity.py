"""Tests for the toxicity classifier on held-out documents."""

import random
import zlib

import pandas as pd
import pytest

from rainloom.llm import queries
from rainloom.llm.toxicity import fit_toxicity, score_toxicity
from rainloom.sources.tables import create_local_dataframe
from tests.learning_data import roc_auc
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobnak", "snivelwump", "blarghead")
VOCABULARY = prose("vocabulary", 400).split()


def _make_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(30, 300)) + rng.choices(
        INSULTS, k=rng.randint(2, 4) * toxic
    )
    return " ".join(rng.sample(words, len(words)))


def _make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(i, _make_text(i, i % 4 == 0)) for i in range(200)] + [
        (200, None),
        (None, "no id"),
        (1, _make_text(1, False)),
    ]
    # Add many near-duplicates of one toxic text that contains a rare, harmless word.
    rows += [(i, f"{_make_text(0, True)} marmalade {i}") for i in range(300, 380, 4)]
    labels = [
        (doc_id, int(doc_id % 4 == 0 and doc_id != 200))
        for doc_id, _ in rows
        if doc_id is not None
    ]
    labels += [(None, 1), (5, None), (999, 1)]
    return corpus.with_conflicting_columns(make_documents(spark, rows)), _make_labels(
        spark, labels
    )


def test_holdout_meets_auc_recall_and_false_positive_thresholds(spark, large_tables):
    scored = queries.toxicity_scores(spark, large_tables).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_tables}/labels.parquet")
    )
    assert roc_auc(holdout.toxic, holdout.score) >= 0.95
    assert (
        holdout.predicted[holdout.toxic == 1].mean() >= 0.85
        and holdout.predicted[holdout.toxic == 0].mean() <= 0.02
    )


def test_scores_edge_case_rows_using_full_text(spark, training):
    clean = _make_text(500, False)
    toxic_at_end = " ".join(
        [*VOCABULARY * 30, *(_make_text(i, True) for i in range(600, 620))]
    )
    texts = [
        None,
        "",
        clean,
        clean,
        f"marmalade {clean} marmalade",
        _make_text(501, True).upper(),
        toxic_at_end,
    ]
    docs = corpus.with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    actual = score_toxicity(docs, fit_toxicity(*training)).collect()
    assert [row.toxicity >= 0.5 for row in actual] == [False] * 5 + [True] * 2
    assert actual[0].toxicity == actual[
        1
    ].toxicity > 0 and corpus.preserves_conflicting_columns(actual)


def test_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    limits = {"rows_per_class": 40, "chars_per_class": 30_000}
    assert fit_toxicity(docs, labels, **limits) == fit_toxicity(
        docs.repartition(5), labels.repartition(3), **limits
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(0, 1), (1, 0), (2, 0)]])
def test_returns_valid_scores_with_insufficient_labels(spark, training, labels):
    model = fit_toxicity(training[0], _make_labels(spark, labels))
    assert (
        0
        <= score_toxicity(make_documents(spark, [(1, _make_text(7, False))]), model)
        .first()
        .toxicity
        <= 1
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
