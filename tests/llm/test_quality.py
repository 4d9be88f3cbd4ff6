"""Tests for quality metrics against a pure Python reference, and for the risk guarantee of calibrated cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rainloom.llm import quality, queries
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def _binomial_cdf(successes: int, trials: int, probability: float) -> float:
    return sum(
        math.comb(trials, i) * probability**i * (1 - probability) ** (trials - i)
        for i in range(successes + 1)
    )


def _make_text_with_symbols(seed: object, n_symbols: int) -> str:
    return prose(seed, 100) + "#" * n_symbols


def _make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_query_matches_reference_counts_and_keeps_good_documents(
    spark, tables, document_table, stored_plans
):
    actual = queries.quality_verdicts(spark, tables).collect()
    expected = Counter(
        (row.doc_id, *_expected_counts(row.text)) for row in document_table.itertuples()
    )
    assert (
        Counter((row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in actual)
        == expected
    )
    assert not any(row.kept and row.base_failed for row in actual)
    labels = dict(
        spark.read.parquet(f"{tables}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    kept_by_label = [
        [
            row.kept
            for row in actual
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert sum(kept_by_label[1]) >= 0.98 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.6 * len(kept_by_label[0])
    assert stored_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in stored_plans
    )


@pytest.mark.parametrize(("successes", "trials"), [(0, 59), (3, 100), (40, 1000)])
def test_binomial_upper_bound_is_exact(spark, successes, trials):
    counts = F.lit(successes), F.lit(trials)
    stat_columns = quality.binomial_cdf(
        *counts, F.lit(0.05)
    ), quality.binomial_upper_bound(*counts, 0.01)
    cdf, upper_bound = spark.range(1).select(*stat_columns).first()
    assert cdf == pytest.approx(_binomial_cdf(successes, trials, 0.05))
    assert _binomial_cdf(successes, trials, upper_bound) == pytest.approx(0.01)


def test_calibrates_cutoffs_per_stratum_within_risk_limit(spark):
    rng = random.Random(2)
    # Good code has many symbols. Bad documents outnumber and overlap the good ones, so the risk constraint is binding.
    symbol_ranges = {
        ("prose", 1): (0, 10),
        ("prose", 0): (5, 30),
        ("code", 1): (20, 90),
        ("code", 0): (50, 190),
    }
    cases = [
        (*key, rng.randint(*bounds))
        for key, bounds in symbol_ranges.items()
        for _ in range(800 if key[1] else 1600)
    ]
    docs = make_documents(
        spark,
        [
            (i, _make_text_with_symbols(i, count), lang)
            for i, (lang, _, count) in enumerate(cases)
        ],
    )
    metrics = quality.compute_quality_metrics(docs)
    calibration_labels = _make_labels(
        spark, [(i, case[1]) for i, case in enumerate(cases) if i % 2]
    )
    cutoffs = quality.calibrate_cutoffs(metrics, calibration_labels, risk=0.2)
    by_lang = {row.stratum: row for row in cutoffs.collect()}
    assert (
        by_lang['{"lang":"code"}'].symbols_cutoff
        > 5 * by_lang['{"lang":"prose"}'].symbols_cutoff
    )
    for row in by_lang.values():
        assert (
            row.risk_bound <= 0.2
            and _binomial_cdf(row.good_rejected, row.n_good, 0.2) <= 0.05 / 2
        )
    rejected_test_rows = (
        quality.apply_cutoffs(metrics, cutoffs)
        .filter("doc.id % 2 = 0 AND NOT kept")
        .select("doc.id")
        .collect()
    )
    n_rejected = Counter(cases[row.id][:2] for row in rejected_test_rows)
    assert all(
        n_rejected[lang, 1] <= 0.2 * 400 and n_rejected[lang, 0] >= 0.6 * 800
        for lang in ("prose", "code")
    )


@pytest.mark.parametrize(
    ("other_strata", "copies", "certified"),
    [(0, 1, True), (1, 1, False), (0, 2, False)],
)
def test_extra_strata_or_duplicate_texts_require_more_labels(
    spark, other_strata, copies, certified
):
    # With no false rejections, 59 good texts is the minimum to certify a 5% risk at 95% confidence.
    rows = [(i, prose(i // copies, 60), None) for i in range(59)] + [
        (60, prose("fr", 60), "fr")
    ] * other_strata
    metrics = quality.compute_quality_metrics(make_documents(spark, rows))
    assert (
        quality.calibrate_cutoffs(
            metrics, _make_labels(spark, [(row[0], 1) for row in rows])
        ).isEmpty()
        != certified
    )


def test_handles_edge_cases(spark):
    repeated_text = prose("half", 15)
    texts = [
        None,
        "",
        "a",
        "a a a",
        "a a a a",
        "x\n \nx\r\nx\n \n",
        "😀 é\xa0<>",
        "a b c " * 30_000,
    ]
    texts += [prose(1, 49), prose(2, 50)]
    texts += [
        f"{repeated_text} {prose(3, 30)} {repeated_text}",
        f"{repeated_text} {prose(3, 29)} {repeated_text}",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, "short"), (None, texts[9], None)]
    docs = corpus.with_conflicting_columns(make_documents(spark, rows))
    labels = corpus.with_conflicting_columns(
        _make_labels(spark, [(9, 1), (9, 0), (None, 1), (10, None)])
    )
    actual = quality.assess_quality(docs, labels).collect()
    expected = Counter((row[0], *_expected_counts(row[1])) for row in rows)
    assert (
        Counter((row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in actual)
        == expected
    )
    filtered = quality.drop_low_quality(docs, labels).collect()
    assert Counter(row.doc_id for row in filtered) == {
        9: 2,
        10: 1,
        None: 1,
    } and corpus.preserves_conflicting_columns(filtered)
    assert quality.assess_quality(
        make_documents(spark, []), _make_labels(spark, [])
    ).isEmpty()
