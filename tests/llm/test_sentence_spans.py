"""Tests for sentence span deduplication against a single-pass, set-based reference."""

import random
from collections import Counter

from rainloom.llm import queries
from rainloom.llm.sentence_spans import remove_repeated_spans, sentence_bounds
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose

PASSAGE = "One is here. Two is there! Is three anywhere?"


def _deduplicate_spans(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_repeated_spans(make_documents(spark, enumerate(texts))).collect()
        )
    ]


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14, see a.org. "Really?!" she said\nHeading\n\n好。再见'
    bounds = sentence_bounds(text)
    sentences = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    assert sentences == [
        "Pi is 3.14, see a.org. ",
        '"Really?!" ',
        "she said\n",
        "Heading\n\n",
        "好。",
        "再见",
    ]


def test_span_deduplication_matches_single_pass_reference(spark):
    rng = random.Random(1)
    texts = [
        rng.choices([f"{prose(i, 3)}." for i in range(9)], k=rng.randint(0, 14))
        for _ in range(80)
    ]
    seen, expected = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            duplicate_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        expected.append(
            " ".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    assert (
        _deduplicate_spans(spark, list(map(" ".join, texts)))
        == expected
        != list(map(" ".join, texts))
    )


def test_preserves_line_breaks_and_repeats_shorter_than_a_span(spark):
    respaced = PASSAGE.replace(" is", "  is")
    texts = [
        PASSAGE,
        f"Mine. {respaced}\nNext line.",
        "Own. One is here. Two is there! Own again.",
    ]
    assert _deduplicate_spans(spark, texts) == [PASSAGE, "Mine.\nNext line.", texts[2]]


def test_removes_single_long_duplicate_sentence(spark):
    long_sentence = prose("sentence", 60) + "."
    assert (
        _deduplicate_spans(spark, [f"A. {long_sentence} B.", f"C. {long_sentence} D."])[
            1
        ]
        == "C. D."
    )


def test_removes_duplicate_passage_not_aligned_to_sentence_boundaries(spark):
    passage = f"{prose(1, 20)}. {prose(2, 10)}. {prose(3, 20)}"
    texts = [
        f"First {passage} one.",
        f"Second {passage} two.",
        f"Third {passage.partition(' ')[2]} three.",
    ]
    assert _deduplicate_spans(spark, texts) == [texts[0], "Second two.", texts[2]]


def test_passage_deduplication_matches_sliding_window_reference(spark):
    rng = random.Random(2)
    word_pool = prose("pool", 900).split()
    starts_by_doc = [rng.choices(range(800), k=3) for _ in range(40)]
    texts = [
        [
            word
            for start in starts
            for word in word_pool[start : start + rng.randint(20, 100)]
        ]
        for starts in starts_by_doc
    ]
    texts += [texts[0], ["to", "fro"] * 30]
    seen, expected = set(), []
    for words in texts:
        duplicate_indices = set()
        for start in range(len(words) - 49):
            passage = tuple(words[start : start + 50])
            duplicate_indices.update(
                range(start, start + 50) if passage in seen else ()
            )
            seen.add(passage)
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in duplicate_indices)
        )
    assert _deduplicate_spans(spark, list(map(" ".join, texts))) == expected


def test_handles_edge_cases(spark):
    rows = [(None, PASSAGE), (2, PASSAGE), (2, PASSAGE), (3, None), (4, ""), (5, " \n")]
    rows.append((6, "Again and again. " * 20_000))
    actual = remove_repeated_spans(
        corpus.with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected = [
        (None, "", 3),
        *((*row, 0) for row in rows[1:-1]),
        (6, "Again and again.", 19_999),
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_sentences) for row in actual
    ) == Counter(expected)
    assert corpus.preserves_conflicting_columns(actual)
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()


def test_query_reports_removed_span_offsets(spark, tables, document_table):
    originals = dict(zip(document_table.doc_id, document_table.text.fillna("")))
    actual = queries.repeated_span_removal(spark, tables).collect()
    assert len(actual) == len(document_table) and any(
        row.removed_spans for row in actual
    )
    for row in actual:
        offsets = [0, *(offset for span in row.removed_spans for offset in span), None]
        remaining_text = "".join(
            originals[row.doc_id][start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        assert (row.text or "").split() == remaining_text.split()
