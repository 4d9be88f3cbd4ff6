"""Corpus-wide deduplication of spans (consecutive sentences) and passages (consecutive words).

A passage may start at any word, so hashing them all is expensive. Instead, each passage gets an anchor, its word n-gram
with the smallest hash (a minimizer), and consecutive passages with the same anchor are hashed as one anchored range.
Identical passages have identical anchors, so passages are compared individually only where distinct ranges share one.
"""

import re
from bisect import bisect_left, bisect_right
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.llm.rows import (
    batched_udf,
    document_key,
    pack_rows,
    salted_join,
    unpack_rows,
)
from rainloom.operators.groups import attach
from rainloom.workspace import materialize

# Sentence boundary: a newline, a CJK terminator, or terminal punctuation and any closing quotes followed by whitespace.
SENTENCE_END = re.compile(r"""[\n。！？.!?…](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")

HASH_BYTES = 12
ANCHOR_WORDS = 8
PASSAGE_BATCH_SIZE = 4096

EXTENTS_SCHEMA = "array<struct<start: int, end: int, span: binary, anchor: long>>"
CLEANED_SCHEMA = "struct<text: string, n_removed: long, spans: array<struct<start: long, end: long>>>"


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    span_word_threshold: int = 25,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int = 50,
) -> DataFrame:
    """Remove every sentence span and word passage that already occurs earlier in the corpus.

    A span starts at each sentence and covers `span_sentences` sentences. It ends early once it reaches
    `span_word_threshold` words, so duplicates of one or two long sentences are also detected. Spans are compared with
    whitespace normalized. The first occurrence is kept, ordered by id (nulls last), then by position. The same rules
    apply to passages, which are any `passage_words` consecutive words regardless of sentence boundaries.

    Returns every row with its cleaned text, `n_removed_sentences` (the number of fully removed sentences) and
    `removed_spans` (the removed ranges of the original text, as zero-based, end-exclusive code point offsets). These
    replace input columns of the same names. Null and empty texts, and texts too short for a span, are unchanged; long
    texts are not truncated. Rows with the same id and text are treated as one document and get the same result, and
    different texts with the same id are ordered by hash. An empty input returns no rows.
    """
    if span_sentences < 1 or span_word_threshold < 1 or passage_words < 1:
        raise ValueError(
            "A span needs at least one sentence and one word, and a passage one word"
        )
    packed_df = pack_rows(docs, document_key(id_column, text_column))
    text = F.col("row")[text_column]
    hash_spans = batched_udf(
        lambda: partial(_span_hashes, size=span_sentences, enough=span_word_threshold),
        "array<binary>",
    )
    hashed_df = materialize(packed_df.select("doc", hash_spans(text).alias("hashes")))
    spans_df = hashed_df.select("doc", F.posexplode("hashes").alias("start", "span"))
    starts_df = materialize(
        _find_duplicate_spans(spans_df)
        .groupBy("doc")
        .agg(F.collect_set("start").alias("starts"))
    )
    passages_df = materialize(
        _find_duplicate_passages(
            packed_df.select("doc", text.alias("text")), passage_words
        )
    )

    remove_spans = batched_udf(
        lambda: partial(_remove_spans, size=span_sentences, enough=span_word_threshold),
        CLEANED_SCHEMA,
    )
    text_to_clean = F.when(
        F.col("starts").isNotNull() | F.col("passages").isNotNull(), text
    )
    joined_df = packed_df.join(starts_df, "doc", "left").join(
        passages_df, "doc", "left"
    )
    cleaned_df = joined_df.select(
        "row",
        remove_spans(text_to_clean, F.col("starts"), F.col("passages")).alias(
            "cleaned"
        ),
    )
    return unpack_rows(
        cleaned_df,
        **{text_column: F.coalesce("cleaned.text", text)},
        n_removed_sentences=F.col("cleaned.n_removed"),
        removed_spans=F.col("cleaned.spans"),
    )


def sentence_bounds(text: str) -> list[int]:
    """Return each sentence's start offset, then the last one's end offset. Sentences include trailing whitespace."""
    first_start = len(text) - len(text.lstrip())
    bounds = [
        first_start,
        *(match.end() for match in SENTENCE_END.finditer(text, first_start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _find_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Return every occurrence of each `span` except the first."""
    position = F.struct("doc", "start")
    counts_df = spans_df.groupBy("span").agg(
        F.min(position).alias("first"), F.count("*").alias("n_rows")
    )
    return salted_join(
        spans_df, materialize(counts_df.filter("n_rows > 1")), ["span"]
    ).filter(position != F.col("first"))


def _find_duplicate_passages(texts_df: DataFrame, size: int) -> DataFrame:
    """Return the word ranges of the duplicate `passages` for each `doc` that has any."""
    hash_ranges = batched_udf(
        lambda: partial(_hash_anchored_ranges, size=size), EXTENTS_SCHEMA
    )
    hashed_df = materialize(
        texts_df.select("doc", hash_ranges(F.col("text")).alias("extents"))
    )
    ranges_df = hashed_df.select("doc", F.inline("extents"))
    extent = F.struct("start", "end")
    first_occurrence = F.min(F.struct("doc", "start", "end")).alias("first")
    counts_df = materialize(
        ranges_df.groupBy("span", "anchor").agg(
            first_occurrence, F.count("*").alias("n_rows")
        )
    )
    dup_ranges_df = salted_join(
        ranges_df.drop("anchor"), counts_df.filter("n_rows > 1"), ["span"]
    )
    dup_ranges_df = materialize(
        dup_ranges_df.filter("struct(doc, start, end) != first").select(
            "doc", "start", "end"
        )
    )

    shared_anchors_df = materialize(
        counts_df.groupBy("anchor")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    candidates_df = salted_join(
        counts_df.select("anchor", "first"), shared_anchors_df, ["anchor"]
    ).select("first.*")
    doc_candidates_df = candidates_df.groupBy("doc").agg(
        F.collect_list(extent).alias("wanted")
    )
    hash_passages = batched_udf(
        lambda: partial(_hash_passages, size=size), EXTENTS_SCHEMA
    )
    passages_df = attach(texts_df, doc_candidates_df, ["doc"], hot_groups=False)
    passages_df = materialize(
        passages_df.select(
            "doc", hash_passages(F.col("text"), F.col("wanted")).alias("extents")
        )
    )
    dup_passages_df = _find_duplicate_spans(
        passages_df.select("doc", F.inline("extents")).drop("anchor")
    ).select(dup_ranges_df.columns)
    return (
        dup_ranges_df.union(dup_passages_df)
        .groupBy("doc")
        .agg(F.collect_set(extent).alias("passages"))
    )


def _hash_words(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode())[:HASH_BYTES]


def _hash_anchored_ranges(text: str | None, size: int) -> list[tuple]:
    words = (text or "").split()
    ngram_size = min(ANCHOR_WORDS, size)
    if len(words) < size:
        return []
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
    ).view(np.int64)
    ngram_hashes = np.correlate(word_hashes, 31 ** np.arange(ngram_size))
    windows = sliding_window_view(ngram_hashes, size - ngram_size + 1)
    batches = (
        windows[start : start + PASSAGE_BATCH_SIZE]
        for start in range(0, len(windows), PASSAGE_BATCH_SIZE)
    )
    anchor_positions = np.concatenate(
        [batch.argmin(axis=1) for batch in batches]
    ) + np.arange(len(windows))
    starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1)).tolist()
    ends = [next_start + size - 1 for next_start in [*starts[1:], len(windows)]]
    ranges = zip(starts, ends, ngram_hashes[anchor_positions[starts]].tolist())
    return [
        (start, end, _hash_words(words[start:end]), anchor)
        for start, end, anchor in ranges
    ]


def _hash_passages(text: str, stretches: list[dict], size: int) -> list[tuple]:
    words = text.split()
    starts = (
        start
        for extent in stretches
        for start in range(extent["start"], extent["end"] - size + 1)
    )
    return [
        (start, start + size, _hash_words(words[start : start + size]), None)
        for start in starts
    ]


def _span_ends(word_counts: list[int], size: int, enough: int) -> list[int]:
    """Return the exclusive end sentence index of each span, which stops at `size` sentences or `enough` words."""
    ends = []
    for start in range(len(word_counts)):
        end, n_words = start, 0
        while end - start < size and n_words < enough:
            if end == len(word_counts):
                return ends
            n_words += word_counts[end]
            end += 1
        ends.append(end)
    return ends


def _span_hashes(text: str | None, size: int, enough: int) -> list[bytes]:
    sentence_words = [
        text[start:end].split() for start, end in pairwise(sentence_bounds(text or ""))
    ]
    sentences = [" ".join(words).encode() for words in sentence_words]
    ends = _span_ends(list(map(len, sentence_words)), size, enough)
    return [
        xxhash.xxh3_128_digest(b" ".join(sentences[start:end]))[:HASH_BYTES]
        for start, end in enumerate(ends)
    ]


def _remove_spans(
    text: str | None,
    starts: list[int] | None,
    passages: list[dict] | None,
    size: int,
    enough: int,
) -> tuple:
    if not starts and not passages:
        return None, 0, []
    bounds = sentence_bounds(text)
    ends = _span_ends(
        [len(text[start:end].split()) for start, end in pairwise(bounds)], size, enough
    )
    ranges = [(bounds[start], bounds[ends[start]]) for start in starts or ()]
    if passages:
        word_offsets = [
            *(match.start() for match in re.finditer(r"\S+", text)),
            len(text),
        ]
        ranges += [
            (word_offsets[passage["start"]], word_offsets[passage["end"]])
            for passage in passages
        ]
    removed_ranges = _merge_ranges(ranges)
    removed_starts, removed_ends = zip(*removed_ranges)
    n_sentences = sum(
        max(bisect_right(bounds, end) - bisect_left(bounds, start) - 1, 0)
        for start, end in removed_ranges
    )
    retained = "".join(
        _slice_preserving_line_break(text, start, end, next_start)
        for start, end, next_start in zip(
            [0, *removed_ends], removed_starts, removed_ends
        )
    )
    suffix = text[removed_ends[-1] :]
    return (
        retained + suffix if suffix else retained.rstrip(),
        n_sentences,
        removed_ranges,
    )


def _merge_ranges(ranges: list[tuple]) -> list[tuple]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _slice_preserving_line_break(
    text: str, start: int, end: int, next_start: int
) -> str:
    """Return `text[start:end]`, restoring the line break if the removed range after it ended the line."""
    retained = text[start:end]
    removed = text[end:next_start]
    needs_newline = (
        "\n" in removed[len(removed.rstrip()) :]
        and "\n" not in retained[len(retained.rstrip()) :]
    )
    return retained.rstrip() + "\n" if needs_newline and retained.strip() else retained
