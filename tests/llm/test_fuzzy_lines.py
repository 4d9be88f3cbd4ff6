"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
import time
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from rainloom.llm import edit_similarity, fuzzy_lines, line_sketches, queries
from rainloom.llm.edit_similarity import is_similar
from rainloom.sources.files import Location
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose, replace_word


def _is_similar(left: str, right: str) -> bool:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right), str)
    row = offsets
    for char in left:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return 5 * row[-1] <= max(len(left), len(right))


def _normalise_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))


def _lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence (LCS). Each character outside it needs an edit."""
    char_masks = Counter()
    for position, char in enumerate(right):
        char_masks[char] |= 1 << position
    row = full_mask = (1 << len(right)) - 1
    for char in left:
        matches = row & char_masks[char]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(right) - row.bit_count()


def _group_similar_lines(lines: set[str]) -> dict:
    """Cluster lines by edit similarity only. An edit changes at most n n-grams, which prunes most pairs early."""

    def extract_ngrams(line: str, n: int) -> set[tuple]:
        counts = Counter(line[start : start + n] for start in range(len(line) - n + 1))
        return {
            (ngram, occurrence)
            for ngram, count in counts.items()
            for occurrence in range(count)
        }

    def is_candidate_pair(short: str, long: str) -> bool:
        edits = len(long) // 5
        if len(long) - len(short) > edits or any(
            len(ngrams[long, n] - ngrams[short, n]) > n * edits for n in (3, 4)
        ):
            return False
        return len(long) - _lcs_length(short, long) <= edits

    ngrams = {(line, n): extract_ngrams(line, n) for line in lines for n in (3, 4)}
    groups = {line: frozenset([line]) for line in lines}
    for short, long in combinations(sorted(lines, key=len), 2):
        if (
            long not in groups[short]
            and is_candidate_pair(short, long)
            and _is_similar(short, long)
        ):
            merged = groups[short] | groups[long]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def _expected_deduplicated_texts(texts: list[str]) -> list[str]:
    lines = {_normalise_line(line) for text in texts for line in text.split("\n")} - {
        ""
    }
    groups = _group_similar_lines(lines)
    seen = Counter()

    def should_keep(line: str) -> bool:
        group = groups.get(_normalise_line(line))
        seen[group] += 1
        return group is None or seen[group] == 1

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize(
    ("max_bits", "n_lines", "n_masks"),
    [(3, 1000, 4), (3, 10**9, 10), (3, 10**11, 20), (0, 5, 1)],
)
def test_near_fingerprints_match_under_at_least_one_mask(max_bits, n_lines, n_masks):
    masks = fuzzy_lines.pigeonhole_masks(max_bits, n_lines)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_bits)
    )
    assert len(masks) == n_masks and all(
        any(not mask & flipped for mask in masks) for flipped in differences
    )


def test_optimised_edit_similarity_matches_reference(spark):
    rng = random.Random(5)
    pairs = [("abcde", "abcdx"), ("abcd", "abcx"), ("aaaaa", "aaaa"), ("a", "b")]
    for _ in range(400):
        original = "".join(rng.choices("ab é😀", k=rng.choice((8, 30, 200))))
        edit_rate = rng.uniform(0.05, 0.5)
        edited = (
            rng.choice(("", "a", char + "b")) if rng.random() < edit_rate else char
            for char in original
        )
        pairs.append((original, "".join(edited)))
    result_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        is_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [
        _is_similar(*pair) for pair in pairs
    ]


def test_qgram_filter_rejects_unrelated_lines_and_accepts_shifted_lines(spark):
    # Synthetic lines. The shifted variants need exactly the maximum of 100 edits.
    rng = random.Random(7)
    base, unrelated = (
        "".join(rng.choices("abcdefghijklmnoé😀 ", k=500)) for _ in range(2)
    )
    shifted = ["#" * 50 + base[:450], base[50:] + "#" * 50, base[100:], base[:400]]
    pairs = [
        (base, unrelated),
        *((base, line) for line in shifted),
        *((line, base) for line in shifted),
    ]
    n_unmatched = edit_similarity._count_unmatched_qgrams(
        F.col("a"), F.col("b"), F.lit(100)
    )
    result_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        n_unmatched > 100, is_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert result_df.collect() == [(True, False)] + [(False, True)] * 8


def test_skips_piecewise_comparison_when_lines_only_share_a_passage(spark, monkeypatch):
    # Synthetic lines.
    rng = random.Random(8)
    passage, *affixes = (
        "".join(rng.choices("abcdefghijklmnop  ", k=size))
        for size in (240, 180, 180, 180, 180)
    )
    pair = affixes[0] + passage + affixes[1], affixes[2] + passage + affixes[3]
    monkeypatch.setattr(
        edit_similarity,
        "_piece_by_piece",
        lambda left, *_: F.raise_error(left).cast("int"),
    )
    result_df = create_local_dataframe(spark, [pair], "a string, b string").select(
        is_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert result_df.first()[0] is False and not _is_similar(*pair)


def test_each_bucket_and_mask_belongs_to_exactly_one_pass(spark, monkeypatch):
    rows = enumerate(["a", "Colour", *(prose(n, n) for n in range(3, 40))])
    texts = create_local_dataframe(spark, rows, "line long, text string")
    lines = texts.select("line", F.xxhash64("text").alias("fingerprint"))
    masks = fuzzy_lines.pigeonhole_masks(3, 39)
    sketches = line_sketches.sketch_lines(texts, 0.8)
    (single_pass_df,) = fuzzy_lines._buckets_by_pass(lines, 39, masks, sketches)
    monkeypatch.setattr(fuzzy_lines, "MIN_LINES_PER_PASS", 7)
    pass_dfs = list(fuzzy_lines._buckets_by_pass(lines, 39, masks, sketches))
    batches = [df.collect() for df in pass_dfs]
    assert len(batches) == 5 and Counter(
        row for batch in batches for row in batch
    ) == Counter(single_pass_df.collect())
    assert (
        sum(len({row.bucket for row in batch}) for batch in batches)
        == single_pass_df.select("bucket").distinct().count()
    )
    plans = [df._jdf.queryExecution().analyzed().toString() for df in pass_dfs]
    assert all(
        sum(f"& {mask})" in plan or f"& cast({mask} " in plan for plan in plans) == 1
        for mask in masks
    )


def test_tiled_comparison_without_broadcast_matches_brute_force(spark, monkeypatch):
    rng, lines = random.Random(6), []
    for cluster_id, size in enumerate((90, 12, 5, 2)):
        base = prose(cluster_id, 41)
        # Reversing the word order gives a dissimilar line with the same fingerprints.
        for variant in (base, " ".join(reversed(base.split()))):
            lines += [
                replace_word(variant, rng.randrange(41), prose(rng.random(), 1))
                for _ in range(size)
            ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    monkeypatch.setattr(fuzzy_lines, "TILE_LINES", 10)
    monkeypatch.setattr(
        fuzzy_lines, "attach", partial(fuzzy_lines.attach, broadcast_bytes=0)
    )
    actual = sorted(
        fuzzy_lines.remove_fuzzy_lines(
            make_documents(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in actual] == _expected_deduplicated_texts(texts)
    assert sum(row.n_removed_lines for row in actual) > 100


def test_detects_word_and_character_edits_across_line_lengths(spark, monkeypatch):
    # Synthetic lines with intentional misspellings.
    lines = [prose((size, n), size) for size in (6, 10, 15, 30, 90) for n in range(20)]
    edited = [replace_word(line, n % 6, "other") for n, line in enumerate(lines)]
    unspaced = prose("unspaced", 40).replace(" ", "")
    lines += ["Colour", "Privacy policy", unspaced]
    edited += ["Color", "Privasy polisy", f"{unspaced[:70]}é{unspaced[72:]}"]
    texts = ["\n".join(lines), "\n".join(edited)]
    monkeypatch.setattr(fuzzy_lines, "MIN_LINES_PER_PASS", 60)
    actual = sorted(
        fuzzy_lines.remove_fuzzy_lines(
            make_documents(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in actual] == _expected_deduplicated_texts(texts)
    assert actual[1].n_removed_lines > 95


def test_multi_pass_comparison_eagerly_deletes_intermediate_checkpoints(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    monkeypatch.setattr(fuzzy_lines, "MIN_LINES_PER_PASS", 12)
    monkeypatch.setattr(fuzzy_lines, "MAX_PASSES", 2)
    lines = [prose(("spent", n), 30) for n in range(20)]
    texts = [
        "\n".join(lines),
        "\n".join(replace_word(line, 4, "other") for line in lines),
    ]
    actual = sorted(
        fuzzy_lines.remove_fuzzy_lines(
            make_documents(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in actual] == [texts[0], ""]
    intermediates = [
        df
        for df in checkpointed
        if {"hashes", "room", "bucket", "text", "other_line"} & set(df.columns)
    ]
    paths = [
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        for df in intermediates
    ]
    assert paths and not any(Location(spark, path).exists() for path in paths)


def test_query_matches_brute_force_without_python_udfs(
    spark, small_tables, stored_plans
):
    texts = [
        row.text
        for row in sorted(
            spark.read.parquet(f"{small_tables}/documents.parquet").collect()
        )
    ]
    result_df = queries.fuzzy_line_removal(spark, small_tables).checkpoint()
    assert [
        row.text for row in sorted(result_df.collect())
    ] == _expected_deduplicated_texts(texts)
    assert not any("Python" in plan or "Arrow" in plan for plan in stored_plans)


def test_handles_edge_cases(spark):
    long_line = prose("long", 40_000)
    notice = "Accept our cookies!\n\n---\nOwn line\r\nACCEPT  our cookies\n---"
    rows = [
        (None, "accept, our, cookies"),
        (1, notice),
        (1, notice),
        (2, None),
        (3, ""),
        (4, long_line),
        (6, "x\n" * 5000),
    ]
    rows.append((5, f"{replace_word(long_line, 9000, 'changed')}\nend"))
    actual = fuzzy_lines.remove_fuzzy_lines(
        corpus.with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    deduped_row = (1, "Accept our cookies!\n\n---\nOwn line\r\n---", 1)
    expected = [
        (None, "", 1),
        deduped_row,
        deduped_row,
        (2, None, 0),
        (3, "", 0),
        (4, long_line, 0),
        (5, "end", 1),
        (6, "x\n", 4999),
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in actual
    ) == Counter(expected)
    assert (
        corpus.preserves_conflicting_columns(actual)
        and fuzzy_lines.remove_fuzzy_lines(make_documents(spark, [])).isEmpty()
    )


def test_sketching_long_line_avoids_copy_per_ngram(spark):
    lines = spark.range(1, 2).selectExpr(
        "id AS line", "repeat('made up text ', int(id) * 120000) AS text"
    )
    start_time = time.monotonic()
    (sketch,) = line_sketches.sketch_lines(lines, 0.8).collect()
    assert len(sketch.hashes) == 13 + 6 and time.monotonic() - start_time < 45


def test_prunes_shared_passage_candidates_without_missing_matches(spark, monkeypatch):
    # Synthetic lines. Their random prefixes are long enough that only a few pairs are similar by chance.
    rng = random.Random(9)
    original_links = fuzzy_lines._links
    candidate_counts = []
    passage = "".join(rng.choices("abcdefghijklmnop", k=100))
    texts = [
        "".join(rng.choices("abcdefghijklmnop", k=36)) + passage for _ in range(150)
    ]
    monkeypatch.setattr(
        fuzzy_lines,
        "_links",
        lambda *args: candidate_counts.append(args[0].count()) or original_links(*args),
    )
    monkeypatch.setattr(fuzzy_lines, "MIN_LINES_PER_PASS", 5000)
    actual = sorted(
        fuzzy_lines.remove_fuzzy_lines(
            make_documents(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in actual] == _expected_deduplicated_texts(texts)
    assert 0 < sum(row.n_removed_lines for row in actual) < 100 and sum(
        candidate_counts
    ) < 15 * len(texts)
