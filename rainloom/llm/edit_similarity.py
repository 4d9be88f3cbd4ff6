"""Column expressions that check whether two lines meet an edit similarity threshold."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainloom.llm.text import let

# The lower bound splits one line into q-grams of this length, and the other into this many segments.
QGRAM_LENGTH = 4
NUM_SEGMENTS = 32

# Minimum fraction of shared word trigrams. Below it, chunks are so long that comparing them saves no work.
WORTHWHILE_RUNS = 0.1

# Lines whose lower bound exceeds this fraction of the maximum distance are rarely similar. The chunked upper bound
# can only confirm a match, so for them it is tried only when a large maximum makes the exact distance expensive.
PROMISING_SHARE = 0.4
LARGE_EDIT_DISTANCE = 400


def is_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Return whether 1 - Levenshtein distance / the greater length is at least `min_similarity`.

    The exact distance takes quadratic time, so the common prefix and suffix are stripped, and it is computed only if
    a cheap lower bound and two upper bounds are inconclusive. Neither line may contain a line break.
    """
    max_distance = max_edit_distance(
        F.greatest(F.length(one), F.length(other)), min_similarity
    )

    def is_within_distance(stripped: Column, lower_bound: Column) -> Column:
        is_short = (
            F.greatest(F.length(stripped[0]), F.length(stripped[1])) <= max_distance
        )
        exact_check = (
            F.call_function("levenshtein", stripped[0], stripped[1], max_distance) >= 0
        )
        use_chunks = (lower_bound <= PROMISING_SHARE * max_distance) | (
            max_distance >= LARGE_EDIT_DISTANCE
        )
        return (
            is_short
            | (
                use_chunks
                & (
                    _piece_by_piece(stripped[0], stripped[1], max_distance)
                    <= max_distance
                )
            )
            | exact_check
        )

    def check_similarity(lower_bound: Column) -> Column:
        stripped = let(
            let(F.array(one, other), _strip_common_prefix_and_reverse),
            _strip_common_prefix_and_reverse,
        )
        return F.when(lower_bound > max_distance, False).otherwise(
            let(stripped, lambda pair: is_within_distance(pair, lower_bound))
        )

    return let(_count_unmatched_qgrams(one, other, max_distance), check_similarity)


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines, given the `length` of the longer one."""
    return F.floor((1 - min_similarity) * length + 1e-9).cast("int")


def _count_unmatched_qgrams(one: Column, other: Column, max_distance: Column) -> Column:
    """Count the non-overlapping q-grams of `one` that have no match near the same position in `other`.

    This is a lower bound on any distance up to `max_distance`, as each edit affects at most one q-gram. The search
    window is limited because shifting a q-gram and still matching the other line takes edits in both directions.
    """
    length_diff = F.length(other) - F.length(one)
    window_sizes = F.struct(
        (F.floor(F.length(one) / (QGRAM_LENGTH * NUM_SEGMENTS)) + 1)
        .cast("int")
        .alias("snippets"),
        F.ceil((max_distance - length_diff) / 2).cast("int").alias("back"),
        F.ceil((max_distance + length_diff) / 2).cast("int").alias("ahead"),
    )

    def count_unmatched(sizes: Column) -> Column:
        def get_segment(index: Column) -> Column:
            step = sizes["snippets"] * QGRAM_LENGTH
            start = F.greatest(index * step - sizes["back"], F.lit(0))
            return F.substr(
                other, start + 1, (index + 1) * step + sizes["ahead"] - start
            )

        def find_unmatched(segments: Column) -> Column:
            qgrams = F.regexp_extract_all(one, F.lit(f"(?s).{{{QGRAM_LENGTH}}}"), 0)
            return F.filter(
                qgrams,
                lambda qgram, i: ~segments[
                    (i / sizes["snippets"]).cast("int")
                ].contains(qgram),
            )

        return F.size(
            let(
                F.transform(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 1)), get_segment),
                find_unmatched,
            )
        )

    return F.when(F.abs(length_diff) > max_distance, F.abs(length_diff)).otherwise(
        let(window_sizes, count_unmatched)
    )


def _piece_by_piece(one: Column, other: Column, max_distance: Column) -> Column:
    """Compute an upper bound by splitting the lines after every shared word trigram and summing the chunk distances.

    A result above `max_distance` is inconclusive, as a chunk's comparison stops early once it exceeds that limit.
    """

    def hash_trigrams(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), word),
        )

    def split_into_chunks(line: Column, other_line: Column) -> Column:
        def split_after_shared(unshared: Column) -> Column:
            separators = F.transform(
                line["runs"],
                lambda trigram: F.when(
                    F.array_contains(unshared, trigram), " "
                ).otherwise(" \n"),
            )
            return F.split(
                F.array_join(
                    F.zip_with(line["words"], separators, lambda a, b: F.concat(a, b)),
                    "",
                ),
                "\n",
            )

        return let(F.array_except(line["runs"], other_line["runs"]), split_after_shared)

    def compute_distance(a: Column, b: Column, limit: Column) -> Column:
        distance = let(
            F.call_function("levenshtein", a, b, limit),
            lambda d: F.when(d < 0, limit + 1).otherwise(d),
        )
        return F.when(a == b, 0).otherwise(
            F.coalesce(distance, F.length(a), F.length(b))
        )

    def sum_chunk_distances(pair: Column) -> Column:
        chunks = split_into_chunks(pair[0], pair[1]), split_into_chunks(
            pair[1], pair[0]
        )
        distances = let(
            max_distance,
            lambda limit: F.zip_with(
                *chunks, lambda a, b: compute_distance(a, b, limit)
            ),
        )
        n_shared = F.size(F.array_intersect(pair[0]["runs"], pair[1]["runs"]))
        low_overlap = n_shared < WORTHWHILE_RUNS * F.size(
            F.array_distinct(pair[0]["runs"])
        )
        return F.when(low_overlap, max_distance + 1).otherwise(
            F.aggregate(distances, F.lit(0), lambda acc, n: acc + n)
        )

    tokenised = F.array(F.split(one, " "), F.split(other, " "))
    return let(
        F.transform(
            tokenised,
            lambda words: F.struct(
                words.alias("words"), hash_trigrams(words).alias("runs")
            ),
        ),
        sum_chunk_distances,
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, from both strings and reverse the remainders."""
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))

    def extend_prefix(length: Column, exponent: Column) -> Column:
        candidate_length = length + F.call_function("shiftleft", F.lit(1), exponent)
        is_common = (candidate_length <= min_length) & F.startswith(
            pair[0], F.left(pair[1], candidate_length)
        )
        return F.when(is_common, candidate_length).otherwise(length)

    exponents = F.sequence(F.floor(F.log2(min_length + 1)).cast("int"), F.lit(0))
    prefix_length = F.aggregate(exponents, F.lit(0), extend_prefix)
    return let(
        prefix_length,
        lambda length: F.transform(
            pair, lambda text: F.reverse(F.substr(text, length + 1))
        ),
    )
