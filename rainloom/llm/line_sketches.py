"""Locality-sensitive hashing of lines by character-level similarity, regardless of how many words differ.

A very short line gets one bucket per deletion variant within its edit distance limit, so two similar short lines
always collide. A longer line gets a bottom-k sketch of its n-gram hashes, with one bucket for every three consecutive
hashes in sorted order. The collision probability of two such lines increases with their n-gram overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainloom.llm.edit_similarity import max_edit_distance
from rainloom.llm.text import let

TINY_LENGTH = 14

# Maps the maximum character length of a pair's longer line to the n-gram width in bytes.
NGRAM_WIDTHS = {TINY_LENGTH: 0, 40: 4, 120: 6, 2**31 - 1: 8}
PADDING = "\n" * 3

SKETCH_SIZE = 34
HASHES_PER_BUCKET = 3

# Unrelated lines that collide in a bucket share about 30% of the set bits in their signatures.
MIN_SHARED_BIT_FRACTION = 0.45


def sketch_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build the sketches for each distinct line from the `line` and `text` columns."""
    return _build_sketches(lines, min_similarity).dropDuplicates(["line", "width"])


def sketch_buckets(
    sketches: DataFrame, partition_id: int, num_partitions: int
) -> DataFrame:
    """Return the `line`, signature (`mark`) and `bucket` of every bucket assignment in the given hash partition.

    Buckets are partitioned by their first hash, so buckets in other partitions are never generated.
    """
    hashes = F.col("hashes")
    is_tiny = F.col("width") == 0

    def in_partition(value: Column) -> Column:
        return F.pmod(value, F.lit(num_partitions)) == partition_id

    leading_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - HASHES_PER_BUCKET + 1, F.lit(1))
    )
    first_hashes = F.when(is_tiny, F.filter("rests", in_partition)).otherwise(
        F.filter(leading_hashes, in_partition)
    )
    start = F.array_position(hashes, F.col("first").cast("int")).cast("int") - 1
    bucket_hashes = [
        F.get(hashes, start + offset) for offset in range(HASHES_PER_BUCKET)
    ]
    bucket = F.when(is_tiny, F.col("first")).otherwise(
        F.xxhash64("width", *bucket_hashes)
    )
    return sketches.withColumn("first", F.explode(first_hashes)).select(
        "line", "mark", bucket.alias("bucket")
    )


def build_signature(
    low: Column, high: Column | None = None, length: Column | None = None
) -> Column:
    """Build a signature struct: a 128-bit sketch bitmap and the line length, or just a fingerprint in `low`."""
    fields = {"low": low, "high": high, "length": length}
    return F.struct(
        *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
    )


def near(one: Column, other: Column, max_bits: int, min_similarity: float) -> Column:
    """Check whether two signatures in the same bucket are similar enough to form a candidate pair."""

    def shared_bits(a: Column, b: Column) -> Column:
        return F.bit_count(a["low"].bitwiseAND(b["low"])) + F.bit_count(
            a["high"].bitwiseAND(b["high"])
        )

    lengths = one["length"], other["length"]
    similar_length = F.abs(lengths[0] - lengths[1]) <= max_edit_distance(
        F.greatest(*lengths), min_similarity
    )
    similar_bitmap = shared_bits(one, other) >= MIN_SHARED_BIT_FRACTION * F.greatest(
        shared_bits(one, one), shared_bits(other, other)
    )
    within_hamming_distance = (
        F.bit_count(one["low"].bitwiseXOR(other["low"])) <= max_bits
    )
    return F.when(one["high"].isNull(), within_hamming_distance).otherwise(
        similar_length & similar_bitmap
    )


def _build_sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Sketch each line at its own n-gram `width` and at the width of any longer line it could match."""
    padded = F.concat(F.lit(PADDING), "text", F.lit(PADDING)).cast("binary")
    length = F.col("length")
    width = F.col("width")
    widths = []
    min_length = 1
    for max_length, ngram_width in NGRAM_WIDTHS.items():
        min_match_length = F.greatest(
            min_length - max_edit_distance(F.lit(min_length), min_similarity), F.lit(1)
        )
        widths.append(F.when(length.between(min_match_length, max_length), ngram_width))
        min_length = max_length + 1
    prepared = lines.withColumns({"length": F.length("text"), "padded": padded})
    prepared = prepared.withColumn(
        "width", F.explode(F.array_compact(F.array(*widths)))
    )

    starts = F.sequence(F.lit(1), F.length("padded") - width + 1)
    # Reading a binary column copies it, so bind it once to avoid a copy per n-gram.
    ngram_hashes = let(
        F.col("padded"),
        lambda text: F.transform(starts, lambda i: F.hash(F.substring(text, i, width))),
    )
    hashes = F.when(
        width > 0, F.slice(F.array_distinct(F.sort_array(ngram_hashes)), 1, SKETCH_SIZE)
    )
    variant_hashes = F.when(
        width == 0,
        _deletion_variant_hashes(
            F.col("text"), max_edit_distance(length, min_similarity)
        ),
    )
    sketches = prepared.withColumns({"hashes": hashes, "rests": variant_hashes})
    signature = build_signature(
        _hash_bitmap("hashes", 0), _hash_bitmap("hashes", 1), length
    )
    return sketches.select("line", "width", "hashes", "rests", signature.alias("mark"))


def _hash_bitmap(hashes_column: str, half: int) -> Column:
    """Return one 64-bit half of a 128-bit bitmap in which each hash sets one bit."""

    def set_bit(bitmap: Column, value: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(value, 1)
        )
        return F.when(value.bitwiseAND(1) == half, bitmap.bitwiseOR(bit)).otherwise(
            bitmap
        )

    return F.coalesce(
        F.aggregate(hashes_column, F.lit(0).cast("long"), set_bit), F.lit(0)
    )


def _deletion_variant_hashes(text: Column, max_deletions: Column) -> Column:
    """Hash every string obtained by deleting up to `max_deletions` characters from `text`."""

    def delete_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(variant))
        return F.transform(
            positions, lambda i: F.concat(F.left(variant, i), F.substr(variant, i + 2))
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))

    variants = F.aggregate(
        F.array_repeat(F.lit(0), max_deletions),
        F.array(text).cast("array<string>"),
        expand_variants,
    )
    return F.transform(variants, lambda variant: F.xxhash64(variant))
