"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Two distinct lines share an edge if their edit similarity meets a threshold. Candidate pairs come from two searches.
One uses the character-level sketches in `line_sketches`. The other finds word-level SimHash fingerprints within
Hamming distance `max_bits`: split into more blocks than that, they must agree in the remaining blocks. Only connected
components matter, so a cluster of near-duplicates is first connected through its sorted neighbours. After that, only
lines in different components are compared, in the first bucket they share. Many lines that share a passage without
being similar must still be compared pairwise. They use a block join, so their pairs are neither stored nor shuffled.

Each distinct line is identified by `first`, the position of its first occurrence.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.components import connected_components, relabel
from rainloom.llm.edit_similarity import is_similar
from rainloom.llm.line_sketches import (
    build_signature,
    near,
    sketch_buckets,
    sketch_lines,
)
from rainloom.llm.rows import (
    MAX_HOT_KEYS,
    document_key,
    pack_rows,
    salted_join,
    unpack_rows,
)
from rainloom.llm.text import let
from rainloom.operators.groups import attach
from rainloom.workspace import materialize, materialized_briefly

# Lines are normalised to lower-case tokens, split on anything other than a letter, digit or combining mark.
SEPARATOR = r"\P{javaLetterOrDigit}(?<!\p{M})"

LANE_BITS = 16

# Buckets with more lines than this are split into tiles, so that no task holds an entire hot bucket.
TILE_LINES = 2000

# Hot buckets are detected from a 1-in-N sample of lines. This affects task balance, never the result.
SIZE_ESTIMATE_SAMPLE_FACTOR = 16

# Approximate cost of shuffling one row, measured in fingerprint comparisons.
COMPARISONS_PER_ROW = 100

# Buckets are searched in up to this many passes, so that only a subset is on disk at a time.
MAX_PASSES = 16
MIN_LINES_PER_PASS = 150_000

# Each pair is shuffled with a text, so a comparison pass is limited to one pair per this many corpus lines.
LINES_PER_PAIR = 4

# Comparing two texts costs far more than shuffling them, so these tasks are sized by pair count instead of bytes.
PAIRS_PER_TASK = 10_000

# A bucket's pairs are enumerated if it has at most this many probe lines (lines outside its largest component).
SMALL_PROBE_COUNT = 16

# Other buckets are split into blocks of about BLOCK_LINES lines, up to MAX_BLOCKS, or into their tiles if more numerous.
BLOCK_LINES = 64
MAX_BLOCKS = 4

ProximityPredicate = Callable[[Column, Column], Column]


def remove_fuzzy_lines(
    docs: DataFrame,
    max_bits: int = 3,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = "n_removed_lines",
) -> DataFrame:
    """Keep only the first occurrence in each connected component of duplicate or near-duplicate lines.

    The similarity of two normalised lines is 1 - Levenshtein distance / the greater length. Occurrences are ordered by
    id (nulls last), then by line number, so duplicates within a document are removed too. Lines without a letter or
    digit are always kept.

    No match is missed between lines of up to 14 characters, or with fingerprints within `max_bits`. Other matches are
    found probabilistically: nearly always for one changed word, less often with more separate edits per unit length.

    Returns every row with its text cleaned, even if the text becomes empty. The number of removed lines is written to
    `count_column`, if given, overwriting any input column of that name. Null and empty texts are returned unchanged,
    and long lines are not truncated. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces no rows.
    """
    if not 0 <= max_bits < 32 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "Fingerprints may differ in 0 to 31 bits, and the similarity lies between 0 and 1"
        )
    rows = pack_rows(docs, document_key(id_column, text_column))
    texts = rows.select("doc", F.col("row")[text_column].alias("text"))
    occurrences = materialize(_fingerprint_lines(texts))
    lines = materialize(
        occurrences.groupBy("line", "fingerprint").agg(
            F.min("place").alias("first"), F.count("*").alias("n_rows")
        )
    )
    n_lines = lines.count()
    is_near = partial(near, max_bits=max_bits, min_similarity=min_similarity)
    with materialized_briefly(
        sketch_lines(_normalise_lines(texts), min_similarity)
    ) as sketches:
        bucket_batches = _buckets_by_pass(
            lines, n_lines, pigeonhole_masks(max_bits, n_lines), sketches
        )
        candidates = _find_candidate_lines(lines, bucket_batches, is_near)
    with materialized_briefly(
        _with_text(candidates.select("first", "line"), texts).drop("first")
    ) as line_texts:
        pairs_per_pass = max(n_lines // LINES_PER_PAIR, MIN_LINES_PER_PASS)
        near_duplicates = _find_near_duplicates(
            candidates, line_texts, is_near, min_similarity, pairs_per_pass
        )

    exact_duplicates = salted_join(
        occurrences.drop("fingerprint"), lines.filter("n_rows > 1"), ["line"]
    )
    duplicate_positions = (
        exact_duplicates.filter("place != first").select("place").union(near_duplicates)
    )
    removed_by_doc = duplicate_positions.groupBy("place.doc").agg(
        F.collect_set("place.number").alias("removed")
    )
    return _drop_lines(
        attach(rows, removed_by_doc, ["doc"], "left", hot_groups=False),
        text_column,
        count_column,
    )


def pigeonhole_masks(max_bits: int, n_lines: int) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within `max_bits` match under at least one.

    More blocks give more masks, but wider ones and thus smaller buckets. The block count minimises cost for `n_lines`.
    """

    def estimate_cost(block_count: int) -> float:
        bucket_size = n_lines / 2 ** (64 * (block_count - max_bits) / block_count)
        return math.comb(block_count, max_bits) * (COMPARISONS_PER_ROW + bucket_size)

    n_blocks = min(range(max_bits + 1, 65), key=estimate_cost)
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(block_masks, n_blocks - max_bits))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _tokenise(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), SEPARATOR), "")


def _normalise_lines(texts: DataFrame) -> DataFrame:
    raw_lines = texts.select(F.explode(F.split("text", "\n")).alias("raw"))
    tokenised = raw_lines.select(_tokenise(F.col("raw")).alias("tokens"))
    return tokenised.select(
        F.xxhash64("tokens").alias("line"), F.array_join("tokens", " ").alias("text")
    )


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return each line's position (`place`), token hash (`line`) and the SimHash of its distinct tokens.

    Each sum counts four bits of the token hashes at once, using the four lanes of a long as packed counters.
    """
    position_columns = ["unnamed", "id", "digest", "number"]
    raw_lines = texts.select(
        "doc.*", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    tokenised = raw_lines.select(
        *position_columns, _tokenise(F.col("raw")).alias("tokens")
    )
    hashed = tokenised.select(
        *position_columns,
        F.xxhash64("tokens").alias("line"),
        F.array_distinct("tokens").alias("tokens"),
    )
    fits_in_lane = F.size("tokens") < 1 << LANE_BITS - 1
    hashed = hashed.withColumn(
        "bit_by_bit",
        F.when(fits_in_lane, 0).otherwise(_simhash_bit_by_bit(F.col("tokens"))),
    )
    exploded = hashed.withColumn(
        "token",
        F.explode(
            F.when(fits_in_lane, F.col("tokens")).otherwise(F.array(F.lit(None)))
        ),
    )
    features = exploded.withColumn(
        "hash", F.when(F.isnull("token"), 0).otherwise(F.xxhash64("token"))
    )

    lane_mask = sum(1 << bit for bit in range(0, 64, LANE_BITS))
    # Bias each lane so that its second highest bit is set only when a majority of hashes have the counted bit set.
    majority_bit = LANE_BITS - 2
    bias = f"{lane_mask} * ({(1 << majority_bit) - 1} - count(*) div 2)"
    sums = (
        f"{bias} + sum(shiftright(hash, {offset}) & {lane_mask})"
        for offset in range(LANE_BITS)
    )
    majority = " | ".join(
        f"shiftleft(shiftright({total}, {majority_bit}) & {lane_mask}, {i})"
        for i, total in enumerate(sums)
    )
    aggregated = features.groupBy(*position_columns, "line", "bit_by_bit").agg(
        F.expr(majority).alias("by_lanes")
    )
    return aggregated.select(
        F.struct(F.struct(*position_columns[:3]).alias("doc"), "number").alias("place"),
        "line",
        F.expr("bit_by_bit | by_lanes").alias("fingerprint"),
    )


def _simhash_bit_by_bit(tokens: Column) -> Column:
    """Compute the same SimHash one bit at a time, for rare lines whose distinct token count would overflow a lane."""

    def append_bit(acc: Column, bit: Column) -> Column:
        n_ones = F.size(
            F.filter(tokens, lambda token: F.bit_get(F.xxhash64(token), bit) == 1)
        )
        return F.shiftleft(acc, 1).bitwiseOR((n_ones > F.size(tokens) / 2).cast("long"))

    return F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
    )


def _fingerprint_buckets(lines: DataFrame, masks: list[int]) -> DataFrame:
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    return lines.select(
        "line",
        build_signature(F.col("fingerprint")).alias("mark"),
        F.explode(F.array(*keys)).alias("bucket"),
    )


def _buckets_by_pass(
    lines: DataFrame, n_lines: int, masks: list[int], sketches: DataFrame
) -> Iterator[DataFrame]:
    """Yield each pass's bucket rows. Passes use disjoint masks and sketch buckets, so each row is generated once."""
    n_passes = min(max(n_lines // MIN_LINES_PER_PASS, 1), MAX_PASSES)
    for pass_index in range(n_passes):
        sketch_rows = sketch_buckets(sketches, pass_index, n_passes)
        pass_masks = masks[pass_index::n_passes]
        yield (
            sketch_rows.union(_fingerprint_buckets(lines, pass_masks))
            if pass_masks
            else sketch_rows
        )


def _find_candidate_lines(
    lines: DataFrame, bucket_batches: Iterable[DataFrame], is_near: ProximityPredicate
) -> DataFrame:
    """Return the few lines that may have a near-duplicate, with their candidate `buckets`, tile counts and signatures."""
    with ExitStack() as stack:
        candidate_batches = []
        for batch in bucket_batches:
            with _find_candidate_buckets(batch, is_near) as batch_candidates:
                candidate_batches.append(
                    stack.enter_context(materialized_briefly(batch_candidates))
                )
        candidates = reduce(DataFrame.union, candidate_batches)
        buckets = candidates.groupBy("line").agg(
            F.collect_list(F.struct("bucket", "tiles", "mark")).alias("buckets")
        )
        return materialize(lines.select("first", "line").join(buckets, "line"))


@contextmanager
def _find_candidate_buckets(
    bucketed: DataFrame, is_near: ProximityPredicate
) -> Iterator[DataFrame]:
    """Yield each line's buckets that contain another line with a similar signature, plus its hot buckets unchecked.

    The result is only valid inside the `with` block.
    """
    n_tiles = F.ceil(F.count("*") * SIZE_ESTIMATE_SAMPLE_FACTOR / TILE_LINES).alias(
        "tiles"
    )
    bucket_sizes = (
        bucketed.filter(F.col("line") % SIZE_ESTIMATE_SAMPLE_FACTOR == 0)
        .groupBy("bucket")
        .agg(n_tiles)
    )
    hot_buckets = (
        bucket_sizes.filter("tiles > 1")
        .orderBy(F.desc("tiles"), "bucket")
        .limit(MAX_HOT_KEYS)
    )
    flagged = bucketed.join(
        F.broadcast(hot_buckets.select("bucket", F.struct("*").alias("crowd"))),
        "bucket",
        "left",
    )
    # A line in a hot bucket uses its own hash as the join key, so it matches only itself in the self-join.
    keyed = flagged.selectExpr(
        "line", "mark.*", "crowd", "IF(crowd IS NULL, bucket, line) AS room"
    )
    # Most lines are in singleton buckets, so filter them out before the join.
    has_shared_key = F.count("*").over(Window.partitionBy("room")) > 1
    keyed = (
        keyed.withColumn("company", has_shared_key)
        .filter("company OR crowd IS NOT NULL")
        .drop("company")
    )
    join_condition = F.expr(
        "room = other_room AND (line != other_line OR crowd = other_crowd)"
    )
    # Signatures are flattened into top-level columns to reduce shuffle size.
    signature_fields = bucketed.schema["mark"].dataType.names
    signature, other_signature = (
        F.struct(*(F.col(prefix + name).alias(name) for name in signature_fields))
        for prefix in ("", "other_")
    )
    bucket_exprs = (
        "coalesce(crowd.bucket, room) AS bucket",
        "coalesce(crowd.tiles, 1) AS tiles",
    )
    with materialized_briefly(keyed) as left:
        right = left.toDF(*(f"other_{name}" for name in left.columns))
        matched = left.join(
            right, join_condition & is_near(signature, other_signature), "semi"
        ).withColumn("mark", signature)
        yield matched.selectExpr("line", "mark", *bucket_exprs)


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the normalised `text` of lines from the documents where they first occur."""

    def add_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "text", F.array_join(_tokenise(doc_lines[line["first"]["number"]]), " ")
            ),
        )

    lines_by_doc = lines.groupBy("first.doc").agg(
        F.collect_list(F.struct(*lines.columns)).alias("wanted")
    )
    joined = attach(texts, lines_by_doc, ["doc"], hot_groups=False)
    return joined.select(F.inline(let(F.split("text", "\n"), add_text))).distinct()


def _find_near_duplicates(
    candidates: DataFrame,
    spelled: DataFrame,
    is_near: ProximityPredicate,
    min_similarity: float,
    pass_pairs: int,
) -> DataFrame:
    """Return the lines that are in the same connected component as an earlier line."""
    line_columns = {
        "line": F.least("one.line", "other.line"),
        "other_line": F.greatest("one.line", "other.line"),
    }
    pair_columns = _edge_endpoints() | line_columns
    signatures_match = is_near(F.col("one.mark"), F.col("other.mark"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidate_pairs = (
            pairs.filter(signatures_match)
            .withColumns(pair_columns)
            .select(*pair_columns)
            .distinct()
        )
        return _links(candidate_pairs, spelled, min_similarity, pass_pairs)

    singletons = candidates.withColumn("component", F.col("first"))
    initial_components = connected_components(
        verify_pairs(_pair_sorted_neighbours(_assign_tiles(singletons)))
    )
    with _filter_unresolved_buckets(
        _assign_tiles(materialize(relabel(singletons, initial_components)))
    ) as tiled:
        has_few_probes = F.col("n_visitors") <= SMALL_PROBE_COUNT
        block_edges = _find_edges_by_block(
            tiled.filter(~has_few_probes),
            spelled,
            signatures_match,
            min_similarity,
            pass_pairs,
        )
        merged_components = connected_components(
            reduce(
                DataFrame.union,
                block_edges,
                verify_pairs(_cross_component_pairs(tiled.filter(has_few_probes))),
            )
        )
    return (
        initial_components.union(merged_components)
        .filter("node != component")
        .select("node")
    )


def _edge_endpoints() -> dict[str, Column]:
    return {
        "a": F.least("one.component", "other.component"),
        "b": F.greatest("one.component", "other.component"),
    }


def _links(
    close: DataFrame, spelled: DataFrame, min_similarity: float, pass_pairs: int
) -> DataFrame:
    """Return edges (`a`, `b`) for the pairs in `close` with similar texts, comparing about `pass_pairs` per pass."""
    edge = F.struct("a", "b")
    other_texts = spelled.toDF("other_line", "other_text")
    # Use a generator, because Spark would push a filter down into the joins.
    verified = F.inline(
        F.when(
            is_similar(F.col("text"), F.col("other_text"), min_similarity),
            F.array(edge),
        )
    )
    with materialized_briefly(close) as pairs:
        n_pairs, edge_batches = pairs.count(), []
        n_passes = n_pairs // pass_pairs + 1
        n_partitions = max(
            n_pairs // n_passes // PAIRS_PER_TASK,
            close.sparkSession.sparkContext.defaultParallelism,
        )
        for pass_index in range(n_passes):
            batch = pairs.join(spelled, "line").filter(
                F.pmod("line", F.lit(n_passes)) == pass_index
            )
            edge_batches.append(
                materialize(
                    batch.repartition(n_partitions, "other_line")
                    .join(other_texts, "other_line")
                    .select(verified)
                )
            )
    return reduce(DataFrame.union, edge_batches)


def _assign_tiles(lines: DataFrame) -> DataFrame:
    bucketed = lines.select("line", "component", F.inline("buckets"))
    bucketed = bucketed.select(
        "bucket", "tiles", F.struct("mark", "component", "line").alias("one")
    )
    return bucketed.withColumn("tile", _tile_id())


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("bucket", "one.line"), F.col("tiles"))


def _pair_sorted_neighbours(tiled: DataFrame) -> DataFrame:
    """Pair each line with its sorted predecessor in each bucket tile, which connects most of a dense cluster."""
    window = Window.partitionBy("bucket", "tile").orderBy("one.mark", "one.line")
    return tiled.withColumn("other", F.lag("one").over(window))


@contextmanager
def _filter_unresolved_buckets(tiled: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of buckets that span multiple components. The result is only valid inside the `with` block.

    Each row gets its bucket's `largest` component, `n_lines` and probe line count (`n_visitors`). The `earlier` field
    lists the preceding buckets where the line has the same signature. Buckets with more probe lines come first.
    """
    component_sizes = tiled.groupBy("bucket", "one.component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("n_rows"),
        (F.sum("count") - F.max("count")).alias("n_visitors"),
    )
    window = Window.partitionBy("one.line", "one.mark").orderBy(
        F.desc("n_visitors"), "bucket"
    )
    earlier_buckets = F.array_remove(
        F.collect_list("bucket").over(window), F.col("bucket")
    )
    with materialized_briefly(bucket_stats.filter("n_visitors > 0")) as unresolved:
        rows = salted_join(
            tiled, unresolved.withColumn("n_lines", F.col("n_rows")), ["bucket"]
        )
        with materialized_briefly(
            rows.withColumn("one", F.col("one").withField("earlier", earlier_buckets))
        ) as materialized:
            yield materialized


def _is_canonical_comparison() -> Column:
    """Return whether this is the canonical bucket and pair order for comparing line `one` with probe line `other`."""
    is_canonical_order = F.expr(
        "one.component = largest OR one.component < other.component"
    )
    return is_canonical_order & ~F.arrays_overlap("one.earlier", "other.earlier")


def _replicate_probe_lines(tiled: DataFrame) -> DataFrame:
    """Replicate each line outside its bucket's largest component to every `tile` as `other`; `lane` is its source tile."""
    probes = tiled.filter("one.component != largest").selectExpr(
        "bucket", "tiles", "tile AS lane", "one AS other"
    )
    return probes.withColumn("tile", _explode_tiles()).drop("tiles")


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))


def _cross_component_pairs(tiled: DataFrame) -> DataFrame:
    """Return each bucket's pairs that are not yet connected, without generating pairs within its largest component."""
    return tiled.join(_replicate_probe_lines(tiled), ["bucket", "tile"]).filter(
        _is_canonical_comparison()
    )


def _find_edges_by_block(
    tiled: DataFrame,
    spelled: DataFrame,
    signatures_match: Column,
    min_similarity: float,
    texts_per_pass: int,
) -> Iterator[DataFrame]:
    """Yield edges (`a`, `b`) for similar pairs among `_cross_component_pairs`, shuffling about `texts_per_pass` texts at a time.

    Each block of a bucket is joined to each block of its probe lines, so a text is shuffled per block, not per pair.
    """
    n_blocks = F.greatest(
        "tiles", F.least(F.ceil(F.col("n_lines") / BLOCK_LINES), F.lit(MAX_BLOCKS))
    )
    tiled = tiled.withColumn("tiles", n_blocks).withColumn("tile", _tile_id())
    replica_count_expr = "sum(IF(one.component = largest, tiles, 2 * tiles))"
    n_texts, n_block_pairs, n_pairs = tiled.selectExpr(
        replica_count_expr, "sum(tiles * tiles / n_lines)", "sum(n_visitors)"
    ).first()
    if not n_texts:
        return
    n_passes = math.ceil(n_texts / texts_per_pass)
    join_keys = ["bucket", "tile", "lane"]
    parallelism = tiled.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        int(min(n_block_pairs / MAX_BLOCKS, n_pairs / PAIRS_PER_TASK) / n_passes),
        parallelism,
    )
    with_text = tiled.join(spelled, F.col("one.line") == F.col("line"))
    with_text = with_text.withColumn(
        "one", F.col("one").withField("text", F.col("text"))
    )
    is_match = F.when(
        signatures_match & _is_canonical_comparison(),
        is_similar(F.col("one.text"), F.col("other.text"), min_similarity),
    )
    for pass_index in range(n_passes):
        left, right = (
            side.filter(
                F.pmod(F.xxhash64(*join_keys), F.lit(n_passes)) == pass_index
            ).repartition(n_partitions, *join_keys)
            for side in (
                with_text.withColumn("lane", _explode_tiles()),
                _replicate_probe_lines(with_text),
            )
        )
        matches = left.join(right.hint("merge"), join_keys).filter(is_match)
        yield materialize(matches.withColumns(_edge_endpoints()).select("a", "b"))


def _drop_lines(
    rows: DataFrame, text_column: str, count_column: str | None
) -> DataFrame:
    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: doc_lines[index]), "\n"
        )

    text = F.col("row")[text_column]
    output_columns = {
        text_column: F.when(F.col("removed").isNull(), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        )
    }
    if count_column:
        output_columns[count_column] = F.coalesce(
            F.array_size("removed"), F.lit(0)
        ).cast("long")
    return unpack_rows(rows, **output_columns)
