"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies and the remaining 0.3 is
sampled. The sample is stratified by length, which preserves the source's length distribution and makes the sampled
word count closely predictable. Each length class has a fixed sample size. Within a class, inclusion probability
increases with length, and the documents with the smallest ratio of random odds to inclusion odds are selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.rows import document_key, pack_rows, unpack_rows
from rainloom.llm.text import null_to_empty, split_words
from rainloom.operators.groups import attach
from rainloom.operators.ranks import running_totals
from rainloom.workspace import materialize

CLASSES_PER_DOUBLING = 4
ROWS_PER_BAND = 200


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row's id, `size` in words, `source_size`, source `target`, `copies` and `taken` word count.

    `weights` are assigned cyclically to the sources in code point order, nulls last. The total word budget is `budget`
    times the input word count. Each target is capped at `max_copies` times the source size, and any excess is
    redistributed to the other sources by weight.

    Sampling depends only on ids, texts, sources and `seed`, so it is deterministic regardless of partitioning. Text
    that is null or has no words has size 0 and gets no copies; long texts are not truncated. Rows with null or
    duplicate ids are counted individually, and exact duplicates may be only partly sampled. Other columns are
    ignored, and empty input returns no rows.
    """
    key = document_key(id_column, text_column, source_column)
    plan = _plan(
        _sizes(docs, key, text_column, source_column), weights, budget, max_copies, seed
    )
    output_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        F.col("doc.id").alias(id_column),
        "size",
        "source_size",
        "target",
        "copies",
        output_words,
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed dataset, repeating each full row by its copy count from `plan_mix`.

    Rows with the same id, text and source are all emitted as copies of one representative row.
    """
    key = document_key(id_column, text_column, source_column)
    plan = _plan(
        _sizes(docs, key, text_column, source_column), weights, budget, max_copies, seed
    )
    copy_counts = (
        plan.filter("copies > 0").groupBy("doc").agg(F.sum("copies").alias("copies"))
    )
    selected = pack_rows(docs, key).join(copy_counts, "doc").dropDuplicates(["doc"])
    return unpack_rows(
        selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def compute_source_targets(
    sizes: DataFrame, weights: Sequence[float], budget: float, max_copies: int
) -> DataFrame:
    """Compute the `source_size` and `target` of each `source` from the per-document `size` column."""
    if not weights or min(weights) <= 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "Weights must be positive, the budget not negative, and at least one copy allowed"
        )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(1).alias("one")
    )
    weight = F.get(
        F.lit(list(map(float, weights))),
        (F.col("one_before") % len(weights)).cast("int"),
    )
    sources = materialize(
        running_totals(totals, [], "source", ["one"]).withColumn("weight", weight)
    )
    cap = (max_copies * F.col("source_size")).cast("double")

    # Iterate to convergence: capping a source raises the words per unit weight for the rest, which may cap more.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * F.col("weight")
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, words_per_weight * F.col("weight")).alias("target"),
            )
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _sizes(
    docs: DataFrame, key: Column, text_column: str, source_column: str
) -> DataFrame:
    # The prefix gives the null source a non-null join key that sorts last.
    source = F.coalesce(
        F.concat(F.lit("0"), F.col(source_column).cast("string")), F.lit("1")
    )
    size = F.size(split_words(null_to_empty(text_column))).cast("long")
    return materialize(
        docs.select(key.alias("doc"), source.alias("source"), size.alias("size"))
    )


def _plan(
    sizes: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    targets = compute_source_targets(sizes, weights, budget, max_copies)
    stratified = sizes.withColumn(
        "length_class",
        F.coalesce(F.floor(CLASSES_PER_DOUBLING * F.log2("size")), F.lit(-1)),
    )
    rows = attach(
        stratified, _allocate_quotas(stratified, targets), ["source", "length_class"]
    )
    flagged = _mark_pareto_sample(rows, seed)
    copies = F.when(
        F.col("size") > 0, F.col("certain") + F.col("drawn").cast("long")
    ).otherwise(0)
    return flagged.withColumn("copies", copies)


def _allocate_quotas(stratified: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the guaranteed copies (`certain`) and the remainder's `sample_size` per source and length class.

    Classes are allocated longest first, and each compensates for the rounding error of the previous ones.
    """
    aggregations = F.count("*").alias("n_docs"), F.sum("size").alias("n_words")
    class_stats = stratified.groupBy("source", "length_class").agg(*aggregations)
    longest_first = F.sort_array(
        F.collect_list(F.struct("length_class", "n_docs", "n_words")), asc=False
    )
    sources = (
        class_stats.groupBy("source")
        .agg(longest_first.alias("classes"))
        .join(targets, "source")
    )

    def allocate_class(acc: Column, stats: Column) -> Column:
        fraction = F.least(
            F.greatest(F.try_divide(acc["wanted"], acc["left"]), F.lit(0.0)), F.lit(1.0)
        )
        sample_size = F.round(fraction * stats["n_docs"]).cast("long")
        return F.struct(
            (acc["wanted"] - sample_size / stats["n_docs"] * stats["n_words"]).alias(
                "wanted"
            ),
            (acc["left"] - stats["n_words"]).alias("left"),
            F.array_append(acc["counts"], sample_size).alias("counts"),
        )

    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    initial_state = F.struct(
        (F.col("target") - base_copies * F.col("source_size")).alias("wanted"),
        F.col("source_size").alias("left"),
        F.array().cast("array<long>").alias("counts"),
    )
    sample_sizes = F.aggregate("classes", initial_state, allocate_class)["counts"]
    quotas = F.zip_with(
        "classes",
        sample_sizes,
        lambda stats, sample_size: stats.withField("sample_size", sample_size),
    )
    return sources.select(
        "source",
        "source_size",
        "target",
        base_copies.alias("certain"),
        F.inline(quotas),
    )


def _mark_pareto_sample(rows: DataFrame, seed: int) -> DataFrame:
    """Add a `drawn` flag that is true for the first `sample_size` rows of each class in Pareto order.

    Each class is range-partitioned into bands along that order, so no window sorts more than one band.
    """
    fraction = F.col("sample_size") / F.col("n_docs")
    # Inclusion probability is proportional to size, and damped for sampling fractions above 0.5 to stay below 1.
    # The probabilities sum to the sample size.
    relative_size = F.try_divide(F.col("size") * F.col("n_docs"), F.col("n_words"))
    inclusion_prob = fraction + F.least(fraction, 1 - fraction) * (relative_size - 1)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc", F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    # The odds ratio is undefined when the sampling fraction is 0 or 1, but any order works in that case.
    sort_key = F.coalesce(
        F.try_divide(_odds(uniform), _odds(inclusion_prob)), _odds(uniform)
    )
    scaled_key = F.col("order") * F.when(
        fraction > 0, F.coalesce(_odds(fraction), F.lit(1.0))
    ).otherwise(1.0)
    band = F.floor((1 - 1 / (1 + scaled_key)) * F.ceil(F.col("n_docs") / ROWS_PER_BAND))
    banded = rows.withColumn("order", sort_key).withColumn("band", band)

    keys = ["source", "length_class", "band"]
    band_offset = F.sum("count").over(
        Window.partitionBy(keys[:2]).orderBy("band")
    ) - F.col("count")
    offsets = banded.groupBy(keys).count().select(*keys, band_offset.alias("earlier"))
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy(keys).orderBy("order", "doc")
    )
    return attach(banded, offsets, keys, hot_groups=False).withColumn(
        "drawn", rank <= F.col("sample_size")
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)
