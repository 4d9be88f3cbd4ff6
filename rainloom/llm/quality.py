"""Document quality filters with a statistical guarantee on the false rejection rate.

Fixed base rules remove very short and very repetitive texts. The other rules tighten together over a sequence of
cutoffs that is fixed before any label is seen, so all labelled documents serve as a holdout set. In each stratum a
step is certified if the exact binomial (Clopper-Pearson) upper bound on its false rejection rate is within the allowed
risk. Steps are tested from the most lenient up to the first failure (fixed-sequence testing), and the error probability
is split across strata (Bonferroni correction). The guarantee therefore holds simultaneously for all certified steps in
all strata, and any of them may be selected. See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.rows import document_key, pack_rows, unpack_rows
from rainloom.llm.text import WORD_PATTERN, let, null_to_empty, split_words
from rainloom.operators.groups import attach
from rainloom.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CALIBRATION_STEPS = 20
BISECTION_ITERATIONS = 40


@dataclass(frozen=True)
class QualityRule:
    """A cutoff on the ratio `counted / per` that tightens from `mild` to `strict`. Values on the `mild` side fail."""

    name: str
    counted: str
    per: str
    mild: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the cutoff at `step`, or null at step 0, where nothing is rejected."""
        return F.when(
            step > 0,
            self.mild
            * F.pow(self.strict / self.mild, (step - 1) / (CALIBRATION_STEPS - 1)),
        )

    def fails(self, step: Column) -> Column:
        ratio = F.try_divide(self.counted, self.per)
        cutoff = self.cutoff(step)
        return F.coalesce(
            ratio > cutoff if self.mild > self.strict else ratio < cutoff, F.lit(False)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", mild=2.0, strict=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", mild=0.95, strict=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", mild=0.5, strict=0.25),
    QualityRule("long_words", "word_chars", "n_words", mild=40.0, strict=8.0),
    QualityRule("short_words", "word_chars", "n_words", mild=1.2, strict=3.5),
)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by any word trigram that occurs more than once.
    """

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def compute_quality_metrics(
    docs: DataFrame,
    strata: Sequence[str] = ("lang",),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize `doc`, `text_hash`, `stratum` (as JSON), the `text_counts` and `base_failed` for each input row."""
    metrics_df = docs.select(
        document_key(id_column, text_column, *strata).alias("doc"),
        F.xxhash64(text_column).alias("text_hash"),
        F.to_json(F.struct(*strata)).alias("stratum"),
        F.inline(F.array(text_counts(null_to_empty(text_column)))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return materialize(
        metrics_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error_prob: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the selected `step`, its cutoffs and its holdout statistics for each stratum with a certified step.

    `labels` has two columns: an id, and 1 for good or 0 for bad. With probability 1 - `error_prob`, the cutoffs of
    every stratum reject at most a fraction `risk` of the good documents that pass the base rules. The certified step
    with the fewest holdout errors is selected, taking the middle one on ties. Duplicate texts count as one sample,
    null labels are ignored, and a text with conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0 < error_prob < 0.5):
        raise ValueError(
            "The risk must lie between 0 and 1, and the error probability between 0 and 0.5"
        )
    counts_df = materialize(_count_rejections_by_step(metrics_df, labels, rules))
    alpha = error_prob / max(1, counts_df.filter("step = 1").count())
    good_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    # Rejections are monotonic in the step, so the steps that pass are exactly those before the first failure.
    certified_df = counts_df.filter(
        F.when(
            good_rejected < risk * n_good,
            binomial_cdf(good_rejected, n_good, F.lit(risk)) <= alpha,
        )
    )
    ranked_df = certified_df.withColumn(
        "place",
        F.rank().over(
            Window.partitionBy("stratum").orderBy(good_rejected - F.col("bad_rejected"))
        ),
    )
    step_stats = F.struct("step", "n_good", "good_rejected", "n_bad", "bad_rejected")
    best_df = (
        ranked_df.filter("place = 1")
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list(step_stats)).alias("steps"))
    )
    selected_df = best_df.select(
        "stratum", F.inline(F.array(F.get("steps", (F.size("steps") / 2).cast("int"))))
    )
    cutoffs = {f"{rule.name}_cutoff": rule.cutoff(F.col("step")) for rule in rules}
    return selected_df.withColumns(
        {"risk_bound": binomial_upper_bound(good_rejected, n_good, alpha), **cutoffs}
    )


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the `failed_rules` and `kept` columns. Only the base rules apply in a stratum without cutoffs."""
    joined_df = attach(
        metrics_df, cutoffs_df.select("stratum", "step"), ["stratum"], "left"
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.fails(F.col("step")), rule.name) for rule in rules))
    )
    assessed_df = joined_df.withColumn("failed_rules", failed_rules)
    return assessed_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop("step")


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    error_prob: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the id, `stratum`, the `text_counts`, `base_failed`, `failed_rules` and `kept` for each input row.

    A null or empty text has no words and fails the base rules; long texts are not truncated. Null is a valid stratum,
    a null id matches no label, and a value equal to its cutoff passes. Duplicate rows are preserved, other columns
    are ignored, and an empty input returns no rows. With too few labels only the base rules apply.
    """
    metrics_df = compute_quality_metrics(docs, strata, id_column, text_column)
    assessed_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(
            metrics_df, labels.select(id_column, label_column), risk, error_prob
        ),
    )
    return assessed_df.select(
        F.col("doc.id").alias(id_column), *assessed_df.drop("doc", "text_hash").columns
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    error_prob: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all their input columns."""
    metrics_df = compute_quality_metrics(docs, strata, id_column, text_column)
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels.select(id_column, label_column), risk, error_prob
    )
    rejected_df = apply_cutoffs(metrics_df, cutoffs_df).filter("not kept").select("doc")
    packed_df = pack_rows(docs, document_key(id_column, text_column, *strata))
    return unpack_rows(packed_df.join(rejected_df.distinct(), "doc", "anti"))


def binomial_cdf(successes: Column, trials: Column, prob: Column) -> Column:
    """Return the exact binomial probability P(X <= `successes`), summed term by term in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k * prob / (1 - prob))
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * F.log1p(-prob)
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(
            counts,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        )["total"]
    )


def binomial_upper_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the success probability at which P(X <= `successes`) equals `alpha`."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        return F.when(
            binomial_cdf(successes, trials, bound - step) <= alpha, bound - step
        ).otherwise(bound)

    return F.aggregate(
        F.lit([0.5**power for power in range(1, BISECTION_ITERATIONS + 1)]),
        F.lit(1.0),
        tighten_bound,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def count_covered_words(trigrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(trigrams) - 1)
        dup_indices = F.filter(
            indices, lambda i: trigrams[i]["words"] == trigrams[i - 1]["words"]
        )
        starts = F.flatten(
            F.transform(
                dup_indices,
                lambda i: F.array(trigrams[i - 1]["start"], trigrams[i]["start"]),
            )
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    def build_trigram(start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("words"), start.alias("start"))

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )


def _count_rejections_by_step(
    metrics_df: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good and bad holdout texts, and how many of each are rejected, per stratum and step."""
    valid_labels_df = labels.toDF("id", "label").filter(
        F.col("label").cast("int").isin(0, 1)
    )
    deduped_labels_df = valid_labels_df.groupBy("id").agg(
        F.bool_or(F.col("label").cast("boolean")).alias("good")
    )
    labelled_df = metrics_df.filter("not base_failed").join(
        deduped_labels_df, F.col("doc.id") == F.col("id")
    )
    count_columns = sorted(
        {name for rule in rules for name in (rule.counted, rule.per)}
    )
    holdout_df = labelled_df.groupBy("stratum", "text_hash", *count_columns).agg(
        F.bool_or("good").alias("good")
    )
    exploded_df = holdout_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(CALIBRATION_STEPS)))
    )
    is_good = F.col("good")
    is_rejected = F.array_max(F.array(*(rule.fails(F.col("step")) for rule in rules)))
    return exploded_df.groupBy("stratum", "step").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good).alias("n_bad"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )
