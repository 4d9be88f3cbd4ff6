"""Exact ranks and quantiles for groups of any size.

Spark's built-in `percentile` collects an entire group in one task. This module counts equal values first and
range-partitions the distinct values, so a large group is distributed across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.functions.sql import add_columns, aggregate, array, double, over, select
from rainloom.functions.values import exceeds, is_finite
from rainloom.operators.series import (
    ALL_PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Features,
    Series,
    combine_features,
    derive_features,
)
from rainloom.workspace import materialize


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add `<weight>_before` (the sum over preceding rows) and `<weight>_total` within each group.

    Rows are ordered by the `order_by` column, which must be unique within a group.
    """
    # Range boundaries are sampled, so materialize the partition IDs to keep them stable downstream.
    partitioned_df = materialize(
        add_columns(
            df.repartitionByRange(*keys, order_by), {"_slice": "spark_partition_id()"}
        )
    )
    sum_features = combine_features(
        Features(
            columns={
                f"{w}_before": f"coalesce(_{w}_far, 0) + coalesce(_{w}_near, 0)",
                f"{w}_total": f"_{w}_all",
            },
            frames={f"_{w}_near": (f"sum({w})", ALL_PRECEDING_FRAME)},
            totals={f"_{w}": f"sum({w})"},
            carried={
                f"_{w}_far": (f"sum(_{w})", ALL_PRECEDING_FRAME),
                f"_{w}_all": (f"sum(_{w})", UNBOUNDED_FRAME),
            },
        )
        for w in weights
    )
    partitioned_series = Series(
        tuple(keys), time=order_by, position="_slice", block_size=1
    )
    return derive_features(partitioned_df, partitioned_series, sum_features).drop(
        "_slice"
    )


def assign_dense_ids(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return the distinct values of `column` with consecutive zero-based IDs assigned in ascending order."""
    distinct_df = add_columns(df.select(column).distinct(), {"one": "1"})
    return select(
        running_totals(distinct_df, [], column, ["one"]),
        [column],
        {id_column: "one_before"},
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: dict[str, str], name_column: str
) -> DataFrame:
    """Return the count `n` of each finite `value` per group and expression, identified by `name_column`."""
    exploded_df = df.selectExpr(
        *keys, f"posexplode({array(columns.values())}) AS (_index, value)"
    )
    counts_df = aggregate(
        exploded_df.filter(is_finite("value")),
        [*keys, "_index", "value"],
        {"n": "count(*)"},
    )
    return select(
        counts_df,
        keys,
        {
            name_column: f"{array(map(repr, columns))}[_index]",
            "value": "value",
            "n": "n",
        },
    )


def quantile(q: float) -> str:
    """Build a SQL aggregate for the linearly interpolated quantile of value counts with `running_totals` of `n`."""
    position = f"(n_total - 1) * {double(q)}"
    lower, upper = (
        f"max(IF(n_before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def rank_with_ties(
    df: DataFrame, keys: Sequence[str], value: str, tiebreaker: str
) -> DataFrame:
    """Add `rank_no` by ascending `value` in small groups. Values within the tolerance are ranked by `tiebreaker`."""
    order_by = f"{value}, {tiebreaker}"
    flagged_df = add_columns(
        df, {"_step": exceeds(value, f"lag({value}) {over(keys, order_by)}")}
    )
    tie_groups_df = add_columns(
        flagged_df,
        {"_tier": f"count_if(_step) {over(keys, f'{order_by} {CUMULATIVE_FRAME}')}"},
    )
    return select(
        tie_groups_df,
        df.columns,
        {"rank_no": f"row_number() {over(keys, f'_tier, {tiebreaker}')}"},
    )
