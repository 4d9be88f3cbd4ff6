"""Window functions over series of any length.

A window partitioned by station processes an entire station in one task. This module splits each series into
blocks of bounded size and partitions windows by series and block. Data crosses block boundaries
in two ways:

* Lookback rows: the rows immediately preceding a block are copied into it, for lags and rolling frames.
* Carried values: each block is aggregated to one row, a window over those rows computes the state carried into
  each block, and the result is joined back. This supports fills, streaks and other unbounded computations.

`Features` specifies what to compute, and `derive_features` computes any combination with one shuffle of the rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from rainloom.columns import SPLIT, STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, over, select
from rainloom.functions.times import HOUR_SECONDS, hour_number, second_number
from rainloom.functions.values import any_null
from rainloom.operators.sliding import SlidingAggregate, add_sliding_aggregates
from rainloom.workspace import materialize

BLOCK = "_block"

# The row's `Series.position`, or its hour number if the series has none.
POSITION = "_position"

# False for lookback rows copied from an earlier block.
IS_OWN_ROW = "_own"

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ALL_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
NO_FRAME = ""


def preceding_frame(n_rows: int) -> str:
    """Return a window frame covering the `n_rows` rows before the current row."""
    return f"ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING"


def trailing_frame(n_rows: int) -> str:
    """Return a window frame of `n_rows` rows ending at the current row."""
    return f"ROWS BETWEEN {n_rows - 1} PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Series:
    """Specifies how a table is partitioned into series. Keys and time must be non-null and jointly unique.

    `position` is an optional integer expression that increases by one per row. If it is set, a block
    spans `block_size` rows. Otherwise a block spans `block_size` hours, regardless of row spacing.

    If `tasks` is set, blocks are range-partitioned by time into that many partitions. This avoids an extra
    shuffle for wide results that are written by period.
    """

    keys: tuple[str, ...]
    time: str = TIME
    position: str | None = None
    block_size: int = 2048
    tasks: int | None = None

    def hourly(self) -> "Series":
        """Return a copy of this series that assumes exactly one row per hour."""
        return replace(self, position=hour_number(self.time))

    def as_spaced_in(self, df: DataFrame) -> "Series":
        """Return `hourly()`, which saves shuffles, if `df` is hourly with no gaps; otherwise return this series.

        The check takes one pass over `df`. If `position` is already set, the series is returned without validation.
        """
        if self.position:
            return self
        second = second_number(self.time)
        hour = hour_number(self.time)
        times_df = select(
            df, self.keys, {"hour": hour, "phase": f"{second} % {HOUR_SECONDS}"}
        )
        is_regular = "min(phase) = max(phase) AND count(*) = max(hour) - min(hour) + 1"
        irregular_df = aggregate(times_df, self.keys, {"regular": is_regular}).filter(
            "NOT regular"
        )
        return self if irregular_df.count() else self.hourly()

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.time]

    @property
    def block_key(self) -> list[str]:
        return [*self.keys, BLOCK]


# Raw readings form one series per station; prepared hours form one per station and split.
READINGS = Series((STATION,))
PREPARED = Series((STATION, SPLIT))

# Prepared hours that are known to have no gaps, such as the preprocessing output.
GAP_FREE = PREPARED.hourly()


@dataclass(frozen=True)
class Features:
    """Specifies columns to add to each row of a series. Combining instances with `+` deduplicates shared helpers.

    columns: output columns, as SQL expressions over the input columns and the helper columns below.
    frames: helper window expressions within a block, as (function call, frame) pairs.
    sliding: helper aggregates over sliding frames, for features that need many of them.
    lookback: number of preceding rows the helpers require.
    totals: per-block aggregates, excluding lookback rows.
    carried: helper window expressions over the `totals` of the series' blocks, in time order.
    per_block: helper scalar expressions over `carried`, evaluated once per block.
    by_position: whether the SQL references `POSITION`, so a series without a position must be numbered first.
    """

    columns: dict[str, str] = field(default_factory=dict)
    frames: dict[str, tuple[str, str]] = field(default_factory=dict)
    sliding: dict[str, SlidingAggregate] = field(default_factory=dict)
    lookback: int = 0
    totals: dict[str, str] = field(default_factory=dict)
    carried: dict[str, tuple[str, str]] = field(default_factory=dict)
    per_block: dict[str, str] = field(default_factory=dict)
    by_position: bool = False

    def __add__(self, other: "Features") -> "Features":
        return combine_features([self, other])

    @property
    def names(self) -> list[str]:
        return list(self.columns)


def combine_features(specs: Iterable[Features]) -> Features:
    specs = list(specs)

    def merge_dicts(mappings: Iterable[dict]) -> dict:
        return {name: value for mapping in mappings for name, value in mapping.items()}

    return Features(
        columns=merge_dicts(spec.columns for spec in specs),
        frames=merge_dicts(spec.frames for spec in specs),
        sliding=merge_dicts(spec.sliding for spec in specs),
        lookback=max((spec.lookback for spec in specs), default=0),
        totals=merge_dicts(spec.totals for spec in specs),
        carried=merge_dicts(spec.carried for spec in specs),
        per_block=merge_dicts(spec.per_block for spec in specs),
        by_position=any(spec.by_position for spec in specs),
    )


ROW_NO = "row_no"
N_ROWS = "n_rows"

_ROW_NUMBER_FEATURES = Features(
    columns={
        ROW_NO: "coalesce(_rows_before, 0) + _row_in_block",
        N_ROWS: "_rows_in_series",
    },
    frames={"_row_in_block": ("row_number()", NO_FRAME)},
    totals={"_rows": "count(*)"},
    carried={
        "_rows_before": ("sum(_rows)", ALL_PRECEDING_FRAME),
        "_rows_in_series": ("sum(_rows)", UNBOUNDED_FRAME),
    },
)


def number_rows(df: DataFrame, series: Series) -> DataFrame:
    """Add `row_no`, the one-based row number in time order, and `n_rows`, the length of the series."""
    return derive_features(df, series, _ROW_NUMBER_FEATURES)


def with_blocks(df: DataFrame, series: Series) -> DataFrame:
    """Add each row's position and block ID."""
    positioned_df = add_columns(
        df, {POSITION: f"coalesce({series.position or hour_number(series.time)}, 0)"}
    )
    return add_columns(
        positioned_df,
        {BLOCK: f"coalesce({POSITION} div {series.block_size}, 0)", IS_OWN_ROW: "true"},
    )


def derive_features(
    df: DataFrame, series: Series, features: Features, beside: DataFrame | None = None
) -> DataFrame:
    """Add the feature columns, replacing any existing columns with the same names.

    `beside` optionally provides extra columns, which are first left-joined on the series keys and time.
    Block totals must not depend on these columns.
    """
    input_df = df if beside is None else _join_extra_columns(df, beside, series)
    if features.by_position and series.position is None:
        numbered_df = materialize(number_rows(input_df, series).drop(N_ROWS))
        return derive_features(
            numbered_df, replace(series, position=ROW_NO), features
        ).drop(ROW_NO)

    frames = dict(features.frames)
    if features.sliding:
        frames["_opens_block"] = ("1 = row_number()", NO_FRAME)

    def repartition_and_sort(rows: DataFrame) -> DataFrame:
        if series.tasks:
            rows = rows.repartitionByRange(series.tasks, BLOCK, *series.keys)
        else:
            rows = rows.repartition(*series.block_key)
        return rows.sortWithinPartitions(*series.block_key, series.time)

    def join_carried_values(rows: DataFrame) -> DataFrame:
        if not features.carried:
            return rows
        totals_df = aggregate(
            with_blocks(df, series), series.block_key, features.totals
        )
        carried_df = select(
            totals_df,
            series.block_key,
            _build_window_exprs(features.carried, series.keys, BLOCK),
        )
        # A sort-merge join avoids reshuffling rows that are already hash-partitioned and sorted by block.
        return rows.join(
            add_columns(carried_df, features.per_block).hint("merge"), series.block_key
        )

    def add_window_columns(rows: DataFrame) -> DataFrame:
        # Repartition first to keep the window functions' computed arguments out of the shuffle and sort.
        return (
            add_columns(
                repartition_and_sort(rows),
                _build_window_exprs(frames, series.block_key, series.time),
            )
            if frames
            else rows
        )

    def assign_blocks(rows: DataFrame) -> DataFrame:
        return _with_lookback_rows(
            with_blocks(rows, series), series, features.lookback if frames else 0
        )

    if beside is not None and series == series.hourly() and not series.tasks:
        # The block depends only on the timestamp, so the tables can be merged per block without an extra shuffle.
        rows = _merge_extra_rows(
            repartition_and_sort(assign_blocks(_union_extra_rows(df, beside, series))),
            series,
        )
    else:
        rows = assign_blocks(input_df)
    rows = (
        add_window_columns(join_carried_values(rows))
        if series.tasks
        else join_carried_values(add_window_columns(rows))
    )
    if features.sliding:
        # The rows are already partitioned and sorted this way, so Spark plans no additional shuffle or sort.
        rows = add_sliding_aggregates(
            rows if series.tasks else repartition_and_sort(rows),
            features.sliding,
            "_opens_block",
        )
    return select(
        rows.filter(IS_OWN_ROW),
        (),
        {name: name for name in input_df.columns} | features.columns,
    )


def _join_extra_columns(df: DataFrame, beside: DataFrame, series: Series) -> DataFrame:
    return df.join(beside, series.row_key, "left").select(
        *df.columns, *beside.drop(*series.row_key).columns
    )


def _union_extra_rows(df: DataFrame, beside: DataFrame, series: Series) -> DataFrame:
    """Union `df` with the `beside` rows that have non-null join keys, packing their other columns into `_beside`."""
    extra_struct = f"struct({', '.join(beside.drop(*series.row_key).columns)})"
    packed_df = select(
        beside.filter(f"NOT {any_null(series.row_key)}"),
        series.row_key,
        {"_beside": extra_struct},
    )
    return df.unionByName(packed_df, allowMissingColumns=True)


def _merge_extra_rows(unioned_df: DataFrame, series: Series) -> DataFrame:
    """Reproduce the `_join_extra_columns` left join from `_union_extra_rows` output partitioned by block."""
    matches_expr = f"collect_list(_beside) {over([*series.block_key, series.time])}"
    left_df = add_columns(unioned_df, {"_matches": matches_expr}).filter(
        "_beside IS NULL"
    )
    return left_df.selectExpr(
        *unioned_df.drop("_beside").columns, "inline_outer(_matches)"
    )


def _build_window_exprs(
    specs: dict[str, tuple[str, str]], keys: Iterable[str], order_by: str
) -> dict[str, str]:
    return {
        name: f"{call} {over(list(keys), f'{order_by} {frame}')}"
        for name, (call, frame) in specs.items()
    }


def _with_lookback_rows(
    blocks_df: DataFrame, series: Series, lookback: int
) -> DataFrame:
    """Copy into each block the `lookback` rows that precede it in its series."""
    if lookback == 0:
        return blocks_df
    data_columns = [
        name for name in blocks_df.columns if name not in (BLOCK, IS_OWN_ROW)
    ]
    if series.position:
        last_target_block = f"({POSITION} + {lookback}) div {series.block_size}"
        replicated_df = blocks_df.selectExpr(
            *data_columns,
            f"posexplode(sequence({BLOCK}, {last_target_block})) AS (_copy, _to)",
        )
        return select(
            replicated_df, data_columns, {BLOCK: "_to", IS_OWN_ROW: "_copy = 0"}
        )

    # Later blocks only need the last `lookback` rows of a block. Copy each of these tail rows to the blocks
    # of the next `lookback` tail rows, which also propagates it across sparse or empty blocks.
    reverse_row_number = f"row_number() {over(series.block_key, f'{series.time} DESC')}"
    tails_df = add_columns(blocks_df, {"_from_end": reverse_row_number}).filter(
        f"_from_end <= {lookback}"
    )
    lookahead_window = over(
        series.keys, f"{series.time} ROWS BETWEEN 1 FOLLOWING AND {lookback} FOLLOWING"
    )
    tails_df = add_columns(
        tails_df,
        {"_readers": f"array_remove(collect_set({BLOCK}) {lookahead_window}, {BLOCK})"},
    )
    return blocks_df.unionByName(
        select(
            tails_df, data_columns, {BLOCK: "explode(_readers)", IS_OWN_ROW: "false"}
        )
    )
