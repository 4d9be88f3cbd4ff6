"""Rain spells: maximal runs of a station's wet hours, with at most one hour between consecutive timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.columns import STATION, TIME
from rainloom.functions.sql import add_columns, aggregate, over, select
from rainloom.functions.times import ONE_HOUR
from rainloom.operators.labels import is_wet
from rainloom.operators.series import CUMULATIVE_FRAME

_SPELL_AGGREGATES = {
    "start_ts": "min(start_ts)",
    "end_ts": "max(end_ts)",
    "n_hours": "sum(n_hours)",
    "total_mm": "sum(total_mm)",
    "peak_mm": "max(peak_mm)",
}


def single_hour_spells(hours: DataFrame) -> DataFrame:
    """Convert each wet hour to a one-hour spell."""
    return select(
        hours.filter(is_wet()),
        [STATION],
        dict(zip(_SPELL_AGGREGATES, (TIME, TIME, "1L", *["precipitation"] * 2))),
    )


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge adjacent spells. The input spells must not overlap.

    Spells are merged within each year first. Only a year's first and last spells can cross a year boundary,
    so the task that merges a station across years processes at most two spells per year.
    """
    yearly_df = _merge_adjacent(
        add_columns(spells, {"_year": "year(start_ts)"}), [STATION, "_year"]
    )
    reaches_year_end = f"year(end_ts + {ONE_HOUR}) > _year"
    is_first_in_year = f"row_number() {over([STATION, '_year'], 'start_ts')} = 1"
    keyed_df = add_columns(
        yearly_df,
        {"_apart": f"IF({is_first_in_year} OR {reaches_year_end}, NULL, _year)"},
    )
    return _merge_adjacent(keyed_df, [STATION, "_apart"]).drop("_apart")


def _merge_adjacent(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    flagged_df = add_columns(
        spells,
        {"_break": f"start_ts > lag(end_ts) {over(keys, 'start_ts')} + {ONE_HOUR}"},
    )
    runs_df = add_columns(
        flagged_df,
        {"_run": f"count_if(_break) {over(keys, f'start_ts {CUMULATIVE_FRAME}')}"},
    )
    return aggregate(runs_df, [*keys, "_run"], _SPELL_AGGREGATES).drop("_run")
