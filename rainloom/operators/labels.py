"""Create rain labels, join them to hourly data, and audit them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainloom.columns import RAIN, RAIN_NEXT
from rainloom.functions.sql import (
    add_columns,
    aggregate,
    double,
    case_when,
    over,
    select,
)
from rainloom.functions.times import ONE_HOUR, hour_number
from rainloom.operators.gaps import forward_fill, interpolate, resample_hourly
from rainloom.operators.series import (
    NO_FRAME,
    PREPARED,
    Features,
    Series,
    derive_features,
)
from rainloom.workspace import materialize


def is_wet(precipitation: str = "precipitation", threshold: float = 0.0) -> str:
    """Return a SQL predicate for precipitation above `threshold`. Nulls count as dry."""
    return f"coalesce({precipitation} > {double(threshold)}, false)"


def with_rain(df: DataFrame) -> DataFrame:
    """Add the 0/1 `rain` label for the current hour."""
    return add_columns(df, {RAIN: f"int({is_wet()})"})


def with_label(
    df: DataFrame, labels: DataFrame, series: Series = PREPARED, how: str = "inner"
) -> DataFrame:
    """Add `rain` by joining the labels on series and hour."""
    return df.join(labels.select(*series.row_key, RAIN), series.row_key, how).select(
        *df.columns, RAIN
    )


def next_hour_targets(labels: DataFrame, series: Series = PREPARED) -> DataFrame:
    """Shift each label back one hour to form the `rain_next` target."""
    return select(
        labels,
        series.keys,
        {series.time: f"{series.time} - {ONE_HOUR}", RAIN_NEXT: RAIN},
    )


def with_next_label(
    df: DataFrame, labels: DataFrame, series: Series = PREPARED, how: str = "inner"
) -> DataFrame:
    """Add `rain_next` from the label of the same series one hour later."""
    return df.join(next_hour_targets(labels, series), series.row_key, how).select(
        *df.columns, RAIN_NEXT
    )


def class_balance(
    df: DataFrame, keys: Sequence[str], label: str = RAIN_NEXT
) -> DataFrame:
    """Return the count and proportion of hours per class in each group."""
    counts = aggregate(df, [*keys, label], {"n_hours": "count(*)"})
    return add_columns(counts, {"class_share": f"n_hours / sum(n_hours) {over(keys)}"})


def audit_filled_labels(readings: DataFrame, series: Series) -> DataFrame:
    """Count measured wet hours per series, and the wet hours that forward fill or interpolation would impute."""
    resampled = resample_hourly(
        readings.select(*series.row_key, "precipitation"), series
    )
    hour = hour_number(series.time)
    measured_at = f"IF(precipitation IS NULL, NULL, {hour})"
    fill_cols = {
        "carried": "precipitation",
        "bridged": "precipitation",
        "measured_at": measured_at,
    }
    imputed = materialize(
        interpolate(add_columns(resampled, fill_cols), series, ["bridged"])
    )
    imputed = forward_fill(imputed, series, ["carried", "measured_at"])
    in_gap = f"measured_at < {hour}"
    agg_exprs = {
        "grid_hours": "count(*)",
        "measured_hours": "count(precipitation)",
        "measured_wet": f"count_if({is_wet()})",
        "gap_hours": f"count_if({in_gap})",
        "longest_gap": f"coalesce(max({hour} - measured_at), 0)",
        "carried_wet": f"count_if({in_gap} AND {is_wet('carried')})",
        "interpolated_wet": f"count_if({in_gap} AND {is_wet('bridged')})",
    }
    return aggregate(imputed, series.keys, agg_exprs)


def rain_chance_by_spell(
    readings: DataFrame, series: Series, max_hours: int = 6
) -> DataFrame:
    """Compute the probability of rain in the next hour by the type and length of the current wet or dry spell.

    An hour's spell is wet if it rained in the previous hour. Spells of `max_hours` or longer share one bucket.
    """
    resampled = resample_hourly(
        readings.select(*series.row_key, "precipitation"), series
    )
    imputed = interpolate(resampled, series, ["precipitation"]).filter(
        "precipitation IS NOT NULL"
    )

    # Treat each row as the outcome for the previous hour, so that only lagged values are needed.
    def was_wet(lag: int) -> str:
        return is_wet(f"_back_{lag + 1}")

    length_cases = (
        (f"_back_{n + 1} IS NULL OR {was_wet(n + 1)} != {was_wet(1)}", n)
        for n in range(1, max_hours + 1)
    )
    spell_features = Features(
        columns={
            "spell": f"CASE WHEN _back_1 IS NULL THEN NULL WHEN {was_wet(1)} THEN 'wet' ELSE 'dry' END",
            "spell_hours": case_when(length_cases, max_hours),
        },
        frames={
            f"_back_{n}": (f"lag(precipitation, {n})", NO_FRAME)
            for n in range(1, max_hours + 3)
        },
        lookback=max_hours + 2,
    )
    outcomes = derive_features(imputed, series.hourly(), spell_features).filter(
        "spell IS NOT NULL"
    )
    count_exprs = {"n_hours": "count(*)", "rain_hours": f"count_if({is_wet()})"}
    spell_counts = aggregate(
        outcomes, [*series.keys, "spell", "spell_hours"], count_exprs
    )
    return add_columns(spell_counts, {"rain_chance": "rain_hours / n_hours"})
