"""SQL expressions for missing values, safe division and floating-point comparisons with a tolerance."""

from collections.abc import Iterable

from rainloom.functions.sql import double

# Sentinel that stations report for a missing value.
MISSING_CODE = -9999

# Epsilon added to the absolute denominator to avoid division by zero.
RATIO_GUARD = 1e-6

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9


def is_finite(expr: str) -> str:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return f"coalesce(abs({expr}) < double('inf'), false)"


def finite_or_null(expr: str) -> str:
    return f"IF({is_finite(expr)}, {expr}, NULL)"


def valid_reading_or_null(expr: str) -> str:
    """Return the sensor reading, or null if it is non-finite or the missing-value sentinel."""
    return f"IF({is_finite(expr)} AND {expr} != {MISSING_CODE}, {expr}, NULL)"


def any_null(columns: Iterable[str]) -> str:
    return f"({' OR '.join(f'{column} IS NULL' for column in columns)})"


def all_known(values: str) -> str:
    """Check that an array has no null or NaN. With a null element, `array_contains` returns null instead of false."""
    return f"(array_contains({values}, double('nan')) <=> false)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide by the absolute denominator plus an epsilon to keep the ratio finite."""
    return f"(({numerator}) / (abs({denominator}) + {double(RATIO_GUARD)}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def exceeds(a: str, b: str) -> str:
    return f"({a} - ({b}) > {double(TOLERANCE)})"


def reaches(a: str, b: str) -> str:
    return f"({a} - ({b}) >= {double(-TOLERANCE)})"


def is_zero(expr: str) -> str:
    return f"(abs({expr}) <= {double(TOLERANCE)})"


def bin_index(expr: str, low: str, high: str, n_bins: str | int) -> str:
    """Return the zero-based equal-width bin index. Bins include their lower edge; the last includes both edges."""
    position = f"({expr} - {low} + {double(TOLERANCE)}) * {n_bins} / ({high} - {low})"
    return f"IF({exceeds(high, low)}, int(least({position}, {n_bins} - 1)), 0)"


def uniform(key: str, seed: int) -> str:
    """Hash `key` and `seed` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({seed}, {key}), 11) * {double(2.0**-53)})"
