"""Helpers for wide projections.

Feature sets have hundreds of columns. Building them as SQL strings and passing Spark the whole projection at
once is much cheaper than building each expression through JVM calls. Column names must be plain
identifiers; use `rainloom.functions.names` to sanitise them.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double(value: float | None) -> str:
    """Format a finite number or None as an exact SQL DOUBLE literal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def total(exprs: Iterable[str]) -> str:
    return f"({' + '.join(exprs) or '0D'})"


def count_true(conditions: Iterable[str]) -> str:
    """Return the number of true conditions as a double."""
    return total(f"double({condition})" for condition in conditions)


def array(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def greatest(exprs: Iterable[str]) -> str:
    return _extreme("greatest", list(exprs))


def least(exprs: Iterable[str]) -> str:
    return _extreme("least", list(exprs))


def _extreme(function_name: str, exprs: list[str]) -> str:
    return exprs[0] if len(exprs) == 1 else f"{function_name}({', '.join(exprs)})"


def case_when(cases: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"


def over(keys: Sequence[str], order_by: str = "") -> str:
    """Build an OVER clause partitioned by `keys`. `order_by` may end with a window frame."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + order_by if order_by else ''})"


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [
        name if expr == name else f"{expr} AS {name}" for name, expr in columns.items()
    ]


def select(
    df: DataFrame, keep_cols: Iterable[str], columns: Mapping[str, str]
) -> DataFrame:
    """Select `keep_cols`, followed by the named expressions."""
    return df.selectExpr(*keep_cols, *alias_expressions(columns))


def add_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Append the named expressions, replacing existing columns of the same name without reordering them."""
    return (
        select(df, (), {name: name for name in df.columns} | dict(columns))
        if columns
        else df
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(columns)))


def stack(
    df: DataFrame,
    keep_cols: Iterable[str],
    key_col: str,
    fields_by_key: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per entry of `fields_by_key`, storing the entry's key in `key_col`."""
    structs = (
        f"struct({', '.join(alias_expressions({key_col: repr(key), **fields}))})"
        for key, fields in fields_by_key.items()
    )
    return df.selectExpr(*keep_cols, f"inline({array(structs)})")
