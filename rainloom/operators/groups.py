"""Skew-resistant deduplication and joins on grouped data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rainloom.functions.sql import add_columns, aggregate, total
from rainloom.workspace import materialize

BROADCAST_BYTES = 64 << 20
SALTS = 32


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest `version` per key. Partial aggregation drops duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = aggregate(
        df, keys, {"_row": f"max_by(struct({', '.join(value_cols)}), {version})"}
    )
    return latest.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def attach(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_groups: bool = True,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per group.

    The table grows with the number of groups, so its size is estimated first. A small table is broadcast. A
    large one uses a salted join, which spreads hot keys over many tasks. Salting replicates the table, so pass
    `hot_groups=False` for a plain sort-merge join when the keys are not skewed.
    """
    table = materialize(table)
    row_bytes = total(
        _size_in_bytes_sql(field.name, field.dataType) for field in table.schema
    )
    if table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= broadcast_bytes:
        return rows.join(F.broadcast(table), list(keys), how)
    if not hot_groups:
        return rows.join(table.hint("merge"), list(keys), how)
    salted = add_columns(rows, {"_salt": f"int(pmod(xxhash64(*), {SALTS}))"})
    replicated = add_columns(table, {"_salt": f"explode(sequence(0, {SALTS - 1}))"})
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _size_in_bytes_sql(expr: str, dtype: DataType, depth: int = 0) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, ArrayType):
        item_size = _size_in_bytes_sql(f"item{depth}", dtype.elementType, depth + 1)
        return f"8 + coalesce(aggregate({expr}, 0L, (sum{depth}, item{depth}) -> sum{depth} + {item_size}), 0)"
    if isinstance(dtype, StructType):
        return f"16 + {total(_size_in_bytes_sql(f'{expr}.{field.name}', field.dataType, depth) for field in dtype)}"
    return "8"
