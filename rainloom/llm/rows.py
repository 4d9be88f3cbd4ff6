"""Document keys, salted joins and Arrow UDF helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Maximum rows converted to Python objects at a time. An Arrow batch of long texts is many times larger once converted.
BATCH_ROWS = 256

# Join keys with more rows than this threshold are salted. Only the MAX_HOT_KEYS most frequent keys qualify; any key
# beyond that limit accounts for less than 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_THRESHOLD = 1000
MAX_HOT_KEYS = 4096
MAX_SALTS = 1024


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key that tolerates null or duplicate ids. It sorts by id, nulls last, then by content hash."""
    hash_inputs = [
        part for name in content_columns for part in (F.isnull(name), F.col(name))
    ]
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(*hash_inputs).alias("digest"),
    )


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select `key` as `doc` and nest all input columns in a `row` struct to avoid column name collisions."""
    return df.select(key.alias("doc"), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`. A column with the same name is replaced in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in extra_columns.items()
    }
    return df.select(*columns.values())


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized lookup table with one row per key and that key's row count in `n_rows`.

    Hot keys are salted to spread their rows across tasks and reduce skew. Only the list of hot keys is broadcast.
    """
    salts = (
        F.least(F.ceil(F.col("n_rows") / HOT_KEY_THRESHOLD), F.lit(MAX_SALTS))
        .cast("int")
        .alias("salts")
    )
    top_keys_df = (
        lookup_df.where(F.col("n_rows") > HOT_KEY_THRESHOLD)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(top_keys_df.select(*keys, salts))
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = (
        df.join(hot_keys_df, keys, "left")
        .withColumn("salt", F.pmod(F.hash(*df.columns), n_salts))
        .drop("salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("salts", "n_rows"), [*keys, "salt"], how
    ).drop("salt")


def batched_udf(
    func_factory: Callable[[], Callable], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func_factory` once per task and applies the returned function to each row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for start in range(0, len(batch), BATCH_ROWS):
                columns = [
                    column.to_pylist()
                    for column in batch.slice(start, BATCH_ROWS).flatten()
                ]
                yield pa.array(list(map(func, *columns)), arrow_type)

    udf = F.arrow_udf(apply, spark_type)
    return lambda *columns: udf(F.struct(*columns))


def stream_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through the generator `func`, converting input and output in chunks of `BATCH_ROWS`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), BATCH_ROWS)
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while output_rows := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(apply, spark_schema)
