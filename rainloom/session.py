"""SparkSession setup and default configuration tuned for wide feature plans.

Readers and operators never modify a session. Call `apply_runtime_defaults` on your own, or use `build_session`.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

RUNTIME_DEFAULTS = {
    # Constraint propagation through hundreds of aliases takes exponential time and has no benefit here.
    "spark.sql.constraintPropagation.enabled": "false",
    # Whole-stage codegen on wide projections generates methods too large to JIT-compile, which run many times slower.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    "spark.sql.codegen.maxFields": "50",
    # Narrow rows expand to hundreds of features after the shuffle, so small shuffles still need full parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A row can hold thousands of features, and the NumPy helpers make a few copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Feature tables dominate job output, and Snappy misses much of the redundancy in overlapping windows.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    # Compression is per page, and the default page size holds only a few hundred rows of a wide array.
    "parquet.page.size": "8388608",
    # Dictionary encoding hides that redundancy from the codec, so it only helps low-cardinality columns.
    "parquet.dictionary.page.size": "262144",
    # Spark's size estimates assume one element per array, so base broadcast joins only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Join keys can be skewed: one station, file or neighbour may account for a large share of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` without overriding any config already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tuned(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a top-level job to call `apply_runtime_defaults` on its session before it runs."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return query(apply_runtime_defaults(spark), *args, **kwargs)

    return wrapper


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the runtime defaults applied. `master` defaults to the spark-submit value."""
    builder = (
        SparkSession.builder.appName("rainloom")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())
