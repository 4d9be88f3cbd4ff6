"""A labelled feature matrix. Features share one array column, so query plans stay small for any number of them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainloom.columns import RAIN_NEXT, SPLIT, TEST, TRAIN
from rainloom.functions.arrow import to_matrix
from rainloom.functions.sql import add_columns, array, double, select
from rainloom.functions.values import all_known, is_finite, uniform
from rainloom.operators.validation import numeric_columns, require_columns
from rainloom.sources.files import require_path
from rainloom.sources.tables import create_local_dataframe, write_parquet
from rainloom.workspace import materialize

ROW_ID = "row_id"
LABEL = RAIN_NEXT
FEATURES = "features"
SEED = 42

# Limit on the number of values in a sample, since it is collected to the driver and may be broadcast.
MAX_SAMPLED_VALUES = 8_000_000


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame `rows` with `split`, a binary label and a `features` array whose elements are named by `names`.

    Other columns are passed through. Rebalancing and training also require a unique `row_id` column.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str] | None = None
    ) -> "FeatureMatrix":
        """Assemble features from the columns `names`, defaulting to all numeric columns except the id and label."""
        names = (
            numeric_columns(df, exclude=[ROW_ID, LABEL])
            if names is None
            else list(names)
        )
        require_columns(df, [SPLIT, LABEL, *names])
        passthrough_columns = [
            column for column in df.columns if column not in set(names)
        ]
        return cls(
            select(
                df,
                passthrough_columns,
                {FEATURES: array(f"double({name})" for name in names)},
            ),
            names,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureMatrix":
        names_df = spark.read.parquet(
            require_path(spark, f"{path}/names", "a saved matrix")
        )
        df = spark.read.parquet(f"{path}/{TRAIN}", f"{path}/{TEST}")
        return cls(df, [name for _, name in sorted(names_df.collect())])

    def save(self, path: str) -> "FeatureMatrix":
        """Write the Parquet tables `train`, `test` and `names` under `path`, and return the reloaded matrix."""
        spark = self.rows.sparkSession
        names_df = create_local_dataframe(
            spark, enumerate(self.names), "position int, feature string"
        ).coalesce(1)
        for name, df in ((TRAIN, self.train), (TEST, self.test), ("names", names_df)):
            write_parquet(df, f"{path}/{name}")
        return self.load(spark, path)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(f"{SPLIT} = '{TRAIN}'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(f"{SPLIT} = '{TEST}'")

    def name_at(self, index: str) -> str:
        """Return a SQL expression for the name of the feature at `index`."""
        return f"{array(map(repr, self.names))}[{index}]"

    def entry(self, name: str) -> str:
        """Return a SQL expression for the value of one feature."""
        return f"{FEATURES}[{self.names.index(name)}]"

    def entries(self, names: Sequence[str]) -> str:
        """Return a SQL expression for an array slice of contiguous features."""
        return f"slice({FEATURES}, {self.names.index(names[0]) + 1 if names else 1}, {len(names)})"

    def class_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the number of rows labelled 0 and 1 in each split."""
        counts = {
            (split, label): n
            for split, label, n in self.rows.groupBy(SPLIT, LABEL).count().collect()
        }
        return {
            split: (counts.get((split, 0), 0), counts.get((split, 1), 0))
            for split in (TRAIN, TEST)
        }

    def keep(self, names: Sequence[str]) -> "FeatureMatrix":
        """Select the features in `names`, in that order."""
        if list(names) == list(self.names):
            return self
        index_by_name = {name: str(i) for i, name in enumerate(self.names)}
        expr = f"transform(CAST({array(index_by_name[name] for name in names)} AS ARRAY<INT>), i -> {FEATURES}[i])"
        return FeatureMatrix(
            add_columns(self._computed_once(), {FEATURES: expr}), list(names)
        )

    def drop_incomplete(self, infinite_too: bool = False) -> "FeatureMatrix":
        """Drop rows with a null or NaN feature. If `infinite_too` is set, also drop rows with an infinite feature."""
        condition = all_known(FEATURES)
        if infinite_too:
            condition += f" AND {is_finite(f'array_min({FEATURES})')} AND {is_finite(f'array_max({FEATURES})')}"
        return FeatureMatrix(self._computed_once().filter(condition), self.names)

    def _computed_once(self) -> DataFrame:
        """Wrap the features in a generator so that Spark does not inline their expression at every reference."""
        return add_columns(self.rows, {FEATURES: f"explode(array({FEATURES}))"})

    def map_values(
        self, formula: str, **params: Sequence[float | None]
    ) -> "FeatureMatrix":
        """Apply `formula` to every value `x`, substituting the feature's element of `params[name]` for `{name}`."""
        expr = formula.format(
            **{
                name: f"{array(map(double, values))}[i]"
                for name, values in params.items()
            }
        )
        mapped_df = add_columns(
            self.rows, {FEATURES: f"transform({FEATURES}, (x, i) -> {expr})"}
        )
        return FeatureMatrix(mapped_df, self.names)

    def materialized(self) -> "FeatureMatrix":
        return FeatureMatrix(materialize(self.rows), self.names)

    def to_columns(self) -> DataFrame:
        """Expand the features array into one column per feature."""
        passthrough_columns = [
            column for column in self.rows.columns if column != FEATURES
        ]
        return select(
            self.rows,
            passthrough_columns,
            {name: f"{FEATURES}[{i}]" for i, name in enumerate(self.names)},
        )


def sample_features(
    df: DataFrame, n_rows: int, width: int, n_samples: int
) -> np.ndarray:
    """Sample the features of up to `n_samples` of `n_rows` rows, in a random order determined only by row id."""
    n_samples = min(n_samples, MAX_SAMPLED_VALUES // max(width, 1))
    rand = uniform(ROW_ID, SEED)
    sample_df = (
        df.filter(f"{rand} < {double(2 * n_samples / max(n_rows, 1))}")
        .orderBy(F.expr(rand))
        .limit(n_samples)
    )
    return to_matrix(sample_df.select(FEATURES).toArrow()[FEATURES])
