"""Tests for checkpoint locations, session defaults and user config overrides."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from rainloom.columns import CORE_MEASURES
from rainloom.queries import features
from rainloom.session import RUNTIME_DEFAULTS, apply_runtime_defaults
from rainloom.workspace import CHECKPOINT_DIR_KEY, materialize, get_shared_folder
from tests.helpers import make_observation, make_dataframe


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert materialize(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)


def test_runtime_defaults_preserve_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "77")
    effective_conf = {
        key: apply_runtime_defaults(session).conf.get(key) for key in RUNTIME_DEFAULTS
    }
    assert effective_conf == RUNTIME_DEFAULTS | {"spark.sql.codegen.maxFields": "77"}


def test_tuned_parquet_is_smaller_than_snappy_with_same_values(spark, tmp_path):
    # The readings are synthetic.
    rng = random.Random(3)
    rows = [
        make_observation(
            h, "A", h, **{name: rng.randrange(200, 230) / 10 for name in CORE_MEASURES}
        )
        for h in range(2000)
    ]
    make_dataframe(spark, "observations", rows).write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    features_df = materialize(
        features.rolling_moments(spark, str(tmp_path)).coalesce(1)
    )
    features_df.write.parquet(f"{tmp_path}/tuned")
    features_df.write.parquet(f"{tmp_path}/plain", compression="snappy")
    tuned_file, baseline_file = (
        next((tmp_path / name).glob("part-*")) for name in ("tuned", "plain")
    )
    assert pq.read_table(tuned_file).equals(pq.read_table(baseline_file))
    assert tuned_file.stat().st_size < 0.95 * baseline_file.stat().st_size


def test_tuned_parquet_is_smaller_than_default_zstd_for_overlapping_windows(
    spark, tmp_path
):
    # The readings are synthetic.
    rng = random.Random(4)
    rows = [
        make_observation(
            h, "A", h, **{name: rng.randrange(200, 230) / 10 for name in CORE_MEASURES}
        )
        for h in range(9000)
    ]
    make_dataframe(spark, "observations", rows).write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    features_df = materialize(
        features.rolling_moments(spark, str(tmp_path)).coalesce(1)
    )
    features_df.write.parquet(f"{tmp_path}/tuned")
    baseline_options = {
        "parquet.compression.codec.zstd.level": 3,
        "parquet.dictionary.page.size": 1 << 20,
    }
    features_df.write.options(**baseline_options).parquet(f"{tmp_path}/plain")
    tuned_file, baseline_file = (
        next((tmp_path / name).glob("part-*")) for name in ("tuned", "plain")
    )
    assert pq.read_table(tuned_file).equals(pq.read_table(baseline_file))
    assert tuned_file.stat().st_size < baseline_file.stat().st_size - 1000


def test_tuned_page_size_reduces_file_size_for_wide_arrays(spark, tables, tmp_path):
    features_df = materialize(features.features_memory(spark, tables).coalesce(1))
    features_df.write.parquet(f"{tmp_path}/tuned")
    features_df.write.option("parquet.page.size", 1 << 20).parquet(f"{tmp_path}/plain")
    tuned_file, baseline_file = (
        next((tmp_path / name).glob("part-*")) for name in ("tuned", "plain")
    )
    assert pq.read_table(tuned_file).equals(pq.read_table(baseline_file))
    assert tuned_file.stat().st_size < 0.99 * baseline_file.stat().st_size
