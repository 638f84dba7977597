"""Intermediate results that outlive any executor, kept in the folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from starfit.functions.measures import to_aliased_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COLUMNAR_CHECKPOINT_LABEL = "rows"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it on first use.

    In local mode it defaults to a temporary directory. On a cluster the executors could not access
    that directory, so the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starfit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation so the next action on `rows` also computes `n_rows` and the given SQL aggregates."""
    observation = Observation()
    return (
        rows.observe(observation, *to_aliased_columns(metrics, n_rows="count(*)")),
        observation,
    )


def checkpoint(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and truncate the lineage, computing `n_rows` and `metrics` in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    rows, observation = observe_metrics(rows, **metrics)
    return rows.checkpoint(), observation.get


def checkpoint_columnar(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint`, but write Parquet so later reads of a wide DataFrame benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, _COLUMNAR_CHECKPOINT_LABEL)
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def find_columnar_checkpoints(rows: DataFrame) -> list[str]:
    """List the `checkpoint_columnar` directories that `rows` reads. Spark only cleans up its own checkpoints."""
    app_dir_name = get_checkpoint_dir(rows.sparkSession).rpartition("/")[2]
    return sorted(
        {
            file.rpartition("/")[0]
            for file in rows.inputFiles()
            if f"/{app_dir_name}/{_COLUMNAR_CHECKPOINT_LABEL}-" in file
        }
    )
