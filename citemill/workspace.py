"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citemill.session import is_local, overridden

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# Checkpoint folders created by ``pin`` within the innermost ``temporary_pins`` block.
_temporary_checkpoints: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "pins", default=None
)

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citemill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the checkpoint root."""
    return f"{shared_root(spark)}/citemill/{label}-{uuid.uuid4().hex}"


def pin(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` by writing it to Parquet under the checkpoint root and reading it back.

    This truncates the lineage, so losing an executor causes a re-read instead of a recomputation.
    It also gives the optimizer accurate size statistics for choosing the next join strategy.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("errorifexists").parquet(path, compression="zstd")
    if (checkpoints := _temporary_checkpoints.get()) is not None:
        checkpoints.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` with ``pin`` and return it with ``metric``, observed during the write."""
    observation = Observation()
    materialized_df = pin(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]


@contextmanager
def temporary_pins() -> Iterator[list[tuple[SparkSession, str]]]:
    """Delete the checkpoints that ``pin`` creates in a block or decorated function on exit.

    Use this for steps that write their results elsewhere, so that a stream does not accumulate
    checkpoints with every micro-batch.
    """
    checkpoints: list[tuple[SparkSession, str]] = []
    token = _temporary_checkpoints.set(checkpoints)
    try:
        yield checkpoints
    finally:
        _temporary_checkpoints.reset(token)
        for spark, path in checkpoints:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def _get_input_folders(result: Any) -> set[str]:
    """Return the input folder names of a DataFrame, or of an object's DataFrame fields."""
    values = [result] if isinstance(result, DataFrame) else vars(result).values()
    dfs = [value for value in values if isinstance(value, DataFrame)]
    return {file.split("/")[-2] for df in dfs for file in df.inputFiles()}


def drops_unread_pins(
    step: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Decorate ``step`` to delete the checkpoints it creates, except those its result reads.

    The result must be a DataFrame or a report object with DataFrame fields.
    """

    @wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        outer_checkpoints = _temporary_checkpoints.get()
        with temporary_pins() as checkpoints:
            result = step(*args, **kwargs)
            input_folders = _get_input_folders(result)
            retained = [
                entry
                for entry in checkpoints
                if entry[1].split("/")[-1] in input_folders
            ]
            checkpoints[:] = [entry for entry in checkpoints if entry not in retained]
        if outer_checkpoints is not None:
            outer_checkpoints.extend(retained)
        return result

    return wrapper
