"""Checkpoint the intermediate results of long jobs to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plumeledger.sources.filesystem import Location
from plumeledger.sources.scratch import get_checkpoint_dir, create_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_parquet(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark clean up the upstream shuffle files."""
    spark = df.sparkSession
    path = f"{directory or create_scratch_dir(spark)}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`checkpoint_to_parquet` wrapper whose checkpoints are deleted when the context exits."""
    with Location(spark, get_checkpoint_dir(spark)).passing_folder() as temp_dir:
        yield lambda df: checkpoint_to_parquet(df, temp_dir.uri)
