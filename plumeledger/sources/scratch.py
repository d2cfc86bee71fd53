"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from plumeledger.sources.filesystem import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plumeledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the Spark application exits."""
    return Location(spark, get_checkpoint_dir(spark)).new_temporary_folder().uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable column pruning and accurate size estimates for joins."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
