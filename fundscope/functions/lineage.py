"""Cutting lineage in iterative jobs.

A reliable checkpoint writes a DataFrame to the shared checkpoint folder, so a
lost executor never forces a recomputation of earlier rounds.  An eager
checkpoint computes the plan once, writing the checkpoint files as it goes.
"""

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's shared checkpoint folder for `DataFrame.checkpoint`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(root)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` once into a reliable checkpoint and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
