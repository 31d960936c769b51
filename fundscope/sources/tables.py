"""Read the stored input tables of one folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fundscope import schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the declared schema (no inference)."""
    return spark.read.schema(schema.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder: `Tables(spark, folder).projects`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schema.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
