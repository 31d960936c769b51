"""Current state of each project from the delta extract.

The extract holds one row per project and extract in which it changed; rows
with the same project_id and extracted_at are identical copies, and some rows
arrive late (after a newer extract of the same project).  The current row of a
project is its row with the greatest extracted_at; arrival time never matters.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import PROJECT_COLUMNS


def current_rows(projects: DataFrame) -> DataFrame:
    """One row per project_id: the row of its latest extract, all columns unchanged.

    `row_number() = 1` lets Spark insert a partial group limit before the
    shuffle, so repeated and superseded rows are dropped map-side; the shuffle
    is on project_id, which has at most a handful of rows per key.  Columns a
    caller does not use are pruned down to the Parquet scan.
    """
    w = Window.partitionBy("project_id").orderBy(F.col("extracted_at").desc())
    return (projects.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def project_current(projects: DataFrame) -> DataFrame:
    return current_rows(projects).select(*PROJECT_COLUMNS)


def distinct_extracts(projects: DataFrame) -> DataFrame:
    """One row per project_id and extracted_at (exact copies collapse)."""
    return projects.dropDuplicates(["project_id", "extracted_at"])
