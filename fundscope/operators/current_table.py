"""A stored current-projects table kept by upserts (merge on read).

Each applied batch appends, as one committed batch folder, the rows that beat
what is stored for their project (a later extracted_at).  Reading resolves the
table to one row per project: its row with the greatest extracted_at.  Late
rows never win and a replayed batch changes nothing.  `compact` writes the
resolved table as a base covering every batch so far; reads and upserts then
touch only the newest base and the batches after it.  Nothing is deleted:
superseded folders are left for the storage's retention policy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope import schema
from fundscope.operators.current import current_rows
from fundscope.sources import store


def _latest_base(spark: SparkSession, table_dir: str):
    """(path, last batch id it covers) of the newest committed base, or (None, -1)."""
    best = (None, -1)
    for name in store._list_dirs(spark, table_dir):
        if name.startswith("base_") and store.is_committed(spark, f"{table_dir}/{name}"):
            covered = int(name[5:17])
            if covered > best[1]:
                best = (f"{table_dir}/{name}", covered)
    return best


def stored_rows(spark: SparkSession, table_dir: str, upto: int = None) -> DataFrame:
    """All rows that count for the table, several per project, of batches up to `upto`."""
    base, covered = _latest_base(spark, table_dir)
    rows = store.read_batches(spark, table_dir, schema.PROJECTS, after=covered, upto=upto)
    if base is not None:
        rows = spark.read.schema(schema.PROJECTS).parquet(base).unionByName(rows)
    return rows


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(stored_rows(spark, table_dir)).select(*schema.PROJECT_COLUMNS)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Write the resolved table as a base covering every committed batch so far."""
    ids = store.committed_batch_ids(spark, table_dir)
    if not ids or _latest_base(spark, table_dir)[1] >= ids[-1]:
        return
    path = f"{table_dir}/base_{ids[-1]:012d}_{store.version_stamp()}"
    resolved = current_rows(stored_rows(spark, table_dir, upto=ids[-1])).select(*schema.PROJECT_COLUMNS)
    store.write_snapshot(resolved, path)
    store.mark_committed(spark, path)


def winning_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Latest row per project of the batch, kept when the project is unseen or the row is newer."""
    best = current_rows(batch.select(*schema.PROJECT_COLUMNS))
    known = stored.groupBy("project_id").agg(F.max("extracted_at").alias("_stored_at"))
    return (best.join(known, "project_id", "left")
            .filter(F.col("_stored_at").isNull() | (F.col("extracted_at") > F.col("_stored_at")))
            .select(*schema.PROJECT_COLUMNS))


def upsert_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    spark = batch.sparkSession
    if store.batch_committed(spark, table_dir, batch_id):
        return
    # An earlier attempt at this batch may have written its rows without finishing: don't compare with those.
    stored = stored_rows(spark, table_dir, upto=batch_id - 1).select("project_id", "extracted_at")
    store.commit_batch(winning_rows(batch, stored), table_dir, batch_id)
