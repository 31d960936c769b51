"""Table storage: run folders, versioned snapshots and partitioned project tables.

Outputs go under the shared folder the cluster names in `spark.checkpoint.dir`
(or a folder the caller passes).  A job never overwrites or deletes a table
it is reading, nor anything it did not create in the same run: every run
writes a new version folder and marks it committed last, and readers take the
latest committed version.  A job stopped midway leaves only an uncommitted
folder that readers ignore, so a rerun gives the same tables.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared working folder: `spark.checkpoint.dir`, else the context's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def version_stamp() -> str:
    """A unique, time-ordered name for a new version."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` (time-ordered, unique)."""
    return f"{work_root(spark)}/fundscope/{job}/{version_stamp()}"


def new_version(table_dir: str) -> str:
    """Path of a new, time-ordered version folder under `table_dir`."""
    return f"{table_dir.rstrip('/')}/{version_stamp()}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_committed(spark: SparkSession, version_dir: str) -> None:
    p, fs = _hadoop_path(spark, f"{version_dir}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def is_committed(spark: SparkSession, version_dir: str) -> bool:
    p, fs = _hadoop_path(spark, f"{version_dir}/{COMMIT_MARKER}")
    return fs.exists(p)


def latest_committed(spark: SparkSession, table_dir: str):
    """Path of the newest committed version under `table_dir` (None when there is none)."""
    p, fs = _hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if is_committed(spark, f"{table_dir}/{name}"):
            return f"{table_dir}/{name}"
    return None


def write_snapshot(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a table to a new folder; fails (never skips) when the folder exists or the write fails."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema, columns=None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


SOURCE_BUCKETS = 256  # fixed: a table's sources keep their buckets


def replace_sources(sources: DataFrame, tables: dict, table_dir: str) -> None:
    """Replace what `tables` (name to rows) hold of the given source_url values, all in one commit.

    Sources are hashed into buckets.  Only the buckets of the given sources get a new version, to which their other
    sources' rows are copied; all other buckets stay as they are, and readers open each bucket's newest version
    alone.  Only one such load may run on a table at a time.
    """
    spark, stamp = sources.sparkSession, version_stamp()
    bucket = F.pmod(F.xxhash64("source_url"), F.lit(SOURCE_BUCKETS)).cast("string").alias("bucket")
    touched = [r.bucket for r in sources.select(bucket).distinct().collect()]  # at most SOURCE_BUCKETS
    if not touched:
        return
    # A row without source opens each bucket, so that one without rows has a new version too.
    opening = spark.createDataFrame([(b,) for b in touched], "bucket string")
    for name, rows in tables.items():
        others = read_sources(spark, table_dir, name, rows.schema, touched).join(sources, "source_url", "left_anti")
        _append_version(rows.unionByName(others).select("*", bucket).unionByName(opening, allowMissingColumns=True),
                        f"{table_dir}/{name}", "bucket", stamp)
    mark_committed(spark, f"{table_dir}/_commits/{stamp}")


def read_sources(spark: SparkSession, table_dir: str, name: str, schema, buckets=None) -> DataFrame:
    """Rows of table `name` as the last load of each source left them, of the given buckets or all."""
    rows = read_partition_versions(spark, f"{table_dir}/{name}", schema, "bucket", f"{table_dir}/_commits", buckets)
    return rows.filter("source_url IS NOT NULL").select(*schema.fieldNames())


def _append_version(df: DataFrame, table_dir: str, by: str, stamp: str) -> None:
    df.withColumn("version", F.lit(stamp)).write.mode("append").partitionBy(by, "version").parquet(table_dir)


def write_partition_versions(df: DataFrame, table_dir: str, by: str) -> str:
    """Append `df` to `table_dir` as new versions of the partitions it holds.

    Rows land in `<by>=<value>/version=<stamp>/` folders and the stamp is then
    committed under `_commits/`.  Partitions absent from `df` keep their
    current version, so replacing one partition writes only that partition;
    nothing is copied or deleted.  Returns the committed stamp.
    """
    stamp = version_stamp()
    _append_version(df, table_dir, by, stamp)
    mark_committed(df.sparkSession, f"{table_dir}/_commits/{stamp}")
    return stamp


def read_partition_versions(spark: SparkSession, table_dir: str, schema, by: str, commits_dir: str = None,
                            values=None) -> DataFrame:
    """Each partition's newest committed version, read with the declared schema; `values` names the partitions wanted."""
    committed = set(_list_dirs(spark, commits_dir or f"{table_dir}/_commits"))
    wanted = None if values is None else {f"{by}={v}" for v in values}
    paths = []
    for part in _list_dirs(spark, table_dir):
        if not part.startswith(f"{by}=") or (wanted is not None and part not in wanted):
            continue
        versions = [v for v in _list_dirs(spark, f"{table_dir}/{part}")
                    if v.startswith("version=") and v[len("version="):] in committed]
        if versions:
            paths.append(f"{table_dir}/{part}/{max(versions)}")
    full = T.StructType(list(schema.fields) + [T.StructField(by, T.StringType()),
                                               T.StructField("version", T.StringType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table_dir).parquet(*paths)


def _list_dirs(spark: SparkSession, path: str):
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _batch_marker(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/_batches/{batch_id:012d}"


def batch_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether micro-batch `batch_id` is committed (one existence check, whatever the table size)."""
    p, fs = _hadoop_path(spark, _batch_marker(table_dir, batch_id))
    return fs.exists(p)


def commit_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append `df` as micro-batch `batch_id` of `table_dir`, exactly once.

    A batch already committed is skipped (a replay after restart).  Each
    attempt writes its own folder and marks it; the batch marker comes last.
    An attempt that stopped before its marks is ignored by readers.
    """
    spark = df.sparkSession
    if batch_committed(spark, table_dir, batch_id):
        return
    path = f"{table_dir}/batch_{batch_id:012d}_{uuid.uuid4().hex[:8]}"
    write_snapshot(df, path)
    mark_committed(spark, path)
    p, fs = _hadoop_path(spark, _batch_marker(table_dir, batch_id))
    fs.create(p, True).close()


def committed_batch_ids(spark: SparkSession, table_dir: str):
    """Ids of the committed micro-batches of `table_dir`, ascending."""
    p, fs = _hadoop_path(spark, f"{table_dir}/_batches")
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(p))


def read_batches(spark: SparkSession, table_dir: str, schema, after: int = -1,
                 upto: int = None) -> DataFrame:
    """Committed batches of `table_dir` with ids in (after, upto] (one attempt per batch id)."""
    chosen = {}
    for n in _list_dirs(spark, table_dir):
        if (n.startswith("batch_") and int(n[6:18]) > after
                and (upto is None or int(n[6:18]) <= upto)
                and is_committed(spark, f"{table_dir}/{n}")):
            chosen.setdefault(n[:18], f"{table_dir}/{n}")
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(chosen.values()))
