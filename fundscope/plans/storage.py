"""Jobs that write tables: the stored current projects, batch upserts, the dashboard
refresh and probing sources.  Output goes to a fresh run folder
under the session's shared working folder."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope import AS_OF, schema
from fundscope.operators import current_table, dashboard, territory
from fundscope.operators.current import project_current as current_of
from fundscope.plans.analytics import KPI_CATEGORIES, KPI_SUBJECT, KPI_TERRITORIES
from fundscope.sources import http, store
from fundscope.sources.tables import Tables

def store_current(current: DataFrame, table_dir: str) -> DataFrame:
    """Store current projects partitioned by region and read the table back.

    The partition column marks each region's name, so an empty region and a NULL
    one have partitions of their own, and the stored rows keep region exactly.
    Writing only some regions' rows replaces just those regions' partitions.
    """
    spark = current.sparkSession
    store.write_partition_versions(current.withColumn("region_part", F.coalesce(F.concat(F.lit("_"), "region"), F.lit("null"))),
                                   table_dir, "region_part")
    return read_stored(spark, table_dir)


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_partition_versions(spark, table_dir, schema.PROJECTS, "region_part").select(
        *schema.PROJECT_COLUMNS)


def table_store(spark, folder):
    """Current projects stored partitioned by region and read back."""
    return store_current(current_of(Tables(spark, folder).projects),
                         f"{store.new_run_dir(spark, 'table_store')}/projects_current")


PLAN = T.StructType([T.StructField("first_batch", T.LongType()), T.StructField("n_rows", T.LongType()),
                     T.StructField("latest", T.LongType()), T.StructField("bounds", T.ArrayType(T.LongType()))])


def _plan_batches(spark: SparkSession, extract: DataFrame, table_dir: str, n_batches: int, first_batch: int) -> str:
    """Store the loaded_at bounds of new batches and what the extract held when they were drawn."""
    micros = F.unix_micros("loaded_at")
    # Bounds only need to be roughly even: a 1% rank error keeps the sketch small.
    ends = [i / n_batches for i in range(1, n_batches + 1)]
    n_rows, latest, bounds = extract.agg(F.count("*"), F.max(micros), F.percentile_approx(micros, ends, 100)).first()
    path = f"{table_dir}/_plans/{first_batch:012d}_{store.version_stamp()}"
    store.write_snapshot(spark.createDataFrame(
        [(first_batch, n_rows, latest, sorted(set((bounds or [])[:-1])))], PLAN), path)  # the last batch has no upper bound
    store.mark_committed(spark, path)
    return path


def upsert_in_batches(spark: SparkSession, extract: DataFrame, table_dir: str, n_batches: int = 4):
    """Apply the extract to the stored table in loaded_at order, batch by batch.

    Batch bounds are loaded_at quantiles, stored with the table before the first batch.  A run
    that stopped is resumed with the same bounds from its last committed batch.  An extract
    that has changed since gets new batches after the old ones, which add only rows that are
    newer than those stored; a rerun over the same extract changes nothing.
    """
    micros = F.unix_micros("loaded_at")

    def apply(plan):
        edges = [None, *plan["bounds"], None]
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            # Comparing the column itself lets the scan skip files and row groups of other load times.
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("loaded_at") > F.timestamp_micros(F.lit(lo)))
            if hi is not None:
                cond = cond & (F.col("loaded_at") <= F.timestamp_micros(F.lit(hi)))
            current_table.upsert_batch(extract.filter(cond), table_dir, plan["first_batch"] + i)
        return plan["first_batch"] + len(edges) - 1

    path, following = store.latest_committed(spark, f"{table_dir}/_plans"), 0
    if path:
        plan = store.read_snapshot(spark, path, PLAN).first()
        following = apply(plan)
        if (plan["n_rows"], plan["latest"]) == tuple(extract.agg(F.count("*"), F.max(micros)).first()):
            return current_table.read_current(spark, table_dir)
    path = _plan_batches(spark, extract, table_dir, n_batches, following)
    apply(store.read_snapshot(spark, path, PLAN).first())
    return current_table.read_current(spark, table_dir)


def project_snapshot_merge(spark, folder):
    """Current-projects table kept by upserting the extract batch by batch."""
    return upsert_in_batches(spark, Tables(spark, folder).projects,
                             f"{store.new_run_dir(spark, 'project_snapshot_merge')}/current")


def refresh_dashboard(spark: SparkSession, projects: DataFrame, areas: DataFrame,
                      population: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the dashboard tables from current projects and publish them together.

    Current rows are computed once and written, so the six tables read a
    stored input instead of repeating the per-project reduction.  The tables
    are written as concurrent jobs and the folder is committed only after
    every write succeeded.  Returns table, path and n_rows.
    """
    store.write_snapshot(current_of(projects), f"{out_dir}/current")
    current = store.read_snapshot(spark, f"{out_dir}/current", schema.PROJECTS)
    tables = {
        "kpis": dashboard.filtered_kpis(current, AS_OF, KPI_CATEGORIES, KPI_TERRITORIES, KPI_SUBJECT),
        "map": dashboard.geo_rollup(current),
        "time_chart": dashboard.monthly_series(current),
        "classifiers": dashboard.classifier_breakdown(current),
        "subjects": dashboard.subject_profile(current),
        "regions": territory.territory_scorecard(current, areas, population, AS_OF),
    }
    # The tables are independent jobs over the same stored input: submit them together.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [pool.submit(store.write_snapshot, df, f"{out_dir}/{name}")
                  for name, df in tables.items()]
        for w in writes:
            w.result()
    store.mark_committed(spark, out_dir)
    summary = None
    for name in tables:
        path = f"{out_dir}/{name}"
        part = spark.read.parquet(path).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "n_rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def dashboard_refresh(spark, folder):
    """Rebuild and publish the dashboard tables; returns each table's path and row count."""
    t = Tables(spark, folder)
    return refresh_dashboard(spark, t.projects, t.areas, t.population,
                             store.new_run_dir(spark, "dashboard"))


def dashboard_indicators(spark, folder):
    """Indicators for every choice of region, sector and subject, written as a table the dashboard can filter."""
    path = f"{store.new_run_dir(spark, 'dashboard_indicators')}/indicators"
    store.write_snapshot(dashboard.dashboard_indicators(current_of(Tables(spark, folder).projects), AS_OF), path)
    return spark.read.parquet(path)


def multi_filter_indicators(spark, folder):
    """Indicators for every two regions with every two sectors, answered from stored partial results."""
    path = f"{store.new_run_dir(spark, 'multi_filter_indicators')}/partial"
    store.write_snapshot(dashboard.partial_indicators(current_of(Tables(spark, folder).projects), AS_OF), path)
    partial = spark.read.parquet(path)
    return dashboard.pick_indicators(partial, dashboard.pair_choices(partial))


def source_probe(spark, folder):
    """Version check (HEAD) of every source URL: status, HTTP code and Last-Modified."""
    return http.source_probe(Tables(spark, folder).sources)
