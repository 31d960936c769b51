"""Refresh jobs: version checks, notices, archive audit and loading, whole refresh runs.

Jobs that write (state snapshots, loaded projects, quarantine) put their output
in a fresh run folder under the session's shared working folder, commit it
last, and return what they wrote read back with its declared schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope import AS_OF, schema
from fundscope.functions.lineage import cut_lineage
from fundscope.functions.money import sum_or_zero
from fundscope.operators import ingest, notices, territory, versions
from fundscope.operators.current import current_rows
from fundscope.sources import archives as arc
from fundscope.sources import http, store, zip_entries
from fundscope.sources.tables import Tables


def source_catalog(spark, folder):
    """Archive file name of each source URL, and whether another URL shares it."""
    return versions.source_catalog(Tables(spark, folder).sources)


def state_lookup(spark, folder):
    """Every probe with the stored version of its URL."""
    t = Tables(spark, folder)
    return versions.state_lookup(t.probes, t.source_state)


def detect_newer(spark, folder):
    """Probes reporting a version above the stored one and every earlier one of their URL."""
    t = Tables(spark, folder)
    return versions.detect_newer(t.probes, t.source_state)


def detect_changed(spark, folder):
    """Probes whose version differs from the URL's previous one, rollbacks included."""
    t = Tables(spark, folder)
    return versions.detect_changed(t.probes, t.source_state)


def probe_health(spark, folder):
    """Probe outcomes, failure rate and latest good version per source URL."""
    return versions.probe_health(Tables(spark, folder).probes)


def landing_inventory(spark, folder):
    """Number of landed files per landing folder."""
    return versions.landing_inventory(Tables(spark, folder).archives.select("path"))


def refresh_selection(spark, folder):
    """Sources to download in this run and why: newer version, forced, or no archive held."""
    t = Tables(spark, folder)
    return versions.refresh_selection(t.sources, t.probes, t.source_state, t.archives)


def write_state(spark: SparkSession, state: DataFrame, out_dir: str) -> DataFrame:
    """Write a version state as a new snapshot and return it read back."""
    path = f"{out_dir}/source_state"
    store.write_snapshot(state.select("url", "stored_ms"), path)
    store.mark_committed(spark, out_dir)
    return store.read_snapshot(spark, path, schema.SOURCE_STATE)


def state_upsert(spark, folder):
    """New version state after every usable probe, written as a new snapshot."""
    t = Tables(spark, folder)
    out = store.new_run_dir(spark, "source_state")
    return write_state(spark, versions.state_upsert(t.source_state, t.probes), out)


def notice_extract(spark, folder):
    """Release-notice text of every successfully fetched page."""
    return notices.notice_extract(Tables(spark, folder).web_pages)


def notice_changes(spark, folder):
    """Pages where a URL's release notice first appears or changes."""
    return notices.notice_changes(Tables(spark, folder).web_pages)


def notice_release_dates(spark, folder):
    """Dates announced in release notices against the versions probed for the page's sources."""
    t = Tables(spark, folder)
    return notices.notice_release_dates(t.web_pages, t.page_sources, t.probes)


def project_master(spark, folder):
    """The project extract merged with the newest landed archive of every source."""
    t = Tables(spark, folder)
    return ingest.project_master(t.projects, t.archives)


def archive_audit(spark, folder):
    """Entry counts, escaping entries and acceptance of every landed archive."""
    return arc.archive_audit(Tables(spark, folder).archives)


def archive_explode(spark, folder):
    """One row per physical text line of every file in accepted archives."""
    return arc.archive_explode(Tables(spark, folder).archives)


def project_load(spark, folder):
    """Typed project rows of every valid CSV record in accepted archives."""
    return ingest.project_load(Tables(spark, folder).archives)


def project_rejects(spark, folder):
    """CSV records in accepted archives that fail validation, with the first reason."""
    return ingest.project_rejects(Tables(spark, folder).archives)


LOADED = T.StructType([T.StructField("source_url", T.StringType())]
                      + list(schema.LOADED_PROJECT.fields))
QUARANTINE = T.StructType([
    T.StructField("source_url", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("entry", T.StringType()), T.StructField("record_no", T.IntegerType()),
    T.StructField("n_fields", T.IntegerType()), T.StructField("reason", T.StringType())])
LOADED_COLUMNS = ["source_url"] + ingest.LOADED_COLUMNS


def load_archives(spark: SparkSession, chosen: DataFrame, table_dir: str,
                  empty_rejected: bool = True) -> DataFrame:
    """Audit, unpack and parse the chosen archives (at most one per source) into `table_dir`.

    `chosen` holds source_url and path, and content if the archives come as rows; others are opened by path, entry
    by entry, and may be of any size.  Everything is unpacked once, into a run folder (`_runs/`), from which
    the audit is then drawn.  Valid rows go to `projects` and failed records to `quarantine`: each chosen source's
    rows are replaced by this run's, or emptied when its archive held no valid record or, with
    `empty_rejected`, was rejected; other sources keep theirs.
    Returns the audit of the chosen archives: source_url, path, n_entries, n_unsafe and accepted.
    """
    run_dir = store.new_version(f"{table_dir}/_runs")
    store.write_snapshot(ingest.typed_records(zip_entries.unpack(chosen, ingest.CSV_COLUMNS)), f"{run_dir}/records")
    records = spark.read.parquet(f"{run_dir}/records")
    store.write_snapshot(zip_entries.audit(records), f"{run_dir}/audit")
    audit = spark.read.parquet(f"{run_dir}/audit")
    kept = records.filter("record_no IS NOT NULL").join(audit.filter("accepted").select("path"), "path", "left_semi")
    store.replace_sources(audit if empty_rejected else audit.filter("accepted"), {
        "projects": kept.filter(F.col("reason").isNull()).select(*LOADED_COLUMNS),
        "quarantine": kept.filter(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())}, table_dir)
    store.mark_committed(spark, run_dir)
    return audit


def load_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the last load into `table_dir` found in each CSV file of accepted archives, files without records included.

    source_url, path, entry, n_bytes (unpacked), n_records, n_valid, n_rejected and funding (of valid records).
    """
    run_dir = store.latest_committed(spark, f"{table_dir}/_runs")
    accepted = spark.read.parquet(f"{run_dir}/audit").filter("accepted").select("path")
    rows = spark.read.parquet(f"{run_dir}/records").filter("entry LIKE '%.csv'").join(accepted, "path", "left_semi")
    record, valid = F.col("record_no").isNotNull(), F.col("record_no").isNotNull() & F.col("reason").isNull()
    return rows.groupBy("source_url", "path", "entry").agg(
        F.max("n_bytes").alias("n_bytes"), F.count_if(record).alias("n_records"), F.count_if(valid).alias("n_valid"),
        F.count_if(record & ~valid).alias("n_rejected"), sum_or_zero(F.when(valid, F.col("public_funding"))).alias("funding"))


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current loaded project rows: each source's newest committed version."""
    return store.read_sources(spark, table_dir, "projects", LOADED)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_sources(spark, table_dir, "quarantine", QUARANTINE)


def archive_ingest_job(spark: SparkSession, archives: DataFrame, table_dir: str) -> DataFrame:
    """Load the newest archive of each source; a rejected or empty newest archive empties it."""
    load_archives(spark, ingest.newest_archives(archives), table_dir)
    return read_loaded(spark, table_dir)


def archive_ingest(spark, folder):
    """Load job: newest archive per source audited, parsed and written with a quarantine."""
    return archive_ingest_job(spark, Tables(spark, folder).archives,
                              store.new_run_dir(spark, "archive_ingest"))


def refresh_impact(spark, folder):
    """How landed archives change the figures of North, Centre and South.

    The newest archives are loaded with their quarantine, and the merged projects are stored beside them.
    """
    t, run = Tables(spark, folder), store.new_run_dir(spark, "refresh_impact")
    landed = archive_ingest_job(spark, t.archives, f"{run}/tables").drop("source_url").join(
        ingest.landing_times(t.archives), "path")
    store.write_snapshot(ingest.merged_projects(t.projects, landed), f"{run}/projects")
    store.mark_committed(spark, run)
    return territory.refresh_impact(current_rows(t.projects), spark.read.parquet(f"{run}/projects"), t.areas, AS_OF)


def incremental_refresh_job(spark: SparkSession, sources, probes, state, archives,
                            table_dir: str, run_dir: str) -> DataFrame:
    """One refresh run: due sources load their newest archive; state advances after the data.

    Loaded rows go to the lasting per-source tables under `table_dir`; the
    report and the new version state go to `run_dir`, the state last.
    Returns one report row per source: url, reason, archive_path, n_rows, new_stored_ms.
    """
    due = versions.with_due_reason(sources, probes, state, archives).select(
        "url", "reason", "remote_ms", "stored_ms")
    newest = ingest.newest_archives(archives)
    chosen = newest.join(due.filter(F.col("reason").isNotNull())
                         .select(F.col("url").alias("source_url")), "source_url", "left_semi")
    # A failed download leaves the source's rows and version as they are.
    audit = load_archives(spark, chosen, table_dir, empty_rejected=False)
    loaded = read_loaded(spark, table_dir)
    picked = audit.select(F.col("source_url").alias("url"), F.col("path").alias("archive_path"),
                          "accepted")
    counts = (loaded.join(audit.filter("accepted").select("path"), "path", "left_semi")
              .groupBy(F.col("source_url").alias("url")).agg(F.count("*").alias("_n")))
    report = (due.join(picked, "url", "left").join(counts, "url", "left")
              .select("url", "reason",
                      F.when(F.col("reason").isNotNull(), F.col("archive_path")).alias("archive_path"),
                      F.when(F.col("accepted"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
                      .cast("bigint").alias("n_rows"),
                      F.when(F.col("reason").isNotNull() & F.coalesce("accepted", F.lit(False)),
                             F.greatest("stored_ms", "remote_ms"))
                      .otherwise(F.col("stored_ms")).alias("new_stored_ms")))
    store.write_snapshot(report, f"{run_dir}/report")
    report = spark.read.parquet(f"{run_dir}/report")
    # State is written only after the data and the report are committed.
    advanced = report.filter(F.col("new_stored_ms").isNotNull()).select(
        "url", F.col("new_stored_ms").alias("stored_ms"))
    new_state = (state.select("url", "stored_ms").unionByName(advanced)
                 .groupBy("url").agg(F.max("stored_ms").alias("stored_ms")))
    write_state(spark, new_state, f"{run_dir}/state")
    store.mark_committed(spark, run_dir)
    return report


def incremental_refresh(spark, folder):
    """Refresh run: due sources loaded from their newest archive, versions advanced after the data."""
    t = Tables(spark, folder)
    run = store.new_run_dir(spark, "incremental_refresh")
    return incremental_refresh_job(spark, t.sources, t.probes, t.source_state, t.archives,
                                   f"{run}/tables", f"{run}/run")


def archive_fetch(spark, folder, mirrors: DataFrame = None):
    """Download the archive of every source that is due, into a landing folder kept from run to run.

    `mirrors` (url, location) names where to download some sources from instead.
    """
    t = Tables(spark, folder)
    due = (versions.with_due_reason(t.sources, t.probes, t.source_state, t.archives).filter(F.col("reason").isNotNull())
           .select("url", F.col("remote_ms").alias("version_ms"), versions.file_name().alias("file_name")))
    return cut_lineage(http.archive_fetch(due if mirrors is None else due.join(mirrors, "url", "left"),
                                          f"{store.work_root(spark)}/fundscope/landing"))


STATE = T.StructType([*schema.SOURCE_STATE.fields, T.StructField("held", T.BooleanType())])


def source_refresh(spark: SparkSession, sources: DataFrame, table_dir: str, first_state: DataFrame = None) -> DataFrame:
    """One whole refresh: probe every source, download, audit and load those due, then save their versions.

    `sources` holds url, force and optionally location, where a source is served instead.  The tables, the
    downloads and the versions that the next run reads are kept in `table_dir`; the very first run takes
    `first_state` (url, stored_ms).  A source is due if its version is newer than the stored one, if it is
    forced, or if no run has downloaded it yet.  A failed download or a rejected archive leaves a source's
    rows and version as they are.  Returns per source url, reason, outcome (unreachable, rejected or loaded),
    n_rows and stored_ms after the run.
    """
    run_dir = store.new_version(f"{table_dir}/refreshes")
    last = store.latest_committed(spark, f"{table_dir}/refreshes")
    if last:
        state = store.read_snapshot(spark, f"{last}/state", STATE)
    else:
        known = first_state if first_state is not None else spark.createDataFrame([], schema.SOURCE_STATE)
        state = known.groupBy("url").agg(F.max("stored_ms").alias("stored_ms")).withColumn("held", F.lit(False))
    store.write_snapshot(http.source_probe(sources), f"{run_dir}/probes")
    probed = versions.remote_versions(spark.read.parquet(f"{run_dir}/probes"))
    due = (sources.join(probed, "url", "left").join(state, "url", "left")
           .withColumn("_held", F.coalesce("held", F.lit(False))).withColumn("reason", versions.due_reason()))
    store.write_snapshot(due, f"{run_dir}/due")
    due = spark.read.parquet(f"{run_dir}/due")
    wanted = due.filter(F.col("reason").isNotNull()).withColumns({"version_ms": F.col("remote_ms"), "file_name": versions.file_name()})
    store.write_snapshot(http.archive_fetch(wanted, f"{table_dir}/landing"), f"{run_dir}/fetched")
    fetched = spark.read.parquet(f"{run_dir}/fetched")
    landed = fetched.filter(F.col("path").isNotNull()).select(F.col("url").alias("source_url"), "path")
    audit = load_archives(spark, landed, table_dir, empty_rejected=False)
    counts = read_loaded(spark, table_dir).groupBy(F.col("source_url").alias("url")).agg(F.count("*").alias("_n"))
    loaded = F.coalesce("accepted", F.lit(False))
    report = (due.join(fetched.select("url", "path"), "url", "left")
              .join(audit.select(F.col("source_url").alias("url"), "accepted"), "url", "left").join(counts, "url", "left")
              .select("url", "reason",
                      F.when(F.col("reason").isNull(), None).when(F.col("path").isNull(), "unreachable")
                      .when(loaded, "loaded").otherwise("rejected").alias("outcome"),
                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"),
                      F.when(loaded, F.greatest("stored_ms", "remote_ms")).otherwise(F.col("stored_ms")).alias("stored_ms"),
                      (F.col("_held") | F.col("path").isNotNull()).alias("held")))
    store.write_snapshot(report, f"{run_dir}/report")
    report = spark.read.parquet(f"{run_dir}/report")
    # Versions are saved only now that the rows are, those of sources no longer listed included.
    store.write_snapshot(report.select("url", "stored_ms", "held").unionByName(state.join(report, "url", "left_anti")),
                         f"{run_dir}/state")
    store.mark_committed(spark, run_dir)
    return report.drop("held")
