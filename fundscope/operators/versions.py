"""Version checks of open-data sources: URL file names, stored versions, newer and
changed versions, the new state, probe health and which sources to refresh.

A probe is usable when its status is 'ok', its HTTP status 200 and it carries a
Last-Modified version (epoch milliseconds).  A missing or NULL stored version
means the source is unseen: lower than every version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.sequences import with_previous, with_prior_max

SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+"


def usable_rows(probes: DataFrame) -> DataFrame:
    """Usable probes with their repeats, for maxima, which repeats cannot change."""
    return probes.filter((F.col("status") == "ok") & (F.col("http_status") == 200)
                         & F.col("last_modified_ms").isNotNull())


def usable_probes(probes: DataFrame) -> DataFrame:
    """Usable probes, exact repeats (same probe_id) once."""
    return usable_rows(probes).dropDuplicates(["probe_id"])


def file_name(url="url"):
    """Last path segment of a scheme://host URL, query and fragment dropped, not decoded;
    '' when the path is empty or ends with '/', NULL when the URL has no scheme and host."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.regexp_replace(u, r"[?#].*$", ""), SCHEME_HOST, "")
    return F.when(u.rlike(SCHEME_HOST), F.regexp_extract(path, r"([^/]*)$", 1))


def source_catalog(sources: DataFrame) -> DataFrame:
    named = sources.select("url", file_name().alias("file_name"))
    counts = (named.filter(F.col("file_name") != "").groupBy("file_name")
              .agg(F.count("*").alias("_n")))
    return (named.join(counts, "file_name", "left")
            .select("url", "file_name",
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("name_collision")))


def state_lookup(probes: DataFrame, state: DataFrame) -> DataFrame:
    st = state.select("url", "stored_ms").dropDuplicates(["url"])
    return probes.join(st, "url", "left").select(
        "probe_id", "url", "probed_at", "http_status", "last_modified_ms", "status", "stored_ms")


def _with_stored(probes: DataFrame, state: DataFrame) -> DataFrame:
    st = state.select("url", "stored_ms").dropDuplicates(["url"])
    return usable_probes(probes).join(st, "url", "left")


def detect_newer(probes: DataFrame, state: DataFrame) -> DataFrame:
    """Probes whose version is above the stored one and every earlier usable version of the URL."""
    rows = with_prior_max(_with_stored(probes, state), "url", "probed_at", "probe_id",
                          "last_modified_ms", "_seen")
    prev = F.greatest("stored_ms", "_seen")
    return (rows.withColumn("previous_ms", prev)
            .filter(F.col("previous_ms").isNull() | (F.col("last_modified_ms") > F.col("previous_ms")))
            .select("probe_id", "url", "probed_at", "last_modified_ms", "previous_ms"))


def detect_changed(probes: DataFrame, state: DataFrame) -> DataFrame:
    """Probes whose version differs from the URL's previous usable one (the stored one first)."""
    rows = with_previous(_with_stored(probes, state), "url", "probed_at", "probe_id",
                         "last_modified_ms", "_prev")
    prev = F.when(F.col("_prev_exists"), F.col("_prev")).otherwise(F.col("stored_ms"))
    return (rows.withColumn("previous_ms", prev)
            .filter(~F.col("last_modified_ms").eqNullSafe(F.col("previous_ms")))
            .select("probe_id", "url", "probed_at", "last_modified_ms", "previous_ms"))


def state_upsert(state: DataFrame, probes: DataFrame) -> DataFrame:
    """New state: per URL the largest of the stored and all usable versions; never lower."""
    seen = usable_rows(probes).select("url", F.col("last_modified_ms").alias("stored_ms"))
    return (state.select("url", "stored_ms").unionByName(seen)
            .groupBy("url").agg(F.max("stored_ms").alias("stored_ms")))


def probe_health(probes: DataFrame) -> DataFrame:
    once = probes.dropDuplicates(["probe_id"])
    usable = ((F.col("status") == "ok") & (F.col("http_status") == 200)
              & F.col("last_modified_ms").isNotNull())
    st = F.col("status")
    out = once.groupBy("url").agg(
        F.count("*").alias("n_probes"),
        F.count_if(st == "ok").alias("n_ok"),
        F.count_if(st == "no_header").alias("n_no_header"),
        F.count_if(st == "http_error").alias("n_http_error"),
        F.count_if(st == "failed").alias("n_failed"),
        F.max(F.when(usable, F.col("probed_at"))).alias("last_ok_at"),
        F.max_by(F.when(usable, F.col("last_modified_ms")),
                 F.when(usable, F.struct("probed_at", "probe_id"))).alias("last_version"),
        F.max(F.when(usable, F.col("last_modified_ms"))).alias("max_version"))
    return out.select("url", "n_probes", "n_ok", "n_no_header", "n_http_error", "n_failed",
                      ((F.col("n_probes") - F.col("n_ok")) / F.col("n_probes")).alias("failure_rate"),
                      "last_ok_at", "last_version", "max_version")


def folder_of(path="path"):
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def landing_inventory(files: DataFrame) -> DataFrame:
    """Files per folder, not recursive; only the path column is read."""
    return files.select(folder_of().alias("dir")).groupBy("dir").agg(F.count("*").alias("n_files"))


def remote_versions(probes: DataFrame) -> DataFrame:
    return usable_rows(probes).groupBy("url").agg(F.max("last_modified_ms").alias("remote_ms"))


def due_reason(remote="remote_ms", stored="stored_ms", force="force", held="_held"):
    newer = F.col(remote).isNotNull() & (F.col(stored).isNull() | (F.col(remote) > F.col(stored)))
    return (F.when(newer, "newer").when(F.coalesce(F.col(force), F.lit(False)), "forced")
            .when(~F.col(held), "missing"))


def with_due_reason(sources: DataFrame, probes: DataFrame, state: DataFrame,
                    archives: DataFrame) -> DataFrame:
    held = archives.select(F.col("source_url").alias("url")).distinct().withColumn("_h", F.lit(True))
    st = state.select("url", "stored_ms").dropDuplicates(["url"])
    return (sources.join(remote_versions(probes), "url", "left").join(st, "url", "left")
            .join(held, "url", "left")
            .withColumn("_held", F.coalesce("_h", F.lit(False)))
            .withColumn("reason", due_reason()))


def refresh_selection(sources, probes, state, archives) -> DataFrame:
    return (with_due_reason(sources, probes, state, archives)
            .filter(F.col("reason").isNotNull()).select("url", "reason"))
