"""Writing jobs: refresh runs, stored tables, upserts and the dashboard refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundscope import schema
from fundscope.operators import current as cur
from fundscope.operators import ingest
from fundscope.plans import refresh, storage
from fundscope.sources import archives as arc
from fundscope.sources.tables import read_table
from helpers import folder
from helpers import zip_bytes

URL = "https://h/x.zip"
CSV = "PROJECT_CODE;TITLE\nP1;one\nP2;two\nP3;three;extra\n".encode()


def test_refresh_fails_then_loads_then_does_nothing(spark, scratch):
    sources = spark.createDataFrame([(URL, False)], schema.SOURCES)
    probes = spark.createDataFrame([(1, URL, dt.datetime(2024, 1, 1), 200, 200, "ok")], schema.PROBES)
    state = spark.createDataFrame([(URL, 100)], schema.SOURCE_STATE)
    # Made up for the test: an error page saved under the archive's name.
    page = b"<html><body>503</body></html>"
    good = zip_bytes({"data/": b"", "data/p.csv": CSV})
    first = [("l/1/x.zip", URL, dt.datetime(2024, 1, 2), len(page), page)]
    tables = f"{scratch}/tables"
    r1 = refresh.incremental_refresh_job(spark, sources, probes, state,
                                         spark.createDataFrame(first, schema.ARCHIVES), tables, f"{scratch}/1")
    (row,) = r1.collect()
    assert (row.reason, row.n_rows, row.new_stored_ms) == ("newer", 0, 100)
    assert refresh.read_loaded(spark, tables).count() == 0
    state1 = spark.read.parquet(f"{scratch}/1/state/source_state")
    second = first + [("l/2/x.zip", URL, dt.datetime(2024, 1, 3), len(good), good)]
    r2 = refresh.incremental_refresh_job(spark, sources, probes, state1,
                                         spark.createDataFrame(second, schema.ARCHIVES), tables, f"{scratch}/2")
    (row,) = r2.collect()
    assert (row.reason, row.archive_path, row.n_rows, row.new_stored_ms) == ("newer", "l/2/x.zip", 2, 200)
    loaded = refresh.read_loaded(spark, tables)
    assert sorted(r.project_id for r in loaded.collect()) == ["P1", "P2"]
    assert [r.reason for r in refresh.read_quarantine(spark, tables).collect()] == ["field_count"]
    state2 = spark.read.parquet(f"{scratch}/2/state/source_state")
    r3 = refresh.incremental_refresh_job(spark, sources, probes, state2,
                                         spark.createDataFrame(second, schema.ARCHIVES), tables, f"{scratch}/3")
    (row,) = r3.collect()
    assert (row.reason, row.n_rows, row.new_stored_ms) == (None, 0, 200)
    assert sorted(r.project_id for r in refresh.read_loaded(spark, tables).collect()) == ["P1", "P2"]


def test_ingest_replaces_each_source_and_empties_rejected_ones(spark, scratch):
    good = zip_bytes({"data/p.csv": CSV})
    bad = zip_bytes({"data/p.csv": CSV, "../../escape.csv": b"x"})
    other = "https://h/other.zip"
    first = [("a.zip", URL, dt.datetime(2024, 1, 1), len(good), good),
             ("o.zip", other, dt.datetime(2024, 1, 1), len(good), good)]
    got = refresh.archive_ingest_job(spark, spark.createDataFrame(first, schema.ARCHIVES), scratch)
    assert sorted((r.path, r.project_id) for r in got.collect()) == [
        ("a.zip", "P1"), ("a.zip", "P2"), ("o.zip", "P1"), ("o.zip", "P2")]
    again = refresh.archive_ingest_job(spark, spark.createDataFrame(first, schema.ARCHIVES), scratch)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
    newer = first + [("b.zip", URL, dt.datetime(2024, 1, 2), len(bad), bad)]
    got = refresh.archive_ingest_job(spark, spark.createDataFrame(newer, schema.ARCHIVES), scratch)
    assert sorted((r.path, r.project_id) for r in got.collect()) == [("o.zip", "P1"), ("o.zip", "P2")]
    assert {r.source_url for r in refresh.read_quarantine(spark, scratch).collect()} == {other}


def test_table_store_round_trip_and_partition_replace(spark, scratch):
    current = cur.project_current(read_table(spark, folder("odd"), "projects"))
    table = f"{scratch}/projects"
    stored = storage.store_current(current, table)
    assert stored.exceptAll(current).count() == 0 and current.exceptAll(stored).count() == 0
    region = current.filter(F.col("region").isNotNull()).first().region
    again = storage.store_current(current.filter(F.col("region") == region), table)
    assert again.exceptAll(current).count() == 0 and current.exceptAll(again).count() == 0
    missing = storage.store_current(current.filter(F.col("region").isNull()), table)
    assert missing.exceptAll(current).count() == 0 and current.exceptAll(missing).count() == 0
    whole = storage.store_current(current, table)
    assert whole.count() == current.count()


def test_upserts_are_idempotent(spark, scratch):
    projects = read_table(spark, folder("sf0.001"), "projects")
    table = f"{scratch}/current"
    first = storage.upsert_in_batches(spark, projects, table, n_batches=3)
    expected = cur.project_current(projects)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = storage.upsert_in_batches(spark, projects, table, n_batches=3)
    assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_dashboard_refresh_publishes_every_table(spark, scratch):
    t = folder("sf0.001")
    out = storage.refresh_dashboard(spark, read_table(spark, t, "projects"), read_table(spark, t, "areas"),
                                    read_table(spark, t, "population"), scratch)
    got = {r.table: r.n_rows for r in out.collect()}
    assert set(got) == {"kpis", "map", "time_chart", "classifiers", "subjects", "regions"}
    assert got["kpis"] == 1 and got["regions"] == 20


def test_probe_and_fetch_file_urls(spark, scratch):
    from fundscope.sources import http
    src = f"{scratch}/remote.zip"
    with open(src, "wb") as f:
        f.write(zip_bytes({"data/p.csv": CSV}))
    sources = spark.createDataFrame([(f"file://{src}", False), ("file:///missing.zip", False)], schema.SOURCES)
    got = {r.url: r for r in http.source_probe(sources).collect()}
    assert got[f"file://{src}"].status == "ok" and got[f"file://{src}"].last_modified_ms > 0
    assert got["file:///missing.zip"].status == "failed"
    sel = spark.createDataFrame([(f"file://{src}", 5, "remote.zip")], "url string, version_ms long, file_name string")
    (a,) = http.archive_fetch(sel, f"{scratch}/landing").collect()
    (b,) = http.archive_fetch(sel, f"{scratch}/landing").collect()
    assert a.error is None and a.path == b.path and a.n_bytes == b.n_bytes > 0
    (c,) = http.archive_fetch(sel, f"file:{scratch}/uri").collect()
    assert c.path.startswith(f"file:{scratch}/uri/") and os.path.getsize(c.path.removeprefix("file:")) == c.n_bytes
    assert sum(len(files) for _, _, files in os.walk(f"{scratch}/landing")) == 1


def test_forced_download_of_a_changed_file_gets_a_path_of_its_own(spark, scratch):
    from fundscope.sources import http
    src = f"{scratch}/remote.zip"
    sel = spark.createDataFrame([(f"file:{src}", 5, "remote.zip", True)], "url string, version_ms long, file_name string, force boolean")
    paths = []
    for text in (b"one", b"one", b"two"):
        with open(src, "wb") as f:
            f.write(text)
        (row,) = http.archive_fetch(sel, f"{scratch}/landing").collect()
        paths.append(row.path)
        with open(row.path, "rb") as f:
            assert f.read() == text
    assert paths[0] == paths[1] != paths[2]


def test_requests_are_spread_over_tasks(spark):
    from fundscope.sources import http
    sources = spark.createDataFrame([(f"file:///missing/{i}", False) for i in range(500)], schema.SOURCES)
    assert http.source_probe(sources, tasks=7).select(F.spark_partition_id()).distinct().count() == 7


def test_whole_refresh_loads_once_then_only_what_changed(spark, scratch):
    """Two sources and an unreachable one; then nothing new; then one broken and one newer file."""
    def put(name, data, at):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
        os.utime(f"{scratch}/{name}", (at, at))
    good = zip_bytes({"data/p.csv": CSV})
    urls = {n: f"file:{scratch}/{n}" for n in ("a.zip", "b.zip", "gone.zip")}
    sources = spark.createDataFrame([(u, False) for u in urls.values()], schema.SOURCES)

    def run():
        got = refresh.source_refresh(spark, sources, f"{scratch}/tables",
                                     spark.createDataFrame([(urls["b.zip"], 100_000)], schema.SOURCE_STATE))
        return {os.path.basename(r.url): (r.reason, r.outcome, r.n_rows, r.stored_ms) for r in got.collect()}
    put("a.zip", good, 50)
    put("b.zip", good, 100)
    lost = ("missing", "unreachable", 0, None)
    assert run() == {"a.zip": ("newer", "loaded", 2, 50_000), "b.zip": ("missing", "loaded", 2, 100_000), "gone.zip": lost}
    assert run() == {"a.zip": (None, None, 2, 50_000), "b.zip": (None, None, 2, 100_000), "gone.zip": lost}
    put("a.zip", b"<html>503</html>", 60)  # made up for the test: an error page under the archive's name
    put("b.zip", zip_bytes({"data/p.csv": b"PROJECT_CODE;TITLE\nP9;nine\n"}), 200)
    assert run() == {"a.zip": ("newer", "rejected", 2, 50_000), "b.zip": ("newer", "loaded", 1, 200_000), "gone.zip": lost}


def test_compaction_keeps_the_current_table(spark, scratch):
    from fundscope.operators import current_table
    projects = read_table(spark, folder("sf0.001"), "projects")
    table = f"{scratch}/current"
    storage.upsert_in_batches(spark, projects, table, n_batches=2)
    current_table.compact(spark, table)
    more = storage.upsert_in_batches(spark, projects, table, n_batches=2)
    current_table.compact(spark, table)
    after = current_table.read_current(spark, table)
    expected = cur.project_current(projects)
    for got in (more, after):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_refresh_report_matches_its_parts(spark, scratch, data):
    from oracle import duck
    t = {n: read_table(spark, folder(data), n) for n in ("sources", "probes", "source_state", "archives")}
    report = {r.url: r for r in refresh.incremental_refresh_job(
        spark, t["sources"], t["probes"], t["source_state"], t["archives"],
        f"{scratch}/tables", f"{scratch}/run").collect()}
    con = duck(folder(data))
    due = dict(con.execute("""
        WITH rv AS (SELECT url, max(last_modified_ms) AS remote FROM probes
                    WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL GROUP BY url),
             st AS (SELECT url, max(stored_ms) AS stored FROM source_state GROUP BY url)
        SELECT s.url, struct_pack(reason := CASE
            WHEN rv.remote IS NOT NULL AND (st.stored IS NULL OR rv.remote > st.stored) THEN 'newer'
            WHEN s.force THEN 'forced'
            WHEN NOT EXISTS (SELECT 1 FROM archives a WHERE a.source_url = s.url) THEN 'missing' END,
            remote := rv.remote, stored := st.stored)
        FROM sources s LEFT JOIN rv ON rv.url = s.url LEFT JOIN st ON st.url = s.url""").fetchall())
    newest = dict(con.execute("""
        SELECT source_url, arg_max(path, (modification_time, path)) FROM archives GROUP BY source_url""").fetchall())
    loaded = {}
    for r in ingest.project_load(t["archives"]).groupBy("path").count().collect():
        loaded[r["path"]] = r["count"]
    accepted = {r.path for r in arc.archive_audit(t["archives"]).collect() if r.accepted}
    assert set(report) == set(due)
    for url, d in due.items():
        r = report[url]
        assert r.reason == d["reason"]
        path = newest.get(url) if d["reason"] else None
        assert r.archive_path == path
        ok = path is not None and path in accepted
        assert r.n_rows == (loaded.get(path, 0) if ok else 0)
        expected_state = max(x for x in (d["stored"], d["remote"]) if x is not None) if ok else d["stored"]
        assert r.new_stored_ms == expected_state
