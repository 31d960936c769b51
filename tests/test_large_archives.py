"""Archives opened by path and unpacked entry by entry."""

import os
import struct
import zipfile

from pyspark.sql import functions as F

from fundscope.operators import ingest
from fundscope.plans import refresh
from fundscope.sources import http, zip_entries
from helpers import zip_bytes

CSV = b"PROJECT_CODE;TITLE;PAYMENTS\nP1;one;1,5\nP2;two;x\n;three;\n"


def _files(spark, folder, **contents):
    rows = []
    for name, content in contents.items():
        with open(f"{folder}/{name}.zip", "wb") as f:
            f.write(content)
        rows.append((f"https://h/{name}", f"{folder}/{name}.zip"))
    return spark.createDataFrame(rows, "source_url string, path string")


def _contents(spark, files):
    read = lambda path: bytearray(open(path, "rb").read())
    return spark.createDataFrame([(r.source_url, r.path, read(r.path)) for r in files.collect()],
                                 "source_url string, path string, content binary")


def _kinds():
    good = zip_bytes({"data/": b"", "data/p.csv": CSV, "data/q.csv": b"", "README.txt": b"x" * 5000})
    place = good.index(b"PK\x01\x02")
    return {
        "good": good, "none": zip_bytes({}), "blank": b"", "page": b"<html>503</html>",  # made up: an error page
        "escaping": zip_bytes({"data/p.csv": CSV, "../p.csv": CSV}),
        "damaged": good.replace(b"xxx", b"xyx", 1),  # made up: changed after its checksum was taken
        "misplaced": good[:place + 42] + struct.pack("<I", 7) + good[place + 46:],  # made up: points to no entry
    }


def test_files_and_rows_give_the_same_records_and_audit(spark, scratch):
    files = _files(spark, scratch, **_kinds())
    by_path, by_row = (zip_entries.unpack(df, ingest.CSV_COLUMNS) for df in (files, _contents(spark, files)))
    for a, b in ((by_path, by_row), (zip_entries.audit(by_path), zip_entries.audit(by_row))):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    audit = {os.path.basename(r.path)[:-4]: (r.n_entries, r.n_unsafe, r.accepted) for r in zip_entries.audit(by_path).collect()}
    assert audit == {"good": (4, 0, True), "none": (0, 0, True), "blank": (0, 0, False), "page": (0, 0, False),
                     "escaping": (2, 1, False), "damaged": (0, 0, False), "misplaced": (0, 0, False)}


def test_only_accepted_files_are_loaded_and_reported(spark, scratch):
    files = _files(spark, scratch, **_kinds())
    for _ in range(2):
        refresh.load_archives(spark, files, f"{scratch}/tables")
        assert [(r.source_url, r.project_id) for r in refresh.read_loaded(spark, f"{scratch}/tables").collect()] == [("https://h/good", "P1")]
        assert {(r.record_no, r.reason) for r in refresh.read_quarantine(spark, f"{scratch}/tables").collect()} == {(2, "bad_amount"), (3, "missing_id")}
    report = {r.entry: (r.n_bytes, r.n_records, r.n_valid, r.n_rejected, float(r.funding)) for r in refresh.load_report(spark, f"{scratch}/tables").collect()}
    assert report == {"data/p.csv": (len(CSV), 3, 1, 2, 0.0), "data/q.csv": (0, 0, 0, 0, 0.0)}


def test_entries_are_unpacked_by_tasks_of_their_own(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/many.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(12):
            z.writestr(f"{i}.csv", "PROJECT_CODE\n" + f"P{i}\n" * 7000)
    files = spark.createDataFrame([("u", f"file:{scratch}/many.zip")], "source_url string, path string")
    rows = zip_entries.unpack(files, ["project_id"]).withColumn("task", F.spark_partition_id())
    found = rows.groupBy("entry").agg(F.count("record_no").alias("n"), F.countDistinct("task").alias("tasks")).collect()
    assert len(found) == 12 and all((r.n, r.tasks) == (7000, 1) for r in found)
    assert rows.select("task").distinct().count() == 12


def test_a_damaged_download_is_fetched_again(spark, scratch):
    """A broken file is served first, then the whole one with the same date."""
    good = zip_bytes({"data/p.csv": CSV})
    url = f"file:{scratch}/a.zip"
    sources = spark.createDataFrame([(url, False)], "url string, force boolean")
    outcomes = []
    for content in (good[:-30], good, good):
        with open(f"{scratch}/a.zip", "wb") as f:
            f.write(content)
        os.utime(f"{scratch}/a.zip", (50, 50))
        (r,) = refresh.source_refresh(spark, sources, f"{scratch}/tables").collect()
        outcomes.append((r.outcome, r.n_rows, r.stored_ms))
    assert outcomes == [("rejected", 0, None), ("loaded", 1, 50_000), (None, 1, 50_000)]


def test_a_download_that_ends_early_is_no_file(scratch, monkeypatch):
    class Cut:
        """Made up for the test: a server that announces more than it sends."""
        headers, pieces = {"Content-Length": "10"}, [b"12345"]
        __enter__, __exit__ = lambda self: self, lambda *a: None
        read = lambda self, n: self.pieces.pop() if self.pieces else b""
    monkeypatch.setattr(http.urllib.request, "urlopen", lambda *a, **b: Cut())
    path, _, error = http.fetch("https://h/a.zip", f"{scratch}/landing", "1", "a.zip", 1.0)
    assert path is None and "5 of 10" in error
    assert [files for _, _, files in os.walk(f"{scratch}/landing") if files] == []
