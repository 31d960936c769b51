"""Merging landed archives into the project extract."""

import datetime as dt

from fundscope import schema
from fundscope.operators import ingest
from helpers import projects, zip_bytes


def test_latest_record_wins_and_the_extract_wins_ties(spark):
    extract = projects(spark, [
        {"project_id": "old", "extracted_at": dt.datetime(2024, 1, 1), "title": "extract"},
        {"project_id": "tie", "extracted_at": dt.datetime(2024, 2, 1), "title": "extract"},
        {"project_id": "only", "extracted_at": dt.datetime(2023, 1, 1), "title": "extract"},
        {"project_id": "only", "extracted_at": dt.datetime(2023, 1, 1), "title": "extract"}])
    rows = lambda *ids: zip_bytes({"data/p.csv": ("PROJECT_CODE;TITLE\n" + "".join(f"{i};{t}\n" for i, t in ids)).encode()})
    landed = [("a/1", "a", dt.datetime(2024, 1, 1), rows(("gone", "archive"))),
              ("a/2", "a", dt.datetime(2024, 2, 1), rows(("old", "first"), ("old", "second"), ("tie", "archive"), ("new", "archive"))),
              # Made up for the test: an error page saved under an archive's name.
              ("b/1", "b", dt.datetime(2024, 3, 1), b"<html>503</html>")]
    archives = spark.createDataFrame([(p, u, t, len(c), c) for p, u, t, c in landed], schema.ARCHIVES)
    got = {r.project_id: (r.title, r.source_url) for r in ingest.project_master(extract, archives).collect()}
    assert got == {"old": ("second", "a"), "tie": ("extract", None), "only": ("extract", None), "new": ("archive", "a")}
