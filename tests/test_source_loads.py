"""Loaded tables kept by source: a load rewrites the buckets of its sources and readers open nothing older."""

from fundscope.sources import store

SCHEMA = "source_url string, path string"


def _load(spark, table, sources, rows):
    store.replace_sources(spark.createDataFrame([(s,) for s in sources], "source_url string"),
                          {"projects": spark.createDataFrame(rows, SCHEMA)}, table)


def _rows(spark, table):
    return store.read_sources(spark, table, "projects", spark.createDataFrame([], SCHEMA).schema)


def test_loads_replace_only_their_sources(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "SOURCE_BUCKETS", 3)  # so that sources share buckets
    _load(spark, scratch, "abcdefgh", [(s, f"{s}{i}") for s in "abcdefgh" for i in range(2)])
    _load(spark, scratch, "ab", [("a", "new")])  # b is emptied
    assert sorted(r.path for r in _rows(spark, scratch).collect()) == sorted(
        ["new", *(f"{s}{i}" for s in "cdefgh" for i in range(2))])
    _load(spark, scratch, "abcdefgh", [])
    assert _rows(spark, scratch).isEmpty()


def test_a_read_opens_no_replaced_rows_and_a_load_no_other_bucket(spark, scratch):
    sources = [f"s{i}" for i in range(20)]
    _load(spark, scratch, sources, [(s, "old") for s in sources])
    before = set(_rows(spark, scratch).inputFiles())
    _load(spark, scratch, ["s3"], [("s3", "new")])
    after = set(_rows(spark, scratch).inputFiles())
    bucket = lambda file: file.split("bucket=")[1].split("/")[0]
    assert len({bucket(f) for f in after - before}) == 1
    assert not {bucket(f) for f in after - before} & {bucket(f) for f in after & before}


def test_a_load_that_stopped_before_its_commit_changes_nothing(spark, scratch, monkeypatch):
    _load(spark, scratch, "a", [("a", "old")])
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "mark_committed", lambda *_: None)
        _load(spark, scratch, "a", [("a", "half")])
    assert [r.path for r in _rows(spark, scratch).collect()] == ["old"]
    _load(spark, scratch, "a", [("a", "new")])
    assert [r.path for r in _rows(spark, scratch).collect()] == ["new"]
