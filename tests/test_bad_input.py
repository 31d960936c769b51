"""Archives, amounts and names that are damaged, very long or missing."""

import datetime as dt

from fundscope import schema
from fundscope.operators import graph, ingest
from fundscope.plans import storage
from helpers import projects, zip_bytes


def _archives(spark, **contents):
    rows = [(name, f"https://h/{name}", dt.datetime(2024, 1, 1), len(c), c) for name, c in contents.items()]
    return spark.createDataFrame(rows, schema.ARCHIVES)


def test_long_fields_and_lone_carriage_returns_are_kept_and_long_amounts_rejected(spark):
    long = "x" * 200_000
    text = f"PROJECT_CODE;TITLE;PAYMENTS\r\nlong;{long};1,5\r\nreturn;a\rb;\r\namount;t;{'9' * 27}\r\nlast;t;1.234,56\r\n"
    archives = _archives(spark, a=zip_bytes({"data/p.csv": text.encode()}))
    got = {r.project_id: r for r in ingest.project_load(archives).collect()}
    assert set(got) == {"long", "return", "last"}
    assert got["long"].title == long and got["return"].title == "a\rb" and str(got["last"].payments) == "1234.56"
    assert [(r.record_no, r.reason) for r in ingest.project_rejects(archives).collect()] == [(3, "bad_amount")]


def test_a_damaged_entry_rejects_its_archive_only(spark):
    good = zip_bytes({"data/p.csv": b"PROJECT_CODE;TITLE\nP1;one\n"})
    # Made up for the test: a byte of the stored entry changed after its checksum was taken.
    archives = _archives(spark, bad=good.replace(b"one", b"onX"), good=good)
    assert [r.path for r in ingest.project_load(archives).collect()] == ["good"]


def test_replacing_the_empty_region_keeps_projects_without_region(spark, scratch):
    storage.store_current(projects(spark, [{"project_id": "none"}, {"project_id": "empty", "region": ""}]), scratch)
    after = storage.store_current(projects(spark, [{"project_id": "new", "region": ""}]), scratch)
    assert {(r.project_id, r.region) for r in after.collect()} == {("none", None), ("new", "")}


def test_projects_of_nameless_rows_count_for_their_tax_code(spark):
    rows = [("p1", "BENEFICIARY", "Alfa", "1", None), ("p2", "BENEFICIARY", "Beta", "1", None), ("p3", "BENEFICIARY", " ", "1", None)]
    (got,) = graph.tax_code_name_conflicts(spark.createDataFrame(rows, schema.PROJECT_SUBJECTS)).collect()
    assert (got.n_names, got.n_projects, got.names) == (2, 3, ["ALFA", "BETA"])


def test_spelling_variants_share_the_node_of_their_tax_code(spark):
    now = [("p1", "BENEFICIARY", "Town of X", "7 ", None), ("p2", "beneficiary", "Municipality of X", "7", None),
           ("p3", "BENEFICIARY", "town  of x", None, None), ("p4", "PROGRAMMER", "Twin", "8", None),
           ("p5", "BENEFICIARY", "Twin", "9", None), ("p6", "BENEFICIARY", "Twin", "", None), ("p7", "BENEFICIARY", " ", None, None)]
    earlier = [("q1", "IMPLEMENTER", "Town of X", None, None)]
    got = graph.subject_nodes_by_tax_code(*(spark.createDataFrame(r, schema.PROJECT_SUBJECTS) for r in (now, earlier))).collect()
    assert {(r.node_id, tuple(r.names), r.n_projects) for r in got} == {
        ("BENEFICIARY:TAX:7", ("MUNICIPALITY OF X", "TOWN OF X"), 3), ("IMPLEMENTER:TAX:7", ("TOWN OF X",), 1),
        ("BENEFICIARY:TAX:9", ("TWIN",), 1), ("BENEFICIARY:NAME:TWIN", ("TWIN",), 1)}
