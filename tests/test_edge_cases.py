"""Hand-made inputs with known answers, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from fundscope import schema
from fundscope.operators import dashboard, finance, graph, phases, territory, versions
from fundscope.operators import covid, ingest
from fundscope.sources import archives as arc
from helpers import d, money, projects, zip_bytes

AS_OF = "2024-06-30"


def test_file_names_of_source_urls(spark):
    urls = ["https://h/a/b.zip?x=1#f", "https://h/a/", "https://h/a%20b.zip", "b.zip", "https://g/b.zip"]
    df = spark.createDataFrame([(u, False) for u in urls], schema.SOURCES)
    got = {r.url: (r.file_name, r.name_collision) for r in versions.source_catalog(df).collect()}
    assert got["https://h/a/b.zip?x=1#f"] == ("b.zip", True)
    assert got["https://g/b.zip"] == ("b.zip", True)
    assert got["https://h/a/"] == ("", False)
    assert got["https://h/a%20b.zip"] == ("a%20b.zip", False)
    assert got["b.zip"] == (None, False)


def _probes(spark, versions_list):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i, v in enumerate(versions_list, start=1):
        status = "ok" if v is not None else "no_header"
        rows.append((i, "https://h/a.zip", t0 + dt.timedelta(days=i), 200, v, status))
    return spark.createDataFrame(rows, schema.PROBES)


def test_newer_and_changed_versions(spark):
    probes = _probes(spark, [100, 100, 90, None, 100, 110])
    empty = spark.createDataFrame([], schema.SOURCE_STATE)
    assert sorted(r.probe_id for r in versions.detect_newer(probes, empty).collect()) == [1, 6]
    assert sorted(r.probe_id for r in versions.detect_changed(probes, empty).collect()) == [1, 3, 5, 6]


def test_state_never_decreases(spark):
    probes = _probes(spark, [100, 90])
    state = spark.createDataFrame([("https://h/a.zip", 120), ("https://old", None)], schema.SOURCE_STATE)
    got = dict(versions.state_upsert(state, probes).collect())
    assert got == {"https://h/a.zip": 120, "https://old": None}
    again = versions.state_upsert(versions.state_upsert(state, probes), probes)
    assert dict(again.collect()) == got


def test_archive_audit_rules(spark):
    ok = zip_bytes({"d/a.csv": b"x", "d/../b.csv": b"y", "/c.csv": b"z", "data/": b""})
    rows = [("ok.zip", "u", dt.datetime(2024, 1, 1), len(ok), ok)]
    for i, bad in enumerate(["../x", "d/../../x", "./"]):
        z = zip_bytes({"d/a.csv": b"x", bad: b"y"})
        rows.append((f"bad{i}.zip", "u", dt.datetime(2024, 1, 1), len(z), z))
    # Made up for the test: an error page saved as a .zip, and an empty download.
    rows.append(("page.zip", "u", dt.datetime(2024, 1, 1), 10, b"<html></html>"))
    rows.append(("empty.zip", "u", dt.datetime(2024, 1, 1), 0, b""))
    got = {r.path: (r.n_entries, r.n_unsafe, r.accepted)
           for r in arc.archive_audit(spark.createDataFrame(rows, schema.ARCHIVES)).collect()}
    assert got["ok.zip"] == (4, 0, True)
    for i in range(3):
        assert got[f"bad{i}.zip"] == (2, 1, False)
    assert got["page.zip"] == (0, 0, False)
    assert got["empty.zip"] == (0, 0, False)


def test_csv_records_typed_and_rejected(spark):
    header = ";".join(["PROJECT_CODE", "TITLE", "START_DATE", "PUBLIC_FUNDING", "PAYMENTS", "BENEFICIARY_FORM"])
    lines = [header,
             'P1;"Road; phase one";20210228;1.234,56;-12,5;MUNICIPALITY',
             'P2;"Two\nlines";20210230;1,00;;',
             "P3;short",
             ";no id;20210101;1,00;;",
             "P4;bad amount;20210101;n.d.;;",
             "",
             "P5; spaced ;20200229;12345678;;"]
    text = ("\ufeff" + "\r\n".join(lines) + "\r\n").encode("utf-8")
    z = zip_bytes({"data/": b"", "data/p.csv": text, "README.txt": b"notes"})
    df = spark.createDataFrame([("a.zip", "u", dt.datetime(2024, 1, 1), len(z), z)], schema.ARCHIVES)
    loaded = {r.project_id: r for r in ingest.project_load(df).collect()}
    assert set(loaded) == {"P1", "P5"}
    assert loaded["P1"].public_funding == money("1234.56")
    assert loaded["P1"].payments == money("-12.50")
    assert loaded["P1"].title == "Road; phase one"
    assert loaded["P1"].start_date == d("2021-02-28")
    assert loaded["P1"].beneficiary_legal_form == "MUNICIPALITY"
    assert loaded["P5"].title == "spaced" and loaded["P5"].public_funding == money("12345678.00")
    assert loaded["P5"].record_no == 6
    rejects = {r.record_no: r.reason for r in ingest.project_rejects(df).collect()}
    assert rejects == {2: "bad_date", 3: "field_count", 4: "missing_id", 5: "bad_amount"}
    lines_out = arc.archive_explode(df).filter(F.col("entry") == "data/p.csv").orderBy("line_no").collect()
    assert lines_out[0].line == header
    assert lines_out[2].line == 'P2;"Two' and lines_out[3].line == 'lines";20210230;1,00;;'
    assert len(lines_out) == 9


def _phase_row(pid, planned_end, actual_start, actual_end):
    return {"project_id": pid, "design_planned_end": planned_end,
            "design_actual_start": actual_start, "design_actual_end": actual_end}


def test_phase_delay_cases(spark):
    rows = [_phase_row("on_plan", d("2024-01-10"), d("2024-01-01"), d("2024-01-10")),
            _phase_row("day_late", d("2024-01-10"), d("2024-01-01"), d("2024-01-11")),
            _phase_row("due_today", d("2024-06-30"), d("2024-01-01"), None),
            _phase_row("due_yesterday", d("2024-06-29"), d("2024-01-01"), None),
            _phase_row("reversed", d("2024-01-10"), d("2024-01-12"), d("2024-01-11")),
            _phase_row("no_plan", None, d("2024-01-01"), d("2024-01-11"))]
    got = {r.project_id: (r.status, r.delay_days)
           for r in phases.phase_delays(projects(spark, rows), AS_OF).filter("phase = 'design'").collect()}
    assert got == {"on_plan": ("finished", 0), "day_late": ("finished", 1),
                   "due_today": ("not_due", None), "due_yesterday": ("overdue", 1),
                   "reversed": ("unknown", None), "no_plan": ("unknown", None)}


def test_worst_phase_tie_goes_to_earliest(spark):
    row = {"project_id": "p", "design_planned_end": d("2024-01-10"), "design_actual_end": d("2024-01-15"),
           "design_actual_start": d("2024-01-01"),
           "execution_planned_end": d("2024-02-10"), "execution_actual_start": d("2024-01-15"),
           "execution_actual_end": d("2024-02-15")}
    (r,) = phases.late_projects(projects(spark, [row]), AS_OF).collect()
    assert (r.delay_days, r.n_late_phases, r.worst_phase) == (5, 2, "design")


def test_duration_stats(spark):
    rows = [{"project_id": f"p{i}", "design_actual_start": d("2024-01-01"),
             "design_actual_end": d("2024-01-01") + dt.timedelta(days=n),
             "testing_actual_start": d("2024-01-01") if i == 0 else None,
             "testing_actual_end": d("2024-01-05") if i == 0 else None}
            for i, n in enumerate([10, 20, 30])]
    got = {r.phase: r for r in phases.phase_duration_stats(projects(spark, rows)).collect()}
    assert got["design"].mean_days == 20 and abs(got["design"].stddev_days - 10) < 1e-9
    assert got["testing"].n == 1 and got["testing"].stddev_days is None
    assert "execution" not in got


def test_financial_variance_edges(spark):
    rows = [{"project_id": "zero", "public_funding": money("0.00"), "public_savings": money("0.00"),
             "net_public_funding": money("0.00"), "payments": money("0.00")},
            {"project_id": "over", "public_funding": money("100.00"), "net_public_funding": money("80.00"),
             "payments": money("90.00")}]
    got = {r.project_id: r for r in finance.financial_variance(projects(spark, rows)).collect()}
    assert got["zero"].savings_ratio is None and got["zero"].payment_ratio is None
    assert got["over"].unspent == money("-10.00")


def test_period_boundaries(spark):
    starts = ["2019-12-31", "2020-01-01", "2021-12-31", "2022-01-01"]
    rows = [{"project_id": s, "start_date": d(s)} for s in starts] + [{"project_id": "none"}]
    got = {r.period: r.n for r in covid.covid_duration(projects(spark, rows)).collect()}
    assert got == {"PRE": 1, "DURING": 2, "POST": 1, None: 1}


def test_funding_per_capita_example(spark):
    rows = [{"project_id": "a", "municipality_code": "T1", "public_funding": money("100.00")},
            {"project_id": "b", "municipality_code": "T1", "public_funding": money("300.00")}]
    pop = spark.createDataFrame([("T1", "R", "P", "Town", 10, 2023), ("T2", "R", "P", "Empty", 5, 2023)],
                                schema.POPULATION)
    got = {(r.level, r.territory): r.per_capita
           for r in territory.funding_per_capita(projects(spark, rows), pop).collect()}
    assert got[("municipality", "T1")] == 40.0
    assert got[("municipality", "T2")] == 0.0
    assert abs(got[("region", "R")] - 400 / 15) < 1e-12


def test_rollup_keeps_null_province_apart(spark):
    rows = [{"project_id": "a", "region": "R", "province": None, "municipality": "M"},
            {"project_id": "b", "region": "R", "province": "P", "municipality": "N"}]
    got = {(r.region, r.province, r.municipality, r.level): r.n_projects
           for r in dashboard.geo_rollup(projects(spark, rows)).collect()}
    assert got[("R", None, "M", 0)] == 1 and got[("R", None, None, 1)] == 1
    assert got[("R", None, None, 2)] == 2 and got[(None, None, None, 3)] == 2


def _subjects(spark, rows):
    return spark.createDataFrame([(p, role, name, None, None) for p, role, name in rows],
                                 schema.PROJECT_SUBJECTS)


def test_one_name_in_both_roles_gives_two_nodes(spark):
    ps = _subjects(spark, [("p1", "BENEFICIARY", "Town of X"), ("p1", "implementer ", "town  of x"),
                           ("p1", "CONTRACTOR", "Other")])
    nodes = {r.node_id for r in graph.graph_nodes(ps).collect()}
    assert nodes == {"BENEFICIARY:TOWN OF X", "IMPLEMENTER:TOWN OF X"}
    (e,) = graph.graph_edges(ps).collect()
    assert (e.src, e.dst, e.weight) == ("BENEFICIARY:TOWN OF X", "IMPLEMENTER:TOWN OF X", 1)


def test_two_complete_groups(spark):
    rows = []
    for g in ("a", "b"):
        for p in (1, 2):
            pid = f"{g}{p}"
            rows += [(pid, "BENEFICIARY", f"{g}-b1"), (pid, "BENEFICIARY", f"{g}-b2"),
                     (pid, "IMPLEMENTER", f"{g}-i1"), (pid, "IMPLEMENTER", f"{g}-i2")]
    ps = _subjects(spark, rows)
    nodes, edges = graph.graph_nodes(ps), graph.graph_edges(ps)
    assert {r.weight for r in edges.collect()} == {2}
    scores = [r.score for r in graph.pagerank(nodes, edges).collect()]
    assert len(scores) == 8 and all(abs(s - 0.125) < 1e-12 for s in scores)
    comms = graph.communities(nodes, edges).collect()
    assert len({r.community for r in comms}) == 2 and {r.size for r in comms} == {4}
    comps = graph.connected_components(nodes, edges).collect()
    assert len({r.component for r in comps}) == 2 and {r.size for r in comps} == {4}


def test_landing_counts_are_not_recursive(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("land/a/x.zip", "u", t, 1, b"x"), ("land/a/y.zip", "u", t, 0, b""),
            ("land/a/sub/z.zip", "u", t, 1, b"z")]
    got = dict(versions.landing_inventory(spark.createDataFrame(rows, schema.ARCHIVES)).collect())
    assert got == {"land/a": 2, "land/a/sub": 1}


def test_refresh_reasons_in_order(spark):
    t = dt.datetime(2024, 1, 1)
    sources = spark.createDataFrame([("https://h/new.zip", True), ("https://h/forced.zip", True),
                                     ("https://h/missing.zip", False), ("https://h/held.zip", False)],
                                    schema.SOURCES)
    probes = spark.createDataFrame([(1, "https://h/new.zip", t, 200, 200, "ok"),
                                    (2, "https://h/forced.zip", t, 200, 100, "ok"),
                                    (3, "https://h/held.zip", t, 500, None, "http_error")], schema.PROBES)
    state = spark.createDataFrame([("https://h/new.zip", 100), ("https://h/forced.zip", 100)],
                                  schema.SOURCE_STATE)
    archives = spark.createDataFrame([("a/x.zip", "https://h/new.zip", t, 1, b"x"),
                                      ("a/y.zip", "https://h/forced.zip", t, 1, b"y"),
                                      ("a/z.zip", "https://h/held.zip", t, 1, b"z")], schema.ARCHIVES)
    got = dict(versions.refresh_selection(sources, probes, state, archives).collect())
    assert got == {"https://h/new.zip": "newer", "https://h/forced.zip": "forced",
                   "https://h/missing.zip": "missing"}


def test_probe_health_counts_add_up(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "u", t, 200, 10, "ok"), (1, "u", t, 200, 10, "ok"), (2, "u", t + dt.timedelta(1), 200, 8, "ok"),
            (3, "u", t, 200, None, "no_header"), (4, "u", t, 503, None, "http_error"),
            (5, "u", t, None, None, "failed"), (6, "u", t + dt.timedelta(2), 404, 99, "ok")]
    (r,) = versions.probe_health(spark.createDataFrame(rows, schema.PROBES)).collect()
    assert (r.n_probes, r.n_ok, r.n_no_header, r.n_http_error, r.n_failed) == (6, 3, 1, 1, 1)
    assert r.last_version == 8 and r.max_version == 10 and abs(r.failure_rate - 0.5) < 1e-12
