"""Properties that hold for any input: exactness under any partitioning, totals that add up."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundscope import schema
from fundscope.functions.quantiles import exact_quantiles
from fundscope.operators import dashboard, graph
from fundscope.operators.current import project_current
from fundscope.sources.tables import read_table
from helpers import folder

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]),
                                 st.integers(-50, 50)), min_size=1, max_size=80),
       parts=st.integers(1, 7))
def test_exact_quantiles_match_numpy(spark, values, parts):
    df = spark.createDataFrame(values, "k string, v long")
    got = {r.k: (r.q0, r.q1) for r in exact_quantiles(df, "k", "v", [0.25, 0.75], parts).collect()}
    keys = {k for k, _ in values}
    assert set(got) == keys
    for k in keys:
        xs = np.array([v for kk, v in values if kk == k], dtype=float)
        assert np.isclose(got[k][0], np.percentile(xs, 25)) and np.isclose(got[k][1], np.percentile(xs, 75))


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=30),
       parts=st.integers(1, 6))
def test_components_do_not_depend_on_partitioning(spark, edges, parts):
    rows = [(f"p{i}", "BENEFICIARY", f"b{a}", None, None) for i, (a, _) in enumerate(edges)]
    rows += [(f"p{i}", "IMPLEMENTER", f"i{b}", None, None) for i, (_, b) in enumerate(edges)]
    rows += [("lonely", "BENEFICIARY", "alone", None, None)]
    ps = spark.createDataFrame(rows, schema.PROJECT_SUBJECTS).repartition(parts)
    nodes, es = graph.graph_nodes(ps), graph.graph_edges(ps)
    got = {r.node_id: r.component for r in graph.connected_components(nodes, es).collect()}
    parent = {n: n for n in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for e in es.collect():
        a, b = find(e.src), find(e.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in got}


def test_rollup_levels_add_up(spark):
    current = project_current(read_table(spark, folder("odd"), "projects"))
    out = dashboard.geo_rollup(current)
    totals = {r.level: r.n for r in out.groupBy("level").agg(F.sum("n_projects").alias("n")).collect()}
    assert len(set(totals.values())) == 1 and totals[3] == current.count()


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "cold"]), st.integers(0, 40),
                               st.integers(0, 5)), min_size=1, max_size=60, unique_by=lambda r: r[1]),
       bucket=st.sampled_from([1, 3, 7, 3600]))
def test_bucketed_sequences_equal_plain_windows(spark, rows, bucket):
    import datetime as dt
    from pyspark.sql import Window
    from fundscope.functions.sequences import with_previous, with_prior_max
    t0 = dt.datetime(2024, 1, 1)
    data = [(k, t0 + dt.timedelta(seconds=s), i, v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts timestamp, id long, v long")
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = (df.withColumn("pm", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("pv", F.lag("v").over(w)))
    expected = {r.id: (r.pm, r.pv) for r in plain.collect()}
    got_max = {r.id: r.pm for r in with_prior_max(df, "k", "ts", "id", "v", "pm", bucket).collect()}
    got_prev = {r.id: (r.pv, r.pv_exists) for r in with_previous(df, "k", "ts", "id", "v", "pv", bucket).collect()}
    for i, (pm, pv) in expected.items():
        assert got_max[i] == pm
        assert got_prev[i][0] == pv
    first_ids = {min(((s, i) for i, (k2, s, _) in enumerate(rows) if k2 == k))[1] for k in {k for k, _, _ in rows}}
    assert {i for i, (_, e) in got_prev.items() if not e} == first_ids
