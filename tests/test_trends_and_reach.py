"""Trend breaks, like-for-like late rates, reach centrality and dashboard upkeep."""

import datetime as dt
import itertools
from collections import deque

import numpy as np
import pytest

from fundscope import AS_OF
from fundscope.operators import like_for_like, reach, trend_breaks
from fundscope.operators.current import current_rows
from fundscope.operators.prediction import delay_features
from fundscope.plans import graph as graph_jobs
from fundscope.sources.tables import read_table
from helpers import folder, money, projects


def _cost(y, cuts):
    spans = itertools.pairwise([0, *cuts, len(y)])
    return sum(np.sum((y[a:b] - np.polyval(np.polyfit(np.arange(a, b), y[a:b], 1), np.arange(a, b))) ** 2) for a, b in spans)


def test_cuts_match_a_search_of_all_ways():
    r = np.random.default_rng(3)
    for n in range(12):
        m = int(r.integers(20, 48))
        y = np.where(np.arange(m) < m // 2, 0.0, r.uniform(0, 20)) + r.normal(size=m) * (n % 3) + np.arange(m) * r.uniform(-1, 1)
        price = 6 * np.mean(np.diff(y, 2) ** 2) / 6 * np.log(m)
        ways = [c for k in range(4) for c in itertools.combinations(range(12, m - 11), k)
                if all(b - a >= 12 for a, b in itertools.pairwise([0, *c, m]))]
        costs = [_cost(y, c) + len(c) * price for c in ways]
        assert trend_breaks.find_cuts(y) == list(ways[int(np.argmin(np.array(costs) > min(costs) + 1e-9 * (y @ y)))])


def test_planted_breaks_are_found_and_steady_series_have_none(spark):
    """Roads double after two years; rail stays as it is, with a gap; a project without sector stands alone."""
    rows = []
    for month in range(48):
        day = dt.date(2016 + month // 12, month % 12 + 1, 5)
        rows += [{"project_id": f"r{month}-{i}", "sector": "Roads", "start_date": day, "public_funding": money("10")} for i in range(3 if month < 24 else 9)]
        rows.append({"project_id": f"t{month}", "sector": "Rail", "start_date": day, "public_funding": money("7")})
    rows += [{"project_id": "x", "start_date": dt.date(2020, 1, 1)}, {"project_id": "y", "sector": "Rail"}]
    found = {(r.sector, r.measure): r for r in trend_breaks.trend_breaks(projects(spark, rows)).collect()}
    assert set(found) == {("Roads", "n_projects"), ("Roads", "funding")}
    r = found["Roads", "funding"]
    assert r.month == dt.date(2018, 1, 1) and (r.slope_before, r.slope_after, r.jump) == pytest.approx((0, 0, 60), abs=1e-6)


FEATURES = ("project_id string, period string, label int, split string, region string, sector string, typology string, "
            "nature string, beneficiary_legal_form string, log_funding double, planned_days int")


def test_a_different_mix_alone_has_no_effect(spark):
    """Road projects are late and others aren't; the later period has more roads."""
    rows = [(str(i), p, int(i % 10 < roads), "train", f"R{i // 10 % 7}", "Roads" if i % 10 < roads else None, "t", "n", None, float(i // 10 % 5), 400 * (i // 10 % 3))
            for p, roads in (("PRE", 2), ("DURING", 6)) for i in range(1000)]
    (r,) = like_for_like.covid_like_for_like(spark.createDataFrame(rows, FEATURES)).collect()
    assert (r.period, r.n, r.late_rate, r.pre_late_rate) == ("DURING", 1000, 0.6, 0.2)
    assert r.gap < 0.001 and abs(r.effect) <= r.gap + 1e-9
    (r,) = like_for_like.covid_like_for_like(spark.createDataFrame(rows[1000:], FEATURES)).collect()
    assert (r.late_rate, r.pre_late_rate, r.like_late_rate, r.effect, r.gap) == (0.6, None, None, None, None)
    assert like_for_like.covid_like_for_like(spark.createDataFrame([], FEATURES)).count() == 0


def test_periods_are_balanced_on_stored_projects(spark):
    features = delay_features(current_rows(read_table(spark, folder("sf0.1"), "projects")), AS_OF)
    rows = like_for_like.covid_like_for_like(features).collect()
    assert len(rows) == 2 and all(r.gap <= 0.02 and r.effect == pytest.approx(r.late_rate - r.like_late_rate) for r in rows)


def test_reach_is_near_exact_distances(spark):
    nodes, edges = graph_jobs._graph(spark, folder("sf0.01"))
    near = {}
    for r in edges.collect():
        near.setdefault(r.src, set()).add(r.dst)
        near.setdefault(r.dst, set()).add(r.src)
    found = {r.node_id: r.harmonic for r in reach.reach_centrality(nodes, edges).collect()}
    assert len(found) == nodes.count()
    for start, value in found.items():
        away, waiting = {start: 0}, deque([start])
        while waiting:
            x = waiting.popleft()
            for y in near.get(x, ()):
                if y not in away:
                    away[y] = away[x] + 1
                    waiting.append(y)
        exact = sum(1 / d for d in away.values() if d)
        assert abs(value - exact) <= 0.1 * exact


def test_two_separate_groups(spark):
    nodes = spark.createDataFrame([(f"{g}{i}", "x") for g in "ab" for i in range(4)] + [("alone", "x")], "node_id string, role string")
    edges = spark.createDataFrame([(f"{g}{i}", f"{g}{j}", 1) for g in "ab" for i in (0, 1) for j in (2, 3)] * 2, "src string, dst string, weight int")
    found = {r.node_id: r.harmonic for r in reach.reach_centrality(nodes, edges).collect()}
    assert found.pop("alone") == 0 and all(v == pytest.approx(2.5, rel=0.01) for v in found.values())
