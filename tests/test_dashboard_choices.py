"""Indicators for several regions and sectors at once, added up from partial results."""

import datetime as dt
import itertools
import random

import pytest

from fundscope import AS_OF
from fundscope.functions import delays as dl
from fundscope.functions.keys import name_key
from fundscope.operators import dashboard
from fundscope.operators.current import current_rows
from fundscope.plans import storage
from fundscope.sources.tables import read_table
from helpers import folder, money, projects, shuffled_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_pairs_match_counts_over_the_projects(spark, data):
    rows = dl.with_project_delay(current_rows(read_table(spark, folder(data), "projects")), AS_OF).withColumn("key", name_key("beneficiary"))
    cells = {}
    for r in rows.select("region", "sector", "key", "public_funding", "payments", "public_savings", "delay_days").collect():
        if (r.region or "").strip(" ") and (r.sector or "").strip(" "):
            cells.setdefault((r.region.strip(" ").upper(), r.sector.strip(" ").upper()), []).append(r)
    expected = {}
    for (a, b), (s, t) in itertools.product(*(itertools.combinations(sorted(set(v)), 2) for v in zip(*cells))):
        met = [r for c in itertools.product((a, b), (s, t)) for r in cells.get(c, [])]
        if met:
            known = [r.delay_days for r in met if r.delay_days is not None]
            late = sum(d > 0 for d in known)
            expected[a, b, s, t] = (len(met), len({r.key for r in met if r.key}), *(sum(r[c] or 0 for r in met) for c in (
                "public_funding", "payments", "public_savings")), len(known), late, late / len(known) if known else None)
    found = {tuple(r[:4]): tuple(r[4:]) for r in storage.multi_filter_indicators(spark, folder(data)).collect()}
    assert set(found) == set(expected)
    for k, e in expected.items():
        assert found[k][:1] + found[k][2:7] == e[:1] + e[2:7] and found[k][7] == pytest.approx(e[7])
        assert abs(found[k][1] - e[1]) <= max(1, 0.05 * e[1])


def test_any_number_of_regions_and_sectors(spark):
    row = lambda i, region, sector, who: {"project_id": i, "region": region, "sector": sector, "beneficiary": who, "public_funding": money("10")}
    partial = dashboard.partial_indicators(projects(spark, [
        row("1", " north", "Roads", "Alfa"), row("2", "SOUTH", "roads ", "alfa "), row("3", "East", "Rail", "Beta"),
        row("4", "East", "Rail", None), row("5", None, "Rail", "Beta"), row("6", "East", " ", "Beta")]), AS_OF)
    choices = spark.createDataFrame([("all", ["NORTH", "SOUTH", "EAST"], ["ROADS", "RAIL"]), ("one", ["EAST"], ["RAIL"]), ("none", ["EAST"], ["ROADS"])],
                                    "choice string, regions array<string>, sectors array<string>")
    found = {r.choice: (r.n_projects, r.n_beneficiaries, int(r.funding)) for r in dashboard.pick_indicators(partial, choices).collect()}
    assert found == {"all": (4, 2, 40), "one": (2, 1, 20)}


def test_every_choice_matches_counts_over_the_projects(spark):
    r, rows = random.Random(5), []
    names = ["Alfa", " alfa", "Beta", "Gamma", "", None]  # made up: spelling variants and missing names
    for i in range(150):
        rows.append({"project_id": f"p{i}", "region": r.choice(["North", "north ", "South", "", None]), "sector": r.choice(["Roads", "Rail", None]),
                     "beneficiary": r.choice(names), "implementer": r.choice(names), "public_funding": r.choice([None, money("10.25")]),
                     "execution_planned_end": r.choice([None, dt.date(2024, 1, 1)]), "execution_actual_end": r.choice([dt.date(2023, 12, 1), dt.date(2024, 3, 1)])})
    table = projects(spark, rows)
    late = {x.project_id: x.delay_days for x in dl.with_project_delay(table, AS_OF).select("project_id", "delay_days").collect()}
    clean = lambda text: None if text is None else text.strip().upper()
    met = {}
    for x in rows:
        subjects = {clean(x[c]) for c in ("beneficiary", "implementer")} - {None, ""}
        for place in itertools.product([(False, None), (True, clean(x["region"]))], [(False, None), (True, clean(x["sector"]))],
                                       [(False, None), *((True, k) for k in subjects)]):
            met.setdefault(place, []).append(x)
    expected = {}
    for place, xs in met.items():
        known = [late[x["project_id"]] for x in xs if late[x["project_id"]] is not None]
        expected[place] = (len(xs), len({clean(x["beneficiary"]) for x in xs} - {None, ""}), sum(x["public_funding"] or 0 for x in xs),
                           len(known), sum(k > 0 for k in known))
    found = {((x.by_region, x.region), (x.by_sector, x.sector), (x.by_subject, x.subject)):
             (x.n_projects, x.n_beneficiaries, x.funding, x.n_assessed, x.n_late) for x in dashboard.dashboard_indicators(table, AS_OF).collect()}
    assert found == expected and any(v[4] for v in found.values())


def test_projects_are_not_multiplied_before_they_are_added_up(spark):
    """Only totals are repeated for every choice, so fewer rows are shuffled."""
    row = lambda i: {"project_id": f"p{i}", "region": f"r{i}", "sector": "Rail", "beneficiary": f"Body {i}", "implementer": f"Body {i}"}
    found = dashboard.dashboard_indicators(projects(spark, [row(i) for i in range(200)]), AS_OF)
    assert found.count() == 2 + 2 * 200 + 4 * 200
    assert sum(shuffled_rows(found)) < 12 * 200
    # Partitions whose rows multiply keep their number.
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
