"""Figures before and after refreshed records: equal to the comparison run on each side."""

import pytest

from fundscope import AS_OF
from fundscope.operators import ingest, territory
from fundscope.operators.current import current_rows
from fundscope.plans import refresh
from fundscope.sources.tables import Tables
from helpers import folder, money, projects


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_both_sides_equal_the_comparison(spark, data):
    t = Tables(spark, folder(data))
    master = ingest.project_master(t.projects, t.archives)
    sides = {"before": current_rows(t.projects), "after": master}
    got = {r.macro_area: r for r in refresh.refresh_impact(spark, folder(data)).collect()}
    for side, rows in sides.items():
        expected = {r.macro_area: r for r in territory.territory_comparison(rows, t.areas, AS_OF).collect()}
        assert {a for a, r in got.items() if r[f"n_projects_{side}"]} == set(expected)
        for area, r in expected.items():
            assert [got[area][f"{c}_{side}"] for c in ("n_projects", "funding", "savings", "late_rate")] == [
                r[c] for c in ("n_projects", "funding", "savings", "late_rate")]
            assert got[area][f"intensity_{side}"] == pytest.approx(r.intensity)
    known = {r.project_id for r in t.projects.select("project_id").collect()}
    landed = [r.project_id for r in master.filter("source_url IS NOT NULL").select("project_id").collect()]
    assert sum(r.n_added for r in got.values()) == sum(p not in known for p in landed)
    assert sum(r.n_updated for r in got.values()) == sum(p in known for p in landed)


def test_a_moved_project_counts_in_both_areas(spark):
    areas = spark.createDataFrame([("A", "1", "North"), ("B", "2", "South")], "region string, region_code string, macro_area string")
    rows = lambda region: projects(spark, [{"project_id": "p", "region": region, "public_funding": money("5.00")}])
    merged = rows("B").selectExpr("*", "'s' AS source_url", "true AS in_extract")
    got = {r.macro_area: r for r in territory.refresh_impact(rows("A"), merged, areas, AS_OF).collect()}
    assert (got["North"].n_projects_before, got["North"].n_projects_after, got["North"].funding_after) == (1, 0, None)
    assert (got["South"].n_projects_before, got["South"].n_projects_after, got["South"].n_updated) == (0, 1, 1)
