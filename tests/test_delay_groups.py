"""Delay rankings, drill-downs and coverage over a few projects whose figures can be counted by hand."""

import datetime as dt

import pytest

from fundscope import AS_OF, schema
from fundscope.operators import finance, phases, territory
from helpers import money, projects


def _project(name, delays, **columns):
    """A project whose phases ended so many days after plan; None for a phase without plan."""
    row = {"project_id": name, **columns}
    for phase, days in zip(schema.PHASES, delays):
        if days is not None:
            row |= {f"{phase}_planned_end": dt.date(2023, 6, 15), f"{phase}_actual_end": dt.date(2023, 6, 15) + dt.timedelta(days)}
    return row


@pytest.fixture()
def current(spark):
    return projects(spark, [
        _project("a", (3, 5, 1), sector="S", beneficiary="Alfa", region="R", province="P", public_funding=money("10"), municipality_code="1"),
        _project("b", (2, 0, None), sector="S", beneficiary=" alfa ", region="R", province="Q", public_funding=money("20"), municipality_code="1"),
        _project("c", (0, 4, None), sector="S", beneficiary="Beta", region="R", province="P", public_funding=money("30")),
        _project("d", (-1, -2, 0), sector="S", beneficiary="Beta", region="R", province="P", public_funding=money("40"), municipality_code="9"),
        _project("e", (None, None, None), sector="T", beneficiary="", region=None, province=None)])


def test_beneficiaries_by_late_projects(current):
    got = territory.beneficiary_delay_ranking(current, AS_OF).collect()
    assert [(r.beneficiary_key, r.n_projects, r.n_late, r.late_rate) for r in got] == [("ALFA", 2, 2, 1.0), ("BETA", 2, 1, 0.5)]


def test_provinces(current):
    got = {(r.region, r.province): (r.n_projects, r.n_assessed, r.n_late, r.intensity) for r in territory.province_delays(current, AS_OF).collect()}
    assert got == {("R", "P"): (3, 3, 2, 4.5), ("R", "Q"): (1, 1, 1, 2.0), (None, None): (1, 0, 0, None)}


def test_funding_bands(current):
    got = {r.band: (r.n_projects, r.n_late) for r in finance.funding_delay_bands(current, AS_OF, bands=2).collect()}
    assert got == {1: (2, 2), 2: (2, 1)}


def test_slippage_from_phase_to_phase(current):
    got = {r.sector: r for r in phases.phase_slippage_chain(current, AS_OF).collect()}
    s, t = got["S"], got["T"]
    assert (s.n_projects, s.n_design_late, s.n_then_execution_late, s.n_then_testing_late) == (4, 2, 1, 1)
    assert (s.execution_late_after_late_design, s.testing_late_after_both, s.execution_late_after_on_time_design) == (0.5, 1.0, 0.5)
    assert t.n_projects == 1 and t.execution_late_after_late_design is None


def test_places_and_residents_reached(spark, current):
    places = spark.createDataFrame([("1", "R", "P", "One", 100, 2023), ("2", "R", "P", "Two", 300, 2023), ("3", "Z", "P", "Three", None, 2023)],
                                   schema.POPULATION)
    areas = spark.createDataFrame([(" r", "01", "NORTH")], schema.AREAS)
    got = {r.region: r for r in territory.population_coverage(current, areas, places).collect()}
    assert (got["R"].macro_area, got["R"].n_reached, got["R"].share_municipalities, got["R"].share_residents) == ("NORTH", 1, 0.5, 0.25)
    assert (got["Z"].macro_area, got["Z"].n_reached, got["Z"].share_residents) == (None, 0, None)


def test_history_counts_each_project_by_the_row_known_then(spark):
    first, second = dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1)
    row = lambda name, at, paid: {"project_id": name, "extracted_at": at, "region": "R", "payments": money(paid),
                                  "design_planned_end": dt.date(2023, 12, 22)}
    rows = [row("a", first, "1"), row("a", first, "1"), row("b", first, "2"), row("a", second, "5"), row("c", second, "7")]
    areas = spark.createDataFrame([("R", "01", "NORTH")], schema.AREAS)
    got = {r.extracted_at: (r.macro_area, r.n_projects, r.payments, r.n_late, r.intensity)
           for r in territory.portfolio_history(projects(spark, rows), areas).collect()}
    assert got == {first: ("NORTH", 2, money("3"), 0, None), second: ("NORTH", 3, money("14"), 3, 10.0)}
