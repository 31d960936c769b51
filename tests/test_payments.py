"""Payment forecasts: better than no change on held-out projects, and complete whatever is missing."""

import datetime as dt

from fundscope.operators import payments
from fundscope.plans import prediction
from fundscope.sources.tables import read_table
from helpers import folder, money, projects


def _extract(project, month, paid, **more):
    return {"project_id": project, "extracted_at": dt.datetime(2024, month, 1), "public_funding": money("1000.00"),
            "payments": None if paid is None else money(paid), **more}


def test_forecast_beats_no_change_on_held_out_projects(spark, scratch):
    for data in ("sf0.01", "odd"):
        got = prediction.payment_forecast(spark, folder(data), f"{scratch}/{data}")
        assert got.filter("next_payments IS NULL OR isnan(next_payments)").isEmpty()
        error = spark.read.parquet(f"{scratch}/{data}").first()
        assert error.n_projects >= 50 and error.model_error < 0.5 * error.no_change_error
        current = read_table(spark, folder(data), "projects").groupBy("project_id").agg({"extracted_at": "max"})
        assert got.count() == got.join(current, "project_id").select("project_id").distinct().count()


def test_unfinished_projects_stay_whatever_is_missing(spark):
    rows = [_extract(f"p{i}", m, f"{m * (i + 1)}.00") for i in range(20) for m in (1, 2, 3)] + [
        _extract("done", 1, "5.00", testing_actual_end=dt.date(2024, 1, 1)),
        _extract("reopened", 1, "5.00", testing_actual_end=dt.date(2024, 1, 1)), _extract("reopened", 2, "10.00"),
        _extract("gap", 1, "100.00"), _extract("gap", 2, None),
        _extract("new", 3, None), _extract("blank", 3, None, public_funding=None)]
    late_copies = [{**r, "loaded_at": dt.datetime(2025, 1, 1)} for r in rows[:30]]
    got = {r.project_id: r for r in payments.payment_forecast(projects(spark, rows + late_copies)).collect()}
    assert set(got) == {r["project_id"] for r in rows} - {"done"}
    assert all(r.next_payments is not None for r in got.values())
    assert {p for p, r in got.items() if r.expected_payments is None} == {"new", "blank"}
    assert abs(got["p9"].next_payments - 40) < 2 and abs(got["p9"].expected_payments - 30) < 2
    assert abs(got["gap"].next_payments - 300) < 15


def test_without_steps_to_learn_from_the_pace_goes_on(spark):
    got = payments.payment_forecast(projects(spark, [_extract("a", 1, "10.00"), _extract("b", 1, None)])).collect()
    assert {r.project_id: r.next_payments for r in got} == {"a": 20.0, "b": 0.0}
    assert payments.payment_forecast(projects(spark, [])).isEmpty()
