"""Durations with unfinished phases on an example worked by hand."""

import datetime as dt

from fundscope.operators import completion
from helpers import d, projects


def test_hand_worked_example(spark):
    # Five designs: over after 10, 10 and 30 days, and open for 20 and 40 days at the end of June.
    end = d("2024-06-30")
    spans = [(10, True), (10, True), (30, True), (20, False), (40, False)]
    rows = [{"project_id": str(i), "start_date": d("2022-05-01"), "design_actual_start": end - dt.timedelta(n),
             "design_actual_end": end if over else None} for i, (n, over) in enumerate(spans)]
    rows += [{"project_id": "later", "design_actual_start": d("2024-07-01")}, {"project_id": "none"},
             {"project_id": "reversed", "design_actual_start": d("2024-02-02"), "design_actual_end": d("2024-02-01")}]
    found = {r.phase: r for r in completion.completion_times(completion.time_spans(projects(spark, rows), "2024-06-30")).collect()
             if r.period == "POST"}
    # Still open: 3/5 after 10 days, then 3/5 * 1/2 after 30.
    r = found["design"]
    assert (r.n, r.n_open, r.median_days, round(r.open_after_year, 9)) == (5, 2, 30, 0.3)
    r = found["project"]  # no project has ended all phases
    assert (r.n, r.n_open, r.median_days, r.open_after_year) == (5, 5, None, 1.0)


def test_everything_ended(spark):
    spans = spark.createDataFrame([(None, "design", 5, True), (None, "design", 400, True)], "period string, phase string, days int, finished boolean")
    (r,) = completion.completion_times(spans).collect()
    assert (r.median_days, round(r.open_after_year, 9)) == (5, 0.5)
    (r,) = completion.completion_times(spans, after=400).collect()
    assert r.open_after_year == 0
