"""Delay prediction: fixed split, per-period models better than chance, exact ROC area."""

import random

from pyspark.sql import functions as F

from fundscope import AS_OF
from fundscope.operators import phases, prediction
from fundscope.operators.current import current_rows
from fundscope.sources.tables import read_table
from helpers import folder


def test_models_beat_chance_on_held_out_rows(spark):
    features = prediction.delay_features(current_rows(read_table(spark, folder("sf0.01"), "projects")),
                                         AS_OF).persist()
    scored = prediction.delay_predict(features)
    test_ids = {r.project_id for r in features.filter("split = 'test'").select("project_id").collect()}
    assert {r.project_id for r in scored.collect()} == test_ids
    ev = prediction.delay_model_eval(features, scored).collect()
    assert {r.period for r in ev} == {"PRE", "DURING", "POST"}
    for r in ev:
        assert r.tp + r.fp + r.tn + r.fn == r.n_test
        assert r.auc is None or r.auc > 0.5


def test_roc_area_matches_pair_count(spark):
    rng = random.Random(7)
    rows = [("g", rng.choice([0.1, 0.2, 0.5, 0.5, 0.9]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "period string, probability double, label int")
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    expected = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    (got,) = prediction.roc_auc(df, "period").collect()
    assert abs(got.auc - expected) < 1e-12


def test_forecast_covers_unfinished_projects_that_are_not_late(spark):
    current = current_rows(read_table(spark, folder("sf0.01"), "projects"))
    models = prediction.fit_periods(prediction.delay_features(current, AS_OF))
    models.pop("PRE")  # as if that period had no late projects to learn from
    got = {r.project_id: r for r in prediction.ongoing_delay_forecast(current, models, AS_OF).collect()}
    late = {r.project_id for r in phases.late_projects(current, AS_OF).collect()}
    ends = [f"{p}_actual_end" for p in ("design", "execution", "testing")]
    assert set(got) == {r.project_id for r in current.collect()
                        if r.start_date and r.project_id not in late and None in [r[e] for e in ends]}
    for r in got.values():
        assert (r.probability is None and r.prediction is None) if r.period == "PRE" else r.prediction == (r.probability >= 0.5)


def test_models_without_both_labels_are_left_out(spark):
    rows = [(f"p{i}", "PRE", i % 2, "train") for i in range(8)] + [(f"q{i}", "POST", 1, "train") for i in range(8)]
    features = spark.createDataFrame(rows, "project_id string, period string, label int, split string")
    for c in prediction.CATEGORICAL:
        features = features.withColumn(c, F.lit(None).cast("string"))
    for c in prediction.NUMERIC:  # never known in this period
        features = features.withColumn(c, F.lit(None).cast("double"))
    assert list(prediction.fit_periods(features)) == ["PRE"]
