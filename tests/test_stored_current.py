"""The stored current-projects table after stops and when the extract grows."""

import datetime as dt

from pyspark.sql import functions as F

from fundscope import schema
from fundscope.operators import current_table
from fundscope.plans import storage
from fundscope.plans.storage import upsert_in_batches
from fundscope.sources import store
from helpers import projects


def _extract(spark, days):
    return projects(spark, [{"project_id": f"p{i}", "extracted_at": dt.datetime(2024, 1, 1),
                             "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=i)} for i in range(days)])


def test_grown_extract_adds_its_rows_and_a_rerun_nothing(spark, scratch):
    table = f"{scratch}/current"
    assert upsert_in_batches(spark, _extract(spark, 8), table).count() == 8
    batches = store.committed_batch_ids(spark, table)
    assert upsert_in_batches(spark, _extract(spark, 8), table).count() == 8
    assert store.committed_batch_ids(spark, table) == batches
    assert upsert_in_batches(spark, _extract(spark, 16), table).count() == 16


def test_replay_after_a_stop_between_the_marks_keeps_the_rows(spark, scratch):
    table, rows = f"{scratch}/current", _extract(spark, 2)
    # The first attempt wrote and marked its folder but stopped before marking the batch.
    folder = f"{table}/batch_{0:012d}_zzzzzzzz"
    store.write_snapshot(rows, folder)
    store.mark_committed(spark, folder)
    current_table.upsert_batch(rows, table, 0)
    assert current_table.read_current(spark, table).count() == 2


def test_batches_skip_stored_files_of_other_load_times(spark, scratch, monkeypatch):
    store.write_snapshot(_extract(spark, 8), f"{scratch}/extract")
    plans, upsert = [], current_table.upsert_batch

    def noted(batch, *args):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        upsert(batch, *args)

    monkeypatch.setattr(current_table, "upsert_batch", noted)
    extract = store.read_snapshot(spark, f"{scratch}/extract", schema.PROJECTS)
    assert upsert_in_batches(spark, extract, f"{scratch}/current").count() == 8
    assert len(plans) == 4
    assert all("LessThanOrEqual(loaded_at," in p for p in plans[:-1]) and all("GreaterThan(loaded_at," in p for p in plans[1:])


def test_rows_without_load_time_stay_out_and_those_on_a_bound_come_in_once(spark, scratch):
    on = lambda i, day: {"project_id": f"p{i}", "extracted_at": dt.datetime(2024, 1, 1), "loaded_at": dt.datetime(2024, 1, day)}
    rows = projects(spark, [on(i, 1 + i // 4) for i in range(12)]).unionByName(
        projects(spark, [on(i, 1) for i in (90, 91)]).withColumn("loaded_at", F.lit(None).cast("timestamp")))
    found = [r.project_id for r in upsert_in_batches(spark, rows, f"{scratch}/current").collect()]
    assert sorted(found) == sorted(f"p{i}" for i in range(12))


def test_bounds_and_size_of_an_extract_come_from_one_read(spark, scratch):
    rows, read = _extract(spark, 8), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    path = storage._plan_batches(spark, rows.mapInPandas(counted, rows.schema), f"{scratch}/current", 4, 0)
    plan = store.read_snapshot(spark, path, storage.PLAN).first()
    assert read.value == plan.n_rows == 8 and len(plan.bounds) == 3 and plan.bounds[-1] < plan.latest


def test_one_batch_and_no_rows(spark, scratch):
    assert upsert_in_batches(spark, _extract(spark, 8), f"{scratch}/one", n_batches=1).count() == 8
    assert store.committed_batch_ids(spark, f"{scratch}/one") == [0]
    assert upsert_in_batches(spark, _extract(spark, 8).limit(0), f"{scratch}/none").count() == 0
