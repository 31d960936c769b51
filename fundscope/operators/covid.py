"""Effect of the 2020-2021 pandemic period on durations, delays and money."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.money import ratio, sum_or_zero, sum_where_both
from fundscope.functions.periods import period
from fundscope.operators.phases import duration_stats, phase_durations
from fundscope.operators.territory import PHASE_DATES, delay_aggs
from fundscope.schema import PHASES


def total_duration():
    """Latest actual end minus earliest actual start, when all six dates are set and none reversed."""
    starts = [F.col(f"{p}_actual_start") for p in PHASES]
    ends = [F.col(f"{p}_actual_end") for p in PHASES]
    ok = None
    for s, e in zip(starts, ends):
        c = s.isNotNull() & e.isNotNull() & (s <= e)
        ok = c if ok is None else ok & c
    return F.when(ok, F.datediff(F.greatest(*ends), F.least(*starts)))


def covid_duration(current: DataFrame) -> DataFrame:
    """Overall duration per period.  The median is exact: durations are whole
    days, so its per-group state is bounded by the number of distinct day counts."""
    rows = current.select(period().alias("period"), total_duration().alias("_d"))
    return rows.groupBy("period").agg(
        F.count("*").alias("n"),
        F.count("_d").alias("n_completed"),
        F.avg("_d").alias("mean_days"),
        F.median("_d").cast("double").alias("median_days"))


def covid_delays(current: DataFrame, as_of) -> DataFrame:
    rows = dl.with_project_delay(current.select("start_date", *PHASE_DATES), as_of)
    per = (rows.groupBy(period("start_date").alias("period")).agg(*delay_aggs())
           .withColumn("late_rate", ratio("n_late", "n_assessed")))
    # At most four rows (three periods and NULL): the baseline lookup is a tiny window.
    pre = F.max(F.when(F.col("period") == "PRE", F.col("late_rate"))).over(Window.partitionBy())
    return per.select("period", "n_assessed", "n_late", "late_rate", "intensity",
                      (F.col("late_rate") - pre).alias("rate_vs_pre"))


def covid_funds(current: DataFrame) -> DataFrame:
    rows = current.select(period().alias("period"), "public_funding", "payments",
                          "public_savings", "net_public_funding")
    out = rows.groupBy("period").agg(
        F.count("*").alias("n_projects"),
        sum_or_zero("public_funding").alias("funding"),
        sum_or_zero("payments").alias("payments"),
        sum_or_zero("public_savings").alias("savings"),
        sum_where_both("payments", "net_public_funding").alias("_p"),
        sum_where_both("net_public_funding", "payments").alias("_n"),
        sum_where_both("public_savings", "public_funding").alias("_s"),
        sum_where_both("public_funding", "public_savings").alias("_f"))
    return out.select("period", "n_projects", "funding", "payments", "savings",
                      ratio("_p", "_n").alias("payment_ratio"),
                      ratio("_s", "_f").alias("savings_ratio"))


def covid_phase_durations(current: DataFrame) -> DataFrame:
    rows = phase_durations(current.withColumn("period", period()), "period")
    return duration_stats(rows, "period").select("period", "phase", "n", "mean_days",
                                                 "stddev_days")
