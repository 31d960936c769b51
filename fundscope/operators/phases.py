"""Life-cycle phases: reshaping, delays, durations and critical phases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.money import ratio
from fundscope.schema import PHASES


def _phase_structs(fields):
    return F.array(*[
        F.struct(F.lit(i + 1).alias("phase_no"), F.lit(p).alias("phase"),
                 *[expr(p).alias(name) for name, expr in fields])
        for i, p in enumerate(PHASES)
    ])


def phase_unpivot(current: DataFrame) -> DataFrame:
    """One row per project and phase with its four dates, values unchanged."""
    fields = [(k, (lambda p, k=k: F.col(f"{p}_{k}")))
              for k in ("planned_start", "planned_end", "actual_start", "actual_end")]
    return current.select("project_id", F.inline(_phase_structs(fields)))


def phase_delays(current: DataFrame, as_of) -> DataFrame:
    """Status, delay and duration of every phase of every project (no shuffle)."""
    fields = [("status", lambda p: dl.phase_status(p, as_of)),
              ("delay_days", lambda p: dl.phase_delay(p, as_of)),
              ("duration_days", dl.phase_duration)]
    return (current.select("project_id", F.inline(_phase_structs(fields)))
            .select("project_id", "phase", "status",
                    F.col("delay_days").cast("int").alias("delay_days"),
                    F.col("duration_days").cast("int").alias("duration_days")))


def late_projects(current: DataFrame, as_of) -> DataFrame:
    """Projects whose largest phase delay is above 0, with the phase causing it."""
    return (dl.late_summary(current.select("project_id", *_date_cols()), as_of)
            .filter(F.col("delay_days") > 0)
            .select("project_id", F.col("delay_days").cast("int"), "n_late_phases", "worst_phase"))


def _date_cols():
    return [f"{p}_{k}" for p in PHASES
            for k in ("planned_start", "planned_end", "actual_start", "actual_end")]


def phase_durations(current: DataFrame, *keys: str) -> DataFrame:
    """One row per project and phase with a valid duration, plus grouping keys."""
    fields = [("duration_days", dl.phase_duration)]
    return (current.select(*keys, F.inline(_phase_structs(fields)))
            .filter(F.col("duration_days").isNotNull()))


def duration_stats(durations: DataFrame, *keys: str) -> DataFrame:
    """n, mean and sample deviation of durations per keys and phase (partial aggregation)."""
    return (durations.groupBy(*keys, "phase")
            .agg(F.count("*").alias("n"),
                 F.avg("duration_days").alias("mean_days"),
                 F.stddev_samp("duration_days").alias("stddev_days")))


def phase_duration_stats(current: DataFrame) -> DataFrame:
    return duration_stats(phase_durations(current)).select("phase", "n", "mean_days", "stddev_days")


def rank_phases(stats: DataFrame, *by: str) -> DataFrame:
    """Rank phases by mean duration and by deviation, largest first, NULL last, gaps after ties.

    The stats table has at most three rows per group, so the window's
    partitions are tiny whatever the input size.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return (stats
            .withColumn("duration_rank", F.rank().over(w.orderBy(F.col("mean_days").desc_nulls_last())))
            .withColumn("instability_rank",
                        F.rank().over(w.orderBy(F.col("stddev_days").desc_nulls_last()))))


def critical_phases(current: DataFrame) -> DataFrame:
    return rank_phases(phase_duration_stats(current)).select(
        "phase", "n", "mean_days", "stddev_days",
        F.col("duration_rank").cast("int"), F.col("instability_rank").cast("int"))


def critical_phases_by_sector(current: DataFrame) -> DataFrame:
    stats = duration_stats(phase_durations(current, "sector"), "sector")
    return rank_phases(stats, "sector").select(
        "sector", "phase", "n", "mean_days", "stddev_days",
        F.col("duration_rank").cast("int"), F.col("instability_rank").cast("int"))


def phase_slippage_chain(current: DataFrame, as_of) -> DataFrame:
    """Per sector: how often a late design is followed by a late execution, and then a late
    testing phase, against how often execution slips after an on-time design.

    Phase delays as in `phase_delays`; late means above 0, on time means assessed and
    not above 0.  Rates are NULL when their base is empty.
    """
    rows = current.select("sector", *[dl.phase_delay(p, as_of).alias(p) for p in PHASES])
    d, e, t = F.col("design"), F.col("execution"), F.col("testing")
    out = rows.groupBy("sector").agg(
        F.count("*").alias("n_projects"),
        F.count_if(d > 0).alias("n_design_late"),
        F.count_if((d > 0) & (e > 0)).alias("n_then_execution_late"),
        F.count_if((d > 0) & (e > 0) & (t > 0)).alias("n_then_testing_late"),
        F.count_if((d <= 0) & e.isNotNull()).alias("_on_time_assessed"),
        F.count_if((d <= 0) & (e > 0)).alias("_on_time_then_late"))
    return out.select(
        "sector", "n_projects", "n_design_late", "n_then_execution_late", "n_then_testing_late",
        ratio("n_then_execution_late", "n_design_late").alias("execution_late_after_late_design"),
        ratio("n_then_testing_late", "n_then_execution_late").alias("testing_late_after_both"),
        ratio("_on_time_then_late", "_on_time_assessed").alias("execution_late_after_on_time_design"))
