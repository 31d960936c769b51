"""Data quality of the delta extract and the change feed between successive extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.keys import place_key
from fundscope.operators.territory import area_lookup
from fundscope.schema import AMOUNT_COLUMNS, PHASES, PROJECT_COLUMNS

RULES = ["duplicate_row", "late_row", "missing_funding", "zero_funding", "negative_amount",
         "payments_above_net", "net_above_gross", "reversed_dates", "missing_planned_end",
         "unknown_region", "unknown_municipality"]


def _any(conds):
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


def project_quality_report(projects: DataFrame, areas: DataFrame, population: DataFrame) -> DataFrame:
    """Rows breaking each rule; every rule but the first counts de-duplicated rows."""
    keys = ["project_id", "extracted_at"]
    rest = [c for c in PROJECT_COLUMNS if c not in keys]
    once = projects.groupBy(*keys).agg(F.count("*").alias("_copies"),
                                       *[F.any_value(c).alias(c) for c in rest])
    later = (Window.partitionBy("project_id").orderBy(F.col("extracted_at").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    regions = area_lookup(areas).select("_rk", F.lit(True).alias("_known_region"))
    codes = (population.select("municipality_code").distinct()
             .withColumn("_known_code", F.lit(True)))
    rows = (once.withColumn("_min_later_load", F.min("loaded_at").over(later))
            .withColumn("_rk", place_key("region"))
            .join(regions, "_rk", "left").join(codes, "municipality_code", "left"))
    gross, net, pay = F.col("public_funding"), F.col("net_public_funding"), F.col("payments")
    conds = {
        "late_row": F.col("loaded_at") > F.col("_min_later_load"),
        "missing_funding": gross.isNull(),
        "zero_funding": gross == 0,
        "negative_amount": _any([F.col(c) < 0 for c in AMOUNT_COLUMNS]),
        "payments_above_net": pay > net,
        "net_above_gross": net > gross,
        "reversed_dates": _any([F.col(f"{p}_actual_start") > F.col(f"{p}_actual_end") for p in PHASES]),
        "missing_planned_end": _any([F.col(f"{p}_planned_end").isNull() for p in PHASES]),
        "unknown_region": F.col("region").isNull() | F.col("_known_region").isNull(),
        "unknown_municipality": F.col("municipality_code").isNotNull() & F.col("_known_code").isNull(),
    }
    counts = rows.agg(F.sum(F.col("_copies") - 1).alias("duplicate_row"),
                      *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()])
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"),
                               F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("n_rows"))
                      for r in RULES])
    return counts.select(F.inline(pairs))


def snapshot_changes(projects: DataFrame) -> DataFrame:
    """Per project and extract after its first: payments progress and phases newly finished."""
    once = projects.dropDuplicates(["project_id", "extracted_at"])
    w = Window.partitionBy("project_id").orderBy("extracted_at")
    prev_end = {p: F.lag(f"{p}_actual_end").over(w) for p in PHASES}
    new_ends = sum(F.when(prev_end[p].isNull() & F.col(f"{p}_actual_end").isNotNull(), 1).otherwise(0)
                   for p in PHASES)
    return (once.select("project_id", "extracted_at",
                        F.lag("extracted_at").over(w).alias("previous_extracted_at"),
                        "payments",
                        (F.col("payments") - F.lag("payments").over(w)).alias("payments_delta"),
                        new_ends.cast("int").alias("n_new_phase_ends"))
            .filter(F.col("previous_extracted_at").isNotNull()))
