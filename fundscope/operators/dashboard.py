"""Aggregate tables behind the dashboard: indicators, map, time chart, classifiers, subjects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.keys import name_key, place_key
from fundscope.functions.money import ratio, sum_or_zero
from fundscope.operators.territory import PHASE_DATES
from fundscope.schema import CLASSIFIERS

MONEY_SUMS = [("public_funding", "funding"), ("payments", "payments"), ("public_savings", "savings")]


def _sums(or_zero: bool):
    f = sum_or_zero if or_zero else F.sum
    return [f(c).alias(a) for c, a in MONEY_SUMS]


def kpi_filter(categories=(), territories=(), subject: str = ""):
    """OR within a filter, AND across filters; an empty list or text filters nothing."""
    cond = F.lit(True)
    if categories:
        cond &= place_key("sector").isin([c.strip().lower() for c in categories])
    if territories:
        cond &= place_key("region").isin([t.strip().lower() for t in territories])
    if subject:
        s = subject.lower()
        cond &= (F.coalesce(F.lower("beneficiary").contains(s), F.lit(False))
                 | F.coalesce(F.lower("implementer").contains(s), F.lit(False)))
    return cond


def filtered_kpis(current: DataFrame, as_of, categories=(), territories=(),
                  subject: str = "") -> DataFrame:
    rows = (current.filter(kpi_filter(categories, territories, subject))
            .select("beneficiary", "public_funding", "payments", "public_savings", *PHASE_DATES))
    rows = dl.with_project_delay(rows, as_of).withColumn("_key", name_key("beneficiary"))
    d, key = F.col("delay_days"), F.col("_key")
    out = rows.agg(
        F.count("*").alias("n_projects"),
        F.count_distinct(F.when(key != "", key)).alias("n_beneficiaries"),
        *_sums(True),
        F.count(d).alias("n_assessed"),
        F.count_if(d > 0).alias("n_late"))
    return out.withColumn("late_rate", ratio("n_late", "n_assessed"))


def dashboard_indicators(current: DataFrame, as_of) -> DataFrame:
    """Headline indicators for every combination of region, sector and subject, each picked or left open.

    A subject is the name key of a project's beneficiary or implementer; a project counts once in each row.
    """
    place = lambda c: F.upper(F.trim(c))
    rows = dl.with_project_delay(
        current.select("region", "sector", "beneficiary", "implementer", "public_funding", "payments",
                       "public_savings", *PHASE_DATES), as_of)
    rows = rows.select(
        place("region").alias("_region"), place("sector").alias("_sector"),
        F.nullif(name_key("beneficiary"), F.lit("")).alias("_key"),
        F.nullif(name_key("implementer"), F.lit("")).alias("_other"),
        "delay_days", "public_funding", "payments", "public_savings")
    # A project has a row for its beneficiary, even if NULL, and one for another implementer.  The first also counts
    # where the subject is left open.
    rows = rows.withColumn("_subject", F.explode(F.array_distinct(F.array("_key", F.coalesce("_other", "_key")))))
    d = F.col("delay_days")
    cells = rows.groupBy("_region", "_sector", "_subject", "_key").agg(
        F.count("*").alias("n_projects"), *_sums(True), F.count(d).alias("n_assessed"), F.count_if(d > 0).alias("n_late"))

    # Cells multiply below.  With their number given, partitions aren't merged by their size before that.
    partitions = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(partitions, "_subject", "_key")
    # Where a place is left open, one cell of each beneficiary counts it.
    first = lambda *places: F.row_number().over(
        Window.partitionBy("_subject", "_key", *places).orderBy("_region", "_sector")) == 1
    cells = (cells.withColumn("_first", first()).withColumn("_first_in_region", first("_region"))
             .withColumn("_first_in_sector", first("_sector")))
    left_open = F.lit(None).cast("string")
    places = [(True, True, F.lit(True)), (True, False, F.col("_first_in_region")),
              (False, True, F.col("_first_in_sector")), (False, False, F.col("_first"))]
    by_place = F.array(*[F.struct(
        F.lit(r).alias("by_region"), F.lit(s).alias("by_sector"), (F.col("_region") if r else left_open).alias("region"),
        (F.col("_sector") if s else left_open).alias("sector"), once.alias("_once")) for r, s, once in places])
    choice = lambda picked, value: F.struct(F.lit(picked).alias("by_subject"), value.alias("subject"))
    key, subject = F.col("_key"), F.col("_subject")
    by_subject = F.array_compact(F.array(F.when(subject.eqNullSafe(key), choice(False, left_open)),
                                         F.when(subject.isNotNull(), choice(True, subject))))
    counts = [F.sum(c).alias(c) for c in ("n_projects", "n_assessed", "n_late")]
    money = [F.sum(c).cast("decimal(28,2)").alias(c) for _, c in MONEY_SUMS]
    out = (cells.select("*", F.inline(by_place)).select("*", F.inline(by_subject))
           .groupBy("by_region", "by_sector", "by_subject", "region", "sector", "subject")
           .agg(F.count_if(F.col("_once") & key.isNotNull()).alias("n_beneficiaries"), *counts, *money))
    return out.withColumn("late_rate", ratio("n_late", "n_assessed")).select(
        "by_region", "by_sector", "by_subject", "region", "sector", "subject", "n_projects", "n_beneficiaries",
        *[c for _, c in MONEY_SUMS], "n_assessed", "n_late", "late_rate")


def partial_indicators(current: DataFrame, as_of, precision: int = 14) -> DataFrame:
    """Indicators per region and sector in a form that can be added up over any choice of both.

    A body active in several places counts once in a sum, so beneficiaries are kept as a sketch of 2^`precision`
    registers, whose union estimates the distinct ones with a standard error of 1.04 / sqrt(registers): 0.8%.
    Projects without region or sector are left out.
    """
    rows = dl.with_project_delay(
        current.select(F.upper(F.trim("region")).alias("region"), F.upper(F.trim("sector")).alias("sector"), "beneficiary",
                       "public_funding", "payments", "public_savings", *PHASE_DATES)
        .filter("region != '' AND sector != ''"), as_of)
    d = F.col("delay_days")
    return (rows.withColumn("_key", F.nullif(name_key("beneficiary"), F.lit(""))).groupBy("region", "sector")
            .agg(F.count("*").alias("n_projects"), F.hll_sketch_agg("_key", precision).alias("beneficiaries"), *_sums(True),
                 F.count(d).alias("n_assessed"), F.count_if(d > 0).alias("n_late")))


def pick_indicators(partial: DataFrame, choices: DataFrame) -> DataFrame:
    """Indicators of each choice that some project meets, from the stored partial results alone.

    `choices` holds `regions` and `sectors` (arrays of different values) beside columns that name the choice.
    """
    names = [c for c in choices.columns if c not in ("regions", "sectors")]
    cells = (choices.withColumn("region", F.explode("regions")).withColumn("sector", F.explode("sectors"))
             .join(partial, ["region", "sector"]))
    money = [F.sum(c).cast("decimal(28,2)").alias(c) for _, c in MONEY_SUMS]
    return (cells.groupBy(*names).agg(
        F.sum("n_projects").alias("n_projects"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("beneficiaries")), F.lit(0)).alias("n_beneficiaries"),
        *money, F.sum("n_assessed").alias("n_assessed"), F.sum("n_late").alias("n_late"))
        .withColumn("late_rate", ratio("n_late", "n_assessed")))


def pair_choices(partial: DataFrame) -> DataFrame:
    """Every two different regions with every two different sectors of the partial results.

    Their numbers are those of the values a user can pick, so the lists fit into one row.
    """
    def pairs(values):
        return F.flatten(F.transform(values, lambda a: F.transform(F.filter(values, lambda b: b > a), lambda b: F.array(a, b))))
    lists = partial.agg(F.collect_set("region").alias("r"), F.collect_set("sector").alias("s"))
    return (lists.withColumn("regions", F.explode(pairs(F.col("r")))).withColumn("sectors", F.explode(pairs(F.col("s"))))
            .select(F.col("regions")[0].alias("region_1"), F.col("regions")[1].alias("region_2"),
                    F.col("sectors")[0].alias("sector_1"), F.col("sectors")[1].alias("sector_2"), "regions", "sectors"))


def geo_rollup(current: DataFrame) -> DataFrame:
    """Figures per municipality, province, region and in total (level 0 to 3)."""
    out = (current.rollup("region", "province", "municipality")
           .agg(F.count("*").alias("n_projects"), *_sums(False),
                F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return out.select("region", "province", "municipality", level.cast("int").alias("level"),
                      "n_projects", "funding", "payments", "savings")


def monthly_series(current: DataFrame) -> DataFrame:
    """Activations and funding per month, every month between the first and last filled.

    The month calendar and the running total work on the per-month aggregate,
    a table with one row per month whatever the number of projects.
    """
    monthly = (current.filter(F.col("start_date").isNotNull())
               .groupBy(F.trunc("start_date", "month").alias("month"))
               .agg(F.count("*").alias("n"), sum_or_zero("public_funding").alias("f")))
    calendar = (monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_projects"),
        F.coalesce("f", F.lit(0).cast("decimal(28,2)")).alias("funding"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_funding", F.sum("funding").over(running))


def classifier_breakdown(current: DataFrame) -> DataFrame:
    """One row per classifier and value, from a single pass over the projects."""
    pairs = F.array(*[F.struct(F.lit(c).alias("classifier"), F.col(c).alias("value"))
                      for c in CLASSIFIERS])
    rows = current.select(F.inline(pairs), "public_funding", "payments", "public_savings")
    return rows.groupBy("classifier", "value").agg(F.count("*").alias("n_projects"), *_sums(False))


def subject_profile(current: DataFrame, k: int = 10) -> DataFrame:
    """Best-funded beneficiaries and implementers within each legal form.

    The rank filter lets Spark keep only the top k per group in each
    partition before the window's shuffle.
    """
    entries = F.array(
        F.struct(F.lit("BENEFICIARY").alias("role"), F.col("beneficiary").alias("name"),
                 F.col("beneficiary_legal_form").alias("legal_form")),
        F.struct(F.lit("IMPLEMENTER").alias("role"), F.col("implementer").alias("name"),
                 F.col("implementer_legal_form").alias("legal_form")))
    rows = (current.select(F.inline(entries), "public_funding")
            .withColumn("name_key", name_key("name"))
            .filter(F.col("name_key").isNotNull() & (F.col("name_key") != "")))
    agg = rows.groupBy("role", "legal_form", "name_key").agg(
        F.count("*").alias("n_projects"), sum_or_zero("public_funding").alias("funding"))
    w = Window.partitionBy("role", "legal_form").orderBy(F.col("funding").desc(), F.col("name_key").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("role", "legal_form", F.col("rank").cast("int"), "name_key", "n_projects", "funding"))
