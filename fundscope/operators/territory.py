"""Territorial comparisons: macro-areas, regions, per-capita funding, scorecards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.dates import utc_date
from fundscope.functions.keys import name_key, place_key
from fundscope.functions.money import ratio, sum_where_both
from fundscope.schema import PHASE_DATE_COLUMNS

# The twelve phase dates the delay expressions read.
PHASE_DATES = PHASE_DATE_COLUMNS


def area_lookup(areas: DataFrame) -> DataFrame:
    """Region match key -> macro_area; one row per key (a fixed-size lookup)."""
    return (areas.select(place_key("region").alias("_rk"), "macro_area")
            .groupBy("_rk").agg(F.min("macro_area").alias("macro_area")))


def with_macro_area(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join on the trimmed, case-folded region; unmatched rows keep a NULL macro_area."""
    return (current.withColumn("_rk", place_key("region"))
            .join(area_lookup(areas), "_rk", "left").drop("_rk"))


def territory_enrich(current: DataFrame, areas: DataFrame, population: DataFrame) -> DataFrame:
    pop = (population.select("municipality_code", "population")
           .dropDuplicates(["municipality_code"]))
    return (with_macro_area(current.select("project_id", "region", "municipality_code"), areas)
            .join(pop, "municipality_code", "left")
            .select("project_id", "region", "municipality_code", "macro_area",
                    F.col("population").cast("bigint")))


def delay_aggs(delay: str = "delay_days"):
    d = F.col(delay)
    return [F.count(d).alias("n_assessed"),
            F.count_if(d > 0).alias("n_late"),
            F.avg(F.when(d > 0, d)).alias("intensity")]


def with_late_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("late_rate", ratio("n_late", "n_assessed"))


def territory_comparison(current: DataFrame, areas: DataFrame, as_of) -> DataFrame:
    """North, Centre and South (and unmatched) by funds, savings, delay frequency and intensity."""
    rows = dl.with_project_delay(
        with_macro_area(current.select("project_id", "region", "public_funding",
                                       "public_savings", *PHASE_DATES), areas), as_of)
    out = rows.groupBy("macro_area").agg(
        F.count("*").alias("n_projects"),
        F.sum("public_funding").alias("funding"),
        F.sum("public_savings").alias("savings"),
        *delay_aggs())
    return with_late_rate(out).select("macro_area", "n_projects", "funding", "savings",
                                      "n_assessed", "n_late", "late_rate", "intensity")


def refresh_impact(current: DataFrame, merged: DataFrame, areas: DataFrame, as_of) -> DataFrame:
    """The territorial comparison before and after refreshed records came in, side by side.

    `merged` also has source_url, NULL for rows of the extract, and `in_extract`.  n_added counts projects that
    the extract doesn't have, n_updated those whose row now comes from an archive.  A project that
    moved counts in its old area before and in its new one after.
    """
    columns = ["region", "public_funding", "public_savings", *PHASE_DATES]
    both = current.select(*columns, F.lit("before").alias("_side")).unionByName(
        merged.select(*columns, "source_url", "in_extract", F.lit("after").alias("_side")), allowMissingColumns=True)
    rows = dl.with_project_delay(with_macro_area(both, areas), as_of)
    on = lambda side, value: F.when(F.col("_side") == side, F.col(value))
    late = lambda side: (F.col("_side") == side) & (F.col("delay_days") > 0)
    pair = lambda name, figure: [figure(side).alias(f"{name}_{side}") for side in ("before", "after")]
    return rows.groupBy("macro_area").agg(
        *pair("n_projects", lambda side: F.count_if(F.col("_side") == side)),
        *pair("funding", lambda side: F.sum(on(side, "public_funding"))),
        *pair("savings", lambda side: F.sum(on(side, "public_savings"))),
        *pair("late_rate", lambda side: ratio(F.count_if(late(side)), F.count(on(side, "delay_days")))),
        *pair("intensity", lambda side: F.avg(F.when(late(side), F.col("delay_days")))),
        F.count_if(~F.col("in_extract")).alias("n_added"),
        F.count_if(F.col("in_extract") & F.col("source_url").isNotNull()).alias("n_updated"))


def portfolio_history(projects: DataFrame, areas: DataFrame) -> DataFrame:
    """The territorial comparison as it stood at every extract, delays counted up to the extract's day.

    A row holds from its extract until the project's next one, so each row is repeated for the
    extracts in between and added up before anything is shuffled.  Of repeated rows only the last holds.
    """
    extracts = projects.agg(F.sort_array(F.collect_set("extracted_at"))).scalar()  # a few dates
    following = F.lead("extracted_at").over(Window.partitionBy("project_id").orderBy("extracted_at"))
    rows = with_macro_area(
        projects.select("region", "extracted_at", "public_funding", "payments", "public_savings", *PHASE_DATES,
                        following.alias("_until")), areas).withColumn("_extracts", extracts)
    held = F.filter("_extracts", lambda e: (e >= F.col("extracted_at")) & (F.col("_until").isNull() | (e < F.col("_until"))))
    known = rows.withColumn("_at", F.explode(held)).withColumn("_day", utc_date("_at"))
    out = dl.with_project_delay(known, F.col("_day")).groupBy(F.col("_at").alias("extracted_at"), "macro_area").agg(
        F.count("*").alias("n_projects"),
        F.sum("public_funding").alias("funding"),
        F.sum("payments").alias("payments"),
        F.sum("public_savings").alias("savings"),
        *delay_aggs())
    return with_late_rate(out).select("extracted_at", "macro_area", "n_projects", "funding", "payments", "savings",
                                      "n_assessed", "n_late", "late_rate", "intensity")


def delays_by(current: DataFrame, as_of, *keys: str) -> DataFrame:
    """Delay frequency and intensity per group of `keys` (values as written, NULL a group)."""
    rows = dl.with_project_delay(current.select(*keys, *PHASE_DATES), as_of)
    out = rows.groupBy(*keys).agg(F.count("*").alias("n_projects"), *delay_aggs())
    return with_late_rate(out).select(*keys, "n_projects", "n_assessed", "n_late",
                                      "late_rate", "intensity")


def regional_delays(current: DataFrame, as_of) -> DataFrame:
    return delays_by(current, as_of, "region")


def province_delays(current: DataFrame, as_of) -> DataFrame:
    """Delays per region and province, the map's drill-down below regions."""
    return delays_by(current, as_of, "region", "province")


def subject_delay_ranking(current: DataFrame, as_of, subject: str, key_name: str,
                          k: int = 20) -> DataFrame:
    """Top-k subjects (by normalised name) by late projects, then late rate, then key.

    The global top-k runs as a per-partition top-k and a merge of k rows per
    partition, never a sort of all groups in one task.
    """
    rows = (dl.with_project_delay(current.select(subject, *PHASE_DATES), as_of)
            .withColumn(key_name, name_key(subject))
            .filter(F.col(key_name).isNotNull() & (F.col(key_name) != "")))
    agg = with_late_rate(rows.groupBy(key_name).agg(
        F.count("*").alias("n_projects"), *delay_aggs()[:2]))
    order = [F.col("n_late").desc(), F.col("late_rate").desc_nulls_last(), F.col(key_name).asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key_name, "n_projects", "n_assessed", "n_late", "late_rate")


def implementer_delay_ranking(current: DataFrame, as_of, k: int = 20) -> DataFrame:
    return subject_delay_ranking(current, as_of, "implementer", "implementer_key", k)


def beneficiary_delay_ranking(current: DataFrame, as_of, k: int = 20) -> DataFrame:
    return subject_delay_ranking(current, as_of, "beneficiary", "beneficiary_key", k)


def funding_per_capita(current: DataFrame, population: DataFrame) -> DataFrame:
    """Funding per resident at municipality, province and region level.

    Projects are first summed per municipality code (one row per code), then
    joined to the population lookup, so no population is ever summed from
    project rows; the three levels come from one rollup of that small table.
    """
    by_code = (current.filter(F.col("municipality_code").isNotNull())
               .groupBy("municipality_code").agg(F.sum("public_funding").alias("funding")))
    places = (population.select("municipality_code", "region", "province", "population")
              .join(by_code, "municipality_code", "left"))
    rolled = (places.rollup("region", "province", "municipality_code")
              .agg(F.sum("funding").alias("funding"),
                   F.sum("population").alias("population"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "municipality").when(F.col("_g") == 1, "province")
             .when(F.col("_g") == 3, "region"))
    territory = (F.when(F.col("_g") == 0, F.col("municipality_code"))
                 .when(F.col("_g") == 1, F.concat_ws("/", "region", "province"))
                 .otherwise(F.col("region")))
    funding = F.coalesce(F.col("funding"), F.lit(0)).cast("decimal(28,2)")
    return (rolled.filter(F.col("_g").isin(0, 1, 3))
            .select(level.alias("level"), territory.alias("territory"),
                    funding.alias("funding"), F.col("population").cast("bigint"))
            .withColumn("per_capita", ratio("funding", "population")))


def territory_scorecard(current: DataFrame, areas: DataFrame, population: DataFrame,
                        as_of) -> DataFrame:
    """One row per region of the lookup: funds, payments, late rate and funding per resident."""
    rows = dl.with_project_delay(
        current.select(place_key("region").alias("_rk"), "public_funding", "payments",
                       "net_public_funding", *PHASE_DATES), as_of)
    per_region = rows.groupBy("_rk").agg(
        F.count("*").alias("n_projects"),
        F.sum("public_funding").alias("funding"),
        F.sum("payments").alias("payments"),
        sum_where_both("payments", "net_public_funding").alias("_p"),
        sum_where_both("net_public_funding", "payments").alias("_n"),
        *delay_aggs()[:2])
    pop = (population.groupBy(place_key("region").alias("_rk"))
           .agg(F.sum("population").alias("population")))
    zero = F.lit(0).cast("decimal(28,2)")
    out = (areas.select("region", "macro_area", place_key("region").alias("_rk"))
           .join(per_region, "_rk", "left").join(pop, "_rk", "left"))
    return out.select(
        "region", "macro_area",
        F.coalesce("n_projects", F.lit(0)).cast("bigint").alias("n_projects"),
        F.coalesce("funding", zero).alias("funding"),
        F.coalesce("payments", zero).alias("payments"),
        ratio("_p", "_n").alias("payment_ratio"),
        ratio("n_late", "n_assessed").alias("late_rate"),
        F.col("population").cast("bigint"),
        ratio(F.coalesce("funding", zero), "population").alias("per_capita"))


def distinct_subjects_approx(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct beneficiaries per region (HyperLogLog++, mergeable partials)."""
    key = name_key("beneficiary")
    rows = current.select("region", F.when(key != "", key).alias("_k"))
    return rows.groupBy("region").agg(
        F.count("*").alias("n_projects"),
        F.approx_count_distinct("_k", rsd).alias("n_beneficiaries"))


def population_coverage(current: DataFrame, areas: DataFrame, population: DataFrame) -> DataFrame:
    """Share of municipalities and of residents reached by at least one funded project, per region.

    Regions and municipalities come from the population lookup; a municipality
    is reached when a current project carries its municipality_code.  The
    macro-area comes from the region lookup (trimmed, case ignored).
    """
    reached = (current.filter(F.col("municipality_code").isNotNull())
               .select("municipality_code").distinct().withColumn("_reached", F.lit(True)))
    places = (population.select("municipality_code", "region", "population")
              .join(reached, "municipality_code", "left")
              .withColumn("_reached", F.coalesce("_reached", F.lit(False))))
    per_region = places.groupBy("region").agg(
        F.count("*").alias("n_municipalities"),
        F.count_if("_reached").alias("n_reached"),
        F.sum("population").alias("residents"),
        F.coalesce(F.sum(F.when(F.col("_reached"), F.col("population"))), F.lit(0)).alias("residents_reached"))
    return (per_region.withColumn("_rk", place_key("region")).join(area_lookup(areas), "_rk", "left")
            .select("region", "macro_area", "n_municipalities", "n_reached",
                    ratio("n_reached", "n_municipalities").alias("share_municipalities"),
                    F.col("residents").cast("bigint"), F.col("residents_reached").cast("bigint"),
                    ratio("residents_reached", "residents").alias("share_residents")))
