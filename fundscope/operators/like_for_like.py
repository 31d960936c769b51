"""Late rates of the pandemic periods against earlier projects of the same kind.

Later projects differ from earlier ones in region, sector, size and so on, and these traits alone shift the late rate.  The
earlier projects are therefore weighted until each trait is spread among them as in the later period.  Labels play no part in the weights.
"""

import json
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.operators.prediction import CATEGORICAL

TRAITS = [*CATEGORICAL, "log_funding", "planned_days"]
RESULT = ("period string, n long, late_rate double, pre_late_rate double, like_late_rate double, effect double, gap double")


def _kinds(features: DataFrame) -> DataFrame:
    """Number of examples and of late ones per period and combination of traits; amounts and lengths in steps, NULL as a value."""
    steps = {"log_funding": F.floor("log_funding"), "planned_days": F.floor(F.col("planned_days") / 365)}
    text = lambda c: F.coalesce(F.concat(F.lit("="), steps.get(c, F.col(c)).cast("string")), F.lit("")).alias(c)
    return features.select("period", "label", *map(text, TRAITS)).groupBy("period", *TRAITS).agg(
        F.count("*").alias("n"), F.sum("label").alias("late"))


def _shares(kinds: DataFrame, weight: Column) -> dict[str, dict[str, float]]:
    """For each trait the share of every value, in one pass."""
    pairs = F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS))
    sums = kinds.select(weight.alias("_w"), F.inline(pairs)).groupBy("trait", "value").agg(F.sum("_w").alias("w")).collect()
    total = sum(r["w"] for r in sums) / len(TRAITS)
    return {t: {r["value"]: r["w"] / total if total else 0.0 for r in sums if r["trait"] == t} for t in TRAITS}


def _weight(factors: dict) -> Column:
    """Weight of a combination: its examples times a factor for each of its traits' values."""
    look_up = lambda t: F.element_at(F.from_json(F.lit(json.dumps(factors[t])), "map<string,double>"), F.col(t))
    return reduce(mul, map(look_up, factors), F.col("n").cast("double"))


def balance(before: DataFrame, after: DataFrame, rounds: int = 100, close: float = 1e-3) -> tuple[Column, float]:
    """The weight that gives `before` the traits of `after`, and the largest difference left between their shares.

    Every round scales all traits at once, by smaller steps if the last round did not help; with the smallest step the
    rounds surely converge (generalised iterative scaling, Darroch and Ratcliff, 1972).
    The values of a trait are those of a classification or a few steps, so their shares are held here, never the examples'.
    """
    wanted, factors, step, last = _shares(after, F.col("n").cast("double")), {}, 1.0, float("inf")
    for _ in range(rounds):
        weight = _weight(factors)
        found = _shares(before, weight)
        gap = max(abs(wanted[t].get(v, 0) - found[t].get(v, 0)) for t in TRAITS for v in {*wanted[t], *found[t]})
        if gap <= close or step == 1 / len(TRAITS) and last - gap < close / 100:
            break
        if gap > last / 2:
            step = max(step / 2, 1 / len(TRAITS))
        last = gap
        factors = {t: {v: factors.get(t, {}).get(v, 1.0) * ((wanted[t].get(v, 0) / s) ** step if s else 0.0)
                       for v, s in found[t].items()} for t in TRAITS}
    return weight, gap


def covid_like_for_like(features: DataFrame) -> DataFrame:
    """Effect of the periods DURING and POST on the late rate, for projects of the same kind.

    Takes the examples of `delay_features`.  Returns per period n, late_rate, pre_late_rate (all earlier projects),
    like_late_rate (weighted to the period's traits), effect (late_rate less like_late_rate) and gap (the largest
    difference left between the shares of a trait's value); the last four are NULL without earlier projects.
    """
    kinds = cut_lineage(_kinds(features))
    rate = lambda rows, weight: rows.agg(F.try_divide(F.sum(weight * F.col("late") / F.col("n")), F.sum(weight))).first()[0]
    of = {p: kinds.filter(F.col("period") == p) for p in ("PRE", "DURING", "POST")}
    counts = {r["period"]: r["n"] for r in kinds.groupBy("period").agg(F.sum("n").alias("n")).collect()}
    n, rows = F.col("n").cast("double"), []
    for p in ("DURING", "POST"):
        if not counts.get(p):
            continue
        late, pre, like, gap = rate(of[p], n), None, None, None
        if counts.get("PRE"):
            weight, gap = balance(of["PRE"], of[p])
            pre, like = rate(of["PRE"], n), rate(of["PRE"], weight)
        rows.append((p, counts[p], late, pre, like, None if like is None else late - like, gap))
    return features.sparkSession.createDataFrame(rows, RESULT)
