"""Months in which a sector's activations or funding left their trend."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.money import sum_or_zero
from fundscope.functions.portable import ship_by_value

ship_by_value(__name__)

BREAKS = "sector string, measure string, month date, slope_before double, slope_after double, jump double"


def _line_errors(y: np.ndarray) -> np.ndarray:
    """errors[i, j]: squared distances of y[i:j] from its least-squares line."""
    x = np.arange(len(y), dtype=float)
    up = lambda v: np.concatenate([[0.0], np.cumsum(v)])
    sums = [s[None, :] - s[:, None] for s in map(up, (np.ones(len(y)), x, y, x * x, x * y, y * y))]
    n, sx, sy, sxx, sxy, syy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, shared = sxx - sx * sx / n, sxy - sx * sy / n
        errors = syy - sy * sy / n - np.where(spread > 0, shared * shared / spread, 0.0)
    return np.maximum(errors, 0.0)


def find_cuts(y: np.ndarray, shortest: int = 12, price: float = 6.0) -> list[int]:
    """Where to cut a series into straight spans so that distances and a price per cut are smallest.

    The price is `price` times the series' noise times the logarithm of its length.  The noise is the mean squared second
    difference over 6, which a straight trend doesn't add to.  Of equally good ways, the one with fewer, then earlier cuts wins.
    """
    m = len(y)
    if m < 2 * shortest:
        return []
    y = y - y.mean()
    each = price * np.mean(np.diff(y, 2) ** 2) / 6 * np.log(m)
    equal = 1e-9 * float((y + 0.0) @ y)
    errors, at = _line_errors(y), np.arange(m + 1)
    # best[k][i]: least distances of y[i:] with k cuts.
    best = [np.where(m - at >= shortest, errors[:, m], np.inf)]
    for _ in range(m // shortest - 1):
        ways = np.where(at[None, :] - at[:, None] >= shortest, errors + best[-1][None, :], np.inf)
        best.append(ways.min(axis=1))
    totals = [b[0] + k * each for k, b in enumerate(best)]
    k = next(k for k, t in enumerate(totals) if t <= min(totals) + equal)
    cuts, start, spent = [], 0, 0.0
    for left in range(k, 0, -1):
        ways = spent + np.where(at - start >= shortest, errors[start] + best[left - 1], np.inf)
        cut = int(np.argmax(ways <= best[k][0] + equal))
        spent += errors[start, cut]
        cuts.append(cut)
        start = cut
    return cuts


def _breaks(series: pd.DataFrame) -> pd.DataFrame:
    months = pd.PeriodIndex(pd.to_datetime(series["month"]), freq="M")
    whole = pd.period_range(months.min(), months.max(), freq="M")
    found = []
    for measure in ("n_projects", "funding"):
        y = pd.Series(series[measure].to_numpy(float), months).reindex(whole, fill_value=0.0).to_numpy()
        cuts = find_cuts(y)
        if not cuts:
            continue
        lines = [np.polyfit(np.arange(a, b) - a, y[a:b], 1) for a, b in zip([0, *cuts], [*cuts, len(y)])]
        for i, cut in enumerate(cuts):
            (old, old_start), (new, new_start) = lines[i], lines[i + 1]
            since = cut - ([0, *cuts][i])
            found.append((series["sector"].iloc[0], measure, whole[cut].start_time.date(), old, new, new_start - (old_start + old * since)))
    return pd.DataFrame(found, columns=["sector", "measure", "month", "slope_before", "slope_after", "jump"])


def trend_breaks(current: DataFrame) -> DataFrame:
    """Breaks in each sector's monthly number of activated projects and their funding.

    Returns sector, measure, month (the first of the new trend), slope_before and slope_after (change per month) and
    jump (new line less the old one drawn on).  The search runs per sector over one row per month, however many projects there are.
    """
    monthly = (current.filter(F.col("start_date").isNotNull())
               .groupBy("sector", F.trunc("start_date", "month").alias("month"))
               .agg(F.count("*").alias("n_projects"), sum_or_zero("public_funding").cast("double").alias("funding")))
    return monthly.groupBy("sector").applyInPandas(_breaks, BREAKS)
