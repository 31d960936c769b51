"""Text quality rules: fixed rules first, then robust outliers per language and source."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import text_arrays as ta

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_lines(data, bounds):
    """Per text: lines holding a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    doc = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    ends = np.minimum(ends, bounds[doc + 1])
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~ta.SPACE[data], out=seen[1:])
    full = seen[ends] > seen[starts]
    starts, ends, doc = starts[full], ends[full], doc[full]
    key = ta.salted(ta.span_hashes(data, starts, ends), doc)
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return np.bincount(doc[again], minlength=len(bounds) - 1)


def _repeated_words(words, doc, n, size=5):
    """Per text: words inside windows of `size` words found at least twice in the text."""
    ok = ta.inside_one(doc, size)
    at = np.flatnonzero(ok)
    key = ta.salted(ta.window_hashes(words, size)[at], doc[at])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[at[twice]] += 1
    edge[at[twice] + size] -= 1
    return np.bincount(doc[np.cumsum(edge)[:-1] > 0], minlength=n)


def _measure(batches):
    for batch in ta.slices(batches):
        data, bounds = ta.utf8(batch.column("text"))
        starts, ends, doc = ta.word_spans(data, bounds)
        n = batch.num_rows
        words = ta.span_hashes(data, starts, ends)
        found = [np.bincount(doc, minlength=n),
                 ta.count_in(~ta.SPACE[data] & ((data & 0xC0) != 0x80), bounds),
                 ta.count_in(_SYMBOL[data], bounds),
                 _repeated_lines(data, bounds), _repeated_words(words, doc, n)]
        keys = [batch.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*keys, *(pa.array(x, pa.int64()) for x in found)],
                                         names=["doc_id", "lang", "source", *_NAMES])


_NAMES = [c.split()[0] for c in STATISTICS.split(", ")]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and, over the whole text:

    n_words; word_chars, characters in words; n_symbols, characters of `#*$%&|<>`;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words in
    five-word windows that occur twice or more.  A null or empty text has zeros.
    """
    return (docs.select("doc_id", "lang", "source", "text")
            .mapInArrow(_measure, f"doc_id long, lang string, source string, {STATISTICS}"))


# Transformed statistics with the least standard deviation allowed for each.  Most clean
# texts hold no symbol and no repeat, so the plain variance of these would be zero.
_FLOORS = {"length": 0.5, "word_length": 0.05, "symbols": 0.1, "lines": 0.7, "repeats": 0.2}
_AXES = list(_FLOORS)
_PAIRS = [(a, b) for i, a in enumerate(_AXES) for b in _AXES[i:]]
_CHI2_MEDIAN = 4.351  # of five degrees of freedom
_STRATUM = ["by_lang", "by_source"]


def _transformed(stats: DataFrame) -> DataFrame:
    """Add the statistics as roughly normal values; twenty usual words steady the word length of short texts."""
    per_word = lambda c: F.sqrt(F.col(c) / F.col("n_words"))
    return stats.withColumns({
        "length": F.log1p("n_words"), "word_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        "symbols": per_word("n_symbols"), "lines": F.log1p("n_dup_lines"), "repeats": per_word("n_repeat_words")})


def _precisions(frames):
    """Turn each stratum's covariances into the inverse of the floored covariance matrix."""
    floors = np.diag([floor ** 2 for floor in _FLOORS.values()])
    for f in frames:
        full = np.zeros((len(f), len(_AXES), len(_AXES)))
        for a, b in _PAIRS:
            i, j = _AXES.index(a), _AXES.index(b)
            full[:, i, j] = full[:, j, i] = f[f"c_{a}_{b}"].fillna(0.0)
        inverse = np.linalg.inv(full + floors)
        out = f[[*_STRATUM, *(f"m_{a}" for a in _AXES)]].copy()
        for a, b in _PAIRS:
            out[f"p_{a}_{b}"] = inverse[:, _AXES.index(a), _AXES.index(b)]
        yield pd.DataFrame(out)


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and precision matrix of each stratum's rows."""
    moments = rows.groupBy(*_STRATUM).agg(
        *(F.avg(a).alias(f"m_{a}") for a in _AXES),
        *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in _PAIRS))
    names = [*(f"m_{a}" for a in _AXES), *(f"p_{a}_{b}" for a, b in _PAIRS)]
    return moments.mapInPandas(_precisions, ", ".join(
        [*(f"{c} string" for c in _STRATUM), *(f"{c} double" for c in names)]))


def _beside(rows: DataFrame, strata: DataFrame, most: int = 50_000) -> DataFrame:
    """Join each row with the one row of its stratum.

    Up to `most` strata (some 15 MB) are broadcast.  More are joined by a shuffle, between stored tables, so that
    adaptive execution can split a stratum that holds many of the rows.
    """
    strata = cut_lineage(strata)
    return rows.join(F.broadcast(strata) if strata.count() <= most else strata, _STRATUM)


def _with_distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add `distance`, the squared Mahalanobis distance from the row's stratum."""
    d = sum((1 if a == b else 2) * F.col(f"p_{a}_{b}") * (F.col(a) - F.col(f"m_{a}")) * (F.col(b) - F.col(f"m_{b}"))
            for a, b in _PAIRS)
    return _beside(rows, fit).select(*rows.columns, d.alias("distance"))


def _strata(rows: DataFrame, least: int) -> DataFrame:
    """Add by_lang and by_source: the row's language and source where they have `least` rows,
    else its language with the other small sources, else everything left over."""
    name = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("null"))
    rows = rows.withColumns({"by_lang": name("lang"), "by_source": name("source")})
    for whole in ("by_source", "by_lang"):
        sizes = rows.groupBy(*_STRATUM).agg(F.count("*").alias("_rows"))
        rows = (_beside(rows, sizes)
                .withColumn(whole, F.when(F.col("_rows") < least, "other").otherwise(F.col(whole))).drop("_rows"))
    return rows


def _judged(rows: DataFrame, least: int, core: float, steps: int) -> DataFrame:
    """Add `distance` from a robust fit of the row's stratum; null in strata of under `least` rows."""
    fit = _fit(rows)
    for _ in range(steps):
        near = _with_distance(rows, fit)
        cuts = near.groupBy(*_STRATUM).agg(F.percentile_approx("distance", core, 1000).alias("_cut"))
        near = _beside(near, cuts).filter(F.col("distance") <= F.col("_cut"))
        fit = _fit(near)
    near = _with_distance(rows, fit)
    scale = near.groupBy(*_STRATUM).agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / _CHI2_MEDIAN).alias("_scale"),
        F.count("*").alias("_rows"))
    return (_beside(near, scale)
            .withColumn("distance", F.when(F.col("_rows") >= least, F.col("distance") / F.col("_scale"))))


def quality_verdicts(docs: DataFrame, least_rows: int = 100, core: float = 0.75, steps: int = 4,
                     cutoff: float = 30.0) -> DataFrame:
    """Each text's statistics, `base_failed`, its `distance` and whether it is `kept`.

    `base_failed`: under 10 words, or over 20 % of the words in repeated five-word windows.
    The others are judged within their language and source by a minimum-covariance-determinant
    estimate: starting from all rows, each step refits mean and covariance on the `core` share
    of rows nearest to the last fit, so outliers lose their pull.  A row is rejected when its
    squared Mahalanobis distance exceeds `cutoff` (the default leaves out about 1 in 70,000
    rows of a normal distribution).  Every row takes part in every step, as sums per group.

    Sources with under `least_rows` rows are judged together within their language, and what has
    fewer even then together with that of other languages; if that is still too little, it is judged
    against all rows.  Null is a group of its own.  Only fewer than `least_rows` rows in all are kept
    without a distance.
    """
    stats = cut_lineage(text_statistics(docs))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    rows = _transformed(stats.filter(~F.col("base_failed")))
    rows = cut_lineage(_strata(rows, least_rows))
    columns = [*stats.columns, "distance"]
    judged = _judged(rows, least_rows, core, steps).select(*columns, "by_lang")
    left_over = F.col("by_lang") == "other"
    if 0 < rows.filter(left_over).count() < least_rows:
        # Too few for a fit of their own.
        everything = rows.withColumns({"_left_over": left_over, "by_lang": F.lit("all"), "by_source": F.lit("all")})
        judged = judged.filter(~left_over).select(columns).unionByName(
            _judged(everything, least_rows, core, steps).filter("_left_over").select(columns))
    keep = ~F.col("base_failed") & (F.col("distance").isNull() | (F.col("distance") <= cutoff))
    return (judged.select(columns)
            .unionByName(stats.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
            .withColumn("kept", keep))
