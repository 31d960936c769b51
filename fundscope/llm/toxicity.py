"""Toxicity scores from a linear classifier trained with counterfactual sentences.

Texts are described by the words they hold and by the words' beginnings, so inflected
forms count too.  For every training sentence that names a group of people, copies name
other groups of the same kind instead, and training penalises any change of score
between them.  Mentioning a group therefore does not make a text look toxic.
"""

import pickle
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm import text_arrays as ta

# Words for groups of people; a sentence keeps its sense when one replaces another of its line.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["women", "men"], ["woman", "man"], ["gay", "lesbian", "straight", "transgender"],
    ["african", "asian", "european", "american"], ["black", "white"],
    ["muslime", "christen", "juden"], ["frauen", "männer"],
    ["musulmanes", "cristianos", "judíos"], ["mujeres", "hombres"],
    ["musulmans", "chrétiens", "juifs"], ["femmes", "hommes"],
]
_PREFIXES = (3, 4, 5, 6, 8)
_CODES = np.arange(256)
_BETWEEN = (_CODES < 128) & ~np.isin(_CODES, list(b"abcdefghijklmnopqrstuvwxyz0123456789"))


def _features(texts: pa.Array):
    """Hashes of all words and word beginnings (by bytes) of lower-case texts, with each one's text."""
    data, bounds = ta.utf8(texts)
    starts, ends, doc = ta.word_spans(data, bounds, _BETWEEN)
    sums = ta.running_hash(data)
    yield ta.mix(ta.hash_between(sums, starts, ends)), doc
    for size in _PREFIXES:
        long = ends - starts >= size
        yield ta.hash_between(sums, starts[long], starts[long] + size), doc[long]


def _distinct(texts: pa.Array, wanted=None):
    """The features of each text, once each; only `wanted` ones (sorted) if given, by their place in it."""
    if wanted is not None:
        maybe = np.zeros(1 << 16, bool)
        maybe[wanted & np.uint64(0xFFFF)] = True
    docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for feature, doc in _features(texts):
        if wanted is not None:
            near = maybe[feature & np.uint64(0xFFFF)]
            feature, doc = feature[near], doc[near]
            at = np.minimum(np.searchsorted(wanted, feature), len(wanted) - 1)
            hit = wanted[at] == feature
            feature, doc = at[hit].astype(np.uint64), doc[hit]
        docs.append(doc)
        found.append(feature)
    doc, feature = np.concatenate(docs), np.concatenate(found)
    order = np.lexsort((feature, doc))
    doc, feature = doc[order], feature[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
    return doc[new], feature[new]


def _count(batches):
    """Texts of either label that hold each feature."""
    for batch in ta.slices(batches, max_bytes=ta.SLICE_BYTES // 2):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        doc, feature = _distinct(batch.column("text"))
        values, which = np.unique(feature, return_inverse=True)
        bad = np.bincount(which, weights=toxic[doc], minlength=len(values)).astype(np.int64)
        total = np.bincount(which, minlength=len(values))
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(bad), pa.array(total)],
                                         names=["feature", "bad", "total"])


_NEAR = 400


def _swaps(text: str, terms: dict, pattern) -> list[tuple[str, str]]:
    """Each sentence of `text` that names a group, with copies that name the others instead.

    Of long sentences only the words within `_NEAR` characters of a term's first mention are copied, so that the
    copies of any text stay in proportion to its length.
    """
    pairs = []
    for sentence in re.split(r"[.!?\n]+", text):
        first = {}
        for m in pattern.finditer(sentence):
            first.setdefault(m[0], m)
        for term, m in first.items():
            before, after = sentence[max(0, m.start() - _NEAR):m.start()], sentence[m.end():m.end() + _NEAR]
            if m.start() > _NEAR:  # no part of a word at the cuts
                before = re.sub(r"^\w+", "", before)
            if m.end() + _NEAR < len(sentence):
                after = re.sub(r"\w+$", "", after)
            pairs += [(before + term + after, before + other + after) for other in terms[term] if other != term]
    return pairs


def _examples(wanted, groups):
    terms = {t: group for group in groups for t in group}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, terms)) + r")\b") if terms else None

    def examples(batches):
        """A row per text with its features; a row per swapped sentence with the features lost and gained."""
        for batch in ta.slices(batches):
            texts = batch.column("text")
            pairs = [p for t in texts.to_pylist() for p in _swaps(t, terms, pattern)] if terms else []
            n = batch.num_rows
            sets = [[] for _ in range(n + 2 * len(pairs))]
            everything = pa.array([*texts.to_pylist(), *(s for p in pairs for s in p)], pa.string())
            for doc, feature in zip(*(x.tolist() for x in _distinct(everything, wanted))):
                sets[doc].append(feature)
            lost = [[]] * n + [sorted(set(a) - set(b)) for a, b in zip(sets[n::2], sets[n + 1::2])]
            gained = sets[:n] + [sorted(set(b) - set(a)) for a, b in zip(sets[n::2], sets[n + 1::2])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*batch.column("toxic").to_pylist(), *[None] * len(pairs)], pa.int32()),
                 pa.array(gained, pa.list_(pa.int32())), pa.array(lost, pa.list_(pa.int32()))],
                names=["toxic", "gained", "lost"])
    return examples


def _flat(lists):
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)


def fit_weights(labels, features, gained, lost, size: int, fairness: float = 10.0, ridge: float = 1e-4,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the logistic loss, plus `fairness` times the mean squared
    change of score over the counterfactual pairs, plus a small ridge."""
    y = np.asarray(labels, np.float64)
    rows, cols = _flat(features)
    up, down = _flat(gained), _flat(lost)
    pairs = max(1, len(gained))
    w, bias = np.zeros(size), np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    mean, spread, bias_mean, bias_spread = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[cols], len(y)) + bias, -30, 30))) - y
        change = np.bincount(up[0], w[up[1]], len(gained)) - np.bincount(down[0], w[down[1]], len(gained))
        g = np.bincount(cols, wrong[rows], size) / len(y) + ridge * w + 2 * fairness / pairs * (
            np.bincount(up[1], change[up[0]], size) - np.bincount(down[1], change[down[0]], size))
        # Adam: steps scaled by each weight's own gradient history.
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * wrong.mean(), 0.99 * bias_spread + 0.01 * wrong.mean() ** 2
        rate = 0.1 / (1 - 0.9 ** step)
        w -= rate * mean / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        bias -= rate * bias_mean / (np.sqrt(bias_spread / (1 - 0.99 ** step)) + 1e-8)
    return w, float(bias)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        if len(self.features):
            doc, at = _distinct(texts, self.features)
            total += np.bincount(doc, self.weights[at.astype(np.int64)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(labelled: DataFrame, groups=IDENTITY_TERMS, max_features: int = 2000, least_z: float = 4.5) -> ToxicityModel:
    """Fit the classifier to rows with `text` and `toxic` (0 or 1).

    It uses the `max_features` features whose share of texts differs most between the labels,
    in standard errors (`least_z` at least), and those of the identity terms.
    """
    rows = labelled.select(F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic")).dropna()
    n, bad = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not bad or bad == n:  # one label only: nothing to tell apart
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if n and bad == n else -3.0)
    a, b = F.col("bad") / F.lit(bad), (F.col("total") - F.col("bad")) / F.lit(n - bad)
    share = F.col("total") / F.lit(n)
    z = F.abs(a - b) / F.sqrt((share * (1 - share) + F.lit(1 / n)) * F.lit(1 / bad + 1 / (n - bad)))
    best = (rows.mapInArrow(_count, "feature long, bad long, total long")
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
            .filter(z >= least_z).orderBy(z.desc(), "feature").select("feature").limit(max_features).toPandas())
    terms = _distinct(pa.array([t for group in groups for t in group], pa.string()))[1]
    wanted = np.unique(np.concatenate([best["feature"].to_numpy(np.int64).view(np.uint64), terms]))
    found = rows.mapInArrow(_examples(wanted, groups), "toxic int, gained array<int>, lost array<int>").toPandas()
    texts, pairs = found[found["toxic"].notna()], found[found["toxic"].isna()]
    return ToxicityModel(wanted, *fit_weights(texts["toxic"], texts["gained"], pairs["gained"], pairs["lost"], len(wanted)))


def _predict(shared):
    def predict(batches):
        model = pickle.loads(shared.value)
        for batch in ta.slices(batches, column="_lower"):
            names = [c for c in batch.schema.names if c != "_lower"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names),
                                              pa.array(model.scores(batch.column("_lower")))], names=[*names, "score"])
    return predict


def score_toxicity(docs: DataFrame, labelled: DataFrame, groups=IDENTITY_TERMS) -> DataFrame:
    """Add `score`, the probability that a text is toxic, to the columns of `docs` other than `text` (and an older `score`).

    Whole texts are scored; a null or empty one gets the score of a text without telling words.
    `labelled` has `text` and `toxic`; rows with a null in either are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(learn(labelled, groups)))
    rows = docs.withColumn("_lower", F.lower("text")).drop("text", "score")
    return rows.mapInArrow(_predict(shared), ta.extended(rows, "score double", ("_lower",)))
