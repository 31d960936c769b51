"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of four letters, learned from
all its labelled texts.  A text gets the language with the lowest cross-entropy per
letter; texts that no model predicts well are marked as rejected.
"""

import pickle
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundscope.llm import text_arrays as ta

ORDER = 4
UNKNOWN = "und"
_BITS = 16
_SHIFT = np.uint64(_BITS)


def letter_table() -> np.ndarray:
    """For each character code: its lower-case letter in 16 bits (never 0), or 0 if it is no letter.

    Letters beyond the first 65,536 codes share their number with another one.
    """
    fold = np.zeros(sys.maxunicode + 1, np.uint16)
    for i in range(len(fold)):
        c = chr(i)
        if c.isalpha():
            fold[i] = ord(c.lower()[0]) & 0xFFFF or 0xFFFF
    return fold


def _grams(texts: pa.Array, fold: np.ndarray):
    """Keys of all letter four-grams of the texts, and the bounds of each text's keys.

    A key packs four 16-bit letters.  Zeros stand before the first letter of a word,
    and one follows its last letter.
    """
    data, bounds = ta.utf8(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    letters = fold[codes].astype(np.uint64)
    kept = letters != 0
    kept[1:] |= letters[:-1] != 0
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(kept, out=ends[1:])
    g = letters[kept]
    key, before = g.copy(), np.ones(len(g), bool)
    for back in range(1, ORDER):
        earlier = np.zeros_like(g)
        earlier[back:] = g[:-back]
        before = before & (earlier != 0)
        key |= np.where(before, earlier, np.uint64(0)) << np.uint64(_BITS * back)
    return key, ends[starts[bounds]]


def _count_grams(fold):
    def count(batches):
        for batch in ta.slices(batches):
            key, bounds = _grams(batch.column("text"), fold)
            langs, which = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            lang_of = np.repeat(which, np.diff(bounds))
            for i, lang in enumerate(langs):
                own = np.sort(key[lang_of == i])
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own.astype(int)
                n = np.diff(np.append(first, len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first), pa.string()), pa.array(own[first].view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])
    return count


def gram_counts(labelled: DataFrame, fold: np.ndarray) -> DataFrame:
    """lang, gram, n: how often each letter four-gram occurs in each language's texts."""
    return (labelled.select("lang", "text").mapInArrow(_count_grams(fold), "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _find(sorted_keys, keys):
    """Index of each key in the sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), max(0, len(sorted_keys) - 1))
    return at, (sorted_keys[at] == keys if len(sorted_keys) else np.zeros(len(keys), bool))


class KneserNey:
    """Interpolated Kneser-Ney over letter n-grams held in sorted arrays of packed keys."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int):
        self.alphabet = alphabet
        self.levels = []
        order = np.argsort(grams)
        keys, n = grams[order], counts[order].astype(np.float64)
        for size in range(ORDER, 0, -1):
            once, twice = np.sum(n == 1), np.sum(n == 2)
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, first = np.unique(keys >> _SHIFT, return_index=True)
            total = np.add.reduceat(n, first)
            kinds = np.diff(np.append(first, len(keys)))
            self.levels.append((size, keys, n, min(discount, 0.95), contexts, total, kinds))
            # Shorter n-grams count how many letters they follow, not how often they occur.
            shorter = np.sort(keys & np.uint64((1 << (_BITS * (size - 1))) - 1))
            keys, n = np.unique(shorter, return_counts=True)
            n = n.astype(np.float64)

    def log_prob(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last letter after the letters before it."""
        p = np.full(len(grams), 1.0 / self.alphabet)
        for size, keys, n, discount, contexts, total, kinds in reversed(self.levels):
            part = grams & np.uint64((1 << (_BITS * size)) - 1)
            at, seen = _find(contexts, part >> _SHIFT)
            hit, there = _find(keys, part)
            count = np.where(there, np.maximum(n[hit] - discount, 0), 0)
            p = np.where(seen, (count + discount * kinds[at] * p) / total[at], p)
        return np.log(p)


@dataclass
class LanguageModels:
    """The models of all languages with the log probabilities of every gram seen in training."""

    langs: list
    models: list
    fold: np.ndarray
    grams: np.ndarray = None
    table: np.ndarray = None

    def __post_init__(self):
        if self.models:
            self.grams = np.unique(np.concatenate([m.levels[0][1] for m in self.models]))
            self.table = np.stack([m.log_prob(self.grams) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, texts: pa.Array):
        """Cross-entropy per letter under each language, and the number of letters scored."""
        key, bounds = _grams(texts, self.fold)
        size = np.diff(bounds)
        out = np.zeros((len(texts), len(self.langs)))
        if not self.langs or not len(key):
            return out, size
        order = np.argsort(key)
        ranked = key[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        distinct = ranked[new]
        at, seen = _find(self.grams, distinct)
        scores = self.table[at]
        if not seen.all():
            scores[~seen] = np.stack([m.log_prob(distinct[~seen]) for m in self.models], axis=1)
        which = np.empty(len(key), np.int64)
        which[order] = np.cumsum(new) - 1
        filled = size > 0
        for i in range(len(self.langs)):
            out[filled, i] = -np.add.reduceat(scores[which, i], bounds[:-1][filled], dtype=np.float64) / size[filled]
        return out, size


def learn(labelled: DataFrame) -> LanguageModels:
    """Fit one model per language to rows with a text and a non-null `lang`.

    The counts of all texts reach the driver as one row per distinct letter four-gram and
    language, a number set by the languages' spelling and not by the size of the corpus.
    """
    fold = letter_table()
    found = gram_counts(labelled.filter(F.col("lang").isNotNull()), fold).toPandas()
    grams = found["gram"].to_numpy(np.int64).view(np.uint64)
    alphabet = len(np.unique(grams & np.uint64((1 << _BITS) - 1))) + 1
    langs = sorted(found["lang"].unique())
    own = {lang: (found["lang"] == lang).to_numpy() for lang in langs}
    return LanguageModels(langs, [KneserNey(grams[own[x]], found["n"].to_numpy()[own[x]], alphabet) for x in langs], fold)


_OUT = "lang_pred string, score double, entropy double, next_entropy double, letters long"


def _predict(shared, with_text):
    def predict(batches):
        m = pickle.loads(shared.value)
        for batch in ta.slices(batches):
            entropy, size = m.entropies(batch.column("text"))
            best = entropy.argmin(axis=1) if m.langs else np.zeros(len(size), int)
            lowest = entropy[np.arange(len(size)), best] if m.langs else np.zeros(len(size))
            later = np.partition(entropy, 1, axis=1)[:, 1] if len(m.langs) > 1 else np.full(len(size), np.nan)
            # Letters of a text depend on each other, so its evidence grows more slowly than its length.
            gap = (entropy - lowest[:, None]) * np.sqrt(size)[:, None]
            known = (size > 0) & bool(m.langs)
            score = np.where(known, 1 / np.maximum(np.exp(-gap).sum(axis=1), 1), 0.0)
            langs = np.array([*m.langs, UNKNOWN], dtype=object)[np.where(known, best, len(m.langs))]
            names = [c for c in batch.schema.names if with_text or c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(langs, pa.string()), pa.array(score),
                 *(pa.array(np.where(known, x, np.nan), from_pandas=True) for x in (lowest, later)), pa.array(size)],
                names=[*names, "lang_pred", "score", "entropy", "next_entropy", "letters"])
    return predict


def _score(docs: DataFrame, shared, with_text: bool = False) -> DataFrame:
    return docs.mapInArrow(_predict(shared, with_text), ta.extended(docs, _OUT, () if with_text else ("text",)))


def identify(docs: DataFrame, learn_from: DataFrame, check_share: int = 50, with_text: bool = False) -> DataFrame:
    """Predict the language of every text.

    `docs` has a `text` column, returned if `with_text`; its other columns are passed through and never used,
    but for those named like an added one, which the added one replaces.
    `learn_from` has `text` and `lang`.  Adds `lang_pred` (`und` for a text that is null or has
    no letter, or if no language was learned), `score` (0 to 1), `entropy` (per letter), `letters` and
    `rejected`.

    A text is rejected if it has no letters, or if its language's model predicts it no better
    than the closest wrong model predicts that language's texts.  This limit is the mean over one
    in `check_share` of the labelled texts, from which the models don't learn, with more room for
    short texts.  Where only one language is known, only texts without letters are rejected.
    """
    spark = docs.sparkSession
    docs = docs.drop("rejected", "_limit", *StructType.fromDDL(_OUT).names)
    aside = F.pmod(F.xxhash64("text"), F.lit(check_share)) == 0
    labelled = learn_from.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Pickled with its class, so executors need no installed copy of this package.
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(learn(labelled.filter(~aside))))
    limits = (_score(labelled.filter(aside), shared).filter(F.col("lang") == F.col("lang_pred"))
              .groupBy("lang_pred").agg(F.avg("next_entropy").alias("_limit")))
    above = F.col("entropy") > F.col("_limit") + 2 / F.sqrt("letters")
    return (_score(docs, shared, with_text).join(F.broadcast(limits), "lang_pred", "left")
            .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | F.coalesce(above, F.lit(False)))
            .drop("_limit", "next_entropy"))
