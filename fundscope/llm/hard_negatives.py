"""Hard negatives for contrastive training, found with an inverted multi-index.

Each half of a vector is assigned to one of a few centres; the pair of centres is the vector's cell.  For
an anchor, each centre bounds the part of the score that its half can give, so a heap can list the cells by the
highest score they may hold, and the search ends once no cell left can change the result.
"""

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import inner_products as ip

_ROWS = 1 << 13  # rows scored at a time


def _centres(x: np.ndarray, most: int, rounds: int = 8) -> np.ndarray:
    """Centres of the rows by Lloyd's method, from the first distinct rows on."""
    centres = x[np.sort(np.unique(x, axis=0, return_index=True)[1])[:most]].astype(np.float64)
    for _ in range(rounds):
        code = _nearest(x, centres)
        for c in np.unique(code):
            centres[c] = x[code == c].mean(axis=0)
    return centres


def _nearest(x, centres):
    return np.argmin((centres ** 2).sum(axis=1) - 2 * (x @ centres.T), axis=1)


def _halves(x):
    return x[..., :x.shape[-1] // 2], x[..., x.shape[-1] // 2:]


def fit_codebooks(rows: DataFrame, codes: int, sample: int) -> dict[int, tuple]:
    """For each vector length the centres of both halves, from the `sample` vectors with the lowest hashes."""
    chosen = rows.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample).toArrow()["vector"]
    sizes = pc.binary_length(chosen)
    return {size // ip.VECTOR.itemsize: tuple(_centres(h.astype(np.float64), codes)
                                              for h in _halves(ip.as_matrix(chosen.filter(pc.equal(sizes, size)))))
            for size in pc.unique(sizes).to_pylist()}


class MultiIndex:
    """Vectors by cell, with the centres' radii over these vectors."""

    def __init__(self, x: np.ndarray, first: np.ndarray, books):
        codes, self.books, self.radii = [], books, []
        for half, book in zip(_halves(x.astype(np.float64)), books):
            code = _nearest(half, book)
            radius = np.full(len(book), -1.0)  # of centres without vectors
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            codes.append(code)
            self.radii.append(radius + 1e-9 * np.abs(half).max(initial=0) * half.shape[1] * (radius >= 0))
        cell = codes[0] * len(books[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.ends = np.searchsorted(cell[self.rows], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.x, self.first = x, first

    def cells(self, anchor):
        """The highest and lowest possible score of each cell, and where its rows are, highest first."""
        sides = []
        for part, book, radius in zip(_halves(anchor.astype(np.float64)), self.books, self.radii):
            used = np.flatnonzero(radius >= 0)
            middle, spread = book[used] @ part, np.sqrt(part @ part) * radius[used] + 1e-6
            order = np.argsort(-(middle + spread))
            sides.append([a[order].tolist() for a in (used, middle + spread, middle - spread)])
        (one, high, low), (two, high2, low2) = sides
        heap = [(-high[0] - high2[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = one[i] * len(self.books[1]) + two[j]
            yield -bound, low[i] + low2[j], self.ends[cell], self.ends[cell + 1]
            if j + 1 < len(two):
                heappush(heap, (-high[i] - high2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heappush(heap, (-high[i + 1] - high2[0], i + 1, 0))

    def best(self, anchor, allowed, windows, take):
        """Rows and scores of the `take` best allowed vectors in each window of scores (lowest, highest)."""
        none = np.zeros(0, np.int64)
        found, least = [(none, none)] * len(windows), [low for low, _ in windows]
        top, waiting = max(high for _, high in windows), []

        def read():
            rows = np.concatenate([none, *waiting])
            waiting.clear()
            rows = rows[allowed[rows]]
            scores = ip.products(self.x[rows], anchor[None])[:, 0]
            for w, (low, high) in enumerate(windows):
                fits = (scores >= least[w]) & (scores <= high)
                r, s = np.concatenate([found[w][0], rows[fits]]), np.concatenate([found[w][1], scores[fits]])
                order = np.lexsort((self.first[r], -s))[:take]
                found[w] = r[order], s[order]
                if len(order) == take:
                    least[w] = int(s[order[-1]])

        n = 0
        for upper, lower, start, end in self.cells(anchor):
            if upper < min(least):
                break  # every window is certain
            if start < end and lower <= top:
                waiting.append(self.rows[start:end])
                n += end - start
            if n >= _ROWS:
                read()
                n = 0
        read()
        return found


def _search(books, take: int, same_label: bool, percent=None):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        who, windows_of, row, score = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        x = ip.as_matrix(rows["vector"])
        pair = books.get(x.shape[1]) or tuple(np.zeros((1, h.shape[1])) for h in _halves(x))
        index = MultiIndex(x, pc.list_element(rows["ids"], 0).to_numpy(), pair)
        labels = rows["label"].to_numpy()
        asked = ip.as_matrix(anchors["vector"])
        of_label = {v: labels == v for v in pc.unique(anchors["label"]).to_pylist()}
        for a, (label, scores) in enumerate(zip(anchors["label"].to_pylist(), anchors["scores"].to_pylist())):
            windows = [(-(-percent[0] * s // 100), percent[1] * s // 100) for s in scores] if percent else [(-np.inf, np.inf)]
            real = [w for w, (low, high) in enumerate(windows) if low <= high]
            if not real:
                continue
            allowed = of_label[label] if same_label else ~of_label[label]
            for w, (r, s) in zip(real, index.best(asked[a], allowed, [windows[w] for w in real], take)):
                who += [a] * len(r)
                windows_of += [scores[w] if percent else None] * len(r)
                row.append(r)
                score.append(s)
        return pa.table({"anchor": anchors["anchor"].take(pa.array(who, pa.int64())),
                         "positive_score": pa.array(windows_of, pa.int64()), "score": np.concatenate(score),
                         "ids": rows["ids"].take(pa.array(np.concatenate(row)))})
    return run


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256, codes: int = 16,
                        sample: int = 10_000) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score high, but clearly below the positive.

    Takes vec_id, label and embedding.  `is_anchor` (a condition on vec_id) picks the anchors; an anchor's
    positives are the first `positives` other rows of its label.  For each of them, the first `negatives` rows of
    other labels are returned whose score lies between `percent` of the positive's: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.  Higher scores come first, ties by smaller vec_id.

    The result is exact: codebooks, fitted to at most `sample` vectors, only decide the order of the search.
    Rows without label or vec_id and null, empty and non-finite vectors take no part; a repeated
    vec_id counts once; vectors of different lengths never meet.  A positive whose score is below 0 has no negatives.
    """
    rows = ip.whole_vectors(embeddings.filter("label IS NOT NULL"), scale)
    books = fit_codebooks(rows, codes, sample)
    kinds = cut_lineage(ip.with_first_ids(rows, ["label", "vector"], max(positives + 1, negatives)))
    asked = rows.filter(is_anchor)
    anchors = cut_lineage(asked.groupBy("label", "vector").agg(F.min("vec_id").alias("anchor")))
    schema = "anchor long, positive_score long, score long, ids array<long>"
    found = ip.search_blocks(anchors.withColumn("scores", F.lit(None).cast("array<long>")), kinds,
                             _search(books, positives + 1, True), schema)
    near = cut_lineage(ip.best_ids(found, ["anchor"], positives + 1))
    scored = anchors.join(near.select("anchor", F.array_distinct("best.score").alias("scores")), "anchor")
    found = ip.search_blocks(scored, kinds, _search(books, negatives, False, percent), schema)
    far = ip.best_ids(found, ["anchor", "positive_score"], negatives).withColumnRenamed("best", "_far")
    pairs = (asked.select(F.col("vec_id").alias("anchor_id"), "label", "vector").join(anchors, ["label", "vector"])
             .join(near, "anchor").select("anchor", "anchor_id", F.explode(
                 ip.others(F.col("best"), F.col("anchor_id"), positives)).alias("_p"))
             .select("anchor", "anchor_id", F.col("_p.vec_id").alias("positive_id"), F.col("_p.score").alias("positive_score")))
    return (pairs.join(far, ["anchor", "positive_score"])
            .select("anchor_id", "positive_id", "positive_score", F.explode("_far").alias("_n"))
            .select("anchor_id", "positive_id", "_n.rank", F.col("_n.vec_id").alias("negative_id"),
                    "positive_score", F.col("_n.score").alias("negative_score")))
