"""Exact top-k search with a vector-approximation file.

The file holds each vector's cell on a coarse grid.  A scan of the cells bounds every score, and only
vectors whose bound can still reach the k best are read exactly, best bound first.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import inner_products as ip

_SCORES = 1 << 22  # scores bounded at a time
_EXACT = 1 << 16  # pairs scored exactly at a time


def to_cells(x: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's cell (packed, `bits` a component), and the start and width of its grid.

    The grid has 2^bits equal intervals between the vector's smallest and largest component.
    """
    x = x.astype(np.int64)
    low = x.min(axis=1)
    width = (x.max(axis=1) - low >> bits) + 1
    codes = ((x - low[:, None]) // width[:, None]).astype(np.uint8)
    return np.packbits(np.unpackbits(codes[:, :, None], axis=2)[:, :, 8 - bits:].reshape(len(x), -1), axis=1), low, width


def score_bounds(queries, cells, low, width, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The middle of each query's possible scores with each cell, and how far they may lie from it."""
    d = queries.shape[1]
    codes = np.unpackbits(cells, axis=1, count=d * bits).reshape(len(cells), d, bits) @ (1.0 * (1 << np.arange(bits)[::-1]))
    half = (width - 1) / 2
    middle = (queries @ codes.T) * width + queries.sum(axis=1)[:, None] * (low + half)
    rounding = 1e-12 * (np.abs(low) + (width * 1.0) * (1 << bits))
    return middle, np.abs(queries).sum(axis=1)[:, None] * (half + rounding)


class _Best:
    """The `take` best rows of each query so far: highest scores first, ties by the row's first id."""

    def __init__(self, queries: int, take: int, first: np.ndarray):
        self.take, self.first = take, first
        self.query = self.row = self.score = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)  # what a row must reach to count

    def add(self, query, row, score):
        query, row, score = (np.concatenate(p) for p in ((self.query, query), (self.row, row), (self.score, score)))
        order = np.lexsort((self.first[row], -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.take]
        self.least[query[rank == self.take - 1]] = score[order[rank == self.take - 1]]
        self.query, self.row, self.score = query[rank < self.take], row[kept], score[kept]


def _scan(take: int, bits: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        best = _Best(len(queries), take, pc.list_element(rows["ids"], 0).to_numpy())
        asked = ip.as_matrix(queries["vector"]).astype(np.int64)
        step = max(take, _SCORES // len(queries))
        for at in range(0, len(rows), step):
            part = rows.slice(at, step)
            middle, spread = score_bounds(asked.astype(np.float64), ip.as_matrix(part["cells"], np.uint8),
                                          part["low"].to_numpy(), part["width"].to_numpy(), bits)
            least = best.least
            if len(part) >= take:  # as many rows surely score this much
                least = np.maximum(least, np.partition(middle - spread, -take, axis=1)[:, -take])
            upper = middle + spread
            query, row = np.nonzero(upper >= least[:, None])
            upper = upper[query, row]
            order = np.lexsort((-upper, query))
            query, row, upper = query[order], row[order], upper[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            exact = part["vector"].combine_chunks()
            done, reach = 0, take
            while len(query):  # best bounds first, until none left can reach the best found
                now = rank < reach
                for i in range(0, int(now.sum()), _EXACT):
                    q, r = query[now][i:i + _EXACT], row[now][i:i + _EXACT]
                    read, place = np.unique(r, return_inverse=True)
                    x = ip.as_matrix(exact.take(pa.array(read))).astype(np.int64)
                    best.add(q, r + at, np.einsum("ij,ij->i", asked[q], x[place]))
                left = ~now & (upper >= best.least[query])
                query, row, upper, rank = query[left], row[left], upper[left], rank[left]
                reach *= 4
        return pa.table({"query": queries["query"].take(pa.array(best.query)), "score": best.score,
                         "ids": rows["ids"].take(pa.array(best.row))})
    return run


def _approximated(bits: int):
    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                own = batch.filter(pc.equal(sizes, size))
                cells, low, width = to_cells(ip.as_matrix(own.column("vector")), bits)
                yield pa.RecordBatch.from_arrays([*own.columns, ip.as_binary(cells), pa.array(low), pa.array(width)],
                                                 names=[*own.schema.names, "cells", "low", "width"])
    return run


def most_similar(embeddings: DataFrame, is_query: Column, most: int = 5, scale: int = 256, bits: int = 6) -> DataFrame:
    """For each row that `is_query` (a condition on vec_id) picks, the `most` other rows with the highest scores.

    Takes vec_id, label and embedding; a score is the inner product of the vectors scaled to whole numbers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query with fewer
    others gets all of them.  Null, empty and non-finite vectors and rows without vec_id take no part; a
    repeated vec_id counts once; vectors of different lengths never meet.
    """
    rows = ip.whole_vectors(embeddings, scale)
    asked = rows.filter(is_query)
    queries = cut_lineage(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    file = cut_lineage(ip.with_first_ids(rows, ["vector"], most + 1).mapInArrow(
        _approximated(bits), "vector binary, ids array<long>, cells binary, low long, width long"))
    found = ip.search_blocks(queries, file, _scan(most + 1, bits), "query long, score long, ids array<long>")
    best = ip.best_ids(found, ["query"], most + 1)
    return (asked.select(F.col("vec_id").alias("query_id"), "vector").join(queries, "vector").join(best, "query")
            .select("query_id", F.posexplode(ip.others(F.col("best"), F.col("query_id"), most)).alias("_place", "_b"))
            .select("query_id", (F.col("_place") + 1).alias("rank"), "_b.vec_id", "_b.score"))
