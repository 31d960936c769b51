"""Searches over vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import inner_products as ip
from fundscope.llm.hard_negatives import mine_hard_negatives
from fundscope.llm.top_k import most_similar, score_bounds, to_cells

SCHEMA = "vec_id long, embedding array<double>, label int, query string, ids string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with equal ones, near ones, ties, unusable ones and a repeated row."""
    r = np.random.default_rng(4)
    x = r.normal(size=(400, 6)) * 0.4
    x[100:180] = x[3]
    x[180:260] = x[4] + r.normal(size=(80, 6)) * 0.004
    x[260:270] = 0
    x[270] = 1000.0
    data = [(i, v.tolist(), int(r.integers(3)), "q", "i") for i, v in enumerate(x)]
    data[20] = (20, [1.0, -0.5], 1, None, None)
    data[30] = (30, [0.5, 0.5], 1, None, None)
    data[40] = (40, [0.5, 0.25], 2, None, None)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 6, [inf] + [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0]]
    return data + [(1000 + 10 * i, v, 1, "q", "i") for i, v in enumerate(odd)] + [
        (None, x[0].tolist(), 1, "q", "i"), (500, x[3].tolist(), None, "q", "i"), data[0], data[110]]


def _whole(rows):
    return {i: (np.floor(np.array(v) * 256).astype(np.int64), label) for i, v, label, *_ in rows
            if i is not None and v and all(c is not None and np.isfinite(c) for c in v)}


def _ranked(vectors, own, fits):
    q = vectors[own][0]
    scores = [(-int(q @ v), i) for i, (v, label) in vectors.items() if i != own and len(v) == len(q) and fits(label)]
    return [(i, -s) for s, i in sorted(scores)]


def test_most_similar_matches_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    vectors = _whole(rows)
    expected = {(q, n + 1, i, s) for q in vectors if q % 10 == 0
                for n, (i, s) in enumerate(_ranked(vectors, q, lambda label: True)[:5])}
    for bits in (6, 2):
        found = most_similar(table, F.col("vec_id") % 10 == 0, bits=bits)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_hard_negatives_match_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    vectors = {i: v for i, v in _whole(rows).items() if v[1] is not None}
    expected = set()
    for a in (a for a in vectors if a % 10 == 0):
        label = vectors[a][1]
        others = _ranked(vectors, a, lambda other: other != label)
        for p, high in _ranked(vectors, a, lambda other: other == label)[:5]:
            fits = [(i, s) for i, s in others if 30 * high <= 100 * s <= 90 * high][:10]
            expected |= {(a, p, n + 1, i, high, s) for n, (i, s) in enumerate(fits)}
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, codes=4).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_several_blocks_give_the_same(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, SCHEMA)
    search = lambda: {tuple(r) for r in most_similar(table, F.col("vec_id") % 7 == 0).collect()}
    whole, blocks = search(), ip.search_blocks
    monkeypatch.setattr(ip, "search_blocks", lambda *a: blocks(*a, query_block=9, row_block=40))
    assert search() == whole


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert most_similar(empty, F.col("vec_id") > 0).count() == 0
    assert mine_hard_negatives(empty, F.col("vec_id") > 0).count() == 0


def test_bounds_hold_for_every_vector():
    r = np.random.default_rng(9)
    for size in (3, 200, 2 ** 24):
        x, q = r.integers(-size, size, (50, 9)), r.integers(-size, size, (20, 9))
        for bits in (1, 4, 8):
            middle, spread = score_bounds(q.astype(float), *to_cells(x, bits), bits)
            assert (np.abs(ip.products(q, x) - middle) <= spread).all()
