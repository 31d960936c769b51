"""Near copies, repeated passages and near vectors against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus import ODD, documents, words

from fundscope.llm import minhash, repeats, vectors


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_near_copies_match_brute_force(spark):
    r = random.Random(7)
    texts = list(ODD)
    for g in range(12):
        base = words(120, g + 100)
        for _ in range(6):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(len(copy))] = r.choice(base)
            texts.append(" ".join(copy))
    passage = words(60, 999)  # shared by otherwise different texts
    texts += [" ".join(passage + words(60, 2000 + i)) for i in range(30)]
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").replace("\x0b", " ").split(" ") if i >= len(ODD) else [
            x for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        if w:
            count = Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))
            sets[i] = {(s, k) for s, n in count.items() for k in range(n)}
    linked = [(a, b) for a in sets for b in sets if a < b
              and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == _components(range(len(texts)), linked)


def test_signatures_estimate_weighted_similarity():
    element = np.arange(1, 101, dtype=np.uint64)
    weight = np.concatenate([np.full(100, 2.5), np.full(100, 1.5)])
    two = minhash.dart_signatures(np.tile(element, 2), weight, np.repeat([0, 1], 100), 2, 4000)
    assert abs((two[0] == two[1]).mean() - 0.6) < 0.04


def test_removed_words_match_brute_force(spark):
    r = random.Random(3)
    passages = [words(n, n) for n in (49, 50, 51, 80, 200)]
    texts = list(ODD) + [ODD[8]]
    for i in range(40):
        parts = [words(r.randint(0, 60), 500 + i)] + [r.choice(passages) + words(r.randint(0, 9), 900 + i) for _ in range(3)]
        texts.append(" ".join(w for p in parts for w in p))
    first, expected = {}, {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(w), len(gone), (" ".join(x for k, x in enumerate(w) if k not in gone) if gone else t) or None)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text or None) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert found == expected


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(5)
    rows, nan = [], float("nan")
    for g in range(20):
        base = r.normal(size=24)
        rows += [(base + r.normal(size=24) * 0.06).astype(np.float32).tolist() for _ in range(8)] + [base.tolist()] * 3
    odd = [None, [], [0.0] * 24, [nan] * 24, [1.0, None]]
    data = [(i, v, i % 2) for i, v in enumerate(rows)] + [(900 + i, v, 1) for i, v in enumerate(odd)] + [(990, rows[0], None)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = [(a, b) for a in range(len(x)) for b in range(a) if (a - b) % 2 == 0 and x[a] @ x[b] >= 0.98]
    links = Counter(i for pair in linked for i in pair)
    roots = _components([d[0] for d in data], linked)
    for part_rows in (1000, 4):
        found = vectors.near_duplicate_vectors(table, part_rows=part_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], roots[i]) for i in roots}


def test_vectors_without_id_and_repeated_rows(spark):
    rows = [(None, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [2.0, -1.0], 1), (3, [2.0, -1.0], 1)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert Counter(tuple(r) for r in found) == Counter(
        {(None, 0, None, True): 1, (1, 1, 1, True): 2, (2, 1, 1, False): 1, (3, 0, 3, True): 2})


def test_null_and_repeated_ids(spark):
    long = [" ".join(words(80, i)) for i in range(3)]
    rows = [(None, long[0]), (1, long[0]), (1, long[0]), (1, long[1]), (2, long[1]), (3, long[2]), (None, long[2]), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    left = repeats.remove_repeats(docs)
    assert sorted(left.columns) == ["doc_id", "n_removed", "n_words", "text"]
    assert Counter((r.doc_id, r.n_removed) for r in left.collect()) == Counter(
        {(None, 0): 3, (1, 0): 3, (2, 80): 1, (3, 0): 1})
    groups = Counter((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert groups == Counter({(None, None, True): 3, (1, 1, True): 3, (2, 1, False): 1, (3, 3, True): 1})


def test_windows_whose_hashes_agree_in_half_their_bits_stay(spark):
    # Made-up texts that share 49 words; the hashes of all 50 agree in their upper 32 bits.
    start = " ".join(words(49, 49))
    for pair in ((30333, 80749), (155820, 213178), (178470, 222407)):
        left = repeats.remove_repeats(documents(spark, [f"{start} x{i}" for i in pair])).collect()
        assert [r.n_removed for r in left] == [0, 0]


def test_spans_count_only_where_the_words_agree():
    own = words(60, 1)
    other = own[:55] + ["else"] + own[56:]  # the runs of 50 words from word 6 on differ
    found = pa.array([None, [{"spans": [{"first": 0, "last": 10, "at": 2}], "words": " ".join(["a", "b", *other]).encode()}]],
                     pa.list_(pa.struct({"spans": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32(), "at": pa.int32()})),
                                         "words": pa.binary()})))
    which, first, last = repeats._confirmed(found, pa.array(["x", " ".join(own)]), 50)
    assert which.tolist() == [1] * 6 and first.tolist() == last.tolist() == list(range(6))


def test_paths_end_where_edges_branch(spark):
    # Edges 1 to 5 in a row; a second stretch leaves after edge 3, a third joins at edge 5, and one repeats edge 9.
    rows = [(1, (1, 0, 10), 1, [1, 2, 3, 4, 5]), (2, (2, 0, 0), 7, [1, 2, 3, 6]), (3, (3, 0, 4), 3, [7, 5]), (4, (4, 0, 0), 5, [9, 9])]
    table = spark.createDataFrame(rows, "around long, _own struct<doc_id:long,_text:long,start:int>, _last long, windows array<long>")
    found = {(r.around, r._begin, r._end, r._from.doc_id, r._from.start) for r in repeats._paths(table).collect()}
    assert found == {(1, 0, 2, 1, 10), (2, 0, 2, 1, 10), (1, 4, 4, 1, 14), (3, 1, 1, 1, 14), (2, 3, 3, 2, 3),
                     (4, 0, 0, 4, 0), (4, 1, 1, 4, 0)}


def test_buckets_grow_with_the_rows_and_still_find_near_vectors():
    assert [vectors.functions_for(d) for d in (2, 24, 64, 256, 768)] == [4, 4, 4, 4, 3]
    r = np.random.default_rng(2)
    x, z = r.normal(size=(2, 1000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    z -= (z * x).sum(axis=1)[:, None] * x
    y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * z / np.linalg.norm(z, axis=1)[:, None]
    for functions in (2, 3, 4, 5):
        (a, b), (c, d) = (vectors.polytope_codes(v, 8, functions) for v in (x, y))
        assert ((a == c) | (a == d) | (b == c) | (b == d)).any(axis=1).mean() > 0.98


def test_links_do_not_depend_on_the_number_of_other_vectors(spark):
    r = np.random.default_rng(3)
    x, z = r.normal(size=(2, 120, 64))
    near = x + 0.19 * z * (np.linalg.norm(x, axis=1) / np.linalg.norm(z, axis=1))[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, near]))]
    others = [(1000 + i, v.tolist(), 1) for i, v in enumerate(r.normal(size=(400, 64)))]

    def links(data):  # one table of hashes, so that some pairs are missed
        table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
        return {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table, tables=1).collect() if r.vec_id < 1000}

    alone = links(rows)
    assert 0 < sum(alone.values()) and alone == links(rows + others)
