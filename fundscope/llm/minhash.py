"""Near-duplicate documents by weighted MinHash over five-word shingles.

Signatures come from DartMinHash (Christiani, 2020): instead of hashing every shingle once
for each signature value, a shingle's weight and its rank span an area into which hashed
darts fall at random.  The earliest dart that hits a document's shingles sets each value,
so a signature costs about as many darts as it has values.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import text_arrays as ta
from fundscope.llm.groups import in_parts, lowest_connected, marked, pairs_of_block
from fundscope.operators.graph import connected_components

SHINGLE = 5
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64((1 << 64) - 1)
# Chances that at most 0, 1, 2, ... darts fall into an area of size one (a Poisson variable), times 2^64.
_DARTS = np.array([int(sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) * (1 << 53)) << 11
                   for k in range(16)], dtype=np.uint64)


def _runs(counts):
    """Which item each repeat belongs to when item i repeats counts[i] times, and its number among them."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def dart_signatures(element, weight, doc, n, size):
    """An n x size array of signatures; two agree in a value with the probability of their weighted similarity.

    `element` holds hashes, distinct within a document, `weight` their positive weights and `doc`
    their document (0 to n - 1).  Documents without elements get values of all ones.
    """
    item, level = _runs(np.ceil(weight).astype(np.int64))
    area = ta.mix(element[item] + (level.astype(np.uint64) + np.uint64(1)) * _NEXT)
    room, owner = weight[item] - level, doc[item]
    out = np.full(n * size, _EMPTY)
    total = np.bincount(doc, weight, n)
    open_docs = total > 0
    # So many darts leave a value empty in about one of twenty documents, which then get more.
    low, high = np.zeros(n, np.int64), np.ceil(size * (math.log(size) + 3) / np.maximum(total, 1e-9)).astype(np.int64)
    while open_docs.any():
        own = np.flatnonzero(open_docs[owner])
        at, step = _runs((high - low)[owner[own]])
        at = own[at]
        rank = (low[owner[at]] + step).astype(np.uint64)
        cell = ta.mix(area[at] ^ ta.mix(rank + np.uint64(1)))
        hit, number = _runs(np.searchsorted(_DARTS, cell, side="right"))
        dart = ta.mix(cell[hit] + (number.astype(np.uint64) + np.uint64(1)) * _NEXT)
        height = ta.mix(dart ^ _NEXT)
        inside = (height >> np.uint64(11)) * 2.0 ** -53 < room[at[hit]]
        hit, dart = hit[inside], dart[inside]
        place = owner[at[hit]] * size + (dart % np.uint64(size)).astype(np.int64)
        np.minimum.at(out, place, (rank[hit] << np.uint64(44)) | (ta.mix(dart + _NEXT) >> np.uint64(20)))
        open_docs &= (out.reshape(n, size) == _EMPTY).any(axis=1)
        low, high = high, 2 * high
    return out.reshape(n, size)


def _shingles(texts: pa.Array):
    """Each text's distinct shingles with their counts, and a hash of all its words.

    A text of one to four words is one shingle.
    """
    data, bounds = ta.utf8(texts)
    starts, ends, doc = ta.word_spans(data, bounds)
    words = ta.span_hashes(data, starts, ends)
    n = len(texts)
    first = np.searchsorted(doc, np.arange(n + 1))
    total = ta.running_hash(words)
    whole = ta.hash_between(total, first[:-1], first[1:])
    at = np.flatnonzero(ta.inside_one(doc, SHINGLE))
    shingle = ta.hash_between(total, at, at + SHINGLE)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    shingle, owner = np.concatenate([shingle, whole[short]]), np.concatenate([doc[at], short])
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    place = np.flatnonzero(new)
    return shingle[new], np.diff(np.append(place, len(owner))), owner[new], whole, np.diff(first)


def _sign(bands, rows):
    def run(batches):
        for batch in ta.slices(batches, max_rows=1000):
            shingle, count, owner, whole, words = _shingles(batch.column("text"))
            n = batch.num_rows
            values = dart_signatures(shingle, count.astype(float), owner, n, bands * rows).reshape(n * bands, rows)
            keys = values[:, 0]
            for i in range(1, rows):
                keys = ta.mix(keys * _NEXT + values[:, i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(whole.view(np.int64)),
                 pa.array(list(keys.reshape(n, bands).view(np.int64)), pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "content", "bands"])
    return run


def _elements(batches):
    """Each text's shingles as hashes, a repeated one once for each time it occurs."""
    for batch in ta.slices(batches):
        shingle, count, owner, _, _ = _shingles(batch.column("text"))
        item, number = _runs(count)
        hashes = ta.mix(shingle[item] + number.astype(np.uint64) * _NEXT).view(np.int64)
        bounds = np.searchsorted(owner[item], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes))],
            names=["doc_id", "elements"])


def _linked(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle counts have at least this weighted Jaccard similarity."""
    left, right = (elements.select(F.col("doc_id").alias(c), F.col("elements").alias(f"_{c}")) for c in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(common >= similarity * (F.size("_a") + F.size("_b") - common) - 1e-9).select("a", "b"))


def _compare(similarity):
    def run(block: pa.Table) -> pa.Table:
        """For each document of a block, the smallest one that it is connected with there."""
        ids = block.column("doc_id").to_numpy()
        lists = block.column("elements").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        doc = np.repeat(np.arange(len(ids)), size)
        _, column, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        twice = count[column] > 1
        doc, column = doc[twice], (np.cumsum(count > 1) - 1)[column[twice]]
        order = np.argsort(column)
        doc, column = doc[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            own = slice(*np.searchsorted(column, [start, start + width]))
            holds = np.zeros((len(ids), width), np.float32)
            holds[doc[own], column[own] - start] = 1
            common += holds @ holds.T
        common = common.astype(np.float64)
        near = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9
        a, b = pairs_of_block(near, *(block.column(c).to_numpy() for c in ("part", "low", "high")))
        root = lowest_connected(ids, a, b)
        return pa.table({"a": root[root != ids], "b": ids[root != ids]})
    return run


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 40, rows: int = 8) -> DataFrame:
    """Groups of documents connected by near copies.

    Takes doc_id and text; rows with equal doc_id are one document.  Returns per row n_words, component_id (the smallest doc_id that
    it is connected with, or its own) and `kept`, whether that is its own.  Two documents are linked if their
    five-word shingles, counted with repeats, have a Jaccard similarity of at least `similarity`.  Documents
    without words and rows with a null doc_id are linked with nothing and kept.

    Documents with equal words are compared once for all.  Two others are compared if one of `bands` groups of
    `rows` signature values agrees, which misses about 1 in 1,500 pairs at a similarity of 0.8 and far
    fewer above.  In each such bucket all are first compared with the smallest doc_id.  The members of
    buckets that this leaves in several parts are then all compared with each other, in blocks
    that return what is connected and never pairs.
    """
    signed = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _sign(bands, rows), "doc_id long, n_words long, content long, bands array<long>"))
    full = signed.filter("n_words > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("content", "n_words").agg(F.min("doc_id").alias("rep"))
    leaders = full.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    members = leaders.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("_n")).filter("_n > 1")
    shared = cut_lineage(members.join(buckets.drop("_n"), ["band", "key"]))
    wanted = cut_lineage(shared.select("doc_id").distinct())
    elements = cut_lineage(marked(docs.select("doc_id", "text"), wanted, "doc_id")
                           .mapInArrow(_elements, "doc_id long, elements array<long>"))
    nodes = wanted.select(F.col("doc_id").alias("node_id"))
    stars = shared.filter("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = cut_lineage(_linked(stars, elements, similarity))
    ends = [F.col("a").alias("src"), F.col("b").alias("dst")]
    part = cut_lineage(connected_components(nodes, links.select(*ends)).select(F.col("node_id").alias("doc_id"), "component"))

    keys = ["band", "key"]
    placed = shared.join(part, "doc_id")
    parted = placed.groupBy(*keys).agg((F.min("component") < F.max("component")).alias("_parted")).filter("_parted")
    blocks = in_parts(placed.join(parted, keys).select(*keys, "doc_id"), keys, "doc_id", 500)
    more = cut_lineage(blocks.join(elements, "doc_id").groupBy(*keys, "low", "high")
                       .applyInArrow(_compare(similarity), "a long, b long").distinct())
    if not more.isEmpty():
        part = connected_components(nodes, links.union(more).select(*ends)).select(F.col("node_id").alias("doc_id"), "component")
    found = classes.join(part, classes["rep"] == part["doc_id"], "left").select(
        "content", "n_words", F.coalesce("component", "rep").alias("component_id"))
    grouped = full.join(found, ["content", "n_words"]).select("doc_id", "n_words", "component_id")
    alone = signed.filter("n_words = 0 OR doc_id IS NULL").select("doc_id", "n_words", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
