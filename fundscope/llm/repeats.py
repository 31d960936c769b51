"""Repeated word passages across documents, by a De Bruijn graph of word windows.

Each run of `length` words is an edge of the graph, from its first `length - 1` words to its last ones,
so the edges of a text follow each other.  A path without branches is a passage that stands the same way wherever
one of its edges does, so it needs one comparison, with the earliest document that holds it.

The graph is built in parts: an edge belongs to the word k-mer in it whose hash is lowest, a minimizer, and
neighbouring edges with the same one travel together as a stretch.  Only minimizers of several documents are looked at.
Where a minimizer has the same words around it everywhere, its stretch is a path already.  Elsewhere joins
find which edges branch and compact the others.  Paths end with their stretch.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import text_arrays as ta
from fundscope.llm.groups import marked


def _first_lowest(rank, width):
    """For each window of `width` values: the place of its smallest (the first one on ties)."""
    low = rank.copy()
    at = np.arange(len(rank))
    covered = 1
    while covered < width:  # doubling: each step joins two neighbouring windows
        step = min(covered, width - covered)
        later = low[step:] < low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.where(later, low[step:], low[:-step])
        covered += step
    return at


def _stretches(length, k, whole):
    def run(batches):
        for batch in ta.slices(batches):
            data, bounds = ta.utf8(batch.column("text"))
            starts, ends, doc = ta.word_spans(data, bounds)
            words = ta.span_hashes(data, starts, ends)
            ids = batch.column("doc_id").to_numpy()
            if len(words) < length:
                continue
            kmers = ta.window_hashes(words, k)
            windows = np.flatnonzero(ta.inside_one(doc, length))
            chosen = _first_lowest(kmers, length - k + 1)[windows]
            if not len(windows):
                continue
            # A stretch: neighbouring windows of one document with the same lowest k-mer.
            new = np.ones(len(windows), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(windows)))
            begin = windows[first]
            total = ta.running_hash(words)
            around = ta.hash_between(total, begin, begin + count + length - 1)
            base = [pa.array(kmers[chosen[first]].view(np.int64)), pa.array(ids[doc[begin]]), pa.array(around.view(np.int64))]
            if not whole:
                yield pa.RecordBatch.from_arrays(base, names=["node", "doc_id", "around"])
                continue
            content = ta.window_hashes(words, length)[windows].view(np.int64)
            own = np.searchsorted(doc, doc[begin])
            yield pa.RecordBatch.from_arrays(
                [*base, batch.column("_text").take(pa.array(doc[begin])), pa.array((begin - own).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(first, len(windows)), pa.int32()), pa.array(content))],
                names=["node", "doc_id", "around", "_text", "start", "windows"])
    return run


_STRETCH = "node long, doc_id long, around long"


def _paths(stretches: DataFrame) -> DataFrame:
    """Compact the edges that several documents hold into paths without branches.

    Takes distinct stretches: `around`, their edges in order (`windows`), the first place that holds them (_own) and
    the largest doc_id that does (_last).  Gives for each path in each stretch its first and last edge
    (_begin and _end, counted from 0) and the first place of all that holds the path (_from).
    """
    beside = lambda step: F.coalesce(F.get("windows", F.col("_at") + step), F.lit(0)).alias("before" if step < 0 else "after")
    edges = (stretches.select("around", "_own", "_last", "windows", F.posexplode("windows").alias("_at", "edge"))
             .select("around", "_last", "_at", "edge", beside(-1), beside(1),
                     F.struct("_own.doc_id", "_own._text", (F.col("_own.start") + F.col("_at")).alias("start")).alias("_place")))
    graph = cut_lineage(edges.groupBy("edge").agg(
        F.min("_place").alias("_from"), F.max("_last").alias("_last"),
        (F.min("before") == F.max("before")).alias("one_before"), (F.min("after") == F.max("after")).alias("one_after"))
        .filter("_from.doc_id < _last").drop("_last"))
    along = Window.partitionBy("around").orderBy("_at")
    follows = F.col("one_before") & F.lag("one_after").over(along) & (F.lag("_at").over(along) == F.col("_at") - 1)
    return (edges.select("around", "_at", "edge").join(graph, "edge")
            .withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_path", F.sum("_new").over(along))
            .groupBy("around", "_path").agg(F.min("_at").alias("_begin"), F.max("_at").alias("_end"), F.min("_from").alias("_from"))
            .drop("_path"))


def repeated_spans(docs: DataFrame, length: int = 50, k: int = 10) -> DataFrame:
    """Where the words of each document seem to stand in an earlier document too, judged by hashes.

    Each row names a document (doc_id and _text, the text's xxhash64, which tells rows with equal doc_id apart), one
    with a smaller doc_id (_source, _source_text) and one of its blocks of words (_block).  `spans` holds (first, last,
    at): the runs of `length` words starting at the words first to last equal those that start at word `at` of the block
    and after it.  Documents without any are left out, as are rows with a null doc_id.
    """
    texts = _texts(docs)
    brief = texts.select("doc_id", "text").mapInArrow(_stretches(length, k, False), _STRETCH)
    nodes = cut_lineage(brief.groupBy("node").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"),
        (F.min("around") != F.max("around")).alias("branches")).filter("_first < _last").drop("_last"))
    # Only documents with a shared k-mer are read again for their windows.
    holders = marked(brief, nodes, "node").select("doc_id").distinct()
    edges = marked(texts, holders, "doc_id").mapInArrow(_stretches(length, k, True), _STRETCH + ", _text long, start int, windows array<long>")
    shared = cut_lineage(marked(edges, nodes, "node").join(nodes, "node").withColumns({
        "last": F.col("start") + F.size("windows") - 1, "windows": F.when(F.col("branches"), F.col("windows"))}))
    place = F.struct("doc_id", "_text", "start")
    settled = shared.filter("NOT branches")
    origins = cut_lineage(settled.filter("doc_id = _first").groupBy("node").agg(F.min(place).alias("_from")))
    whole = (settled.filter("doc_id > _first").join(origins, "node")
             .select("doc_id", "_text", F.col("start").alias("first"), "last", "_from"))
    # Stretches with equal words give the graph their edges once.
    branching = shared.filter("branches")
    kinds = branching.groupBy("around").agg(F.min(place).alias("_own"), F.max("doc_id").alias("_last"), F.first("windows").alias("windows"))
    found = (branching.select("around", "doc_id", "_text", "start").join(cut_lineage(_paths(kinds)), "around")
             .filter("doc_id > _from.doc_id")
             .select("doc_id", "_text", (F.col("start") + F.col("_begin")).alias("first"), (F.col("start") + F.col("_end")).alias("last"), "_from"))
    begin = F.col("_from.start")
    return (whole.unionByName(found)
            .groupBy("doc_id", "_text", F.col("_from.doc_id").alias("_source"), F.col("_from._text").alias("_source_text"),
                     F.floor(begin / _BLOCK).cast("int").alias("_block"))
            .agg(F.collect_list(F.struct("first", "last", (begin % _BLOCK).alias("at"))).alias("spans")))


_BLOCK = 128
_PLACE = ["_source", "_source_text", "_block"]


def _texts(docs):
    return docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("_text"))


def _blocks(length):
    """Cut texts into blocks of words, each long enough to hold all words of a stretch that starts in it."""
    def run(batches):
        for batch in ta.slices(batches):
            which, block, words = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                for b in range(0, len(own), _BLOCK):
                    which.append(i)
                    block.append(b // _BLOCK)
                    words.append(b" ".join(own[b:b + _BLOCK + 2 * length]))
            which = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(which), batch.column("_text").take(which), pa.array(block, pa.int32()),
                 pa.array(words, pa.binary())], names=[*_PLACE, "words"])
    return run


def _with_words(docs, spans, length):
    """doc_id, _text and all spans of the document, with the words of the blocks that they point to."""
    place = F.xxhash64(*_PLACE)
    sources = marked(_texts(docs), spans.select(F.col("_source").alias("doc_id")), "doc_id")
    blocks = sources.mapInArrow(_blocks(length), "_source long, _source_text long, _block int, words binary")
    # Rows that repeat id and text give each block once.
    blocks = cut_lineage(marked(blocks.withColumn("_place", place), spans.select(place.alias("_place")), "_place")
                         .drop("_place").dropDuplicates(_PLACE))
    return spans.join(blocks, _PLACE).groupBy("doc_id", "_text").agg(F.collect_list(F.struct("spans", "words")).alias("spans"))


def _confirmed(found, texts, length):
    """Text, first and last window of the spans whose words equal those of the source, word by word."""
    rows = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
    groups = found.flatten()
    spans = groups.field("spans")
    ends = np.cumsum(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).tolist()
    first, last, at = (spans.flatten().field(c).to_pylist() for c in ("first", "last", "at"))
    out, row, own, a = [], -1, [], 0
    for i, words, b in zip(rows.tolist(), groups.field("words").to_pylist(), ends):
        if i != row:
            row, own = i, texts[i].as_py().encode().split()
        words = words.split()
        for f, z, s in zip(first[a:b], last[a:b], at[a:b]):
            if own[f:z + length] == words[s:s + z - f + length]:
                out.append((i, f, z))
            else:
                out += [(i, w, w) for w in range(f, z + 1) if own[w:w + length] == words[s + w - f:s + w - f + length]]
        a = b
    return np.array(out, np.int64).reshape(-1, 3).T


def _strip(length, with_text):
    def run(batches):
        for batch in ta.slices(batches):
            # A line feed after each text, so that every word has a byte between it and the next.
            data, bounds = ta.utf8(pc.binary_join_element_wise(pc.fill_null(batch.column("text"), ""), "", "\n"))
            starts, ends, doc = ta.word_spans(data, bounds)
            n = batch.num_rows
            total = np.bincount(doc, minlength=n)
            own = np.cumsum(total) - total
            edge = np.zeros(len(starts) + 1, np.int64)
            which, first, last = _confirmed(batch.column("spans"), batch.column("text"), length)
            np.add.at(edge, own[which] + first, 1)
            np.add.at(edge, own[which] + last + length, -1)
            gone = np.cumsum(edge)[:-1] > 0
            removed = np.bincount(doc[gone], minlength=n)
            # Kept words joined by one space: each keeps its bytes and the one after it.
            raw = data.copy()
            raw[ends] = 32
            keep = np.zeros(len(raw) + 1, np.int8)
            keep[starts[~gone]] += 1
            keep[ends[~gone] + 1] -= 1
            mask = np.cumsum(keep, dtype=np.int8)[:-1] > 0
            clean = raw[mask].tobytes()
            size = np.bincount(doc[~gone], (ends - starts + 1)[~gone], n).astype(np.int64)
            stop = np.cumsum(size)
            texts = [clean[a:max(a, b - 1)] for a, b in zip((stop - size).tolist(), stop.tolist())]
            names = [c for c in batch.schema.names if c not in ("text", "spans")]
            out = {c: batch.column(c) for c in names} | {"n_words": pa.array(total), "n_removed": pa.array(removed)}
            if with_text:
                old = batch.column("text")
                out["text"] = pa.array([texts[i].decode() if r else old[i].as_py() for i, r in enumerate(removed.tolist())], pa.string())
            else:
                out["kept_sha256"] = pa.array([hashlib.sha256(t).hexdigest() for t in texts])
            yield pa.RecordBatch.from_pydict(out)
    return run


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """Remove every word inside a run of `length` words that also starts in a document with a smaller doc_id.

    Takes doc_id, text and any other columns, which are passed through unless named like an added one.  Rows
    with a null doc_id neither lose words nor cost others any; nor do rows with equal doc_id among themselves.  Adds n_words and n_removed
    and gives either `text` (as it was if nothing was removed, else the kept words joined by spaces) or,
    without `with_text`, kept_sha256: the SHA-256 of the kept words joined by spaces.  Runs are judged on
    the texts as given, not on what is left of them.  A null text has no words.  Hashes only find where to look:
    words go only if they equal the earlier document's, word by word.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256", "spans", "_text")
    spans = cut_lineage(repeated_spans(docs, length))
    worded = _with_words(docs, spans, length)
    none = F.lit(None).cast(worded.schema["spans"].dataType)
    rows = (marked(docs, spans, "doc_id").withColumn("_text", F.xxhash64("text"))
            .join(worded, ["doc_id", "_text"], "left").select(*docs.columns, "spans")
            .unionByName(marked(docs, spans, "doc_id", among=False).withColumn("spans", none)))
    last = "text string" if with_text else "kept_sha256 string"
    return rows.mapInArrow(_strip(length, with_text), ta.extended(docs, f"n_words long, n_removed long, {last}", ("text",)))
