"""Packing tokenised documents into sequences of a fixed length.

Each task packs its own documents as it reads them, holding a fixed number of open
sequences, so packing needs no shuffle and its memory does not grow with the input.
"""

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundscope.llm import text_arrays as ta

# How byte-level BPE parts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class OpenSequences:
    """Best fit over at most `limit` open sequences.

    Bit f of `spaces` is set while some open sequence has f free places, so the tightest
    fit is the lowest set bit from the wanted length on, and the fullest is the lowest of all.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.waiting = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.waiting[space].pop()
        if not self.waiting[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset in it."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            found = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, found = self.capacity, self.made
            self.made += 1
        if space > length:
            self.waiting[space - length].append(found)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return found, self.capacity - space


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all of `most` tokens, save that the first may be shorter."""
    first = length % most or min(length, most)
    return [(0, first), *((at, most) for at in range(first, length, most))]


def _encoder(ranks: bytes, special: dict):
    import tiktoken
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)


# White space this long would exceed the stack of the pattern matcher.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{20000,}")


def token_ids(encoder, text: str, special) -> list[int]:
    """The encoder's ids for any text: long runs of white space are merged on their own.

    As in SPLIT, the last space of a run belongs to what follows it, if anything does.
    """
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        last = run.end() == len(text) or text.startswith(tuple(special), run.end())
        end = run.end() if last else run.end() - 1
        ids += encoder.encode(text[start:run.start()], allowed_special="all") + encoder._encode_single_piece(text[run.start():end])
        start = end
    return ids + encoder.encode(text[start:], allowed_special="all")


def _pack(ranks, special, end, capacity, limit, with_ids):
    def pack(batches):
        encoder = _encoder(ranks.value, special)
        bins = OpenSequences(capacity, limit)
        base = TaskContext.get().partitionId() << 36
        for batch in ta.slices(batches):
            pieces = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*token_ids(encoder, text or "", special), end], np.uint32)
                pieces += [(size, doc, i, at, ids[at:at + size]) for i, (at, size) in enumerate(cut(len(ids), capacity))]
            pieces.sort(key=lambda p: -p[0])  # long pieces first leave fewer gaps
            places = [bins.place(p[0]) for p in pieces]
            length, doc, piece, start, ids = zip(*pieces)
            columns = {
                "doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                "sequence_id": pa.array([base + s for s, _ in places], pa.int64()),
                "offset": pa.array([o for _, o in places], pa.int64())}
            if with_ids:
                columns["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
    return pack


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, open_sequences: int = 4096, end: int = 0,
                   special={"<|endoftext|>": 50256}, with_ids: bool = True) -> DataFrame:
    """Tokenise `text`, add token `end` and pack the documents into sequences of at most `length` tokens.

    `ranks_file` holds the tokenizer's merge ranks, one base64 token and rank a line; the strings
    in `special` become their ids.  Only documents longer than `length` are cut.  Returns a row per
    piece: doc_id, piece (from 0), start (the document's tokens before it), length, ids_crc32 (of its
    ids as little-endian 32-bit integers), sequence_id, offset (its place there, without gaps) and,
    if `with_ids`, ids.  A null text counts as empty and gives one piece holding `end`.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return (docs.select("doc_id", "text").mapInArrow(
        _pack(ranks, special, end, length, open_sequences, with_ids), schema + ", ids array<int>" * with_ids))
