"""Fill-in-the-middle training texts: prefix, middle and suffix put into another order, and back.

Parts change places inside one byte array: reversing each of two neighbouring blocks and then
both together exchanges them.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundscope.llm import text_arrays as ta

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange data[start:cut] and data[cut:end] in place."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearranged(text: bytes, cut: int, other: int, suffix_first: bool) -> bytearray:
    """The text with sentinels: prefix, suffix and middle, or suffix, prefix and middle."""
    data = bytearray(text)
    data[other:other] = SUFFIX
    data[cut:cut] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = cut + len(PREFIX), other + len(PREFIX + MIDDLE)
    exchange(data, 0 if suffix_first else middle, suffix, len(data))
    return data


def restored(output: bytes, form: str) -> bytearray:
    """The text that an output of this form was made from."""
    data = bytearray(output)
    if form == "plain":
        return data
    # From the output's own order back to prefix, middle, suffix.
    if form == "spm":
        exchange(data, 0, data.index(PREFIX), len(data))
    else:
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return data


def _texts(values: list) -> pa.Array:
    return pa.array([bytes(v) for v in values], pa.binary()).cast(pa.string())


def _rearrange(seed: str, moved: int, suffix_first: int):
    def run(batches):
        for batch in ta.slices(batches):
            data, bounds = ta.utf8(batch.column("text"))
            letter = _LETTER[data]
            begins = np.where(letter, True, (data & 0xC0) != 0x80)  # the first byte of each character
            starts = begins.copy()
            starts[1:] &= ~(letter[1:] & letter[:-1])
            starts[bounds[:-1][np.diff(bounds) > 0]] = True
            units, characters = np.flatnonzero(starts), np.concatenate([[0], np.cumsum(begins)])
            first = np.searchsorted(units, bounds)
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                low, high, n = bounds[i], bounds[i + 1], int(first[i + 1] - first[i])
                text = data[low:high].tobytes()
                draw = sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
                a, b, share, order = (int(draw[k:k + 8], 16) for k in (0, 8, 16, 24))
                if not text or share % 100 >= moved or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                cut, other = (int(units[first[i] + k]) if k < n else int(high) for k in sorted((a % (n + 1), b % (n + 1))))
                form = "spm" if order % 100 < suffix_first else "psm"
                rows.append((n, form, int(characters[cut] - characters[low]), int(characters[other] - characters[cut]),
                             rearranged(text, cut - int(low), other - int(low), form == "spm")))
            n, form, prefix, middle, text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), _texts(text)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def _restore(batches):
    for batch in ta.slices(batches, "output"):
        texts = [restored((t or "").encode(), form) for t, form in zip(
            batch.column("output").to_pylist(), batch.column("form").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, _texts(texts)], names=[*batch.schema.names, "text"])


def rearrange_middle(docs: DataFrame, seed: str = "1", moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """Turn texts into fill-in-the-middle examples.

    Takes doc_id and text.  A text is cut at two random places between its units, which are runs of the letters
    A to Z in either case and single other characters.  `moved` percent of the texts become
    `<P>`prefix`<S>`suffix`<M>`middle (form psm) or, of these, `suffix_first` percent `<S>`suffix`<P>`prefix`<M>`middle
    (spm).  The others, empty texts and those that hold a sentinel stay as they are (plain).

    Returns doc_id, n (units), form, prefix_chars and middle_chars (characters; null if plain) and output.  A null text
    counts as empty.  All choices follow from `seed` and doc_id, so a rerun and a repeated row give the same.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rearrange(seed, moved, suffix_first),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add `text`, the text that each example's `output` and `form` were made from."""
    return examples.mapInArrow(_restore, ta.extended(examples, "text string"))
