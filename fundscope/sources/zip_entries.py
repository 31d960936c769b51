"""Archives unpacked in one pass, whatever their size.

An archive given by path is never read whole: one job lists the entries of every archive, and then each
entry is opened at its own position and streamed by a task of its own.  Archives that come as rows
with their content are unpacked where they are.

Both give one row per CSV record and, so that the audit needs no second pass, one row per entry that says whether
it could be read to its end.
"""

import csv
import io
import re
import struct
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.functions.portable import ship_by_value
from fundscope.sources import files
from fundscope.sources.archives import LONE_RETURN, RETURN_MARK, column_for_header, unsafe_entry

ship_by_value(__name__)

BATCH_ROWS, BATCH_CHARACTERS = 5000, 1 << 24
PIECE = 1 << 20
MOST_TASKS = 10_000
DAMAGED = (zipfile.BadZipFile, zlib.error, ValueError, EOFError, RuntimeError, struct.error)

UNPACKED = ("source_url string, path string, entry string, record_no int, n_fields int, n_header int, "
            "fields array<string>, n_bytes long, whole boolean")
_UNPACKED = pa.schema([
    ("source_url", pa.string()), ("path", pa.string()), ("entry", pa.string()), ("record_no", pa.int32()),
    ("n_fields", pa.int32()), ("n_header", pa.int32()), ("fields", pa.list_(pa.string())), ("n_bytes", pa.int64()),
    ("whole", pa.bool_())])
ENTRIES = ("source_url string, path string, entry string, whole boolean, n_bytes long, packed long, offset long, "
           "crc long, method int")
_ENTRIES = pa.schema([
    ("source_url", pa.string()), ("path", pa.string()), ("entry", pa.string()), ("whole", pa.bool_()),
    ("n_bytes", pa.int64()), ("packed", pa.int64()), ("offset", pa.int64()), ("crc", pa.int64()), ("method", pa.int32())])


def _batches(rows, schema, characters=lambda row: 0):
    """Gather rows into record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += characters(row)
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows, schema):
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def csv_records(stream, columns):
    """record_no, n_fields, n_header and the trimmed values of `columns` (None if missing or empty) of each record."""
    csv.field_size_limit(1 << 31)
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="\n")
    # The csv module takes a lone carriage return for a line end; here it is text.
    lines = (LONE_RETURN.sub(RETURN_MARK, line) for line in text)
    header, no = None, 0
    for record in csv.reader(lines, delimiter=";", quotechar='"', doublequote=True):
        if not record:
            continue
        if header is None:
            header = [column_for_header(h.replace(RETURN_MARK, "\r")) for h in record]
            places = [header.index(c) if c in header else len(header) for c in columns]
            continue
        no += 1
        values = [record[i].replace(RETURN_MARK, "\r").strip() if i < min(len(record), len(header)) else "" for i in places]
        yield no, len(record), len(header), [v or None for v in values]


def _entry_rows(source, path, entry, n_bytes, open_entry, columns):
    """The records of a CSV entry, and in any case a last row for the entry itself."""
    try:
        with open_entry() as stream:
            if entry.endswith(".csv"):
                for record in csv_records(stream, columns):
                    yield source, path, entry, *record, None, None
            else:
                while stream.read(PIECE):  # the checksum is compared at the end
                    pass
        whole = True
    except DAMAGED:
        whole = False
    yield source, path, entry, None, None, None, None, n_bytes, whole


def _characters(row):
    return sum(len(v) for v in row[6] or () if v)


def _unpack_contents(columns):
    def rows(batches):
        for batch in batches:
            for source, path, content in zip(*(batch.column(c) for c in ("source_url", "path", "content"))):
                source, path, content = source.as_py(), path.as_py(), content.as_buffer() if content.is_valid else b""
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(content))
                except DAMAGED:
                    yield source, path, None, None, None, None, None, None, False
                    continue
                for info in archive.infolist():
                    yield from _entry_rows(source, path, info.filename, info.file_size, lambda: archive.open(info), columns)
                if not archive.infolist():
                    yield source, path, None, None, None, None, None, None, True
    return lambda batches: _batches(rows(batches), _UNPACKED, _characters)


def _list(batches):
    def rows():
        for batch in batches:
            for source, path in zip(batch.column("source_url").to_pylist(), batch.column("path").to_pylist()):
                with files.open_at(path) as f:
                    try:
                        found = zipfile.ZipFile(f).infolist()
                    except DAMAGED:
                        yield source, path, None, False, None, None, None, None, None
                        continue
                for e in found:
                    yield (source, path, e.filename, not e.flag_bits & 1, e.file_size, e.compress_size, e.header_offset,
                           e.CRC, e.compress_type)
                if not found:
                    yield source, path, None, True, None, None, None, None, None
    return _batches(rows(), _ENTRIES)


def list_entries(archives: DataFrame) -> DataFrame:
    """One row per entry of each archive (source_url, path): its name, sizes and place, and whether it can be read.

    Only an archive's directory is read.  An archive that is no ZIP file or has no entries gives one row without entry.
    """
    return archives.select("source_url", "path").mapInArrow(_list, ENTRIES)


def _opened(row):
    """The unpacked bytes of an entry, read from its own place in the archive."""
    f = files.open_at(row["path"])
    f.seek(row["offset"])
    head = f.read(30)
    if head[:4] != b"PK\x03\x04":
        raise zipfile.BadZipFile("no entry here")
    f.seek(sum(struct.unpack("<HH", head[26:30])), io.SEEK_CUR)
    info = zipfile.ZipInfo(row["entry"])
    info.file_size, info.compress_size, info.CRC, info.compress_type = (row[c] for c in ("n_bytes", "packed", "crc", "method"))
    return zipfile.ZipExtFile(f, "r", info, close_fileobj=True)


def _unpack_entries(columns):
    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["entry"] is None or not row["whole"]:
                    yield row["source_url"], row["path"], row["entry"], None, None, None, None, row["n_bytes"], row["whole"]
                else:
                    yield from _entry_rows(row["source_url"], row["path"], row["entry"], row["n_bytes"],
                                           lambda: _opened(row), columns)
    return lambda batches: _batches(rows(batches), _UNPACKED, _characters)


def unpack(archives: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack archives (source_url, path and, if they come as rows, content).

    One row per record of each '.csv' entry: record_no, n_fields, n_header and `fields`, the values of `columns`.
    After them one row per entry without record_no: n_bytes (unpacked) and `whole`, false if it is damaged.
    A task holds one record at a time and a bounded batch, never an entry.
    """
    if "content" in archives.columns:
        return archives.select("source_url", "path", "content").mapInArrow(_unpack_contents(columns), UNPACKED)
    entries = cut_lineage(list_entries(archives))
    return entries.repartition(max(1, min(entries.count(), MOST_TASKS))).mapInArrow(_unpack_entries(columns), UNPACKED)


def audit(unpacked: DataFrame) -> DataFrame:
    """source_url, path, n_entries, n_unsafe and accepted of each unpacked archive.

    An archive with a damaged entry counts as unreadable: it has no entries and is rejected.
    """
    whole = F.bool_and("whole")
    count = lambda c: F.when(whole, c).otherwise(0).cast("long")
    unsafe = F.count_if(F.col("entry").isNotNull() & unsafe_entry(F.col("entry")))
    return (unpacked.filter("record_no IS NULL").groupBy("source_url", "path")
            .agg(count(F.count("entry")).alias("n_entries"), count(unsafe).alias("n_unsafe"), (whole & (unsafe == 0)).alias("accepted")))
