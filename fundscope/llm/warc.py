"""WARC archives compressed with Zstandard, one frame per record.

An archive may begin with a skippable frame that holds the compression dictionary of all
its records.  Archives are rows with a `path` and binary `content`, as Spark's
`binaryFile` source gives them for `.warc.zst` files.
"""

import hashlib
import struct

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.groups import marked

_DICTIONARY = 0x184D2A5D
_FRAME = b"\x28\xb5\x2f\xfd"
_ID = "urn:page:"
_FEED = 1 << 16


def find_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add payload_digest (SHA-256 of the UTF-8 html; null counts as empty) and refers_to.

    Of pages with equal html of at least `least_bytes` bytes, all but that with the smallest page_id refer to it.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.sha2(body, 256).alias("payload_digest"))
    first = (pages.select("page_id", F.sha2(body, 256).alias("payload_digest"), F.octet_length(body).alias("_size"))
             .filter(F.col("_size") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    refers = F.when(F.col("page_id") != F.col("_first"), F.col("_first"))
    return (marked(rows, first, "payload_digest").join(first, "payload_digest", "left")
            .select(*rows.columns, refers.alias("refers_to"))
            .unionByName(marked(rows, first, "payload_digest", among=False)
                         .withColumn("refers_to", F.lit(None).cast("long"))))


def _record(page_id, url, html, digest, refers_to, date) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{page_id}>", f"WARC-Date: {date}",
             "WARC-Target-URI: " + "".join((url or "").split()), f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes]) -> bytes:
    """One archive, with a dictionary trained on some of its records if there are enough."""
    samples = [r[:1 << 14] for r in records[::max(1, len(records) // 200)]]
    try:
        dictionary = zstandard.train_dictionary(1 << 15, samples)
    except zstandard.ZstdError:  # too few or too short samples
        return b"".join(map(zstandard.ZstdCompressor().compress, records))
    raw = dictionary.as_bytes()
    press = zstandard.ZstdCompressor(dict_data=dictionary)
    return struct.pack("<II", _DICTIONARY, len(raw)) + raw + b"".join(map(press.compress, records))


def _write(date, archive_bytes):
    def write(batches):
        part, made, records, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                records.append(_record(*(batch.column(c)[i].as_py() for c in
                                         ("page_id", "url", "html", "payload_digest", "refers_to")), date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"path": [f"{part:05}-{made:05}.warc.zst"], "content": [_archive(records)]})
                    made, records, size = made + 1, [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"path": [f"{part:05}-{made:05}.warc.zst"], "content": [_archive(records)]})
    return write


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 16 << 20) -> DataFrame:
    """Archives (path, content) with a record for each row of `find_revisits`; `date` is the fetch time recorded.

    An archive is closed once its records reach `archive_bytes` before compression.
    """
    return pages.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(
        _write(date, archive_bytes), "path string, content binary")


def frames(content: bytes):
    """The decompressed frames of an archive; raises ZstdError at a damaged or cut one."""
    view, at, dictionary = memoryview(content), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if magic == _DICTIONARY and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == _FRAME:  # the dictionary may itself be compressed
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not reader.eof:
            piece = view[at:at + _FEED]
            if not len(piece):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Headers (lower-case names) and block of one record; raises ValueError if it breaks the format."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"malformed header line {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"no {name}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from content-length")
    return headers | {"block": rest[:-4]}


def _read_record(record: bytes, with_payload: bool) -> dict:
    r = parse_record(record)
    head, _, payload = r["block"].partition(b"\r\n\r\n")
    sizes = [x.split(b":", 1)[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    size = int(sizes[0]) if sizes else len(payload)
    digest = r.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if r["warc-type"] == "response":
        found = hashlib.sha256(payload).hexdigest()
        if len(payload) != size or digest not in (None, found):
            raise ValueError("the payload differs from its recorded length or digest")
        digest = found
    return {"record_type": r["warc-type"], "record_id": r["warc-record-id"].strip("<>"), "url": r.get("warc-target-uri"),
            "refers_to": r["warc-refers-to"].strip("<>") if "warc-refers-to" in r else None,
            "payload_bytes": size, "payload_digest": digest,
            "payload": payload if with_payload and r["warc-type"] == "response" else None, "error": None}


_FIELDS = {"path": "string", "record": "int", "record_type": "string", "record_id": "string", "url": "string",
           "refers_to": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary", "error": "string"}
_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _read(with_payload):
    schema = pa.schema([(k, _TYPES[v]) for k, v in _FIELDS.items()])

    def rows(path, content):
        i = -1
        try:
            for i, record in enumerate(frames(content or b"")):
                try:
                    yield {"path": path, "record": i} | _read_record(record, with_payload)
                except ValueError as e:
                    yield {"path": path, "record": i, "error": str(e)}
        except zstandard.ZstdError as e:  # without this frame's end the next can't be found
            yield {"path": path, "record": i + 1, "error": str(e)}

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found, size = [], 0
                for row in rows(path.as_py(), content.as_py()):
                    found.append(row)
                    size += len(row.get("payload") or b"") + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=schema)
    return read


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives (path, content): its type, id, address, payload and what it refers to.

    payload_bytes and payload_digest are those of the full payload, also for revisits, whose payload is null.  A record
    whose headers, lengths or digest are wrong gives a row with `error`; so does a damaged frame, which
    ends its archive.  An empty archive gives no row.
    """
    return archives.select("path", "content").mapInArrow(_read(with_payload), ", ".join(f"{k} {v}" for k, v in _FIELDS.items()))
