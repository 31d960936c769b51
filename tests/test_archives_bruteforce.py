"""Archive audit and CSV loading against a plain-Python reading of the same archives."""

import csv
import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

import pytest

from fundscope.operators import ingest
from fundscope.sources import archives as arc
from fundscope.sources.tables import read_table
from helpers import folder


def escapes(name):
    depth = 0
    for seg in name.split("/"):
        depth += -1 if seg == ".." else 0 if seg in (".", "") else 1
        if depth < 0:
            return True
    return depth == 0


def plain_records(content):
    """(entry, record_no, values by header name, n_fields, n_header) of each CSV record."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if not info.filename.endswith(".csv"):
                continue
            text = z.read(info).decode("utf-8", errors="replace")
            if text.startswith("\ufeff"):
                text = text[1:]
            rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
            header = [h.strip() for h in rows[0]]
            for no, rec in enumerate(rows[1:], start=1):
                named = {}
                for h, v in zip(header, rec):
                    named.setdefault(h, v)
                yield info.filename, no, named, len(rec), len(header)


def amount(text):
    if not re.fullmatch(r"-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?", text):
        raise ValueError(text)
    return Decimal(text.replace(".", "").replace(",", ".")).quantize(Decimal("0.01"))


def day(text):
    if not re.fullmatch(r"\d{8}", text):
        raise ValueError(text)
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_load_and_rejects_match_plain_python(spark, data):
    archives = read_table(spark, folder(data), "archives")
    rows = archives.select("path", "content").collect()
    audit = {r.path: r for r in arc.archive_audit(archives).collect()}
    loaded, rejected = {}, {}
    for path, content in rows:
        try:
            names = [i.filename for i in zipfile.ZipFile(io.BytesIO(content)).infolist()]
        except (zipfile.BadZipFile, ValueError, OSError):
            names = None
        assert audit[path].accepted == (names is not None and not any(map(escapes, names)))
        if not audit[path].accepted:
            continue
        for entry, no, named, n_fields, n_header in plain_records(content):
            key = (path, entry, no)
            get = {h.strip(): (v.strip() or None) for h, v in named.items()}
            pid = get.get("PROJECT_CODE")
            reason = None
            if n_fields != n_header:
                reason = "field_count"
            elif pid is None:
                reason = "missing_id"
            else:
                try:
                    funding = [amount(get[c]) if get.get(c) else None
                               for c in ("PUBLIC_FUNDING", "NET_PUBLIC_FUNDING", "PUBLIC_SAVINGS", "PAYMENTS")]
                except (ValueError, ArithmeticError):
                    reason = "bad_amount"
                if reason is None:
                    try:
                        start = day(get["START_DATE"]) if get.get("START_DATE") else None
                        for c, v in get.items():
                            if c.endswith(("_START", "_END")) and v:
                                day(v)
                    except ValueError:
                        reason = "bad_date"
            if reason:
                rejected[key] = reason
            else:
                loaded[key] = (pid, get.get("TITLE"), start, funding[0], funding[3])
    got_loaded = {(r.path, r.entry, r.record_no): (r.project_id, r.title, r.start_date, r.public_funding, r.payments)
                  for r in ingest.project_load(archives).collect()}
    got_rejected = {(r.path, r.entry, r.record_no): r.reason for r in ingest.project_rejects(archives).collect()}
    assert got_rejected == rejected
    assert got_loaded == loaded


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_lines_match_plain_python(spark, data):
    archives = read_table(spark, folder(data), "archives")
    accepted = {r.path for r in arc.archive_audit(archives).collect() if r.accepted}
    expected = {}
    for path, content in archives.select("path", "content").collect():
        if path not in accepted:
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                if info.filename.endswith("/"):
                    continue
                data_bytes = z.read(info)
                pieces = data_bytes.split(b"\n")
                if data_bytes.endswith(b"\n"):
                    pieces = pieces[:-1]
                for no, raw in enumerate(pieces, start=1):
                    text = (raw[:-1] if raw.endswith(b"\r") else raw).decode("utf-8", errors="replace")
                    if no == 1:
                        text = text.removeprefix("\ufeff")
                    expected[(path, info.filename, no)] = text
    got = {(r.path, r.entry, r.line_no): r.line for r in arc.archive_explode(archives).collect()}
    assert got == expected
