"""Landed ZIP archives: entry listing, safety audit, line unpacking and CSV headers.

Python runs only what Spark has no codec for: reading the ZIP directory,
and decompressing entries, inside Arrow-batched pandas functions.  Output is
yielded in bounded chunks, so one large archive never builds one huge batch.
The entry-safety rule is a Spark expression.
"""

import io
import re
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from fundscope.functions.portable import ship_by_value

ship_by_value(__name__)

CHUNK_ROWS = 5000


def _names(content):
    if content is None or len(content) == 0:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            # Reads every entry, so that a damaged one can't stop a load later.
            return None if z.testzip() else [i.filename for i in z.infolist()]
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError):
        return None


@pandas_udf(T.ArrayType(T.StringType()))
def zip_entry_names(content: pd.Series) -> pd.Series:
    """Names of all entries (folders included) of each ZIP; NULL when not a readable ZIP or when an entry is damaged."""
    return content.map(_names)


def _step(segment: Column) -> Column:
    return F.when(segment == "..", -1).when((segment == ".") | (segment == ""), 0).otherwise(1)


def unsafe_entry(name: Column) -> Column:
    """An entry escapes the target folder when walking its '/'-separated segments from
    depth 0 ('..' up, '.' and '' stay, anything else down) ever goes below 0 or ends at 0."""
    return F.aggregate(
        F.split(name, "/"),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("neg")),
        lambda acc, s: F.struct((acc["d"] + _step(s)).alias("d"),
                                (acc["neg"] | ((acc["d"] + _step(s)) < 0)).alias("neg")),
        lambda acc: acc["neg"] | (acc["d"] == 0))


def with_audit(archives: DataFrame) -> DataFrame:
    """Add n_entries, n_unsafe and accepted to each archive row (no join, one pass)."""
    names = zip_entry_names(F.col("content"))
    return (archives.withColumn("_names", names)
            .withColumn("n_entries", F.coalesce(F.size("_names"), F.lit(0)).cast("bigint"))
            .withColumn("n_unsafe", F.coalesce(
                F.size(F.filter("_names", unsafe_entry)), F.lit(0)).cast("bigint"))
            .withColumn("accepted", F.col("_names").isNotNull() & (F.col("n_unsafe") == 0))
            .drop("_names"))


def archive_audit(archives: DataFrame) -> DataFrame:
    return with_audit(archives).select("path", "n_entries", "n_unsafe", "accepted")


def accepted_archives(archives: DataFrame) -> DataFrame:
    return with_audit(archives).filter("accepted").drop("n_entries", "n_unsafe", "accepted")


# ---- unpacking to physical lines -------------------------------------------------------

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("entry", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def _lines(z, entry):
    with z.open(entry) as raw:
        for no, data in enumerate(raw, start=1):
            if data.endswith(b"\n"):
                data = data[:-1]
                if data.endswith(b"\r"):
                    data = data[:-1]
            text = data.decode("utf-8", errors="replace")
            if no == 1 and text.startswith("\ufeff"):
                text = text[1:]
            yield no, text


def explode_lines(batches):
    out = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for info in z.infolist():
                    if info.filename.endswith("/"):
                        continue
                    for no, text in _lines(z, info):
                        out.append((path, info.filename, no, text))
                        if len(out) >= CHUNK_ROWS:
                            yield pd.DataFrame(out, columns=LINE_SCHEMA.fieldNames())
                            out = []
    if out:
        yield pd.DataFrame(out, columns=LINE_SCHEMA.fieldNames())


def archive_explode(archives: DataFrame) -> DataFrame:
    """One row per physical line of every file entry of accepted archives."""
    return (accepted_archives(archives).select("path", "content")
            .mapInPandas(explode_lines, LINE_SCHEMA))


# ---- CSV records -------------------------------------------------------------------------

LONE_RETURN = re.compile(r"\r(?!\n)")
RETURN_MARK = "\U0010ffff"  # a code point that no text may hold

# Header names that do not map to a column by lower-casing.
HEADER_RENAMES = {
    "PROJECT_CODE": "project_id",
    "BENEFICIARY_FORM": "beneficiary_legal_form",
    "IMPLEMENTER_FORM": "implementer_legal_form",
}


def column_for_header(name: str) -> str:
    name = name.strip()
    return HEADER_RENAMES.get(name, name.lower())
