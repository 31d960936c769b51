"""Small DataFrames built by the tests."""

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

from fundscope import schema

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """Folder of one set of test tables."""
    return os.path.join(DATA_DIR, name)


def projects(spark, rows):
    """Project rows given as dicts; missing columns are NULL."""
    base = {c: None for c in schema.PROJECT_COLUMNS}
    base["extracted_at"] = dt.datetime(2024, 6, 30)
    base["loaded_at"] = dt.datetime(2024, 7, 1)
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[c] for c in schema.PROJECT_COLUMNS))
    return spark.createDataFrame(data, schema.PROJECTS)


def d(text):
    return dt.date.fromisoformat(text)


def money(text):
    return Decimal(text)


def zip_bytes(entries):
    """A ZIP archive holding {name: bytes}; names ending in '/' are folders."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries.items():
            z.writestr(zipfile.ZipInfo(name), data)
    return buf.getvalue()


def shuffled_rows(df):
    """Rows that each exchange of the query writes, the last exchange first; runs the query without adaptive changes."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ran = df.select("*")
        ran.collect()
        plans, written = [ran._jdf.queryExecution().executedPlan()], []
        while plans:
            plan = plans.pop(0)
            if plan.nodeName() == "Exchange":
                written.append(plan.metrics().apply("shuffleRecordsWritten").value())
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        return written
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
