"""Version probes (HEAD) and archive downloads for source URLs, run inside Spark tasks.

Requests are spread over a set number of tasks by URL hash, each with a timeout.
`file:` URLs are served from the file system (modification time as Last-Modified).
A row may name a `location`, such as a mirror, to ask instead of its URL.
A download is staged under a temporary name and then published by moving it to a path
keyed by source, version and content, so a retried or repeated fetch adds no second copy.
"""

import datetime as dt
import email.utils
import hashlib
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.portable import ship_by_value
from fundscope.sources.files import file_system

ship_by_value(__name__)

TASKS = 32  # tasks that send requests at the same time
CHUNK = 1 << 20

PROBE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("probed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("last_modified_ms", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType())])

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()), T.StructField("error", T.StringType())])


def _local_path(url: str) -> str:
    return urllib.request.url2pathname(urllib.parse.urlparse(url).path)


def head(url: str, timeout: float):
    """(http_status, last_modified_ms, status, error) of one URL."""
    try:
        if url.startswith("file:"):
            st = os.stat(_local_path(url))
            return 200, int(st.st_mtime * 1000), "ok", None
        req = urllib.request.Request(url, method="HEAD")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            code = resp.status
            header = resp.headers.get("Last-Modified")
        if header is None:
            return code, None, "no_header", None
        return code, int(email.utils.parsedate_to_datetime(header).timestamp() * 1000), "ok", None
    except urllib.error.HTTPError as e:
        return e.code, None, "http_error", str(e)
    except Exception as e:  # DNS, connection, timeout, bad URL, missing file
        return None, None, "failed", f"{type(e).__name__}: {e}"


def _spread(df: DataFrame, tasks: int) -> DataFrame:
    """Spread rows over `tasks` tasks by URL hash; a stated number keeps Spark from merging them."""
    location = F.coalesce("location", "url") if "location" in df.columns else F.col("url")
    return df.withColumn("location", location).repartition(tasks, "url")


def probe_batches(timeout: float):
    def run(batches):
        for pdf in batches:
            rows = []
            for url, location in zip(pdf["url"], pdf["location"]):
                code, version, status, error = head(location, timeout)
                rows.append((url, dt.datetime.now(dt.timezone.utc), code, version, status, error))
            yield pd.DataFrame(rows, columns=PROBE_SCHEMA.fieldNames()).astype(
                {"http_status": "Int64", "last_modified_ms": "Int64"})
    return run


def source_probe(sources: DataFrame, timeout: float = 10.0, tasks: int = TASKS) -> DataFrame:
    """One probe row per source URL: HTTP status, Last-Modified (epoch ms) and outcome."""
    return _spread(sources, tasks).select("url", "location").mapInPandas(probe_batches(timeout), PROBE_SCHEMA)


def _length(source):
    """How many bytes the server announced, or None."""
    text = source.headers.get("Content-Length") if hasattr(source, "headers") else None
    return int(text) if text else None


def fetch(location: str, folder: str, version: str, name: str, timeout: float):
    """Download a file into `folder`; (path, n_bytes, error).

    The path holds the version and the content's digest.  So the same file is published once however often it
    is fetched, and a file that changed, or came whole after a damaged download, gets a new path.  A
    download that ends before its announced length is an error.
    """
    staged = None
    try:
        store, root = file_system(folder)
        store.create_dir(f"{root}/staged", recursive=True)
        part, digest, n_bytes = f"{root}/staged/{uuid.uuid4().hex}", hashlib.sha256(), 0
        source = (open(_local_path(location), "rb") if location.startswith("file:")
                  else urllib.request.urlopen(location, timeout=timeout))
        with source, store.open_output_stream(part) as out:
            staged = part
            while piece := source.read(CHUNK):
                digest.update(piece)
                out.write(piece)
                n_bytes += len(piece)
            announced = _length(source)
        if announced is not None and announced != n_bytes:
            raise EOFError(f"{n_bytes} of {announced} bytes arrived")
        target = f"{version}-{digest.hexdigest()}/{name}"
        if store.get_file_info(f"{root}/{target}").type == fs.FileType.NotFound:
            store.create_dir(os.path.dirname(f"{root}/{target}"), recursive=True)
            store.move(part, f"{root}/{target}")
            staged = None
        return f"{folder}/{target}", n_bytes, None
    except Exception as e:  # the source stays due and is retried next run
        return None, None, f"{type(e).__name__}: {e}"
    finally:
        if staged:
            store.delete_file(staged)


def fetch_batches(timeout: float):
    def run(batches):
        for pdf in batches:
            rows = [(r.url, *fetch(r.location, r.folder, r.version, r.name, timeout))
                    for r in pdf.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames()).astype({"n_bytes": "Int64"})
    return run


def archive_fetch(selected: DataFrame, landing_dir: str, timeout: float = 60.0, tasks: int = TASKS) -> DataFrame:
    """Download each selected (url, version_ms, file_name and optionally location) into
    `<landing>/<source key>/<version and digest>/<file name>`, staged and then published.

    `landing_dir` is a folder or URI that every executor can write to.
    """
    name = F.when(F.coalesce(F.col("file_name"), F.lit("")) == "", F.lit("archive.zip")).otherwise(F.col("file_name"))
    return (_spread(selected, tasks)
            .select("url", "location", F.concat(F.lit(landing_dir.rstrip("/") + "/"), F.sha2("url", 256)).alias("folder"),
                    F.coalesce(F.col("version_ms").cast("string"), F.lit("0")).alias("version"), name.alias("name"))
            .mapInPandas(fetch_batches(timeout), FETCH_SCHEMA))
