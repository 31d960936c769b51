"""Typed project rows from the CSV files inside accepted archives.

Records are split where the archive is read (quotes may hold ';' and line breaks); Spark expressions then
type the fields: amounts with optional '-', '.' thousands groups and ',' decimals, and yyyyMMdd calendar
dates; an empty field is NULL.  The first rule a record fails becomes its `reason`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope import schema
from fundscope.functions.lineage import cut_lineage
from fundscope.sources import archives as arc
from fundscope.sources import zip_entries

CSV_COLUMNS = ["project_id"] + [n for n, _ in schema.PROJECT_BODY]
DATE_COLUMNS = ["start_date"] + schema.PHASE_DATE_COLUMNS
AMOUNT = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$"


def amount(text: Column) -> Column:
    """'1.234,56' as 1234.56, rounded to cents; NULL for other shapes and amounts of over 16 digits before the comma."""
    return F.when(text.rlike(AMOUNT), F.translate(text, ",.", ".").try_cast("decimal(18,2)"))


def calendar_date(text: Column) -> Column:
    """'20210228' as a date; NULL for other shapes and days that don't exist."""
    return F.when(text.rlike("^[0-9]{8}$") & (text >= "0001"), F.try_to_date(text, "yyyyMMdd"))


def typed_records(unpacked: DataFrame) -> DataFrame:
    """Unpacked records with their fields as typed columns and the first `reason` to reject them (NULL if valid).

    Rows without record_no, which stand for whole entries, are kept with NULL in all of these.
    """
    text = {c: F.col("fields")[i] for i, c in enumerate(CSV_COLUMNS)}
    parsed = text | {c: amount(text[c]) for c in schema.AMOUNT_COLUMNS} | {c: calendar_date(text[c]) for c in DATE_COLUMNS}
    rows = unpacked.withColumns(parsed)
    broken = lambda columns: reduce(or_, (text[c].isNotNull() & F.col(c).isNull() for c in columns))
    reason = F.when(F.col("record_no").isNotNull(), F.when(F.col("n_fields") != F.col("n_header"), "field_count")
                    .when(F.col("project_id").isNull(), "missing_id").when(broken(schema.AMOUNT_COLUMNS), "bad_amount")
                    .when(broken(DATE_COLUMNS), "bad_date"))
    return rows.withColumn("reason", reason).drop("fields", "n_header")


def csv_records(archives: DataFrame) -> DataFrame:
    """Every record of the '.csv' entries of accepted archives, typed."""
    return typed_records(zip_entries.unpack(arc.accepted_archives(archives), CSV_COLUMNS)).filter("record_no IS NOT NULL")


LOADED_COLUMNS = ["path", "entry", "record_no"] + CSV_COLUMNS


def project_load(archives: DataFrame) -> DataFrame:
    return csv_records(archives).filter(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def project_rejects(archives: DataFrame) -> DataFrame:
    return (csv_records(archives).filter(F.col("reason").isNotNull())
            .select("path", "entry", "record_no", "n_fields", "reason"))


def merged_projects(projects: DataFrame, landed: DataFrame) -> DataFrame:
    """Every project of the extract or of the loaded archives, as its latest record has it.

    `landed` holds loaded rows with source_url and extracted_at.  At equal times the extract's row wins, then the
    greatest path, entry and record number.  `in_extract` tells whether the extract has the project at all.
    """
    rows = projects.drop("loaded_at").unionByName(landed, allowMissingColumns=True)
    project = Window.partitionBy("project_id")
    latest = project.orderBy(
        F.col("extracted_at").desc(), F.col("path").desc_nulls_first(), F.col("entry").desc(), F.col("record_no").desc())
    return (rows.withColumns({"_rank": F.row_number().over(latest), "in_extract": F.bool_or(F.col("path").isNull()).over(project)})
            .filter("_rank = 1").select("project_id", "extracted_at", "source_url", *CSV_COLUMNS[1:], "in_extract"))


def landing_times(archives: DataFrame) -> DataFrame:
    """When each archive's records date from: its modification time."""
    return archives.select("path", "source_url", F.col("modification_time").alias("extracted_at"))


def project_master(projects: DataFrame, archives: DataFrame) -> DataFrame:
    """The extract merged with the newest archive of every source."""
    newest = newest_archives(archives)
    return merged_projects(projects, project_load(newest).join(landing_times(newest), "path")).drop("in_extract")


def newest_archives(archives: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """The archive with the latest modification_time of each source (ties: greatest path).

    The choice is made on (source_url, modification_time, path) alone.  Up to `broadcast_rows`
    chosen paths are sent to the archives, whose contents then stay where they are read.
    """
    pick = cut_lineage(archives.groupBy("source_url")
                       .agg(F.max_by("path", F.struct("modification_time", "path")).alias("path")))
    return archives.join(F.broadcast(pick) if pick.count() <= broadcast_rows else pick, ["source_url", "path"], "left_semi")
