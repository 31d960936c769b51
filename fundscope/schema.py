"""Declared schemas of the stored tables; tables are never read by inference."""

from pyspark.sql import types as T

S, TS, D, L, I, B = (T.StringType(), T.TimestampType(), T.DateType(),
                     T.LongType(), T.IntegerType(), T.BooleanType())
MONEY = T.DecimalType(18, 2)

PHASES = ("design", "execution", "testing")
DATE_KINDS = ("planned_start", "planned_end", "actual_start", "actual_end")
PHASE_DATE_COLUMNS = [f"{p}_{k}" for p in PHASES for k in DATE_KINDS]
AMOUNT_COLUMNS = ["public_funding", "net_public_funding", "public_savings", "payments"]
CLASSIFIERS = ("sector", "subsector", "category", "typology", "nature")


def _fields(names_types):
    return T.StructType([T.StructField(n, t, True) for n, t in names_types])


# Columns of a project record after the identifier, as carried by extracts and CSV files.
PROJECT_BODY = (
    [("title", S), ("start_date", D), ("region", S), ("province", S),
     ("municipality", S), ("municipality_code", S), ("beneficiary", S),
     ("beneficiary_legal_form", S), ("implementer", S), ("implementer_legal_form", S),
     ("sector", S), ("subsector", S), ("category", S), ("typology", S), ("nature", S)]
    + [(c, MONEY) for c in AMOUNT_COLUMNS]
    + [(c, D) for c in PHASE_DATE_COLUMNS]
)

PROJECTS = _fields([("project_id", S), ("extracted_at", TS), ("loaded_at", TS)] + PROJECT_BODY)
PROJECT_COLUMNS = PROJECTS.fieldNames()

PROJECT_SUBJECTS = _fields([("project_id", S), ("role", S), ("subject_name", S),
                            ("tax_code", S), ("legal_form", S)])
AREAS = _fields([("region", S), ("region_code", S), ("macro_area", S)])
POPULATION = _fields([("municipality_code", S), ("region", S), ("province", S),
                      ("municipality", S), ("population", L), ("reference_year", I)])
SOURCES = _fields([("url", S), ("force", B)])
PROBES = _fields([("probe_id", L), ("url", S), ("probed_at", TS), ("http_status", I),
                  ("last_modified_ms", L), ("status", S)])
SOURCE_STATE = _fields([("url", S), ("stored_ms", L)])
WEB_PAGES = _fields([("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I),
                     ("html", S)])
PAGE_SOURCES = _fields([("page_url", S), ("source_url", S)])
ARCHIVES = _fields([("path", S), ("source_url", S), ("modification_time", TS),
                    ("length", L), ("content", T.BinaryType())])

TABLES = {
    "projects": PROJECTS,
    "project_subjects": PROJECT_SUBJECTS,
    "earlier_subjects": PROJECT_SUBJECTS,
    "areas": AREAS,
    "population": POPULATION,
    "sources": SOURCES,
    "probes": PROBES,
    "source_state": SOURCE_STATE,
    "web_pages": WEB_PAGES,
    "page_sources": PAGE_SOURCES,
    "archives": ARCHIVES,
}

# Typed project rows parsed from an archive's CSV files.
LOADED_PROJECT = _fields([("path", S), ("entry", S), ("record_no", I), ("project_id", S)]
                         + PROJECT_BODY)
