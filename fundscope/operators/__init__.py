"""DataFrame-in, DataFrame-out operators of the funding analyses."""

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def reference_sql(name: str):
    """Plain SQL stating what query `name` returns over the stored tables, or None.

    The files sit beside the operators; tests run them on DuckDB over the same
    Parquet tables and compare the rows with the Spark result.
    """
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_sql_names():
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
