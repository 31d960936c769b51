"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from fundscope.operators import reference_sql, reference_sql_names
from fundscope.plans import analytics, graph, prediction, refresh, storage
from oracle import compare
from helpers import folder

MODULES = (analytics, refresh, graph, prediction, storage)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = [n for n in reference_sql_names() if job(n) is not None]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, data):
    problems = compare(job(name)(spark, folder(data)), reference_sql(name), folder(data))
    assert not problems, "\n".join(problems)
