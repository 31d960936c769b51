"""Approximate queries stay within their stated error against exact answers."""

import math
from collections import defaultdict

import pytest

from fundscope.operators import finance, territory
from fundscope.operators.current import current_rows
from fundscope.sources.tables import read_table
from oracle import duck
from helpers import folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    current = current_rows(read_table(spark, folder(request.param), "projects")).persist()
    values = defaultdict(list)
    for r in current.filter("public_funding IS NOT NULL").select("project_id", "sector", "public_funding").collect():
        values[r.sector].append((float(r.public_funding), r.project_id))
    return request.param, current, {k: sorted(v) for k, v in values.items()}


def test_distinct_beneficiaries_within_five_percent(data):
    name, current, _ = data
    exact = dict(duck(folder(name)).execute("""
        WITH cur AS (SELECT * FROM projects
                     QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1)
        SELECT region, count(DISTINCT nullif(upper(trim(regexp_replace(nfc_normalize(beneficiary), '\\s+', ' ', 'g'))), ''))
        FROM cur GROUP BY region""").fetchall())
    got = {r.region: r.n_beneficiaries for r in territory.distinct_subjects_approx(current).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_deciles_within_rank_error(data):
    _, current, values = data
    rows = finance.funding_quantiles_approx(current).collect()
    assert {r.sector for r in rows} == set(values)
    for r in rows:
        xs = [v for v, _ in values[r.sector]]
        n = len(xs)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for p, got in ((10, r.p10), (50, r.p50), (90, r.p90)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approximate_outliers_respect_bounds(data):
    _, current, values = data
    listed = {r.project_id for r in finance.peer_anomalies_approx(current).collect()}
    for sector, pairs in values.items():
        xs = [v for v, _ in pairs]
        n = len(xs)

        def allowed(p):
            r = p * (n - 1)
            lo, hi = max(0, math.ceil(r - 0.01 * n)), min(n - 1, math.floor(r + 0.01 * n))
            return xs[lo], xs[hi]

        (q1lo, q1hi), (q3lo, q3hi) = allowed(0.25), allowed(0.75)
        low_min, high_max = q1lo - 1.5 * (q3hi - q1lo), q3hi + 1.5 * (q3hi - q1lo)
        low_max, high_min = q1hi - 1.5 * (q3lo - q1hi), q3lo + 1.5 * (q3lo - q1hi)
        for v, pid in pairs:
            if v < low_min or v > high_max:
                assert pid in listed
            if low_max <= v <= high_min:
                assert pid not in listed
