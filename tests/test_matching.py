"""Matching of subject names on planted variants, and partner groups."""

import itertools
import random
from collections import Counter

from fundscope import schema
from fundscope.operators import graph, matching
from fundscope.plans import graph as jobs
from fundscope.sources.tables import read_table
from helpers import folder, shuffled_rows

SYLLABLES = ["bor", "tan", "vel", "mir", "sol", "dra", "pen", "lug", "fos", "cri", "nal", "wex"]


def _place(i):
    r = random.Random(i)
    return "".join(r.sample(SYLLABLES, 4))


def _rows(spark, named):
    return spark.createDataFrame([(f"p{i}", "BENEFICIARY", n, c, None) for i, (n, c) in enumerate(named)], schema.PROJECT_SUBJECTS)


def test_planted_variants_meet_and_neighbours_stay_apart(spark):
    """Towns under several wordings, some with a typing error, beside the provinces of the same places."""
    named, body = [], {}
    for i in range(300):
        place = _place(i)
        slip = place[:5] + place[6:]  # made up: a letter left out
        town = [f"Municipality of {place}", f"Town of {place}", f"Town {place}", f"Municipality of {slip}"]
        for n in [town[0], town[1 + i % 3]]:
            named.append((n, f"T{i}" if i % 5 else None))  # every fifth body has no code at all
            body[n.upper()] = f"T{i}"
        named.append((f"Province of {place}", f"P{i}"))
        body[f"PROVINCE OF {place.upper()}"] = f"P{i}"
    matched = matching.match_names(matching.subject_names(_rows(spark, named[:500]), _rows(spark, named[500:] * 2))).collect()
    assert {r.name_key for r in matched} == set(body)
    found = {r.name_key: r.body for r in matched}
    pairs = lambda of: {p for p in itertools.combinations(sorted(body), 2) if of[p[0]] == of[p[1]]}
    true, together = pairs(body), pairs(found)
    assert len(true & together) >= 0.95 * len(true) and len(true & together) >= 0.95 * len(together)
    assert all(found[n] <= n for n in found)


def test_quality_on_held_out_codes(spark):
    names = matching.subject_names(*(read_table(spark, folder("sf0.1"), t) for t in ("project_subjects", "earlier_subjects")))
    (r,) = matching.matching_quality(matching.match_names(names)).collect()
    assert r.n_true >= 100 and r.precision >= 0.9 and r.recall >= 0.8


def test_quality_is_counted_by_pairs(spark):
    codes = [c for c in (f"c{i}" for i in range(200))]
    out = [r.code for r in spark.createDataFrame([(c,) for c in codes], "code string").filter(matching.held_out("code")).collect()]
    a, b, kept = out[0], out[1], next(c for c in codes if c not in out)
    rows = [("A1", [a], "A1"), ("A2", [a, b], "A1"), ("B1", [b], "A1"), ("B2", [b], "B2"), ("C", [a, kept], "A1"), ("D", [], "A1")]
    (r,) = matching.matching_quality(spark.createDataFrame(rows, "name_key string, codes array<string>, body string")).collect()
    assert (r.n_matched, r.n_true, r.n_both) == (3, 4, 2)


def test_names_without_codes_or_rows(spark):
    found = matching.match_names(matching.subject_names(_rows(spark, [("Alfa S.p.A.", None), ("alfa spa", None), (" ", "1"), (None, "1"), ("...", None)])))
    assert {(r.name_key, r.body) for r in found.collect()} == {("ALFA S.P.A.", "ALFA S.P.A."), ("ALFA SPA", "ALFA S.P.A."), ("...", "...")}
    assert matching.match_names(matching.subject_names(_rows(spark, []))).count() == 0


def test_partner_groups_match_brute_force(spark):
    r = random.Random(2)
    rows, projects = [], {}
    for p in range(60):
        team = set(r.sample("ABCDEFG", r.randint(1, 5)))
        projects[p] = team
        for n in team:
            rows += [(f"p{p}", r.choice(["BENEFICIARY", "CONTRACTOR "]), f" body  {n.lower()}", None, None)] * r.randint(1, 2)
        rows.append((f"p{p}", "programmer", "Ministry", None, None))
    expected = Counter(g for team in projects.values() for k in range(3, 6) for g in itertools.combinations(sorted(team), k))
    table = spark.createDataFrame(rows, schema.PROJECT_SUBJECTS)
    found = {tuple(r.members): (r.size, r.n_projects) for r in graph.partner_groups(table).collect()}
    assert found == {tuple(f"BODY {n}" for n in g): (len(g), c) for g, c in expected.items() if c >= 3}
    assert graph.partner_groups(table.limit(0)).count() == 0


def test_projects_that_form_no_group_are_not_followed(spark, monkeypatch):
    teams = [["A", "B", f"X{i}"] for i in range(20) for _ in range(3)] + [["A", f"Y{i}"] for i in range(50)]
    rows = [(f"p{i}", "BENEFICIARY", n, None, None) for i, team in enumerate(teams) for n in team]
    steps, kept = [], graph.cut_lineage

    def noted(df):
        steps.append(shuffled_rows(df))
        return kept(df)

    monkeypatch.setattr(graph, "cut_lineage", noted)
    assert graph.partner_groups(spark.createDataFrame(rows, schema.PROJECT_SUBJECTS)).count() == 20
    assert steps[0][0] <= 60  # no project of two bodies
    assert sum(steps[-1]) <= 20  # only the groups found: none of them can grow


def test_names_are_not_carried_while_groups_grow(spark, monkeypatch):
    rows = [(f"p{i}", "BENEFICIARY", n, None, None) for i in range(3) for n in "DCBA"]
    steps, kept = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: steps.append(df.dtypes) or kept(df))
    found = {tuple(r.members) for r in graph.partner_groups(spark.createDataFrame(rows, schema.PROJECT_SUBJECTS)).collect()}
    assert found == {tuple("ABC"), tuple("ABD"), tuple("ACD"), tuple("BCD"), tuple("ABCD")}
    assert len(steps) > 4 and not any("string" in kind for step in steps[2:] for _, kind in step)


def test_odd_rows_add_no_partners(spark):
    """Missing names and roles, empty names and repeated rows."""
    team = [(p, "BENEFICIARY", n, None, None) for p in ("p1", "p2", "p3", None) for n in ("A", "b", "C ")]
    odd = [(p, role, n, None, None) for p in ("p1", "p2", "p3") for role, n in [("BENEFICIARY", None), ("BENEFICIARY", " "), (None, "D")]]
    found = graph.partner_groups(spark.createDataFrame(team * 2 + odd, "project_id string, role string, subject_name string, tax_code string, x string"))
    assert [(r.members, r.size, r.n_projects) for r in found.collect()] == [(["A", "B", "C"], 3, 4)]


def test_matching_report_is_written_where_asked(spark, scratch):
    assert jobs.subject_matching(spark, folder("sf0.001"), f"{scratch}/report").columns == ["name_key", "body"]
    assert spark.read.parquet(f"{scratch}/report").count() == 1
