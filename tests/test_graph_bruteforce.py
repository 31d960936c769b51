"""Graph algorithms against plain-Python versions on the sf0.01 graph."""

from collections import defaultdict

import pytest

from fundscope.operators import graph
from fundscope.sources.tables import read_table
from helpers import folder


@pytest.fixture(scope="module")
def small_graph(spark):
    ps = read_table(spark, folder("sf0.01"), "project_subjects")
    nodes = graph.graph_nodes(ps).persist()
    edges = graph.graph_edges(ps).persist()
    roles = {r.node_id: r.role for r in nodes.collect()}
    wts = {(r.src, r.dst): r.weight for r in edges.collect()}
    return nodes, edges, roles, wts


def _adjacency(wts):
    adj = defaultdict(dict)
    for (s, t), w in wts.items():
        adj[s][t] = w
        adj[t][s] = w
    return adj


def test_pagerank_matches_plain_python(small_graph):
    nodes, edges, roles, wts = small_graph
    adj = _adjacency(wts)
    counts = defaultdict(int)
    for r in roles.values():
        counts[r] += 1
    t = {v: 0.5 / counts[roles[v]] for v in roles}
    s = dict(t)
    strength = {u: sum(nb.values()) for u, nb in adj.items()}
    for _ in range(10):
        dangling = sum(s[v] for v in roles if v not in adj)
        nxt = {}
        for v in roles:
            inc = sum(s[u] * w / strength[u] for u, w in adj.get(v, {}).items())
            nxt[v] = 0.15 * t[v] + 0.85 * (inc + dangling * t[v])
        s = nxt
    got = {r.node_id: r.score for r in graph.pagerank(nodes, edges).collect()}
    assert set(got) == set(s)
    assert all(abs(got[v] - s[v]) < 1e-12 for v in s)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_communities_match_plain_python(small_graph):
    nodes, edges, roles, wts = small_graph
    adj = _adjacency({k: w for k, w in wts.items() if w >= 2})
    label = {v: v for v in roles}
    for _ in range(5):
        for side in ("IMPLEMENTER", "BENEFICIARY"):
            new = {}
            for v in roles:
                if roles[v] != side or v not in adj:
                    continue
                tot = defaultdict(int)
                for u, w in adj[v].items():
                    tot[label[u]] += w
                new[v] = min(tot, key=lambda lab: (-tot[lab], lab))
            label.update(new)
    got = {r.node_id: r.community for r in graph.communities(nodes, edges).collect()}
    assert got == label


def test_components_match_union_find(small_graph):
    nodes, edges, roles, wts = small_graph
    parent = {v: v for v in roles}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in wts:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in roles:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.node_id: (r.component, r.size) for r in graph.connected_components(nodes, edges).collect()}
    assert got == expected


def test_community_profile_matches_plain_python(spark, small_graph):
    from decimal import Decimal
    from fundscope.operators.current import current_rows
    nodes, edges, roles, wts = small_graph
    ps = read_table(spark, folder("sf0.01"), "project_subjects")
    m = graph.members(ps)
    comms = graph.communities(nodes, edges)
    current = current_rows(read_table(spark, folder("sf0.01"), "projects"))
    got = {r.community: r for r in graph.community_profile(m, current, nodes, comms).collect()}
    label = {r.node_id: (r.community, r.size) for r in comms.collect()}
    funding = {r.project_id: r.public_funding for r in current.select("project_id", "public_funding").collect()}
    projects = defaultdict(set)
    for r in m.select("project_id", "node_id").collect():
        projects[label[r.node_id][0]].add(r.project_id)
    members_of = defaultdict(list)
    for v, (c, _) in label.items():
        members_of[c].append(v)
    assert set(got) == set(members_of)
    for c, vs in members_of.items():
        r = got[c]
        assert r.size == len(vs)
        assert r.n_beneficiaries == sum(roles[v] == "BENEFICIARY" for v in vs)
        assert r.n_implementers == sum(roles[v] == "IMPLEMENTER" for v in vs)
        assert r.n_projects == len(projects[c])
        assert r.funding == sum((funding.get(p) or Decimal(0) for p in projects[c]), Decimal(0))
