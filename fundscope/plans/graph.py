"""Graph jobs over project_subjects (and projects for community profiles)."""

import logging

from fundscope.functions.lineage import cut_lineage
from fundscope.operators import graph, matching, reach
from fundscope.operators.current import current_rows
from fundscope.sources import store
from fundscope.sources.tables import Tables


def _members(spark, folder):
    # Members feed nodes, edges and profiles: normalise the names once.
    return cut_lineage(graph.members(Tables(spark, folder).project_subjects))


def _graph_of(m):
    nodes = m.groupBy("node_id", "role", "name_key").count().withColumnRenamed("count", "n_projects")
    return nodes, graph.edges_from_members(m)


def _graph(spark, folder):
    return _graph_of(_members(spark, folder))


def graph_nodes(spark, folder):
    """One node per role and normalised subject name, with its number of projects."""
    return graph.graph_nodes(Tables(spark, folder).project_subjects)


def graph_edges(spark, folder):
    """Beneficiary-implementer pairs weighted by the distinct projects they share."""
    return graph.graph_edges(Tables(spark, folder).project_subjects)


def degree_centrality(spark, folder):
    """Degree, weighted strength and normalised degree centrality of every node."""
    return graph.degree_centrality(*_graph(spark, folder))


def pagerank(spark, folder):
    """Weighted PageRank of every node of the undirected collaboration graph."""
    return graph.pagerank(*_graph(spark, folder))


def communities(spark, folder):
    """Communities of frequent collaborators by weighted label propagation."""
    return graph.communities(*_graph(spark, folder))


def connected_components(spark, folder):
    """Connected groups of subjects linked through shared projects."""
    return graph.connected_components(*_graph(spark, folder))


def community_profile(spark, folder):
    """Members by role, projects carried and their funding, per community."""
    t = Tables(spark, folder)
    m = _members(spark, folder)
    nodes, edges = _graph_of(m)
    return graph.community_profile(m, current_rows(t.projects), nodes, graph.communities(nodes, edges))


def tax_code_name_conflicts(spark, folder):
    """Tax codes recorded under more than one normalised subject name."""
    return graph.tax_code_name_conflicts(Tables(spark, folder).project_subjects)


def subject_name_variants(spark, folder):
    """Normalised subject names written in several raw spellings."""
    return graph.subject_name_variants(Tables(spark, folder).project_subjects)


def subject_nodes_by_tax_code(spark, folder):
    """Subjects of both programming cycles as graph nodes, spelling variants joined by tax code."""
    t = Tables(spark, folder)
    return graph.subject_nodes_by_tax_code(t.project_subjects, t.earlier_subjects)


def partner_groups(spark, folder):
    """Groups of three or more bodies that carried out at least three projects together."""
    return graph.partner_groups(Tables(spark, folder).project_subjects)


def subject_matching(spark, folder, report_dir: str | None = None):
    """Every subject name of both programming cycles and the body it was matched to.

    Precision and recall on tax codes held out from learning are logged and, if `report_dir` names
    a new folder, written there as a one-row table.
    """
    t = Tables(spark, folder)
    matched = cut_lineage(matching.match_names(cut_lineage(matching.subject_names(t.project_subjects, t.earlier_subjects))))
    report = cut_lineage(matching.matching_quality(matched))
    logging.getLogger(__name__).info("subject matching: %s", report.first().asDict())
    if report_dir:
        store.write_snapshot(report, report_dir)
    return matched.select("name_key", "body")


def reach_centrality(spark, folder):
    """Harmonic centrality of every node: high where the whole network is few steps away."""
    return reach.reach_centrality(*_graph(spark, folder))
