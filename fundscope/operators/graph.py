"""The beneficiary-implementer collaboration graph, with DataFrame joins and aggregates.

Nodes are (role, normalised name); a body named in both roles is two nodes.
An edge links a beneficiary and an implementer of the same project, weighted
by the number of distinct projects they share.  Iterative algorithms run a
fixed or convergence-bounded number of join/aggregate rounds and cut lineage
with reliable checkpoints in the shared checkpoint folder.
"""

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.keys import name_key
from fundscope.functions.lineage import cut_lineage

ROLES = ("BENEFICIARY", "IMPLEMENTER")


def members(project_subjects: DataFrame) -> DataFrame:
    """Distinct (project_id, role, name_key, node_id) of beneficiaries and implementers."""
    role = F.upper(F.trim("role"))
    rows = (project_subjects.filter(role.isin(*ROLES))
            .select("project_id", role.alias("role"), name_key("subject_name").alias("name_key"))
            .filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
            .distinct())
    return rows.withColumn("node_id", F.concat_ws(":", "role", "name_key"))


def graph_nodes(project_subjects: DataFrame) -> DataFrame:
    return (members(project_subjects).groupBy("node_id", "role", "name_key")
            .agg(F.count("*").alias("n_projects")))


def edges_from_members(m: DataFrame) -> DataFrame:
    b = m.filter(F.col("role") == "BENEFICIARY").select("project_id", F.col("node_id").alias("src"))
    i = m.filter(F.col("role") == "IMPLEMENTER").select("project_id", F.col("node_id").alias("dst"))
    return b.join(i, "project_id").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def graph_edges(project_subjects: DataFrame) -> DataFrame:
    return edges_from_members(members(project_subjects))


def _both_directions(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "weight")
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"), "weight")))


def degree_centrality(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    deg = (_both_directions(edges).groupBy(F.col("u").alias("node_id"))
           .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength")))
    # One row per role: the size of the other side, joined on the other role's name.
    sides = nodes.groupBy("role").agg(F.count("*").alias("_other_n"))
    other = F.when(F.col("role") == "BENEFICIARY", "IMPLEMENTER").otherwise("BENEFICIARY")
    return (nodes.select("node_id", "role").withColumn("_other", other)
            .join(sides.withColumnRenamed("role", "_other"), "_other", "left")
            .join(deg, "node_id", "left")
            .select("node_id", "role",
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("strength", F.lit(0)).cast("bigint").alias("strength"),
                    F.try_divide(F.coalesce("degree", F.lit(0)).cast("double"),
                                 F.col("_other_n").cast("double")).alias("centrality")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rounds: int = 10,
             checkpoint_every: int = 3) -> DataFrame:
    """Weighted PageRank on the undirected graph; each side gets half the start and teleport mass.

    s'(v) = (1-d) t(v) + d (sum_u s(u) w(u,v) / strength(u) + D t(v)), with D the
    score held by nodes without edges.  Those nodes only ever receive teleport
    mass, so D follows D' = T (1 - d + d D), T being their total share of t;
    the only driver-side values are two counts per role.
    """
    # Nodes and edges are read by every step below: materialise them once.
    nodes = cut_lineage(nodes.select("node_id", "role"))
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    adj = _both_directions(edges)
    strength = adj.groupBy("u").agg(F.sum("weight").alias("_strength"))
    adj = (adj.join(strength, "u").select("u", "v", (F.col("weight") / F.col("_strength")).alias("share"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    linked = strength.select(F.col("u").alias("node_id"), F.lit(True).alias("_linked"))
    base = nodes.select("node_id", "role").join(linked, "node_id", "left")
    counts = {r["role"]: (r["n"], r["n_dangling"]) for r in base.groupBy("role").agg(
        F.count("*").alias("n"), F.count_if(F.col("_linked").isNull()).alias("n_dangling")).collect()}
    teleport = {role: 0.5 / n for role, (n, _) in counts.items()}
    dangling_share = sum(teleport[role] * nd for role, (_, nd) in counts.items())
    t_col = F.lit(None).cast("double")
    for role, value in teleport.items():
        t_col = F.when(F.col("role") == role, F.lit(value)).otherwise(t_col)
    base = base.select("node_id", t_col.alias("t")).persist(StorageLevel.MEMORY_AND_DISK)
    scores = base.select("node_id", F.col("t").alias("score"))
    dangling_mass = dangling_share
    for i in range(rounds):
        incoming = (adj.join(scores.withColumnRenamed("node_id", "u"), "u")
                    .groupBy(F.col("v").alias("node_id"))
                    .agg(F.sum(F.col("score") * F.col("share")).alias("_in")))
        scores = (base.join(incoming, "node_id", "left")
                  .select("node_id", ((1 - damping) * F.col("t")
                                      + damping * (F.coalesce("_in", F.lit(0.0))
                                                   + F.lit(dangling_mass) * F.col("t"))).alias("score")))
        if (i + 1) % checkpoint_every == 0 or i + 1 == rounds:
            scores = cut_lineage(scores)
        dangling_mass = dangling_share * (1 - damping + damping * dangling_mass)
    adj.unpersist()
    base.unpersist()
    return scores


def _best_label(edges: DataFrame, labels: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """For each `to_col` node: the neighbour label with the largest total weight, smallest on ties."""
    cand = (edges.join(labels.withColumnRenamed("node_id", from_col), from_col)
            .groupBy(to_col, "label").agg(F.sum("weight").alias("_w")))
    return (cand.groupBy(F.col(to_col).alias("node_id"))
            .agg(F.min_by("label", F.struct(-F.col("_w"), F.col("label"))).alias("_new")))


def communities(nodes: DataFrame, edges: DataFrame, min_weight: int = 2, rounds: int = 5) -> DataFrame:
    """Weighted label propagation: each round updates implementers, then beneficiaries."""
    e = cut_lineage(edges.filter(F.col("weight") >= min_weight).select("src", "dst", "weight"))
    labels = cut_lineage(nodes.select("node_id", F.col("node_id").alias("label")))
    for _ in range(rounds):
        for src, dst in (("src", "dst"), ("dst", "src")):
            best = _best_label(e, labels, src, dst)
            labels = (labels.join(best, "node_id", "left")
                      .select("node_id", F.coalesce("_new", "label").alias("label")))
        labels = cut_lineage(labels)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("node_id", F.col("label").alias("community"), "size")


def _large_star(e: DataFrame) -> DataFrame:
    d = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (d.filter(F.col("b") > F.col("a")).join(m, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = o.groupBy("u").agg(F.min("v").alias("m"))
    j = o.join(m, "u")
    return (j.filter(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
            .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct())


def _is_star_forest(e: DataFrame) -> bool:
    """Every larger endpoint has one edge and no larger endpoint is also a smaller one."""
    ends = (e.select(F.greatest("a", "b").alias("n"), F.lit(1).alias("hi"), F.lit(0).alias("lo"))
            .unionByName(e.select(F.least("a", "b").alias("n"), F.lit(0).alias("hi"), F.lit(1).alias("lo"))))
    bad = (ends.groupBy("n").agg(F.sum("hi").alias("hi"), F.max("lo").alias("lo"))
           .filter((F.col("hi") > 1) | ((F.col("hi") >= 1) & (F.col("lo") == 1))))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components by alternating large-star and small-star steps (Kiveris et al., 2014)
    until the edges form stars around each component's smallest node_id."""
    nodes = cut_lineage(nodes.select("node_id"))
    e = cut_lineage(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                    .filter(F.col("a") != F.col("b")))
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(_large_star(e)))
    root = e.select(F.greatest("a", "b").alias("node_id"), F.least("a", "b").alias("root"))
    comp = (nodes.select("node_id").join(root, "node_id", "left")
            .select("node_id", F.coalesce("root", "node_id").alias("component")))
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select("node_id", "component", "size")


def community_profile(member_rows: DataFrame, current: DataFrame, nodes: DataFrame,
                      comms: DataFrame) -> DataFrame:
    """Members by role, distinct projects and their current funding, per community.

    `member_rows` are the (project_id, node_id) memberships from `members`.
    """
    roles = (comms.join(nodes.select("node_id", "role"), "node_id")
             .groupBy("community").agg(F.max("size").alias("size"),
                                       F.count_if(F.col("role") == "BENEFICIARY").alias("n_beneficiaries"),
                                       F.count_if(F.col("role") == "IMPLEMENTER").alias("n_implementers")))
    carried = (member_rows.select("project_id", "node_id")
               .join(comms.select("node_id", "community"), "node_id")
               .select("community", "project_id").distinct())
    money = (carried.join(current.select("project_id", "public_funding"), "project_id", "left")
             .groupBy("community").agg(F.count("*").alias("n_projects"),
                                       F.sum("public_funding").alias("funding")))
    return roles.join(money, "community", "left").select(
        "community", "size", "n_beneficiaries", "n_implementers",
        F.coalesce("n_projects", F.lit(0)).cast("bigint").alias("n_projects"),
        F.coalesce("funding", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("funding"))


def tax_code_name_conflicts(project_subjects: DataFrame) -> DataFrame:
    code = F.trim("tax_code")
    rows = (project_subjects.filter(code.isNotNull() & (code != ""))
            .select(code.alias("tax_code"), "project_id", F.nullif(name_key("subject_name"), F.lit("")).alias("_k")))
    out = rows.groupBy("tax_code").agg(F.array_sort(F.collect_set("_k")).alias("names"),
                                       F.count_distinct("project_id").alias("n_projects"))
    return (out.withColumn("n_names", F.size("names").cast("bigint")).filter(F.col("n_names") >= 2)
            .select("tax_code", "n_names", "n_projects", "names"))


def subject_nodes_by_tax_code(*subjects: DataFrame) -> DataFrame:
    """Graph nodes of all given subject tables, one per role and tax code, or name key where no code is known.

    A row without code takes the one recorded with its name, if the name has exactly one.
    """
    rows = reduce(DataFrame.unionByName, subjects).select(
        "project_id", F.upper(F.trim("role")).alias("role"), F.nullif(name_key("subject_name"), F.lit("")).alias("name_key"),
        F.nullif(F.trim("tax_code"), F.lit("")).alias("code"))
    codes = (rows.filter(F.col("name_key").isNotNull() & F.col("code").isNotNull()).groupBy("name_key")
             .agg(F.min("code").alias("own_code"), F.max("code").alias("_last"))
             .filter(F.col("own_code") == F.col("_last")).drop("_last"))
    nodes = (rows.filter(F.col("role").isin(*ROLES)).join(codes, "name_key", "left")
             .withColumn("tax_code", F.coalesce("code", "own_code"))
             .withColumn("node_id", F.when(F.col("tax_code").isNotNull(), F.concat("role", F.lit(":TAX:"), "tax_code"))
                         .otherwise(F.concat("role", F.lit(":NAME:"), "name_key")))
             .filter(F.col("node_id").isNotNull()))
    return (nodes.groupBy("node_id", "role", "tax_code")
            .agg(F.array_sort(F.collect_set("name_key")).alias("names"), F.count_distinct("project_id").alias("n_projects")))


def subject_name_variants(project_subjects: DataFrame) -> DataFrame:
    rows = (project_subjects.select("subject_name", name_key("subject_name").alias("name_key"))
            .filter(F.col("name_key").isNotNull() & (F.col("name_key") != "")))
    out = rows.groupBy("name_key").agg(F.array_sort(F.collect_set("subject_name")).alias("spellings"),
                                       F.count("*").alias("n_rows"))
    return (out.withColumn("n_spellings", F.size("spellings").cast("bigint"))
            .filter(F.col("n_spellings") >= 2)
            .select("name_key", "n_spellings", "n_rows", "spellings"))


def partner_groups(project_subjects: DataFrame, least_members: int = 3, least_projects: int = 3) -> DataFrame:
    """Groups of bodies that are all named together in at least `least_projects` projects.

    Funding authorities (role PROGRAMMER) don't count as partners, and a body in several roles is one body.  A group is listed
    even if a larger one contains it.  Returns members (name keys in order), size and n_projects.

    Groups grow by one body per step, and only those with enough projects grow on.  Each step is a join and an
    aggregation, so no task holds the groups of all projects.
    """
    named = (project_subjects.filter(F.upper(F.trim("role")) != "PROGRAMMER")
             .select("project_id", name_key("subject_name").alias("name")).filter("name != ''"))
    # Projects that name the same bodies are followed as one team.
    teams = (named.groupBy("project_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
             .filter(F.size("names") >= least_members).groupBy("names").agg(F.count("*").alias("n")))
    teams = cut_lineage(teams.select(F.monotonically_increasing_id().alias("team"), "n", "names"))
    enough = F.col("n_projects") >= least_projects
    # Bodies with enough projects go on as numbers, as groups of names would be several times as long.
    named = teams.select("team", "n", F.explode("names").alias("name"))
    bodies = cut_lineage(named.groupBy("name").agg(F.sum("n").alias("n_projects")).filter(enough)
                         .withColumn("body", F.monotonically_increasing_id()))
    no_group = F.array().cast("array<bigint>").alias("group")
    with_body = lambda rows: rows.select("team", "n", "group", F.explode("more").alias("body"))
    levels = [bodies.select(no_group, "body", "n_projects")]
    grown = named.join(bodies.select("name", "body"), "name").select("team", "n", no_group, "body")
    while True:
        # Each row is a group found in a team, and the later bodies of the team that may join it.
        rows = cut_lineage(
            grown.groupBy("team", "n", "group").agg(F.sort_array(F.collect_list("body")).alias("_bodies"))
            .select("team", "n", "group", "_bodies", F.posexplode("_bodies").alias("_at", "_body"))
            .select("team", "n", F.concat("group", F.array("_body")).alias("group"),
                    F.slice("_bodies", F.col("_at") + 2, F.size("_bodies")).alias("more"))
            .filter((F.size("group") + F.size("more") >= least_members) & (F.size("more") > 0)))
        if rows.isEmpty():
            break
        levels.append(cut_lineage(with_body(rows).groupBy("group", "body").agg(F.sum("n").alias("n_projects")).filter(enough)))
        # With one body left to join, a group is counted but can't grow on.
        grown = with_body(rows.filter(F.size("more") > 1)).join(levels[-1].select("group", "body"), ["group", "body"])
    groups = (reduce(DataFrame.unionByName, levels).select(F.concat("group", F.array("body")).alias("_bodies"), "n_projects")
              .filter(F.size("_bodies") >= least_members).withColumn("_group", F.monotonically_increasing_id()))
    return (groups.select("_group", "n_projects", F.explode("_bodies").alias("body")).join(bodies.select("body", "name"), "body")
            .groupBy("_group", "n_projects").agg(F.sort_array(F.collect_list("name")).alias("members"))
            .select("members", F.size("members").alias("size"), "n_projects"))
