"""How near each subject is to the rest of the collaboration network, without exact distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage


def reach_centrality(nodes: DataFrame, edges: DataFrame, precision: int = 12) -> DataFrame:
    """Harmonic centrality: the sum of 1 / distance over all nodes that a node can reach.

    Each node holds a sketch of the nodes reached so far.  In each round it takes in its neighbours' sketches, and what
    its count grows by lies one step further away (Boldi and Vigna's HyperBall, 2013).  Rounds end when no
    count grows.  Counts have a standard error of 1.04 / sqrt(2^precision): 1.6%.  A node linked to nobody has exactly 0.
    """
    links = cut_lineage(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                        .filter("src != dst").distinct())
    count = F.hll_sketch_estimate("ball")
    state = cut_lineage(links.select(F.col("src").alias("node_id")).distinct().groupBy("node_id")
                        .agg(F.hll_sketch_agg("node_id", precision).alias("ball"))
                        .select("node_id", "ball", F.lit(1).cast("long").alias("reached"), F.lit(0.0).alias("harmonic")))
    distance = 0
    while True:
        distance += 1
        taken = links.join(state.select(F.col("node_id").alias("src"), "ball"), "src").select(F.col("dst").alias("node_id"), "ball")
        balls = taken.unionByName(state.select("node_id", "ball")).groupBy("node_id").agg(F.hll_union_agg("ball").alias("ball"))
        grown = F.greatest(count, F.col("reached"))
        state = cut_lineage(balls.join(state.drop("ball"), "node_id").select(
            "node_id", "ball", grown.alias("reached"), (F.col("harmonic") + (grown - F.col("reached")) / distance).alias("harmonic"),
            (grown > F.col("reached")).alias("grew")))
        if state.filter("grew").isEmpty():
            break
        state = state.drop("grew")
    return (nodes.select("node_id", "role").join(state.select("node_id", "harmonic"), "node_id", "left")
            .withColumn("harmonic", F.coalesce("harmonic", F.lit(0.0))))
