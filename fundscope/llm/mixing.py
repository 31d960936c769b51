"""Mixing sources to target weights, with DataFrame functions only.

The words of a source's documents, in a fixed random order, are packed into blocks of
equal length.  The mix is a row of slots, each filled with one block; so many slots make a shard.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage, ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
_RUN = 1 << 14


def _shuffled(index: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """The place of `index` in a pseudorandom permutation of 0..size-1 chosen by `key`.

    Each round pairs every place with another one and swaps the pair or not by a hash, so
    the result is a permutation for any size (Hoang, Morris and Rogaway's swap-or-not).
    """
    def swap(x, r):
        other = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        return F.when(F.xxhash64(key, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def source_targets(sizes: DataFrame, weights=(5, 2, 1), most: int = 3) -> DataFrame:
    """source, source_size and target: the words each source should give to the mix.

    The sources, by code point with null last, have the `weights` in turn.  Together they give as
    many words as there are; none gives over `most` times its own, and what that leaves
    over is shared by weight among the others.  Takes `sizes` with source and size.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = total.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    rows = total.withColumn("_weight", weight).withColumn("_full", most * F.col("source_size") / F.col("_weight"))
    # Sources fill up in the order of _full.  If those before this one are full, the others
    # share the rest; the first source that this share doesn't fill sets the final share.
    order = Window.orderBy("_full", "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0)))
             / F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    rows = rows.withColumn("_share", share)
    final = F.min(F.when(F.col("_share") <= F.col("_full"), F.struct("_full", "_rank", "_share"))).over(everything)["_share"]
    return rows.select("source", "source_size", F.least(
        most * F.col("source_size").cast("double"), final * F.col("_weight")).alias("target"))


def _block_words(block: int) -> Column:
    """The length of a source's blocks: `block` words, or less for a small source, so that it has 64 of them."""
    return F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("source_size") / 64))).cast("long")


def _offsets(sizes: DataFrame) -> DataFrame:
    """Add `start`, the words of the document's source before it in a fixed random order.

    A source may hold a large share of all rows, so its rows are ordered in parts of about
    20,000, and each part starts where the sum of the earlier ones ends.
    """
    parts = F.lit(max(1, sizes.count() // 20_000))
    rows = sizes.withColumn("_part", F.pmod(F.xxhash64("doc_id", "size"), parts))
    same = F.col("source").eqNullSafe(F.col("_source"))
    sums = rows.groupBy(F.col("source").alias("_source"), F.col("_part").alias("_p")).agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_source", "_p", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("source", "_part").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(sums, same & (F.col("_part") == F.col("_p")))
            .withColumn("start", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("_part", "_p", "_source", "_before"))


def mixed_slots(targets: DataFrame, block: int = 128, shard: int = 1024) -> DataFrame:
    """The mix: one row per slot with its shard, the source it draws from and the block it holds.

    A random permutation deals each source's slots out over the shards.  So the counts by source
    in a shard are a multinomial draw under the condition that all shards together meet the
    targets.  A source's slots go through all its blocks in random order before any comes
    again, in a new order.
    """
    blocks = F.ceil(F.col("source_size") / _block_words(block))
    # A source's last block may be short; the mean length keeps the words drawn near the target.
    slots = F.least(F.ceil(F.col("target") / F.col("source_size")) * blocks,
                    F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    rows = (targets.filter(F.col("source_size") > 0).withColumns({"_blocks": blocks, "_slots": slots})
            .withColumn("_end", F.sum("_slots").over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("_all", F.sum("_slots").over(Window.partitionBy())).filter(F.col("_slots") > 0))
    # Long runs of slots are split before they are expanded, so no task makes a whole source.
    runs = rows.withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / _RUN))))
    last = F.least(F.col("_slots"), (F.col("_run") + 1) * _RUN) - 1
    # Runs are few and short to store but long to expand: a set number of tasks keeps Spark from merging them.
    total = rows.agg(F.coalesce(F.sum("_slots"), F.lit(0))).first()[0]
    tasks = max(targets.sparkSession.sparkContext.defaultParallelism, total // (16 * _RUN))
    one = (runs.repartition(tasks, "source", "_run")
           .withColumn("_k", F.explode(F.sequence(F.col("_run") * _RUN, last))))
    slot = _shuffled(F.col("_end") - F.col("_slots") + F.col("_k"), F.col("_all"), F.lit("slots"))
    turn = F.floor(F.col("_k") / F.col("_blocks"))
    chosen = _shuffled(F.col("_k") % F.col("_blocks"), F.col("_blocks"),
                       F.xxhash64(F.coalesce("source", F.lit("")), turn))
    return (one.select("source", slot.alias("slot"), chosen.alias("block"))
            .withColumn("shard", F.floor(F.col("slot") / shard)))


def mixed_pieces(docs: DataFrame, weights=(5, 2, 1), block: int = 128) -> DataFrame:
    """How often the mix takes each part of each document.

    One row per document and block: row (a number of its own), doc_id, source, size (words),
    source_size, target, first (the part's first word, from 0), words, shards (one for each use) and uses.
    A document without words has one row with null parts and no uses.  Equal input gives an equal mix.
    """
    return _pieces(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), weights, block)


def _pieces(numbered: DataFrame, weights, block: int) -> DataFrame:
    sizes = cut_lineage(numbered.select(
        "row", "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights))
    t = targets.withColumnRenamed("source", "_s")
    rows = _offsets(sizes).join(F.broadcast(t) if t.count() < 10_000 else t, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    end, long = F.col("start") + F.col("size"), _block_words(block)
    here = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / long), F.floor((end - 1) / long)))
    pieces = rows.withColumn("_block", F.explode_outer(here))
    first = F.greatest(F.col("start"), F.col("_block") * long)
    pieces = pieces.withColumns({"first": first - F.col("start"),
                                 "words": F.least(end, (F.col("_block") + 1) * long) - first})
    # A block is used a few times at most: as often as its source's target exceeds its size.
    uses = (mixed_slots(targets, block).groupBy(F.col("source").alias("_s"), F.col("block").alias("_b"))
            .agg(F.sort_array(F.collect_list("shard")).alias("shards")).hint("merge"))  # grows with the corpus, though made from a short table
    return (pieces.join(uses, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")), "left")
            .select("row", "doc_id", "source", "size", "source_size", "target", "first", "words",
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards"))
            .withColumn("uses", F.size("shards")))


def mixed_documents(docs: DataFrame, weights=(5, 2, 1), block: int = 128) -> DataFrame:
    """The mix as documents: those columns of `docs`, with `text` cut to the words taken.

    A document stands in the shard that drew its first part; one whose parts are taken several times comes as several rows.  A text taken whole stays
    as it is; otherwise its words are joined by spaces.  Documents of which nothing is taken are left out.
    `n_chars`, if there, is counted anew.
    """
    # Row numbers depend on how the input is split, which may change between two reads: they are stored with the rows.
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    home = f"{spark.sparkContext.getCheckpointDir()}/numbered-{uuid.uuid4().hex}"
    # The whole row in one column, so that none of its names meets those used here.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("_doc")).write.parquet(home)
    numbered = spark.read.parquet(home)
    pieces = _pieces(numbered.select("row", "_doc.doc_id", "_doc.source", "_doc.text"), weights, block)
    taken = (pieces.select("row", "size", "first", "words", F.posexplode("shards").alias("_turn", "_shard"))
             .groupBy("row", "_turn").agg(F.sum("words").alias("_taken"), F.first("size").alias("_size"),
                                          F.min_by("_shard", "first").alias("_shard"),
                                          F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_parts")))
    rows = numbered.join(taken, "row")
    old = F.col("_doc")["text"]
    words = F.regexp_extract_all(old, F.lit(WORD), F.lit(0))
    part = F.flatten(F.transform("_parts", lambda p: F.slice(F.col("_words"), p["first"].cast("int") + 1, p["words"].cast("int"))))
    rows = rows.withColumn("_words", F.when(F.col("_taken") < F.col("_size"), words)).withColumn(
        "_new", F.when(F.col("_taken") < F.col("_size"), F.array_join(part, " ")).otherwise(old))
    changed = {"text": F.col("_new"), "n_chars": F.length("_new").cast("long")}
    # Each shard's documents go to one task, so whatever reads them task by task meets the sources as drawn.
    return (rows.select("_shard", *(changed.get(c, F.col("_doc")[c]).alias(f"_{i}") for i, c in enumerate(docs.columns)))
            .repartition("_shard").select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns))))
