"""Comparing the members of groups of any size, and picking out rows by id without a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAP_BITS = 1 << 15  # of one built-in bitmap


def in_parts(members: DataFrame, keys: list[str], member: str, part_rows: int = 1000) -> DataFrame:
    """Deal the members of each group of two or more out so that all pairs meet in blocks.

    Adds `part`, and `low` and `high`: rows with equal keys, low and high form one block, which holds
    one or two parts of about `part_rows` members.  Pairs inside one part meet where low = high.
    """
    sizes = members.groupBy(*keys).count().filter(F.col("count") > 1)
    parts = F.ceil(F.col("count") / part_rows).cast("int")
    return (members.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
            .drop("count", "_other"))


def pairs_of_block(near: np.ndarray, part, low, high):
    """The places of the linked pairs in a block's matrix, both ways round, without those of another block."""
    np.fill_diagonal(near, False)
    if low[0] != high[0]:
        near &= part[:, None] != part[None, :]
    return np.nonzero(near)


def lowest_connected(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id the smallest one that it is connected with by the links a-b (given both ways round)."""
    root = ids.copy()
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            break
        root = lower
    return root


def marked(rows: DataFrame, ids: DataFrame, key: str, among: bool = True, bits: int = 1 << 26) -> DataFrame:
    """The rows whose key may be among `ids` (or, with among=False, those whose key surely isn't).

    The ids are kept as a bitmap of their hashes, so what is broadcast has at most `bits` bits (8 MB)
    however many there are, and wide rows need no shuffle.  More ids let more other rows through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    maps = (ids.select(place.alias("_place")).groupBy(F.floor(F.col("_place") / _MAP_BITS).alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("_place") % _MAP_BITS).alias("_bits")))
    inside = place % _MAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(inside / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = (F.col("_map") == F.floor(place / _MAP_BITS)) & (F.floor(byte / F.pow(F.lit(2), inside % 8)) % 2 == 1)
    return rows.join(F.broadcast(maps), hit, "left_semi" if among else "left_anti")
