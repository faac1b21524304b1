"""Cutting a dataset into shards of nearly equal size that never part equal texts, with built-in functions only.

Equal texts form a group that stays whole. Groups larger than an even share get a
shard each. The others are put in the order of their text's hash and cut into ranges:
a search by halving finds the smallest capacity with which filling shard after shard
takes them all, and the cuts are made there. A shard is then a range of hashes, so
documents find theirs by comparing with a few cuts, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.llm.common import numbered, stored
from verdictflow.sources.tables import read_table

SHARDS = 8
TRIES = 31  # capacities tried at once, so that a round does the work of five halvings


def fill(groups: DataFrame, capacities: list[int], shards: int, largest: int) -> list[list[tuple[int, str]]]:
    """For each capacity where greedy filling ends each shard: the bytes up to there and the last group's key.

    `groups` has the running total `upto` of the bytes in the order of `key`.
    """
    ends = [[(0, "")] for _ in capacities]
    for _ in range(shards):
        limits = [filled[-1][0] + capacity for filled, capacity in zip(ends, capacities)]
        # A shard ends less than one group below its limit, so only that part is read.
        near = groups.where((F.col("upto") > min(limits) - largest) & (F.col("upto") <= max(limits)))
        found = near.agg(*[F.max(F.when(F.col("upto") <= limit, F.struct("upto", "key"))) for limit in limits]).first()
        for filled, end in zip(ends, found):
            filled.append(tuple(end) if end and end[0] > filled[-1][0] else filled[-1])
    return ends


def cuts(groups: DataFrame, total: int, largest: int, shards: int) -> list[str]:
    """The key of the last group of each shard, at the smallest capacity that `shards` shards need."""
    low = max(largest, -(-total // shards))
    high = -(-total // shards) + largest  # always enough, as each shard ends less than one group below it
    while low < high:
        tries = sorted({low + (high - low) * i // (TRIES + 1) for i in range(TRIES + 1)})
        enough = [c for c, filled in zip(tries, fill(groups, tries, shards, largest)) if filled[-1][0] == total]
        high = min(enough, default=high)
        low = max([c + 1 for c in tries if c < high], default=low)
    return [key for _, key in fill(groups, [high], shards, largest)[0][1:]]


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for every document: rows (doc_id, size, text_crc32, shard, slot).

    A document's size is its text's UTF-8 bytes plus one. The largest shard is as small as the
    order and the groups allow. `slot` counts the documents of a shard from 0, in the order of
    their ids. Null texts have no bytes and a null checksum, and form one group, as do empty
    ones. Rows that repeat a doc_id, and null ones, are documents of their own. Shards may stay
    empty if there are few groups.
    """
    rows = stored(documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                                   F.crc32("text").alias("text_crc32"), F.coalesce(F.md5("text"), F.lit("-")).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "equal-texts")
    left, alone = groups.agg(F.sum("bytes")).first()[0] or 0, []
    top = groups.orderBy(F.desc("bytes"), "key").limit(shards).collect()
    while len(alone) < min(len(top), shards - 1) and top[len(alone)]["bytes"] * (shards - len(alone)) > left:
        left -= top[len(alone)]["bytes"]
        alone.append(top[len(alone)]["key"])
    last = []
    if len(top) > len(alone):
        # Running totals within ranges of hashes, then over the ranges, of which there are 65,536 at most.
        ranged = groups.where(~F.col("key").isin(alone)).withColumn("range", F.substring("key", 1, 4))
        before = ranged.groupBy("range").agg(F.sum("bytes").alias("n")).select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
        inside = F.sum("bytes").over(Window.partitionBy("range").orderBy("key"))
        ordered = stored(ranged.withColumn("inside", inside).join(before, "range").select("key", (F.col("inside") + F.col("before")).alias("upto")), "ordered-groups")
        last = cuts(ordered, left, top[len(alone)]["bytes"], shards - len(alone))
    shard = F.lit(0)
    for key in last[:-1]:
        shard = shard + (F.col("key") > key).cast("int")
    for i, key in enumerate(alone):
        shard = F.when(F.col("key") == key, shards - 1 - i).otherwise(shard)
    placed = numbered(rows.withColumn("shard", shard).drop("key"), "shard", ["doc_id"], "slot", "documents")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    found = sharded(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
