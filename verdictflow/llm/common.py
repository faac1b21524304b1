"""Pieces the corpus operators share: durable intermediate tables, links to groups, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.session import job_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` to a fresh shared folder, with more Parquet options if given, and read it back.

    Later steps then start from files that outlive any executor, and an
    expensive plan runs once however often its rows are used.
    """
    path = job_dir(df.sparkSession, name)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark removes the shuffle files of a query as soon as it ends.

    They otherwise stay until the driver collects garbage. This suits a chain of
    `stored` steps, each of which runs once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def numbered(rows: DataFrame, group: str, order: list[str], place: str = "place", size: str = "size") -> DataFrame:
    """`rows` with their `place`, from 0 without gaps within each `group` by `order`, and the `size` of their group.

    Tasks get ranges of the whole order, so that a group with most of the rows is split
    like any other; only the number of rows of each group and range is added up. Rows
    equal in `order` are taken as they come. `group` must not be null.
    """
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The row number, fixed once stored, also parts the ranges of rows that are equal otherwise.
    fixed = stored(rows.withColumn("row_", F.monotonically_increasing_id()), "unordered")
    keys = [group, *order, "row_"]
    ranged = stored(fixed.repartitionByRange(width, *keys).sortWithinPartitions(*keys).drop("row_")
                    .withColumn("at_", F.monotonically_increasing_id()), "ordered").withColumn("range_", F.shiftright("at_", 33))
    counts = ranged.groupBy(group, "range_").agg(F.count("*").alias("n_"), F.min("at_").alias("first_"))
    whole = Window.partitionBy(group)
    offsets = counts.select(group, "range_", (F.sum("n_").over(whole.orderBy("range_")) - F.col("n_") - F.col("first_")).alias("shift_"),
                            F.sum("n_").over(whole).alias(size))
    return ranged.join(offsets, [group, "range_"]).withColumn(place, F.col("at_") + F.col("shift_")).drop("at_", "range_", "shift_")


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, lengthened until no column of `df` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def components(edges: DataFrame) -> DataFrame:
    """Connected groups of the undirected `edges` (a, b): rows (node, component).

    The component is its smallest node. Each round hangs every node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until only
    stars are left; the rounds needed grow with the logarithm of the longest
    chain. Neighbourhoods are never gathered: a node's smallest neighbour comes
    from an aggregate that is joined back.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        # Grouping by the complement leaves the join to ask for its own exchange,
        # which adaptive execution can split where one node has very many links.
        return (pairs.groupBy(F.expr("~u").alias("k"))
                .agg(F.min("v").alias("m")).select(F.expr("~k").alias("u"), F.least("m", F.expr("~k")).alias("m")))

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.union(links.select("v", "u"))
        down = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = smallest(down)
        up = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(up.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def matches(groups: DataFrame, near: str, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Verified links (a, b) that connect the members of colliding `groups` (grp, id, n, sig) just as all true pairs would.

    A pair is a candidate if `near`, a condition on the signatures x and y, holds
    within the join, and `verify` keeps the true ones of the pairs (a, b). First
    each group's member with the most copies n is compared with the others, for
    variants are closest to what they were made from. That connects most of a
    group. Of the rest only members of different parts are compared, and of two
    parts at least one is not the group's largest, so a group takes work in
    proportion to its size times the members outside its largest part.
    """
    def compare(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        pairs = (left.withColumnsRenamed({"id": "l", "sig": "x", "part": "p"})
                 .join(right.withColumnsRenamed({"id": "r", "sig": "y", "part": "q"}), "grp").where(f"{condition} and {near}")
                 .select(F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b")).distinct())
        return stored(verify(pairs).select("a", "b"), "matches")

    lead = (groups.groupBy("grp").agg(F.max_by(F.struct("id", "sig"), F.struct("n", "id")).alias("top")).select("grp", "top.*"))
    first = compare(lead, groups.select("grp", "id", "sig"), "l <> r")
    parts = stored(groups.join(components(first), F.col("id") == F.col("node"), "left")
                   .select("grp", "id", "sig", F.coalesce("component", "id").alias("part")), "group-parts")
    largest = (parts.groupBy("grp", "part").agg(F.count("*").alias("size")).groupBy("grp")
               .agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.count("*").alias("n")).where("n > 1"))
    split = parts.join(largest.select("grp", "largest"), "grp")
    members = split.drop("largest")
    return first.union(compare(split.where("part <> largest").drop("largest"), members, "p <> q"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """Texts of at most `rows` labelled documents as (text, y), picked by a hash of doc_id.

    `usable` says which label rows may be learned from. The ids are bounded by
    `rows`, so they are broadcast and the documents are only scanned.
    """
    picked = (labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "y")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training: crc32 of its id as text, modulo `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
