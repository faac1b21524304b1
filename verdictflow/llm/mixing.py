"""Interleaving sources to target weights by proportionate-fair scheduling.

Slots of the training order are dealt to sources as a fair scheduler deals out
processor time. A source with share w may take its block number j from slot
floor(j / w) on and must have it by slot ceil((j + 1) / w); of the blocks that may
go, the one with the earliest deadline does. Every source is then less than one
block away from its share at every slot.

Weights are read as the fractions that they are written as: 0.3 is 3/10. The
schedule then repeats after a period in which every source gets a whole number of
blocks, so one period is worked out and every later block follows from it. A source
that runs out starts over, so no document is left out. Only ids are numbered and
dealt to slots; texts join their places at the end.
"""

from __future__ import annotations

import heapq
import itertools
import json
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.common import free_name, numbered, stored
from verdictflow.sources.tables import read_table

BLOCK = 4  # documents in a block
TEMPERATURE = 0.7  # default weights: a source's number of documents to this power
PERIOD = 1_000_000  # slots in the longest period; weights that need a longer one are rounded
_PLAN = "array<struct<src:string,s:int,quota:bigint,draws:bigint>>"


def fair_order(weights: list[int], needed: list[int]) -> Iterator[int]:
    """Slot by slot the source whose next block comes, until every source has had its `needed` blocks."""
    total, given, left = sum(weights), [0] * len(weights), len(weights)
    waiting, ready = [(0, s) for s in range(len(weights))], []  # by first slot, by deadline
    for t in itertools.count():
        if not left:
            return
        while waiting and waiting[0][0] <= t:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(given[s] + 1) * total // weights[s]), s))
        s = heapq.heappop(ready)[1]
        yield s
        given[s] += 1
        left -= given[s] == needed[s]
        heapq.heappush(waiting, (given[s] * total // weights[s], s))


def quotas(weights: list[float]) -> list[int]:
    """Each source's blocks in a period, in the proportions of `weights`.

    They are exact if the period has at most PERIOD slots. Otherwise shares are
    rounded to parts of PERIOD, and no source gets less than one.
    """
    shares = [Fraction(str(w)) for w in weights]
    common = math.lcm(*(w.denominator for w in shares))
    whole = [int(w * common) for w in shares]
    whole = [n // math.gcd(*whole) for n in whole]
    total = sum(whole)
    return whole if total <= PERIOD else [max(1, round(Fraction(n * PERIOD, total))) for n in whole]


def _schedule(spark: SparkSession, quota: list[int], needed: list[int]) -> tuple[DataFrame, np.ndarray]:
    """The slot `at` of block j of source s in a period, as rows (s, j, at), and how many blocks each source gets in all.

    Blocks are dealt until every source has had its `needed` ones. Less than a
    period is worked out if that is enough.
    """
    period, counts = sum(quota), np.array(quota, np.int64)
    repeats = any(n > q for n, q in zip(needed, quota))
    order = np.fromiter(fair_order(quota, quota if repeats else needed), np.int64)
    had = np.bincount(order, minlength=len(quota))
    first, at = np.cumsum(had) - had, np.argsort(order, kind="stable")
    last = np.array(needed, np.int64) - 1
    end = int((last // counts * period + at[first + last % counts]).max(initial=-1)) + 1 if len(quota) else 0
    s = order[at]
    table = pa.table({"s": pa.array(s, pa.int32()), "j": np.arange(len(s)) - first[s], "at": at})
    blocks = end // max(1, period) * counts + np.bincount(order[:end % max(1, period)], minlength=len(quota))
    return stored(spark.createDataFrame(table), "slots"), blocks


def mix(documents: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """`documents` with their places in the mixed order: all columns, then `epoch` and `position`.

    `weights` gives each source's target share (any positive scale; sources it
    lacks share the smallest weight given); without it, a source weighs its
    number of documents to the power TEMPERATURE. Positions count from 0 without
    gaps. A source with a larger share than its documents fill repeats them in
    the same order, with epoch 1, 2 and so on; the order ends once every document
    has come once. A null source is a source of its own, and texts play no part.
    Repeated rows are documents of their own. New columns with a taken name get
    underscores added. Sources are counted on the driver, a row for each.
    """
    spark, names = documents.sparkSession, (free_name(documents, "epoch"), free_name(documents, "position"))
    # The row number, fixed once stored, leads from a place back to its document.
    rows = stored(documents.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "unmixed")
    source = F.coalesce(F.concat(F.lit("="), F.col("doc.source").cast("string")), F.lit("null")).alias("src")
    sizes = dict(rows.groupBy(source).count().collect())
    if weights is None:
        share = {s: n ** TEMPERATURE for s, n in sizes.items()}
    else:
        named = {"null" if s is None else f"={s}": w for s, w in weights.items()}
        if min(named.values(), default=0) <= 0:
            raise ValueError("weights must be positive")
        share = {s: named.get(s, min(named.values())) for s in sizes}
    quota = quotas([share[s] for s in sizes])
    slots, blocks = _schedule(spark, quota, [-(-n // block) for n in sizes.values()])
    plan = [{"src": s, "s": i, "quota": quota[i], "draws": block * int(blocks[i])} for i, s in enumerate(sizes)]
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), _PLAN)))

    ids = numbered(rows.select("row", source, F.xxhash64("doc.doc_id", F.lit(seed)).alias("h")), "src", ["h", "row"])
    drawn = (ids.join(F.broadcast(plan), "src").withColumn("epoch", F.explode(F.expr("sequence(0L, (draws - 1 - place) div size)")))
             .withColumn("draw", F.expr("place + epoch * size")).withColumn("b", F.expr(f"draw div {block}")).withColumn("j", F.expr("b % quota")))
    placed = drawn.join(slots, ["s", "j"]).selectExpr("row", "epoch", f"(b div quota * {sum(quota)} + at) * {block} + draw % {block} as position")
    return rows.join(placed, "row").select("doc.*", F.col("epoch").alias(names[0]), F.col("position").alias(names[1]))


def in_mixed_order(documents: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """`documents` drawn and ordered as `mix` says, with their own columns only.

    Every partition holds one range of the order, sorted, so files written from
    it can be read in training order.
    """
    mixed = mix(documents, weights)
    position = mixed.columns[-1]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, position).sortWithinPartitions(position).select(*documents.columns)


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed training order of all documents: (doc_id, source, epoch, position)."""
    return mix(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
