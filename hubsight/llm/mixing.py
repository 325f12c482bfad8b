"""Mixing sources to target weights with a hypergeometric splitting tree.

Every source is dealt into blocks of whole documents by a hash.  A source's
target says how often all of its blocks are drawn and how many words one more
pass takes; that pass follows its own random order of the blocks.  A tree
then splits the drawn blocks among the output shards: at every node the
number of blocks that each source sends to the left half is drawn from a
multivariate hypergeometric distribution, so each block lands in one shard
and every shard is a fair sample of the mix.  Documents are shuffled within
their shard when they are written out.

Only per-source totals and per-source quotas pass through Spark's driver;
they grow with the number of sources and shards, not with the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsight.llm.columns import others, words

#: Blocks of a source.  With this many, a block of a very large source is still a small part of a task.
BLOCKS = 1024
WEIGHTS = (1.0, 2.0, 3.0)
RESULT_COLUMNS = ["size", "source_size", "target", "taken", "draws"]


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   most: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes.  No target passes ``most`` times its source's
    size; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_sources = float(sum(sizes.values())), {}, set(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > most * sizes[s]}
        targets |= {s: most * sizes[s] if full else weight[s] * unit for s in full or open_sources}
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``counts`` blocks of each source to shards: one row of counts per shard."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(counts - drawn, shards - left, rng)])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, most: float = 3.0, shards: int = 64, seed: int = 7) -> DataFrame:
    """Every document with its share in the mix.

    ``size`` and ``source_size`` count words; ``target`` is what the mix wants
    of the document's source, and ``taken`` what it takes of the document,
    repeats counted.  ``draws`` lists each time it is drawn: the ``shard`` and
    the ``words`` taken.  Only the last document to fit a source's target is
    taken in part, so sources meet their targets to the word.  A null text has
    no words and is never drawn; a null source is a source of its own.  Input
    columns named like a result give way to it.
    """
    source, salt = F.col(f"`{source_col}`"), F.lit(seed)
    sized = docs.select(F.struct(*others(docs, RESULT_COLUMNS)).alias("input"), source.alias("source"),
                        F.coalesce(source, F.lit("")).alias("name"), source.isNull().alias("unnamed"),
                        F.size(words(F.col(f"`{text_col}`"))).cast("long").alias("size"),
                        F.xxhash64(salt, f"`{id_col}`").alias("order"))
    sized = sized.withColumn("block", F.pmod("order", F.lit(BLOCKS)))
    key = ["name", "unnamed", "block"]
    blocks = sized.groupBy(*key).agg(F.sum("size").alias("block_size"))

    sums = blocks.groupBy("name", "unnamed").agg(F.sum("block_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {None if r["unnamed"] else r["name"]: r["size"] for r in sums}
    targets = source_targets(sizes, weights, most)
    plan = []
    for r in sums:
        target = targets[None if r["unnamed"] else r["name"]]
        copies, rest = divmod(round(target), r["size"]) if r["size"] else (0, 0)
        plan.append((r["name"], r["unnamed"], r["size"], target, copies, rest))
    plan = docs.sparkSession.createDataFrame(
        plan, "name string, unnamed boolean, source_size long, target double, copies int, rest long")

    # One more pass takes blocks in random order until the rest is filled; a source has at most BLOCKS rows here.
    own = Window.partitionBy("name", "unnamed")
    before = F.sum("block_size").over(own.orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (blocks.join(plan, ["name", "unnamed"]).withColumn("turn", F.xxhash64(salt, "name", "block"))
              .withColumn("limit", F.greatest(F.lit(0), F.least("block_size", F.col("rest") - F.coalesce(before, F.lit(0))))))
    draws = (blocks.select(*key, "copies", "limit", F.explode(F.sequence(F.lit(0), "copies")).alias("draw"))
             .filter("draw < copies or limit > 0"))
    draws = draws.withColumn("rank", F.row_number().over(own.orderBy("draw", F.xxhash64(salt, "draw", "block"), "block")) - 1)
    # In a fixed order, so that a rerun deals every source the same quotas.
    dealt = sorted(draws.groupBy("name", "unnamed").count().collect(), key=lambda r: (r["unnamed"], r["name"]))
    quotas = split_quotas(np.array([r["count"] for r in dealt], np.int64), shards, np.random.default_rng(seed)) \
        if dealt else np.zeros((shards, 0), np.int64)
    bounds = docs.sparkSession.createDataFrame(
        [(r["name"], r["unnamed"], np.cumsum(quotas[:, i]).tolist()) for i, r in enumerate(dealt)],
        "name string, unnamed boolean, bounds array<long>")
    shard = F.size(F.filter("bounds", lambda b: b <= F.col("rank")))
    dealt_blocks = (draws.join(bounds, ["name", "unnamed"]).groupBy(*key)
                    .agg(F.sort_array(F.collect_list(F.struct("draw", shard.alias("shard")))).alias("dealt")))
    blocks = (blocks.select(*key, "source_size", "target", "copies", "limit").join(dealt_blocks, key, "left"))

    inside = Window.partitionBy(*key).orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.join(blocks, key).withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", F.col("limit") - F.col("before")))
    taken = F.transform("dealt", lambda d: F.struct(
        d["shard"].alias("shard"), F.when(d["draw"] < F.col("copies"), F.col("size")).otherwise(extra).alias("words")))
    drawn = F.filter(F.coalesce(taken, F.array().cast("array<struct<shard:int,words:bigint>>")), lambda d: d["words"] > 0)
    return rows.select("input.*", "size", "source_size", "target",
                       (F.col("size") * F.col("copies") + extra).cast("long").alias("taken"), drawn.alias("draws"))


def drawn_documents(mixed: DataFrame, columns: list[str], seed: int = 7) -> DataFrame:
    """One row for each time a document is drawn, shard by shard in random order.

    Documents are written whole: the one that only fits its source's target
    in part is written if at least half of it was drawn.
    """
    rows = (mixed.select(*[F.col(f"`{c}`") for c in columns], "size", F.posexplode("draws").alias("turn", "draw"))
            .filter(2 * F.col("draw.words") >= F.col("size")))
    rows = rows.withColumn("shard", F.col("draw.shard")).withColumn("place", F.xxhash64(F.lit(seed), "turn", *[f"`{c}`" for c in columns]))
    return (rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
            .select(*[F.col(f"`{c}`") for c in columns]))
