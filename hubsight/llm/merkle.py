"""Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

Rows are the leaves.  Within a group (a source) they stand in the order of
their ids, and every ``FAN`` consecutive nodes become one node of the next
level until one is left; the groups' last nodes are joined in the same way to
the root.  On each level the siblings of a node are columns at fixed lags and
leads, masked where the run of siblings ends, and the first child of a run
hashes the whole run.

A level is worked on in blocks of ``FAN`` runs, so a group of any size spreads
over many tasks.  Rows get their places by a range sort, whose parts are
numbered one by one and then moved up by the rows before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsight.llm.columns import others
from hubsight.session import stored

#: Siblings in a full run.
FAN = 16


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: list[str | Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; a null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's to the root's, each run from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the number from 0 of a node in its group, and ``size``, the nodes in the group."""
    sorted_nodes = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    # The number holds the part in its upper bits and counts rows one by one in the lower 33.
    numbered = stored(sorted_nodes.withColumn("number", F.monotonically_increasing_id()), "merkle_leaves")
    part = F.shiftright("number", 33)
    parts = numbered.groupBy("group", part.alias("part")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = parts.select("group", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("moved"),
                         F.sum("rows").over(Window.partitionBy("group")).alias("size"))
    return (numbered.withColumn("part", part).join(moved, ["group", "part"])
            .withColumn("place", F.col("number") + F.col("moved")).drop("number", "part", "moved"))


def _run_columns(nodes: DataFrame) -> tuple[DataFrame, list[Column], list[Column]]:
    """Nodes with ``block``; their siblings before and after them in the run, empty where there is none."""
    slot = F.col("place") % FAN
    length = F.least(F.lit(FAN), F.col("size") - F.col("place") + slot)
    block = Window.partitionBy("group", "block").orderBy("place")
    before = [F.when(slot >= k, F.lag("node", k).over(block)).otherwise("") for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(block)).otherwise("") for k in range(1, FAN)]
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** 2)), before, after


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all groups that have more than one node."""
    table, _, after = _run_columns(nodes.filter("size > 1").select("group", "place", "size", "node"))
    hashed = table.select("group", "place", "size", digest(F.col("node"), *after).alias("node"))
    return (hashed.filter(F.col("place") % FAN == 0)
            .select("group", F.floor(F.col("place") / FAN).alias("place"), F.ceil(F.col("size") / FAN).alias("size"), "node"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels, from the leaves up; each group ends with the level on which it has one node."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(_parents(levels[-1]), "merkle_level"))
        largest = -(-largest // FAN)
    return levels


def _with_siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``siblings`` up to the root, given those of the parents.

    The last node of a group takes over what stands in ``above`` for the
    group's place 0: the siblings of the group as a whole.
    """
    table, before, after = _run_columns(nodes)
    # The parents of a block come as one row, so that the nodes themselves don't move again with their proofs.
    parents = (above.groupBy("group", F.floor(F.col("place") / FAN).alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct("place", "siblings"))).alias("parents")))
    own = table.withColumn("own", F.struct(F.concat(*before).alias("left"), F.concat(*after).alias("right")))
    upper = F.get("parents", (F.col("place") / FAN % FAN).cast("int"))["siblings"]
    siblings = F.when(F.col("size") > 1, F.concat(F.array("own"), upper)).otherwise(upper)
    return own.join(parents, ["group", "block"]).withColumn("siblings", siblings).drop("own", "parents", "block")


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their siblings up to the root; ``tops`` holds those of whole groups as ``(group, siblings)``."""
    ends = tops.select("group", F.lit(0).cast("long").alias("place"), "siblings")
    above = ends
    for level in reversed(levels[1:]):
        known = _with_siblings(level, above).select("group", "place", "siblings")
        # A group that ends below this level has no node here and brings in its own end.
        ended = ends.join(level.select("group").distinct(), "group", "left_anti")
        above = stored(known.union(ended), "merkle_proofs")
    return _with_siblings(levels[0], above)


def manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Add ``leaf``, ``subroot``, ``root`` and ``siblings`` to every row.

    ``leaf`` is the digest of a row, ``subroot`` that of its group, ``root``
    that of all; ``siblings`` holds, level by level, the joined digests left
    and right of the row's own node, as ``folded`` and ``proof_digest`` take
    them.  Groups stand in the order of their names, a null first.  Rows with
    equal ids stand in the order of their digests, so repeated rows change
    nothing but the number of leaves; a null id comes first.  Input columns
    named like a result give way.  An empty table has no root and no rows.
    """
    added = ["leaf", "subroot", "root", "siblings"]
    # A mark before the name keeps a null apart from an empty name, and first.
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    nodes = rows.select(named.alias("group"), F.col(f"`{id_col}`").alias("id"), leaf.alias("node"),
                        F.struct(F.lit(1).alias("_"), *others(rows, added)).alias("row"))
    leaves = _placed(nodes, ["id", "node"])
    levels = _levels(leaves)
    tops = [level.filter("size = 1").select("group", "node") for level in levels]
    subroots = tops[0]
    for level in tops[1:]:
        subroots = subroots.union(level)
    subroots = stored(subroots, "merkle_subroots")
    groups = _placed(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), ["name"])
    upper = _levels(groups)
    root = upper[-1].filter("size = 1").select(F.col("node").alias("root"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    over = _proofs(upper, root.select(F.lit("").alias("group"), none.alias("siblings")))
    over = stored(over.select(F.col("name").alias("group"), F.col("node").alias("subroot"), "siblings")
                  .withColumn("root", folded(F.col("subroot"), F.col("siblings"))), "merkle_groups")
    proofs = _proofs(levels, over.select("group", "siblings"))
    return (proofs.join(over.select("group", "subroot", "root"), "group")
            .select("row.*", F.col("node").alias("leaf"), "subroot", "root", "siblings").drop("_"))
