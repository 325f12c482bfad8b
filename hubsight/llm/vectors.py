"""Near-duplicate embeddings found in a forest of random-projection trees.

Every tree splits the vectors again and again at the median of their
projection on a random direction, until a leaf holds about ``leaf`` of them.
Vectors close to a split go to both sides (spill), so close neighbours seldom
part in a tree and hardly ever in all.  Vectors are compared within leaves
only, in double precision.  The splits are fitted on a bounded sample; every
vector is then sent down every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsight.llm.components import connected_components
from hubsight.session import stored

#: Vectors that the splits are fitted on, about 100 MB at 1,000 dimensions.
SAMPLE = 20_000
#: Vectors compared with as many others in one step; larger leaves are compared in pairs of such blocks.
BLOCK = 2_000


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions by level, and a threshold for each inner node, numbered as in a heap from 1.

    A node without sample vectors takes over its parent's threshold.
    """
    directions = rng.normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    thresholds, node = np.zeros(2 ** depth), np.ones(len(sample), np.int64)
    for level, direction in enumerate(directions):
        at = sample @ direction
        first = 2 ** level
        if level:
            thresholds[first:2 * first] = 0
        order = np.lexsort((at, node))
        starts = np.searchsorted(node[order], np.arange(first, 2 * first + 1))
        for i in np.flatnonzero(np.diff(starts)):
            thresholds[first + i] = np.median(at[order[starts[i]:starts[i + 1]]])
        node = 2 * node + (at > thresholds[node])
    return directions, thresholds


def leaves_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray], spill: float) -> tuple[np.ndarray, np.ndarray]:
    """``(row, leaf)`` for every leaf that a vector falls into."""
    directions, thresholds = tree
    row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    for direction in directions:
        off = (vectors @ direction)[row] - thresholds[node]
        left, right = off <= spill, off > -spill
        row = np.concatenate([row[left], row[right]])
        node = np.concatenate([2 * node[left], 2 * node[right] + 1])
    return row, node


def _usable(batch: pd.DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors of the rows that can be compared."""
    ok = [v is not None and len(v) == dims for v in batch["vector"]]
    ids = batch["id"].to_numpy()[ok]
    vectors = np.array(batch["vector"][ok].tolist(), np.float64).reshape(-1, dims)
    norms = np.linalg.norm(vectors, axis=1)
    good = np.isfinite(norms) & (norms > 0)
    return ids[good], vectors[good] / norms[good, None]


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 trees: int = 4, leaf: int = 500, spill: float = 0.04, seed: int = 11) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per vector.

    Pairs with a cosine of ``least`` or more are linked; ``n_links`` counts a
    vector's links, ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the vector of that id.  Vectors that are null, empty, zero,
    or hold null or non-finite numbers link with nothing, and vectors of
    different lengths don't link with each other.  Ids are expected to be distinct; a row without one links with
    nothing and belongs to no component.
    """
    table = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    whole = table.filter(F.col("id").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", lambda x: F.coalesce(F.isnan(x), F.lit(True))))
    lengths = whole.groupBy(F.size("vector").alias("dims")).count().filter("dims > 0 and count > 1").orderBy("dims").collect()
    links = table.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    # Every length has a forest of its own.
    for dims, n in lengths:
        links = links.union(_links(whole.filter(F.size("vector") == dims), n, dims, least, trees, leaf, spill, seed))
    links = stored(links, "vector_links")
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("end")).agg(F.count(F.lit(1)).alias("links"))
    groups = connected_components(links)
    component = F.coalesce("component", "id")
    return (table.select("id").join(degree, F.col("id") == F.col("end"), "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _links(table: DataFrame, n: int, dims: int, least: float, trees: int, leaf: int, spill: float, seed: int) -> DataFrame:
    """Distinct ``(a, b)`` pairs, a < b, of the vectors with a cosine of ``least`` or more."""
    sample = table.orderBy(F.xxhash64(F.lit(seed), "id")).limit(SAMPLE).toPandas()
    _, fitted = _usable(sample, dims)
    depth, rng = max(0, int(np.ceil(np.log2(n / leaf)))), np.random.default_rng(seed)
    if not len(fitted):
        return table.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    forest = [fit_tree(fitted, depth, rng) for _ in range(trees)]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = _usable(batch, dims)
            for t, tree in enumerate(forest):
                row, node = leaves_of(vectors, tree, spill)
                yield pd.DataFrame({"tree": t, "leaf": node, "id": ids[row], "vector": [v.tobytes() for v in vectors[row]]})

    routed = stored(table.mapInPandas(route, "tree int, leaf long, id long, vector binary"), "vector_leaves")
    # A large leaf is cut into blocks, and every pair of its blocks is a group of its own.
    sizes = routed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (routed.join(sizes, ["tree", "leaf"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("tree", "leaf", "id", "vector", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, own = group["id"].to_numpy(), group["own"].to_numpy()
        vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(-1, dims)
        first, second = own == group["x"].iloc[0], own == group["y"].iloc[0]
        i, j = np.nonzero(vectors[first] @ vectors[second].T >= least)
        a, b = ids[first][i], ids[second][j]
        inside = group["x"].iloc[0] == group["y"].iloc[0]
        keep = a < b if inside else a != b
        return pd.DataFrame({"a": np.minimum(a, b)[keep], "b": np.maximum(a, b)[keep]})

    return dealt.groupBy("tree", "leaf", "x", "y").applyInPandas(compare, "a long, b long").distinct()
