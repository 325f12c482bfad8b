"""Hard negatives for contrastive training, found with a packed R-tree.

For an anchor and each of its nearest rows of the same label (positives), the
wanted rows have another label and score nearly as high, within a window
below the positive's score.

Rows are packed by sort-tile-recursive: cut into slabs of equal size by one
coordinate, every slab by the next, until a tile is small enough.  Spark deals
the rows to tiles, whose cuts are fitted on a sample, and every tile packs its
own rows into pages in the same way.  A page's bounding box gives an interval
for the score of all its rows: the sum of the least and of the greatest
product of each coordinate.  A search takes the most promising page first and
leaves out those whose interval misses the window or stays below the last of
the best rows found.

Vectors are scaled to whole numbers, so scores are exact and ties are real.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsight.session import stored

#: Rows that the cuts are fitted on, about 160 MB at 1,000 dimensions.
SAMPLE = 20_000
#: Rows and anchors that meet in one task, about so many of each.
TILE = 10_000
ANCHORS = 5_000
#: Tiles that the cuts make at most; fuller tiles are dealt to several tasks.
MOST_TILES = 4_096
#: Rows in a page, and pages or boxes under one box.
PAGE = 64
FAN = 16
#: Slabs that one coordinate cuts a tile into, at most.
SLABS = 4


def pack(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of tiles with about ``size`` points each, by sort-tile-recursive.

    Coordinates are cut in the order of their spread, widest first.
    """
    widest = np.argsort(-points.std(axis=0), kind="stable") if len(points) else []
    tiles = [np.arange(len(points))]
    for coordinate in widest:
        if max(map(len, tiles)) <= size:
            break
        # Four slabs at most, so that several coordinates get their turn.
        tiles = [slab for tile in tiles for slab in np.array_split(
            tile[np.argsort(points[tile, coordinate], kind="stable")], min(SLABS, -(-len(tile) // size)))]
    return [part for tile in tiles for part in np.array_split(tile, -(-len(tile) // size))]


class Cuts:
    """Nested cuts that send any vector to a tile, fitted on a sample."""

    def __init__(self, sample: np.ndarray, tiles: int):
        self.tiles = 0
        self.root = self._fit(sample, tiles, np.argsort(-sample.std(axis=0), kind="stable").tolist() if tiles > 1 else [])

    def _fit(self, sample: np.ndarray, tiles: int, coordinates: list[int]):
        slabs = min(SLABS, tiles)
        if slabs < 2 or not coordinates or len(sample) < slabs:
            self.tiles += 1
            return self.tiles - 1
        first, *rest = coordinates
        borders = np.quantile(sample[:, first], np.arange(1, slabs) / slabs)
        side = np.searchsorted(borders, sample[:, first])
        return first, borders, [self._fit(sample[side == i], -(-tiles // slabs), rest) for i in range(slabs)]

    def tiles_of(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                found[rows] = node
                continue
            first, borders, below = node
            side = np.searchsorted(borders, vectors[rows, first])
            waiting.extend((child, rows[side == i]) for i, child in enumerate(below))
        return found


class PackedTree:
    """R-tree over one tile, for inner products with whole-number vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.pages = [(ids[p], labels[p], vectors[p]) for p in pack(vectors, PAGE) if len(p)]
        low = np.array([v.min(axis=0) for _, _, v in self.pages])
        high = np.array([v.max(axis=0) for _, _, v in self.pages])
        # Levels from the pages up to at most FAN boxes; neighbours in packing order share a box.
        self.levels = [(low, high)]
        while len(low) > FAN:
            starts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def search(self, anchor: np.ndarray, own_id: int, label: int, same: bool, windows: list[tuple[int, int]],
               k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the best ``k`` rows as ``(-score, id)``, of the same label or of others."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]

        def open_to(least: int, most: int) -> bool:
            """Whether scores in an interval may still matter to a window; a tie may, for its id may be smaller."""
            return any(least <= high and most >= low and (len(rows) < k or most >= -rows[-1][0])
                       for (low, high), rows in zip(windows, best))

        def boxes(level: int, start: int, end: int) -> None:
            low, high = self.levels[level]
            a, b = low[start:end] * anchor, high[start:end] * anchor
            least, most = np.minimum(a, b).sum(axis=1).tolist(), np.maximum(a, b).sum(axis=1).tolist()
            for i, (x, y) in enumerate(zip(least, most)):
                if open_to(x, y):
                    heapq.heappush(queue, (-y, x, level, start + i))

        queue: list[tuple[int, int, int, int]] = []
        boxes(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            most, least, level, at = heapq.heappop(queue)
            if not open_to(least, -most):
                continue
            if level:
                boxes(level - 1, at * FAN, (at + 1) * FAN)
                continue
            ids, labels, vectors = self.pages[at]
            scores = vectors @ anchor
            fits = (labels == label) & (ids != own_id) if same else labels != label
            for (low, high), rows in zip(windows, best):
                inside = fits & (scores >= low) & (scores <= high)
                if len(rows) == k:
                    inside &= scores >= -rows[-1][0]
                if inside.any():
                    rows[:] = heapq.nsmallest(k, [*rows, *zip((-scores[inside]).tolist(), ids[inside].tolist())])
        return best


def _usable(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, label, anchor, vector)`` with whole-number vectors, without the rows that can't be compared."""
    values = F.col(f"`{vector_col}`").cast("array<double>")
    # With smaller components, no score leaves the range of a long.
    limit = 2.0 ** 31 / F.sqrt(F.size(values))
    fits = F.forall(values, lambda x: F.coalesce(F.abs(x * scale) < limit, F.lit(False)))
    table = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                        F.when(fits, F.transform(values, lambda x: F.floor(x * scale))).alias("vector"))
    return table.filter("id is not null and label is not null and size(vector) > 0")


def _numbers(column: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int64).reshape(-1, dims)


def _best(rows: DataFrame, pair: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The first ``k`` rows of each pair by falling score and rising id, with their ``rank``."""
    order = Window.partitionBy(*pair).orderBy(F.col(score).desc(), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _packed(table: DataFrame, dims: int, n: int, seed: int) -> tuple[DataFrame, int]:
    """Rows with the ``cell`` they are compared in, and the number of cells: tiles, or parts of a crowded tile."""
    sample = table.orderBy(F.xxhash64(F.lit(seed), "id")).limit(SAMPLE).select("vector").toPandas()
    cuts = Cuts(np.array(sample["vector"].tolist(), np.float64).reshape(-1, dims), min(MOST_TILES, -(-n // TILE)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.array(batch["vector"].tolist(), np.int64).reshape(-1, dims)
            yield batch.assign(tile=cuts.tiles_of(vectors), vector=[v.tobytes() for v in vectors])

    dealt = stored(table.mapInPandas(route, "id long, label long, anchor boolean, vector binary, tile long"), "vector_tiles")
    # One number for each tile reaches the driver, so at most some MOST_TILES.
    counts = dict(dealt.groupBy("tile").count().collect())
    parts = [-(-counts.get(tile, 0) // TILE) for tile in range(cuts.tiles)]
    first = np.cumsum([0, *parts]).tolist()
    cells = table.sparkSession.createDataFrame([*zip(range(cuts.tiles), first, parts)], "tile long, first long, parts long")
    cell = (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int")
    return dealt.join(F.broadcast(cells), "tile").withColumn("cell", cell), first[-1]


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100, scale: int = 256, seed: int = 13) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Every component x becomes floor(``scale`` * x), and a score is the inner
    product of two such vectors.  ``is_anchor`` tells the anchors.  The
    positives of an anchor are its best rows of the same label, the negatives
    of a positive the best rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  Equal scores
    stand in the order of their ids.

    Rows take no part if their id, label or vector is null, if a component is
    null, not finite or so large that a score could leave the range of a long,
    or if their vector is not of the commonest length.  Rows with the anchor's
    id are not its positives; other repeated rows each take a rank, and a
    repeated anchor is searched for once.  Without anchors the result is empty.
    """
    table = _usable(rows, is_anchor, id_col, label_col, vector_col, scale)
    commonest = table.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims, n = commonest or (1, 0)
    packed, cells = _packed(table.filter(F.size("vector") == dims), dims, n, seed)
    anchors = packed.filter("anchor").groupBy(F.col("id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    blocks = -(-anchors.count() // ANCHORS)

    def meet(asking: DataFrame, find, schema: str) -> DataFrame:
        """Search every cell for every anchor: blocks of anchors and cells of rows come together by their numbers."""
        block = F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, blocks))).cast("int")
        asked = asking.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(max(0, cells - 1)))).alias("cell"))
        held = packed.select("cell", "id", "label", "vector", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("block"))

        def search(held_rows: pd.DataFrame, asking_rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(held_rows) and len(asking_rows):
                tree = PackedTree(held_rows["id"].to_numpy(), held_rows["label"].to_numpy(), _numbers(held_rows["vector"], dims))
                for row, vector in zip(asking_rows.itertuples(), _numbers(asking_rows["vector"], dims)):
                    found.extend(find(tree, row, vector))
            names = [part.split()[0] for part in schema.split(", ")]
            return pd.DataFrame(found, columns=names).astype("int64")

        return held.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(search, schema)

    def near(tree: PackedTree, row, vector: np.ndarray) -> Iterator[tuple[int, ...]]:
        everything = [(-2 ** 63, 2 ** 63 - 1)]
        for score, other in tree.search(vector, row.anchor_id, row.label, True, everything, positives)[0]:
            yield row.anchor_id, other, -score

    def below(tree: PackedTree, row, vector: np.ndarray) -> Iterator[tuple[int, ...]]:
        windows = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100) for p in row.positives]
        found = tree.search(vector, row.anchor_id, row.label, False, windows, negatives)
        for positive, best in zip(row.positives, found):
            for score, other in best:
                yield row.anchor_id, positive["positive_id"], other, positive["positive_score"], -score

    partners = _best(meet(anchors, near, "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = stored(partners.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
                   .join(anchors, "anchor_id"), "anchor_positives")
    found = meet(pairs, below, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
