"""SimHash near-duplicates found by covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  To find fingerprints within ``r`` bits, bit positions get non-zero
labels of ``r + 1`` bits, and every non-zero vector ``v`` of that length gives
one table, whose mask keeps the positions with an odd number of bits in
common with ``v``.  For any ``r`` positions some ``v`` is orthogonal to all
their labels, so the mask of ``v`` leaves out whatever differs: every pair
within the radius agrees in some table (Pagh, "Locality-sensitive Hashing
without False Negatives").
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsight.llm.columns import bits_apart, others
from hubsight.llm.neighbours import near_groups
from hubsight.session import stored

BITS = 64
SEED = 42
#: Shingles whose bits are added up at once; bounds the memory a long text takes.
CHUNK = 65_536


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits such that any ``radius`` positions are left out by one of them."""
    labels = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if (i % labels + 1 & v).bit_count() % 2) for v in range(1, labels + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle + 1)
    width = min(shingle, len(words))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(starts[at:min(at + CHUNK, n)], starts[at + width:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``: the SimHash over XXH64 hashes of word shingles, repeats included."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle)
                         for t in texts.cast(pa.large_binary())], pa.int64())

    return docs.select(*others(docs, ["fingerprint"]), simhash(f"`{text_col}`").alias("fingerprint"))


def _block_keys(radius: int) -> Column:
    # One hashed key sorts faster than two columns; two blocks under one hash would only add comparisons.
    return F.array(*[F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links reach.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other;
    rows with equal ids are copies of one document; a row without an id has a
    fingerprint but no component, and links with nothing.
    """
    prints = stored(with_fingerprint(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")),
                                     shingle=shingle).drop("text"), "fingerprints")
    # Copies share a fingerprint and are represented by the smallest id among them.
    leaders = (prints.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = near_groups(leaders.select("id", F.col("fingerprint").alias("mark")), _block_keys(max_bits),
                         lambda x, y: bits_apart(x, y) <= max_bits)
    placed = (leaders.join(groups, leaders.id == groups.node, "left")
              .select(F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component_id")))
    return (prints.join(placed, prints.fingerprint == placed.print, "left")
            .select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
