"""Quality selection by importance resampling.

Two generative models over hashed word unigrams and bigrams are fitted, one
on texts known to be good and one on the whole corpus.  The ratio of their
probabilities is a document's importance weight.  Adding Gumbel noise to the
logarithms and keeping the ``k`` largest draws ``k`` documents without
replacement in proportion to their weights (Xie et al., "Data Selection for
Language Models via Importance Resampling").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsight.session import stored

BUCKETS = 1 << 16
#: Ids of good documents that the target model is fitted on.
TARGETS = 50_000


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's words and of its pairs of neighbouring words."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in (text or "").lower().split()], np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    return ((np.concatenate([words, pairs]) >> np.uint64(48)).astype(np.int64)) % BUCKETS


def _counts(docs: DataFrame, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts and in those of the target ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for text, known in zip(batch["text"], np.isin(ids, targets)):
                found = np.bincount(features(text.as_py()), minlength=BUCKETS)
                raw += found
                if known:
                    good += found
        bucket = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(raw[bucket]), pa.array(good[bucket])], ["bucket", "raw", "good"])

    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in (docs.select("id", "text").mapInArrow(count, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).collect()):
        raw[r["bucket"]], good[r["bucket"]] = r["raw"], r["good"]
    return raw, good


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1000) -> float | None:
    """The exact k-th largest value of a column of finite numbers; null beyond the last.

    Every pass counts values in equal bins and goes on with the one that holds
    the k-th, until that is a single value.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if not 0 < k <= n:
        return None
    while low < high:
        width = (high - low) / bins
        inside = rows.filter(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        found = inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"),
                                                       F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for r in found:
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             good_col: str = "quality", share: float | None = None, seed: int = 5) -> DataFrame:
    """``(id, log_weight, kept)`` per document.

    ``labels`` mark good documents with 1 in ``good_col``.  ``share`` of the
    documents is drawn; by default as large a share as the good ones have
    among the labelled.  Null and blank texts have weight 0 in logarithms and
    are never drawn.  Rows with equal ids are drawn together.  Without good
    documents, or if the share comes to less than half a document, nothing is drawn.
    """
    good = labels.filter((F.col(f"`{good_col}`") == 1) & F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"))
    targets = np.array([r["id"] for r in good.orderBy(F.xxhash64("id"), "id").limit(TARGETS).collect()], np.int64)
    if share is None:
        share = labels.agg(F.avg((F.col(f"`{good_col}`") == 1).cast("int"))).first()[0] or 0.0
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    raw, known = _counts(rows, targets)
    ratio = np.log((known + 1) / (known.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = (features(t.as_py()) for t in texts)
        return pa.array([float(ratio[f].sum()) if len(f) else None for f in found], pa.float64())

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11).cast("double") + 0.5) / 2.0 ** 53
    weighed = stored(rows.select("id", weigh("text").alias("log_weight"))
                     .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importance_weights")
    wanted = round(share * weighed.count()) if len(targets) else 0
    last = kth_largest(weighed, "key", wanted)
    if last is None and wanted:
        # More are wanted than have a weight, so all of these are drawn.
        last = weighed.agg(F.min("key")).first()[0]
    kept = F.col("key") >= F.lit(last) if last is not None else F.lit(False)
    return weighed.select("id", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"), F.coalesce(kept, F.lit(False)).alias("kept"))
