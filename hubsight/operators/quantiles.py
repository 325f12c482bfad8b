"""Exact quantiles of groups of any size, by distributed selection.

A quantile lies between two order statistics.  Each of them starts with a
bracket from the smallest to the greatest value of its group.  In every pass
the brackets of all groups are cut into slots, values are counted by slot, and
the slot that holds the wanted place becomes the new bracket.  Counts are
combined before they are shuffled, so a pass moves some slots for each group,
whatever the number of rows.  Once a bracket holds a single value, or few
enough rows to sort at once, the order statistic is read off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubsight.session import stored

#: Rows of a bracket that are sorted in one piece.
FEW = 10_000
#: Slots that a bracket is cut into.
SLOTS = 512


def _narrowed(rows: DataFrame, brackets: DataFrame) -> DataFrame:
    """The brackets after one more pass over the rows."""
    # Halves keep the width of the widest possible bracket a finite number.
    share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
    slot = F.least(F.floor(share * SLOTS), F.lit(SLOTS - 1))
    counts = (rows.join(brackets, "key").filter("value between low and high")
              .groupBy("key", "place", "below", slot.alias("slot"))
              .agg(F.count(F.lit(1)).alias("inside"), F.min("value").alias("low"), F.max("value").alias("high")))
    before = Window.partitionBy("key", "place").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("below", F.col("below") + F.coalesce(F.sum("inside").over(before), F.lit(0)))
            .filter("place >= below and place < below + inside").select("key", "place", "low", "high", "below", "inside"))


def exact_quantiles(values: DataFrame, keys: list[str], value_col: str, probabilities: list[float]) -> DataFrame:
    """``(*keys, n, quantiles)``: the quantiles of each group's values, in the order of the probabilities.

    They are interpolated linearly between order statistics, at position
    (n - 1) p from 0.  Null and NaN values are ignored, a null key is a key like any other, and
    groups without values are left out.
    """
    key = F.struct(F.lit(1).alias("_"), *keys)
    rows = values.select(key.alias("key"), F.col(value_col).cast("double").alias("value")).filter(
        "value is not null and not isnan(value)")
    groups = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")),
                    "quantile_groups")
    positions = F.array(*[(F.col("n") - 1) * F.lit(float(p)) for p in probabilities])
    asked = groups.select("*", F.posexplode(positions).alias("i", "position"))
    ends = F.array(F.floor("position"), F.ceil("position"))
    brackets = asked.select("key", "low", "high", F.explode(ends).alias("place"), F.lit(0).cast("long").alias("below"),
                            F.col("n").alias("inside")).distinct()
    is_open = (F.col("inside") > FEW) & (F.col("low") < F.col("high"))
    while not brackets.filter(is_open).isEmpty():
        brackets = stored(_narrowed(rows, brackets.filter(is_open)).union(
            brackets.filter(~is_open).select("key", "place", "low", "high", "below", "inside")), "quantile_brackets")
    several = brackets.filter("low < high")
    sorted_few = (rows.join(several, "key").filter("value between low and high").groupBy("key", "place", "below")
                  .agg(F.sort_array(F.collect_list("value")).alias("few")))
    found = brackets.filter("low = high").select("key", "place", F.col("low").alias("value")).union(
        sorted_few.select("key", "place", F.get("few", (F.col("place") - F.col("below")).cast("int"))))
    lower, upper = (found.select("key", F.col("place").alias(f"{name}_place"), F.col("value").alias(name)) for name in ("lower", "upper"))
    between = (asked.withColumns({"lower_place": F.floor("position"), "upper_place": F.ceil("position")})
               .join(lower, ["key", "lower_place"]).join(upper, ["key", "upper_place"]))
    value = F.when(F.col("lower") == F.col("upper"), F.col("lower")).otherwise(
        (F.col("upper_place") - F.col("position")) * F.col("lower") + (F.col("position") - F.col("lower_place")) * F.col("upper"))
    listed = between.groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("i", value.alias("value")))).alias("found"))
    return listed.select(*[F.col(f"key.{k}").alias(k) for k in keys], "n", F.col("found.value").alias("quantiles"))
