"""Fuzzy line deduplication over a corpus, in DataFrame operations only.

Lines are normalised (lower case, single blanks) and equal ones counted as
one.  Similar lines share runs of two words, so every distinct line is looked
up by ten of its runs.  Runs of longer words come first, as few other lines
have them; among those a hash decides, so that similar lines pick the same
ones.  In short lines a few letters can touch every run of words.  They are
looked up by their runs of characters too, one of which always stays whole.
Lengths, outlines of one character a word and, for long lines, a SimHash of the
words sort out most lines that only share a phrase; the edit distance of the
texts decides.  Of every connected group of lines only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import acos, ceil, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsight.functions.geometry import let
from hubsight.llm.columns import WORD_CHARACTER, bits_apart, others, words
from hubsight.llm.neighbours import near_groups
from hubsight.session import stored

RESULT_COLUMNS = ["n_lines", "n_removed"]
#: Runs of two words by which a line is looked up.
RUNS = 10
#: Runs that tell a line's neighbours: hardly any similar line shares none of so many.
ENOUGH = 5
#: Letters from which on a run of two words counts as rare.
RARE = 16
#: Characters up to which a line is looked up by its runs of characters too.
SHORT = 24
#: Characters from which on a fingerprint takes less time than the distances it spares.
TELLING = 1000
#: Bits of a fingerprint, as many as can be counted in lines of any length.
BITS = 62
#: Characters up to which the edit distance is cheapest in one go.
PART = 256
#: Characters of the parts in which longer lines are compared first.
SMALL_PART = 64
#: Characters up to which lines are compared as a whole, and of the parts of longer ones.
WHOLE = 4000
LARGE_PART = 1000
#: Characters by which the end of a part is found again in another line.
ANCHOR = 24
#: Share of words in the same order that long lines have in common if they are to be compared by edit distance.
COMMON_WORDS = 0.39
#: Words from which on a quarter of them tells how many two lines have in common.
MANY_WORDS = 64
#: Characters a word from which on a line's words are too long to tell.
LONG_WORD = 12


def _majority(hashes: str, lane: int) -> Column:
    """The bits that more than half of an array's hashes have set; it holds under 2**(lane-1) hashes.

    One pass counts several bits, ``lane`` bits apart in one long.  Adding the
    same number to every counter then lifts those over half into their top
    bit, so that all of them are read at once.
    """
    ones = sum(1 << lane * i for i in range(63 // lane))
    lift = ((1 << lane - 1) - 1 - F.floor(F.size(hashes) / 2)) * F.lit(ones)

    def bits(j: int) -> Column:
        counts = F.aggregate(hashes, F.lit(0).cast("long"),
                             lambda s, h: s + F.shiftrightunsigned(h, j).bitwiseAND(F.lit(ones)))
        over = (counts + lift).bitwiseAND(F.lit(ones << lane - 1))
        return F.shiftleft(F.shiftrightunsigned(over, lane - 1), j)

    return reduce(lambda a, b: a.bitwiseOR(b), map(bits, range(lane)))


def _fingerprint(hashes: str) -> Column:
    """SimHash of ``BITS`` bits, the same ones whatever the number of hashes."""
    size = F.size(hashes)
    bits = F.when(size < 1 << 6, _majority(hashes, 7)).when(size < 1 << 8, _majority(hashes, 9)).otherwise(_majority(hashes, 31))
    return bits.bitwiseAND(F.lit((1 << BITS) - 1))


def _word_runs(line_words: str) -> Column:
    """Hashes of up to ``RUNS`` runs of two words, the same ones in similar lines; the last word is a run of its own."""
    def run(word: Column, after: Column) -> Column:
        common = F.greatest(F.lit(0), RARE - F.length(word) - F.coalesce(F.length(after), F.lit(0))).cast("long")
        return F.shiftleft(common, 58).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word, after), 6))
    runs = F.zip_with(line_words, F.slice(line_words, F.lit(2), F.size(line_words)), run)
    return F.slice(F.array_distinct(F.sort_array(runs)), 1, RUNS)


def _character_runs(line: str, similarity: float) -> Column:
    """Hashes of all runs of characters so long that two lines of the given similarity share one.

    ``k`` edits leave ``k + 1`` pieces of a line whole.  With marks put at both
    ends, the longest piece has at least ``similarity / (1 - similarity)``
    characters.
    """
    size = max(1, min(SHORT, int(similarity / (1 - similarity + 1e-9) + 1e-6)))
    marks = F.lit("\n" * ceil(size / 2))
    marked = F.concat(marks, F.col(line), marks)
    return F.transform(F.sequence(F.lit(1), F.length(marked) - size + 1),
                       lambda i: F.xxhash64(F.substring(marked, i, F.lit(size))))


def _allowed(length: Column, similarity: float) -> Column:
    """Edits that two lines may lie apart, the longer of which has ``length`` characters."""
    return F.floor((1 - similarity) * length + 1e-6).cast("int")


def _similar_marks(similarity: float) -> Callable[[Column, Column], Column]:
    """Whether two lines can be similar by their lengths and outlines.

    Short lines, and those of a few long words, which one edit in each would
    change, are told by their lengths alone.
    """
    def near(x: Column, y: Column) -> Column:
        length = F.greatest(x["length"], y["length"])
        few = F.least(F.length(x["outline"]), F.length(y["outline"])) * LONG_WORD <= length
        return ((F.abs(x["length"] - y["length"]) <= _allowed(length, similarity))
                & ((length <= SHORT) | few | _share_words(x["outline"], y["outline"])))
    return near


def _similar_fingerprints(x: str, y: str, similarity: float) -> Column:
    """Whether two lines can be similar by their fingerprints; lines too short for one always can.

    Lines that share a part ``s`` of their words differ in about ``acos(s) / pi``
    of the bits; three and a half standard deviations more are let through.
    """
    part = acos(similarity) / pi
    bits = round(BITS * part + 3.5 * sqrt(BITS * part * (1 - part)))
    return F.coalesce(bits_apart(F.col(x), F.col(y)) <= bits, F.lit(True))


def _lines(docs: DataFrame) -> DataFrame:
    """``(id, print, text)`` documents to their lines with a word: place, words and hash of the normalised line."""
    return (docs.filter("id is not null")
            .select("id", "print", F.posexplode(F.split(F.lower("text"), "\n")).alias("pos", "line"))
            # Asked of the line, not of its words, which Spark would split twice to filter first.
            .filter(F.rlike("line", F.lit(WORD_CHARACTER)))
            .select(F.struct("id", "print", "pos").alias("place"), words(F.col("line")).alias("words"))
            .withColumn("line_id", F.xxhash64("words")))


def _told(line_words: str) -> Column:
    """Hashes of the words of four letters or more; short words are much the same in every line.

    A line without longer words is told by all it has.
    """
    telling = let(F.filter(line_words, lambda w: F.length(w) > 3),
                  lambda longer: F.when(F.size(longer) > 0, longer).otherwise(F.col(line_words)))
    return F.transform(telling, lambda w: F.xxhash64(w))


def _line_texts(docs: DataFrame, distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(line_id, line, fingerprint)`` for the lines in ``pairs``, read at their first places; other documents are not split."""
    asked = pairs.select(F.col("a").alias("asked")).union(pairs.select("b")).distinct()
    places = (distinct.join(asked, F.col("line_id") == F.col("asked"))
              .groupBy(F.col("place.id").alias("at_id"), F.col("place.print").alias("at_print"))
              .agg(F.collect_list(F.struct("line_id", "place.pos")).alias("places")))
    # Written first, so that Spark knows its size and shuffles the documents only if it is large.
    places = stored(places, "line_places")
    found = (docs.join(places, (F.col("id") == F.col("at_id")) & (F.col("print") == F.col("at_print")))
             .select("places", F.split(F.lower("text"), "\n").alias("lines"))
             .select(F.inline(F.transform("places", lambda p: F.struct(
                 p["line_id"].alias("line_id"), F.get("lines", p["pos"]).alias("line"))))))
    # Repeated rows of a document hold the same line again.
    texts = (found.groupBy("line_id").agg(F.min("line").alias("line")).select("line_id", words(F.col("line")).alias("words"))
             .select("line_id", F.array_join("words", " ").alias("line"), _told("words").alias("h")))
    return texts.select("line_id", "line", F.when(F.length("line") >= TELLING, _fingerprint("h")).alias("fingerprint"))


def _sum_of_parts(x: str, y: str, part: int) -> Column:
    """Edit distances of the parts of two lines, added up; never less than that of the lines.

    ``x`` is cut every ``part`` characters, and ``y`` where the characters that
    follow in ``x`` are found again, so that words put in or left out shift
    one part only.  Equal parts cost next to nothing.
    """
    x, y = F.col(x), F.col(y)
    start = F.struct(F.lit(1).alias("x"), F.lit(1).alias("y"), F.lit(0).alias("total"))

    def at(i: Column, j: Column, total: Column) -> Column:
        return F.struct(i.cast("int").alias("x"), j.cast("int").alias("y"), total.cast("int").alias("total"))

    def compared(s: Column, size: Column) -> Column:
        """Compare the next part of ``x`` with ``size`` characters of ``y``."""
        return at(s["x"] + part, s["y"] + size,
                  s["total"] + F.levenshtein(F.substring(x, s["x"], F.lit(part)), F.substring(y, s["y"], size)))

    def step(s: Column, _: Column) -> Column:
        same = F.substring(x, s["x"], F.lit(part + ANCHOR)) == F.substring(y, s["y"], F.lit(part + ANCHOR))
        found = F.call_function("locate", F.substring(x, s["x"] + part, F.lit(ANCHOR)), F.substring(y, s["y"], F.lit(2 * part)))
        return F.when(same, at(s["x"] + part, s["y"] + part, s["total"])).otherwise(
            let(found, lambda f: compared(s, F.when(f > 1, f - 1).otherwise(part))))

    def end(s: Column) -> Column:
        return s["total"] + F.levenshtein(F.substring(x, s["x"], F.length(x)), F.substring(y, s["y"], F.length(y)))
    # What is left of ``x`` is shorter than two parts, so that an anchor always follows a part.
    return F.aggregate(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor(F.length(x) / part).cast("int") - 1)), start,
                       lambda s, i: F.when(i == 0, s).otherwise(step(s, i)), end)


def _distance_by_parts(x: str, y: str) -> Column:
    """Edit distance of two lines; very long ones are compared in large parts, which may add a little."""
    return F.when(F.greatest(F.length(x), F.length(y)) <= WHOLE, F.levenshtein(x, y)).otherwise(_sum_of_parts(x, y, LARGE_PART))


def _outline(line_words: str) -> Column:
    """A line with one character for each word; one in 128 different words has the same one."""
    return F.array_join(F.transform(line_words, lambda w: F.char(F.xxhash64(w).bitwiseAND(F.lit(127)))), "")


def _share_words(x: Column, y: Column) -> Column:
    """Whether two outlines have ``COMMON_WORDS`` of the longer one's words in common, in the same order.

    Lines with a quarter of their words changed still share three quarters;
    those that only quote the same passage share little else.  Of many words
    the same quarter is compared in both lines, which takes a sixteenth of the time.
    """
    many = F.least(F.length(x), F.length(y)) >= MANY_WORDS
    x, y = [F.when(many, F.translate(o, "".join(map(chr, range(1, 97))), "")).otherwise(o) for o in (x, y)]
    most = F.ceil((1 - COMMON_WORDS) * F.greatest(F.length(x), F.length(y))).cast("int")
    return F.call_function("levenshtein", x, y, most) >= 0


def _similar(docs: DataFrame, distinct: DataFrame, similarity: float):
    """A check of ``(a, b)`` pairs of line ids by edit distance over the longer line's length.

    The time a distance takes grows with the square of the length.  Most near
    copies differ in a few places only, which comparing small parts shows in
    less time.  Parts can add up to more than the distance, so the others are
    compared as a whole.
    """
    def verify(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "line_pairs")
        texts = stored(_line_texts(docs, distinct, pairs), "line_texts")
        x, y = texts.toDF("a", "x", "x_print"), texts.toDF("b", "y", "y_print")
        length = F.greatest(F.length("x"), F.length("y"))
        within = F.call_function("levenshtein", F.col("x"), F.col("y"), F.col("allowed")) >= 0
        whole = F.when(length <= WHOLE, within).otherwise(_distance_by_parts("x", "y") <= F.col("allowed"))
        # Few rows, but each takes long: they are spread over many tasks.
        spread = pairs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
        return (spread.join(x, "a").join(y, "b").filter(_similar_fingerprints("x_print", "y_print", similarity))
                .withColumn("allowed", _allowed(length, similarity))
                .filter(((length > PART) & (_sum_of_parts("x", "y", SMALL_PART) <= F.col("allowed"))) | whole)
                .select("a", "b"))
    return verify


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines`` and ``n_removed``.

    Lines are repeated if links of edit similarity ``similarity`` or more
    connect them; the one first by id and position stays.  Lines without a
    word stay where they are.  A document may end up empty but is not
    dropped.  A null text stays null, and a row without an id is left as it
    is.  Repeated rows count as one document and keep the same lines.
    """
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .withColumn("print", F.xxhash64("text"))
    told = (_lines(keyed).withColumn("line", F.array_join("words", " ")).withColumn("length", F.length("line"))
            .select("place", "line_id", F.struct("length", _outline("words").alias("outline")).alias("mark"),
                    F.when(F.col("length") > SHORT, _word_runs("words"))
                    .otherwise(F.concat(_word_runs("words"), _character_runs("line", similarity))).alias("runs")))
    distinct = stored(told.groupBy("line_id").agg(F.min("place").alias("place"), F.first("mark").alias("mark"),
                                                  F.first("runs").alias("runs")), "distinct_lines")
    # A short line may share a single run of characters with a similar one, so it is looked up by all.
    groups = near_groups(distinct.select(F.col("line_id").alias("id"), "mark", "runs"), F.array_distinct("runs"),
                         _similar_marks(similarity), _similar(keyed, distinct, similarity), F.when(F.col("mark.length") > SHORT, ENOUGH))
    first = (distinct.join(groups, distinct.line_id == groups.node, "left")
             .groupBy(F.coalesce("component", "line_id")).agg(F.min("place").alias("place")))
    kept = (first.groupBy(F.col("place.id").alias("kept_id"), F.col("place.print").alias("kept_print"))
            .agg(F.collect_list("place.pos").alias("kept")))

    result = docs.select(F.struct(*others(docs, [*RESULT_COLUMNS, text_col])).alias("input"), F.col(f"`{id_col}`").alias("id"),
                         F.col(f"`{text_col}`").alias("text"), F.xxhash64(f"`{text_col}`").alias("print"))
    result = (result.join(kept, (F.col("id") == F.col("kept_id")) & (F.col("print") == F.col("kept_print")), "left")
              .select("input", "id", "text", F.split("text", "\n").alias("lines"),
                      F.coalesce("kept", F.array().cast("array<int>")).alias("kept")))
    blank = F.array_remove(F.transform("lines", lambda x, i: F.when(F.rlike(x, F.lit(WORD_CHARACTER)), -1).otherwise(i)), -1)
    result = result.select("*", blank.alias("blank"))
    stay = F.sort_array(F.concat("kept", "blank"))
    n_lines = F.coalesce(F.size("lines") - F.size("blank"), F.lit(0))
    whole = F.col("id").isNull() | F.col("text").isNull() | (F.size("kept") == n_lines)
    text = F.when(whole, F.col("text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    columns = [text.alias(c) if c.lower() == text_col.lower() else F.col(f"input.`{c}`")
               for c in docs.columns if c.lower() not in RESULT_COLUMNS]
    return result.select(*columns, n_lines.alias("n_lines"),
                         F.when(whole, 0).otherwise(n_lines - F.size("kept")).alias("n_removed"))
