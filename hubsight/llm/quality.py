"""Quality rules: how far a document's letters and words are from its language.

Two fixed rules come first: a document needs 50 words, and at most half of
its words may lie in passages that it repeats.  What passes is compared with
its language by the Jensen-Shannon distance, once over character classes and
once over common words.  The language references are taken over all documents of
the language, so they follow the corpus.

A short text strays from any reference by chance, so each distance is only
read for texts long enough to carry it.  Everything is Spark SQL expressions
in one pass over the texts; what follows reads a narrow table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsight.llm.columns import WORD_CHARACTER, others, words
from hubsight.session import stored

#: Frequent words by language, all lower case, as many for each.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "as", "for", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
PER_LANGUAGE = 12
#: Character classes other than white space and lower-case or other letters.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:?'’\-]",
                     "symbol": r"[^\p{L}\p{M}\p{Nd}\s.,;:?'’\-]"}
SYMBOLS = r"[#*$%&|<>]"
#: Up to so many different repeated windows are looked up in a list; more are found by sorting.
LISTED = 64

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
RESULT_COLUMNS = [*BASE_COLUMNS, "class_distance", "word_distance", "kept"]


def _repeated_positions() -> Column:
    """Positions of the 3-word windows that occur twice or more in a text."""
    listed = F.array_remove(
        F.transform("_windows", lambda h, i: F.when(F.array_contains("_repeated", h), i).otherwise(-1)), -1)
    # Sorted by hash, equal windows stand side by side.
    beside = lambda x, k: F.get("_in_order", k)["h"].eqNullSafe(x["h"])
    found = F.transform(F.filter("_in_order", lambda x, k: beside(x, k - 1) | beside(x, k + 1)), lambda x: x["i"])
    return F.when(F.size("_repeated") <= LISTED, listed).otherwise(found)


def measured(docs: DataFrame, text_col: str, lang_col: str, carry: list[Column]) -> DataFrame:
    """``carry`` plus the base columns and the histograms ``_classes`` and ``_common``, both arrays of counts.

    Columns build on each other in steps, so that each is computed once.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(WORD_CHARACTER)))
    listed = F.create_map(*[x for lang, ws in COMMON_WORDS.items()
                            for x in (F.lit(lang), F.array(*map(F.lit, ws)))])
    frequent = F.lit(None).cast("array<string>")
    for lang, ws in COMMON_WORDS.items():
        forms = [*ws, *(w.capitalize() for w in ws)]
        frequent = F.when(F.col("_lang") == lang, F.filter("_words", lambda w: w.isin(forms))).otherwise(frequent)
    steps = docs.select(*carry, text.alias("_text"), F.col(f"`{lang_col}`").alias("_lang"), words(text).alias("_words"))
    steps = steps.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
                         lines.alias("_lines"), frequent.alias("_frequent"), F.try_element_at(listed, "_lang").alias("_listed"),
                         F.regexp_replace("_text", r"[a-z\s]+", "").alias("_marks"),
                         F.length(F.array_join("_words", "")).cast("long").alias("word_chars"))
    steps = steps.select("*", F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))).alias("_windows"))
    steps = steps.select("*", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                                     F.sort_array("_windows")).alias("_sorted"))
    steps = steps.select("*", F.array_distinct(F.filter("_sorted", lambda h, i: F.get("_sorted", i - 1) == h)).alias("_repeated"))
    steps = steps.select("*", F.when(F.size("_repeated") > LISTED, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_in_order"))
    steps = steps.select("*", F.when(F.col("_repeated").isNotNull(), _repeated_positions()).alias("_at"))
    covered = F.array_distinct(F.concat("_at", F.transform("_at", lambda i: i + 1), F.transform("_at", lambda i: i + 2)))
    marks = F.array(*[F.regexp_count("_marks", F.lit(p)) for p in CHARACTER_CLASSES.values()])
    common = F.when(F.col("_frequent").isNotNull(), F.array(
        *[F.size(F.filter("_frequent", lambda x: F.lower(x) == F.get("_listed", F.lit(k)))) for k in range(PER_LANGUAGE)]))
    steps = steps.select(
        *[c for c in steps.columns if not c.startswith("_")], "_lang",
        F.length("_text").cast("long").alias("_chars"), F.size("_words").cast("long").alias("n_words"),
        F.regexp_count("_marks", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_at").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        marks.alias("_marks"), common.alias("_common"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    return steps.select(
        *[c for c in steps.columns if c not in ("_marks", "_common", "_chars")],
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.concat("_marks", F.array(F.col("_chars") - F.col("word_chars"),
                                   F.col("word_chars") - total("_marks"))).alias("_classes"),
        F.concat("_common", F.array(F.col("n_words") - total("_common"))).alias("_common"))


def _share(counts: str) -> Column:
    """A histogram as shares of its total; null where it is empty or missing."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def _distance(shares: str, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two arrays of shares."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: half(p, q) + half(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _references(shares: DataFrame) -> tuple[Column, Column]:
    """The two references as maps from language to shares; the key ``*`` stands for all documents.

    A reference holds the median share of every bin, which a minority of odd
    documents can't shift, scaled to a total of one.
    """
    medians = [F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000).alias(f"{name}{i}")
               for name, n in (("_classes", len(CHARACTER_CLASSES) + 2), ("_common", PER_LANGUAGE + 1)) for i in range(n)]
    known = F.when(F.col("_lang").isin(list(COMMON_WORDS)), F.col("_lang")).otherwise("*")
    usual = shares.filter(~F.col("base_failed"))
    # One row for each listed language, one for all other documents and one for the whole.
    found = usual.groupBy(known.alias("lang")).agg(*medians).filter("lang <> '*'").collect() \
        + usual.agg(F.lit("*").alias("lang"), *medians).collect()

    def as_map(name: str) -> Column:
        entries = []
        for row in found:
            bins = [row[c] for c in row.asDict() if c.startswith(name) and row[c] is not None]
            if sum(bins):
                entries += [F.lit(row["lang"]), F.array(*[F.lit(b / sum(bins)) for b in bins])]
        return F.create_map(*entries) if entries else F.lit(None).cast("map<string,array<double>>")

    return as_map("_classes"), as_map("_common")


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", carry: list[str] | None = None,
                  class_limit: float = 0.2, class_chars: int = 200,
                  word_limit: float = 0.22, word_count: int = 200) -> DataFrame:
    """Every document with ``RESULT_COLUMNS``; ``kept`` says whether it meets the rules.

    ``class_distance`` is null for texts under ``class_chars`` characters, and
    ``word_distance`` for texts under ``word_count`` words or in a language
    without a word list.  A null distance rejects nothing.  Documents of a
    null or unlisted language are compared with the letters of all documents.
    A null text counts as empty and fails the base rules.  ``carry`` names the
    input columns to return, all by default; one named like a result gives
    way to it.
    """
    given = others(docs if carry is None else docs.select(*[F.col(f"`{c}`") for c in carry]), RESULT_COLUMNS)
    # Input columns travel in one struct, so that no name of theirs can clash with a working column.
    counts = stored(measured(docs, text_col, lang_col, [F.struct(*given).alias("input")]), "quality_counts")
    shares = counts.withColumns({"_chars": F.aggregate("_classes", F.lit(0).cast("long"), lambda s, x: s + x),
                                 "_classes": _share("_classes"), "_common": _share("_common")})
    classes, common = _references(shares)
    class_distance = _distance("_classes", F.coalesce(F.try_element_at(classes, "_lang"), F.try_element_at(classes, F.lit("*"))))
    word_distance = _distance("_common", F.try_element_at(common, "_lang"))
    judged = shares.select(
        "input.*", *BASE_COLUMNS,
        F.when(F.col("_chars") >= class_chars, class_distance).alias("class_distance"),
        F.when(F.col("n_words") >= word_count, word_distance).alias("word_distance"))
    far = (F.coalesce(F.col("class_distance") > class_limit, F.lit(False))
           | F.coalesce(F.col("word_distance") > word_limit, F.lit(False)))
    return judged.select("*", (~F.col("base_failed") & ~far).alias("kept"))
