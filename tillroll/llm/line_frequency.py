"""Quality rules for documents, with lines that many documents of a host repeat removed.

Everything here is DataFrame expressions, without Python on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import land
from tillroll.llm.words import SPACE, SPACE_PATTERN, column_words

#: Words in a window whose repetition counts against a text.
REPEAT_WINDOW = 5
_WORD_IN_LINE = "[^ \\t-\\r]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once for all its uses inside lambdas."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that occurs more than once.

    Windows are compared by 64-bit hashes.  Sorting the hashes with their
    places puts equal windows side by side, so long texts take n log n steps.
    """
    last = F.size(words) - size

    def hashes(of: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(*[F.get(of, i + k - 1) for k in range(size)]))

    def covered(places: Column) -> Column:
        gap = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(gap, F.lit(0), lambda total, x: total + x)

    def repeats(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            ordered,
            lambda o: _let(
                F.sort_array(
                    F.transform(
                        F.filter(o, lambda x, i: (x["h"] == F.when(i > 0, F.get(o, i - 1)["h"])) .eqNullSafe(True) | (x["h"] == F.get(o, i + 1)["h"]).eqNullSafe(True)),
                        lambda x: x["i"],
                    )
                ),
                covered,
            ),
        )

    counted = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda w: _let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(0)),
    )
    return F.when(last < 1, 0).otherwise(counted).cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Counts that judge each text by itself, and whether it fails.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that repeat an earlier
    one); ``n_repeat_words`` (see ``repeated_words``); ``failed`` if there are
    fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    of them are repeated.  A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD_IN_LINE))
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumns({"words": column_words(F.col("text")), "lines": lines})
        .select(
            "id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
        .withColumn("failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumnRenamed("id", id_col)
    )


def _found_lines(text: Column) -> Column:
    """Lines with a word, as (hash of the trimmed lower-case form, words)."""
    trimmed = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE.decode())))
    return F.transform(
        F.filter(trimmed, lambda x: x != ""),
        lambda x: F.struct(F.xxhash64(F.lower(x)).alias("line"), F.size(F.split(x, SPACE_PATTERN)).alias("words")),
    )


def frequent_lines(docs: DataFrame, max_docs: int = 100, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, host, line, words): the lines of each document that are boilerplate of its host.

    ``line`` is a hash of the trimmed lower-case form, ``words`` the words of
    all its occurrences in the document.  A line is boilerplate if more than
    ``max_docs`` different documents of a host hold it.  Documents with the
    same set of lines are copies, which is no sign of boilerplate, and count
    once.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), _found_lines(F.col(text_col)).alias("found"))
    rows = land(found.withColumn("line_set", F.xxhash64(F.sort_array(F.array_distinct("found.line")))), "hashed-lines")
    common = land(
        rows.select("host", F.explode(F.array_distinct("found.line")).alias("line"))
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > max_docs)
        .select(F.col("host").alias("of_host"), F.col("line").alias("of_line")),
        "common-lines",
    )
    of_line = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line"))
    hits = land(
        rows.select("id", "host", "line_set", F.explode("found").alias("of"))
        .select("id", "host", "line_set", F.col("of.line").alias("line"), F.col("of.words").alias("words"))
        .join(common, of_line)
        .groupBy("id", "host", "line", "line_set")
        .agg(F.sum("words").alias("words")),
        "common-line-places",
    )
    boilerplate = (
        hits.groupBy(F.col("host").alias("of_host"), F.col("line").alias("of_line"))
        .agg(F.count_distinct("line_set").alias("different"))
        .where(F.col("different") > max_docs)
    )
    return hits.join(boilerplate, of_line).groupBy("id", "host", "line").agg(F.sum("words").alias("words"))


def judge_documents(
    docs: DataFrame,
    max_docs: int = 100,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The measures of each text, the boilerplate lines it loses and whether it is kept.

    Returns the columns of ``text_measures`` with ``lost_lines`` (hashes, null
    if none), ``lost_words`` and ``kept``.  A document is rejected if it
    fails by its measures, or if boilerplate made up so much of it that
    fewer than ``min_words`` words remain.  Rows that repeat an id lose the
    same lines.
    """
    lost = (
        frequent_lines(docs, max_docs, id_col, host_col, text_col)
        .groupBy(F.col("id").alias("lost_id"))
        .agg(F.collect_set("line").alias("lost_lines"), F.sum("words").alias("lost_words"))
    )
    measures = text_measures(docs, id_col, text_col, min_words, max_repeat_percent)
    left = F.col("n_words") - F.coalesce(F.col("lost_words"), F.lit(0))
    return (
        measures.join(lost, F.col(id_col).eqNullSafe(F.col("lost_id")), "left")
        .drop("lost_id")
        .withColumn("lost_words", F.coalesce(F.col("lost_words"), F.lit(0)))
        .withColumn("kept", ~F.col("failed") & (left >= min_words))
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The kept documents with their own columns, their text without boilerplate lines."""
    verdicts = judge_documents(docs, id_col=id_col, text_col=text_col, **options)
    # Rows that repeat an id are kept if any of them is good.
    verdicts = verdicts.groupBy(F.col(id_col).alias("judged_id")).agg(F.max("kept").alias("judged_kept"), F.first("lost_lines").alias("judged_lines"))
    text = F.col("row")[text_col]
    kept_lines = F.filter(F.split(text, "\n"), lambda x: ~F.exists(_found_lines(x), lambda f: F.array_contains("judged_lines", f["line"])))
    cleaned = F.when(F.col("judged_lines").isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
    return (
        docs.select(F.struct("*").alias("row"))
        .join(verdicts.where("judged_kept"), F.col("row")[id_col].eqNullSafe(F.col("judged_id")))
        .select(F.col("row").withField(text_col, cleaned).alias("row"))
        .select("row.*")
    )
