"""Join of texts that differ by few edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters in a gram.  An edit changes at most this many grams of a text.
GRAM = 3


def nearly_equal_texts(texts: DataFrame, text_col: str, per_edit: int = 10) -> DataFrame:
    """Pairs of different texts with at most one edit for every ``per_edit`` characters of the longer.

    Returns ``text_a`` < ``text_b`` and ``distance``, each pair once.  An
    edit inserts, deletes or replaces one character.

    Texts that a few edits turn into each other have a rare gram in common:
    of a text's grams, ordered from the rarest in the whole table, the
    first ``GRAM`` for each allowed edit, and one more, are enough.  Only
    texts that share one of these are compared, however common their other
    words are.
    """
    size = F.char_length("text")
    # The longer text of a pair has at most one part in per_edit - 1 more.
    edits = F.floor(F.col("size") / (per_edit - 1)).cast("int")
    distinct = (
        texts.select(F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
        .withColumn("size", size)
        .withColumn("edits", edits)
        .where("edits > 0")
    )
    starts = F.sequence(F.lit(1), F.col("size") - GRAM + 1)
    grams = distinct.withColumn("gram", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substr("text", i, F.lit(GRAM))))))
    counts = grams.groupBy("gram").agg(F.count("*").alias("texts"))
    rarest = Window.partitionBy("text").orderBy("texts", "gram")
    marked = (
        grams.join(counts, "gram")
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= F.col("edits") * GRAM + 1) & (F.col("texts") > 1))
        .select("gram", "text", "size")
    )
    a, b = marked.alias("a"), marked.alias("b")
    longer = F.greatest("a.size", "b.size")
    close = F.abs(F.col("a.size") - F.col("b.size")) * per_edit <= longer
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.text") < F.col("b.text")) & close)
    pairs = pairs.select(F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b"), longer.alias("longer")).distinct()
    return pairs.withColumn("distance", F.levenshtein("text_a", "text_b")).where(F.col("distance") * per_edit <= F.col("longer")).drop("longer")
