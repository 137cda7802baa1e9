"""Personal data in documents: fixed forms, and identifiers found by their context.

Mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They are then the seeds of a search for identifiers that have
no such form: the words before them are patterns, which are scored by how
surely an identifier follows them anywhere in the corpus.  Neighbouring
words with digits that follow good patterns become identifiers themselves
and help to score further patterns, unless they are so short that they
recur by chance; after a few passes, what follows the best patterns is
taken.

Everything here is DataFrame expressions, without Python on the executors.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, has_few_rows, land
from tillroll.llm.words import SPACE_PATTERN, column_words

# The look-behinds and possessive loops keep each search linear in the length
# of a text; they find what the plain forms in the comments find.
FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # Four numbers joined by dots.
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # The longest run of digits with single spaces or dashes between them, if it has 12 to 19.
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMS)

# A word with a digit, up to its last letter or digit, that is no mail or IP address.
_NUMBERED = (
    r"(?=[^0-9 \t-\r]*+[0-9])(?![^@ \t-\r]*+@)(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])"
    r"(?:[^A-Za-z0-9 \t-\r]*+[A-Za-z0-9]++)++"
)
#: Neighbouring words with digits, such as the groups of a number: what may be an identifier.
IDENTIFIER = rf"(?<![^ \t-\r]){_NUMBERED}(?:\)?+[ \t]++(?:-[ \t]++)?+{_NUMBERED})*+"
#: Letters and digits of a value that hardly stands in two places by chance.
TELLING = 5

#: What a text must have for a slower search to find anything in it.
_HINTS = {FORMS["email"]: "@", IDENTIFIER: "[0-9]"}

#: Places of a text that are combined at a time.
BLOCK = 128

#: The last one or two words of a text that ends with white space.
LAST_WORDS = r"(?<![^ \t-\r])(?:[^ \t-\r]++[ \t-\r]++){1,2}$"

_BYTE_NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


class Discovery(NamedTuple):
    """When a pattern is good enough to show new identifiers."""

    #: Different identifiers that must follow it.
    min_values: int = 5
    #: Share of its occurrences that an identifier must follow.
    min_confidence: float = 0.5
    passes: int = 3


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE_NUMBER}(?:\.{_BYTE_NUMBER}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The array that ``body`` makes of a value, which is computed once however often it is used."""
    return F.flatten(F.transform(F.array(value), body))


def _running(amounts: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The amounts of an array combined up to each place, as a running sum or maximum.

    Blocks of ``BLOCK`` are combined first, so a long array costs little
    more for each place than a short one.
    """

    def fold(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), combine)

    def joined(blocks: Column, totals: Column) -> Column:
        before = F.transform(totals, lambda _, i: fold(F.slice(totals, F.lit(1), i)))
        return F.flatten(
            F.zip_with(blocks, before, lambda block, start: F.transform(block, lambda _, i: combine(start, fold(F.slice(block, F.lit(1), i + 1)))))
        )

    def cut(all_amounts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_amounts), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(all_amounts, start, F.lit(BLOCK)))

    return _let(amounts, lambda every: _let(cut(every), lambda blocks: _let(F.transform(blocks, fold), lambda totals: joined(blocks, totals))))


def _matches(text: Column, pattern: str) -> Column:
    """Places of all matches, their text and up to two whole words before each."""
    gaps, values = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The last gap, which may be the whole text, has no match after it.
    before = lambda gap, value: F.when(value.isNotNull(), F.regexp_extract(gap, LAST_WORDS, 0)).alias("before")
    pairs = F.filter(
        F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), before(gap, value), value.alias("value"))),
        lambda x: x["value"].isNotNull(),
    )

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda x: x["gap"] + F.length(x["value"])), lambda a, b: a + b)
        start = lambda x, end: end - F.length(x["value"])
        return F.zip_with(found, ends, lambda x, end: F.struct(start(x, end).alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before")))

    found = _let(pairs, placed)
    return F.when(text.rlike(_HINTS[pattern]), found).otherwise(F.array().cast(_FOUND)) if pattern in _HINTS else found


def _extract(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, spans, others): what has a form in each text, and other words with digits apart from it.

    Both have ``start``, ``kind`` (its place in ``KINDS``, -1 for others), ``end``,
    ``value`` and ``before``, and are sorted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        *[_matches(text, pattern).alias(kind) for kind, pattern in FORMS.items()],
        _matches(text, IDENTIFIER).alias("others"),
    )

    def of_kind(k: int, places: str | Column) -> Column:
        fields = ("end", "value", "before")
        return F.transform(places, lambda x: F.struct(x["start"].alias("start"), F.lit(k).alias("kind"), *[x[f].alias(f) for f in fields]))

    checked = [of_kind(k, F.filter(kind, lambda x: _valid(kind, x["value"]))) for k, kind in enumerate(KINDS)]
    every = F.sort_array(F.concat(*checked, of_kind(-1, "others")))

    def apart(places: Column) -> Column:
        """Other words that no span reaches into: none before them does, and none starts within."""
        reach = _running(F.transform(places, lambda x: F.when(x["kind"] >= 0, x["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))

        def free(x: Column, i: Column) -> Column:
            at, following = x["places"], F.get(places, i + 1)
            return (at["kind"] < 0) & (x["reach"] <= at["start"]) & F.coalesce(following["start"] >= at["end"], F.lit(True))

        return _let(
            F.zip_with(places, reach, lambda at, reach: F.struct(at.alias("places"), reach.alias("reach"))),
            lambda reached: F.transform(F.filter(reached, free), lambda x: x["places"]),
        )

    return found.select("id", "text_hash", every.alias("every")).select(
        "id", "text_hash", F.filter("every", lambda x: x["kind"] >= 0).alias("spans"), _let(F.col("every"), apart).alias("others")
    )


def _patterns(before: Column) -> Column:
    """The last word and the last two words before a place that white space separates from them."""
    words = column_words(F.lower(before))
    last, second = F.get(words, F.size(words) - 1), F.get(words, F.size(words) - 2)
    found = F.filter(F.array(F.xxhash64(last), F.when(second.isNotNull(), F.xxhash64(second, last))), lambda x: x.isNotNull())
    return F.when(before.rlike("[ \\t-\\r]$") & last.isNotNull(), found)


def _occurrences(extracted: DataFrame) -> DataFrame:
    """(pattern, kind, value, telling, id, text_hash, start, end): identifiers and candidates after each pattern; candidates have no kind."""
    found = extracted.select("id", "text_hash", F.explode(F.concat("spans", "others")).alias("x"))
    return found.select(
        F.explode(_patterns(F.col("x.before"))).alias("pattern"),
        F.when(F.col("x.kind") >= 0, F.col("x.kind")).alias("kind"),
        F.xxhash64("x.value").alias("value"),
        (F.length(F.regexp_replace("x.value", "[^A-Za-z0-9]+", "")) >= TELLING).alias("telling"),
        "id",
        "text_hash",
        "x.start",
        "x.end",
    )


def _pattern_totals(docs: DataFrame, patterns: DataFrame, text_col: str) -> DataFrame:
    """(pattern, total): how often each pattern occurs in the corpus with any word after it.

    Few patterns pick their places while the texts are read.  For many, all
    places are counted before they are shuffled, so a frequent word moves
    one row for each task.
    """
    words = F.col("words")
    pairs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda word, i: F.array(F.xxhash64(word), F.when(i > 0, F.xxhash64(F.get(words, i - 1), word))),
    )
    places = docs.select(column_words(F.lower(F.col(text_col))).alias("words")).select(F.explode(F.flatten(pairs)).alias("of_pattern"))
    if has_few_rows(patterns):
        places = places.join(F.broadcast(patterns), F.col("of_pattern") == F.col("pattern"), "left_semi")
    counts = places.groupBy("of_pattern").agg(F.count("*").alias("total"))
    return counts.join(patterns, F.col("of_pattern") == F.col("pattern")).select("pattern", "total")


def good_patterns(docs: DataFrame, occurrences: DataFrame, text_col: str, rule: Discovery) -> DataFrame:
    """(pattern, kind, confidence): patterns that an identifier of a kind follows nearly always.

    Patterns and the values that follow them form a graph.  Seeds have a
    score of one for their kind.  Each pass lets in the patterns that enough
    different scored values follow, those found in earlier passes included.
    A pattern's confidence is the sum of the scores that follow it, divided
    by all its occurrences in the corpus, and a candidate's score the chance
    that at least one of its good patterns is right.
    """
    edges = land(occurrences.groupBy("pattern", "kind", "value", "telling").agg(F.count("*").alias("times")), "all-pattern-values")
    # Other patterns can never become good, whatever is found: too few
    # values follow them, or other words do so too often.
    filled = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"), F.sum("times").alias("filled")).where(F.col("values") >= rule.min_values)
    filled = broadcast_if_small(land(filled.select(F.col("pattern").alias("of_pattern"), "filled"), "possible-patterns"))
    totals = _pattern_totals(docs, filled.select(F.col("of_pattern").alias("pattern")), text_col)
    totals = totals.join(filled, F.col("pattern") == F.col("of_pattern")).where(F.col("filled") >= rule.min_confidence * F.col("total"))
    totals = land(totals.select("of_pattern", F.greatest("total", "filled").alias("total")), "pattern-totals")
    seeds = edges.where("kind is not null").select("value", F.col("kind").alias("of_kind"), F.lit(1.0).alias("score")).distinct()
    edges = land(edges.join(totals, F.col("pattern") == F.col("of_pattern")).select("pattern", "kind", "value", "telling", "times", "total"), "pattern-values")
    seeds = land(seeds.join(edges.select("value").distinct(), "value", "left_semi"), "seed-scores")

    scores, good = seeds, None
    for _ in range(rule.passes):
        scored = land(edges.join(scores, "value").where(F.coalesce(F.col("kind") == F.col("of_kind"), F.lit(True))), "scored-values")
        let_in = scored.groupBy(F.col("pattern").alias("let_in")).agg(F.count_distinct("value").alias("values")).where(F.col("values") >= rule.min_values)
        good = land(
            scored.groupBy("pattern", F.col("of_kind").alias("kind"))
            .agg((F.sum(F.col("times") * F.col("score")) / F.first("total")).alias("confidence"))
            .where(F.col("confidence") >= rule.min_confidence)
            .join(let_in, F.col("pattern") == F.col("let_in"), "left_semi"),
            "good-patterns",
        )
        chance = 1 - F.exp(F.sum(F.log1p(-F.least(F.col("confidence"), F.lit(0.999)))))
        shown = (
            edges.where("kind is null and telling")
            .drop("kind")
            .join(good, "pattern")
            .groupBy("value", F.col("kind").alias("of_kind"))
            .agg(chance.alias("score"))
        )
        scores = land(seeds.union(shown).groupBy("value", "of_kind").agg(F.max("score").alias("score")), "value-scores")
    return good


def find_personal_data(docs: DataFrame, rule: Discovery = Discovery(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each document.

    Returns a row for each document: ``id_col``, ``spans`` (those with a form)
    and ``discovered`` (those found by their context), both arrays of
    ``start``, ``kind`` (its place in ``KINDS``) and ``end``, sorted; places
    count code points, the end exclusive.

    Matches of a form that is not valid (an IP number over 255, a card that
    fails its checksum, a phone number without 9 to 15 digits) are dropped.
    Spans found by context have a digit and never overlap those with a form.  A null or
    empty text has no spans, repeated rows have the same ones, and other
    columns are ignored.
    """
    extracted = land(_extract(docs, id_col, text_col), "personal-data")
    occurrences = _occurrences(extracted)
    good = broadcast_if_small(good_patterns(docs, occurrences, text_col, rule))
    discovered = (
        occurrences.where("kind is null")
        .drop("kind")
        .join(good, "pattern")
        .groupBy("id", "text_hash", "start", "end")
        .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
        .groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("discovered"))
    )
    discovered = broadcast_if_small(land(discovered, "discovered"))
    spans = F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return extracted.join(discovered, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left").select(
        F.col("id").alias(id_col), spans.alias("spans"), F.coalesce("discovered", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("discovered")
    )
