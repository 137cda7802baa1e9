"""Invoice lines as JSON documents: encoding lines, and reading stored documents back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.spread import spread_small_input
from tillroll.schema import LINE_FIELDS

# JSON options for the stored form: explicit nulls and millisecond ISO wall-clock times.
DOCUMENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


def document_json(df: DataFrame, names) -> Column:
    """The named columns of ``df`` as one JSON object.

    Nulls are written explicitly, floating-point values are rounded to 10
    decimals and NaN becomes null, times are ``yyyy-MM-ddTHH:mm:ss.SSS``
    text.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def encoded(name):
        if isinstance(kinds[name], (T.DoubleType, T.FloatType)):
            return F.round(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")), 10).alias(name)
        return F.col(name)

    return F.to_json(F.struct(*[encoded(n) for n in names]), DOCUMENT_JSON_OPTIONS)


def to_documents(df: DataFrame, fields=None) -> DataFrame:
    """Encode each row as one JSON document (column ``document``), see ``document_json``.

    ``fields`` picks and orders the columns (all by default).
    """
    return df.select(document_json(df, df.columns if fields is None else fields).alias("document"))


def lines_to_documents(lines: DataFrame) -> DataFrame:
    """Encode each line as the stored document of the collection: the eight line fields."""
    return to_documents(lines, LINE_FIELDS)


# Reading stored documents ------------------------------------------------------
#
# A body is parsed twice, both times on the JVM: ``try_parse_json`` gives a
# VARIANT (null unless valid JSON) whose object is read as
# MAP<STRING, VARIANT>, which tells each value's JSON type; ``from_json`` as
# MAP<STRING, STRING> keeps each number's token text, which tells an integer
# token (no fraction, no exponent) from a float token.

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Failure order of the line fields when a document is validated.
FIELD_ORDER = LINE_FIELDS


def _key_is(field: str):
    lowered = field.lower()
    return lambda k, v: F.lower(k) == F.lit(lowered)


# Key spellings read directly; documents with any other key take the
# general case-insensitive lookup over all their keys.
_USUAL_KEYS = [k for f in LINE_FIELDS for k in (f, f.lower())]
# from_json reads the usual spellings as VARIANT values in one streaming
# pass; the positional cast gives the fields names that differ beyond case.
_USUAL_STRUCT = "struct<" + ", ".join(f"`{k}`: variant" for k in _USUAL_KEYS) + ">"
_POSITIONAL_STRUCT = "struct<" + ", ".join(f"k{i}: variant" for i in range(len(_USUAL_KEYS))) + ">"


def _with_parsed(docs: DataFrame) -> DataFrame:
    """Add, per document, whether it is a JSON object and, per line field, its
    value, JSON type, number and text.

    Most documents spell keys either canonically or in lower case, so one
    ``from_json`` pass reads the sixteen usual spellings as VARIANT values.
    Only documents carrying some other key (a rarer spelling, or an extra
    key) also take the general lookup: a case-insensitive filter over the
    document's map of keys.  Each step is its own projection so that every
    parse and lookup runs once per document.
    """
    body = F.col("body")
    parsed = spread_small_input(docs).withColumns(
        {
            "_obj": F.try_parse_json(body).isNotNull() & F.ltrim(body).startswith("{"),
            "_usual": F.from_json(body, _USUAL_STRUCT).cast(_POSITIONAL_STRUCT),
            "_odd": F.size(F.array_except(F.json_object_keys(body), F.array(*[F.lit(k) for k in _USUAL_KEYS]))) > 0,
        }
    )
    parsed = parsed.withColumn(
        "_map",
        F.when(F.col("_obj") & F.col("_odd"), F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")),
    )
    lookups = {}
    for i, field in enumerate(LINE_FIELDS):
        direct = F.coalesce(F.col("_usual")[f"k{2 * i}"], F.col("_usual")[f"k{2 * i + 1}"])
        general = F.get(F.map_values(F.map_filter(F.col("_map"), _key_is(field))), 0)
        lookups[f"_v{i}"] = F.when(~F.col("_obj"), F.lit(None)).when(F.col("_odd"), general).otherwise(direct)
    parsed = parsed.withColumns(lookups)
    details = {}
    for i in range(len(LINE_FIELDS)):
        v = F.col(f"_v{i}")
        details[f"_m{i}"] = v.isNotNull()
        details[f"_t{i}"] = F.schema_of_variant(v)
        details[f"_n{i}"] = F.try_variant_get(v, "$", "double")
        details[f"_s{i}"] = F.try_variant_get(v, "$", "string")
        details[f"_z{i}"] = F.is_variant_null(v)
    return parsed.withColumns(details)


class _Value:
    """The value of one line field in a parsed document, matched ignoring key case."""

    def __init__(self, field: str):
        i = LINE_FIELDS.index(field)
        self.v = F.col(f"_v{i}")
        self.type = F.col(f"_t{i}")
        self.present = F.col(f"_m{i}")
        self.is_null = ~self.present | F.col(f"_z{i}")
        self.is_string = ~self.is_null & (self.type == "STRING")
        self.is_number = ~self.is_null & self.type.rlike(_NUMERIC_TYPE)
        self.number = F.col(f"_n{i}")
        self.text = F.col(f"_s{i}")
        self.integral = self.is_number & (self.number == F.floor(self.number))

    def as_code(self):
        """Text as written; a number as integer text when it has no fraction."""
        as_int = F.try_variant_get(self.v, "$", "decimal(38,0)").cast("string")
        return F.when(self.is_string, self.text).when(self.integral, as_int).when(self.is_number, self.text)

    def code_ok(self):
        return self.is_null | self.is_string | self.is_number

    def as_text(self):
        return F.when(self.is_string | self.is_number, self.text)

    def as_integer(self):
        """A JSON integer, a float with zero fraction, or integer text."""
        return F.when(self.integral, F.try_variant_get(self.v, "$", "bigint")).when(
            self.is_string, F.trim(self.text).try_cast("bigint")
        )

    def integer_ok(self):
        return self.is_null | (self.integral & self.as_integer().isNotNull())

    def as_price(self):
        numeric_text = self.is_string & self.text.rlike(_NUMERIC_TEXT)
        return F.when(self.is_number, self.number).when(numeric_text, F.trim(self.text).try_cast("double"))

    def price_ok(self):
        return self.is_null | self.as_price().isNotNull()

    def as_timestamp(self):
        """ISO text as wall-clock time (a trailing Z dropped), or epoch milliseconds as UTC wall-clock."""
        # The cast alone would also take a year or a month for a time.
        dated = F.when(self.text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.regexp_replace(self.text, r"[Zz]$", ""))
        iso = dated.try_cast("timestamp_ntz")
        millis = F.round(self.number).cast("bigint")
        return F.when(self.is_string, iso).when(
            self.is_number, F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        )

    def timestamp_ok(self):
        return self.is_null | self.as_timestamp().isNotNull()


def _typed_fields():
    values = {f: _Value(f) for f in LINE_FIELDS}
    typed = {
        "InvoiceNo": values["InvoiceNo"].as_code(),
        "StockCode": values["StockCode"].as_code(),
        "Description": values["Description"].as_text(),
        "Quantity": values["Quantity"].as_integer(),
        "InvoiceDate": values["InvoiceDate"].as_timestamp(),
        "UnitPrice": values["UnitPrice"].as_price(),
        "CustomerID": values["CustomerID"].as_integer(),
        "Country": values["Country"].as_text(),
    }
    ok = {
        "InvoiceNo": values["InvoiceNo"].code_ok(),
        "StockCode": values["StockCode"].code_ok(),
        "Description": values["Description"].code_ok(),
        "Quantity": values["Quantity"].integer_ok(),
        "InvoiceDate": values["InvoiceDate"].timestamp_ok(),
        "UnitPrice": values["UnitPrice"].price_ok(),
        "CustomerID": values["CustomerID"].integer_ok(),
        "Country": values["Country"].code_ok(),
    }
    return typed, ok


def _first_failure(ok: dict):
    failing = F.lit(None).cast("string")
    for name in reversed(FIELD_ORDER):
        failing = F.when(~ok[name], F.lit(name)).otherwise(failing)
    return failing


def classify_documents(docs: DataFrame) -> DataFrame:
    """Every document with its typed line fields and, if rejected, reason and field.

    reason is 'malformed_json' when the body is not a JSON object, else
    'bad_value' when a present, non-null field cannot take its type; field
    is then the first failing field in line-field order.  Accepted
    documents have a null reason.
    """
    typed, ok = _typed_fields()
    parsed = _with_parsed(docs)
    failing = _first_failure(ok)
    columns = [
        *[F.col(c) for c in docs.columns],
        *[typed[f].alias(f) for f in LINE_FIELDS],
        F.when(~F.col("_obj"), "malformed_json").when(failing.isNotNull(), "bad_value").alias("reason"),
        F.when(F.col("_obj"), failing).alias("field"),
    ]
    # The classification is wrapped in a one-row generator: a later filter
    # on reason then stays above it instead of being pushed down with every
    # parse and lookup inlined into the condition.
    return parsed.select(F.inline(F.array(F.struct(*columns))))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Typed invoice-line rows of the documents that are JSON objects.

    Keys match the line fields ignoring case; an absent key or a value
    that cannot be converted is null; other keys are ignored.
    """
    typed, _ = _typed_fields()
    parsed = _with_parsed(docs).where(F.col("_obj"))
    return parsed.select("doc_id", *[typed[f].alias(f) for f in LINE_FIELDS])


def document_collection_scan(docs: DataFrame, collection: str = "shop.lines") -> DataFrame:
    """The typed lines of one stored collection, one row per document."""
    return scan_documents(docs.where(F.col("collection") == collection))


def document_quarantine(docs: DataFrame) -> DataFrame:
    """The rejected documents of every collection, with reason and first failing field."""
    return (
        classify_documents(docs)
        .where(F.col("reason").isNotNull())
        .select("doc_id", "collection", "reason", "field")
    )


def accepted_lines(docs: DataFrame) -> DataFrame:
    """Typed lines of the documents that pass validation, with their collection."""
    return (
        classify_documents(docs)
        .where(F.col("reason").isNull())
        .select("doc_id", "collection", *LINE_FIELDS)
    )


def _json_type(value, raw_text):
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.rlike(_NUMERIC_TYPE) & raw_text.rlike(r"^-?[0-9]+$"), "integer")
        .when(t.rlike(_NUMERIC_TYPE), "float")
    )


def document_field_types(docs: DataFrame) -> DataFrame:
    """Per top-level key folded to lower case: spellings, presence, nulls and JSON types.

    Each document's keys are exploded into rows with plain column
    expressions.  A document counts once per folded key: the few documents
    that spell a key twice are first grouped per (document, key); all
    others go straight to the per-key aggregation, which combines
    map-side before its shuffle.
    """
    body = F.col("body")
    obj = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    parsed = spread_small_input(docs).select("doc_id", obj.alias("_obj"), body).where(F.col("_obj").isNotNull())
    sep = "\u0000"
    folded = F.split(F.lower(F.array_join(F.map_keys(F.col("_obj")), sep)), sep)
    parsed = parsed.select(
        "doc_id",
        F.from_json(body, "map<string,string>").alias("_raw"),
        (F.size(F.array_distinct(folded)) < F.size(folded)).alias("_twice"),
        F.explode(F.col("_obj")).alias("spelling", "_value"),
    )
    rows = parsed.select(
        "doc_id",
        "_twice",
        F.lower(F.col("spelling")).alias("field"),
        "spelling",
        F.is_variant_null(F.col("_value")).alias("is_null"),
        _json_type(F.col("_value"), F.try_element_at(F.col("_raw"), F.col("spelling"))).alias("type"),
    )
    single = rows.where(~F.col("_twice")).select(
        "field",
        F.array("spelling").alias("spellings"),
        "is_null",
        F.when(F.col("type").isNotNull(), F.array("type")).otherwise(F.array().cast("array<string>")).alias("types"),
    )
    twice = (
        rows.where(F.col("_twice"))
        .groupBy("doc_id", "field")
        .agg(
            F.collect_set("spelling").alias("spellings"),
            F.max("is_null").alias("is_null"),
            F.collect_set("type").alias("types"),
        )
        .drop("doc_id")
    )
    return single.unionByName(twice).groupBy("field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias("spellings"),
        F.count("*").alias("documents"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("json_types"),
    )
