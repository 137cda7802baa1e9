"""Rewrite stored line documents into one form, so that readers no longer meet mixed keys and value types."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import LINE_FIELDS
from tillroll.sources.documents import classify_documents, document_json
from tillroll.sources.store import CollectionStore, present_version, read_collection, replace_collection

_FOLDED = [field.lower() for field in LINE_FIELDS]


def _is_line_field(key: Column) -> Column:
    return F.lower(key).isin(_FOLDED)


def _fields(body: Column) -> Column:
    """The eight line fields of a body with the agreed keys, as JSON values."""
    return F.from_json(body, "struct<" + ", ".join(f"`{field}`: variant" for field in LINE_FIELDS) + ">")


def _field_values(variants: Column) -> Column:
    """The values of ``_fields``; null where the key is missing.

    A number stands as a double, so its spelling makes no difference, and a
    text keeps its quotes, which tell it from a number.
    """

    def plain(value: Column) -> Column:
        number = F.when(~F.schema_of_variant(value).isin("STRING", "VOID", "BOOLEAN"), F.try_variant_get(value, "$", "double"))
        return F.coalesce(number.cast("string"), F.to_json(value))

    return F.array(*[plain(variants[field]) for field in LINE_FIELDS])


def migrate_documents(docs: DataFrame) -> DataFrame:
    """Every document with its body in the agreed form; ``reason`` and ``field`` tell why one is rejected.

    The new body holds the eight line fields as ``lines_to_documents`` writes
    them, then the document's other keys with their values as they were.
    ``rewritten`` tells whether it differs from the old body as a JSON value;
    both are null for a rejected document, whose ``body`` stays.
    """
    body = F.col("body")
    keys = F.map_filter(
        F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>"), lambda key, _: ~_is_line_field(key)
    )
    extra = F.when(F.size(F.filter(F.json_object_keys(body), lambda key: ~_is_line_field(key))) > 0, F.to_json(keys, {"ignoreNullFields": "false"}))
    classified = classify_documents(docs)
    line = document_json(classified, LINE_FIELDS)
    # The other keys' object continues that of the line fields.
    merged = F.when(extra.isNull(), line).otherwise(
        F.concat(F.substring(line, F.lit(1), F.length(line) - 1), F.lit(","), F.substring(extra, F.lit(2), F.length(extra)))
    )
    migrated = classified.withColumn("_new", F.when(F.col("reason").isNull(), merged))
    one_key_each = F.size(F.filter(F.json_object_keys(body), _is_line_field)) == len(LINE_FIELDS)
    # Both bodies are parsed in a step of their own, so once and not for each field.
    migrated = migrated.withColumns({"_one_each": one_key_each, "_was": _fields(body), "_is": _fields(F.col("_new"))})
    same = F.col("_one_each") & (_field_values(F.col("_was")) == _field_values(F.col("_is")))
    return migrated.select(
        *[F.coalesce("_new", "body").alias("body") if c == "body" else F.col(c) for c in docs.columns],
        F.when(F.col("_new").isNotNull(), ~same).alias("rewritten"),
        "reason",
        "field",
    )


def migrate_collection(
    spark: SparkSession, store: CollectionStore, collection: str, staging_root: str, quarantine_collection: str = "quarantine"
) -> DataFrame:
    """Replace a stored collection of line documents with the migrated ones; return it as it is then.

    Rejected documents move to the quarantine collection, whole.  They are
    there before the collection is replaced, and each only once, so a job
    that fails at any point loses none, leaves the old documents readable
    and can be run again.
    """
    docs = read_collection(spark, store, collection)
    docs = docs.drop("rewritten")
    # Kept on the executors' disks, so that both tables come from one pass over the documents.
    migrated = migrate_documents(docs).persist(StorageLevel.DISK_ONLY)
    try:
        return _replace_both(spark, store, collection, staging_root, quarantine_collection, migrated)
    finally:
        migrated.unpersist()


def _replace_both(
    spark: SparkSession, store: CollectionStore, collection: str, staging_root: str, quarantine_collection: str, migrated: DataFrame
) -> DataFrame:
    rejected = migrated.where(F.col("reason").isNotNull()).drop("rewritten")
    if present_version(spark, store, quarantine_collection):
        earlier = read_collection(spark, store, quarantine_collection, rejected.schema)
        rejected = earlier.join(rejected, ["doc_id", "collection"], "left_anti").select(rejected.columns).unionByName(rejected)
    replace_collection(rejected, store, quarantine_collection, staging_root, allow_empty=True)
    accepted = migrated.where(F.col("reason").isNull()).drop("reason", "field")
    replace_collection(accepted, store, collection, staging_root, allow_empty=True)
    return read_collection(spark, store, collection, accepted.schema)
