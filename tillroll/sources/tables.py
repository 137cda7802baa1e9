"""Reading tables from a data folder laid out as ``<folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import LANDED_FIELDS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed invoice lines, nine columns in canonical order.

    Reading from Parquet lets Catalyst prune every report down to the
    columns it needs and push its filters into the scan.
    """
    return read_table(spark, data_dir, "invoice_lines").select(*LANDED_FIELDS)
