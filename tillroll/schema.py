"""The invoice-line data model.

One logical entity flows through the library: a flat table of invoice
lines.  It arrives as landed rows, as stored JSON documents and as
spreadsheet rows, and always ends up in the typed form below.
"""

from pyspark.sql import types as T

# The eight fields every line carries, in their canonical spelling and order.
LINE_FIELDS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

LINE_TYPES = {
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.LongType(),
    "InvoiceDate": T.TimestampNTZType(),
    "UnitPrice": T.DoubleType(),
    "CustomerID": T.LongType(),
    "Country": T.StringType(),
}

LINE_SCHEMA = T.StructType([T.StructField(f, LINE_TYPES[f], True) for f in LINE_FIELDS])

# Landed lines additionally carry the time the row arrived.
LANDED_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)])
LANDED_FIELDS = LINE_FIELDS + ("loaded_at",)
