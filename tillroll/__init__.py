"""tillroll: retail invoice-line analytics on Apache Spark.

The library lands invoice lines from spreadsheet extracts and document
collections, stores them in named collections, and computes reports over
them.  Every function takes and returns DataFrames; nothing is collected
to the Spark driver except bounded summaries (a few counts or bounds).
"""
