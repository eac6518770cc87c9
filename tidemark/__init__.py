"""tidemark: an incremental bronze / silver / gold lakehouse for shop orders, on Spark.

Landed daily drops are appended to an append-only bronze layer with lineage,
merged into current-state silver tables that rewrite only the business months a
batch touches, summarised into gold marts, and reconciled with the source
snapshot row by row and to the cent.  Everything is expressed with the
DataFrame, Spark SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
