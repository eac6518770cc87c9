"""Keeping the lake current while landing files appear, with Structured Streaming.

Each feed is read as a file stream with an explicit schema; the stream's
checkpoint records which files were processed, so a stopped and restarted query
neither loses nor repeats a file.  A file is known by its path.  Every micro-batch goes
through ``foreachBatch`` into the same idempotent steps the batch jobs use: the ingest
skips files that the ledger already lists, and a merge is a
latest-version-wins upsert, so a micro-batch replayed after a failure changes
nothing.  There is no watermark: a version however late still rewrites the
month it belongs to, because the current table itself is the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import audits
from ..plans import lake as L
from ..spec import SPEC_BY_NAME


def feed_stream(spark: SparkSession, landing: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files under ``landing``, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("_source_file"))


def landing_schema(spark: SparkSession, landing: str) -> StructType:
    """Schema of a landing folder, taken once from the files present (streams need it fixed)."""
    return spark.read.parquet(landing).schema


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, handler, name: str) -> StreamingQuery:
    return (df.writeStream.queryName(name)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(handler)
            .start())


def ingest_stream(spark: SparkSession, lake: L.Lake, table: str, stream: DataFrame,
                  checkpoint: str) -> None:
    """Append each micro-batch of landed rows to bronze with lineage, each file exactly once."""
    def handle(batch: DataFrame, epoch: int) -> None:
        L.ingest_files(spark, lake, {table: batch})

    _run(_start(stream, checkpoint, handle, f"bronze_{table}"))


def merge_stream(spark: SparkSession, lake: L.Lake, table: str, stream: DataFrame, checkpoint: str,
                 after_merge: Callable[[], None] | None = None) -> None:
    """Keep the current table of ``table`` up to date from a stream of landed rows.

    Each micro-batch is ingested to bronze and merged into the months it
    touches; ``after_merge`` then runs, such as a refresh of the marts.  It also runs before the first
    micro-batch, as an earlier run may have stopped between its merge and the refresh.
    """
    spec = SPEC_BY_NAME[table]
    refresh = after_merge or (lambda: None)

    def handle(batch: DataFrame, epoch: int) -> None:
        L.run_days(spark, lake, {spec.name: batch})
        refresh()

    refresh()
    _run(_start(stream, checkpoint, handle, f"merge_{table}"))


def late_monitor(stream: DataFrame, sink, checkpoint: str) -> None:
    """Per drop day, rows, late rows and the greatest delay, counted whenever rows arrive.

    A stateful aggregation without a watermark keeps one small state row per
    drop day; ``sink(df)`` receives the complete table after each micro-batch.
    """
    counts = audits.late_by_drop_day(stream)
    q = (counts.writeStream.queryName("late_monitor")
         .outputMode("complete")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .foreachBatch(lambda df, epoch: sink(df))
         .start())
    _run(q)
