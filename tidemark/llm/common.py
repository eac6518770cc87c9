"""What the corpus operators share: reading documents, durable intermediate tables, array sums."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.sources.storage import lake_location
from tidemark.sources.tables import read_table


FRAME_BYTES = 8 << 20  # of a partition's rows, held as one pandas frame


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Every executor can read the table again after another is lost, and the plan
    above it is not run twice.
    """
    path = lake_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back to the system the memory that this process has freed but still holds."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library's
        trim(0)


def map_frames(df: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: T.StructType | str) -> DataFrame:
    """``run`` over frames of each partition's rows, as ``mapInPandas`` does, but integers beside nulls stay exact.

    A batch of long rows comes as several frames, so a task's memory does not follow the length of its texts.
    Worker processes outlive their tasks.  What a frame's work has freed is given back after each frame, or every
    worker would keep the most that any of its tasks ever took.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def frames(own: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in own:
            rows = max(1, batch.num_rows * FRAME_BYTES // max(batch.nbytes, FRAME_BYTES))
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows).to_pandas(integer_object_nulls=True)
                release_memory()

    def batches(own: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(frames(own)):
            if len(frame):
                yield pa.RecordBatch.from_pandas(frame, arrow, preserve_index=False)
        release_memory()

    return df.mapInArrow(batches, schema)


def may_contain(codes: DataFrame, bits: int = 24) -> Callable[[Column], Column]:
    """A test for long hashes that is true for all in the only column of ``codes`` and false for most others.

    It is a bitmap of 2**``bits`` bits however many codes there are.  Put before a join with ``codes``, it keeps
    most rows without a partner from being shuffled; the join decides.
    """
    code = F.col(codes.columns[0])
    words = codes.select(F.shiftright(code.bitwiseAND(F.lit(2**bits - 1)), 6).cast("int").alias("word"),
                         F.expr(f"shiftleft(1L, cast({codes.columns[0]} & 63 as int))").alias("bit"))
    bitmap = np.zeros(2**bits // 64, np.int64)
    for r in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bitmap[r.word] = r.bits
    shared = codes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        at = values.to_numpy(np.int64).view(np.uint64)
        return pd.Series(shared.value[(at & np.uint64(2**bits - 1)) >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0)

    return test


def sum_arrays(df: DataFrame, keys: list[str], values: str) -> DataFrame:
    """Element-wise sums of the array column ``values`` per key, as rows (keys, pos, total).

    The sums are taken per element, so partial sums combine before the shuffle and no
    task gathers all arrays of a key.
    """
    return (df.select(*keys, F.posexplode(values).alias("pos", "v"))
            .groupBy(*keys, "pos").agg(F.sum("v").alias("total")))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[s:s + n]`` of all (s, n), one after the other."""
    ends = np.cumsum(lengths)
    if len(ends) == 0 or ends[-1] == 0:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit words (xor-shift and multiply, twice)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
