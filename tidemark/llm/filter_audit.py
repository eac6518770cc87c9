"""What each quality filter removes, in every order in which the filters can be applied.

Filters overlap, so what one of them removes depends on the ones before it.  Each document's failures
are a mask of bits, and documents are counted by part and mask.  A document goes at the first filter
of an order that it fails.  In lexicographic order, the orders that begin alike have neighbouring
numbers (Lehmer ranks), so each mask is removed at each step over whole intervals of orders.  Counts
are added at the intervals' ends, and running sums over the ranks then give the totals of all orders.

Filters (words are runs without blanks): A under 200 words; B fewer distinct words than half of
all; C over 2 in 100 characters in A-Z; D any of ``#$%&*|``; E the text of a document with a smaller id.

A null text counts as empty, and a null part as ''.  Of rows that share both text and id, one is the
original and the others are copies.  A document without labels is neither good nor toxic; of an id
labelled twice, any label that is set holds.  No documents give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, map_frames
from tidemark.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
COUNTED = ("docs", "good", "toxic")
TOTALS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: bytes, characters: int) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * characters) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, part, the mask of the filters A to D that it fails, and its text's digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pc.fill_null(b.column("text"), "")
            raw = texts.cast(pa.binary()).to_pylist()
            masks = [failures(t, n) for t, n in zip(raw, pc.utf8_length(texts).to_pylist())]
            digests = [hashlib.blake2b(t, digest_size=16).digest() for t in raw]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                                             ["doc_id", "part", "mask", "digest"])

    return docs.mapInArrow(run, "doc_id long, part string, mask int, digest binary")


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per part and mask of failed filters.

    Documents of one text are counted per part before the parts are compared to find the text's first
    document, so a text held by a large share of all documents is still a few rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = failed_filters(docs).join(marks, "doc_id", "left").withColumns(
        {"docs": F.lit(1), "good": F.coalesce("good", F.lit(0)), "toxic": F.coalesce("toxic", F.lit(0))})
    held = marked.groupBy("digest", "mask", "part").agg(
        *(F.sum(c).alias(c) for c in COUNTED), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", *COUNTED)).alias("first"))
    original = held.withColumn("original", F.col("first") == F.min("first").over(Window.partitionBy("digest")))
    first = [F.when(F.col("original"), F.col(f"first.{c}")).otherwise(0) for c in COUNTED]
    groups = F.array(F.struct(F.col("mask"), *(n.cast("long").alias(c) for c, n in zip(COUNTED, first))),
                     F.struct(F.col("mask").bitwiseOR(_COPY).alias("mask"), *((F.col(c) - n).alias(c) for c, n in zip(COUNTED, first))))
    return (original.select("part", F.inline(groups).alias("mask", *COUNTED))
            .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTED)).where("docs > 0"))


def removal_spans(filters: int) -> np.ndarray:
    """Rows (mask, step, start, end): documents with the mask go at that step in the orders ranked start to end - 1."""
    spans = []
    for step in range(filters):
        for begun in permutations(range(filters), step + 1):
            rank = sum(sum(later < f for later in set(range(filters)) - set(begun[:i])) * factorial(filters - 1 - i) for i, f in enumerate(begun))
            passed = sum(1 << f for f in begun[:-1])
            spans += [(mask, step, rank, rank + factorial(filters - 1 - step))
                      for mask in range(1 << filters) if mask >> begun[-1] & 1 and not mask & passed]
    return np.array(spans)


def order_totals(counts: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter keeps and removes, from :func:`count_masks`.

    A part has at most one row per mask, so all of them fit one task.
    """
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    names = ["".join(FILTERS[f] for f in o) for o in orders]
    mask, step, start, end = removal_spans(n).T

    def of_part(rows: list) -> pd.DataFrame:
        by_mask = np.zeros((1 << n, len(COUNTED)), np.int64)
        for r in rows:
            by_mask[r["mask"]] = [r[c] for c in COUNTED]
        ends = np.zeros((len(orders) + 1, n, len(COUNTED)), np.int64)
        np.add.at(ends, (start, step), by_mask[mask])
        np.subtract.at(ends, (end, step), by_mask[mask])
        removed, good, toxic = np.moveaxis(ends.cumsum(0)[:-1], 2, 0)
        failing = np.array([by_mask[np.arange(1 << n) >> f & 1 > 0, 0].sum() for f in range(n)])
        shapley = np.array([removed[orders == f].sum() for f in range(n)])
        columns = {"kept": by_mask[:, 0].sum() - removed.cumsum(1), "removed": removed, "redundant": failing[orders] - removed,
                   "unique_fails": by_mask[1 << orders, 0], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[orders]}
        return pd.DataFrame({"filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
                             **{c: v.ravel() for c, v in columns.items()}})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part, rows in zip(b["part"], b["rows"]):
                yield of_part(rows).assign(part=part)

    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTED)).alias("rows"))
    return map_frames(parts, run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in TOTALS))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str | Column = "source") -> DataFrame:
    """The totals of :func:`order_totals` for ``docs`` (doc_id, text), split by ``part``."""
    own = F.col(part) if isinstance(part, str) else part
    return order_totals(count_masks(docs.select("doc_id", "text", F.coalesce(own, F.lit("")).alias("part")), labels))


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes in every order, per source of the documents."""
    return audit_filters(documents(spark, tables_dir, "doc_id", "text", "source"), read_table(spark, tables_dir, "labels"))
