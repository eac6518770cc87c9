"""Finding benchmark passages in documents: an exact containment join with a prefix filter.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a shorter item is one window).
A document that holds a window holds all of its shingles, so it is enough to look for one, and the
shingle that is rarest in the documents gives the fewest places to look at.  Where it occurs, its offset
says where the window would begin; the place is dropped if the window would overrun the document, and
otherwise all of its words are compared.

Everything is DataFrame functions.  Null texts, of documents or items, have no words.  Rows that
repeat a key with another text are judged apart.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents
from tidemark.sources.tables import read_table

WINDOW = 13
SHINGLE = 3
MIN_SHARE = 20  # a document is contaminated from one hit word in so many
BROADCAST_ROWS = 500_000  # beyond this many windows or shingles, they are joined by a shuffle

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text in lower case: runs of ASCII letters, digits and anything beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(F.translate(text, _UPPER, _LOWER), F.lit("")), _BETWEEN), "")


def _shingles(df: DataFrame, size: int, words: str = "words") -> DataFrame:
    """``df`` with a row for each place ``at`` where a shingle of ``size`` words begins, and its ``code``."""
    # the outer form keeps Spark from testing the words, and so splitting each text, once more beforehand
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return df.withColumn("at", F.explode_outer(places)).where(F.col("at").isNotNull()).withColumn(
        "code", F.xxhash64(F.lit(size), *(F.col(words)[F.col("at") + i] for i in range(size))))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items: (window, items), the items being those that hold it."""
    split = items.select(F.col(key).cast("string").alias("item"), words_of(text).alias("words")).where(F.size("words") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1)))
    return (split.withColumn("start", start).select("item", F.slice("words", F.col("start"), WINDOW).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def find_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark window in ``docs`` (a key struct ``doc`` and ``words``): (doc, start, end, items)."""
    windows = benchmark_windows(items).withColumn("id", F.xxhash64("window")).cache()
    width = F.least(F.lit(SHINGLE), F.size("window"))  # narrower only where a window has fewer words
    sizes = sorted(r[0] for r in windows.select(width).distinct().collect()) or [SHINGLE]
    own = _union(_shingles(windows.where(width == n), n, "window") for n in sizes).cache()
    few = own.count() <= BROADCAST_ROWS
    small = F.broadcast if few else lambda df: df

    looked_for = small(own.select("code").distinct())
    seen = _union(_shingles(docs.select("words"), n).select("code").join(looked_for, "code") for n in sizes)
    rarest = small(own.join(seen.groupBy("code").agg(F.count("*").alias("n")), "code").groupBy("id").agg(
        F.min(F.struct("n", "at", "code", "window", "items")).alias("s")).select(
        "s.code", F.col("s.at").alias("offset"), "s.window", "s.items"))

    start = F.col("at") - F.col("offset")
    end = start + F.size("window")
    same = (start >= 0) & (end <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    if few:  # the words are at hand: no row leaves its task before they are compared
        places = _union(_shingles(docs, n).join(rarest, "code").where(same).select("doc", "at", "offset", "window", "items") for n in sizes)
    else:  # only places are shuffled, and those left fetch the words
        places = _union(_shingles(docs, n).select("doc", "at", "code") for n in sizes).join(rarest, "code").join(docs, "doc").where(same)
    return places.select("doc", start.alias("start"), end.alias("end"), "items")


def measure_overlap(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with n_words, n_hit (words inside any occurrence), items (sorted) and contaminated."""
    added = ["n_words", "n_hit", "items", "contaminated"]
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    df = df.drop(*added)
    found = find_windows(df.select(doc.alias("doc"), words_of(text).alias("words")), items)
    # the spans of a document in order: each adds the words beyond the end of those before it
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate(
        F.array_sort("spans"), begin,
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("total")),
        lambda s: s["total"])
    per_doc = found.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("items").alias("sets")).select(
        "doc", covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("sets"))).alias("items"))
    counted = df.withColumns({"_doc": doc, "n_words": F.size(words_of(text)).cast("long")}).alias("d")
    hits = per_doc.alias("h")
    same = (F.col("d._doc.key").eqNullSafe(F.col("h.doc.key"))) & (F.col("d._doc.text") == F.col("h.doc.text"))
    n_hit = F.coalesce("h.n_hit", F.lit(0)).cast("long")
    return counted.join(hits, same, "left").select(
        *[F.col(f"d.`{c}`") for c in df.columns], "d.n_words", n_hit.alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (MIN_SHARE * n_hit >= F.col("d.n_words"))).alias("contaminated"))


def document_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in the benchmark, and which items do."""
    measured = measure_overlap(documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return measured.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
