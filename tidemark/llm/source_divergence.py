"""How far the word use of each source lies from the other sources of its language.

Each source's share p of a term, in billionths and smoothed by one, is held against the share q elsewhere:
(p - q)^2 / q, summed over the language's terms.  As p depends on nothing but how often the source uses
the term, terms of equal count are alike: per source and count, a bitmap holds the ids of the terms.  ANDing two bitmaps
and counting bits tells how many terms one source uses a times and the other b times, and each such cell is weighed
once.  Terms that one side lacks follow by complement.  Terms are dealt out in blocks of similar frequency,
so rare terms need few bitmaps and frequent ones short bitmaps.

Null texts, languages and sources count as ''.  A source without terms has a count of 0 for all of them, and a language
without terms in enough documents has divergences of 0.  Repeated rows count again.  No documents give no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored

LEAST_DOCS = 3  # documents of the language that hold a term
TOP_TERMS = 200  # terms listed per source
BLOCK_TERMS = 4096  # terms in one bitmap
HELD_TERMS = 400_000  # terms that a task counts before it passes them on
SCALE = 10**9
# A-Z in lower case, blanks for all other characters below 128 but a-z
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences n and documents; a null term stands for the source itself."""
    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, held) in counts.items():
            terms = [None, *times]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                                              pa.array([0, *times.values()], pa.int64()), pa.array([0, *(held[t] for t in times)], pa.int64())],
                                             ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for b in batches:
            for lang, source, text in zip(*(b.column(c).to_pylist() for c in ("lang", "source", "text"))):
                words = text.encode().translate(_TERMS).split()
                times, held = counts.setdefault((lang, source), (Counter(), Counter()))
                times.update(words)
                held.update(set(words))
            if sum(len(times) for times, _ in counts.values()) > HELD_TERMS:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    found = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def level_shares(levels: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed shares of the counts 0 and ``levels`` in billionths."""
    return np.array([1 + SCALE * (c + 1) // (total + terms) for c in (0, *levels.tolist())], np.int64)


def joint_cells(a: np.ndarray, b: np.ndarray, terms: int) -> np.ndarray:
    """How many of ``terms`` terms lie in each pair of levels of two sources, level 0 (no occurrence) first."""
    cells = np.zeros((len(a) + 1, len(b) + 1), np.int64)
    cells[1:, 1:] = np.bitwise_count(a[:, None] & b[None]).sum(-1)
    cells[1:, 0] = np.bitwise_count(a).sum(-1) - cells[1:, 1:].sum(1)
    cells[0, 1:] = np.bitwise_count(b).sum(-1) - cells[1:, 1:].sum(0)
    cells[0, 0] = terms - cells.sum()
    return cells


def block_divergence(key: tuple, used: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """What one block of terms adds to the divergence of each pair of ``sources`` (source, total, terms)."""
    ids, at = np.unique(used["id"].to_numpy(np.int64), return_inverse=True)
    own = used.groupby("source").indices
    counts = used["n"].to_numpy(np.int64)
    held = []
    for name, total, terms in zip(sources["source"], sources["total"], sources["terms"]):
        mine = own.get(name, np.zeros(0, np.int64))
        levels, level = np.unique(counts[mine], return_inverse=True)
        bits = np.zeros((len(levels), len(ids) + 63 >> 6), np.uint64)
        np.bitwise_or.at(bits, (level, at[mine] >> 6), np.uint64(1) << (at[mine] & 63).astype(np.uint64))
        held.append((name, bits, level_shares(levels, total, terms) if terms else np.ones(1, np.int64)))
    out = []
    for (a, a_bits, p), (b, b_bits, q) in combinations(held, 2):
        cells = joint_cells(a_bits, b_bits, len(ids))
        apart = (p[:, None] - q[None]) ** 2
        out += [(key[0], a, b, int((cells * (apart // q[None])).sum())), (key[0], b, a, int((cells * (apart // p[:, None])).sum()))]
    return pd.DataFrame(out, columns=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """Per lang and source of ``docs`` (lang, source, text), its divergence from each other source and its most typical terms.

    Part ``pair`` has a row for each other source, part ``term`` for the TOP_TERMS terms used more than in the language as a whole.
    """
    counts = stored(term_counts(docs), "term-counts")
    block = F.floor(F.log2("lang_n")).cast("int")
    terms = stored(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= LEAST_DOCS)
                   .select("lang", "term", "lang_n", block.alias("size"), F.monotonically_increasing_id().alias("id")), "terms")
    blocks = terms.groupBy("lang", "size").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"), F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = stored(blocks, "term-blocks")
    used = stored(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "size", "id"), "used-terms")

    langs = blocks.groupBy("lang").agg(F.sum("terms").alias("terms"), F.sum("lang_total").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                     .na.fill(0, ["total", "terms", "lang_total"]), "sources")
    return pair_divergence(used, sources, blocks).unionByName(typical_terms(used, sources))


def pair_divergence(used: DataFrame, sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every source against each other one of its language, summed over the blocks of terms."""
    dealt = used.join(blocks.select("lang", "size", "blocks"), ["lang", "size"]).select(
        "lang", "size", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "source", "id", "n")
    places = (sources.select("lang", "source", "total", "terms").join(blocks.select("lang", "size", "blocks"), "lang", "left")
              .na.fill({"size": 0, "blocks": 1}).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    parts = dealt.groupBy("lang", "size", "block").cogroup(places.groupBy("lang", "size", "block")).applyInPandas(
        block_divergence, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs, "pair")


def typical_terms(used: DataFrame, sources: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does, by how far their shares lie apart."""
    share = lambda n, total: F.expr(f"1 + ({SCALE}BD * ({n} + 1)) div ({total} + terms)")
    shares = used.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    return ranked(shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")), "term").where(F.col("rank") <= TOP_TERMS)


def ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of the documents lies from the others of its language, and its typical terms."""
    return source_divergence(documents(spark, tables_dir, "lang", "source", "text"))
