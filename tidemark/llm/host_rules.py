"""Quality rules that weigh a document's faults by its host's record.

Each document is held against fixed rules.  The rate of failing documents per host is shrunk towards
the rate of all documents with a beta prior fitted to the hosts themselves, so a host with few documents is
not judged by them alone.  A document then goes if it fails a base rule, if it fails a softer rule
and its host has no clean record, or if nearly all that its host sends fails.

A null text has no words and so fails the base rule.  Documents with a null host share one host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, stored

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated 3-word windows
MAX_SYMBOLS = 0.1  # symbols per word
MAX_REPEATED_LINES = 0.3  # repeated lines per line
CLEAN_HOST = 0.01  # failure rate under which a host's softer faults are forgiven
BAD_HOST = 0.8  # failure rate from which nothing of a host is kept

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_BLANKS = " \t\n\r\v\f"
_SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in 3-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    hit = np.zeros(len(words), bool)
    for step in range(3):
        hit[again + step] = True
    return int(hit.sum())


def count_text(text: str) -> tuple[int, ...]:
    """The figures named in ``COUNTS``."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def count_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its texts, with their counts and which rules they fail."""
    kept = [f for f in df.schema.fields if f.name not in (text, *COUNTS)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts = np.array([count_text(t) for t in b[text].fillna("")], np.int64).reshape(-1, len(COUNTS))
            yield b[[f.name for f in kept]].assign(**dict(zip(COUNTS, counts.T)))

    counted = df.transform(map_frames, run, T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in COUNTS)]))
    return counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        "soft_failed": (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))})


def host_rates(counted: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failing ones and the shrunk rate of failure.

    The prior's mean is that of all documents, and its variance that of the hosts' true rates: how far their rates
    lie apart, weighted by documents, less what chance alone can give hosts of their sizes (two standard deviations
    above its mean).  Hosts that differ by no more than that get the mean.
    """
    hosts = counted.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_docs"), F.sum((F.col("base_failed") | F.col("soft_failed")).cast("long")).alias("host_failed"))
    docs, failed, squares, rates, count = (x or 0 for x in hosts.agg(
        F.sum("host_docs"), F.sum("host_failed"), F.sum(F.col("host_docs").cast("double") ** 2),
        F.sum(F.col("host_failed").cast("double") ** 2 / F.col("host_docs")), F.count("*")).first())
    m = min(max(failed / max(docs, 1), 1e-3), 1 - 1e-3)
    free = max(count - 1, 0)
    chance = m * (1 - m) * (free + (8 * free) ** 0.5)
    share = docs - squares / max(docs, 1) - free  # how much a true variance adds to the sum of squares
    variance = max(rates - docs * m * m - chance, 0.0) / share if share > 0 else 0.0
    weight = min(max(m * (1 - m) / max(variance, 1e-12) - 1, 1.0), 1e9)
    return hosts.withColumn("host_rate", (F.col("host_failed") + m * weight) / (F.col("host_docs") + weight))


def apply_rules(df: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``df`` without its texts, with the counts, the host's rate and the verdict ``kept``."""
    counted = stored(count_rules(df, text), "rules")
    rates = host_rates(counted, host).select("host", "host_rate")
    joined = counted.drop("host_rate", "kept").alias("d").join(rates.alias("h"), F.col(f"d.{host}").eqNullSafe(F.col("h.host")), "left")
    return joined.select("d.*", "h.host_rate").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("soft_failed") & (F.col("host_rate") >= CLEAN_HOST)) & (F.col("host_rate") < BAD_HOST))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule counts and verdict of every document, its source being the host."""
    return apply_rules(documents(spark, tables_dir, "doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
