"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the product of its letters'
vectors, each rotated by the letter's place, and a text's profile is the sum over its trigrams.
A language's prototype is the sum of its texts' profiles; a text takes the language whose prototype
has the largest cosine with its profile.

A text that is null or has no letter gets the language ``und`` and the score 0.  Ties go to the
language that sorts first.  With no labelled text at all, every text is ``und``.

Even the best cosine is low for a text in none of the languages.  How low it can be for a text in one of
them depends on how many different trigrams the text has, and is learnt from labelled texts kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, mix64, sum_arrays
from tidemark.llm.pieces import LETTER, char_classes

DIMENSIONS = 1024
UNKNOWN = "und"
FLOOR_TEXTS = 100  # labelled texts of neighbouring sizes that set a floor together, or all if there are fewer
FLOOR_SHARE = 0.001  # of labelled texts may be labelled wrongly, and set no floor
FLOOR_SLACK = 0.8
_PART = 1_000_000
_POINT = np.uint64(21)  # bits of a code point


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams around each letter of ``text`` and their counts; what is no letter counts as a blank."""
    found, counts = [], []
    for at in range(0, len(text), _PART):
        points = np.frombuffer(text[max(0, at - 1):at + _PART + 1].lower().encode("utf-32-le", "replace"), np.uint32)
        points = np.where(char_classes()[points] == LETTER, points, 0).astype(np.uint64)
        if at == 0:
            points = np.concatenate((np.zeros(1, np.uint64), points))
        if at + _PART >= len(text):
            points = np.append(points, np.uint64(0))
        codes = (points[:-2] << _POINT | points[1:-1]) << _POINT | points[2:]
        codes, n = np.unique(codes[points[1:-1] > 0], return_counts=True)
        found.append(codes)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    codes, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    return codes, np.bincount(which, np.concatenate([np.zeros(0), *counts]), len(codes)).astype(np.int64)


def trigram_vectors(codes: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row of +1 and -1 for each trigram: its letters' vectors, rotated and multiplied."""
    low = np.uint64((1 << 21) - 1)
    letters = np.stack((codes >> (_POINT + _POINT), codes >> _POINT & low, codes & low))
    known, which = np.unique(letters, return_inverse=True)
    seeds = known[:, None] * np.uint64(dimensions) + np.arange(dimensions, dtype=np.uint64)
    signs = (mix64(seeds + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(63)).astype(np.int8) * np.int8(2) - np.int8(1)
    a, b, c = which.reshape(letters.shape)
    return np.roll(signs, 2, axis=1)[a] * np.roll(signs, 1, axis=1)[b] * signs[c]


def profiles(each: list[tuple[np.ndarray, np.ndarray]], dimensions: int = DIMENSIONS, at_once: int = 8192) -> np.ndarray:
    """The profiles of texts given by their trigrams, one row each."""
    codes, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *(c for c, _ in each)]), return_inverse=True)
    out = np.zeros((len(each), dimensions), np.float32)
    row = np.repeat(np.arange(len(each)), [len(c) for c, _ in each])
    counts = np.concatenate([np.zeros(0, int), *(n for _, n in each)])
    for at in range(0, len(codes), at_once):
        own = (which >= at) & (which < at + at_once)
        table = np.zeros((len(each), min(at_once, len(codes) - at)), np.float32)
        table[row[own], which[own] - at] = counts[own]
        out += table @ trigram_vectors(codes[at:at + at_once], dimensions).astype(np.float32)
    return out


def learn_prototypes(df: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype of each language in ``df``, summed by partition and then by element."""
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                for name, own in part.groupby("lang"):
                    counted = [trigrams(t) for t in own["text"]]
                    codes, which = np.unique(np.concatenate([c for c, _ in counted]), return_inverse=True)
                    counts = np.bincount(which, np.concatenate([n for _, n in counted]), len(codes)).astype(np.float32)
                    total = sums.setdefault(name, np.zeros(dimensions))
                    for i in range(0, len(codes), 8192):
                        total += counts[i:i + 8192] @ trigram_vectors(codes[i:i + 8192], dimensions).astype(np.float32)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [s.tolist() for s in sums.values()]})

    sums = (df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
            .transform(map_frames, bundle, "lang string, bundle array<double>"))
    prototypes: dict[str, np.ndarray] = {}
    for r in sum_arrays(sums, ["lang"], "bundle").collect():  # languages times dimensions
        prototypes.setdefault(r.lang, np.zeros(dimensions))[r.pos] = r.total
    return {k: prototypes[k] for k in sorted(prototypes)}


def identify(df: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``n_trigrams`` (different ones); columns of these names are replaced."""
    names = list(prototypes)
    matrix = np.array([p / max(np.linalg.norm(p), 1e-9) for p in prototypes.values()]).astype(np.float32)
    df = df.drop("lang_pred", "lang_score", "n_trigrams")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                each = [trigrams(t) for t in part[text].fillna("")]
                rows = profiles(each)
                size = np.linalg.norm(rows, axis=1)
                if names:
                    cosine = rows @ matrix.T / np.maximum(size, 1e-9)[:, None]
                    best = cosine.argmax(axis=1)
                    known, score = size > 0, np.clip(cosine.max(axis=1), 0, 1)
                    found = np.where(known, np.array(names, object)[best], UNKNOWN)
                else:
                    known, score, found = size < 0, np.zeros(len(part)), UNKNOWN
                yield part.assign(lang_pred=found, lang_score=np.where(known, score, 0.0).astype(float), n_trigrams=[len(c) for c, _ in each])

    out = T.StructType([*df.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                        T.StructField("n_trigrams", T.LongType())])
    return df.transform(map_frames, predict, out)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a key's checksum falls in ``fold``; a null key is in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_floors(scored: DataFrame) -> list[tuple[int, float]]:
    """The least score of labelled texts by size class (the logarithm of their different trigrams), as (last class, floor).

    Scores are counted in thousandths.  Classes with few labelled texts are pooled with their neighbours until
    FLOOR_TEXTS texts set a floor together; a remainder joins the classes before it.  The first floor also
    holds for smaller texts, and the last one for all larger ones.
    """
    step = F.floor(F.col("lang_score") * 1000).cast("int").alias("step")
    counts = scored.where("n_trigrams > 0").groupBy(F.floor(F.log2("n_trigrams")).cast("int").alias("size"), step).agg(F.count("*").alias("n"))
    pools: list[tuple[int, np.ndarray]] = []
    for size, own in groupby(sorted(map(tuple, counts.collect())), key=lambda r: r[0]):  # some 30 classes of 1,001 steps at most
        texts = np.zeros(1001, np.int64)
        for _, at, n in own:
            texts[at] += n
        if pools and pools[-1][1].sum() < FLOOR_TEXTS:
            texts += pools.pop()[1]
        pools.append((size, texts))
    if len(pools) > 1 and pools[-1][1].sum() < FLOOR_TEXTS:
        texts = pools.pop()[1]
        pools[-1] = pools[-1][0], pools[-1][1] + texts
    lowest = [int(np.searchsorted(np.cumsum(texts), FLOOR_SHARE * texts.sum(), "right")) for _, texts in pools]
    return [(size, FLOOR_SLACK * low / 1000) for (size, _), low in zip(pools, lowest)]


def in_known_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``df`` whose text is in one of its labelled languages; without labels to learn from, all whose text has a letter."""
    held_out = in_fold(key, 3, 1)
    prototypes = learn_prototypes(df.where(~held_out), text, lang)
    labelled = df.where(held_out & F.col(lang).isNotNull()).select(F.col(text).alias("text"))
    floors = score_floors(identify(labelled, prototypes)) or [(0, 0.0)]
    size, floor = F.floor(F.log2("n_trigrams")), F.lit(floors[-1][1])
    for last, least in reversed(floors[:-1]):
        floor = F.when(size <= last, least).otherwise(floor)
    return identify(df, prototypes, text).where((F.col("n_trigrams") > 0) & (F.col("lang_score") >= floor)).select(df.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled ones outside the held-out third."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang").withColumn("held_out", in_fold("doc_id", 3, 1))
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), prototypes).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
