"""Removing long passages that occur more than once, to the byte.

A byte goes if it lies in a string of ``LEAST`` bytes that also starts anywhere else in the corpus.

1. Every window of ``LEAST`` bytes has an anchor: the place in it whose next ``ANCHOR`` bytes hash lowest.
   Equal windows have equal anchors.  Neighbouring windows mostly share theirs, so a text falls into
   few runs of windows, and only runs with a repeated anchor can hold repeated windows.
2. Runs that are equal as a whole are repeats as they stand and are counted, not gathered.
3. Different runs with one anchor meet, each content once, in a suffix array whose common-prefix intervals
   give the maximal repeats (`tidemark.llm.suffix_tree`).
4. Where an anchor has more than ``GROUP`` different runs, as around a passage that a great many texts
   share, their windows are counted by hash instead, so no task gathers them.

Texts count as UTF-8; null texts are empty.  Texts shorter than ``LEAST`` lose nothing.  Rows that repeat
a key and its text are occurrences like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, may_contain, stored
from tidemark.llm.suffix_tree import covered, window_codes

LEAST = 200
ANCHOR = 32
GROUP = 2000
_PART = 1_000_000  # windows at once
_PLACE = np.uint64((1 << 20) - 1)


def runs(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of windows of a text: (anchor hash, hash of all the run covers, first window, last window)."""
    for at in range(0, len(raw) - LEAST + 1, _PART):
        data = np.frombuffer(raw, np.uint8)[at:at + _PART + LEAST - 1]
        short, whole = window_codes(data, ANCHOR, LEAST)
        least = short & ~_PLACE | np.arange(len(short), dtype=np.uint64)
        span, reach = LEAST - ANCHOR + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        code = whole[first] + whole[last] * np.uint64(3) + (last - first).astype(np.uint64)
        yield short[place[first]].astype(np.int64), code.astype(np.int64), first + at, last + at


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, keys, size = [], [], 0
        for key, text in zip(batch["row"], batch["text"].fillna("")):
            for part in runs(text.encode("utf-8", "replace")):
                found.append(part)
                keys.append(np.full(len(part[0]), key))
                size += len(part[0])
            if size > 200_000:
                yield pd.DataFrame(dict(zip(("anchor", "code", "first", "last"), map(np.concatenate, zip(*found)))) | {"row": np.concatenate(keys)})
                found, keys, size = [], [], 0
        if found:
            yield pd.DataFrame(dict(zip(("anchor", "code", "first", "last"), map(np.concatenate, zip(*found)))) | {"row": np.concatenate(keys)})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each wanted run of a text."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw = text.encode("utf-8", "replace")
            rows = [(w["anchor"], w["code"], w["crowded"], raw[w["first"]:w["last"] + LEAST]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "code", "crowded", "bytes"])


def _in_suffix_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Covered stretches of the runs, which come ordered by anchor; the runs of an anchor stay together."""
    def solve(held: pd.DataFrame) -> pd.DataFrame:
        return held[["anchor", "code"]].assign(spans=[
            [{"start": s, "end": e} for s, e in spans] for spans in covered(held["bytes"].tolist(), LEAST)])

    held: list[pd.DataFrame] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        borders = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if held and len(batch) and held[-1]["anchor"].iloc[-1] != anchors[0]:
            borders = np.concatenate(([0], borders))
        begin = 0
        for border in borders.tolist():
            if sum(map(len, held)) + border - begin >= GROUP // 2:
                yield solve(pd.concat([*held, batch.iloc[begin:border]]))
                held, begin = [], border
        if begin < len(batch):
            held.append(batch.iloc[begin:])
    if held:
        yield solve(pd.concat(held))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            codes = [window_codes(np.frombuffer(b, np.uint8), LEAST)[0].astype(np.int64) for b in part["bytes"]]
            sizes = [len(c) for c in codes]
            yield pd.DataFrame({"anchor": np.repeat(part["anchor"].to_numpy(), sizes), "code": np.repeat(part["code"].to_numpy(), sizes),
                                "start": np.concatenate([np.arange(n) for n in sizes]), "window": np.concatenate(codes)})


_SPANS = "array<struct<start: long, end: long>>"


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Per ``row`` of (row, text) the stretches of its bytes that lie in repeated windows; they may overlap."""
    found = stored(rows.where(F.octet_length("text") >= LEAST).transform(map_frames, _runs, "anchor long, code long, first long, last long, row long"), "runs")
    place = F.struct("row", "first", "last")
    contents = stored(found.groupBy("anchor", "code").agg(F.count("*").alias("n"), F.min(place).alias("at")), "contents")
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("k")).where("k > 1")
    wanted = contents.join(mixed, "anchor").select(
        "at.row", F.struct("anchor", "code", (F.col("k") > GROUP).alias("crowded"), "at.first", "at.last").alias("w"))
    may_be_wanted = may_contain(wanted.select("row"))
    texts = rows.where(may_be_wanted(F.col("row"))).join(wanted.groupBy("row").agg(F.collect_list("w").alias("wanted")), "row").select("text", "wanted")
    cut = stored(texts.transform(map_frames, _cut, "anchor long, code long, crowded boolean, bytes binary"), "cuts")

    met = (cut.where("not crowded").select("anchor", "code", "bytes").repartition("anchor").sortWithinPartitions("anchor")
           .transform(map_frames, _in_suffix_arrays, f"anchor long, code long, spans {_SPANS}"))
    windows = cut.where("crowded").transform(map_frames, _windows, "anchor long, code long, start long, window long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").groupBy("anchor", "code").agg(
        F.collect_list(F.struct("start", (F.col("start") + LEAST).alias("end"))).alias("spans"))
    partial = met.unionByName(counted).where(F.size("spans") > 0)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("at.last") - F.col("at.first") + LEAST).alias("end")))
    spans = contents.where("n > 1").select("anchor", "code", whole.cast(_SPANS).alias("spans")).unionByName(
        partial.join(contents.where("n = 1").select("anchor", "code"), ["anchor", "code"], "left_semi"))
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end")))
    return found.join(spans, ["anchor", "code"]).select("row", moved.alias("spans")).groupBy("row").agg(
        F.flatten(F.collect_set("spans")).alias("spans"))


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``removed`` (the stretches of bytes taken out) and ``kept_bytes`` (what is left of the text)."""
    df = df.drop("removed", "kept_bytes").withColumn("_row", F.xxhash64(key, text))
    spans = stored(repeated_spans(df.select(F.col("_row").alias("row"), F.col(text).alias("text"))), "spans")
    has_spans = may_contain(spans.select("row"))(F.col("_row"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for value, spans in zip(batch[text].fillna(""), batch["removed"]):
                raw = value.encode("utf-8", "replace")
                merged = _merged(spans if spans is not None else [])
                edges = [0, *(x for span in merged for x in span), len(raw)]
                removed.append([{"start": s, "end": e} for s, e in merged])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield batch.assign(removed=removed, kept_bytes=kept)

    spans = spans.select(F.col("row").alias("_row"), F.col("spans").alias("removed"))
    joined = df.where(has_spans).join(spans, "_row", "left").unionByName(
        df.where(~has_spans).withColumn("removed", F.array().cast(_SPANS))).drop("_row")
    return joined.transform(map_frames, cut, T.StructType([*joined.schema.fields, T.StructField("kept_bytes", T.BinaryType())]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, their stretches, and a digest of the rest."""
    cut = remove_repeats(documents(spark, tables_dir, "doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
