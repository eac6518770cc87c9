"""Near-duplicate documents by HyperMinHash.

A document is the set of its 5-word shingles; documents are linked when the sets' Jaccard similarity
reaches ``SIMILARITY``, and linked documents form groups.

1. Equal sets are collapsed.  From here on there is one row per distinct set.
2. Each set gets a HyperMinHash sketch: per bucket, the smallest hash value kept as its
   leading-zero count and ten bits of mantissa.  Bands of buckets are hashed; sets that agree in a band meet.
3. In a band, every set is first paired with the smallest one only, so rows stay linear in the sets.  Pairs
   whose estimated similarity, corrected for registers that agree by chance, is not clearly too low tie
   sets into loose clusters.  A set so close to its partner that all its near copies are tied to
   that partner too is settled.  The others of the band are compared among themselves until all
   are settled, so the clusters hold every group whole.
4. Within a cluster, all sets are compared in full, in blocks of bounded size.  A block returns the
   links that connect its groups, not all of its pairs.

Two sets of similarity 0.85 miss each other in all bands with a probability of 10**-6.

Null texts and texts without words have empty sets and are linked with nothing.  Rows that repeat a key
are kept; a null key sorts before all others and is a valid smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, may_contain, mix64, stored
from tidemark.llm.components import components
from tidemark.llm.pieces import powers

WORDS = 5
SIMILARITY = 85  # per cent
BANDS, ROWS = 36, 7
BUCKETS = BANDS * ROWS
MANTISSA = 10
LOOSE = 0.5  # estimated similarity from which two sets share a cluster
# A near copy of a set shares at least 0.7 of its registers (all but one in 10**8 do), so if the set shares 0.8 with a third, the copy
# shares LOOSE with it.
SETTLED = 0.8
BLOCK_SETS = 2000  # of a band, compared in one task
BLOCK_SHINGLES = 300_000

_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_PART = 1_000_000


def _word_codes(raw: bytes) -> np.ndarray:
    """A hash for each word of ``raw``."""
    out = []
    while raw:
        cut = len(raw)
        if cut > _PART:  # between two words
            rest = np.flatnonzero(_BLANK[np.frombuffer(raw, np.uint8, offset=_PART)][:1 << 30])
            cut = _PART + int(rest[0]) if len(rest) else cut
        data = np.frombuffer(raw, np.uint8, cut)
        edges = np.diff(np.concatenate(([True], _BLANK[data], [True])).astype(np.int8))
        start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        up, down = powers(1 << max(12, cut.bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[:cut])))
        out.append(mix64((sums[end] - sums[start]) * down[start]))
        raw = raw[cut:]
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str) -> np.ndarray:
    """The sorted hashes of the distinct shingles; a text of fewer words is one shingle."""
    words = _word_codes(text.encode("utf-8", "replace").lower())
    n = min(WORDS, len(words))
    if not n:
        return words
    code = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - n + 1 + i]
    return np.unique(mix64(code))


def set_code(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    total = mix64(shingles + np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)
    return int(mix64(np.array([total ^ np.uint64(len(shingles))]))[0].astype(np.int64))


_FACTORS = mix64(np.arange(1, BUCKETS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set, 16 bits each."""
    least = np.full(BUCKETS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + 512]).min(axis=1))
    # a floating-point number is just that: its exponent counts the leading zeros, then the mantissa follows
    return ((least | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    code = np.arange(BANDS, dtype=np.uint64)
    for part in registers.reshape(BANDS, ROWS).T.astype(np.uint64):
        code = mix64(code * np.uint64(0x9E3779B97F4A7C15) + part)
    return code.astype(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the agreement of unrelated sets."""
    chance = np.log(2) / 4 / 2**MANTISSA
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, codes, sketches = [], [], []
        for text in batch["text"].fillna(""):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            codes.append(set_code(shingles) if len(shingles) else None)
            sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
        yield pd.DataFrame({"key": batch["key"].array, "n_shingles": sizes, "code": pd.array(codes, "Int64"), "sketch": sketches})


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = [band_keys(np.frombuffer(s, np.uint16)) for s in batch["sketch"]]
        yield pd.DataFrame({"band": np.concatenate([np.zeros(0, np.int64), *keys]), "code": np.repeat(batch["code"].to_numpy(np.int64), BANDS)})


def _registers(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, BUCKETS)


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["a", "b"]].assign(alike=estimate(_registers(batch["sa"]), _registers(batch["sb"])))


def _tied(block: pd.DataFrame) -> pd.DataFrame:
    """Each set with the first one it is tied to through the block's hubs, and whether it is still unsettled."""
    block = block.sort_values("code")  # hubs settle each other alike in all blocks
    codes, hub, registers = block["code"].to_numpy(np.int64), block["hub"].to_numpy(bool), _registers(block["sketch"])
    first, unsettled = np.arange(len(block)), np.ones(len(block), bool)
    for i in np.flatnonzero(hub):
        if unsettled[i]:
            left = np.flatnonzero(unsettled)
            alike = estimate(registers[left], registers[i])
            tied = np.unique(first[left[alike >= LOOSE]])
            if len(tied) > 1:
                first[np.isin(first, tied)] = tied[0]
            unsettled[left[alike >= SETTLED]] = False
    return pd.DataFrame({"band": block["band"].to_numpy(), "a": codes[first], "b": codes, "unsettled": unsettled & ~hub})


def loose_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that tie the sets, given as rows (code, sketch), into loose clusters."""
    bands = sets.transform(map_frames, _bands, "band long, code long")
    hubs = bands.groupBy("band").agg(F.min("code").alias("a"), F.max("code").alias("last")).where("a < last").select("band", "a")
    met = bands.withColumnRenamed("code", "b").join(hubs, "band").where("a != b")
    pairs = stored(met.select("a", "b").distinct().join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
                   .transform(map_frames, _alike, "a long, b long, alike double"), "pairs")
    links = pairs.where(F.col("alike") >= LOOSE).select("a", "b")
    left = met.join(pairs.where(F.col("alike") < SETTLED), ["a", "b"]).select("band", F.col("b").alias("code"))
    turn = 0
    while True:
        left = stored(left, "unsettled")
        if left.isEmpty():
            return links
        turn += 1
        blocks = left.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(
            "band", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
        # the sets dealt to block 0 are hubs and go to all blocks; a band of one block has hubs only
        own = F.pmod(F.xxhash64("code", F.lit(turn)), F.col("blocks")).cast("int")
        placed = left.join(blocks, "band").withColumn("own", own).select(
            "band", "code", (F.col("own") == 0).alias("hub"),
            F.explode(F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))).alias("block"))
        tied = stored(placed.join(sets, "code").groupBy("band", "block").applyInPandas(
            _tied, "band long, a long, b long, unsettled boolean"), "tied")
        links = links.union(tied.where("a != b").select("a", "b"))
        left = tied.where("unsettled").select("band", F.col("b").alias("code"))


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set the first one of its group, by comparing all sets in full."""
    sizes = np.array([len(s) for s in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[which] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[which[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, (at, at + 4096))
        table = np.zeros((len(sets), 4096), np.float32)
        table[row[lo:hi], column[lo:hi] - at] = 1
        common += table @ table.T
    near = np.empty(common.shape, bool)
    for at in range(0, len(sets), 256):
        own = common[at:at + 256]
        near[at:at + 256] = 100 * own >= similarity * (sizes[at:at + 256, None] + sizes - own)
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        if first[i] < 0:
            front = np.array([i])
            first[i] = i
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
                first[front] = i
    return first


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    sets = [shingle_set(t) for t in block["text"]]
    codes = block["code"].to_numpy(np.int64)
    right = [i for i, s in enumerate(sets) if set_code(s) == codes[i]]  # a repeated key may bring another text
    codes, first = codes[right], linked([sets[i] for i in right]) if right else np.zeros(0, int)
    links = pd.DataFrame({"a": codes[first], "b": codes})
    return links[links["a"] != links["b"]]


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``df``: its key, n_shingles, component_id (the smallest key of its group) and code (equal for equal sets)."""
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType
    sketched = stored(docs.transform(map_frames, _sketched, T.StructType([
        T.StructField("key", kind), T.StructField("n_shingles", T.LongType()), T.StructField("code", T.LongType()),
        T.StructField("sketch", T.BinaryType())])), "sketches")
    sets = stored(sketched.where("code is not null").groupBy("code").agg(
        F.min(F.struct("key")).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .select("code", F.col("least.key").alias("key"), "n_shingles", "sketch"), "sets")

    clusters = components(loose_links(sets.select("code", "sketch")))
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("code", "cluster")

    known = stored(members.join(sets.drop("sketch"), "code"), "clusters")
    blocks = known.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    # every two blocks of a cluster meet once
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = known.join(blocks, "cluster").withColumn("own", own).withColumn("other", other).where(
        "blocks = 1 or own != other or blocks < 1").select(
        "key", "code", "cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    may_be_placed = may_contain(placed.select(F.xxhash64("key").alias("code")))
    texts = docs.where("text is not null").where(may_be_placed(F.xxhash64("key"))).join(placed, docs["key"].eqNullSafe(placed["key"])).select("code", "cluster", "x", "y", "text")
    links = texts.groupBy("cluster", "x", "y").applyInPandas(_block_links, "a long, b long")
    groups = components(links)

    named = sets.select("code", "key").join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("component", "code").alias("component"), "key")
    least = named.groupBy("component").agg(F.min(F.struct(F.col("key").isNotNull(), "key")).alias("s")).select("component", F.col("s.key").alias("component_id"))
    of_code = named.join(least, "component").select("code", "component_id", F.lit(True).alias("found"))
    return sketched.drop("sketch").join(of_code, "code", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("found"), F.col("component_id")).otherwise(F.col("key")).alias("component_id"), "code")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each group: that with the smallest key. Rows without words all stay, but for exact copies."""
    own = F.concat(F.coalesce(F.lpad(F.col(key).cast("string"), 20, "0"), F.lit("")), F.lit(":"), F.hex(F.xxhash64(text)))
    marked = df.withColumn("_row", own)
    groups = near_duplicate_groups(marked, "_row", text)
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(df.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays as its group's first."""
    groups = near_duplicate_groups(documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
