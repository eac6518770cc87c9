"""A token-id store: documents as directly addressable codes, in the order of their ids.

The store is a table of blocks.  Each block holds the codes of some neighbouring documents
(`tidemark.llm.direct_codes`) and where each document ends.  ``shard`` and ``block`` number the blocks in
document order, so token positions run through the whole store.

A null text counts as empty: the document holds its end id alone.  Documents with a null key come
first, and rows that repeat a key are kept, in no fixed order among themselves.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import Encoder, SpecialTokens, vocabulary_text
from tidemark.llm.common import documents, map_frames, ragged_take
from tidemark.llm.direct_codes import DirectCodes, pack
from tidemark.sources.storage import lake_location

END_ID = 2
BLOCK_TOKENS = 2_000_000
HELD_PIECES = 1_000_000  # some 40 bytes each
GROUP_PIECES = 500  # handed to the library as one input
TASK_BYTES = 32 << 20  # of text, encoded by one task
BLOCKS = "shard int, block int, tokens long, doc_ids array<long>, ends array<long>, codes binary"


def library_merge(vocabulary: str):
    """Encodes distinct pieces of text with the tokenizers library.

    The library takes many pieces at once, each encoded apart, and returns their ids in a row.  As every token of a
    byte-level vocabulary stands for some bytes, the pieces' lengths tell which ids are whose.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = np.zeros(1 + max(tokens.values()), np.int64)
    token_bytes[list(tokens.values())] = [len(t) for t in tokens]  # a character for each byte

    def encode(inputs: list, **how) -> tuple[np.ndarray, list[int]]:
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(inputs, add_special_tokens=False, **how)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), [len(x) for x in found]

    def merge(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [words[at:at + GROUP_PIECES] for at in range(0, len(words), GROUP_PIECES)]
        ids, _ = encode(groups, is_pretokenized=True)
        token_ends, ends = np.cumsum(token_bytes[ids]), np.cumsum([len(w.encode()) for w in words])
        if np.isin(ends, token_ends).all():
            return ids, np.diff(np.searchsorted(token_ends, ends, "right"), prepend=0)
        ids, sizes = encode(words)  # the vocabulary changes or drops characters
        return ids, np.array(sizes, np.int64)

    return merge


@lru_cache(1)
def library_encoder(vocabulary: str) -> Encoder:
    """An encoder that a worker process keeps for its next tasks, with the pieces it has seen."""
    return Encoder(SpecialTokens(json.loads(vocabulary)), merge=library_merge(vocabulary), held=HELD_PIECES)


def write_store(df: DataFrame, path: str, vocabulary_path: str | None = None, end_id: int = END_ID,
                block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``df`` (doc_id, text) and write its blocks to ``path``; ``end_id`` closes every document."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(spec.value)
        shard, number, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "block": [number], "tokens": [size], "doc_ids": [keys],
                                 "ends": [np.cumsum([len(x) for x in held])], "codes": [pack(np.concatenate(held))]})

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                for key, ids in zip(part["doc_id"], encoder.encode(part["text"].fillna("").tolist())):
                    keys.append(None if pd.isna(key) else int(key))
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                    if size >= block_tokens:
                        yield block()
                        number, keys, held, size = number + 1, [], [], 0
        if keys:
            yield block()

    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    (df.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
     .transform(map_frames, blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store: doc_id, start (tokens before it in the store), ids (little-endian unsigned 32-bit)."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    # a row for each writing task is all that one window has to order
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("shard_start"))
    in_shard = F.sum("tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("tokens")
    starts = (stored.select("shard", "block", "tokens").withColumn("in_shard", in_shard).join(before, "shard")
              .select("shard", "block", (F.col("in_shard") + F.col("shard_start")).alias("start")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, begin = DirectCodes(row.codes), 0
                docs = []
                for key, end in zip(row.doc_ids, row.ends):
                    docs.append((None if pd.isna(key) else int(key), row.start + begin, codes[begin:end].tobytes()))
                    begin = end
                keys, starts, ids = zip(*docs)
                yield pd.DataFrame({"doc_id": pd.array(keys, "Int64"), "start": starts, "ids": ids})

    # the list of blocks is short: it goes to the codes, which stay where they are read
    return stored.join(F.broadcast(starts), ["shard", "block"]).select("start", "doc_ids", "ends", "codes").transform(map_frames, read, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to a new store and describe each document as read back from it."""
    path = lake_location(spark, "tokens")
    write_store(documents(spark, tables_dir, "doc_id", "text"), path)
    return read_store(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
