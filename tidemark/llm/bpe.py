"""Byte-level BPE encoding and decoding of documents.

Frequent pieces of text are looked up in a memory-mapped transducer that holds their token
ids (`tidemark.llm.lexicon`); all others are merged by the vocabulary's ranked merges.  Ids and
decoded texts are those of the vocabulary's own tokenizer, with special tokens in a text
recognised and none added.

A null text counts as empty and has no tokens.  Rows are never joined or dropped, so repeated
rows, null keys and further columns are kept as they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, ragged_take, stored
from tidemark.llm.lexicon import Lexicon, compile_lexicon
from tidemark.llm.pieces import Pieces, chunks

LEXICON_WORDS = 50_000
HELD_PIECES = 300_000  # whose ids an encoder keeps, as most come up again
VOCABULARY = "byte_bpe_50k.json"
_NONE = np.iinfo(np.int64).max


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's JSON; the default is the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SpecialTokens:
    """The special tokens of a tokenizer file: ``special`` maps them to their ids."""

    def __init__(self, spec: dict):
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None


class Vocabulary(SpecialTokens):
    """Tokens, ranked merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        super().__init__(spec)
        byte_of, ids = _byte_letters(), spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.rank = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.uint32)
        self.of_byte = np.zeros(256, np.uint32)
        tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            tokens[i] = bytes(byte_of[c] for c in token)
            if len(token) == 1:
                self.of_byte[byte_of[token]] = i
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_size = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], _NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in a row, and the number of each word's.

        In every step each word takes its best-ranked merge wherever it applies, from the left.
        """
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(ids), _NONE)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        rank[same] = self._ranks(ids[same], ids[same + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            live = best != _NONE
            done.append((owner[~live], ids[~live]))
            ids, owner, rank, best = ids[live], owner[live], rank[live], best[live]
            at = np.flatnonzero(rank == best)
            if not len(at):
                break
            run = np.concatenate(([True], np.diff(at) > 1))  # as in a a a: of touching places, every other one
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            rank[np.flatnonzero(~keep) - 1] = _NONE
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            near = np.concatenate((at, at[at > 0] - 1))
            rank[near] = _NONE
            near = near[near + 1 < len(ids)]
            near = near[owner[near] == owner[near + 1]]
            rank[near] = self._ranks(ids[near], ids[near + 1])
        owners, flat = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), ids)
        return flat[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        raw = ragged_take(self.token_bytes, self.token_start[ids], self.token_size[ids])
        return raw.tobytes().decode("utf-8", "replace")


def found_in(held: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each of ``codes`` in the ascending ``held``, and whether it is there."""
    if not len(held):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(held, codes), len(held) - 1)
    return at, held[at] == codes


class Encoder:
    """Encodes texts with a vocabulary; ``merge`` gives the ids of pieces that the lexicon lacks.

    With a ``merge`` of its own, it needs only the vocabulary's special tokens.
    """

    def __init__(self, vocabulary: SpecialTokens, lexicon: Lexicon | None = None, merge=None, held: int = HELD_PIECES):
        self.vocabulary, self.lexicon, self.merge, self.held = vocabulary, lexicon, merge or vocabulary.merge, held
        self._forget()

    def _forget(self) -> None:
        self.codes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start = self.size = np.zeros(0, np.int64)

    def _places(self, pieces: Pieces) -> np.ndarray:
        """Where the held pieces have each distinct one of ``pieces``; those not met before are encoded."""
        if len(self.codes) > self.held:
            self._forget()
        new = np.flatnonzero(~found_in(self.codes, pieces.codes)[1])
        if len(new):
            ids, size = self._piece_ids(pieces, new)
            at = np.searchsorted(self.codes, pieces.codes[new])
            self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size)
            self.codes, self.size = np.insert(self.codes, at, pieces.codes[new]), np.insert(self.size, at, size)
            self.ids = np.concatenate((self.ids, ids))
        return np.searchsorted(self.codes, pieces.codes)

    def _piece_ids(self, pieces: Pieces, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the ``distinct`` pieces in a row, and the number of each one's."""
        if self.lexicon is None:
            return self.merge(pieces.strings(distinct))
        first = pieces.first[distinct]
        known = self.lexicon.find(pieces.points, pieces.start[first], pieces.end[first])
        start = self.lexicon.id_start[known].astype(np.int64)
        size = self.lexicon.id_start[known + 1] - start
        rest = np.flatnonzero(known < 0)
        table = self.lexicon.ids
        if len(rest):
            merged, size[rest] = self.merge(pieces.strings(distinct[rest]))
            start[rest] = len(table) + np.cumsum(size[rest]) - size[rest]
            table = np.concatenate((table, merged))
        return ragged_take(table, start, size), size

    def _part_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and the number of each part's."""
        special = self.vocabulary.special
        pieces = Pieces(["" if p in special else p for p in parts])
        which = self._places(pieces)[pieces.which]
        size = self.size[which]
        ids = ragged_take(self.ids, self.start[which], size)
        ends = np.concatenate(([0], np.cumsum(size)))[np.cumsum(pieces.of_text)]
        counts = np.diff(np.concatenate(([0], ends)))
        if len(marks := [i for i, p in enumerate(parts) if p in special]):
            ids = np.insert(ids, ends[marks], [special[parts[i]] for i in marks])
            counts[marks] = 1
        return ids, counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for owners, parts in chunks(texts, self.vocabulary.special_pattern):
            ids, counts = self._part_ids(parts)
            for i, own in zip(owners, np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])):
                found[i].append(own)
        return [x[0] if len(x) == 1 else np.concatenate([np.zeros(0, "<u4"), *x]) for x in found]


def frequent_pieces(df: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> DataFrame:
    """The ``words`` most frequent pieces of all texts, as rows (piece, n).

    Each task keeps a frequent-items summary: when it holds more than eight times ``words``
    pieces, all counts fall by what leaves four times ``words``, so memory is bounded and every
    piece with more than a small share of a task's text stays.  Among pieces of equal count the hash decides.
    A cut-off from a sketch of the counts leaves few more than ``words`` rows to sort, however many tasks there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, times, names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
        for batch in batches:
            for _, parts in chunks(batch["text"].fillna("").tolist(), None):
                pieces = Pieces(parts)
                n = np.bincount(pieces.which, minlength=len(pieces.first))
                at, there = found_in(codes, pieces.codes)
                times[at[there]] += n[there]
                new = np.flatnonzero(~there)
                codes, times = np.concatenate((codes, pieces.codes[new])), np.concatenate((times, n[new]))
                names = np.concatenate((names, np.array(pieces.strings(new), object)))
                if len(codes) > 8 * words:
                    times = times - np.partition(times, -4 * words)[-4 * words]
                order = np.argsort(codes, kind="stable")
                order = order[times[order] > 0]
                codes, times, names = codes[order], times[order], names[order]
        top = np.argsort(-times, kind="stable")[:2 * words]
        yield pd.DataFrame({"piece": names[top], "n": times[top]})

    counted = df.select(F.col(text).alias("text")).transform(map_frames, count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    ranked = stored(counted.withColumn("rank", F.col("n") + F.pmod(F.xxhash64("piece"), F.lit(1 << 20)) / (1 << 20)), "pieces")
    if (total := ranked.count()) > 2 * words:
        ranked = ranked.where(F.col("rank") >= ranked.agg(F.percentile_approx("rank", 1 - 1.5 * words / total, 100_000)).first()[0])
    return ranked.orderBy(F.desc("rank"), "piece").limit(words).select("piece", "n")


def build_lexicon(df: DataFrame, vocabulary: Vocabulary, text: str = "text", words: int = LEXICON_WORDS) -> bytes:
    """The packed lexicon of the most frequent pieces of ``df``; its size is bounded by ``words``."""
    pieces = [r.piece for r in frequent_pieces(df, text, words).collect()]
    ids, sizes = vocabulary.merge(pieces)
    return compile_lexicon(dict(zip(pieces, (x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])))))


@lru_cache(1)
def lexicon_encoder(vocabulary: str, packed: bytes) -> Encoder:
    """An encoder that a worker process keeps for its next tasks, with the pieces it has seen."""
    return Encoder(Vocabulary(vocabulary), Lexicon(packed))


def encode(df: DataFrame, vocabulary_path: str | None = None, text: str = "text", words: int = LEXICON_WORDS,
           decoded: bool = True) -> DataFrame:
    """``df`` with ``token_ids`` (little-endian unsigned 32-bit integers) and, if wanted, ``decoded``, the text they decode to.

    Columns of ``df`` with these names are replaced.
    """
    spark, spec = df.sparkSession, vocabulary_text(vocabulary_path)
    shared = spark.sparkContext.broadcast((spec, build_lexicon(df, Vocabulary(spec), text, words)))
    df = df.drop("token_ids", "decoded")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = lexicon_encoder(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                ids = encoder.encode(part[text].fillna("").tolist())
                part = part.assign(token_ids=[x.tobytes() for x in ids])
                yield part.assign(decoded=[encoder.vocabulary.decode(x) for x in ids]) if decoded else part

    added = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return df.transform(map_frames, run, T.StructType([*df.schema.fields, *added[:1 + decoded]]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    return encode(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
