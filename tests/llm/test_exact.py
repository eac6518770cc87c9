"""Operators with exact results, against plain versions of the same rules."""

import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_texts import prose
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, near_dedup, pii, repeats, sharding, suffix_tree, token_store
from tidemark.llm.components import components
from tidemark.llm.direct_codes import DirectCodes, pack

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


def plain_covered(texts, least):
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        hit = {j for i in range(len(t) - least + 1) if seen[t[i:i + least]] > 1 for j in range(i, i + least)}
        out.append(b"".join(t[i:i + 1] for i in range(len(t)) if i not in hit))
    return out


def test_maximal_repeats_cover_all_repeated_windows():
    rng = random.Random(2)
    for _ in range(300):
        texts = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 6))]
        least = rng.randint(2, 7)
        spans = suffix_tree.covered(texts, least)
        kept = [b"".join(t[i:i + 1] for i in range(len(t)) if not any(s <= i < e for s, e in own)) for t, own in zip(texts, spans)]
        assert kept == plain_covered(texts, least)


def test_a_maximal_repeat_lists_every_occurrence():
    found = {(n, tuple(sorted(at.tolist()))) for n, at in suffix_tree.maximal_repeats([b"xabcdy", b"zabcdw", b"qabcdv"], 3)}
    assert found == {(4, (1, 7, 13))}


@pytest.mark.parametrize("group", [repeats.GROUP, 1])
def test_repeated_passages_are_removed_to_the_byte(odd_docs, odd_texts, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)  # 1: every anchor counts as crowded
    got = repeats.remove_repeats(odd_docs).select("doc_id", "kept_bytes").collect()
    rows = [*odd_texts, odd_texts[6], "a text without a key"]
    want = plain_covered([(t or "").encode() for t in rows], repeats.LEAST)
    assert sorted(bytes(r.kept_bytes) for r in got) == sorted(want)


@pytest.mark.parametrize("rows", [decontamination.BROADCAST_ROWS, 0])
def test_decontamination_matches_window_search(spark, odd_docs, odd_texts, monkeypatch, rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows)  # 0: every join is a shuffle
    items = [(1, " ".join(odd_texts[7].split()[30:60])), (2, "Two, THREE"), (3, None), (4, "..."), (5, "missing words here")]
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = low(t)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[s:s + 13])].add(str(i))
    want = []
    for t in [*odd_texts, odd_texts[6], "a text without a key"]:
        w, hit, found = low(t), set(), set()
        for window, own in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found |= own
        want.append((len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    got = decontamination.measure_overlap(odd_docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()) == sorted(want)
    assert any(w[1] for w in want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_near_duplicates_match_full_comparison(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([3, 9, 40, 150]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", texts[0].upper()]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = group[i], group[j]
                group = [min(x, y) if g in (x, y) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))


@pytest.mark.parametrize("words, tied", [(140, False), (92, True)])
def test_near_copies_meet_behind_longer_texts_that_contain_one(spark, monkeypatch, words, tied):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 3)
    rng = random.Random(3)

    def figures(text):
        shingles = near_dedup.shingle_set(text)
        registers = near_dedup.sketch(shingles)
        return near_dedup.set_code(shingles), registers, near_dedup.band_keys(registers)

    passage = prose(rng, 100).split()
    copies = [" ".join([*passage[:at], "changed", *passage[at + 1:]]) for at in range(10, 90)]
    a, b = sorted(copies, key=lambda t: figures(t)[0])[-2:]
    (code, ra, ka), (_, rb, kb) = figures(a), figures(b)
    longer = []
    for band in np.flatnonzero(ka == kb):  # wherever the copies meet, a longer text has the smallest code
        while True:
            text = a
            while len(text.split()) < 100 + words:
                more = f"{text} {prose(rng, 4)}"
                text = more if figures(more)[2][band] == ka[band] else text
            own, registers, _ = figures(text)
            alike = [near_dedup.estimate(registers[None], r[None])[0] >= near_dedup.LOOSE for r in (ra, rb)]
            if own < code and alike == [tied, False]:
                break
        longer.append(text)
    docs = spark.createDataFrame(list(enumerate([*longer, a, b])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    n = len(longer)
    assert n and got == {**{i: i for i in range(n + 1)}, n + 1: n}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 200)
    base = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join([*base[:i], "x", *base[i + 1:]])) for i in range(20, 60)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {20}


def test_patterns_find_what_the_expressions_find():
    kinds = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+",
             r"\+[0-9][ ().0-9-]+[0-9]")
    good = (lambda t: True, pii._is_ip, pii._is_card, pii._is_phone)
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789@@..+- ()ab_%\n") for _ in range(rng.randint(0, 50)))
        assert pii.pattern_spans(text) == sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if good[k](m[0]))
    assert pii._is_card("4111 1111-1111 1111") and not pii._is_card("4111111111111112")  # a well-known test number


def test_tagged_spans_end_with_their_text():
    class Everything:
        """Takes every place for the inside of one span."""
        def decode(self, windows):
            tags = np.full(windows.shape, 2)
            tags[:, 0] = 1
            return tags

    texts = ["call 55 55", "@", "", "1" * 1000, "x" * (pii.WINDOW // 2 - 1) + "7"]
    for text, (_, spans) in zip(texts, pii.find_spans(texts, Everything())):
        assert all(0 <= s < e <= len(text) for s, _, e in spans)


def test_redaction_merges_overlaps():
    assert pii.redacted("abcdefgh", [(1, 0, 4), (2, 3, 5), (6, 1, 7)]) == "a<EMAIL>f<IP>h"


@needs_vocabulary
def test_encoding_equals_the_tokenizers_library(odd_docs, odd_texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    rows = [t or "" for t in [*odd_texts, odd_texts[6], "a text without a key"]]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in rows]
    got = bpe.encode(odd_docs, VOCABULARY, words=50).collect()
    assert sorted(bytes(r.token_ids) for r in got) == sorted(want)
    assert sorted(r.decoded for r in got) == sorted(rows)
    assert all(r.decoded == library.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in got)


@needs_vocabulary
def test_long_texts_are_cut_without_effect():
    from tidemark.llm.pieces import cut_text
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.vocabulary_text(VOCABULARY)))
    text = "some words  and\n\n spaces 'til we're done " * 20
    parts = list(cut_text(text, None, 50))
    assert len(parts) > 5 and "".join(parts) == text
    assert np.concatenate(encoder.encode(parts)).tolist() == encoder.encode([text])[0].tolist()


def test_direct_codes_read_any_number():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 40, np.uint32)
    codes = DirectCodes(pack(numbers))
    assert len(codes) == 280 and codes[5] == 2**32 - 1 and codes[-1] == 7
    assert codes[3:130].tolist() == numbers[3:130].tolist() and codes[[200, 2]].tolist() == numbers[[200, 2]].tolist()
    assert len(DirectCodes(pack(numbers[:0]))) == 0


@needs_vocabulary
def test_token_store_round_trip(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer
    path = f"file://{tmp_path}/store"
    token_store.write_store(odd_docs, path, VOCABULARY, block_tokens=500)
    ids = {r.doc_id: bytes(r.token_ids) for r in bpe.encode(odd_docs.where("doc_id is not null"), VOCABULARY, words=5).collect()}
    library = Tokenizer.from_file(VOCABULARY)
    assert ids == {r.doc_id: np.array(library.encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes()
                   for r in odd_docs.where("doc_id is not null").collect()}
    at, last = 0, -1
    for r in token_store.read_store(spark, path).orderBy("start").collect():
        assert r.start == at and (r.doc_id is None or r.doc_id >= last)
        if r.doc_id is not None:
            last = r.doc_id
            assert bytes(r.ids) == ids[r.doc_id] + np.array([token_store.END_ID], "<u4").tobytes()
        at += len(r.ids) // 4
    token_store.write_store(no_docs, f"{path}-empty", VOCABULARY)
    assert token_store.read_store(spark, f"{path}-empty").count() == 0


@needs_vocabulary
def test_kept_pieces_keep_their_ids(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_store, "HELD_PIECES", 3)
    text = bpe.vocabulary_text(VOCABULARY)
    merge, library = token_store.library_merge(text), Tokenizer.from_str(text)
    for words in (["one", " two"], [" two", " three", "tokenization"], [], [" anew", "one"], ["one"]):
        ids, sizes = merge(words)
        assert ids.tolist() == [i for w in words for i in library.encode(w, add_special_tokens=False).ids] and len(sizes) == len(words)


@needs_vocabulary
@pytest.mark.parametrize("held", [3, 1000])
def test_pieces_are_encoded_once_while_they_are_held(held):
    vocabulary = bpe.Vocabulary(bpe.vocabulary_text(VOCABULARY))
    merged = Counter()

    def merge(words):
        merged.update(words)
        return vocabulary.merge(words)

    encoder = bpe.Encoder(vocabulary, merge=merge, held=held)
    for text in ("one two three four", "", "four one two three four five", "five one"):
        assert encoder.encode([text])[0].tolist() == bpe.Encoder(vocabulary).encode([text])[0].tolist()
    assert set(merged.values()) == {1} if held == 1000 else merged["one"] + merged[" one"] > 2


@needs_vocabulary
def test_a_large_stock_of_words_is_encoded_once():
    encoder, asked = token_store.library_encoder.__wrapped__(bpe.vocabulary_text(VOCABULARY)), []
    merge = encoder.merge
    encoder.merge = lambda words: asked.append(len(words)) or merge(words)
    text = "".join(f" {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(0x4E00 + i // 17576)}" for i in range(400_000))
    first = encoder.encode([text])[0]
    assert sum(asked) == 400_000 and np.array_equal(encoder.encode([text])[0], first) and sum(asked) == 400_000


@needs_vocabulary
def test_pieces_keep_their_ids_where_the_vocabulary_changes_characters():
    from tokenizers import Tokenizer
    spec = json.loads(bpe.vocabulary_text(VOCABULARY))
    text = json.dumps(spec | {"normalizer": {"type": "Replace", "pattern": {"String": "a"}, "content": "xyz"}})
    words, library = [" banana", "one", " a", "é漢"], Tokenizer.from_str(text)
    ids, sizes = token_store.library_merge(text)(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_only_oversized_shards_split(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 50 as int))").alias("text"))
    rows = sharding.assign_shards(docs, limit=4000).collect()
    size, names = defaultdict(int), {r.shard for r in rows}
    for r in rows:
        size[r.shard] += r.n_bytes
        assert r.depth == len(r.shard)
    assert len(rows) == 2000 and max(size.values()) <= 4000 and all(size[r.shard] == r.shard_bytes for r in rows)
    for name in names:  # no shard lies in another, and every split was needed
        assert not any(o != name and o.startswith(name) for o in names)
        assert sum(n for o, n in size.items() if o.startswith(name[:-1])) > 4000


@pytest.mark.parametrize("limit", [4000, 10**6])
def test_written_shards_hold_every_document(spark, tmp_path, limit):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 50 as int))").alias("text"))
    path = f"file://{tmp_path}/shards"
    sharding.write_shards(docs, path, limit=limit)
    want = {(r.doc_id, r.text, r.shard) for r in sharding.assign_shards(docs, limit=limit).collect()}
    rows = sharding.read_shards(spark, path, docs.schema).collect()
    assert len(rows) == 2000 and {(r.doc_id, r.text, r.shard) for r in rows} == want
    assert len(list((tmp_path / "shards").glob("shard=*"))) == len({s for _, _, s in want})


@pytest.mark.parametrize("broadcast_bits", [0, 18])
def test_shards_keep_the_columns_of_their_documents(spark, odd_docs, no_docs, monkeypatch, broadcast_bits):
    monkeypatch.setattr(sharding, "BROADCAST_BITS", broadcast_bits)
    docs = odd_docs.withColumn("cell", F.col("code"))
    placed = sharding.assign_shards(docs, limit=3000)
    assert Counter(map(tuple, placed.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert len({r.shard for r in placed.select("shard").collect()}) > 1
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_are_written_by_as_many_tasks_as_they_need(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', 50)").alias("text"))
    sharding.write_shards(docs, f"file://{tmp_path}/shards", limit=2000)
    tasks = {f.name.split("-")[1] for f in (tmp_path / "shards").glob("shard=*/*.parquet")}
    assert len(tasks) > 60  # of about 144, whatever the session's number of shuffle partitions


def test_documents_are_listed_from_written_shards(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "ab"), (2, None), (None, "é")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(sharding, "lake_location", lambda spark, name: f"{tmp_path}/{name}")
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {(1, 2, "", 0, 4), (2, 0, "", 0, 4), (None, 2, "", 0, 4)}
    assert list((tmp_path / "shards").glob("shard=*/*.parquet"))


def test_one_key_stays_in_one_shard(spark):
    docs = spark.createDataFrame([(1, "y" * 50)] * 10 + [(2, "z"), (None, None)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, limit=100).collect()
    assert len(rows) == 12 and len({r.shard for r in rows if r.doc_id == 1}) == 1
