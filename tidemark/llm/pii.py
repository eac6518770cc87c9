"""Personal data in texts: fixed patterns, and a character tagger that adds what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers of the usual forms.
The tagger (`tidemark.llm.tagger`) learns these forms in context from spans labelled in a bounded sample of
snippets.  It then reads overlapping windows of every text, and finds for example two card
numbers that stand side by side, which a pattern takes for one overlong number.

All four kinds hold a digit or an @, so windows without either are known to hold none and are not
decoded.  Where windows disagree, the span that lies nearest to the middle of its window
stands.  What the tagger finds must have the form of its kind and must not overlap a pattern's span.

Null texts count as empty.  With no snippet to learn from, only the patterns work.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames
from tidemark.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 2000  # snippets to learn from
SNIPPET = 240
WINDOW = 64
STEPS = 160

Span = tuple[int, int, int]  # start, kind, end

_TRIGGER = re.compile(r"[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"\+?[ ().0-9-]*[ ().-][ ().0-9-]*[0-9]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    """12 to 19 digits whose Luhn checksum holds."""
    digits = _digits(text[:40])
    if len(text) > 40 or not 12 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in text.split("."))


def _is_phone(text: str) -> bool:
    return 9 <= sum("0" <= c <= "9" for c in text) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left: from each @ back over the local part, then on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free if domain else at + 1)


def pattern_spans(text: str, checked: bool = True) -> list[Span]:
    """The patterns' spans in order; unless ``checked``, card numbers may fail their checksum."""
    if not _TRIGGER.search(text):
        return []
    spans = [(s, 0, e) for s, e in _emails(text)]
    for kind, pattern, good in ((1, _IP, _is_ip), (2, _CARD, _is_card if checked else lambda x: 12 <= len(_digits(x)) <= 19), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if good(m[0])]
    return sorted(spans)


def _has_form(kind: int, text: str) -> bool:
    if kind == 0:
        return list(_emails(text)) == [(0, len(text))]
    if kind == 1:
        return bool(_IP.fullmatch(text)) and _is_ip(text)
    if kind == 2:
        return bool(_CARD.fullmatch(text)) and _is_card(text)
    return bool(_LOOSE_PHONE.fullmatch(text)) and _is_phone(text)


def learn(snippets: list[str], steps: int = STEPS) -> dict[str, np.ndarray] | None:
    """The weights of a tagger fitted to the labelled spans of ``snippets``; None if they hold no span."""
    rng = np.random.default_rng(5)
    windows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for text in snippets:
        tags = np.zeros(len(text), np.int64)
        for start, kind, end in pattern_spans(text, checked=False)[::-1]:
            tags[start:end] = 2 * kind + 2
            tags[start] = 2 * kind + 1
        codes = np.concatenate((symbols(text), np.zeros(WINDOW, np.int64)))
        tags = np.concatenate((tags, np.zeros(WINDOW, np.int64)))
        for at in rng.integers(0, max(1, len(text) - WINDOW // 2), 3):
            own = tags[at:at + WINDOW]
            windows.setdefault(int(own.max() + 1) // 2, []).append((codes[at:at + WINDOW], own))
    if set(windows) <= {0}:
        return None
    even = max(len(w) for w in windows.values())  # each kind as often as the most frequent one
    chosen = [w[i] for w in windows.values() for i in rng.integers(0, len(w), even)]
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(np.stack([x for x, _ in chosen]), np.stack([y for _, y in chosen]), steps)
    return tagger.weights


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text, reconciled over its overlapping windows."""
    half, places, rows = WINDOW // 2, [], []
    for i, text in enumerate(texts):
        if not _TRIGGER.search(text):
            continue
        slots = {m.start() // half for m in _TRIGGER.finditer(text)}
        for slot in sorted(slots | {s - 1 for s in slots if s}):
            row = symbols(text[slot * half:slot * half + WINDOW])
            places.append((i, slot * half))
            rows.append(np.pad(row, (0, WINDOW - len(row))))
    found: list[dict[Span, int]] = [{} for _ in texts]
    for at in range(0, len(rows), 1024):
        tags = tagger.decode(np.stack(rows[at:at + 1024]))
        for row in np.flatnonzero(tags.any(axis=1)):
            i, offset = places[at + row]
            start, line = 0, tags[row].tolist() + [0]
            for end in range(1, WINDOW + 1):
                if line[end] != line[end - 1] + line[end - 1] % 2:  # neither B then I nor I then I
                    if line[start] and offset + start < len(texts[i]):  # a window can reach beyond its text
                        span = (offset + start, (line[start] - 1) // 2, min(offset + end, len(texts[i])))
                        off_centre = abs(start + end - WINDOW)
                        found[i][span] = min(off_centre, found[i].get(span, off_centre))
                    start = end
    out = []
    for spans in found:
        kept: list[Span] = []
        for span in sorted(spans, key=lambda s: (spans[s], s)):
            if all(span[2] <= s or e <= span[0] for s, _, e in kept):
                kept.append(span)
        out.append(sorted(kept))
    return out


def _trimmed(text: str, span: Span) -> Span:
    start, kind, end = span
    while start < end and text[start] in " .-,;:":
        start += 1
    while end > start and text[end - 1] in " .-,;:":
        end -= 1
    return start, kind, end


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and all spans with those that the tagger adds."""
    base = [pattern_spans(t) for t in texts]
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, fixed, extra in zip(texts, base, more):
        taken = sorted((s, e) for s, _, e in fixed)
        starts = np.array([s for s, _ in taken])
        reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
        added = []
        for span in (_trimmed(text, s) for s in extra):
            before = int(np.searchsorted(starts, span[2])) if taken else 0
            if (not before or reach[before - 1] <= span[0]) and _has_form(span[1], text[span[0]:span[2]]):
                added.append(span)
        out.append((fixed, sorted(fixed + added)))
    return out


def snippets(df: DataFrame, text: str = "text", count: int = SAMPLE) -> list[str]:
    """Up to ``count`` different snippets around a text's first digit or @, chosen by their hashes."""
    start = F.regexp_instr(text, F.lit("[0-9@]"))
    cut = df.where(start > 0).select(F.substring(F.col(text), F.greatest(start - SNIPPET // 3, F.lit(1)), F.lit(SNIPPET)).alias("s"))
    # few more than ``count`` snippets pass, so no task sends a list of its own to the driver
    share = 2 * count / max(cut.agg(F.approx_count_distinct("s")).first()[0], 1)
    chosen = cut.where(F.pmod(F.xxhash64("s"), F.lit(1 << 40)) < F.lit(int((1 << 40) * min(share, 1)))).distinct()
    return [r.s for r in chosen.orderBy(F.pmod(F.xxhash64("s"), F.lit(1 << 40)), "s").limit(count).collect()]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its kind."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(df: DataFrame, text: str = "text", replace: bool = False) -> DataFrame:
    """``df`` with ``base_spans`` and ``spans`` (kind:start:end, comma-joined).

    With ``replace``, its text has the spans replaced by their kinds.
    """
    weights = learn(snippets(df, text))
    df = df.drop("base_spans", "spans")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(2 * len(KINDS) + 1, weights=weights) if weights else None
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                found = find_spans(part[text].fillna("").tolist(), tagger)
                part = part.assign(base_spans=[_written(b) for b, _ in found], spans=[_written(s) for _, s in found])
                if replace:
                    part[text] = [redacted(t, s) if s else t for t, (_, s) in zip(part[text], found)]
                yield part

    return df.transform(map_frames, run, T.StructType([*df.schema.fields, T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())]))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of pattern spans of each kind, their digest, and all spans."""
    found = find_personal_data(documents(spark, tables_dir, "doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(k + ":")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
