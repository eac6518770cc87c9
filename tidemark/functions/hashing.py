"""Hash expressions: seeded keyed sampling and order-independent row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key_hash(seed: int, *parts: Column | str) -> Column:
    """Non-negative 60-bit integer from the MD5 of ``'<seed>:<part>:<part>...'``.

    It is the integer that the first 15 hex digits of the lowercase MD5 denote,
    so any engine with MD5 computes the same value for the same key.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def keyed_delay(h: Column, rate: float, max_delay: int = 5) -> Column:
    """Delay in days chosen by a key hash ``h``: a ``rate`` share of keys gets 1..max_delay, the rest 0.

    A key is picked when ``h mod 10000 < rate * 10000``; its delay is
    ``1 + (h div 10000) mod max_delay``.
    """
    threshold = int(round(rate * 10000))
    picked = F.pmod(h, F.lit(10000)) < F.lit(threshold)
    # Integer division through an exact decimal: the hash exceeds a double's 53-bit mantissa.
    quotient = F.floor(h.cast("decimal(20,0)") / F.lit(10000)).cast("bigint")
    delay = F.lit(1) + F.pmod(quotient, F.lit(max_delay))
    return F.when(picked, delay).otherwise(F.lit(0)).cast("int")


def row_fingerprint(cols: list[str], seed: int = 42) -> Column:
    """64-bit hash of a row's values; the seed changes it throughout, and a NULL counts where it stands."""
    parts = [p for c in cols for p in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *parts)
