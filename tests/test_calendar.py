"""Business time is UTC minus a fixed 3 hours, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.functions.calendar import business_day, business_month, month_bounds, utc_day

UTC = dt.UTC


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo", "America/New_York"])
def test_month_edges_in_any_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [(dt.datetime(2024, 3, 1, 2, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 3, 1, 3, 0, 0, tzinfo=UTC),),
             (dt.datetime(1970, 1, 1, 0, 0, 0, tzinfo=UTC),), (None,)], "ts timestamp")
        got = rows.select(business_day("ts").alias("d"), business_month("ts").alias("m"),
                          utc_day("ts").alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r["m"] for r in got] == ["2024-02", "2024-03", "1969-12", None]
    assert got[0]["d"] == dt.date(2024, 2, 29) and got[0]["u"] == dt.date(2024, 3, 1)
    assert got[1]["d"] == dt.date(2024, 3, 1)


def test_month_bounds():
    start, end = month_bounds("2025-12")
    assert start == dt.datetime(2025, 12, 1, 3, tzinfo=UTC)
    assert end == dt.datetime(2026, 1, 1, 3, tzinfo=UTC)


def test_keyed_delay_matches_md5_rule(spark):
    import hashlib

    from tidemark.functions.hashing import keyed_delay, seeded_key_hash
    keys = [(i, s) for i in range(1, 400) for s in ("pending", "shipped")]
    df = spark.createDataFrame(keys, "order_id long, status string")
    got = {(r[0], r[1]): r[2] for r in df.select(
        "order_id", "status", keyed_delay(seeded_key_hash(42, "order_id", "status"), 0.02)).collect()}
    for (i, s), d in got.items():
        h = int(hashlib.md5(f"42:{i}:{s}".encode()).hexdigest()[:15], 16)
        assert d == (1 + (h // 10000) % 5 if h % 10000 < 200 else 0)
    assert any(d > 0 for d in got.values())
