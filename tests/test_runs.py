"""Every job that writes a lake returns what its reference SQL states over the landing tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tidemark.plans import runs

JOBS = sorted(name[:-4].lower() for name in dir(runs)
              if name.endswith("_SQL") and not name.startswith("_")
              and callable(getattr(runs, name[:-4].lower(), None)))


def test_every_writing_job_has_sql():
    assert {"ingest_bronze", "merge_orders_current", "rebuild_current", "run_lakehouse",
            "compact_bronze"} <= set(JOBS)  # land_daily_drops: see test_changelog.py


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf0001, name):
    assert_same(getattr(runs, name)(spark, sf0001), duck(sf0001), getattr(runs, f"{name.upper()}_SQL"))
