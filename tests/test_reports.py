"""Every read-only report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tidemark.plans import reports

REPORTS = sorted(name[:-4].lower() for name in dir(reports)
                 if name.endswith("_SQL") and not name.startswith("_")
                 and callable(getattr(reports, name[:-4].lower(), None)))


# Compared with hand-built orders in test_changelog.py, and with plain Python in test_marts.py.
TESTED_BY_HAND = {"order_versions_from_snapshot", "late_arrival_sample", "changelog_completeness", "daily_sales", "category_monthly",
                  "top_category_months", "latest_daily_sales", "daily_sales_as_of_day", "late_restatement_by_day"}


def test_every_report_has_sql():
    assert len(REPORTS) >= 28 and not TESTED_BY_HAND & set(REPORTS)
    assert all(callable(getattr(reports, name)) for name in TESTED_BY_HAND)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), duck(sf001), getattr(reports, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), duck(odd), getattr(reports, f"{name.upper()}_SQL"))


def test_columns_and_types(spark, sf0001):
    ds = reports.daily_sales(spark, sf0001)
    assert [(f.name, f.dataType.simpleString()) for f in ds.schema.fields] == [
        ("day", "date"), ("channel", "string"), ("orders", "bigint"), ("revenue_cents", "bigint"),
        ("canceled", "bigint"), ("returned", "bigint")]
    audit = reports.late_arrival_audit(spark, sf0001)
    assert audit.schema["max_delay_days"].dataType.simpleString() == "int"
    top = reports.top_category_months(spark, sf0001)
    assert top.columns == ["rank", "month", "category", "units", "revenue_cents"]
    assert [r["rank"] for r in top.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
