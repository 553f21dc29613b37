"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import reference_sql

MODULES = ("sensor_jobs", "click_jobs", "card_jobs", "topic_jobs", "score_jobs", "number_jobs",
           "text_jobs", "custom_jobs")


def _query(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", [
    "floor_to_hour", "hourly_spend", "parse_txn_messages", "parse_payment_messages", "source_progress",
    "hourly_fraud_alert_counts", "spend_report_job"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    want = _rows(_query(name)(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert _rows(_query(name)(spark, base)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _rows(df) -> Counter:
    """Rows with timestamps as microseconds, which no time zone changes."""
    return Counter(df.select(*[F.unix_micros(c) if kind == "timestamp" else F.col(c)
                               for c, kind in df.dtypes]).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    assert_same(_query(name)(spark, base), base, reference_sql.sql_for(name))
