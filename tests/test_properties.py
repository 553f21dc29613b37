"""Results do not depend on how the input is partitioned, and the late-data classes add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.functions.parsing import valid_readings
from tidemark.operators import lateness, windows
from tidemark.operators.alerts import small_then_large
from tidemark.sources.tables import load_table


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_order_dependent_results_survive_repartitioning(spark, data_root, parts):
    base = f"{data_root}/odd"
    readings = valid_readings(load_table(spark, base, "sensor_feed")) \
        .withColumn("event_ms", F.col("ts") * 1000)
    shuffled = readings.repartition(parts)
    one = lateness.classify_lateness(readings, "event_ms", "seq", 10_000, 3_000, 2_000)
    other = lateness.classify_lateness(shuffled, "event_ms", "seq", 10_000, 3_000, 2_000)
    assert spark_rows(one) == spark_rows(other)
    txns = load_table(spark, base, "card_txns")
    assert spark_rows(small_then_large(txns)) == spark_rows(small_then_large(txns.repartition(parts)))
    kv = load_table(spark, base, "keyed_values")
    assert spark_rows(windows.count_window_average(kv, "key", "seq", "value")) == \
        spark_rows(windows.count_window_average(kv.repartition(parts), "key", "seq", "value"))


def test_late_classes_partition_the_valid_rows(spark, data_root):
    base = f"{data_root}/sf0.01"
    readings = valid_readings(load_table(spark, base, "sensor_feed")) \
        .withColumn("event_ms", F.col("ts") * 1000)
    classified = lateness.classify_lateness(readings, "event_ms", "seq", 10_000, 3_000, 2_000)
    main, side = lateness.split_late_rows(classified)
    counts = {r["class"]: r["count"] for r in classified.groupBy("class").count().collect()}
    assert set(counts) == {"on_time", "late_accepted", "too_late"}
    assert main.count() + side.count() == readings.count() == sum(counts.values())
