import datetime as dt
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.streaming import usage_costs

DAYS = [dt.date(2024, 3, d) for d in range(1, 5)]
# Made-up arrivals: late records, copies in one file and in later ones.
ARRIVALS = [
    [("r1", "a", 1, DAYS[0], DAYS[1]), ("r1", "a", 1, DAYS[0], DAYS[1]), ("r2", "b", 2, DAYS[1], DAYS[1])],
    [("r1", "a", 1, DAYS[0], DAYS[1]), ("r3", "a", 4, DAYS[0], DAYS[2])],
    [("r4", "a", 8, DAYS[2], DAYS[3]), ("r2", "b", 2, DAYS[1], DAYS[1])],
]
EXPECTED = {(DAYS[0], "a", 5, 50.0, 2, DAYS[2]), (DAYS[1], "b", 2, None, 1, DAYS[1]), (DAYS[2], "a", 8, 80.0, 1, DAYS[3])}


@pytest.fixture
def prices(spark):
    return spark.createDataFrame([("a", 10.0), ("A", 99.0)], "sku string, list_price double")


def _arrive(spark, landing, rows):
    frame = spark.createDataFrame(rows, "record_id string, sku_name string, n int, usage_date date, ingestion_date date")
    usage = frame.select("*", F.lit("w").alias("workspace_id"), F.lit("DBU").alias("usage_unit"), F.col("n").cast("decimal(38,18)").alias("usage_quantity"))
    usage.drop("n").coalesce(1).write.mode("append").parquet(landing)


def _costs(df):
    rows = [(r.usage_date, r.sku_name, int(r.quantity), r.list_cost, r.records, r.last_ingestion_date) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_arrival_order_does_not_matter(spark, prices, scratch):
    for order in itertools.islice(itertools.permutations(ARRIVALS), 0, 6, 2):
        run = tempfile.mkdtemp(dir=scratch)
        for rows in order:
            _arrive(spark, f"{run}/landing", rows)
            table = usage_costs.refresh_costs(f"{run}/landing", prices, f"{run}/state")
        assert _costs(table) == EXPECTED
        parts = os.listdir(f"{run}/state/parts")
        assert _costs(usage_costs.refresh_costs(f"{run}/landing", prices, f"{run}/state")) == EXPECTED
        assert os.listdir(f"{run}/state/parts") == parts


def test_late_rows_sum_only_their_own_days(spark, prices, scratch):
    run = tempfile.mkdtemp(dir=scratch)
    for rows in ARRIVALS[:2]:
        _arrive(spark, f"{run}/landing", rows)
        usage_costs.refresh_costs(f"{run}/landing", prices, f"{run}/state")
    last = sorted(os.listdir(f"{run}/state/parts"))[-1]
    assert {r[0] for r in spark.read.parquet(f"{run}/state/parts/{last}").select("usage_date").collect()} == {DAYS[0]}


def test_a_run_that_stops_in_the_middle_counts_records_once(spark, prices, scratch, monkeypatch):
    run = tempfile.mkdtemp(dir=scratch)
    for rows in ARRIVALS:
        _arrive(spark, f"{run}/landing", rows)

    def stop(path, content):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(usage_costs, "write_file", stop)
        with pytest.raises(Exception, match="stopped before the commit"):
            usage_costs.refresh_costs(f"{run}/landing", prices, f"{run}/state")
    assert usage_costs.stored_costs(spark, f"{run}/state").isEmpty()
    assert _costs(usage_costs.refresh_costs(f"{run}/landing", prices, f"{run}/state")) == EXPECTED
