from pyspark.sql import functions as F

from tessera.operators.joins import fits_broadcast, lookup_join


def _lookup(spark):
    rows = [("a", 1.0), ("b", None), (None, 3.0), ("a", 4.0)]
    return spark.createDataFrame(rows, "key STRING, price DOUBLE")


def test_fits_broadcast_counts_rows_and_bytes(spark):
    side = _lookup(spark)
    assert fits_broadcast(side)
    assert fits_broadcast(side, max_rows=4)
    assert not fits_broadcast(side, max_rows=3)
    # Values as text: "a", "1.0", "b", "3.0", "a", "4.0" give 12 bytes (nulls none),
    # plus 8 per value for 8 values.
    assert fits_broadcast(side, max_bytes=12 + 64)
    assert not fits_broadcast(side, max_bytes=12 + 63)


def test_fits_broadcast_empty_side(spark):
    assert fits_broadcast(_lookup(spark).where(F.lit(False)), max_bytes=0)


def test_lookup_join_same_rows_either_way(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4)], "key STRING, n INT")
    side = _lookup(spark)
    small = lookup_join(left, side, "key", "left").orderBy("n", "price").collect()
    large = lookup_join(left, side, "key", "left", max_bytes=1).orderBy("n", "price").collect()
    assert small == large
    assert len(small) == 5
