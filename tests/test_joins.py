"""The checked lookup join gives the same rows broadcast or salted."""

import pytest

from delaycast.operators.joins import lookup_join


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, how):
    # One hot key holds most rows, as a hub airport would.
    big = spark.createDataFrame(
        [("HUB", i) for i in range(300)] + [(f"K{i % 7}", i) for i in range(50)] + [(None, 1), ("ZZZ", 2)],
        "k string, v int",
    )
    small = spark.createDataFrame([("HUB", 0.0), ("K1", 1.0), ("K3", 3.0), ("K9", 9.0)], "k string, idx double")
    broadcast = lookup_join(big, small, "k", how)
    salted = lookup_join(big, small, "k", how, broadcast_row_limit=0, salt_buckets=5)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, broadcast.collect()), key=key) == sorted(map(tuple, salted.collect()), key=key)
    assert broadcast.columns == salted.columns
