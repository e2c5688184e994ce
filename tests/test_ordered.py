"""Bucketed running maximum equals the maximum over all strictly earlier rows."""

from __future__ import annotations

import random

import pytest

from presslake.operators.ordered import max_before


def _brute(rows):
    out = []
    for key, value in rows:
        earlier = [v for k, v in rows if key is not None and k is not None and k < key and v is not None]
        out.append((key, value, max(earlier) if earlier else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("buckets", [1, 3, 7, 256])
def test_max_before_matches_brute_force(spark, buckets):
    rng = random.Random(buckets)
    # Repeated keys, null keys, null values and negative keys on purpose.
    rows = [(rng.choice([None, *range(-20, 40)]), rng.choice([None, *range(100)])) for _ in range(300)]
    rows += [(5, 1000), (5, 3), (-20, 7), (39, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted(((r.k, r.v, r.m) for r in max_before(df, "k", "v", "m", buckets=buckets).collect()), key=repr)
    assert got == _brute(rows)


def test_max_before_with_outlier_keys(spark):
    # One key far from the rest and one key held by most rows.
    rows = [(k, k * 3 % 17) for k in range(60)] + [(10**12, 1), (-(10**12), 50)] + [(7, 2)] * 200
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted(((r.k, r.v, r.m) for r in max_before(df, "k", "v", "m", buckets=8).collect()), key=repr)
    assert got == _brute(rows)


def test_max_before_on_empty_input(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert max_before(df, "k", "v", "m").collect() == []
