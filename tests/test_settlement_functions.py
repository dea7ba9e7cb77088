"""Exact rounding helpers against Python's Decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from courierpay.functions.settlement import mean_rating_1dp, round_ratio, tier_share


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 10 ** 9), rnd.randint(1, 10 ** 9)) for _ in range(300)]
    # Values a hair off a rounding half with a large denominator.
    pairs += [(12345 * 10 ** 6 + 1, 2 * 10 ** 10), (5 * 10 ** 7 - 1, 10 ** 12), (1, 2), (3, 2), (0, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", round_ratio(F.col("a"), F.col("b"), 4).alias("r")).collect()
    for r in got:
        expected = (Decimal(r.a) / Decimal(r.b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) \
            if r.a * 10 ** 4 * 2 % r.b else None
        exact = Decimal(r.a * 20000 + r.b) // Decimal(2 * r.b) / Decimal(10000)
        assert r.r == exact.quantize(Decimal("0.0001"))
        if expected is not None:
            assert r.r == expected


def test_mean_rating_and_tiers_on_edges(spark):
    rows = [(4 * 7, 7), (9, 2), (49, 10), (34, 7), (4899, 1000)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = df.select(mean_rating_1dp(F.col("s"), F.col("n")).alias("r"),
                    tier_share(F.col("s"), F.col("n")).alias("t")).collect()
    assert [(str(r.r), r.t) for r in got] == [("4.0", 7), ("4.5", 7), ("4.9", 10), ("4.9", 8),
                                              ("4.9", 8)]
