"""Settlement arithmetic as Spark column expressions, in exact decimals.

A courier's pay tier for a month is chosen by the mean rating r = s / n of
the n orders they delivered that month (s is the rating sum). The tests are
written on the integers s and n, so no rounding can move a courier across a
tier edge: r < 4 is s < 4n, r <= 4.5 is 2s <= 9n, r < 4.9 is 10s < 49n.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay tiers: (share of the order total in percent, minimum pay per order).
# First match wins: r < 4, 4 <= r <= 4.5, 4.5 < r < 4.9, r >= 4.9.
TIERS = [(5, 100), (7, 150), (8, 175), (10, 200)]
TIER_MINIMUM = dict(TIERS)

# The platform keeps a quarter of order value as a processing fee; the
# courier's reward is 95% of pay plus tips.
FEE_SHARE = Decimal("0.25")
REWARD_SHARE = Decimal("0.95")

MONEY = "decimal(14,2)"


def tier_share(rating_sum: Column, orders: Column) -> Column:
    """Tier share in percent (5, 7, 8 or 10) from a month's rating sum and order count."""
    s = rating_sum.cast("long")
    n = orders.cast("long")
    return (F.when(s < n * 4, F.lit(5))
            .when(s * 2 <= n * 9, F.lit(7))
            .when(s * 10 < n * 49, F.lit(8))
            .otherwise(F.lit(10)))


def next_tier(share: Column) -> Column:
    """The share of the tier above, null for the highest."""
    return F.element_at(F.create_map(*(F.lit(pct) for pair in zip(TIERS, TIERS[1:]) for pct, _ in pair)), share)


def five_stars_to_next_tier(rating_sum: Column, orders: Column) -> Column:
    """The fewest further orders rated 5 that lift a month into the tier above, null in the highest.

    The tests of :func:`tier_share` on s + 5k and n + k, solved for k. The result
    never passes over a tier.
    """
    s = rating_sum.cast("long")
    n = orders.cast("long")
    return (F.when(s < n * 4, n * 4 - s)
            .when(s * 2 <= n * 9, n * 9 - s * 2 + 1)
            .when(s * 10 < n * 49, n * 49 - s * 10))


def on_tier_edge(rating_sum: Column, orders: Column) -> Column:
    """True when the mean rating sits exactly on a tier boundary (4, 4.5 or 4.9)."""
    s = rating_sum.cast("long")
    n = orders.cast("long")
    return (s == n * 4) | (s * 2 == n * 9) | (s * 10 == n * 49)


def pay_at(order_total: Column, share: int) -> Column:
    """Exact pay for one order at a fixed tier: max(share% of the total, tier minimum).

    A NULL total gives NULL pay (``greatest`` alone would return the minimum).
    """
    minimum = F.lit(Decimal(TIER_MINIMUM[share]))
    part = order_total * F.lit(Decimal(share) / Decimal(100))
    return F.when(order_total.isNotNull(), F.greatest(part, minimum))


def pay_by_share(order_total: Column, share: Column) -> Column:
    """Exact pay for one order at the tier named by a share column."""
    out = F.when(share == TIERS[0][0], pay_at(order_total, TIERS[0][0]))
    for pct, _ in TIERS[1:]:
        out = out.when(share == pct, pay_at(order_total, pct))
    return out


def at_minimum(order_total: Column, share: Column) -> Column:
    """True when share% of the order total is not above the tier minimum."""
    def cond(pct: int) -> Column:
        return order_total * F.lit(Decimal(pct) / Decimal(100)) <= F.lit(Decimal(TIER_MINIMUM[pct]))
    out = F.when(share == TIERS[0][0], cond(TIERS[0][0]))
    for pct, _ in TIERS[1:]:
        out = out.when(share == pct, cond(pct))
    return out


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Computed with an integral division, so no intermediate rounding can move the
    result across a half; NULL when the denominator is 0 or NULL. The result is
    a decimal with ``scale`` places (cast it to the target precision).
    """
    unit = 10 ** scale
    num = F.abs(numerator).cast("decimal(38,6)")
    den = F.abs(denominator).cast("decimal(38,6)")
    # round(|a| / |b| * 10^k) = floor((2 * 10^k * |a| + |b|) / (2 * |b|))
    steps = floor_divide(num * F.lit(2 * unit) + den, den * F.lit(2))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -steps).otherwise(steps)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(denominator != 0, value)


def floor_divide(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0 decimals, exactly.

    Decimal division rounds its result to a limited scale, which can land on the
    next integer; one step of correction with exact products fixes that.
    """
    q = F.floor(a / b).cast("decimal(38,0)")
    return (F.when(q * b > a, q - 1)
            .when((q + 1) * b <= a, q + 1)
            .otherwise(q))


def mean_rating_1dp(rating_sum: Column, orders: Column) -> Column:
    """s / n rounded half away from zero to one decimal, exactly, as ``decimal(2,1)``."""
    return round_ratio(rating_sum.cast("long"), orders.cast("long"), 1).cast("decimal(2,1)")


def money(c: Column) -> Column:
    """Round an exact amount once, half away from zero, to a money column."""
    return c.cast(MONEY)
