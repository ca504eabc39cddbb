"""Exact half-up rounding of a mean given its sum and count."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_mean(total, count, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals.

    Integer arithmetic on the sum and count avoids the binary representation
    of the mean: 23 / 40 gives 0.58. NULL when ``count`` is 0 or NULL.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    scale = 10**digits
    a = F.abs(total).cast("long") * F.lit(2 * scale) + count
    b = count * F.lit(2)
    scaled = (a - F.pmod(a, b)) / b
    return F.when(count > 0, F.signum(total) * scaled / F.lit(float(scale)))


def round_avg_bid(bid_sum, bid_count) -> Column:
    """The funnel's ``bid_set``: mean bid, half up to 2 decimals."""
    return half_up_mean(bid_sum, bid_count, 2)
