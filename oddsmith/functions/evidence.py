"""Weight of evidence (WoE), information value (IV) and population stability index (PSI)."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces a class proportion of zero, which would make the WoE infinite.
ZERO_PROPORTION_FLOOR = 0.00001

CLASS_COUNTS = ("count_if(is_bad = 0) AS good", "count_if(is_bad = 1) AS bad")


class ClassTotals(NamedTuple):
    good: int
    bad: int


class WoeStats(NamedTuple):
    woe: float
    iv_part: float


def divergence_term(p: Column, q: Column) -> Column:
    """Return one IV or PSI term for two proportions: (p - q) * ln(p / q)."""
    return (p - q) * F.ln(p / q)


def woe_iv_columns(totals: ClassTotals) -> dict[str, Column]:
    """Build ``woe`` and ``iv_part`` from the ``good`` and ``bad`` columns. Both are null if a class total is zero.

    WoE is ln(proportion of all bad rows / proportion of all good rows), so positive values mean higher risk.
    """
    proportions = [
        F.try_divide(F.col(name), F.lit(total))
        for name, total in totals._asdict().items()
    ]
    good_prop, bad_prop = (
        F.when(prop == 0, ZERO_PROPORTION_FLOOR).otherwise(prop) for prop in proportions
    )
    return {
        "woe": F.ln(bad_prop / good_prop),
        "iv_part": divergence_term(bad_prop, good_prop),
    }


def compute_woe_iv(good: int, bad: int, totals: ClassTotals) -> WoeStats:
    """Compute the WoE and IV contribution of a fitted bin from its class counts."""
    good_prop = good / totals.good if good else ZERO_PROPORTION_FLOOR
    bad_prop = bad / totals.bad if bad else ZERO_PROPORTION_FLOOR
    woe = math.log(bad_prop / good_prop)
    return WoeStats(woe, (bad_prop - good_prop) * woe)
