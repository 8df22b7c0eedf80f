"""Quota calculations based on the number of candidates and women on a party list.

Shares use exact fractions to avoid floating-point error: with doubles, 7% of 100 rounds up to 8.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.numbers import floor_divide, ceil_divide

Share = Decimal | float | str

_MAX_DENOMINATOR = 1_000_000


def _as_fraction(share: Share) -> tuple[int, int]:
    fraction = Fraction(str(share))
    if not 0 < fraction < 1 or fraction.denominator > _MAX_DENOMINATOR:
        raise ValueError(
            f"a share lies between 0 and 1 and has at most six decimals: {share!r}"
        )
    return fraction.as_integer_ratio()


def _scaled_deficit(candidates: Column, women: Column, share: Share) -> Column:
    """Return the list's shortfall of women, multiplied by the share's denominator."""
    numerator, denominator = _as_fraction(share)
    return candidates.cast("long") * numerator - women.cast("long") * denominator


def meets_quota(
    candidates: Column, women: Column, share: Share = WOMEN_SHARE
) -> Column:
    """Return whether women make up at least `share` of the candidates."""
    return _scaled_deficit(candidates, women, share) <= 0


def quota_target(candidates: Column, share: Share = WOMEN_SHARE) -> Column:
    """Return the candidate count multiplied by `share`, rounded to two decimal places."""
    numerator, denominator = _as_fraction(share)
    return F.round(candidates * F.lit(Decimal(numerator)) / denominator, 2).cast(
        "double"
    )


def women_required(candidates: Column, share: Share = WOMEN_SHARE) -> Column:
    """Return the minimum number of women needed to meet the quota."""
    numerator, denominator = _as_fraction(share)
    return ceil_divide(candidates.cast("long") * numerator, denominator)


def quota_multiple(
    candidates: Column, women: Column, share: Share = WOMEN_SHARE
) -> Column:
    """Floor-divide the number of women by the required minimum; null for an empty list."""
    return F.when(
        candidates > 0, floor_divide(women, women_required(candidates, share))
    )


def women_to_add(
    candidates: Column, women: Column, share: Share = WOMEN_SHARE
) -> Column:
    """Return the minimum number of women a non-compliant list must add to meet the quota."""
    numerator, denominator = _as_fraction(share)
    return ceil_divide(
        _scaled_deficit(candidates, women, share), denominator - numerator
    )


def others_to_withdraw(
    candidates: Column, women: Column, share: Share = WOMEN_SHARE
) -> Column:
    """Return the minimum number of non-female candidates to remove for a list to meet the quota.

    Assumes a non-compliant list. Returns null if the list has no women.
    """
    numerator, _ = _as_fraction(share)
    return F.when(
        women > 0, ceil_divide(_scaled_deficit(candidates, women, share), numerator)
    )
