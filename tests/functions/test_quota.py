import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from roster_analytics.functions import quota
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("share", [Decimal("0.3"), 0.07, "0.5", "0.333333"])
def test_quota_metrics_match_brute_force_reference(spark, share):
    exact_share = Decimal(str(share))
    cases = [(n, w) for n in [*range(1, 25), 100] for w in range(n + 1)]
    df = spark.createDataFrame(cases, "n int, w int")
    n, w = df.n, df.w

    compliance_df = df.select(
        "*",
        quota.meets_quota(n, w, share),
        quota.quota_target(n, share),
        quota.women_required(n, share),
        quota.quota_multiple(n, w, share),
    )
    adjustments_df = df.filter(~quota.meets_quota(n, w, share)).select(
        "*", quota.women_to_add(n, w, share), quota.others_to_withdraw(n, w, share)
    )

    def expected_compliance(n, w):
        target = (n * exact_share).quantize(Decimal("0.01"), ROUND_HALF_UP)
        required = math.ceil(n * exact_share)
        return n, w, w >= n * exact_share, float(target), required, w // required

    def expected_adjustments(n, w):
        to_add = next(
            added for added in count() if w + added >= (n + added) * exact_share
        )
        return (
            n,
            w,
            to_add,
            next(
                (removed for removed in range(n) if w >= (n - removed) * exact_share),
                None,
            ),
        )

    assert_same_rows(compliance_df, [expected_compliance(n, w) for n, w in cases])
    assert_same_rows(
        adjustments_df,
        [expected_adjustments(n, w) for n, w in cases if w < n * exact_share],
    )


def test_quota_multiple_is_null_for_zero_candidates(spark):
    assert (
        spark.range(1).select(quota.quota_multiple(F.col("id"), F.lit(2))).first()[0]
        is None
    )


@pytest.mark.parametrize("share", [0, 1, 30, "-0.3", 1 / 3, "thirty"])
def test_rejects_invalid_share(spark, share):
    with pytest.raises(ValueError):
        quota.women_required(F.lit(10), share)
