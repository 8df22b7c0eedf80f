from datetime import UTC, date, datetime, timedelta

from roster_analytics.functions.times import period_start, utc_date
from tests.support.tables import crawl_time, evaluate

TIMESTAMPS = [
    crawl_time(),
    crawl_time(microseconds=-1),
    datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
]


def test_utc_date_ignores_session_timezone(spark):
    expected = [date(2025, 9, 1), date(2025, 8, 31), date(1969, 12, 31)]
    assert evaluate(spark, utc_date, TIMESTAMPS, "timestamp") == expected


def test_period_start_truncates_to_utc_hour(spark):
    hour = timedelta(hours=1)
    actual = evaluate(spark, lambda ts: period_start(ts, hour), TIMESTAMPS, "timestamp")
    assert actual == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS
    ]
