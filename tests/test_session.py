import pytest

from roster_analytics.session import SHUFFLE_PARTITIONS, tune_shuffle_partitions
from roster_analytics.sources import filesystem


@pytest.mark.parametrize(
    ("chosen", "input_bytes", "expected"),
    [(None, 1 << 20, "200"), (None, 100 << 40, "102400"), ("8", 100 << 40, "8")],
)
def test_shuffle_partitions_scale_with_input_size(
    spark, configure, monkeypatch, chosen, input_bytes, expected
):
    configure({SHUFFLE_PARTITIONS: chosen or "1"})
    if chosen is None:
        spark.conf.unset(SHUFFLE_PARTITIONS)
    monkeypatch.setattr(filesystem, "total_bytes", lambda *_: input_bytes)
    tune_shuffle_partitions(spark, "anywhere")
    assert spark.conf.get(SHUFFLE_PARTITIONS) == expected
