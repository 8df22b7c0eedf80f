"""Every job with an SQL definition returns the same schema and rows as that definition."""

import pyarrow as pa
import pytest

from roster_analytics.catalog import JOBS
from roster_analytics.definitions import list_definition_names
from tests.support.tables import assert_same_rows, run_reference_sql


def columns(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize(
    "name", [name for name in list_definition_names() if name in JOBS]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
