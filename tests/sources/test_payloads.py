import pytest

from roster_analytics.sources.payloads import (
    Field,
    decode_payloads,
    read_data_arrays,
    extract_field,
)
from tests.support.documents import body
from tests.support.tables import assert_same_rows

NAME = Field("name", cell=0, node=0)
NUMBER = Field("number", cell=2, node=1, is_number=True)
VALID_ROW = [" A &amp; B\xa0", {"unused": 1}, "No<b> +01 </b>"]

# Response bodies grouped by expected outcome. Most are intentionally invalid.
BODIES = {
    "bad_json": [
        *[None, "", " ", "{oops", "{'data': []}", '{"data": []} x', '{"data": [],}'],
        *['{"data": [NaN]}', '{"data": [01]}', '{"data": ["a\tb"]}', "[" * 100_000],
    ],
    "no_data": [
        "[]",
        "null",
        "7" * 5000,
        '{"other": []}',
        '{"data": null}',
        '{"data": "[]"}',
    ],
    "empty": [' {"data": [], "draw": 1}\n'],
    "incomplete": [body(VALID_ROW, None), body("row", [])],
    "malformed": [
        *[
            body(VALID_ROW, "abc"),
            body(VALID_ROW, {}),
            body(VALID_ROW, 0),
            body(VALID_ROW, VALID_ROW[:2]),
        ],
        *(body([cell, *VALID_ROW[1:]]) for cell in [None, 5, ["a"], "", "<b></b>"]),
        *(
            body([*VALID_ROW[:2], f"No<b>{number}"])
            for number in ["x", "7.0", "1_0", "", " ", 2**63]
        ),
    ],
    "ok": [body(VALID_ROW), body([*VALID_ROW[:2], f"No<b>-{'0' * 5000}{2**63}"])],
}


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


@pytest.mark.parametrize("outcome", BODIES)
def test_classifies_payloads_by_outcome(spark, outcome):
    rows = decode_payloads(
        make_texts_df(spark, BODIES[outcome]), "text", [NAME, NUMBER], ()
    ).collect()
    assert [row.outcome for row in rows] == [outcome] * len(BODIES[outcome])
    assert all((row.reason is None) == (outcome == "ok") for row in rows)
    assert all(
        (row.payload_rows is None) == (outcome in ("bad_json", "no_data"))
        for row in rows
    )


def test_preserves_record_order_and_allows_empty_strings(spark):
    names = [VALID_ROW[0], " <b>x", "<!--note-->x", "half " + chr(0xD800)]
    bodies_df = make_texts_df(
        spark, [body(*([name, *VALID_ROW[1:]] for name in names))]
    )
    (row,) = decode_payloads(
        bodies_df, "text", [NAME, NUMBER], ["name", "number"]
    ).collect()
    expected = ["A & B", "", "note", "half \N{REPLACEMENT CHARACTER}"]
    assert row.records == [(name, 1) for name in expected]


def test_validates_fields_excluded_from_output(spark):
    bodies_df = make_texts_df(spark, [body(VALID_ROW), body(VALID_ROW[:2])])
    rows = decode_payloads(bodies_df, "text", [NAME, NUMBER], ["name"]).collect()
    assert [row.records for row in rows] == [[("A & B",)], None]
    assert rows[1].reason.startswith("number:")


def test_decoded_payloads_stay_aligned_with_rows_in_large_partition(spark):
    bodies = [body([f"{'n' * 2000}{number}", *VALID_ROW[1:]]) for number in range(1300)]
    rows = decode_payloads(
        make_texts_df(spark, bodies).coalesce(1), "text", [NAME], ["name"]
    ).collect()
    assert [row.id for row in rows] == list(range(1300))
    assert all(row.records[0].name == f"{'n' * 2000}{row.id}" for row in rows)


def test_read_data_arrays_returns_null_for_invalid_row_and_cell_types(spark):
    arrays_df = read_data_arrays(
        make_texts_df(spark, [body(["a", 1], "b", []), "{oops"]), "text"
    )
    assert arrays_df.collect() == [(0, [["a", None], None, []])]


def test_extract_field_returns_text_node_and_parsed_value(spark):
    field_df = extract_field(
        make_texts_df(spark, ["No<b> 7", "No<b>x", "7"]), "text", NUMBER
    ).drop("text")
    assert_same_rows(field_df, [(0, " 7", 7), (1, "x", None), (2, None, None)])


def test_deeply_nested_json_is_parsed_and_strictly_validated(spark):
    def make_nested_json(value, opening='[{"k]\\"": ', closing="}]"):
        return f'{body(VALID_ROW)[:-1]}, "unused": {opening * 20_000}{value}{closing * 20_000}}}'

    texts = [
        make_nested_json('"[{"'),
        make_nested_json("01"),
        make_nested_json("1", closing="]}"),
        make_nested_json("1") + "]",
    ]
    rows = decode_payloads(
        make_texts_df(spark, texts), "text", [NAME], ["name"]
    ).collect()
    assert [row.outcome for row in rows] == ["ok", "bad_json", "bad_json", "bad_json"]
    assert rows[0].records == [("A & B",)]
