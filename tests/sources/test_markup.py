import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roster_analytics.sources.markup import (
    decode_entities,
    nth_text_node,
    iter_text_nodes,
)
from tests.support import brute_force

MARKUP_FRAGMENTS = [
    *[
        "a",
        "é b",
        " ",
        "\n",
        "1 < 2",
        "x > y",
        "&amp;",
        "&eacute;",
        "&#39;",
        "& ",
        "&copy ",
    ],
    *[
        "<b>",
        "</B>",
        "<br/>",
        "<a title='p > q' href=/x>",
        '<a b="it\'s">',
        "<!DOCTYPE html>",
    ],
    *[
        "<!-- <i>&amp;</i> -->",
        '<script>"</p>&amp;"</script>',
        "<STYLE media=a>p>b{}</style >",
    ],
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_text_nodes_match_stdlib_parser(markup):
    expected = brute_force.text_nodes(markup)
    assert list(iter_text_nodes(markup)) == expected
    assert [nth_text_node(markup, index) for index in range(len(expected) + 1)] == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("markup", "nodes"),
    [
        ("<i>Dapil</i> <b>ACEH 1</b>", ["Dapil", " ", "ACEH 1"]),
        ("<script></script>a<!---->b", ["a", "", "b"]),
        ("a<!-->b<!--->c<!--d--!>e", ["a", "", "b", "", "c", "d", "e"]),
        ("<script>never closed <b>", ["never closed <b>"]),
        ("<scripted>a<b>c", ["a", "c"]),
        ("a<b title='cut off", ["a"]),
        ("a<", ["a<"]),
    ],
)
def test_text_node_edge_cases(markup, nodes):
    assert list(iter_text_nodes(markup)) == nodes


def test_extracts_text_after_large_inline_image():
    assert list(iter_text_nodes(f"<img src='{'A=' * 500_000}'>name")) == ["name"]


def test_entity_decoding_follows_html5():
    expected = {
        "&amp;amp;": "&amp;",
        "&notit; &am": "¬it; &am",
        "&#x1F680;&#00065": "\N{ROCKET}A",
        "&#150;&#1;": "\N{EN DASH}\x01",
        f"&#0;&#xD800;&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}" * 3,
    }
    assert {text: decode_entities(text) for text in expected} == expected
