import sys
import unicodedata

import pytest

from roster_analytics.functions import text
from tests.support.tables import evaluate


def test_spaces_match_unicode_space_separators():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACES) == {
        char for char in characters if unicodedata.category(char) == "Zs"
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.trim_spaces,
            {"\xa0 a b\N{EM SPACE}": "a b", " \ta\n": "\ta\n", " ": "", None: None},
        ),
        (
            text.strip_whitespace,
            {"\xa0\t a\tb\r\n\x85": "a\tb", "\x1fa": "\x1fa", None: None},
        ),
        (text.collapse_whitespace, {"\n a \xa0\tb  c ": "a b c", "\t": "", None: None}),
        (text.upper_case, {"straße é ": "STRAẞE É ", "": "", None: None}),
        (
            text.upper_case,
            {"aﬁ ᾳᾼ ŉǆǅ ıςµ": "Aﬁ ᾼᾼ ŉǄǄ IΣΜ", "plain": "PLAIN", "𐐨": "𐐀"},
        ),
    ],
)
def test_text_cleaning(spark, function, expected):
    assert evaluate(spark, function, expected) == list(expected.values())


def test_removes_only_first_match(spark):
    expected = {
        "xa-b ya-b": "x ya-b",
        "a\rb!\na-b": "!\na-b",
        "a\nb": "a\nb",
        "a$b$1": "$1",
    }
    actual = evaluate(
        spark, lambda value: text.remove_first_match(value, "(a).b"), expected
    )
    assert actual == list(expected.values())
