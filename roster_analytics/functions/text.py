"""String functions whose semantics differ subtly from the closest Spark built-ins."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), and all characters with the White_Space property.
SPACES = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
WHITE_SPACE = SPACES + "\t\n\v\f\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

_CASED_CODE_POINT_LIMIT = 0x20000


def trim_spaces(text: Column) -> Column:
    """Trim Unicode spaces, including non-breaking spaces, from both ends. Tabs are preserved."""
    return F.btrim(text, F.lit(SPACES))


def strip_whitespace(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def upper_case(text: Column) -> Column:
    """Uppercase a string, preserving its length: `ß` becomes `ẞ`, and `ﬁ` is unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, *_build_upper_case_mapping())
    )


@cache
def _build_upper_case_mapping() -> tuple[str, str]:
    """Return the source and target characters of Unicode's one-to-one uppercase mapping."""
    mapping = {"ß": "ẞ"}
    for char in map(chr, range(_CASED_CODE_POINT_LIMIT)):
        upper_char = char.upper() if len(char.upper()) == 1 else char.title()
        if len(upper_char) == 1 and upper_char != char:
            mapping[char] = upper_char
    return "".join(mapping), "".join(mapping.values())


def remove_first_match(text: Column, pattern: str) -> Column:
    """Remove only the first match of `pattern`, where `.` matches anything except a line feed.

    `regexp_replace` replaces every match, so the regex captures and reinserts the remaining text.
    """
    return F.regexp_replace(text, f"(?d:{pattern})(?<rest>(?s:.*))", "${rest}")


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up values in `mapping` by exact match, returning null for unmapped values."""
    return F.coalesce(*(F.when(text == old, new) for old, new in mapping.items()))


def classify_like(text: Column, labels: Mapping[str, str], default: str) -> Column:
    """Return the first matching LIKE pattern's label, or `default` for null or unmatched input."""
    matches = (F.when(text.like(pattern), label) for pattern, label in labels.items())
    return F.coalesce(*matches, F.lit(default))
