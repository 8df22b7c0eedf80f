"""Column expressions for cleaning and validating candidate genders and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics.election import GENDER_ALIASES, MALE, FEMALE
from roster_analytics.functions.text import collapse_whitespace, map_values, upper_case


def clean_gender(gender: Column) -> Column:
    """Correct the known variant spelling and leave all other values unchanged."""
    return F.coalesce(map_values(gender, GENDER_ALIASES), gender)


def normalize_gender(gender: Column) -> Column:
    """Normalize a gender or its initial, ignoring case and non-letters; null if unrecognised."""
    aliases = {
        key: value
        for value in (MALE, FEMALE)
        for key in (value.replace("-", ""), value[0])
    }
    return map_values(F.regexp_replace(upper_case(gender), r"\P{L}", ""), aliases)


def is_male(gender: Column) -> Column:
    """Return whether a raw or cleaned gender value is male; never null."""
    return clean_gender(gender).eqNullSafe(MALE)


def is_female(gender: Column) -> Column:
    """Return whether a raw or cleaned gender value is female; never null."""
    return clean_gender(gender).eqNullSafe(FEMALE)


def is_unrecognised(gender: Column) -> Column:
    """Return whether a gender value is null or not recognised as male or female."""
    return ~(is_male(gender) | is_female(gender))


def _strip_academic_degrees(name: Column) -> Column:
    return F.substring_index(name, ",", 1)


def name_key(name: Column) -> Column:
    """Build a name's match key: strip academic degrees, uppercase and collapse whitespace."""
    return collapse_whitespace(upper_case(_strip_academic_degrees(name)))


def has_name_key(name: Column) -> Column:
    """Return whether a name has a letter before its degrees; false for placeholders like `-`."""
    return _strip_academic_degrees(name).rlike(r"\p{L}")
