"""Column expressions for candidate site routes, request IDs and district name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics import election
from roster_analytics.functions.text import (
    classify_like,
    map_values,
    remove_first_match,
    trim_spaces,
)


def route(tier: Column) -> Column:
    """Return the candidate site route for a tier, or null for an unknown tier."""
    return map_values(tier, election.ROUTES)


def build_request_id(tier: Column, code: Column) -> Column:
    """Build the relative URL of a district's candidate list, treating a null code as empty."""
    return F.concat(
        map_values(tier, election.REQUEST_PREFIXES), F.coalesce(code, F.lit(""))
    )


def tier_of_request(data_id: Column) -> Column:
    """Derive the tier from a request ID, defaulting to national."""
    return classify_like(data_id, election.TIER_PATTERNS, election.NATIONAL)


def seat_district(listed_name: Column) -> Column:
    """Convert a candidate list's district name to the seat table's join key."""
    markers = election.LIST_AREA_MARKERS
    # This runs for every candidate. Most names start with their marker and can skip the regex.
    prefix_cases = (
        F.when(
            listed_name.startswith(marker),
            F.substr(listed_name, F.lit(len(marker) + 1)),
        )
        for marker in markers
    )
    return F.coalesce(*prefix_cases, remove_first_match(listed_name, "|".join(markers)))


def format_regency_district(area_name: Column, district_number: Column) -> Column:
    """Format a regency or city district name for the seat table; null if `area_name` is null."""
    area = remove_first_match(trim_spaces(area_name), election.SHEET_AREA_MARKER)
    return F.concat(area, F.lit(" "), district_number)
