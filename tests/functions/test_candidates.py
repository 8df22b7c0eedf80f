from roster_analytics.functions import candidates
from tests.support.tables import evaluate

GENDERS = ["LAKI - LAKI", "LAKI-LAKI", "PEREMPUAN", "Laki - Laki", None]
NAMES = [" Siti\xa0 Aminah , S.H., M.H.", "é", "-, S.E.", "12", "", None]


def test_clean_gender_normalises_only_known_variant(spark):
    assert evaluate(spark, candidates.clean_gender, GENDERS) == [
        "LAKI-LAKI",
        *GENDERS[1:],
    ]


def test_unknown_and_null_genders_are_unrecognised(spark):
    assert (
        evaluate(spark, candidates.is_unrecognised, GENDERS) == [False] * 3 + [True] * 2
    )


def test_name_keys_ignore_degrees_case_and_spacing(spark):
    assert evaluate(spark, candidates.name_key, NAMES[:2]) == ["SITI AMINAH", "É"]


def test_placeholders_have_no_name_key(spark):
    assert evaluate(spark, candidates.has_name_key, NAMES) == [True] * 2 + [
        False
    ] * 3 + [None]
