from pyspark.sql import functions as F

from roster_analytics.election import NATIONAL, PROVINCIAL, REGENCY
from roster_analytics.functions import districts
from tests.support.tables import evaluate


def assert_maps_to(spark, function, expected):
    assert evaluate(spark, function, expected) == list(expected.values())


def test_route_requires_exact_tier_match(spark):
    expected = {
        NATIONAL: "dcs_dpr",
        REGENCY: "dcs_dprdkabko",
        "dpr ri": None,
        None: None,
    }
    assert_maps_to(spark, districts.route, expected)


def test_build_request_id_handles_null_code(spark):
    prefix = "dcs_dprd/dcs_dprdkabko?kode_dapil="
    expected = {"012345678": prefix + "012345678", None: prefix}
    assert_maps_to(
        spark, lambda code: districts.build_request_id(F.lit(REGENCY), code), expected
    )


def test_tier_of_request_uses_first_matching_pattern(spark):
    expected = {
        "dcs_dprprov/dprdkabko": REGENCY,
        "dcs-dprprov": PROVINCIAL,
        "a\ndcs\ndprprov": PROVINCIAL,
        "dcsdprprov": NATIONAL,
        "DPRDKABKO": NATIONAL,
        None: NATIONAL,
    }
    assert_maps_to(spark, districts.tier_of_request, expected)


def test_seat_district_removes_only_first_kab_or_kota(spark):
    expected = {
        "KAB LIMA PULUH KOTA 1": "LIMA PULUH KOTA 1",
        "LIMA PULUH KOTA 1": "LIMA PULUH 1",
        "KAB. BOGOR 2": "KAB. BOGOR 2",
        "Kota Bogor 1": "Kota Bogor 1",
    }
    assert_maps_to(spark, districts.seat_district, expected)


def test_format_regency_district_trims_removes_prefix_and_appends_number(spark):
    expected = {
        "\xa0KOTA BOGOR ": "BOGOR 3",
        "KAB, KOTA BARU": "KOTA BARU 3",
        "LIMA PULUH KOTA": "LIMA PULUH KOTA 3",
        "KAB BOGOR": "KAB BOGOR 3",
        None: None,
    }
    assert_maps_to(
        spark,
        lambda name: districts.format_regency_district(name, F.lit("3")),
        expected,
    )
