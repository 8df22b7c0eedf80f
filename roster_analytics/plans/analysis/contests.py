"""District-level analysis of list fill rates, competition for seats and uncontested districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import (
    REGENCY,
    REQUEST_PREFIXES,
    SHEET_FOOTER,
    WOMEN_SHARE,
)
from roster_analytics.functions.districts import tier_of_request
from roster_analytics.functions.numbers import safe_divide
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.operators.joins import null_safe_join, salted_join
from roster_analytics.operators.ranking import rank_descending
from roster_analytics.plans.lists import party, read_party_lists
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.plans.refresh.districts import with_province
from roster_analytics.plans.refresh.report import aggregate_report_groups
from roster_analytics.plans.refresh.seats import (
    SEAT_KEY,
    get_unambiguous_seats,
    read_seats,
    extract_regency_sheet_cells,
    summarise_seat_keys,
)
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table


def report_by_code(lists: DataFrame, regency_cells: DataFrame) -> DataFrame:
    """Join regency-tier lists to seat counts by district code. Conflicting counts yield null."""
    seats = get_unambiguous_seats(regency_cells, ["kode_dapil"])
    prefix = REQUEST_PREFIXES[REGENCY]
    regency_lists = lists.filter(F.col("data_id").startswith(prefix)).select(
        F.substr("data_id", F.lit(len(prefix) + 1)).alias("kode_dapil"),
        "partai",
        F.col("candidates").alias("jumlah_calon"),
        F.col("women").alias("perempuan"),
        "complies",
    )
    with_seats = null_safe_join(regency_lists, seats, ["kode_dapil"], "left")
    return with_seats.withColumn(
        "persentase_calon", safe_divide("jumlah_calon", "jumlah_kursi")
    )


def _join_unambiguous_seats(df: DataFrame, seats: DataFrame) -> DataFrame:
    """Add `jumlah_kursi`, keeping districts with exactly one seat row and a positive seat count."""
    unambiguous_seats = (
        summarise_seat_keys(seats.dropna(subset="dapil"))
        .filter((F.col("seat_rows") == 1) & (F.col("min_seats") > 0))
        .select(*SEAT_KEY, F.col("min_seats").alias("jumlah_kursi"))
    )
    return null_safe_join(df, unambiguous_seats, SEAT_KEY)


def summarize_fill_by_seats(
    candidates: DataFrame, seats: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Aggregate list fill rates and quota compliance by tier and seat count.

    The exact median keeps one counter per distinct list length, not one value per list.
    """
    list_length = F.col("candidates")
    seat_count = F.col("jumlah_kursi")
    groups = _join_unambiguous_seats(
        aggregate_report_groups(candidates).filter(list_length > 0), seats
    )
    return groups.groupBy("jenis_dapil", "jumlah_kursi").agg(
        F.count("*").alias("lists"),
        F.count_if(list_length < seat_count).alias("short_lists"),
        F.count_if(list_length == seat_count).alias("full_lists"),
        F.count_if(list_length > seat_count).alias("overfull_lists"),
        F.count_if(meets_quota(list_length, F.col("women"), share)).alias(
            "complying_lists"
        ),
        (F.sum(list_length) / F.sum(seat_count)).alias("mean_fill"),
        F.median(list_length / seat_count).alias("median_fill"),
    )


def rank_by_competition(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Rank districts with an unambiguous seat count by candidates per seat within each tier."""
    districts = (
        aggregate_report_groups(candidates)
        .groupBy(*SEAT_KEY)
        .agg(
            F.sum("candidates").alias("candidates"), F.count("partai").alias("parties")
        )
    )
    per_seat = safe_divide("candidates", "jumlah_kursi").alias("per_seat")
    contests = _join_unambiguous_seats(districts, seats).select(
        *SEAT_KEY, "jumlah_kursi", "candidates", "parties", per_seat
    )
    contests = materialize(contests, "contests")
    return rank_descending(contests, ["jenis_dapil"], "per_seat", "competition_rank")


def find_uncontested(records: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Find districts where a party has no candidates despite running in that province and tier.

    Every party-district pair the join produces is either an output row or an existing list, so
    the cost is bounded by the input and output sizes.
    """
    area_keys = ["provinsi", "jenis_dapil"]
    entries = with_province(
        records.select("data_id", party()).distinct(), district_codes
    )
    entries = entries.withColumn("jenis_dapil", tier_of_request(F.col("data_id")))
    entries = materialize(entries, "entries")

    districts = entries.groupBy(*area_keys, "data_id").agg(
        F.count("partai").alias("rival_parties")
    )
    parties = entries.dropna(subset="partai").groupBy(*area_keys, "partai")
    parties = parties.agg(F.count("*").alias("districts_run"))
    area_counts = entries.groupBy(*area_keys).agg(
        F.count_distinct("data_id").alias("districts"),
        F.count_distinct("partai").alias("parties"),
    )
    parties_with_gaps = null_safe_join(parties, area_counts, area_keys).filter(
        F.col("districts_run") < F.col("districts")
    )
    return (
        salted_join(
            null_safe_join(districts, area_counts, area_keys),
            parties_with_gaps,
            area_keys,
            ("districts", "parties"),
        )
        .join(entries.select("data_id", "partai"), ["data_id", "partai"], "left_anti")
        .select("partai", "data_id", *area_keys, "districts_run", "rival_parties")
    )


def regency_report_by_code(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Share = WOMEN_SHARE,
    footer: str = SHEET_FOOTER
) -> DataFrame:
    """Report on regency and city lists by district code to avoid district name collisions."""
    cells = extract_regency_sheet_cells(
        read_table(spark, data_dir, "regency_seats"), footer
    )
    return report_by_code(read_party_lists(spark, data_dir, share), cells)


def list_fill_by_district_size(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Compare list fill rates and quota compliance across district sizes."""
    return summarize_fill_by_seats(
        read_candidates(spark, data_dir), read_seats(spark, data_dir), share
    )


def district_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the districts within each tier by candidates per seat."""
    return rank_by_competition(
        read_candidates(spark, data_dir), read_seats(spark, data_dir)
    )


def uncontested_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts each party does not contest in the provinces and tiers where it runs."""
    records = read_table(spark, data_dir, "candidate_records")
    return find_uncontested(records, read_table(spark, data_dir, "district_codes"))
