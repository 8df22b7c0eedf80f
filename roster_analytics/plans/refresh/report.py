"""The representation report: candidates per seat and quota status by party and district."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import SHEET_FOOTER, WOMEN_SHARE
from roster_analytics.functions.candidates import is_male
from roster_analytics.functions.districts import seat_district
from roster_analytics.functions.numbers import safe_divide
from roster_analytics.functions.quota import (
    Share,
    quota_multiple,
    quota_target,
    women_required,
)
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.lists import head_count_aggregates
from roster_analytics.plans.refresh.candidates import CANDIDATES, read_candidates
from roster_analytics.plans.refresh.seats import SEAT_KEY, SEATS, read_seats
from roster_analytics.sources.publishing import Publisher, run_key
from roster_analytics.sources.tables import table_path

REPORT = "report"
GROUP_KEY = ["partai", *SEAT_KEY]


def normalise_district_join_key(candidates: DataFrame) -> DataFrame:
    """Normalise `dapil` to match the seat table's join key."""
    return candidates.withColumn("dapil", seat_district(F.col("dapil")))


def build_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for the `candidates`, `women` and `men` counts."""
    return [
        *head_count_aggregates(),
        F.count_if(is_male(F.col("jenis_kelamin"))).alias("men"),
    ]


def aggregate_report_groups(candidates: DataFrame) -> DataFrame:
    """Count cleaned candidates by party, tier and normalised district name."""
    return (
        normalise_district_join_key(candidates)
        .groupBy(*GROUP_KEY)
        .agg(*build_count_aggregates())
    )


def join_seats(groups: DataFrame, seats: DataFrame) -> DataFrame:
    """Left join `jumlah_kursi` on tier and district name; it is null for unmatched groups.

    A regency and a city with the same name are already merged into one group, which the join
    repeats for each of their seat rows. This keeps the published figures comparable;
    `ambiguous_seat_keys` measures the effect and `regency_report_by_code` avoids it.
    """
    seat_lookup = seats.dropna(subset=SEAT_KEY).select(*SEAT_KEY, "jumlah_kursi")
    return null_safe_join(groups, seat_lookup, SEAT_KEY, "left")


def compute_group_metrics(
    groups: DataFrame, seats: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Join seat counts to the aggregated groups and compute the report metrics.

    `persentase_calon` is the ratio of candidates to seats. `keterwakilan_perempuan` is the quota
    as a head count, and `keterwakilan_perempuan_bulat` is that count rounded up. The status is the
    number of women floor-divided by the rounded quota, so a list complies when it is at least 1.
    """
    candidates = F.col("candidates")
    women = F.col("women")
    return join_seats(groups, seats).select(
        *GROUP_KEY,
        candidates.cast("int").alias("jumlah_calon"),
        F.col("men").cast("int").alias("laki_laki"),
        women.cast("int").alias("perempuan"),
        "jumlah_kursi",
        safe_divide(candidates, "jumlah_kursi").alias("persentase_calon"),
        quota_target(candidates, share).alias("keterwakilan_perempuan"),
        women_required(candidates, share)
        .cast("double")
        .alias("keterwakilan_perempuan_bulat"),
        quota_multiple(candidates, women, share)
        .cast("double")
        .alias("status_keterwakilan_perempuan"),
    )


def build_report(
    candidates: DataFrame, seats: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Build the report from candidate and seat tables, aggregating candidates before the join."""
    return compute_group_metrics(aggregate_report_groups(candidates), seats, share)


def representation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
    footer: str = SHEET_FOOTER,
) -> DataFrame:
    """Publish candidates per seat and quota compliance for each party and district."""
    candidates = read_candidates(spark, data_dir)
    seats = read_seats(spark, data_dir, footer)
    return Publisher(spark, output_dir).publish(
        REPORT, build_report(candidates, seats, share)
    )


def report_from_published(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
) -> DataFrame:
    """Publish only the report, using the candidate and seat tables published in `data_dir`."""
    input_publisher = Publisher(spark, data_dir)
    report = build_report(
        input_publisher.read(CANDIDATES), input_publisher.read(SEATS), share
    )
    key = run_key(
        spark, [table_path(data_dir, name) for name in (CANDIDATES, SEATS)], share
    )
    return Publisher(spark, output_dir, key).publish(REPORT, report)
