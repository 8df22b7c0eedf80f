"""Streaming jobs for candidate ingestion and quota compliance monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.quota import Share, meets_quota, women_required
from roster_analytics.plans.refresh.candidates import CANDIDATE_COLUMNS, clean_records
from roster_analytics.plans.refresh.responses import (
    MALFORMED_OUTCOMES,
    COUNTED_FIELDS,
    filter_successful_fetches,
    decode_responses,
    get_latest_fetches,
    count_response_candidates,
    sound_responses,
)
from roster_analytics.sources import filesystem
from roster_analytics.sources.publishing import pin_settings
from roster_analytics.streaming.log_stream import LogStream


def build_candidates_and_rejects(decoded_df: DataFrame) -> DataFrame:
    """Return cleaned candidates (`part` = 'candidates') and malformed responses ('quarantine')."""
    outcome = F.col("outcome")
    records_df = decoded_df.filter(outcome.isin("ok", *MALFORMED_OUTCOMES))
    records_df = records_df.select("*", F.posexplode_outer("records")).select(
        "*", "col.*"
    )
    return clean_records(records_df).select(
        "fetch_id",
        (F.col("pos") + 1).alias("row_no"),
        "data_id",
        "fetched_at",
        *CANDIDATE_COLUMNS,
        "reason",
        F.when(outcome == "ok", "candidates").otherwise("quarantine").alias("part"),
    )


def evaluate_list_compliance(
    responses_df: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Return candidate counts and quota compliance for each party list in each decoded response."""
    candidates = F.col("candidates")
    women = F.col("women")
    return count_response_candidates(responses_df).select(
        "data_id",
        "partai",
        "fetch_id",
        "fetched_at",
        candidates,
        women,
        women_required(candidates, share).alias("required"),
        meets_quota(candidates, women, share).alias("complies"),
    )


def stream_candidate_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Extract and clean candidates as responses arrive, appending each to a table exactly once.

    The state holds only the fetch ids seen so far. Candidates and quarantined responses are two
    partitions of the table `candidate_ingest/rows`, so both are written in a single commit.
    """
    stream = LogStream(spark, "candidate_ingest", data_dir, output_dir, poll_seconds)
    decoded_df = decode_responses(filter_successful_fetches(stream.log)).dropDuplicates(
        ["fetch_id"]
    )
    records_df = build_candidates_and_rejects(decoded_df)
    sink_path = filesystem.join(stream.folder, "rows")
    stream.run(
        records_df.writeStream.format("parquet")
        .partitionBy("part")
        .option("path", sink_path)
    )

    output_df = spark.read.schema(records_df.schema).parquet(sink_path)
    return output_df.filter(F.col("part") == "candidates").drop("reason", "part")


def stream_quota_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of quota compliance per party list as revised responses arrive.

    The state holds the parties and genders from each district's latest valid response, so
    duplicates and late-arriving older fetches have no effect. All of a district's rows in
    `quota_monitor/verdicts` are replaced together, which removes withdrawn lists. Changing `share`
    requires a new output directory.
    """
    stream = LogStream(spark, "quota_monitor", data_dir, output_dir, poll_seconds)
    pin_settings(spark, stream.folder, share=share)
    latest_df = get_latest_fetches(sound_responses(stream.log, COUNTED_FIELDS))
    compliance_table = stream.table(
        "verdicts", ["data_id"], evaluate_list_compliance(latest_df, share).schema
    )
    stream.apply_changes(
        latest_df,
        lambda batch_df: compliance_table.replace(
            evaluate_list_compliance(batch_df, share)
        ),
    )
    return compliance_table.read()
