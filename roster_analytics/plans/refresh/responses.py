"""Parse saved responses into candidate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.candidates import is_female
from roster_analytics.plans.lists import party
from roster_analytics.sources.payloads import Field, decode_payloads
from roster_analytics.sources.publishing import Publisher, raise_on_rejects
from roster_analytics.sources.sites import HTTP_OK
from roster_analytics.sources.tables import read_for_decoding

# Cell and text node position of each candidate field in a response row. Cell 3 is a photo.
CANDIDATE_FIELDS = (
    Field("partai", cell=0, node=0),
    Field("dapil", cell=1, node=1),
    Field("no_urut", cell=2, node=1, is_number=True),
    Field("nama", cell=4, node=0),
    Field("jenis_kelamin", cell=5, node=0),
)
FIELD_NAMES = tuple(field.name for field in CANDIDATE_FIELDS)
COUNTED_FIELDS = ("partai", "jenis_kelamin")
FETCH_ORDER = ["fetched_at", "fetch_id"]
MALFORMED_OUTCOMES = ("no_data", "malformed")

DECODED_RESPONSES = "decoded_responses"
RESPONSE_QUARANTINE = "quarantine/responses"


def decode_responses(
    log: DataFrame,
    keep: Sequence[str] = FIELD_NAMES,
    fields: Sequence[Field] = CANDIDATE_FIELDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode each row of a batch or streaming fetch log into its `outcome` and `records`.

    Extends the outcomes of `decode_payloads` with 'no_reply' and 'bad_status'. There is no
    shuffle, so a fetch that was delivered twice may still have two rows. The log's `carry`
    columns are passed through.
    """
    status = F.col("http_status")
    temp_columns = [] if "http_status" in carry else ["http_status"]
    bodies = log.select(
        "fetch_id",
        "data_id",
        "fetched_at",
        *carry,
        *temp_columns,
        F.when(status == HTTP_OK, F.col("body")).alias("body"),
    )
    failure = F.when(status.isNull(), "no_reply").when(status != HTTP_OK, "bad_status")
    reason = F.when(status == HTTP_OK, F.col("reason"))
    return (
        decode_payloads(bodies, "body", fields, keep, copy_key="fetch_id")
        .withColumns({"outcome": F.coalesce(failure, "outcome"), "reason": reason})
        .drop(*temp_columns)
    )


def filter_successful_fetches(log: DataFrame) -> DataFrame:
    """Return the fetches with HTTP status 200, the only ones whose body is decoded."""
    return log.filter(F.col("http_status") == HTTP_OK)


def sound_responses(log: DataFrame, keep: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Return `fetch_id`, `data_id`, `fetched_at` and `records` for responses with outcome 'ok'."""
    decoded = decode_responses(filter_successful_fetches(log), keep).filter(
        F.col("outcome") == "ok"
    )
    return decoded.select("fetch_id", "data_id", "fetched_at", "records")


def latest_fetch_value(value: Column | str) -> Column:
    """Return an aggregate for `value` in the group's latest fetch. Supports map-side combining."""
    return F.max_by(value, F.struct(*FETCH_ORDER))


def get_latest_fetches(
    fetches: DataFrame, keys: Sequence[str] = ("data_id",)
) -> DataFrame:
    """Return the latest fetch for each key, regardless of arrival order or duplicates."""
    fetch = F.struct(*fetches.drop(*keys).columns)
    return (
        fetches.groupBy(*keys)
        .agg(latest_fetch_value(fetch).alias("fetch"))
        .select(*keys, "fetch.*")
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per record, with a 1-based `row_no`."""
    exploded = responses.select(
        "fetch_id", "data_id", "fetched_at", F.posexplode("records")
    )
    row_no = F.col("pos") + 1
    return exploded.select(
        "fetch_id", row_no.alias("row_no"), "data_id", "fetched_at", "col.*"
    )


def count_response_candidates(responses: DataFrame) -> DataFrame:
    """Aggregate the `records` of distinct responses into `candidates` and `women` counts per party.

    The records need only the `COUNTED_FIELDS`. No shuffle is needed if the responses are already
    partitioned by any of their other columns, as they are after `get_latest_fetches`.
    """
    response_columns = responses.drop("records").columns
    women_count = F.count_if(is_female(F.col("jenis_kelamin")))
    return (
        responses.select(*response_columns, F.inline("records"))
        .groupBy(*response_columns, party())
        .agg(F.count("*").alias("candidates"), women_count.alias("women"))
    )


def filter_malformed_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that are valid JSON but don't match the expected schema.

    Failed requests, truncated bodies and lists with blank rows are transient errors that a retry
    resolves. A schema mismatch suggests that the site has changed and needs manual review.
    """
    malformed = decoded.filter(F.col("outcome").isin(*MALFORMED_OUTCOMES))
    return malformed.select("fetch_id", "data_id", "fetched_at", "outcome", "reason")


def stage_responses(
    publisher: Publisher, decoded: DataFrame, strict: bool = False
) -> DataFrame:
    """Write decoded responses to a staging table so downstream tables don't decode them again.

    With `strict`, a malformed response fails the run before any downstream table is overwritten.
    """
    staged = publisher.publish(DECODED_RESPONSES, decoded)
    if strict:
        raise_on_rejects(filter_malformed_responses(staged), "malformed response")
    return staged


def read_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fetch log for response decoding."""
    return read_for_decoding(spark, data_dir, "fetch_log")


def extract_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Parse saved responses into one record per candidate, skipping failed and incomplete ones."""
    decoded = decode_responses(
        filter_successful_fetches(read_fetch_log(spark, data_dir))
    )
    publisher = Publisher(spark, output_dir)
    decoded = stage_responses(publisher, decoded.dropDuplicates(["fetch_id"]), strict)
    records, _ = publisher.publish_all(
        {
            "extracted_candidates": explode_records(decoded),
            RESPONSE_QUARANTINE: filter_malformed_responses(decoded),
        }
    )
    return records
