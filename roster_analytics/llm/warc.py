"""Read and write WARC archives (ISO 28500) in chunks, without loading whole records into memory.

A payload is represented as rows of `record_id`, `chunk_number` and `data`. The reader and writer
compute a SHA-256 incrementally over the chunks and verify it at the end of each record.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roster_analytics.functions.numbers import floor_divide
from roster_analytics.llm import shard_files
from roster_analytics.llm.batches import iter_text_slices

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "archive string, record_id string, headers map<string, string>, http_head binary, "
    "chunk_number long, is_last boolean, payload_bytes long, payload_digest string, data binary"
)

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEAD_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def split_payloads(records_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split the binary `payload` of each `record_id` into chunks. Null payloads produce no rows."""
    last_index = floor_divide(F.octet_length("payload") - 1, chunk_bytes)
    indices = F.sequence(
        F.lit(0).cast("long"), F.when(F.octet_length("payload") > 0, last_index)
    )
    data = F.substring("payload", F.col("chunk_number") * chunk_bytes + 1, chunk_bytes)
    return records_df.withColumn("chunk_number", F.explode(indices)).select(
        "record_id", "chunk_number", data.alias("data")
    )


def write_archives(
    records_df: DataFrame,
    chunks_df: DataFrame,
    folder: str,
    *,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Write `.warc.gz` files to an empty folder; return `name`, `records` and `bytes` per file.

    `records_df` has `record_id`, `headers`, `http_head`, `payload_bytes` and `payload_digest`, like
    the final chunks returned by `read_archives`. Each record is a separate gzip member, and a task
    rolls over to a new file after `archive_bytes`.

    Null headers are omitted, and line breaks in headers are percent-encoded. Records and chunks are
    deduplicated. Chunks are ignored if their record is missing or has no payload bytes. A payload
    that doesn't match its declared length or digest raises an error.
    """
    output_uri = shard_files.prepare_output_folder(records_df.sparkSession, folder)
    heads_df = records_df.select(
        "record_id",
        F.lit(-1).cast("long").alias("chunk_number"),
        _build_record_head().alias("data"),
        "payload_bytes",
        "payload_digest",
    )
    manifest_df = (
        heads_df.unionByName(
            chunks_df.select("record_id", "chunk_number", "data"), True
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_number", "data")
        .mapInArrow(
            partial(_write_partition, output_uri, archive_bytes, gzip_level),
            "name string, records long, bytes long",
        )
    )
    return shard_files.commit_files(manifest_df, folder)


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder as chunks; see `CHUNK_SCHEMA`.

    Every record has at least one chunk. `payload_bytes` and `payload_digest` (hex SHA-256) are
    cumulative, so the `is_last` chunk describes the full payload. An HTTP message's start line and
    headers are returned separately in `http_head`. If `with_data` is false, payloads are hashed but
    not returned. A truncated or malformed file, or a digest mismatch, raises an error.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    reader = partial(_read_partition, to_arrow_schema(schema), chunk_bytes, with_data)
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files_df.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        reader, schema
    )


def _build_record_head() -> Column:
    """Serialize the WARC header and any HTTP head that precede a record's payload."""
    http_head = F.coalesce("http_head", F.lit(b""))
    length = F.octet_length(http_head) + F.zeroifnull("payload_bytes")
    overrides = {
        "WARC-Record-ID": F.col("record_id"),
        "Content-Length": length.cast("string"),
    }

    def should_keep_header(name: Column, value: Column) -> Column:
        return value.isNotNull() & ~F.lower(name).isin(
            [key.lower() for key in overrides]
        )

    def format_header(name: Column, value: Column) -> Column:
        text = F.concat(name, F.lit(": "), value)
        return F.replace(
            F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )

    input_headers = F.map_entries(F.map_filter("headers", should_keep_header))
    lines = [
        F.lit("WARC/1.1"),
        F.transform(
            input_headers, lambda entry: format_header(entry["key"], entry["value"])
        ),
        *(format_header(F.lit(name), value) for name, value in overrides.items()),
        F.lit("\r\n"),
    ]
    return F.concat(F.concat_ws("\r\n", *lines).cast("binary"), http_head)


def _write_partition(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["data"])
    )
    rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    deduped = (
        next(group)
        for _, group in groupby(rows, itemgetter("record_id", "chunk_number"))
    )
    groups = (
        (next(group), group) for _, group in groupby(deduped, itemgetter("record_id"))
    )
    records = ((head, chunks) for head, chunks in groups if head["chunk_number"] == -1)
    for file_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        with shard_files.create(folder, name) as archive:
            for n_records, (head, chunks) in enumerate(
                chain([first_record], records), 1
            ):
                compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
                archive.writelines(
                    map(compressor.compress, _iter_record_parts(head, chunks))
                )
                archive.write(compressor.flush())
                if (size := archive.tell()) >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "records": [n_records], "bytes": [size]})


def _iter_record_parts(head: dict, chunks: Iterable[dict]) -> Iterator[bytes]:
    yield head["data"]
    if head["payload_bytes"]:
        digest, size = hashlib.sha256(), 0
        for data in filter(None, map(itemgetter("data"), chunks)):
            digest.update(data)
            size += len(data)
            yield data
        digest_matches = head["payload_digest"] in (None, digest.hexdigest())
        if size != head["payload_bytes"] or not digest_matches:
            raise ValueError(
                f"the chunks of {head['record_id']} are not its stated payload"
            )
    yield _END_OF_RECORD


def _read_partition(
    schema: pa.Schema,
    chunk_bytes: int,
    with_data: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(shard_files.open_stream(uri), 1 << 16) as stream:
            for row in _read_archive_chunks(stream, uri, chunk_bytes):
                rows.append(row if with_data else row | {"data": None})
                buffered_bytes += _BYTES_PER_ROW + with_data * len(row["data"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive_chunks(
    stream: io.BufferedReader, uri: str, chunk_bytes: int
) -> Iterator[dict]:
    while head := _read_head(stream, _MAX_HEAD_BYTES):
        if head.isspace():
            continue
        headers = _parse_headers(head)
        get_header = {name.lower(): value for name, value in headers.items()}.get
        if not (
            head.startswith(b"WARC/") and get_header("content-length", "").isdecimal()
        ):
            raise ValueError(f"{uri} has a malformed record: {head[:80]!r}")
        length = int(get_header("content-length"))
        is_http = get_header("content-type", "").startswith("application/http")
        http_head = (
            _read_head(stream, min(length, _MAX_HEAD_BYTES)) if is_http else None
        )
        record_id = get_header("warc-record-id")
        # Don't verify revisit or truncated records: their digest covers bytes they don't contain.
        is_complete = get_header("warc-type") != "revisit" and not get_header(
            "warc-truncated"
        )
        expected_digest = get_header("warc-payload-digest", "") if is_complete else ""
        record = dict(
            archive=uri, record_id=record_id, headers=headers, http_head=http_head
        )
        chunks = _read_payload_chunks(
            stream, length - len(http_head or b""), chunk_bytes, expected_digest
        )
        try:
            yield from (record | chunk for chunk in chunks)
        except ValueError as error:
            raise ValueError(f"{record_id} in {uri}: {error}") from error


def _read_head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most `max_bytes`."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the version line, joining repeated fields with commas."""
    unfolded = head.replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    headers = {}
    for line in filter(None, unfolded.decode(errors="replace").split("\n")[1:]):
        name, _, value = line.partition(":")
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_payload_chunks(
    stream: io.BufferedReader, length: int, chunk_bytes: int, expected_digest: str
) -> Iterator[dict]:
    algorithm, _, expected = expected_digest.lower().partition(":")
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    digests = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm if can_verify else "sha256"}
    }
    bytes_read = 0
    for chunk_number in count():
        data = stream.read(read_size := min(chunk_bytes, length - bytes_read))
        if len(data) < read_size:
            raise ValueError("the payload is cut off")
        bytes_read += read_size
        for digest in digests.values():
            digest.update(data)
        yield {
            "chunk_number": chunk_number,
            "is_last": bytes_read == length,
            "payload_bytes": bytes_read,
            "payload_digest": digests["sha256"].hexdigest(),
            "data": data,
        }
        if bytes_read == length:
            break
    if can_verify and expected != (actual := digests[algorithm].digest()).hex():
        if expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip(
            "="
        ):
            raise ValueError("the payload doesn't match its digest")
