"""Read and write tokenized documents as independently compressed, checksummed blocks.

A folder contains `part-N.ids` files, in document order, and a manifest. Each file is a sequence of
blocks, and a document never spans blocks. Block layout (all integers are little-endian):

    4 bytes   magic bytes "IDS1"
    uint32    body size in bytes
    uint32    CRC-32 of the body
    uint32    CRC-32 of the block's token ids, each as uint32
    body      uint32 document count; per document, an int64 id, a byte that is 1 if the id is null,
              and a uint32 token count; then the token ids encoded by `range_coder.encode`
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.llm import range_coder, shard_files
from roster_analytics.llm.batches import lengths_to_offsets, iter_text_slices
from roster_analytics.llm.text_encoder import TextEncoder
from roster_analytics.session import get_shuffle_partitions
from roster_analytics.sources import filesystem

_MAGIC = b"IDS1"
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_COUNT_BYTES = 4
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])

_SLICE_BYTES = 12 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    end_id: int,
    shards: int | None = None,
    block_ids: int = 1 << 21,
) -> DataFrame:
    """Tokenize documents, write them to an empty folder by ascending id, and return the manifest.

    `tokenizer_file` is a local file for the tokenizers library. The only special token added is
    `end_id`, appended to each document. Null text is treated as empty. The output has at most
    `shards` files, with about `block_ids` tokens per block. Every row is written: null ids sort
    first, and duplicate ids are ordered by a hash of the text.
    """
    spark = documents.sparkSession
    output_uri = shard_files.prepare_output_folder(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    manifest_df = (
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(shards or get_shuffle_partitions(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(
            partial(_write_partition, output_uri, definition, end_id, block_ids),
            "name string, n_documents long, n_tokens long, bytes long",
        )
    )
    return shard_files.commit_files(manifest_df, folder)


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode a folder to one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32`, `ids`.

    `start` is the document's global token offset, and `ids_crc32` is the CRC-32 of its token ids as
    little-endian uint32. If `with_ids` is false, the ids are decoded and validated but not
    returned. A corrupt, truncated or missing file raises an error.
    """
    manifest_df = shard_files.read_manifest(spark, folder)
    # An unpartitioned window is safe here: the manifest has only one row per file.
    preceding_window = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    files_df = manifest_df.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_partition, filesystem.qualify_path(spark, folder), with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _write_partition(
    folder: str,
    definition: Broadcast,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = _group_into_blocks(_encode_slices(definition, end_id, batches), block_ids)
    if not (first_block := next(blocks, None)):
        return
    name = f"part-{TaskContext.get().partitionId():08d}.ids"
    n_documents = 0
    n_tokens = 0
    with shard_files.create(folder, name) as file:
        for documents, ids in chain([first_block], blocks):
            count_bytes = len(documents).to_bytes(_COUNT_BYTES, "little")
            body = count_bytes + documents.tobytes() + range_coder.encode(ids)
            checksums = zlib.crc32(body), zlib.crc32(ids.astype("<u4"))
            file.write(struct.pack(_HEADER, _MAGIC, len(body), *checksums) + body)
            n_documents, n_tokens = n_documents + len(documents), n_tokens + len(ids)
        entry = dict(
            name=name, n_documents=n_documents, n_tokens=n_tokens, bytes=file.tell()
        )
    yield pa.RecordBatch.from_pylist([entry])


def _encode_slices(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(definition.value, end_id)
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, lengths = encoder(batch["text"][row_slice].fill_null(""))
            pa.default_memory_pool().release_unused()
            doc_ids = batch["doc_id"][row_slice]
            columns = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
            yield np.rec.fromarrays(columns, _DOCUMENT_DTYPE), ids


def _group_into_blocks(
    slices: Iterator[tuple[np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group whole documents into blocks, closing each block once it reaches `block_ids` tokens."""
    documents = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.int32)
    for slice_documents, slice_ids in slices:
        documents = np.append(documents, slice_documents)
        ids = np.append(ids, slice_ids)
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(documents["n_tokens"])
            split_index = np.searchsorted(offsets, block_ids)
            yield documents[:split_index], ids[: offsets[split_index]]
            documents = documents[split_index:]
            ids = ids[offsets[split_index] :]
    if len(documents):
        yield documents, ids


def _read_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with shard_files.open_stream(uri) as file:
        while header := file.read(_HEADER_BYTES):
            magic, size, body_crc, ids_crc = struct.unpack(
                _HEADER, header.ljust(_HEADER_BYTES)
            )
            if magic != _MAGIC or zlib.crc32(body := file.read(size)) != body_crc:
                raise ValueError(f"{uri} has a damaged block")
            n_documents = int.from_bytes(body[:_COUNT_BYTES], "little")
            documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _COUNT_BYTES)
            ids = range_coder.decode(body[_COUNT_BYTES + documents.nbytes :])
            if zlib.crc32(ids) != ids_crc:
                raise ValueError(f"{uri} has a block whose ids fail their checksum")
            yield documents, ids


def _read_partition(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri = f"{folder}/{entry['name']}"
        start = entry["start"]
        for documents, ids in _read_blocks(uri):
            offsets = lengths_to_offsets(documents["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[begin:end]) for begin, end in pairwise(offsets)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(columns)
            start += len(ids)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(f"{uri} doesn't hold the ids that the manifest lists")
