"""LLM data jobs over the stored tables. Each takes a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.decontamination import flag_contaminated
from roster_analytics.llm.language import identify_language, train_dictionaries
from roster_analytics.llm.license_templates import standard_templates
from roster_analytics.llm.licenses import find_licenses
from roster_analytics.llm.near_duplicates import near_duplicate_components
from roster_analytics.llm.packing import pack_into_batches
from roster_analytics.llm.page_archive import archive_pages, parse_archived_pages
from roster_analytics.llm.pii import find_personal_data, train_tagger
from roster_analytics.llm.pii_examples import generate_labelled_examples
from roster_analytics.llm.pii_patterns import PATTERN_KINDS
from roster_analytics.llm.token_counts import count_tokens
from roster_analytics.llm.token_files import read_token_files, write_token_files
from roster_analytics.llm.vector_search import quantize, top_k
from roster_analytics.llm.warc import read_archives
from roster_analytics.sources import filesystem
from roster_analytics.sources.scratch import resolve_output_folder
from roster_analytics.sources.tables import SCHEMAS, ensure_parallelism, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id bigint, text string",
    "pages": SCHEMAS["pages"],
}
CONTEXT_TOKENS = 4096

_INPUT_BYTES_PER_TOKEN_FILE = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `CORPUS_SCHEMAS` with enough partitions to use every core."""
    path = table_path(data_dir, table_name)
    return ensure_parallelism(
        spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(path), path
    )


def estimate_token_count(text_col: str = "text") -> Column:
    """Estimate tokens as the number of whitespace-separated words, plus one end token."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(r"\S+"))) + 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    dictionaries = train_dictionaries(documents.filter(~F.col("held_out")))
    return identify_language(documents, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 on five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_components(documents, similarity=0.85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination and count the matching passages in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    flagged = flag_contaminated(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "n_passages", "fewest_edits"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return a summary of each page."""
    folder = resolve_output_folder(spark, output_dir)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return parse_archived_pages(read_archives(spark, folder, with_data=False))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan padded training batches for all documents, using `estimate_token_count` for lengths."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_into_batches(
        documents, estimate_token_count(), max_length=CONTEXT_TOKENS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(
        documents, train_tagger(generate_labelled_examples(spark))
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over the context length."""
    model_file = _resolve_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sorted, comma-separated `licenses` and their maximum `containment`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    licenses_by_doc = (
        find_licenses(documents, standard_templates(spark))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    all_documents = documents.select("doc_id").join(licenses_by_doc, "doc_id", "left")
    return all_documents.fillna({"n_licenses": 0, "licenses": "", "containment": 0.0})


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as compressed token ids, read them back, and return a summary of each."""
    folder = resolve_output_folder(spark, output_dir)
    n_bytes = filesystem.total_bytes(spark, table_path(data_dir, "documents"))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        _resolve_tokenizer_file(tokenizer_dir, "word_bpe_49k.json"),
        end_id=1,
        shards=max(
            spark.sparkContext.defaultParallelism,
            n_bytes // _INPUT_BYTES_PER_TOKEN_FILE,
        ),
    )
    return read_token_files(spark, folder, with_ids=False)


def _resolve_tokenizer_file(folder: str | None, name: str) -> str:
    """Return the path of a tokenizer file in `folder`, falling back to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR, to the folder that has {name}"
        )
    return os.path.join(folder, name)


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        near_duplicates,
        benchmark_leaks,
        personal_data,
        document_licenses,
        token_counts,
        length_batches,
        nearest_vectors,
        warc_round_trip,
        token_file_round_trip,
    )
}
