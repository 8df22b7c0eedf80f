"""Parse downloaded workbooks and seat pages into text rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import SHEET_DISTRICTS
from roster_analytics.sources import filesystem
from roster_analytics.sources.documents import (
    TableDecoder,
    TableLayout,
    decode_documents,
    extract_document_rows,
    validate_headers,
    read_document_folder,
)
from roster_analytics.sources.html_table import first_table_rows
from roster_analytics.sources.markup import explode_text_nodes
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.tables import read_for_decoding, table_path
from roster_analytics.sources.workbook import first_sheet_rows


@dataclass(frozen=True)
class DocumentSource:
    """The storage location, decoder and table layout for one kind of downloaded document."""

    name: str
    table: str
    id_column: str
    content_column: str
    kind: str | None
    folders: str
    read_rows: TableDecoder
    layout: TableLayout

    def load(
        self, spark: SparkSession, data_dir: str, from_files: bool = False
    ) -> DataFrame:
        """Load the documents as `doc_id`, `kind`, `url` and `content`.

        With `from_files`, `data_dir` holds raw document files instead of stored tables, and
        each file's kind is the name of its parent folder.
        """
        if from_files:
            folder_name = F.element_at(F.split("url", "/"), -2)
            documents = read_document_folder(spark, data_dir).withColumn(
                "kind", folder_name
            )
        else:
            documents = read_for_decoding(
                spark, data_dir, self.table
            ).withColumnsRenamed(
                {self.id_column: "doc_id", self.content_column: "content"}
            )
            if self.kind:
                documents = documents.filter(F.col("kind") == self.kind)
        return documents.select("doc_id", "kind", "url", "content")

    def location(self, data_dir: str, from_files: bool) -> str:
        """Return the path of the stored table, or of this source's `folders` with `from_files`."""
        if from_files:
            return filesystem.join(data_dir, self.folders)
        return table_path(data_dir, self.table)

    def decode(self, documents: DataFrame) -> DataFrame:
        """Decode the documents into blocks of rows. See `decode_documents`."""
        return decode_documents(documents, "content", self.read_rows)


# The header names below match the spelling in the source documents.
DISTRICT_WORKBOOKS = DocumentSource(
    name="district_workbooks",
    table="workbooks",
    id_column="file_id",
    content_column="file_bytes",
    kind="districts",
    folders="districts",
    read_rows=first_sheet_rows,
    layout=TableLayout(
        required={"kode_dapil": "kode dapil", "jenis_dapil": "jenis dapil"},
        optional={
            "nama_dapil": "nama dapil",
            "provinsi": "provinsi",
            "wilayah": "wilayah",
        },
    ),
)
REGENCY_WORKBOOKS = DocumentSource(
    name="regency_workbooks",
    table="workbooks",
    id_column="file_id",
    content_column="file_bytes",
    kind="regency",
    folders="regency",
    read_rows=first_sheet_rows,
    layout=TableLayout(
        required={
            "provinsi": "PROVINSI",
            "kode_kabko": "KODE KABUPATEN/ KOTA",
            "nama_kabko": "KABUPATEN/KOTA",
            **{
                f"alokasi_{number}": f"Alokasi Kursi Dapil {number}"
                for number in SHEET_DISTRICTS
            },
        },
    ),
)
SEAT_PAGES = DocumentSource(
    name="seat_pages",
    table="seat_pages",
    id_column="page_id",
    content_column="html",
    kind=None,
    folders="{national,provincial}",
    read_rows=partial(first_table_rows, compact=True),
    layout=TableLayout(
        required={"dapil": "DAPIL", "jumlah_kursi": "JUMLAH KURSI"},
        optional={"provinsi": "PROVINSI"},
    ),
)


def publish_document_rows(
    publisher: Publisher, source: DocumentSource, documents: DataFrame
) -> DataFrame:
    """Decode the documents once, publish their rows and quarantine invalid documents."""
    blocks = source.decode(documents).persist()
    try:
        invalid = validate_headers(blocks, source.layout).filter(
            F.col("verdict") != "ok"
        )
        # Write sequentially: concurrent writes would both miss the cache and repeat the decoding.
        rows = publisher.publish(
            f"rows/{source.name}", extract_document_rows(blocks, source.layout)
        )
        publisher.publish(
            f"quarantine/{source.name}", invalid.select("doc_id", "url", "reason")
        )
        return rows
    finally:
        blocks.unpersist()


def _read_rows(
    spark: SparkSession,
    source: DocumentSource,
    data_dir: str,
    output_dir: str | None,
    from_files: bool,
) -> DataFrame:
    documents = source.load(spark, data_dir, from_files)
    rows = publish_document_rows(Publisher(spark, output_dir), source, documents)
    return rows.withColumnRenamed("doc_id", source.id_column).drop("url")


def read_district_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Read the district-code workbooks into one table of text rows, quarantining invalid files."""
    return _read_rows(spark, DISTRICT_WORKBOOKS, data_dir, output_dir, from_files).drop(
        "kind"
    )


def read_regency_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Read wide regency seat workbooks into one table of text rows, quarantining invalid files."""
    return _read_rows(spark, REGENCY_WORKBOOKS, data_dir, output_dir, from_files).drop(
        "kind"
    )


def read_seat_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Read the first table of each seat page into text rows, with spanning cells repeated."""
    rows = _read_rows(spark, SEAT_PAGES, data_dir, output_dir, from_files)
    return rows.select("page_id", "row_no", "kind", "provinsi", "dapil", "jumlah_kursi")


def html_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored web pages into numbered text nodes, to help find a field's position."""
    pages = read_for_decoding(spark, data_dir, "pages").select("page_id", "html")
    return explode_text_nodes(pages, "html")
