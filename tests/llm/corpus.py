"""Corpus tables for the tests. All texts, including any personal data, are synthetic."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from roster_analytics.definitions import build_sql_definition

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_ID)
    ),
    "embeddings": pa.schema(dict(vec_id=_ID, embedding=pa.list_(pa.float32()))),
    "benchmark": pa.schema(dict(item_id=_ID, text=_TEXT)),
    "pages": pa.schema(dict(page_id=_ID, url=_TEXT, html=_TEXT)),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\r\n\v\f ",
    "x",
    "one  two   three ",
    "  One Two\nThree",
    "12345 !!!",
    "\x00 nul \x1c\x85 controls",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}日本語のテキスト \N{ROCKET}\N{ROCKET}",
    "ÉCOLE école e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ΟΔΟΣ İstanbul ﬁn it's",
    "<s> a</s> <unk> <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "▁ a▁b ▁▁ c▁",
    "\N{ROCKET} mail a.b@example.com or +1 (202) 555-0100, host 10.0.0.1, 4111 1111 1111 1111",
    "All rights reserved.\r\nReleased under the MIT License.",
    "z" * 70_000,
]


def generate_language_text(language, seed, num_words):
    """Generate random text in a synthetic language. All languages share the same alphabet."""
    return " ".join(
        random.Random(seed).choices(generate_text(language, 300).split(), k=num_words)
    )


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate random text with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_texts_df(spark, texts):
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark, rows, **extra_columns):
    """Build a DataFrame from (doc_id, text) rows. Each keyword adds a constant column."""
    columns = dict(doc_id=[row[0] for row in rows], text=[row[1] for row in rows])
    table = pa.table(columns, pa.schema(dict(doc_id=_ID, text=_TEXT)))
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.repeat(value, len(rows)))
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_tables():
    rng = random.Random(0)
    benchmark_text = generate_text("leak", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7],
        generate_text(0, 60_000),
        f"{generate_text(1, 90)} {benchmark_text}",
    ]
    texts += [
        f"{generate_text(i % 7 + 2, 120)} {generate_text(i, i % 30)}" for i in range(40)
    ]
    vectors = [[rng.randint(-2, 2) / 2 for _ in range(4)] for _ in range(450)]
    for index, vector in {
        100: None,
        7: [None] * 4,
        200: [float("nan")] * 4,
        9: [1e999] * 4,
    }.items():
        vectors[index] = vector
    return {
        "documents": [
            (i - 3, text, rng.choice(["aa", "bb", None]), None, None)
            for i, text in enumerate(texts)
        ],
        "embeddings": [(i - 100, vector) for i, vector in enumerate(vectors)],
        "benchmark": [(0, benchmark_text), (1, None), (None, ""), (0, benchmark_text)],
        "pages": [
            (-i, f"https://example.org/{i}" if i % 5 else None, html)
            for i, html in enumerate(
                [*texts, *["a" * 99, "é" * 50, "b" * 3_000_000] * 3]
            )
        ],
    }


def write_corpus(data_dir, **tables):
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql(name, data_dir):
    """Run the named SQL definition on a data directory in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()
