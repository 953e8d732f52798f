"""Small test corpora, including edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spate.llm.tables import literal_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "row_key doc id label score rate copies count words spans kind host path payload digest vector head".split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate synthetic sentences in which word 5-grams rarely repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).rstrip()


def documents(
    texts: Iterable[str | None], first_id: int = 0, lang: str = "en"
) -> list[tuple]:
    return [
        (doc_id, text, lang, f"src{doc_id % 7}", text and len(text) or 0)
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, tiny, non-ASCII and very long documents, a duplicate, a null ID and an all-null row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "Ünï\u00a0cödé 😀 İ K\u212a \x00\x1c\u2028end",
        "x" * 200_000,
    ]
    rows = documents(
        [*texts, generate_text(901, 30_000), generate_text(902, 60)], first_id=9000
    )
    return [
        *rows,
        rows[-1],
        (None, generate_text(903, 70), "en", None, None),
        (9100, None, None, None, None),
        (None,) * 5,
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], table: str = "documents"
) -> DataFrame:
    return literal_table(spark, rows, SCHEMAS[table]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def folder(spark: SparkSession, path, **tables: list[tuple]) -> str:
    """Write each table as Parquet with the conflicting columns added, and return the corpus directory."""
    for table, rows in tables.items():
        create_corpus_df(spark, rows, table).coalesce(3).write.parquet(
            f"{path}/{table}.parquet"
        )
    return str(path)


def read_input_rows(data_dir: str, table: str) -> list[tuple]:
    columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=columns
        ).to_pylist()
    ]
