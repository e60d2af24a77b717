"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that collide with the ones the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "words",
    "score",
    "label",
    "node",
    "spans",
    "held_out",
    "is_listed",
    "odd.name",
)
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba den ku lo mir na pe qui ro sel ta vo wen zi ñu é".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int | None, n_folds: int) -> int:
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def prose(seed: int, n_words: int = 80) -> str:
    """Generate random pseudo-words, with a stop word as every fourth word. Different seeds share almost no bigrams."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    stop_words = ["the", "of", "and"]
    return " ".join(
        rng.choice(stop_words) if i % 4 == 3 else word
        for i, word in enumerate(pseudo_words)
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four corpus tables as Parquet and return the folder path.

    Omitted tables are empty, missing trailing fields are null, and every table includes CONFLICTING_COLUMNS.
    """
    folder.mkdir(exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=False))
            | dict.fromkeys(CONFLICTING_COLUMNS, "x")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_documents(folder: str) -> list[tuple[int | None, str | None]]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table({id_column: pa.array(range(len(texts)), pa.int64()), "text": texts})
    )


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    # The credentials are fake test data.
    notice = "Released under the MIT License. password=0a1b2c3d4e5f6a7b8c9d CC BY-NC cc by nc"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ÀB İ ß K ſ \x1c\x85\xa0\u2003 \x00 😀 中文 a\u0301",
        "x" * 70_000,
        prose(1, 30_000) + " " + notice,
        "a b c\na b c\n\n\n \n \nA b c d\na b c\r\n# $ | <b> & %*",
        "go " * 200,
        notice,
        prose(2) + " " + prose(100, 25),
        *(prose(seed) for seed in range(3, 30)),
    ]
    documents = [
        (doc_id, text, f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        documents[9],
        documents[12],
        (13, prose(50)),
        (None, prose(51)),
        (None, notice),
        (None,),
        (-5, "one"),
    ]
    labels = [
        (doc_id, int(doc_id > 10), int(doc_id == 8)) for doc_id in range(len(texts))
    ]
    labels += [
        (None, 1, 1),
        (3, None, None),
        (4, 1, 1),
        (12, 1, 0),
        (14, 7, 7),
        (999, 1, 1),
    ]
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<article>kept</article>"),
        *[(3, "u", "<p>plain")] * 2,
    ]
    benchmark = [
        (1, prose(100, 25)),
        (1, prose(100, 25)),
        (None, prose(101, 20)),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
        "pages": pages,
    }
