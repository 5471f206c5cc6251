"""Small test corpora. All texts, personal data and credentials in them are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "text_hash count spans start rate copy kept n_words node a.b".split()
)

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "One"),
    (9005, "  ÉCOLE İstanbul ΟΔΟΣ é no break a\u0085b c \x1c\x00 😀😀 日本語。\n"),
    (
        9006,
        "The same row twice, with enough words in it to fill a short window or two.",
    ),
    (
        9006,
        "The same row twice, with enough words in it to fill a short window or two.",
    ),
    (9006, "Another text under the same id, with enough words in it to fill a window."),
    (None, "A text without an id, with enough words in it to fill a short window."),
    (None, "A second text without an id, with enough words in it."),
    (None, None),
    (-5, "A text with a negative id,\n\nan empty line and enough words in it."),
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words and English stop words, ``num_words`` in total."""
    rng = random.Random(str(seed))
    syllables = "ba do ki lu mer nas pol rit sen tav wul zor".split()
    stop_words = "the of and to in is that for with on".split()

    def generate_word(index: int) -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        separator = ".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " "
        return (
            rng.choice(stop_words) if rng.random() < 0.3 else synthetic_word
        ) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def build_document_table(docs: Iterable[Doc]) -> pa.Table:
    """Build an Arrow table with the standard columns (some null) and ``COLLIDING_COLUMNS``."""
    docs = list(docs)
    sources = [("web", "books", None)[i % 3] for i in range(len(docs))]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "lang": pa.nulls(len(docs), pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for _, t in docs], pa.int64()
            ),
            **{name: pa.repeat("mine", len(docs)) for name in COLLIDING_COLUMNS},
        }
    )


def documents(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(build_document_table(docs)).repartition(partitions)


def write_documents(folder: Path, docs: Iterable[Doc]) -> str:
    pq.write_table(build_document_table(docs), folder / "documents.parquet")
    return str(folder)


def read_sample_docs(folder: str) -> list[Doc]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def counted(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    """Format spans as comma-separated ``kind:start:end``, stably sorted by start offset."""
    return ",".join(
        f"{k}:{start}:{end}" for k, start, end in sorted(spans, key=lambda s: s[1])
    )
