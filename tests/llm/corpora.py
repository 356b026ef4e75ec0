"""Small test corpora built from synthetic words."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row key _key _salt node root version host kept start shorter count a.b".split()
)

_SYLLABLES = "ba ko mi tu ren sal vé nü do pli ga zo wen ist ur ée".split()
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_words(seed: object, n_words: int) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed: object, n_sentences: int, words_each: int = 9) -> str:
    sentences = (
        " ".join(generate_words((seed, i), words_each)) for i in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, generate_prose(1, 6)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (None, generate_prose("no id", 5)),
    (None, None),
    (5, generate_prose(5, 4)),
    (5, generate_prose(5, 4)),
    (6, generate_prose("one version", 4)),
    (6, generate_prose("another version", 4)),
    (-7, "Ünïcödé ÀB 漢字 🙂 ▁ \x00 <|endoftext|>  it's\r\n\n 12,345.6  \nend "),
    (2**62, generate_prose("long", 1500)),
]
