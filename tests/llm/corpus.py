"""Small test corpora and brute-force helpers. All texts here are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "mé",
    "no",
    "pü",
    "ra",
    "si",
    "to",
    "vu",
    "ze",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one ",
    "É é x \x00 \x1c  \U0001f600 中文",
    "\n\nline\r\n\nline\n",
    "same same same same same same same same",
]


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words of one to four syllables. Short words tend to repeat."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_LOWER)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a three-partition documents DataFrame. `doc_id` defaults to a sequence from 0."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_columns(df: DataFrame, key: str = "doc_id") -> dict[str, list]:
    """Collect a DataFrame as a dict of column lists, sorted by `key`."""
    return df.toArrow().sort_by(key).to_pydict()


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
