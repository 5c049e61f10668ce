"""Small synthetic corpora and pure-Python reference versions of shared text functions."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skysift.operators.execution import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "one",
    "Two\x0bwords\x0c",
    "no break here \x1c\x85 nul\x00byte",
    "ÉCOLE école Ecole ECOLE 语言 😀 é",
    "x" * 3000,
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "# * $ % & | < > a<b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(spark, texts, n_partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) pairs or texts keyed by their index."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})
