"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "data",
    "start",
    "stop",
    "salt",
    "count",
    "group",
    "label",
    "site",
    "draw",
    "found",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have very few words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [
            f"new{seed}x{edit_index}"
        ] * num_added
    return " ".join(words)


def build_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blank and very long texts, duplicate ids and duplicate rows."""
    shared_text = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, "Émoji \U0001f600 and\u00a0no-break \x00 space"),
        (7, shared_text),
        (7, shared_text),
        (7, generate_text(3, 60)),
        (None, shared_text),
        (None, generate_text(4, 60)),
        (None, None),
        (-8, f"{generate_text(5, 30)}\n{shared_text}  {generate_text(6, 30)}"),
        (9, long_text),
        (10, f"{long_text} {shared_text} " + "x" * 3000),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that have edge-case names and types."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_columns = {
        name: F.lit("extra") for name in (*INTERNAL_COLUMN_NAMES, "with.dot")
    }
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    ).checkpoint()
