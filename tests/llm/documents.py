"""Builders for test documents. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_hash",
    "id_key",
    "kept",
    "copies",
    "size",
    "score",
    "root",
    "line",
    "ids",
    "_salt",
    "_place",
)

_SYLLABLES = "ba do fi gu ka lé mo ni pu ra se ti vo wa zü".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text made of ``num_words`` random nonsense words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and blank text, null and extreme IDs, a duplicate row, and an ID with two texts."""
    rng = random.Random(0)
    duplicate_row = (-3, random_text(rng, 60))
    return [
        (-1, None),
        (-2, ""),
        (None, None),
        (None, random_text(rng, 50)),
        duplicate_row,
        duplicate_row,
        (-4, random_text(rng, 50)),
        (-4, random_text(rng, 50)),
        (-5, " \t\r\n\n\v\f"),
        (2**63 - 1, "\U0001f50c\u00a0İ\x00  日本語"),
        (-(2**63), "One"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    return (
        make_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
        .repartition(3)
    )
