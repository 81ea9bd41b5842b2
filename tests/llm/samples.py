"""Small test corpora. All text is synthetic, including the deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "id",
        "row_key",
        "hits",
        "digest",
        "content",
        "signature",
        "shelf",
        "part",
        "rank",
        "copy",
    ),
    *(
        "kept",
        "n_words",
        "severity",
        "stratum",
        "topic",
        "probability",
        "class_id",
        "matches",
        "score",
        "count",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Ünïcödé  текст \n漢字 🎁🎁\u0085 é ΟΔΟΣ İ",
    "nul\0inside  two  blanks \n\n lines\r\n",
    "it's <|endoftext|> we'll  <|startoftext|>x 12345 !!!",
    "a" * 3000,
    "ab " * 500,
]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, *enumerate(texts))


def documents(
    spark: SparkSession, *rows: tuple, columns: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that could collide with an operator's internal columns."""
    return (
        frame(spark, columns, *rows)
        .repartition(3)
        .withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})
    )
