"""Small test corpora. All texts, names and addresses are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key node path rank start length offset ids score host range cut chains document passages "
    "prediction row_key window first repeat is_first class_id n_tokens sequence_id shard "
    "_word _bits"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "12 345",
    "It's  <|endoftext|> we'll   see\n\nwhat's<|endoftext|>next ",
    "no\u00a0break \u2003 em\u3000 wide\u0085 next\x1c sep\x00nul",
    "naïve café. 日本語のテキスト 🙂🙂 İstanbul e\u0301 ẞ",
    "a" * 20_000,
]


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfaeiou", k=rng.randint(3, 8))) for _ in range(n_words)
    ]


def replace_words(words: list[str], *indices: int) -> list[str]:
    """Return a copy of ``words`` with placeholders at the given indices."""
    return [
        f"edit{index}" if index in indices else word for index, word in enumerate(words)
    ]


def documents(spark: SparkSession, *texts: str | list[str] | None) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0. Word lists are joined with spaces."""
    strings = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return frame(spark, DOCUMENT_SCHEMA, list(enumerate(strings)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one with a dot in its name."""
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in names))
