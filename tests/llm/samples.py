"""Small test corpora. All texts, pages and URLs are synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F

from tests.support import frame

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "salt",
    "spans",
    "number",
    "ids",
    "rank",
    "page",
    "address",
    "KEPT",
)


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_prose(seed, n_words):
    """Generate random text with twelve words per sentence and four sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


# Nulls in either column, blank and very long texts, duplicate rows, and two texts sharing an id.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "é😀 \0 naïve\u00a0İstanbul 漢字 <|endoftext|> J\u030c x×. ß,"),
    (904, generate_prose("long", 60_000)),
    *[(905, generate_prose("repeated", 120))] * 2,
    (906, generate_prose("first", 90)),
    (906, generate_prose("second", 90)),
    (None, generate_prose("first", 90)),
    (None, None),
    (-(2**63), generate_prose("second", 90)),
]


def documents(spark, rows):
    return frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )
