"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from courtform.llm.queries import SCHEMAS

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "id variant row chunk target kind head start lead length spans removed lines line line_hash"
    " node other value count size taken left place digest shard block tile fingerprint smallest"
    " part term terms uses docs weight relay entry question strongest"
).split()


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of short random words, some containing non-ASCII characters."""
    syllables = ["ka", "Lo", "mi", "né", "ru", "ß", "to", "ve", "字", "zu"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def make_repetitive_rows(seed: int, vocabulary: int = 5000) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows with duplicates, shared passages and periodic runs.

    The rows also cover whitespace edge cases and null, repeated and very large IDs.
    """
    rng = random.Random(seed)
    passages = [prose(rng, length, vocabulary) for length in (6, 12, 13, 14, 40, 90)]
    original = prose(rng, 150, vocabulary)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        original,
        original,
        "a" * 900,
        "ab " * 300,
        "\0" * 500,
    ]
    texts += [apply_random_edits(rng, original, n_edits) for n_edits in (1, 1, 2, 5, 9)]
    texts += [
        original.replace(" ", "\n\x0b "),
        original.replace(" ", "\xa0", 3),
        "x " * 13,
    ]
    texts += [
        f"{passages[5]} or {passages[5]}",
        prose(rng, 9000, vocabulary) + " " + passages[4],
    ]
    for _ in range(60):
        parts = [
            rng.choice([*passages, "x " * rng.randrange(20)])
            for _ in range(rng.randrange(3))
        ]
        parts += [prose(rng, rng.randrange(30), vocabulary) for _ in range(2)]
        texts.append(" ".join(rng.sample(parts, len(parts))))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    same_id_text = prose(rng, 100, vocabulary)
    return [
        *rows,
        (2**62, same_id_text),
        (2**62, same_id_text),
        (2**62, passages[5]),
        (None, original),
        (None, ""),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (row[0], row[1], None, (*row, "site")[2], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_COLUMNS}
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
