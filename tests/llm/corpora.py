"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.runtime.session import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "_id",
    "_hash",
    "row",
    "score",
    "label",
    "block",
    "copies",
    "words",
    "kept",
    "slot",
    "count",
    "a.b",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "tré", "vo", "ß"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(50)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, unusual and very long texts, null and duplicate IDs, and duplicate rows."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "12 34",
        "\x00\x00",
        "K İ   日本語 🙂",
        generate_text(901, 40_000),
    ]
    duplicate_text = generate_text(902, 80)
    null_id_text = generate_text(903, 80)
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, generate_text(904, 80)),
        (None, null_id_text),
        (None, None),
        (2**62, null_id_text),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with up to three partitions and conflicting columns."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    ]
    df = create_local_df(
        spark, records, "doc_id long, text string, lang string, source string"
    ).coalesce(3)
    return df.select(
        "*",
        F.length("text").cast("long").alias("n_chars"),
        *(F.lit(7).alias(c) for c in CONFLICTING_COLUMN_NAMES),
    )
