"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from operator import itemgetter

from tablehaul.sources.frames import create_local_df

SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "\x00",
    "é😀 漢字",
    "a " * 3000,
    "b" * 30_000,
]


def words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(word_count, seed):
    return " ".join(words(word_count, seed))


def documents(spark, texts):
    return create_local_df(spark, enumerate(texts), SCHEMA).repartition(3)


def with_conflicting_columns(df, *columns):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    columns = ("block", "others", "row", "size", "key", "odd.name", *columns)
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in columns),
        "timestamp'2024-03-10 01:30:00' AS seen",
    )


def generate_overlapping_texts(seed, count=60):
    """Generate texts from a small vocabulary and shared fragments to produce overlapping and branching repeats."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = []
        for _ in range(rng.randint(0, 4)):
            if texts and rng.random() < 0.6:
                source_words = rng.choice([*texts, text])
                text += source_words[rng.randint(0, len(source_words)) :][
                    : rng.randint(1, 70)
                ]
            else:
                new_words = rng.choices(
                    ["a", "b", "ab", "é", "漢", "long-" * 20], k=rng.randint(1, 40)
                )
                text += new_words[:3] * 15 if rng.random() < 0.2 else new_words
        texts.append(text)
    return [
        "".join(word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0] for word in text)
        for text in texts
    ]


def collect_by_doc_id(df, *columns):
    return {row.doc_id: itemgetter(*columns)(row) for row in df.collect()}
