"""Small synthetic corpora that cover edge cases."""

from __future__ import annotations

import random

from slideloom.runtime import create_local_df

SYLLABLES = "ka lo mi tur en sa vé ön pri do chi ba".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "One  TWO\tthree\n\nfour ",
    "It's they'll <|endoftext|>  <|startoftext|>x don't '' 1234567",
    "Ünï İstanbul ΟΔΟΣ é ́ 日本語のテキスト 😀😀 a b c  d  e\x85 f\x1c g\x00 h",
    "a" * 700,
    "tail   " + " " * 300 + "end",
]


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", "\n"], [20, 2, 2, 1])[0] for word in words
    )


def make_edge_case_rows(n_regular: int = 20) -> list[tuple]:
    """Build (doc_id, text) rows from edge-case and regular texts.

    Also includes a duplicated long text, duplicate rows, a reused ID and a null ID.
    """
    long_text = generate_text(6000, 0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(5 + 7 * i, i) for i in range(n_regular)),
                long_text,
                long_text,
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        rows[10],
        (10, generate_text(30, 99)),
        (None, generate_text(12, 98)),
    ]


def documents(spark, rows, clashing=()):
    """Create a multi-partition DataFrame of documents, with an extra string column for each name in `clashing`."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
