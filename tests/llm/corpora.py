"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

Document = tuple[int | None, str | None]

# Column names that the operators also use, added to test input to catch name collisions.
CONFLICTING_COLUMNS = "row spans score node start anchor words block text_sha256 verdict label length segments kept _salt".split()


def random_words(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "né", "su", "Ta"),
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def generate_edge_case_corpus(seed: int = 1) -> list[Document]:
    """Generate exact and near duplicates, shared passages, periodic texts and edge-case rows, with unordered IDs."""
    rng = random.Random(seed)
    originals = [
        random_words(rng, rng.choice([3, 49, 50, 51, 120, 400])) for _ in range(24)
    ]
    passage = random_words(rng, 70)
    boilerplate = random_words(rng, 12)
    long_doc = random_words(rng, 50_000)
    word_lists = [
        *originals,
        *originals[:6],
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(1, 4))
            for _ in range(40)
        ),
        *(
            random_words(rng, 20)
            + passage[rng.randint(0, 12) : rng.randint(58, 70)]
            + random_words(rng, 5)
            for _ in range(12)
        ),
        *(random_words(rng, 6) + boilerplate + random_words(rng, 6) for _ in range(60)),
        *(["la"] * count for count in (49, 50, 130, 1_500)),
        *(
            ["la"] * count + ["di", "da"] * count + ["la"] * 9
            for count in (20, 30, 30, 45)
        ),
        passage + passage,
        long_doc,
        long_doc[20_000:20_300],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        "\t\n ".join(passage) + "\r\x0b\x0c",
        " " + " ".join(passage).upper(),
        "".join(passage),
        "x" * 70_000,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "\x00",
        "a\x00",
        "a",
        "A",
        "a b",
        "a b",
        "12 345",
        "日本語 😀 K İ",
    ]
    ids = rng.sample(range(-50, 1_000), len(texts) - 1) + [2**63 - 1]
    return list(zip(ids, texts, strict=True))


def create_docs_df(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with `CONFLICTING_COLUMNS` and, unless `rows` is empty, an extra null-ID row."""
    docs = create_df(
        spark, "doc_id long, text string", [*rows, (None, rows[0][1])] if rows else []
    )
    return docs.repartition(partitions).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(Path(sample_dir, f"{table}.parquet"), columns=list(columns))
    return list(zip(*rows.to_pydict().values(), strict=True))
