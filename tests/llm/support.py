"""Helpers that build small corpora for the operator tests. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir
from tillstar.operators.frames import create_literal_df

Row = tuple[int | None, str | None]

CONFLICTING_COLUMN_NAMES = """score statistics score_statistics component bucket count size digest shingles row kept group start
length ids copy text_hash repeats licenses personal_data benchmark_matches key block shard rank a.b""".split()


def create_corpus_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_table(
    spark: SparkSession, name: str, scale: str = "sf0.01"
) -> DataFrame:
    return spark.read.parquet(f"{get_data_dir(scale)}/{name}.parquet")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(vocabulary)}"
    return words


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_edge_case_rows() -> list[Row]:
    """Return edge-case rows for a corpus.

    Covers null and extreme ids, duplicate rows and ids, and null, empty, whitespace-free, non-ASCII and very long texts.
    """
    rng = Random(1)
    passage = " ".join(generate_random_words(rng, 70))
    return [
        (None, passage),
        (None, None),
        (-(2**63), passage),
        (2**63 - 1, passage.upper()),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, passage),
        (5, passage),
        (6, " ".join(generate_random_words(rng, 60))),
        (6, f"{passage} and more"),
        (7, "\0 naïve\u00a0ÉCOLE\u2003漢字 😀😀 e\u0301 it's  \n\n end \x1c"),
        (8, "x" * 30_000),
        (9, "\n".join(" ".join(generate_random_words(rng, 40)) for _ in range(6000))),
        (10, "again " * 3000),
    ]
