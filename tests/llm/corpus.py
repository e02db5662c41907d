"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom.llm.corpus import CORPUS_SCHEMAS
from tests.support import create_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row key keys digest claim place size words hash item item_id count lot group list label host votes shard epoch
    n_words text_hash right_doc_id original payload record_id secrets licenses weight target
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, lang, source, n_chars). Rows may omit trailing fields."""
    return create_df(spark, CORPUS_SCHEMAS["documents"], rows).repartition(3)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, CORPUS_SCHEMAS["pages"], rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_corpus_folder(
    spark: SparkSession, folder: Path, **tables: Iterable[tuple]
) -> str:
    """Write the corpus tables to ``folder`` and return its path. Tables not provided are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_df(spark, schema, tables.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_parquet_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: int = 100_000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), vocabulary
        )
    return words
