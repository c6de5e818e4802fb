"""Helpers for generating synthetic text and computing expected results independently."""

import random
import string
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from claimroles.operators.joins import BROADCAST_BYTES_KEY
from tests.helpers import LARGE_TABLE_CONF, physical_plan

SHUFFLED_AND_SALTED = LARGE_TABLE_CONF | {BROADCAST_BYTES_KEY: "0"}

_vocabulary_rng = random.Random(0)
VOCABULARY = [
    "".join(
        _vocabulary_rng.choices(string.ascii_lowercase, k=_vocabulary_rng.randint(2, 8))
    )
    for _ in range(5000)
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, and some that need quoting."""
    edge_case_columns = {"a.b": lit(1), "two words": create_map(lit("k"), lit(1))}
    return df.withColumns(dict.fromkeys(names, lit("extra")) | edge_case_columns)


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def query_corpus_rows(folder: str, table: str, sql: str) -> Counter:
    """Run SQL over one corpus table in DuckDB and return the rows as a multiset."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return Counter(connection.execute(sql).fetchall())


def has_python_operator(df: DataFrame) -> bool:
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
