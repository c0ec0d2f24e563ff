"""Helpers for small test corpora. All texts generated here are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from railhouse.sources.local_rows import local_frame

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def frame(spark, rows, schema: str = TEXT_SCHEMA, partitions: int = 3) -> DataFrame:
    return local_frame(spark, rows, StructType.fromDDL(schema)).repartition(partitions)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def random_words(
    seed, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    """Generate random words of three to seven letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
