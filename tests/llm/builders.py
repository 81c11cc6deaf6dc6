"""Test corpus builders. All text, PII and toxic language in these tests is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "One two",
    "ends in a blank line\n\n",
    "ÉCOLE École école İstanbul ΣΑΣ 東京 🌡 a\xa0b\u2003 c\x1fd\x00e",
    "It's 3.14,  isn't it?\n\n<|endoftext|> \n<|startoftext|>x  \xa0 y \n",
    "x" * 5000,
]
_FUZZ_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.!<5İΣé\u0301東",
    " ",
    "'s",
    "the",
    "Qzx",
    "<|endoftext|>",
]


def rows(spark: SparkSession, ddl: str, values: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in values)
    )


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` tuples."""
    return rows(spark, "doc_id long, text string", values).repartition(3)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus two that need quoting."""
    default_names = ("id", "document", "doc", "content", "start", "a.b", "with space")
    return docs.withColumns(
        {name: lit("extra") for name in (*default_names, *extra_names)}
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short, reproducible texts that mix Unicode whitespace, punctuation and letters."""
    rng = random.Random(4)
    return ["".join(rng.choices(_FUZZ_FRAGMENTS, k=12)) for _ in range(count)]
