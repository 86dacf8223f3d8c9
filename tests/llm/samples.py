"""Sample documents for the corpus operator tests. Both clean and noisy texts are synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sort_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_FUNCTION_WORDS = "the of and to in is that for with as".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def prose(rng: Random, num_words: int) -> str:
    """Generate random sentences totalling exactly `num_words` words."""
    words = []
    for i in range(num_words):
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else random_word(rng)
        starts_sentence = not words or words[-1].endswith(".")
        punctuation = (
            "." if i == num_words - 1 else rng.choices(["", ",", "."], [17, 1, 2])[0]
        )
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_word(rng)
    return " ".join(words)


def low_quality_text(rng: Random, kind: int) -> str:
    """Generate text with one of four quality defects, selected by `kind`."""
    words = prose(rng, 120).split()
    return [
        lambda: " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        lambda: " ".join([word.upper() + "!!" for word in words[:30]] * 4),
        lambda: " | ".join(word for word in words if len(word) > 4),
        lambda: " ".join(word for word in words[:6] for _ in range(20)),
    ][kind % 4]()


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sql_rows(query: str, corpus_dir: str, table: str = "pages") -> list[tuple]:
    """Run a DuckDB query on one corpus table and return the sorted rows, failing if empty."""
    path = Path(corpus_dir, f"{table}.parquet")
    with duckdb.connect() as conn:
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(table)
        rows = conn.sql(query).fetchall()
    assert rows
    return sort_rows(rows)
