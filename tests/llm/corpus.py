"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.plain_sql import build_sql
from tests.compare import assert_frames_equal, make_df

SYLLABLES = "ba do ki lu me na po ri sa té vu zö".split()

# Column names that the operators use internally, plus names that require quoting.
CLASHING_COLUMNS = (
    "key",
    "found",
    "Found_",
    "own_key",
    "other_key",
    "count",
    "line",
    "node",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "  two  Words \n",
    "nul\x00byte, no\u00a0break\u2003em\x1fspace",
    "Élan ÉLAN e\u0301lan İstanbul ΟΔΟΣ straße ǅ",
    "日本語のテキスト 😀👍🏽 \U0010fffd",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> ▁ a▁▁b",
    "it's 'll 12345 a.b,c!? (x)... don't.'s",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text. Texts from different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    syllables = (rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_removed] = [
            f"new{rng.randrange(10**6)}"
        ] * num_added
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_cols`, each with its own name as its value."""
    return rows.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_cols))
    )


def assert_extra_columns_preserved(rows: Sequence[dict], *extra_cols: str) -> None:
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in (*CLASHING_COLUMNS, *extra_cols)
    )


def assert_equals_statement(
    actual: DataFrame, query_name: str, **tables: DataFrame | str
) -> None:
    """Assert that `actual` matches a reference SQL query over DataFrames or data directories."""
    with duckdb.connect() as connection:
        for name, source in tables.items():
            is_path = isinstance(source, str)
            table = (
                pq.read_table(f"{source}/{name}.parquet")
                if is_path
                else source.toArrow()
            )
            connection.register(name, table)
        assert_frames_equal(
            actual, connection.sql(build_sql(query_name)).to_arrow_table()
        )


def brute_force_components(ids: Sequence[int], has_edge) -> dict[int, int]:
    """Map each ID to its connected component by checking every pair."""
    component = dict(zip(ids, ids))
    for left, right in combinations(ids, 2):
        if component[left] != component[right] and has_edge(left, right):
            low, high = sorted((component[left], component[right]))
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return component


def sample_texts(data_dir: str) -> list[str]:
    """Read the document texts from `data_dir`."""
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def tokenizer_path(filename: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))
