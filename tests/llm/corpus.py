"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()
_FUNCTION_WORDS = "the of and to in is".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key finding count size group part offset bytes key words lines n_words kept verdict "
    "leaks removed row node tie names mention serial score token_ids"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return word + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(n_words)))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with ``<prefix><position>``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and extra columns with clashing or dotted names."""
    extra_cols = (F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    return (
        make_df(spark, rows, "doc_id long, text string")
        .coalesce(2)
        .select("*", *extra_cols)
    )


def assert_extra_columns_preserved(df: DataFrame, replaced: Sequence[str] = ()) -> None:
    names = [name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in replaced]
    assert list(df.select(*(f"`{name}`" for name in names)).first()) == names


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", df._jdf.queryExecution().toString()))
