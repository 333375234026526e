"""Synthetic edge-case texts and helpers for building small test corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "12345 !!! ...",
    "\x00 nul \x00\x1c\x1f",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ \N{KELVIN SIGN}elvin straße",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x85next\N{IDEOGRAPHIC SPACE}wide",
    "漢字とかな、句読点。 😀👍🏽 e\N{COMBINING ACUTE ACCENT}",
    "\N{LOWER ONE EIGHTH BLOCK}marked <s> </s> <unk> <0x41> <|endoftext|>",
    "  leading and trailing  \r\n",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs or a ``{doc_id: text}`` dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's, plus one that needs quoting."""
    return df.withColumns({name: F.lit("own") for name in (*names, "odd.name")})


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df, *columns):
    """Return a dict mapping ``doc_id`` to a column's value, or to a tuple for multiple columns."""
    rows = [
        tuple(row.values()) for row in collect_records(df.select("doc_id", *columns))
    ]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
