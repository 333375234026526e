"""Helpers for reading corpus tables and locating the tokenizer files used by queries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read one of the following corpus tables as stored.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``benchmark``: item_id, text
    - ``labels``: doc_id, quality
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(table_path(corpus_dir, table))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def in_fold(fold: int, id_col: str = "doc_id") -> Column:
    """Check whether a row belongs to ``fold``.

    Rows are split into five deterministic folds by the CRC-32 of their id. Null ids are in no fold.
    """
    return (
        F.crc32(F.col(id_col).cast("string").cast("binary")) % _NUM_FOLDS
    ).eqNullSafe(fold)
