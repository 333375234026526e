"""Small-split scans for telemetry, whose rows expand to about 30 times their Parquet size.

Spark's default 128 MB split would give a single task gigabytes to sort or aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SPLIT_BYTES = 8 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config that caps the session's split size at `SPLIT_BYTES`."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    session_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return {_SPLIT_SETTING: str(min(session_bytes, SPLIT_BYTES))}


def read_in_small_splits(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet files with `small_split_settings` without modifying the caller's session.

    Splits are planned at execution time using the config of the session that opened the files. The
    files are therefore read in a new session, then bound to the caller's session through a union
    with an empty DataFrame.
    """
    scan_session = spark.newSession()
    inherited_conf = scan_session.conf.getAll
    for name, value in (spark.conf.getAll | small_split_settings(spark)).items():
        if inherited_conf.get(name) != value:
            scan_session.conf.set(name, value)
    empty_df = spark.read.schema(schema).parquet().limit(0)
    return empty_df.union(scan_session.read.schema(schema).parquet(*paths))
