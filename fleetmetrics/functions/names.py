"""Normalize a registry's raw metric names for export.

Spark names a metric ``<application id>.<executor>.<dotted path>``. Dropping the first two segments
gives a metric the same name across applications and executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Application ID prefixes. ALL_PREFIXES covers YARN, standalone and local masters.
YARN_PREFIXES = ("application",)
ALL_PREFIXES = ("application", "app-", "local-")


def _has_prefix(raw_name: str, prefixes: Sequence[str]) -> Column:
    return reduce(
        or_,
        (F.startswith(raw_name, F.lit(prefix)) for prefix in prefixes),
        F.lit(False),
    )


def metric_name(raw_name: str, prefixes: Sequence[str] = YARN_PREFIXES) -> Column:
    """Strip the application and executor segments and normalize the name to ``[a-z0-9:_]``."""
    # Slicing by bytes is several times faster than slicing by characters or using a regex.
    head = f"substring_index({raw_name}, '.', 2)"
    tail = F.expr(f"string(substring(binary({raw_name}), octet_length({head}) + 2))")
    has_head = _has_prefix(raw_name, prefixes) & F.expr(f"{head} != {raw_name}")
    path = F.when(has_head, tail).otherwise(F.col(raw_name))
    return F.lower(F.regexp_replace(path, r"[^\w:]", "_"))


def is_valid_name(raw_name: str, prefixes: Sequence[str] = YARN_PREFIXES) -> Column:
    """Check whether a raw metric name can be exported.

    A name is invalid if it has an application prefix but lacks the two leading segments, or if
    the normalized name would be empty or start with a digit.
    """
    prefix = "|".join(map(re.escape, prefixes)) or "(?!)"
    return F.rlike(
        raw_name, F.lit(rf"^(?:(?={prefix})[^.]*+\.[^.]*+\.|(?!{prefix}))\D")
    )


def may_normalize_to(raw_name: str, names: Iterable[str]) -> Column:
    """Build a cheap suffix check that matches every raw name that normalizes to one of ``names``.

    Use it as a pre-filter to skip full normalization for most rows.
    """
    last_tokens = [re.split("[^a-z0-9]", name)[-1] for name in names]
    length = min(map(len, last_tokens), default=0)
    if length == 0:
        return F.lit(True)
    suffix = F.expr(f"string(substring(binary({raw_name}), -{length}))")
    return F.lower(F.make_valid_utf8(suffix)).isin(
        sorted({token[-length:] for token in last_tokens})
    )


def has_executor_segment(
    raw_name: str, prefixes: Sequence[str] = YARN_PREFIXES
) -> Column:
    """Check whether the name has an executor segment."""
    return _has_prefix(raw_name, prefixes) & F.contains(raw_name, F.lit("."))


def executor_segment(raw_name: str) -> Column:
    """Extract the second dot-separated segment without normalizing it."""
    return F.regexp_extract(raw_name, r"^[^.]*\.([^.]*)", 1)
