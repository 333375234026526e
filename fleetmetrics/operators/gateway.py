"""Computes Pushgateway state after a series of pushes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmetrics.functions.addresses import GROUPING_KEY
from fleetmetrics.operators.grouping import first_per_key, descending_order


def latest_state(
    samples: DataFrame,
    order: Sequence[str] = ("ts", "push_id"),
    keys: Sequence[str] = GROUPING_KEY,
) -> DataFrame:
    """Return the samples from the latest push for each grouping key and metric family.

    ``order`` identifies and orders pushes. Within a group, a push fully replaces the families it
    contains and leaves the others unchanged. The result can be unioned with further pushes and
    reduced again.
    """
    return first_per_key(
        samples, [*keys, "family"], descending_order(*order), with_ties=True
    )
