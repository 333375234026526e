"""Build and parse Pushgateway URLs: ``http://GATEWAY/metrics/job/JOB/LABEL/VALUE/...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The job name used for every push, and the grouping labels in URL path order.
JOB_NAME = "spark-push-gateway"
LABELS = ("driver", "cluster_id", "instance", "job_id", "executor")

# A gateway stores one set of values per grouping key.
GROUPING_KEY = ("gateway", "job", *LABELS)

_PUSH_URL_PATTERN = r"(?s)^http://([^/]+)/metrics/job/([^/]+)(.*)"


def push_url(job: str = JOB_NAME) -> Column:
    """Build the push URL from the ``gateway`` and label columns; null if ``gateway`` is null."""

    def encode_segment(name: str, value: Column | str) -> Column:
        # A plus sign in a URL path is not reliably decoded as a space.
        encoded = F.replace(F.url_encode(value), F.lit("+"), F.lit("%20"))
        return F.concat(F.lit(f"/{name}/"), encoded)

    label_path = F.concat_ws("", *(encode_segment(label, label) for label in LABELS))
    return F.concat(
        F.lit("http://"),
        "gateway",
        F.lit("/metrics"),
        encode_segment("job", F.lit(job)),
        label_path,
    )


def label_pairs(url: Column | str) -> Column:
    """Extract the URL-encoded ``NAME/VALUE`` pairs that follow the job name."""
    return F.regexp_extract_all(
        F.regexp_extract(url, _PUSH_URL_PATTERN, 3), F.lit("/([^/]+/[^/]+)"), 1
    )


def is_valid_url(url: Column | str, pairs: Column | str) -> Column:
    """Check that a push URL is well-formed: complete label pairs, unique names and valid escapes.

    ``pairs`` is the result of `label_pairs` for the same URL.
    """
    names = F.transform(pairs, lambda pair: F.substring_index(pair, "/", 1))
    return (
        F.rlike(url, F.lit(_PUSH_URL_PATTERN))
        & (
            F.regexp_extract(url, _PUSH_URL_PATTERN, 3)
            == F.concat_ws("/", F.lit(""), pairs)
        )
        & (F.size(F.array_distinct(names)) == F.size(pairs))
        & ~F.rlike(url, F.lit("%(?![0-9a-fA-F]{2})"))
    )


def url_parts(url: Column | str, pairs: Column | str) -> dict[str, Column]:
    """Extract and decode the `GROUPING_KEY` columns from a URL that passes `is_valid_url`."""

    def extract_label(name: str) -> Column:
        pair = F.get(F.filter(pairs, lambda pair: pair.startswith(f"{name}/")), 0)
        return F.try_url_decode(F.substring_index(pair, "/", -1))

    return {
        "gateway": F.regexp_extract(url, _PUSH_URL_PATTERN, 1),
        "job": F.try_url_decode(F.regexp_extract(url, _PUSH_URL_PATTERN, 2)),
        **{name: extract_label(name) for name in LABELS},
    }
