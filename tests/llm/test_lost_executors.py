"""Reports that sample range bounds, number rows, iterate or write files are safe to recompute."""

import pytest

from fleetmetrics.llm import queries
from tests.support import assert_frames_equal, losing_shuffle_output


@pytest.mark.parametrize(
    "report",
    [
        queries.deduplicated_lines,
        queries.language_model_scores,
        queries.simhash_components,
        queries.archived_pages,
    ],
)
def test_report_is_unchanged_after_shuffle_output_loss(spark, corpus_dir, report):
    expected = report(spark, corpus_dir).toArrow()
    with losing_shuffle_output(spark):
        assert_frames_equal(report(spark, corpus_dir), expected)
