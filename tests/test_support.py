"""Test that the shared assert_frames_equal helper detects mismatches."""

import pyarrow as pa
import pytest

from tests.support import NAN, assert_frames_equal


def table(names, values):
    return pa.table(
        {"name": pa.array(names, pa.string()), "value": pa.array(values, pa.float64())}
    )


def test_ignores_row_order_and_rounding_errors():
    assert_frames_equal(
        table(["a", None], [0.1 + 0.2, NAN]), table([None, "a"], [NAN, 0.3])
    )


@pytest.mark.parametrize(
    ("names", "values"),
    [
        (["b"], [NAN]),
        ([None], [NAN]),
        (["a"], [None]),
        (["a"], [0]),
        ([], []),
        (["a", "a"], [NAN, NAN]),
    ],
)
def test_raises_on_value_or_row_count_mismatch(names, values):
    with pytest.raises(AssertionError):
        assert_frames_equal(table(["a"], [NAN]), table(names, values))
