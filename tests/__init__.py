"""Tests for the fleetmetrics library."""

import pytest

pytest.register_assert_rewrite("tests.support")
