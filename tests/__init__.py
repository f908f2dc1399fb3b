"""Test suite for the library. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
