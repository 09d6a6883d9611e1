"""Compare tables with a floating-point tolerance, ignoring row order."""

import math

import numpy as np


def _to_builtin(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_to_builtin(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def _sort_rows(rows):
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, (float, list))]

    return sorted(map(_to_builtin, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
