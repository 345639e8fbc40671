"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _is_float(series: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(series)


def _norm(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, digits: int) -> list[tuple]:
    rows = []
    for record in frame.itertuples(index=False):
        row = []
        for value in record:
            value = _norm(value)
            if isinstance(value, float):
                value = round(value, digits)
                if value == 0:
                    value = 0.0
            if hasattr(value, "isoformat") and not isinstance(value, str):
                value = pd.Timestamp(value).isoformat()
            row.append(value)
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def _rows_close(x: tuple, y: tuple, tolerance: float) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=tolerance, abs_tol=tolerance):
                return False
        elif u != v:
            return False
    return True


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Same columns, same number of rows and the same rows with floats rounded."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = rows_of(actual, digits), rows_of(expected, digits)
    mismatches = [(x, y) for x, y in zip(a, b) if not _rows_close(x, y, 10.0 ** -digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
