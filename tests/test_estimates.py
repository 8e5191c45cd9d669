"""Tests that approximate queries match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import connect_duckdb
from tests.shops import collect_sorted_rows
from tillmart.plans.sql import SALES_CTE
from tillmart.quality.queries import approx_source_profile
from tillmart.reports import queries as reports


@pytest.fixture(params=["odd_data", "medium_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_customers_roll_up_from_days_to_months_and_years(spark, folder):
    expected = run_reference_sql(
        folder,
        "SELECT grain, date_trunc(grain, order_timestamp)::DATE, count(*), count(DISTINCT user_id)"
        " FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM shop_orders)"
        " GROUP BY ALL ORDER BY ALL",
    )
    actual = collect_sorted_rows(reports.approx_active_customers(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        is_close(approx[3], exact[3])
        for approx, exact in zip(actual, expected, strict=True)
    )


def test_quantiles_are_order_values_within_rank_error(spark, folder):
    values = dict(
        run_reference_sql(
            folder,
            f"WITH {SALES_CTE} SELECT month, list(value ORDER BY value) FROM ("
            " SELECT date_trunc('month', order_date)::DATE AS month, order_id,"
            " sum(revenue) AS value"
            " FROM sales WHERE revenue IS NOT NULL GROUP BY ALL) GROUP BY ALL",
        )
    )
    actual = collect_sorted_rows(reports.approx_order_value_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        month: len(v) for month, v in values.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, value in enumerate(values[month], 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_profile_is_exact_except_for_distinct_counts(spark, folder):
    profile = collect_sorted_rows(approx_source_profile(spark, folder))
    assert len(profile) == 17
    for table, column, *counts, estimate in profile:
        values = [
            value
            for (value,) in run_reference_sql(folder, f"SELECT {column} FROM {table}")
        ]
        strings = [value for value in values if isinstance(value, str)]
        blank_count = sum(not text.strip(" ") for text in strings) if strings else None
        max_length = max(map(len, strings), default=None)
        assert counts == [len(values), values.count(None), blank_count, max_length]
        assert is_close(estimate, len(set(values) - {None}))


def test_copurchase_rank_matches_exact_pagerank(spark, odd_data):
    edges = run_reference_sql(
        odd_data,
        "SELECT a.product_id, b.product_id, count(*) FROM shop_order_lines a"
        " JOIN shop_order_lines b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY ALL",
    )
    node_index = {
        product: n for n, product in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )

    actual = collect_sorted_rows(reports.product_copurchase_rank(spark, odd_data))
    assert [row[:2] for row in actual] == list(
        zip(node_index, (weights > 0).sum(axis=0), strict=True)
    )
    np.testing.assert_allclose([row[2] for row in actual], scores, rtol=1e-3)
