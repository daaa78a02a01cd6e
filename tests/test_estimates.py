"""Tests that approximate results stay within their error bounds of the exact results."""

import pytest

from cartloom.queries import reports, sql
from tests.helpers import run_duckdb, collect_tuples


@pytest.fixture(params=["supplied", "odd"])
def folder(request, data_dir, odd_folder):
    return str(odd_folder if request.param == "odd" else data_dir / "sf0.1")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_frequent_products_within_error_bounds(spark, folder):
    lines_sql = f"({sql.statement('cart_line_versions')}) WHERE product_id IS NOT NULL"
    exact_counts = dict(
        collect_tuples(
            run_duckdb(
                folder, f"SELECT product_id, count(*) FROM {lines_sql} GROUP BY ALL"
            )
        )
    )
    total = sum(exact_counts.values())
    estimates = collect_tuples(reports.approx_frequent_products(spark, folder))
    assert {p for p, count in exact_counts.items() if count >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for product_id, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * total
