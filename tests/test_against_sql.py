"""Compare every query that has an exact result against reference SQL run in DuckDB."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.shops import LARGE_DATA_CONF, write_tables
from tillmart.cdc import queries as cdc
from tillmart.cdc import sql as cdc_sql
from tillmart.jobs import queries as jobs
from tillmart.jobs import sql as jobs_sql
from tillmart.loading import queries as loads
from tillmart.plans import queries as models
from tillmart.plans import sql as models_sql
from tillmart.quality import queries as quality
from tillmart.quality import sql as quality_sql
from tillmart.reports import queries as reports
from tillmart.reports import sql as reports_sql

REFERENCE_SQL = {
    models.stg_users: models_sql.STG_USERS_SQL,
    models.stg_products: models_sql.STG_PRODUCTS_SQL,
    models.stg_orders: models_sql.STG_ORDERS_SQL,
    models.stg_order_items: models_sql.STG_ORDER_ITEMS_SQL,
    models.int_order_aggregates: models_sql.INT_ORDER_AGGREGATES_SQL,
    models.int_user_metrics: models_sql.INT_USER_METRICS_SQL,
    models.fct_sales: models_sql.FCT_SALES_SQL,
    models.dim_users: models_sql.DIM_USERS_SQL,
    models.kpi_daily_sales: models_sql.KPI_DAILY_SALES_SQL,
    models.kpi_category_sales: models_sql.KPI_CATEGORY_SALES_SQL,
    jobs.extract_sources_job: jobs_sql.EXTRACT_MANIFEST_SQL,
    jobs.build_marts_job: jobs_sql.MART_TOTALS_SQL,
    jobs.build_and_test_job: jobs_sql.RUN_SUMMARY_SQL,
    jobs.publish_marts_if_tests_pass: jobs_sql.GATED_RUNS_SQL,
    jobs.sink_fct_partitioned: jobs_sql.SALES_PER_DATE_SQL,
    jobs.load_and_refresh_job: jobs_sql.SEGMENTS_AFTER_LOAD_SQL,
    quality.dq_report: quality_sql.TEST_REPORT_SQL,
    quality.dq_not_null: quality_sql.NULL_CELLS_SQL,
    quality.dq_check_positive: quality_sql.NON_POSITIVE_CELLS_SQL,
    quality.dq_max_length: quality_sql.LONG_TEXTS_SQL,
    quality.dq_unique: quality_sql.DUPLICATE_VALUES_SQL,
    quality.dq_relationships: quality_sql.ORPHANS_SQL,
    quality.dq_positive_revenue: quality_sql.NON_POSITIVE_REVENUE_SQL,
    quality.dq_unique_sales_id: quality_sql.DUPLICATE_SALES_IDS_SQL,
    quality.dq_accepted_values: quality_sql.ACCEPTED_VALUES_SQL,
    quality.dq_source_freshness: quality_sql.SOURCE_FRESHNESS_SQL,
    quality.dq_revenue_reconciliation: quality_sql.REVENUE_RECONCILIATION_SQL,
    quality.table_counts: quality_sql.TABLE_COUNTS_SQL,
    cdc.cdc_orders_history: cdc_sql.ORDER_VERSIONS_SQL,
    cdc.cdc_orders_week_ago: cdc_sql.ORDERS_WEEK_AGO_SQL,
    cdc.cdc_extract_drift: cdc_sql.EXPORT_DRIFT_SQL,
    cdc.cdc_offset_audit: cdc_sql.OFFSET_AUDIT_SQL,
    reports.catalog_category_profile: reports_sql.CATEGORY_PROFILE_SQL,
    reports.catalog_head: reports_sql.FIRST_PRODUCTS_SQL,
    reports.catalog_price_restatement: reports_sql.PRICE_RESTATEMENT_SQL,
    reports.top_products_per_category: reports_sql.TOP_PRODUCTS_SQL,
    reports.product_abc_classes: reports_sql.ABC_CLASSES_SQL,
    reports.daily_latest_first: reports_sql.DAYS_BY_DATE_DESC_SQL,
    reports.top_categories_by_revenue: reports_sql.CATEGORIES_BY_REVENUE_SQL,
    reports.latest_sales: reports_sql.LATEST_SALES_SQL,
    reports.late_order_profile: reports_sql.LATENESS_PROFILE_SQL,
    reports.sales_by_city: reports_sql.SALES_BY_CITY_SQL,
    reports.sales_by_weekday_hour: reports_sql.SALES_BY_WEEKDAY_HOUR_SQL,
    reports.sales_cube_season_category_band: reports_sql.SALES_CUBE_SQL,
    reports.daily_sales_trend: reports_sql.DAILY_TREND_SQL,
    reports.sales_by_segment_and_age: reports_sql.SALES_BY_SEGMENT_AND_AGE_SQL,
    reports.monthly_cohort_retention: reports_sql.COHORT_RETENTION_SQL,
    reports.customer_rfm_scores: reports_sql.RFM_SCORES_SQL,
    reports.customer_segment_moves: reports_sql.SEGMENT_TRANSITIONS_SQL,
    reports.duplicate_account_groups: reports_sql.DUPLICATE_ACCOUNTS_SQL,
    reports.products_bought_together: reports_sql.FREQUENTLY_BOUGHT_TOGETHER_SQL,
    reports.frequent_product_sets: reports_sql.FREQUENT_SETS_SQL,
}

# All plain queries, plus one job or stream per type of step whose plan depends on input size.
SIZE_DEPENDENT_QUERIES = (
    *(
        query
        for query in REFERENCE_SQL
        if inspect.getmodule(query) in (models, quality, cdc, reports)
    ),
    jobs.build_marts_job,
)

# One query for each potential failure mode on empty input.
EMPTY_INPUT_QUERIES = (
    models.dim_users,
    jobs.sink_fct_partitioned,
    quality.dq_report,
    quality.dq_source_freshness,
    quality.table_counts,
    reports.latest_sales,
    reports.sales_by_weekday_hour,
    reports.daily_sales_trend,
    reports.customer_rfm_scores,
    reports.frequent_product_sets,
)


def _name(query):
    return query.__name__


def _compare(spark, folder, query):
    result_df = query(spark, folder)
    assert_matches_sql(result_df, REFERENCE_SQL[query], folder)
    return result_df


def _compare_concurrently(request, spark, folder):
    """Return a completed comparison future for each selected test that uses the fixture.

    Comparisons run concurrently because small Spark jobs leave cores idle.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected_queries = (test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(_compare, spark, folder, query)
            for query in selected_queries
        }


@pytest.fixture(scope="module")
def compared_on_odd_rows(request, spark, odd_data):
    return _compare_concurrently(request, spark, odd_data)


@pytest.fixture(scope="module")
def compared_as_if_large(request, spark, odd_data):
    session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, str(value))
    return _compare_concurrently(request, session, odd_data)


@pytest.fixture(scope="module")
def compared_without_rows(request, spark, tmp_path_factory):
    return _compare_concurrently(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=_name)
def test_query_matches_sql_on_edge_case_rows(compared_on_odd_rows, capsys, query):
    compared_on_odd_rows[query].result().explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=_name)
def test_query_matches_sql_with_large_table_plan(compared_as_if_large, query):
    compared_as_if_large[query].result()


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=_name)
def test_query_matches_sql_on_empty_input(compared_without_rows, query):
    compared_without_rows[query].result()


@pytest.mark.parametrize(
    "query",
    [query for query in REFERENCE_SQL if query.__module__ == models.__name__],
    ids=_name,
)
def test_model_matches_sql_on_sample_data(spark, small_data, query):
    _compare(spark, small_data, query)
