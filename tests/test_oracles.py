"""Every job that SQL can state is compared with its DuckDB statement,
on the smallest scale and on the table copy with nulls and repeated keys."""

import pytest

import oracle
from workforce import jobs
from workforce.operators import (attrition_sql, compensation_sql, loads_sql, performance_sql, planning_sql,
                                 risk_sql, roster_sql)
from workforce.plans import dashboard_sql

CASES = {
    "wage_json_flatten": compensation_sql.WAGE_JSON_FLATTEN_SQL,
    "title_quartiles": compensation_sql.TITLE_QUARTILES_SQL,
    "build_salary_benchmarks": compensation_sql.BUILD_SALARY_BENCHMARKS_SQL,
    "salary_comparison": compensation_sql.SALARY_COMPARISON_SQL,
    "salary_band_counts": compensation_sql.SALARY_BAND_COUNTS_SQL,
    "mean_market_gap": compensation_sql.MEAN_MARKET_GAP_SQL,
    "role_vs_market": compensation_sql.ROLE_VS_MARKET_SQL,
    "department_band_matrix": compensation_sql.DEPARTMENT_BAND_MATRIX_SQL,
    "gap_by_role": compensation_sql.GAP_BY_ROLE_SQL,
    "most_below_market": compensation_sql.MOST_BELOW_MARKET_SQL,
    "display_columns": compensation_sql.DISPLAY_COLUMNS_SQL,
    "salary_range_position": compensation_sql.SALARY_RANGE_POSITION_SQL,
    "benchmark_write_back": compensation_sql.BENCHMARK_WRITE_BACK_SQL,
    "live_view": roster_sql.LIVE_VIEW_SQL,
    "state_benchmark_matches": roster_sql.STATE_BENCHMARK_MATCHES_SQL,
    "headcount_kpis": roster_sql.HEADCOUNT_KPIS_SQL,
    "gender_counts": roster_sql.GENDER_COUNTS_SQL,
    "top_departments": roster_sql.TOP_DEPARTMENTS_SQL,
    "risk_tier_counts": risk_sql.RISK_TIER_COUNTS_SQL,
    "top_factor_counts": risk_sql.TOP_FACTOR_COUNTS_SQL,
    "risk_by_model_version": risk_sql.RISK_BY_MODEL_VERSION_SQL,
    "risk_ranking": risk_sql.RISK_RANKING_SQL,
    "top_risk": risk_sql.TOP_RISK_SQL,
    "risk_by_department": risk_sql.RISK_BY_DEPARTMENT_SQL,
    "roc_auc": risk_sql.ROC_AUC_SQL,
    "classification_report": risk_sql.CLASSIFICATION_REPORT_SQL,
    "performance_trends": performance_sql.PERFORMANCE_TRENDS_SQL,
    "performance_summary": performance_sql.PERFORMANCE_SUMMARY_SQL,
    "score_by_year": performance_sql.SCORE_BY_YEAR_SQL,
    "employee_year_scores": performance_sql.EMPLOYEE_YEAR_SCORES_SQL,
    "trend_kpis": performance_sql.TREND_KPIS_SQL,
    "declining_performers": performance_sql.DECLINING_PERFORMERS_SQL,
    "top_streak_performers": performance_sql.TOP_STREAK_PERFORMERS_SQL,
    "at_risk_performers": performance_sql.AT_RISK_PERFORMERS_SQL,
    "score_labels": performance_sql.SCORE_LABELS_SQL,
    "reviews_with_employees": performance_sql.REVIEWS_WITH_EMPLOYEES_SQL,
    "migrate_employees": loads_sql.MIGRATE_EMPLOYEES_SQL,
    "append_load": loads_sql.APPEND_LOAD_SQL,
    "insert_ignore": loads_sql.INSERT_IGNORE_SQL,
    "extract_changes": loads_sql.EXTRACT_CHANGES_SQL,
    "purge_orphan_reviews": loads_sql.PURGE_ORPHAN_REVIEWS_SQL,
    "purge_orphan_risk": loads_sql.PURGE_ORPHAN_RISK_SQL,
    "integrity_audit": loads_sql.INTEGRITY_AUDIT_SQL,
    "attrition_features": attrition_sql.ATTRITION_FEATURES_SQL,
    "class_balance": attrition_sql.CLASS_BALANCE_SQL,
    "class_weights": attrition_sql.CLASS_WEIGHTS_SQL,
    "attrition_by_age_group": attrition_sql.ATTRITION_BY_AGE_GROUP_SQL,
    "department_attrition": attrition_sql.DEPARTMENT_ATTRITION_SQL,
    "impute_median": attrition_sql.IMPUTE_MEDIAN_SQL,
    "standardize": attrition_sql.STANDARDIZE_SQL,
    "ordinal_encode": attrition_sql.ORDINAL_ENCODE_SQL,
    "assemble_features": attrition_sql.ASSEMBLE_FEATURES_SQL,
    "employee_wide": dashboard_sql.EMPLOYEE_WIDE_SQL,
    "indicator_columns": dashboard_sql.INDICATOR_COLUMNS_SQL,
    "csv_export": dashboard_sql.CSV_EXPORT_SQL,
    "expected_leavers": planning_sql.EXPECTED_LEAVERS_SQL,
    "raise_plan": planning_sql.RAISE_PLAN_SQL,
    "public_extract": planning_sql.PUBLIC_EXTRACT_SQL,
    "employee_history": planning_sql.EMPLOYEE_HISTORY_SQL,
}


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return oracle.duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return oracle.duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small_dir, duck_small, name):
    diffs = oracle.compare(getattr(jobs, name)(spark, small_dir), duck_small, CASES[name])
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd_dir, duck_odd, name):
    diffs = oracle.compare(getattr(jobs, name)(spark, odd_dir), duck_odd, CASES[name])
    assert not diffs, "\n".join(diffs)


def test_stream_summary_equals_batch_summary_sql(spark, small_dir, duck_small):
    diffs = oracle.compare(jobs.review_stream_summary(spark, small_dir), duck_small,
                           performance_sql.PERFORMANCE_SUMMARY_SQL)
    assert not diffs, "\n".join(diffs)
