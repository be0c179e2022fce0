"""DuckDB statements stating what the wide table and indicator jobs return."""

from workforce.operators import compensation_sql, performance_sql, roster_sql

EMPLOYEE_WIDE_SQL = f"""
WITH {compensation_sql._COMPARISON_CTE}, {performance_sql._SUMMARY_CTE},
live AS ({roster_sql.LIVE_VIEW_SQL})
SELECT live.*, cmp.benchmark_low, cmp.benchmark_high, cmp.source AS benchmark_source, cmp.salary_band,
       summ.latest_score, summ.avg_score, summ.trend_direction, summ.trend_slope, summ.high_performer_streak,
       summ.at_risk_flag, summ.review_count
FROM live LEFT JOIN cmp ON cmp.employee_id = live.employee_id
LEFT JOIN summ ON summ.employee_id = live.employee_id
"""

INDICATOR_COLUMNS_SQL = f"""
WITH w AS ({EMPLOYEE_WIDE_SQL})
SELECT employee_id,
       CASE attrition_risk_label WHEN 'High' THEN 'red' WHEN 'Medium' THEN 'orange' ELSE 'green' END AS risk_color,
       coalesce(salary_band, 'Unknown') AS market_indicator,
       CASE trend_direction WHEN 'Improving' THEN '▲' WHEN 'Declining' THEN '▼' ELSE '●' END AS trend_arrow
FROM w
"""

CSV_EXPORT_SQL = compensation_sql.SALARY_COMPARISON_SQL
