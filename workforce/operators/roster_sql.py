"""DuckDB statements stating what the roster jobs return."""


def _whole_years(start: str, end: str) -> str:
    """Completed years from start to end, negative when end is earlier."""
    def completed(a, b):
        return (f"(year({b}) - year({a}) - CASE WHEN month({b}) < month({a}) OR "
                f"(month({b}) = month({a}) AND day({b}) < day({a})) THEN 1 ELSE 0 END)")
    return f"CAST(CASE WHEN {end} >= {start} THEN {completed(start, end)} ELSE -{completed(end, start)} END AS INTEGER)"


# Percentage gap of two 2-decimal amounts, rounded half away from zero to one
# decimal with exact integer arithmetic on cents.
_GAP_HALF_UP = (
    "CASE WHEN e.salary IS NOT NULL AND mid IS NOT NULL AND mid <> 0 THEN "
    "CAST(sign((CAST(e.salary * 100 AS HUGEINT) - CAST(mid * 100 AS HUGEINT)) * CAST(mid * 100 AS HUGEINT)) * "
    "((2 * abs(CAST(e.salary * 100 AS HUGEINT) - CAST(mid * 100 AS HUGEINT)) * 1000 + abs(CAST(mid * 100 AS HUGEINT)))"
    " // (2 * abs(CAST(mid * 100 AS HUGEINT)))) AS DOUBLE) / 10.0 + 0.0 END"
)

LIVE_VIEW_SQL = f"""
WITH m AS (
  SELECT e.employee_id, b.benchmark_mid,
         row_number() OVER (PARTITION BY e.employee_id
                            ORDER BY (b.state IS NULL), b.as_of_date DESC, b.id DESC) AS rn
  FROM employees e
  JOIN salary_benchmarks b
    ON lower(e.job_title) = lower(b.job_title) AND (b.state = e.state OR b.state IS NULL)
), picked AS (SELECT employee_id, benchmark_mid AS mid FROM m WHERE rn = 1)
SELECT e.employee_id, e.first_name, e.last_name, e.first_name || ' ' || e.last_name AS full_name,
       e.gender, e.birthdate, e.hiredate, e.termdate, e.department, e.job_title, e.state, e.city,
       e.education_level, e.salary,
       CASE WHEN e.termdate IS NULL THEN 'Active' ELSE 'Terminated' END AS status,
       CASE WHEN e.state = 'New York' THEN 'HQ' ELSE 'Branch' END AS location,
       {_whole_years('e.birthdate', "DATE '2026-04-04'")} AS age,
       {_whole_years('e.hiredate', "coalesce(e.termdate, DATE '2026-04-04')")} AS length_of_hire,
       coalesce(r.risk_score, CAST(0 AS DECIMAL(5,4))) AS attrition_risk_score,
       coalesce(r.risk_label, 'N/A') AS attrition_risk_label,
       r.top_factor_1, r.top_factor_2, r.top_factor_3,
       CAST(p.mid AS DECIMAL(12,2)) AS market_salary_mid,
       {_GAP_HALF_UP} AS salary_vs_market_pct
FROM employees e
LEFT JOIN attrition_risk r ON r.employee_id = e.employee_id
LEFT JOIN picked p ON p.employee_id = e.employee_id
"""

STATE_BENCHMARK_MATCHES_SQL = """
SELECT e.employee_id, b.id AS benchmark_id, b.state AS benchmark_state, b.benchmark_mid, b.as_of_date
FROM employees e
LEFT JOIN salary_benchmarks b
  ON lower(e.job_title) = lower(b.job_title) AND (b.state IS NULL OR b.state = e.state)
"""

HEADCOUNT_KPIS_SQL = """
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE termdate IS NULL) AS BIGINT) AS active
  FROM employees
)
SELECT total, active, total - active AS terminated,
       CASE WHEN total > 0 THEN round_even(active * 100.0 / total * 10.0, 0) / 10.0 ELSE 0.0 END AS active_pct
FROM c
"""

GENDER_COUNTS_SQL = """
SELECT gender, employees, CAST(row_number() OVER (ORDER BY employees DESC, gender) AS INTEGER) AS rank
FROM (SELECT gender, CAST(count(*) AS BIGINT) AS employees FROM employees WHERE gender IS NOT NULL GROUP BY gender)
"""

TOP_DEPARTMENTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, department, employees FROM (
  SELECT department, employees, row_number() OVER (ORDER BY employees DESC, department) AS rank
  FROM (SELECT department, CAST(count(*) AS BIGINT) AS employees FROM employees
        WHERE department IS NOT NULL GROUP BY department))
WHERE rank <= 8
"""
