"""DuckDB statements stating what the planning and history jobs return."""

from workforce.operators.attrition_sql import _FEATURES_CTE
from workforce.operators.compensation_sql import _COMPARISON_CTE
from workforce.operators.loads_sql import _COLS, _TYPED_FEED

_TODAY = "DATE '2026-04-04'"

EXPECTED_LEAVERS_SQL = f"""
WITH served AS (
  SELECT department, coalesce(termdate <= {_TODAY}, false) AS gone,
         date_diff('day', hiredate, CASE WHEN coalesce(termdate <= {_TODAY}, false) THEN termdate ELSE {_TODAY} END) AS d
  FROM employees WHERE department IS NOT NULL
),
days AS (SELECT department, d, count(*) AS n, count(*) FILTER (gone) AS leavers FROM served WHERE d >= 0 GROUP BY department, d),
risk AS (SELECT department, d, leavers, sum(n) OVER (PARTITION BY department ORDER BY d DESC) AS staying FROM days),
staff AS (
  SELECT row_number() OVER () AS person, department, termdate, date_diff('day', hiredate, {_TODAY}) AS t FROM employees
  WHERE hiredate <= {_TODAY} AND (termdate IS NULL OR termdate > {_TODAY}) AND department IS NOT NULL
),
months AS (SELECT CAST({_TODAY} + to_months(CAST(k AS INTEGER)) AS DATE) AS by_date FROM range(1, 13) r(k)),
chance AS (
  SELECT s.person, s.department, m.by_date,
         CASE WHEN s.termdate IS NULL THEN 1 - coalesce(product(1 - r.leavers / r.staying), 1)
              WHEN s.termdate <= m.by_date THEN 1 ELSE 0 END AS leaving
  FROM staff s CROSS JOIN months m
  LEFT JOIN risk r ON r.department = s.department AND r.leavers > 0 AND r.d > s.t AND r.d <= s.t + date_diff('day', {_TODAY}, m.by_date)
  GROUP BY s.person, s.department, s.termdate, m.by_date
)
SELECT department, by_date, count(*) AS headcount, sum(leaving) AS expected_leavers FROM chance GROUP BY department, by_date
"""

RAISE_PLAN_SQL = f"""
WITH {_COMPARISON_CTE},
paid AS (
  SELECT employee_id, department, job_title, salary, benchmark_mid, CAST(salary AS DOUBLE) / benchmark_mid AS q FROM cmp
  WHERE salary > 0 AND benchmark_mid > 0 AND employee_id IN (SELECT employee_id FROM employees WHERE termdate IS NULL)
),
budget AS (SELECT 0.01 * CAST(sum(salary) AS DOUBLE) AS b FROM paid),
lifted AS (SELECT q, CAST(sum(salary) OVER (ORDER BY q) AS DOUBLE) AS s, sum(benchmark_mid) OVER (ORDER BY q) AS m FROM paid),
ratio AS (SELECT (b + s) / m AS target_ratio FROM lifted, budget WHERE q * m - s <= b ORDER BY q DESC LIMIT 1)
SELECT employee_id, department, job_title, salary, benchmark_mid, target_ratio,
       greatest(CAST(salary AS DOUBLE), target_ratio * benchmark_mid) AS new_salary
FROM paid, ratio
"""


def _hidden(level: int, *shown: str) -> str:
    """Who is left after the level before, counted by what this level shows."""
    return f"l{level} AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(shown) or '1'}) AS n{level} FROM l{level - 1} WHERE n{level - 1} < 5)"


PUBLIC_EXTRACT_SQL = f"""
WITH {_COMPARISON_CTE}, {_FEATURES_CTE},
l0 AS (
  SELECT f.department, f.state, f.gender, f.age_group, f.is_terminated, c.salary_band,
         count(*) OVER (PARTITION BY f.department, f.state, f.gender, f.age_group) AS n0
  FROM feat f JOIN cmp c USING (employee_id)
),
{_hidden(1, 'department', 'gender', 'age_group')},
{_hidden(2, 'department', 'gender')},
{_hidden(3, 'department')},
{_hidden(4)}
SELECT department, state, gender, age_group, is_terminated, salary_band FROM l0 WHERE n0 >= 5
UNION ALL SELECT department, '*', gender, age_group, is_terminated, salary_band FROM l1 WHERE n1 >= 5
UNION ALL SELECT department, '*', gender, '*', is_terminated, salary_band FROM l2 WHERE n2 >= 5
UNION ALL SELECT department, '*', '*', '*', is_terminated, salary_band FROM l3 WHERE n3 >= 5
UNION ALL SELECT '*', '*', '*', '*', is_terminated, salary_band FROM l4 WHERE n4 >= 5
"""

_RECORD = _COLS.split(", ")[1:]
_TYPED = ("birthdate", "hiredate", "termdate", "salary")


def _filled(c: str) -> str:
    given = c if c in _TYPED else f"nullif({c}, '')"
    return f"coalesce(last_value({given} IGNORE NULLS) OVER w, first_value({c}) OVER w) AS {c}"


EMPLOYEE_HISTORY_SQL = f"""
WITH one AS (
  SELECT * FROM ({_TYPED_FEED})
  QUALIFY row_number() OVER (PARTITION BY employee_id, extracted_at ORDER BY {', '.join(f'{c} NULLS LAST' for c in _RECORD)}) = 1
),
filled AS (
  SELECT employee_id, extracted_at, {', '.join(map(_filled, _RECORD))} FROM one
  WINDOW w AS (PARTITION BY employee_id ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
versions AS (
  SELECT * FROM filled WINDOW v AS (PARTITION BY employee_id ORDER BY extracted_at)
  QUALIFY row_number() OVER v = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER v' for c in _RECORD)}
)
SELECT employee_id, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS valid_to, {', '.join(_RECORD)}
FROM versions
"""
