"""DuckDB statements stating what the deterministic modelling-data jobs return."""

_AS_OF = "DATE '2026-04-04'"


def _round(x: str, digits: int) -> str:
    return f"(round_even(({x}) * {10.0 ** digits!r}, 0) / {10.0 ** digits!r} + 0.0)"


_FEATURES_CTE = f"""
dept AS (
  SELECT department, CAST(sum(salary) AS DOUBLE) / count(salary) AS m
  FROM employees WHERE department IS NOT NULL GROUP BY department
),
f0 AS (
  SELECT e.employee_id, e.gender, e.department, e.job_title, e.state, e.city, e.education_level,
         CAST(e.salary AS DOUBLE) AS salary, e.termdate,
         CAST(CASE WHEN e.termdate IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_terminated,
         {_round(f"date_diff('day', e.birthdate, {_AS_OF}) / 365.25", 1)} AS age,
         {_round(f"date_diff('day', e.hiredate, coalesce(e.termdate, {_AS_OF})) / 365.25", 1)} AS length_of_hire,
         CAST(year(e.hiredate) AS INTEGER) AS year_hired,
         CASE WHEN e.state = 'New York' THEN 'HQ' ELSE 'Branch' END AS location,
         CASE WHEN e.salary IS NOT NULL AND d.m IS NOT NULL AND d.m <> 0
              THEN {_round("CAST(e.salary AS DOUBLE) / d.m", 2)} END AS salary_vs_dept_avg
  FROM employees e LEFT JOIN dept d ON d.department = e.department
),
feat AS (
  SELECT employee_id, gender, department, job_title, state, city, education_level, salary, termdate,
         is_terminated, age, length_of_hire, year_hired, location,
         CASE WHEN age >= 0 AND age < 25 THEN '<25' WHEN age >= 25 AND age < 35 THEN '25-34'
              WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54'
              WHEN age >= 55 AND age < 120 THEN '55+' END AS age_group,
         salary_vs_dept_avg,
         CAST(CASE WHEN length_of_hire < 2 THEN 1 ELSE 0 END AS INTEGER) AS short_tenure,
         CAST(CASE WHEN length_of_hire > 10 THEN 1 ELSE 0 END AS INTEGER) AS senior_tenure
  FROM f0
)
"""

ATTRITION_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM feat"

CLASS_BALANCE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT CAST(count(*) AS BIGINT) AS employees,
       CAST(count(*) FILTER (WHERE is_terminated = 1) AS BIGINT) AS leavers,
       CAST(count(*) FILTER (WHERE is_terminated = 0) AS BIGINT) AS active,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_terminated = 1) / count(*) END AS attrition_rate
FROM feat
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT is_terminated, CAST(count(*) AS BIGINT) AS rows,
       (SELECT count(*) FROM feat) / (2.0 * count(*)) AS weight
FROM feat GROUP BY is_terminated
"""

_NUMERIC = ("age", "salary", "length_of_hire", "year_hired", "salary_vs_dept_avg", "short_tenure", "senior_tenure")
_CATEGORICAL = ("gender", "department", "job_title", "state", "city", "education_level", "location")

IMPUTE_MEDIAN_SQL = f"WITH {_FEATURES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, median(CAST({c} AS DOUBLE)) AS median, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing FROM feat" for c in _NUMERIC)

_MEDIANS = ", ".join(f"median(CAST({c} AS DOUBLE)) AS m_{c}" for c in _NUMERIC)
_FILLED = ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.m_{c}) AS {c}" for c in _NUMERIC)

_STATS_CTE = f"""
{_FEATURES_CTE},
m AS (SELECT {_MEDIANS} FROM feat),
filled AS (SELECT f.employee_id, {_FILLED} FROM feat f, m),
st AS (SELECT {", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in _NUMERIC)} FROM filled)
"""

STANDARDIZE_SQL = f"WITH {_STATS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, a_{c} AS mean, CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1.0 ELSE s_{c} END AS scale "
    f"FROM st" for c in _NUMERIC)

_CODES_CTE = f"""
vals AS (
  {" UNION ".join(f"SELECT DISTINCT '{c}' AS feature, coalesce({c}, 'Unknown') AS value FROM feat" for c in _CATEGORICAL)}
),
codes AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
  FROM vals
)
"""

ORDINAL_ENCODE_SQL = f"WITH {_FEATURES_CTE}, {_CODES_CTE} SELECT * FROM codes"

ASSEMBLE_FEATURES_SQL = f"""
WITH {_STATS_CTE}, {_CODES_CTE}
SELECT f.employee_id,
  {", ".join(f"(fl.{c} - st.a_{c}) / CASE WHEN st.s_{c} = 0 OR st.s_{c} IS NULL THEN 1.0 ELSE st.s_{c} END AS {c}" for c in _NUMERIC)},
  {", ".join(f"CAST(c_{c}.code AS DOUBLE) AS {c}" for c in _CATEGORICAL)}
FROM feat f JOIN filled fl ON fl.employee_id = f.employee_id, st
{" ".join(f"LEFT JOIN codes c_{c} ON c_{c}.feature = '{c}' AND c_{c}.value = coalesce(f.{c}, 'Unknown')" for c in _CATEGORICAL)}
"""


def _attrition_by(group: str) -> str:
    return f"""
WITH {_FEATURES_CTE}
SELECT {group}, CAST(count(*) AS BIGINT) AS employees,
       CAST(count(*) FILTER (WHERE is_terminated = 1) AS BIGINT) AS leavers,
       count(*) FILTER (WHERE is_terminated = 1) / count(*) AS attrition_rate
FROM feat WHERE {group} IS NOT NULL GROUP BY {group}
"""


ATTRITION_BY_AGE_GROUP_SQL = _attrition_by("age_group")
DEPARTMENT_ATTRITION_SQL = _attrition_by("department")
