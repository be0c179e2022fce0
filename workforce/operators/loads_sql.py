"""DuckDB statements stating what the load and integrity jobs return."""

_TRIM = "regexp_replace(employee_id, '^\\s+|\\s+$', '', 'g')"


def _date(c: str) -> str:
    t = f"trim({c})"
    return (f"coalesce(CAST(try_strptime({t}, '%Y-%m-%d') AS DATE), CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE), "
            f"CAST(try_strptime({t}, '%m/%d/%Y') AS DATE))")


_TYPED_FEED = f"""
SELECT {_TRIM} AS employee_id, first_name, last_name, gender,
       {_date('birthdate')} AS birthdate, {_date('hiredate')} AS hiredate, {_date('termdate')} AS termdate,
       department, job_title, state, city, education_level,
       TRY_CAST(replace(salary, ',', '') AS DECIMAL(12,2)) AS salary, extracted_at, source_file,
       salary AS salary_text, termdate AS termdate_text
FROM employee_feed
WHERE {_TRIM} IS NOT NULL AND {_TRIM} <> ''
"""

_COLS = ("employee_id, first_name, last_name, gender, birthdate, hiredate, termdate, department, job_title, "
         "state, city, education_level, salary")

MIGRATE_EMPLOYEES_SQL = f"SELECT {_COLS} FROM ({_TYPED_FEED})"

APPEND_LOAD_SQL = f"SELECT {_COLS} FROM employees UNION ALL SELECT {_COLS} FROM ({_TYPED_FEED})"

INSERT_IGNORE_SQL = f"""
WITH f AS ({_TYPED_FEED}),
n AS (SELECT * FROM f WHERE employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at,
    first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, birthdate NULLS LAST, hiredate NULLS LAST,
    termdate NULLS LAST, department NULLS LAST, job_title NULLS LAST, state NULLS LAST, city NULLS LAST,
    education_level NULLS LAST, salary NULLS LAST) AS rn
  FROM n
)
SELECT {_COLS} FROM employees UNION ALL SELECT {_COLS} FROM r WHERE rn = 1
"""

PURGE_ORPHAN_REVIEWS_SQL = """
SELECT * FROM performance_ratings r WHERE EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id)
"""

PURGE_ORPHAN_RISK_SQL = """
SELECT * FROM attrition_risk r WHERE EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id)
"""


def _dups(table, pk):
    return (f"SELECT '{table}' AS table_name, '{pk}' AS column_name, 'duplicate_key' AS violation, "
            f"CAST({pk} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows FROM {table} "
            f"WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1")


def _nulls(table, pk, col):
    return (f"SELECT '{table}', '{col}', 'null_required', CAST({pk} AS VARCHAR), CAST(count(*) AS BIGINT) "
            f"FROM {table} WHERE {col} IS NULL GROUP BY CAST({pk} AS VARCHAR)")


def _orphans(table):
    return (f"SELECT '{table}', 'employee_id', 'orphan', employee_id, CAST(count(*) AS BIGINT) FROM {table} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id) GROUP BY employee_id")


INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join([
    _dups("employees", "employee_id"),
    _nulls("employees", "employee_id", "first_name"),
    _nulls("employees", "employee_id", "last_name"),
    _nulls("employees", "employee_id", "hiredate"),
    _dups("performance_ratings", "id"),
    _nulls("performance_ratings", "id", "employee_id"),
    _nulls("performance_ratings", "id", "review_date"),
    _nulls("performance_ratings", "id", "performance"),
    _dups("salary_benchmarks", "id"),
    _nulls("salary_benchmarks", "id", "job_title"),
    _nulls("salary_benchmarks", "id", "as_of_date"),
    _dups("attrition_risk", "employee_id"),
    _nulls("attrition_risk", "employee_id", "risk_score"),
    _nulls("attrition_risk", "employee_id", "risk_label"),
    _orphans("performance_ratings"),
    _orphans("attrition_risk"),
])

_TRACKED = ("salary", "termdate", "department", "job_title", "state")

# Text that gives no value is no change.
_READABLE = {c: f" AND (f.{c} IS NOT NULL OR trim(coalesce(f.{c}_text, ''), ' \t\n\r') = '')" for c in ("salary", "termdate")}

EXTRACT_CHANGES_SQL = f"""
WITH f AS ({_TYPED_FEED}),
j AS (
  SELECT f.employee_id, f.source_file, f.extracted_at,
         {", ".join(f"e.{c} AS stored_{c}, f.{c} AS new_{c}" for c in _TRACKED)},
         concat_ws(',', {", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM e.{c}{_READABLE.get(c, '')} THEN '{c}' END" for c in _TRACKED)})
           AS changed_columns
  FROM f JOIN employees e ON e.employee_id = f.employee_id
)
SELECT * FROM j WHERE changed_columns <> ''
"""
