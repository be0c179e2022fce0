"""DuckDB statements stating what the compensation jobs return.

Each constant is a self-contained query over the stored tables registered as
views under their own names; the tests compare the Spark jobs with them.
"""

# Trim of leading and trailing white space, then lower case: the title key.
_TITLE_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

WAGE_JSON_FLATTEN_SQL = """
WITH parsed AS (
  SELECT response_id, requested_at, request_year, CAST(payload AS JSON) AS j
  FROM wage_responses
  WHERE json_valid(payload)
), ok AS (
  SELECT * FROM parsed WHERE (j ->> '$.status') = 'REQUEST_SUCCEEDED'
), elems AS (
  SELECT response_id, requested_at, request_year, i,
         json_extract(j, '$.Results.series[' || i || ']') AS e
  FROM ok, range(0, CAST(coalesce(json_array_length(j, '$.Results.series'), 0) AS BIGINT)) AS t(i)
), keyed AS (
  SELECT *, e ->> '$.seriesID' AS series_id,
         row_number() OVER (PARTITION BY response_id, e ->> '$.seriesID' ORDER BY i DESC) AS rn
  FROM elems
)
SELECT response_id, requested_at, request_year, series_id,
       CASE WHEN (e ->> '$.data[0].value') IS NULL THEN 0.0
            ELSE TRY_CAST(replace(e ->> '$.data[0].value', ',', '') AS DOUBLE) END AS wage
FROM keyed
WHERE rn = 1 AND coalesce(json_array_length(e, '$.data'), 0) > 0
"""

TITLE_QUARTILES_SQL = """
SELECT job_title, count(salary) AS salary_count,
       round_even(quantile_cont(CAST(salary AS DOUBLE), 0.25), 0) + 0.0 AS p25,
       round_even(quantile_cont(CAST(salary AS DOUBLE), 0.50), 0) + 0.0 AS p50,
       round_even(quantile_cont(CAST(salary AS DOUBLE), 0.75), 0) + 0.0 AS p75
FROM employees
WHERE job_title IS NOT NULL AND salary IS NOT NULL
GROUP BY job_title
HAVING count(salary) >= 3
"""

_BENCHMARKS_CTE = f"""
wages AS ({WAGE_JSON_FLATTEN_SQL}),
latest AS (
  SELECT series_id, wage FROM (
    SELECT series_id, wage,
           row_number() OVER (PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM wages) WHERE rn = 1
),
market AS (
  SELECT s.job_title, l.wage FROM wage_series s JOIN latest l ON s.series_id = l.series_id WHERE l.wage > 0
),
stats AS (
  SELECT job_title, count(salary) AS n,
         quantile_cont(CAST(salary AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(salary AS DOUBLE), 0.50) AS q2,
         quantile_cont(CAST(salary AS DOUBLE), 0.75) AS q3
  FROM employees WHERE job_title IS NOT NULL GROUP BY job_title
),
bench AS (
  SELECT s.job_title,
    CASE WHEN m.wage IS NOT NULL THEN round_even(m.wage * 0.70, 0)
         WHEN p.job_title IS NOT NULL THEN CAST(p.band_low AS DOUBLE)
         ELSE round_even(s.q1, 0) END + 0.0 AS benchmark_low,
    CASE WHEN m.wage IS NOT NULL THEN round_even(m.wage, 0)
         WHEN p.job_title IS NOT NULL THEN CAST(p.band_mid AS DOUBLE)
         ELSE round_even(s.q2, 0) END + 0.0 AS benchmark_mid,
    CASE WHEN m.wage IS NOT NULL THEN round_even(m.wage * 1.40, 0)
         WHEN p.job_title IS NOT NULL THEN CAST(p.band_high AS DOUBLE)
         ELSE round_even(s.q3, 0) END + 0.0 AS benchmark_high,
    CASE WHEN m.wage IS NOT NULL THEN 'BLS OES'
         WHEN p.job_title IS NOT NULL THEN 'static'
         WHEN s.n >= 3 THEN 'internal_quartiles' END AS source,
    DATE '2026-04-04' AS as_of_date
  FROM stats s
  LEFT JOIN market m ON s.job_title = m.job_title
  LEFT JOIN pay_bands p ON s.job_title = p.job_title
)
"""

BUILD_SALARY_BENCHMARKS_SQL = f"""
WITH {_BENCHMARKS_CTE}
SELECT * FROM bench WHERE source IS NOT NULL
"""

_COMPARISON_CTE = f"""
{_BENCHMARKS_CTE},
keyed AS (
  SELECT * FROM (
    SELECT {_TITLE_KEY.format(c='job_title')} AS k, benchmark_low, benchmark_mid, benchmark_high, source,
           row_number() OVER (PARTITION BY {_TITLE_KEY.format(c='job_title')}
             ORDER BY CASE source WHEN 'BLS OES' THEN 0 WHEN 'static' THEN 1
                                  WHEN 'internal_quartiles' THEN 2 ELSE 3 END, job_title) AS rn
    FROM bench WHERE source IS NOT NULL) WHERE rn = 1
),
cmp0 AS (
  SELECT e.employee_id, e.first_name, e.last_name, e.department, e.job_title, e.state, e.city, e.salary,
         b.benchmark_low, b.benchmark_mid, b.benchmark_high,
         CASE WHEN e.salary IS NOT NULL AND b.benchmark_mid IS NOT NULL AND b.benchmark_mid <> 0
              THEN round_even((CAST(e.salary AS DOUBLE) - b.benchmark_mid) / b.benchmark_mid * 100.0 * 10.0, 0)
                   / 10.0 + 0.0 END AS salary_vs_market_pct,
         b.source
  FROM employees e LEFT JOIN keyed b ON {_TITLE_KEY.format(c='e.job_title')} = b.k
),
cmp AS (
  SELECT employee_id, first_name, last_name, department, job_title, state, city, salary,
         benchmark_low, benchmark_mid, benchmark_high, salary_vs_market_pct,
         CASE WHEN salary_vs_market_pct IS NULL THEN 'Unknown'
              WHEN salary_vs_market_pct < -10 THEN 'Below Market'
              WHEN salary_vs_market_pct > 10 THEN 'Above Market'
              ELSE 'At Market' END AS salary_band,
         source
  FROM cmp0
)
"""

SALARY_COMPARISON_SQL = f"WITH {_COMPARISON_CTE} SELECT * FROM cmp"

SALARY_BAND_COUNTS_SQL = f"""
WITH {_COMPARISON_CTE},
bands(salary_band) AS (VALUES ('Below Market'), ('At Market'), ('Above Market'), ('Unknown'))
SELECT b.salary_band, CAST(count(c.employee_id) AS BIGINT) AS employees
FROM bands b LEFT JOIN cmp c ON c.salary_band = b.salary_band
GROUP BY b.salary_band
"""

MEAN_MARKET_GAP_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT CAST(sum(CAST(round_even(salary_vs_market_pct * 10.0, 0) AS BIGINT)) AS DOUBLE)
         / (count(salary_vs_market_pct) * 10.0) AS mean_gap_pct,
       CAST(count(salary_vs_market_pct) AS BIGINT) AS employees_with_gap
FROM cmp
"""

ROLE_VS_MARKET_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT job_title, CAST(count(*) AS BIGINT) AS employees, CAST(sum(salary) AS DOUBLE) / count(salary) AS avg_salary,
       avg(benchmark_mid) AS avg_benchmark_mid
FROM cmp WHERE job_title IS NOT NULL GROUP BY job_title
"""

DEPARTMENT_BAND_MATRIX_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT department,
       CAST(count(*) FILTER (WHERE salary_band = 'Below Market') AS BIGINT) AS below_market,
       CAST(count(*) FILTER (WHERE salary_band = 'At Market') AS BIGINT) AS at_market,
       CAST(count(*) FILTER (WHERE salary_band = 'Above Market') AS BIGINT) AS above_market,
       CAST(count(*) FILTER (WHERE salary_band = 'Unknown') AS BIGINT) AS unknown
FROM cmp WHERE department IS NOT NULL GROUP BY department
"""

GAP_BY_ROLE_SQL = f"""
WITH {_COMPARISON_CTE},
m AS (
  SELECT job_title, CAST(sum(CAST(round_even(salary_vs_market_pct * 10.0, 0) AS BIGINT)) AS DOUBLE)
         / (count(salary_vs_market_pct) * 10.0) AS mean_gap FROM cmp
  WHERE job_title IS NOT NULL AND salary_vs_market_pct IS NOT NULL GROUP BY job_title
)
SELECT CAST(rank AS INTEGER) AS rank, job_title, round_even(mean_gap * 10.0, 0) / 10.0 + 0.0 AS avg_gap_pct
FROM (SELECT *, row_number() OVER (ORDER BY mean_gap, job_title) AS rank FROM m)
WHERE rank <= 10
"""

MOST_BELOW_MARKET_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT CAST(rank AS INTEGER) AS rank, employee_id, first_name, last_name, job_title, salary, benchmark_mid,
       salary_vs_market_pct, salary_band
FROM (SELECT *, row_number() OVER (ORDER BY salary_vs_market_pct ASC NULLS LAST, employee_id) AS rank FROM cmp)
WHERE rank <= 20
"""

DISPLAY_COLUMNS_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT employee_id,
  CASE WHEN salary IS NULL THEN 'N/A'
       ELSE (CASE WHEN round_even(salary, 0) < 0 THEN '-' ELSE '' END) || '$' ||
            format('{{:,}}', CAST(abs(round_even(salary, 0)) AS BIGINT)) END AS salary_display,
  CASE WHEN benchmark_mid IS NULL THEN 'N/A'
       ELSE (CASE WHEN round_even(benchmark_mid, 0) < 0 THEN '-' ELSE '' END) || '$' ||
            format('{{:,}}', CAST(abs(round_even(benchmark_mid, 0)) AS BIGINT)) END AS market_mid_display,
  CASE WHEN salary_vs_market_pct IS NULL THEN 'N/A'
       ELSE (CASE WHEN salary_vs_market_pct >= 0 THEN '+' ELSE '' END) || printf('%.1f', salary_vs_market_pct) || '%'
  END AS gap_display
FROM cmp
"""

BENCHMARK_WRITE_BACK_SQL = f"""
WITH {_BENCHMARKS_CTE}
SELECT CAST((SELECT coalesce(max(id), 0) FROM salary_benchmarks) + row_number() OVER (ORDER BY job_title) AS BIGINT) AS id,
       job_title, CAST(NULL AS VARCHAR) AS state,
       CAST(benchmark_low AS DECIMAL(12,2)) AS benchmark_low, CAST(benchmark_mid AS DECIMAL(12,2)) AS benchmark_mid,
       CAST(benchmark_high AS DECIMAL(12,2)) AS benchmark_high, source, as_of_date
FROM bench WHERE source IS NOT NULL
"""

SALARY_RANGE_POSITION_SQL = f"""
WITH {_COMPARISON_CTE}
SELECT employee_id, job_title, salary, benchmark_low, benchmark_high,
       CASE WHEN salary IS NULL OR benchmark_low IS NULL OR benchmark_high IS NULL THEN 'Unknown'
            WHEN CAST(salary AS DOUBLE) < benchmark_low THEN 'Below Range'
            WHEN CAST(salary AS DOUBLE) > benchmark_high THEN 'Above Range'
            ELSE 'Within Range' END AS range_position,
       CASE WHEN salary IS NOT NULL AND benchmark_low IS NOT NULL AND benchmark_high IS NOT NULL
                 AND benchmark_high > benchmark_low
            THEN round_even((CAST(salary AS DOUBLE) - benchmark_low) / (benchmark_high - benchmark_low) * 100.0 * 10.0, 0)
                 / 10.0 + 0.0 END AS range_pct
FROM cmp
"""
