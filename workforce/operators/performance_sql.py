"""DuckDB statements stating what the performance jobs return."""

_LABEL_SCORE = (
    "CASE performance WHEN 'Excellent' THEN 5 WHEN 'Outstanding' THEN 5 WHEN 'Exceeds Expectations' THEN 5 "
    "WHEN 'Good' THEN 4 WHEN 'Satisfactory' THEN 3 WHEN 'Meets Expectations' THEN 3 "
    "WHEN 'Needs Improvement' THEN 2 WHEN 'Below Expectations' THEN 2 WHEN 'Poor' THEN 1 END"
)

_ORDERED_CTE = f"""
dated AS (SELECT * FROM performance_ratings WHERE review_date IS NOT NULL),
flag AS (SELECT count(score) > 0 AS any_score FROM dated),
res AS (
  SELECT d.id, d.employee_id, d.review_date, year(d.review_date) AS review_year, d.performance,
         coalesce(d.score, CAST({_LABEL_SCORE} AS DECIMAL(4,2)),
                  CASE WHEN NOT f.any_score THEN CAST(3 AS DECIMAL(4,2)) END) AS score
  FROM dated d, flag f
),
o AS (
  SELECT *,
         lag(score) OVER (PARTITION BY employee_id ORDER BY review_date, id) AS prev,
         row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, id DESC) AS rn_desc,
         count(*) OVER (PARTITION BY employee_id) AS n
  FROM res
),
od AS (
  SELECT *, CASE WHEN score IS NOT NULL AND prev IS NOT NULL THEN CAST(score - prev AS DOUBLE) END AS delta FROM o
)
"""

_TRENDS_CTE = f"""
{_ORDERED_CTE},
trends AS (
  SELECT od.id, od.employee_id, e.first_name, e.last_name, e.department, e.job_title, e.state,
         od.review_date, CAST(od.review_year AS INTEGER) AS review_year, od.performance,
         CAST(od.score AS DOUBLE) AS score, od.delta AS yoy_delta
  FROM od LEFT JOIN employees e ON e.employee_id = od.employee_id
)
"""

PERFORMANCE_TRENDS_SQL = f"WITH {_TRENDS_CTE} SELECT * FROM trends"

# Mean of 2-decimal values rounded half to even to 2 decimals, exactly:
# integer cents, quotient and remainder.
def _mean_cents_even(total: str, count: str) -> str:
    q = f"({total} // {count})"
    r = f"({total} % {count})"
    return (f"CASE WHEN {count} > 0 THEN CAST({q} + CASE WHEN 2 * {r} > {count} OR "
            f"(2 * {r} = {count} AND {q} % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END")


_SUMMARY_CTE = f"""
{_ORDERED_CTE},
agg AS (
  SELECT employee_id, CAST(count(*) AS BIGINT) AS review_count,
         CAST(sum(CAST(score * 100 AS BIGINT)) AS BIGINT) AS s100, count(score) AS c,
         max(performance) FILTER (WHERE rn_desc = 1) AS latest_performance,
         max(score) FILTER (WHERE rn_desc = 1) AS latest,
         max(delta) FILTER (WHERE rn_desc = 1) AS latest_delta,
         max(score) FILTER (WHERE rn_desc = least(n, 3)) AS first_k,
         count(*) FILTER (WHERE rn_desc <= 3 AND score IS NULL) AS nulls_k,
         min(rn_desc) FILTER (WHERE NOT coalesce(score >= 4, false)) AS break_high,
         min(rn_desc) FILTER (WHERE NOT coalesce(score <= 2, false)) AS break_low,
         min(review_year) AS first_review_year, max(review_year) AS latest_review_year
  FROM od GROUP BY employee_id
),
summ AS (
  SELECT a.employee_id, e.first_name, e.last_name, e.department, e.job_title, e.state,
         a.latest_performance, CAST(a.latest AS DOUBLE) AS latest_score,
         {_mean_cents_even('a.s100', 'a.c')} AS avg_score,
         CASE WHEN a.review_count = 1 THEN 'Stable'
              WHEN a.nulls_k > 0 THEN 'Stable'
              WHEN a.latest - a.first_k > 0.15 * (least(a.review_count, 3) - 1) THEN 'Improving'
              WHEN a.latest - a.first_k < -0.15 * (least(a.review_count, 3) - 1) THEN 'Declining'
              ELSE 'Stable' END AS trend_direction,
         CASE WHEN a.review_count = 1 THEN 0.0
              WHEN a.nulls_k > 0 THEN NULL
              ELSE CAST(a.latest - a.first_k AS DOUBLE) / (least(a.review_count, 3) - 1) + 0.0 END AS trend_slope,
         CASE WHEN a.review_count = 1 THEN 0.0 ELSE a.latest_delta END AS yoy_delta_latest,
         CAST(coalesce(a.break_high - 1, a.review_count) AS INTEGER) AS high_performer_streak,
         coalesce(a.break_low - 1, a.review_count) >= 2 AS at_risk_flag,
         a.review_count, CAST(a.first_review_year AS INTEGER) AS first_review_year,
         CAST(a.latest_review_year AS INTEGER) AS latest_review_year
  FROM agg a LEFT JOIN employees e ON e.employee_id = a.employee_id
)
"""

PERFORMANCE_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summ"

SCORE_BY_YEAR_SQL = f"""
WITH {_TRENDS_CTE}
SELECT review_year, {_mean_cents_even('s100', 'c')} AS avg_score, reviews FROM (
  SELECT review_year, CAST(sum(CAST(round(score * 100) AS BIGINT)) AS BIGINT) AS s100, count(score) AS c,
         CAST(count(*) AS BIGINT) AS reviews
  FROM trends GROUP BY review_year)
"""

EMPLOYEE_YEAR_SCORES_SQL = f"""
WITH {_TRENDS_CTE}
SELECT employee_id, review_year, avg(CAST(round(score * 100) AS BIGINT)) / 100.0 AS avg_score,
       CAST(count(*) AS BIGINT) AS reviews
FROM trends GROUP BY employee_id, review_year
"""

TREND_KPIS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT CAST(count(*) FILTER (WHERE trend_direction = 'Improving') AS BIGINT) AS improving,
       CAST(count(*) FILTER (WHERE trend_direction = 'Declining') AS BIGINT) AS declining,
       CAST(count(*) FILTER (WHERE trend_direction = 'Stable') AS BIGINT) AS stable,
       CAST(count(*) FILTER (WHERE at_risk_flag) AS BIGINT) AS at_risk,
       CAST(count(*) FILTER (WHERE high_performer_streak >= 3) AS BIGINT) AS top_performers,
       CAST(count(*) AS BIGINT) AS employees
FROM summ
"""

DECLINING_PERFORMERS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT CAST(rank AS INTEGER) AS rank, employee_id, first_name, last_name, department, latest_score, avg_score,
       trend_direction, yoy_delta_latest, at_risk_flag
FROM (SELECT *, row_number() OVER (ORDER BY employee_id) AS rank FROM summ WHERE trend_direction = 'Declining')
WHERE rank <= 20
"""

TOP_STREAK_PERFORMERS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY high_performer_streak DESC, employee_id) AS BIGINT) AS rank,
       employee_id, first_name || ' ' || last_name AS full_name, high_performer_streak
FROM summ
"""

AT_RISK_PERFORMERS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT employee_id, first_name || ' ' || last_name AS full_name, department, latest_score, trend_direction
FROM summ WHERE at_risk_flag
"""

SCORE_LABELS_SQL = """
SELECT id, score,
       CASE WHEN score = 1 THEN 'Poor' WHEN score = 2 THEN 'Needs Improvement' WHEN score = 3 THEN 'Satisfactory'
            WHEN score = 4 THEN 'Good' WHEN score = 5 THEN 'Excellent' ELSE 'Good' END AS score_label
FROM performance_ratings WHERE score IS NOT NULL
"""

REVIEWS_WITH_EMPLOYEES_SQL = """
SELECT r.id, r.employee_id, e.first_name, e.last_name, e.department, e.job_title, e.state,
       r.review_date, r.performance, r.score
FROM performance_ratings r JOIN employees e ON e.employee_id = r.employee_id
"""
