"""DuckDB statements stating what the stored-risk jobs return."""

RISK_TIER_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE risk_label = 'High') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_label = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE risk_label = 'Low') AS BIGINT) AS low,
       CAST(count(*) AS BIGINT) AS scored
FROM attrition_risk
"""

TOP_FACTOR_COUNTS_SQL = """
SELECT top_factor_1, CAST(count(*) AS BIGINT) AS employees
FROM attrition_risk WHERE top_factor_1 IS NOT NULL GROUP BY top_factor_1
"""

RISK_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.risk_score DESC, r.employee_id) AS BIGINT) AS rank,
       r.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.department, r.risk_score, r.risk_label
FROM attrition_risk r LEFT JOIN employees e ON e.employee_id = r.employee_id
"""

TOP_RISK_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.risk_score DESC, r.employee_id) AS INTEGER) AS rank,
         r.employee_id, e.first_name, e.last_name, e.department, e.job_title, r.risk_score, r.risk_label,
         r.top_factor_1
  FROM attrition_risk r LEFT JOIN employees e ON e.employee_id = r.employee_id)
WHERE rank <= 20
"""

# Mean of 4-decimal scores rounded half to even to 4 decimals, exactly.
RISK_BY_DEPARTMENT_SQL = """
WITH m AS (
  SELECT e.department, CAST(sum(CAST(r.risk_score * 10000 AS BIGINT)) AS HUGEINT) AS s, count(r.risk_score) AS c
  FROM attrition_risk r LEFT JOIN employees e ON e.employee_id = r.employee_id
  WHERE e.department IS NOT NULL GROUP BY e.department
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY CAST(s AS DOUBLE) / c DESC, department) AS rank FROM m
)
SELECT CAST(rank AS INTEGER) AS rank, department,
       CAST((s // c) + CASE WHEN 2 * (s % c) > c OR (2 * (s % c) = c AND (s // c) % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 10000.0 AS avg_risk_score
FROM ranked WHERE rank <= 8
"""

_LABELLED = """
lab AS (
  SELECT r.risk_score, CASE WHEN e.termdate IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM attrition_risk r JOIN employees e ON e.employee_id = r.employee_id
)
"""

ROC_AUC_SQL = f"""
WITH {_LABELLED},
pairs AS (
  SELECT
    (SELECT count(*) FROM lab WHERE label = 1) AS l,
    (SELECT count(*) FROM lab WHERE label = 0) AS s
),
ranks AS (
  SELECT label, rank() OVER (ORDER BY risk_score) AS rk,
         count(*) OVER (PARTITION BY risk_score) AS ties
  FROM lab
)
SELECT CASE WHEN p.l > 0 AND p.s > 0 THEN
         (sum(CASE WHEN label = 1 THEN rk + (ties - 1) / 2.0 ELSE 0 END) - p.l * (p.l + 1) / 2.0) / (p.l * p.s)
       END AS auc,
       CAST(p.l AS BIGINT) AS leavers, CAST(p.s AS BIGINT) AS stayers
FROM ranks, pairs p GROUP BY p.l, p.s
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_LABELLED},
c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1 AND risk_score >= 0.5) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND risk_score >= 0.5) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label = 0 AND risk_score < 0.5) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE label = 1 AND risk_score < 0.5) AS DOUBLE) AS fn
  FROM lab
), m AS (
  SELECT *,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    tn + fp AS s0, tp + fn AS s1, tp + fp + tn + fn AS n
  FROM c
), f AS (
  SELECT *,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
    CASE WHEN n > 0 THEN s0 / n ELSE 0 END AS w0, CASE WHEN n > 0 THEN s1 / n ELSE 0 END AS w1
  FROM m
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM f
"""

RISK_BY_MODEL_VERSION_SQL = """
WITH m AS (
  SELECT model_version, CAST(count(*) AS BIGINT) AS scored,
         CAST(sum(CAST(risk_score * 10000 AS BIGINT)) AS HUGEINT) AS s, count(risk_score) AS c,
         CAST(count(*) FILTER (WHERE risk_label = 'High') AS BIGINT) AS high,
         CAST(count(*) FILTER (WHERE risk_label = 'Medium') AS BIGINT) AS medium,
         CAST(count(*) FILTER (WHERE risk_label = 'Low') AS BIGINT) AS low
  FROM attrition_risk GROUP BY model_version
)
SELECT model_version, scored,
       CASE WHEN c > 0 THEN CAST((s // c) + CASE WHEN 2 * (s % c) > c OR (2 * (s % c) = c AND (s // c) % 2 = 1)
                                                THEN 1 ELSE 0 END AS DOUBLE) / 10000.0 END AS avg_risk_score,
       high, medium, low
FROM m
"""
