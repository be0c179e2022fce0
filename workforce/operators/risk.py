"""Marts over stored attrition risk scores and how well they separate leavers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.numeric import round_decimal_even
from workforce.functions.text import full_name
from workforce.operators.ranking import global_rank, top_n

TIERS = ("High", "Medium", "Low")
DECISION_THRESHOLD = 0.5


def risk_tier_counts(risk: DataFrame) -> DataFrame:
    lab = F.col("risk_label")
    return risk.agg(*[F.count_if(lab == t).alias(t.lower()) for t in TIERS], F.count(F.lit(1)).alias("scored"))


def risk_by_model_version(risk: DataFrame) -> DataFrame:
    """Stored scores per model version (null versions as their own row): count,
    exact mean score to 4 decimals (halves to even), and rows per tier."""
    lab = F.col("risk_label")
    agg = risk.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("scored"), (F.sum("risk_score") / F.count("risk_score")).alias("_mean"),
        *[F.count_if(lab == t).alias(t.lower()) for t in TIERS])
    return agg.select("model_version", "scored", round_decimal_even(F.col("_mean"), 4).alias("avg_risk_score"),
                      *[t.lower() for t in TIERS])


def top_factor_counts(risk: DataFrame) -> DataFrame:
    return (risk.where(F.col("top_factor_1").isNotNull()).groupBy("top_factor_1")
            .agg(F.count(F.lit(1)).alias("employees")))


def _with_employee(risk: DataFrame, employees: DataFrame) -> DataFrame:
    emp = employees.select("employee_id", "first_name", "last_name", "department", "job_title")
    return risk.join(emp, "employee_id", "left")


def risk_ranking(risk: DataFrame, employees: DataFrame, high_only: bool = False) -> DataFrame:
    """Every stored score ranked from highest to lowest (ties by employee id)."""
    r = risk.where(F.col("risk_label") == "High") if high_only else risk
    joined = _with_employee(r.select("employee_id", "risk_score", "risk_label"), employees)
    ranked = global_rank(joined, [F.col("risk_score").desc(), F.col("employee_id").asc()])
    return ranked.select("rank", "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                         "department", "risk_score", "risk_label")


def top_risk(risk: DataFrame, employees: DataFrame, n: int = 20) -> DataFrame:
    joined = _with_employee(risk.select("employee_id", "risk_score", "risk_label", "top_factor_1"), employees)
    top = top_n(joined, n, [F.col("risk_score").desc(), F.col("employee_id").asc()])
    return top.select(F.col("rank").cast("int"), "employee_id", "first_name", "last_name", "department", "job_title",
                      "risk_score", "risk_label", "top_factor_1")


def risk_by_department(risk: DataFrame, employees: DataFrame, n: int = 8) -> DataFrame:
    joined = _with_employee(risk.select("employee_id", "risk_score"), employees)
    means = (joined.where(F.col("department").isNotNull()).groupBy("department")
             .agg((F.sum("risk_score") / F.count("risk_score")).alias("_mean")))
    top = top_n(means, n, [F.col("_mean").desc(), F.col("department").asc()])
    return top.select(F.col("rank").cast("int"), "department", round_decimal_even(F.col("_mean"), 4).alias("avg_risk_score"))


def _labelled(risk: DataFrame, employees: DataFrame) -> DataFrame:
    """Stored scores of known employees with label 1 for leavers."""
    emp = employees.select("employee_id", F.col("termdate").isNotNull().cast("int").alias("label"))
    return risk.select("employee_id", "risk_score").join(emp, "employee_id", "inner")


def roc_auc(risk: DataFrame, employees: DataFrame) -> DataFrame:
    """Probability that a random leaver outscores a random stayer, ties half.

    Rows are first counted per distinct score.  Scores are 4-decimal amounts,
    so that table has at most a few thousand rows whatever the row count, and
    the running count of lower-scored stayers is a window over it alone.
    """
    lab = _labelled(risk, employees)
    per_score = lab.groupBy("risk_score").agg(F.count_if(F.col("label") == 1).alias("_l"),
                                              F.count_if(F.col("label") == 0).alias("_s"))
    w = Window.orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_score.withColumn("_s_below", F.coalesce(F.sum("_s").over(w), F.lit(0)))
    agg = cum.agg(F.sum(F.col("_l") * (F.col("_s_below") + F.col("_s") * 0.5)).alias("_wins"),
                  F.sum("_l").alias("leavers"), F.sum("_s").alias("stayers"))
    leavers = F.coalesce(F.col("leavers"), F.lit(0)).cast("bigint")
    stayers = F.coalesce(F.col("stayers"), F.lit(0)).cast("bigint")
    auc = F.when((leavers > 0) & (stayers > 0), F.col("_wins") / (leavers * stayers))
    return agg.select(auc.cast("double").alias("auc"), leavers.alias("leavers"), stayers.alias("stayers"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(risk: DataFrame, employees: DataFrame,
                          threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    lab = _labelled(risk, employees)
    pred = (F.col("risk_score") >= F.lit(threshold)).cast("int")
    y = F.col("label")
    c = lab.agg(F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
                F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if((y == 1) & (pred == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("acc"))
    m = m.withColumn("f0", _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))).withColumn(
        "f1", _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))).withColumn(
        "n", F.col("s0") + F.col("s1"))
    w0, w1 = _ratio(F.col("s0"), F.col("n")), _ratio(F.col("s1"), F.col("n"))

    def row(cls, p, r, f, s):
        return F.struct(F.lit(cls).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("p0") * w0 + F.col("p1") * w1, F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")))
    return m.select(F.inline(rows))
