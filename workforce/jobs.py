"""Runnable jobs: each takes a session and a folder of stored tables.

Every job reads the tables it needs from ``data_dir`` (one Parquet table per
name) and returns a DataFrame.  Rows are never collected here; intermediate
results that are reused (a derived lookup, the ordered review history) are
materialised in the shared checkpoint folder while the plan is built, and
model jobs load the saved model or train it first.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.dates import DEFAULT_AS_OF
from workforce.functions.numeric import round_even
from workforce.operators import attrition as attr
from workforce.operators import compensation as comp
from workforce.operators import backtest, followup, history, loads, models, planning, reasons, roster
from workforce.operators import performance as perf
from workforce.operators import risk as risk_ops
from workforce.plans import dashboard, refresh
from workforce.session import checkpoint_root, scratch_path, shared_root
from workforce.sources.sinks import read_csv, write_csv
from workforce.sources.tables import EMPLOYEE_COLUMNS, Tables, table_path
from workforce.sources.versions import append_table, replace_table, table_folders
from workforce.sources.wages import flatten_wages
from workforce.streaming import review_summary as review_stream


# -- compensation ------------------------------------------------------------

def wage_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual wage per series per successful wage-service response."""
    return flatten_wages(Tables(spark, data_dir).wage_responses)


def title_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact salary quartiles per job title (titles with >= 3 salaries)."""
    return comp.title_quartiles(Tables(spark, data_dir).employees)


def title_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles per job title with a bounded rank error."""
    return comp.title_quartiles_approx(Tables(spark, data_dir).employees)


def _benchmarks(t: Tables, use_market: bool = True, as_of=DEFAULT_AS_OF) -> DataFrame:
    return comp.build_benchmarks(t.employees, t.wage_series, t.pay_bands, t.wage_responses,
                                 use_market=use_market, as_of=as_of)


def build_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One benchmark per job title: market wage, static band or own quartiles."""
    return _benchmarks(Tables(spark, data_dir))


def _comparison(t: Tables) -> DataFrame:
    return comp.compare_salaries(t.employees, _benchmarks(t))


def salary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary against the title benchmark: gap and band."""
    return _comparison(Tables(spark, data_dir))


def salary_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per salary band, all four bands listed."""
    return comp.band_counts(_comparison(Tables(spark, data_dir)))


def mean_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rounded pay gap over employees that have one."""
    return comp.mean_market_gap(_comparison(Tables(spark, data_dir)))


def role_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: mean salary beside mean benchmark mid."""
    return comp.role_vs_market(_comparison(Tables(spark, data_dir)))


def department_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department x salary band headcounts."""
    return comp.department_band_matrix(_comparison(Tables(spark, data_dir)))


def gap_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles paid furthest below market on average."""
    return comp.gap_by_role(_comparison(Tables(spark, data_dir)))


def most_below_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty employees with the lowest pay gap."""
    return comp.most_below_market(_comparison(Tables(spark, data_dir)))


def salary_range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary against the benchmark's low-high range."""
    return comp.salary_range_position(_comparison(Tables(spark, data_dir)))


def display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar and percentage display text per employee."""
    return comp.display_columns(_comparison(Tables(spark, data_dir)))


def benchmark_write_back(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the built benchmarks to the benchmark table at ``target`` as national rows; returns these."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    rows = comp.benchmark_rows_for_store(_benchmarks(t), t.salary_benchmarks).checkpoint()
    append_table(rows, target or scratch_path(spark, "salary_benchmarks"))
    return rows


# -- roster ------------------------------------------------------------------

def live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live employee view with status, age, tenure, stored risk and market mid."""
    t = Tables(spark, data_dir)
    return roster.live_view(t.employees, t.attrition_risk, t.salary_benchmarks)


def state_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored benchmark applying to each employee's title and state."""
    t = Tables(spark, data_dir)
    return roster.state_benchmark_matches(t.employees, t.salary_benchmarks)


def headcount_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, active and terminated headcount and the active share."""
    t = Tables(spark, data_dir)
    # The live view has exactly one row per employee with status taken from
    # termdate, so its headcount is read from the employee table directly.
    view = t.employees.select(roster.employment_status(F.col("termdate")).alias("status"))
    return roster.headcount_kpis(view)


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per gender, largest first."""
    return roster.gender_counts(Tables(spark, data_dir).employees)


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest departments."""
    return roster.top_departments(Tables(spark, data_dir).employees)


def headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires, leavers and headcount per department and month."""
    return followup.headcount_history(Tables(spark, data_dir).employees)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hires still employed after each year of service, per department."""
    return followup.retention_curve(Tables(spark, data_dir).employees)


def expected_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of today's staff will have left each department by each of the next twelve months."""
    return planning.expected_leavers(Tables(spark, data_dir).employees)


def raise_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raises that spend one percent of all salaries on those paid least against their benchmark."""
    t = Tables(spark, data_dir)
    return planning.raise_plan(t.employees, _comparison(t))


def public_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write employee rows without names or ids, at least five people behind each combination of attributes."""
    t = Tables(spark, data_dir)
    return _written(planning.public_extract(t.employees, _comparison(t)), target, "public-extract")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has shifted among staff within a year."""
    return planning.feature_drift(Tables(spark, data_dir).employees)


def pay_equity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary per job title and gender beside the men's."""
    return followup.pay_equity_by_gender(Tables(spark, data_dir).employees)


def overdue_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees whose next review is overdue."""
    t = Tables(spark, data_dir)
    return followup.overdue_reviews(t.employees, t.performance_ratings, t.review_cycles)


def retention_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong performers who may leave and are paid below market."""
    t = Tables(spark, data_dir)
    summary = perf.summarise_ordered(perf.order_reviews(perf.resolve_scores(t.performance_ratings)))
    return followup.retention_priorities(t.employees, t.attrition_risk, summary, _comparison(t))


# -- performance -------------------------------------------------------------

def _trends(t: Tables) -> DataFrame:
    return perf.performance_trends(t.performance_ratings, t.employees)


def _summary(t: Tables) -> DataFrame:
    return perf.performance_summary(t.performance_ratings, t.employees)


def performance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with resolved score, year and change from the previous review."""
    return _trends(Tables(spark, data_dir))


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-employee review summary: latest, mean, trend, streaks."""
    return _summary(Tables(spark, data_dir))


def _resolved(t: Tables) -> DataFrame:
    # One row per dated review with its resolved score: the rows of the trends
    # table, without the ordering the yearly means do not need.
    return perf.resolve_scores(t.performance_ratings)


def score_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolved review score per review year."""
    return perf.score_by_year(_resolved(Tables(spark, data_dir)))


def employee_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolved score per employee and review year."""
    return perf.employee_year_scores(_resolved(Tables(spark, data_dir)))


def trend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per trend direction, at risk and top performers."""
    return perf.trend_kpis(_summary(Tables(spark, data_dir)))


def declining_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty declining employees in id order."""
    return perf.declining_performers(_summary(Tables(spark, data_dir)))


def top_streak_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewed employee ranked by current high-score streak."""
    return perf.top_streak_performers(_summary(Tables(spark, data_dir)))


def at_risk_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose latest reviews hold two or more low scores in a row."""
    return perf.at_risk_performers(_summary(Tables(spark, data_dir)))


def score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating word of each stored review score."""
    return perf.score_labels(Tables(spark, data_dir).performance_ratings)


def reviews_with_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of known employees with name, department, title and state."""
    t = Tables(spark, data_dir)
    return perf.reviews_with_employees(t.performance_ratings, t.employees)


# -- stored risk scores ------------------------------------------------------

def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores per tier and in total."""
    return risk_ops.risk_tier_counts(Tables(spark, data_dir).attrition_risk)


def risk_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores per model version: count, mean score and tier counts."""
    return risk_ops.risk_by_model_version(Tables(spark, data_dir).attrition_risk)


def top_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores per first risk factor."""
    return risk_ops.top_factor_counts(Tables(spark, data_dir).attrition_risk)


def risk_ranking(spark: SparkSession, data_dir: str, high_only: bool = False) -> DataFrame:
    """Every stored score ranked from highest, with name and department."""
    t = Tables(spark, data_dir)
    return risk_ops.risk_ranking(t.attrition_risk, t.employees, high_only=high_only)


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest stored scores."""
    t = Tables(spark, data_dir)
    return risk_ops.top_risk(t.attrition_risk, t.employees)


def risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight departments with the highest mean stored score."""
    t = Tables(spark, data_dir)
    return risk_ops.risk_by_department(t.attrition_risk, t.employees)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the stored scores against who actually left."""
    t = Tables(spark, data_dir)
    return risk_ops.roc_auc(t.attrition_risk, t.employees)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stored scores at 0.5."""
    t = Tables(spark, data_dir)
    return risk_ops.classification_report(t.attrition_risk, t.employees)


# -- loads and integrity -----------------------------------------------------

def _raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "employee_feed"))


def _written(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """The result as a stored table: at ``target``, which it may have read, or in the shared folder."""
    return replace_table(df, target or scratch_path(df.sparkSession, name))


def migrate_employees(spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "replace") -> DataFrame:
    """Write the raw HR extract as typed employee rows; mode "append" keeps the rows that ``target`` has."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    return loads.load_extract(_raw_feed(spark, data_dir), target or scratch_path(spark, "employees"),
                              mode="append" if mode == "append" else "overwrite")


def append_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored employees followed by every typed extract row."""
    t = Tables(spark, data_dir)
    return _written(loads.append_rows(t.employees, loads.typed_feed(_raw_feed(spark, data_dir))), target, "employees")


def insert_ignore(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored employees plus one row per extract id not yet stored."""
    t = Tables(spark, data_dir)
    return _written(loads.insert_new_ids(t.employees.select(*EMPLOYEE_COLUMNS), _raw_feed(spark, data_dir)), target, "employees")


def employee_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each employee's dated versions of pay, job and status from the successive extracts."""
    return _written(history.employee_history(_raw_feed(spark, data_dir)), target, "employee-history")


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that change salary, termdate, department, title or state of a stored employee."""
    t = Tables(spark, data_dir)
    return loads.extract_changes(t.employees, _raw_feed(spark, data_dir))


def purge_orphan_reviews(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reviews whose employee still exists."""
    t = Tables(spark, data_dir)
    return _written(loads.purge_orphans(t.performance_ratings, t.employees), target, "performance_ratings")


def purge_orphan_risk(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored risk scores whose employee still exists."""
    t = Tables(spark, data_dir)
    return _written(loads.purge_orphans(t.attrition_risk, t.employees), target, "attrition_risk")


def sync_employees(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the employee table with changed values and new hires from the HR extracts."""
    return _written(loads.sync_employees(Tables(spark, data_dir).employees, _raw_feed(spark, data_dir)), target, "employees")


def reconcile_reviews(spark: SparkSession, data_dir: str, target: str | None = None, aside: str | None = None) -> DataFrame:
    """Write one review per employee and day, and the reviews of unknown employees to a table of their own."""
    t = Tables(spark, data_dir)
    clean, unknown = loads.reconcile_reviews(t.performance_ratings, t.employees)
    _written(unknown, aside, "unknown-reviews")
    return _written(clean, target, "reviews")


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of declared keys, required columns and references."""
    t = Tables(spark, data_dir)
    return loads.integrity_audit({name: getattr(t, name) for name in loads.PRIMARY_KEYS})


# -- attrition model -----------------------------------------------------------

def _features(t: Tables) -> DataFrame:
    return attr.attrition_features(t.employees)


def attrition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-employee model features and leaver label."""
    return _features(Tables(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers, active employees and attrition rate."""
    return attr.class_balance(_features(Tables(spark, data_dir)))


def attrition_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per age group."""
    return attr.attrition_by_group(_features(Tables(spark, data_dir)), "age_group")


def department_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per department."""
    return attr.attrition_by_group(_features(Tables(spark, data_dir)), "department")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the leaver label."""
    return attr.class_weights(_features(Tables(spark, data_dir)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and missing count of each numeric feature."""
    return attr.medians(_features(Tables(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each median-filled numeric feature."""
    prep = attr.fit_preprocessing(_features(Tables(spark, data_dir)), categorical=())
    return attr.standardize_stats(prep, spark)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every categorical feature value."""
    return attr.category_codes(_features(Tables(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature matrix, statistics fitted on all rows."""
    feats = _features(Tables(spark, data_dir))
    return attr.assemble(feats, attr.fit_preprocessing(feats), keep=("employee_id",))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split within each leaver class."""
    return attr.stratified_split(_features(Tables(spark, data_dir)))


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic rows balancing the two classes."""
    checkpoint_root(spark)
    split = models.split_and_fit(_features(Tables(spark, data_dir)))
    return models.oversampled_training(split)


def _candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Test-row probabilities of one candidate from the saved training run."""
    saved_model(spark, data_dir)
    path = os.path.join(model_path(spark, data_dir), "candidates", name)
    if not models.Bundle.exists_path(spark, os.path.join(path, "_SUCCESS")):
        saved_model(spark, data_dir, force=True)
    return spark.read.parquet(path)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on oversampled training rows; leave probability per test row."""
    return _candidate(spark, data_dir, models.FOREST)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on oversampled training rows; leave probability per test row."""
    return _candidate(spark, data_dir, models.BOOSTED)


def model_path(spark: SparkSession, data_dir: str, with_tenure: bool = True) -> str:
    """Where the attrition model bundle of a data folder is kept (shared folder).

    The name depends on the employee table's path, size and modification
    time, so a changed table gets a new model.
    """
    emp = spark._jvm.org.apache.hadoop.fs.Path(table_folders(spark, table_path(data_dir, "employees"))[-1])
    fs = emp.getFileSystem(spark._jsc.hadoopConfiguration())
    status = fs.getFileStatus(emp)
    key = f"{emp.toUri().toString()}|{fs.getContentSummary(emp).getLength()}|{status.getModificationTime()}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    variant = "attrition" if with_tenure else "attrition-no-tenure"
    checkpoint_root(spark)
    return os.path.join(shared_root(spark), "workforce-models", f"{variant}-{digest}")


def saved_model(spark: SparkSession, data_dir: str, with_tenure: bool = True,
                force: bool = False) -> models.Bundle:
    """The saved bundle, trained and saved first when absent or when forced."""
    path = model_path(spark, data_dir, with_tenure)
    if not force and models.Bundle.exists(spark, path):
        return models.Bundle.load(spark, path)
    result = models.train(_features(Tables(spark, data_dir)), with_tenure=with_tenure,
                          predictions_dir=os.path.join(path, "candidates"))
    result.bundle.save(path)
    return result.bundle


def train_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (unless a saved model exists) and report both candidates."""
    return models.training_table(saved_model(spark, data_dir), spark)


def train_attrition_no_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_attrition without the tenure features that reveal leavers."""
    return models.training_table(saved_model(spark, data_dir, with_tenure=False), spark)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen candidate and both test AUCs."""
    t = saved_model(spark, data_dir).training or {}
    aucs = t.get("aucs", {})
    return spark.createDataFrame([(t.get("chosen"), aucs.get(models.FOREST), aucs.get(models.BOOSTED))],
                                 "chosen string, forest_auc double, boosted_auc double")


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the saved model itself, beside the one by which it was chosen."""
    bundle = saved_model(spark, data_dir)
    t = bundle.training
    return spark.createDataFrame([(bundle.name, t["test_rows"], t["test_leavers"], bundle.test_auc, t["saved_auc"])],
                                 "model string, test_rows bigint, leavers bigint, selection_auc double, saved_auc double")


def attrition_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was expected to leave within the last year, from what was known before it, and who did."""
    return backtest.attrition_backtest(Tables(spark, data_dir).employees)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the chosen model."""
    return models.importances_table(saved_model(spark, data_dir), spark)


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most important features, formatted for display."""
    return models.top_factor_row(models.importances_table(saved_model(spark, data_dir), spark))


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave probability of every active employee from the saved model."""
    t = Tables(spark, data_dir)
    bundle = saved_model(spark, data_dir)
    scored = bundle.transform(_features(t).where(F.col("termdate").isNull()))
    return scored.select("employee_id", round_even(F.col("probability"), 4).alias("risk_score"))


def attrition_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature raises or lowers every active employee's risk."""
    return reasons.attrition_reasons(_features(Tables(spark, data_dir)), saved_model(spark, data_dir))


def score_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score, tier and global top factors of every active employee.

    Uses the model saved by :func:`train_attrition`; raises FileNotFoundError
    when there is none.
    """
    t = Tables(spark, data_dir)
    bundle = models.Bundle.load(spark, model_path(spark, data_dir))
    return models.score_active(_features(t), t.employees, bundle)


def results_write_back(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the risk table at ``target`` with new scores in its schema."""
    return _written(models.risk_rows_for_store(score_attrition(spark, data_dir)), target, "attrition_risk")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of active employees from the model in hand and from its saved copy."""
    t = Tables(spark, data_dir)
    bundle = saved_model(spark, data_dir)
    copy_path = scratch_path(spark, "model-copy")
    bundle.save(copy_path)
    loaded = models.Bundle.load(spark, copy_path)
    active = _features(t).where(F.col("termdate").isNull())
    before = bundle.transform(active).select("employee_id", F.col("probability").alias("score_before"))
    after = loaded.transform(active).select("employee_id", F.col("probability").alias("score_after"))
    return before.join(after, "employee_id")


# -- dashboards, exports, refresh and streaming ---------------------------------

def _concurrently(*builders):
    """Build independent inputs at once: their eager steps (materialised
    lookups, the ordered review history) run as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        return [f.result() for f in [pool.submit(b) for b in builders]]


def _wide(t: Tables) -> DataFrame:
    view = roster.live_view(t.employees, t.attrition_risk, t.salary_benchmarks)
    cmp, summ = _concurrently(lambda: _comparison(t), lambda: _summary(t))
    return dashboard.employee_wide(view, cmp, summ)


def employee_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live view joined to the pay comparison and the review summary."""
    return _wide(Tables(spark, data_dir))


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk colour, market band and trend arrow per employee."""
    return dashboard.indicator_columns(_wide(Tables(spark, data_dir)))


def dashboard_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the overview, risk, salary and performance tabs, in long form."""
    t = Tables(spark, data_dir)
    cmp, summ = _concurrently(lambda: _comparison(t), lambda: _summary(t))
    view = t.employees.select(roster.employment_status(F.col("termdate")).alias("status"))
    parts = {
        "headcount_kpis": roster.headcount_kpis(view),
        "gender_counts": roster.gender_counts(t.employees),
        "top_departments": roster.top_departments(t.employees),
        "risk_tier_counts": risk_ops.risk_tier_counts(t.attrition_risk),
        "top_risk": risk_ops.top_risk(t.attrition_risk, t.employees),
        "risk_by_department": risk_ops.risk_by_department(t.attrition_risk, t.employees),
        "salary_band_counts": comp.band_counts(cmp),
        "gap_by_role": comp.gap_by_role(cmp),
        "most_below_market": comp.most_below_market(cmp),
        "score_by_year": perf.score_by_year(_resolved(t)),
        "trend_kpis": perf.trend_kpis(summ),
        "declining_performers": perf.declining_performers(summ),
    }
    return dashboard.dashboard_marts(parts)


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pay comparison as CSV files, replacing those in ``out_dir``, and read it back with its schema."""
    df = _comparison(Tables(spark, data_dir))
    path = out_dir or scratch_path(spark, "salary_comparison-export")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def full_refresh(spark: SparkSession, data_dir: str, task: str = "all", force_retrain: bool = False,
                 out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Run the whole refresh into ``out_dir``, replacing its exports, or else into a fresh shared folder.

    ``store`` keeps new scores and benchmarks for later runs.
    """
    return refresh.full_refresh(spark, data_dir, out_dir=out_dir or scratch_path(spark, "refresh"),
                                model_dir=model_path(spark, data_dir), task=task, force_retrain=force_retrain, store=store)


def review_stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review summary kept by a stream over the review files; ends equal to the batch summary."""
    state = scratch_path(spark, "review-stream")
    query = review_stream.start_review_stream(spark, table_path(data_dir, "performance_ratings"), state)
    query.awaitTermination()
    return review_stream.current_summary(spark, state, Tables(spark, data_dir).employees)
