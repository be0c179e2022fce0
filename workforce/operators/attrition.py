"""Attrition modelling data: features, fitted preprocessing, split and oversampling.

Everything here is a DataFrame composition.  Fitted statistics (medians,
means, scales, category lists, class counts) are the only things brought to
the driver; rows never are.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.dates import as_of_lit, fractional_years
from workforce.functions.numeric import round_even
from workforce.operators.joins import join_lookup
from workforce.operators.quantiles import exact_quantiles
from workforce.operators.roster import HQ_STATE, location_bucket

LABEL = "is_terminated"
NUMERIC_FEATURES = ("age", "salary", "length_of_hire", "year_hired", "salary_vs_dept_avg",
                    "short_tenure", "senior_tenure")
CATEGORICAL_FEATURES = ("gender", "department", "job_title", "state", "city", "education_level", "location")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# Features that end at the termination date and so reveal who left.
TENURE_FEATURES = ("length_of_hire", "short_tenure", "senior_tenure")
MISSING_CATEGORY = "Unknown"
UNSEEN_CODE = -1

# Age bins, left-closed: [0,25) [25,35) [35,45) [45,55) [55,120).
AGE_BINS = ((0, 25, "<25"), (25, 35, "25-34"), (35, 45, "35-44"), (45, 55, "45-54"), (55, 120, "55+"))
SHORT_TENURE_YEARS = 2
SENIOR_TENURE_YEARS = 10
TEST_SHARE = 0.2
SEED = 42


def age_group(age: Column) -> Column:
    expr = None
    for lo, hi, name in AGE_BINS:
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def attrition_features(employees: DataFrame, as_of: dt.date | str | None = None,
                       hq_state: str = HQ_STATE) -> DataFrame:
    """Per-employee model inputs and the leaver label.

    The department mean salary (leavers included) is an aggregate joined back
    on department as a size-checked broadcast, so a large department never
    lands in a single window task and employees are not shuffled.
    """
    as_of_c = as_of_lit(as_of)
    e = employees.select("employee_id", "gender", "department", "job_title", "state", "city", "education_level",
                         "salary", "birthdate", "hiredate", "termdate")
    dept = (e.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg((F.sum("salary").cast("double") / F.count("salary")).alias("_dept_mean")))
    e = join_lookup(e, dept, "department", "left")
    age = round_even(fractional_years(F.col("birthdate"), as_of_c), 1)
    tenure = round_even(fractional_years(F.col("hiredate"), F.coalesce(F.col("termdate"), as_of_c)), 1)
    salary = F.col("salary").cast("double")
    ratio = F.when(salary.isNotNull() & F.col("_dept_mean").isNotNull() & (F.col("_dept_mean") != 0),
                   round_even(salary / F.col("_dept_mean"), 2))
    out = e.select(
        "employee_id", "gender", "department", "job_title", "state", "city", "education_level",
        salary.alias("salary"), "termdate",
        F.col("termdate").isNotNull().cast("int").alias(LABEL),
        age.alias("age"), tenure.alias("length_of_hire"),
        F.year("hiredate").alias("year_hired"),
        location_bucket(F.col("state"), hq_state).alias("location"),
        ratio.alias("salary_vs_dept_avg"))
    return out.select(
        "*", age_group(F.col("age")).alias("age_group"),
        F.when(F.col("length_of_hire") < SHORT_TENURE_YEARS, 1).otherwise(0).alias("short_tenure"),
        F.when(F.col("length_of_hire") > SENIOR_TENURE_YEARS, 1).otherwise(0).alias("senior_tenure")
    ).select("employee_id", "gender", "department", "job_title", "state", "city", "education_level", "salary",
             "termdate", LABEL, "age", "length_of_hire", "year_hired", "location", "age_group",
             "salary_vs_dept_avg", "short_tenure", "senior_tenure")


def class_balance(features: DataFrame) -> DataFrame:
    y = F.col(LABEL)
    agg = features.agg(F.count(F.lit(1)).alias("employees"), F.count_if(y == 1).alias("leavers"),
                       F.count_if(y == 0).alias("active"))
    return agg.select("employees", "leavers", "active",
                      F.when(F.col("employees") > 0, F.col("leavers") / F.col("employees")).alias("attrition_rate"))


def attrition_by_group(features: DataFrame, group: str) -> DataFrame:
    """Headcount, leavers and attrition rate per value of one feature (nulls skipped)."""
    y = F.col(LABEL)
    agg = (features.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("employees"), F.count_if(y == 1).alias("leavers")))
    return agg.select(group, "employees", "leavers", (F.col("leavers") / F.col("employees")).alias("attrition_rate"))


def class_weights(features: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * class count) per label present."""
    counts = features.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = features.select(F.count(F.lit(1))).scalar()
    return counts.select(F.col(LABEL).cast("int"), "rows",
                         (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"))


# -- fitted preprocessing ------------------------------------------------------

@dataclass
class Preprocessing:
    """Fitted constants: numeric medians, means and scales; category codes."""
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    codes: dict[str, list[str]] = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def columns(self) -> list[Column]:
        """Expressions turning raw feature columns into model inputs (doubles)."""
        cols = []
        for c in self.numeric:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))
            cols.append(((filled - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c))
        for c in self.categorical:
            cols.append(encode(F.col(c), self.codes[c]).alias(c))
        return cols

    def sql(self) -> str:
        """The same expressions as one SQL statement, for a saved pipeline stage.

        Outputs are named ``_f_<feature>`` so the raw columns stay available.
        """
        parts = []
        for c in self.numeric:
            med = "CAST(NULL AS DOUBLE)" if self.medians.get(c) is None else repr(float(self.medians[c]))
            parts.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {med}) - {self.means[c]!r}) / {self.scales[c]!r} "
                         f"AS `_f_{c}`")
        for c in self.categorical:
            values = self.codes[c]
            if values:
                pairs = ", ".join(f"{_sql_str(v)}, {i}" for i, v in enumerate(values))
                lookup = f"try_element_at(map({pairs}), coalesce(`{c}`, {_sql_str(MISSING_CATEGORY)}))"
            else:
                lookup = "CAST(NULL AS INT)"
            parts.append(f"CAST(coalesce({lookup}, {UNSEEN_CODE}) AS DOUBLE) AS `_f_{c}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def input_columns(self) -> list[str]:
        return [f"_f_{c}" for c in self.features]


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encode(col: Column, values: list[str]) -> Column:
    """Code of a category in the sorted training list; nulls as 'Unknown'; unseen -1."""
    if not values:
        return F.lit(float(UNSEEN_CODE))
    items = []
    for i, v in enumerate(values):
        items += [F.lit(v), F.lit(i)]
    code = F.try_element_at(F.create_map(*items), F.coalesce(col, F.lit(MISSING_CATEGORY)))
    return F.coalesce(code, F.lit(UNSEEN_CODE)).cast("double")


def _long_numeric(features: DataFrame, numeric) -> DataFrame:
    """(feature, value) rows: every numeric feature value, nulls included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])
    return features.select(F.inline(pairs))


def medians(features: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Exact median and null count per numeric feature, one row each.

    All features are medianed in one pass over (feature, value) rows with
    :func:`exact_quantiles`, which does not gather a feature's values in one task.
    """
    numeric = tuple(numeric)
    long = _long_numeric(features, numeric)
    missing = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("missing"))
    med = exact_quantiles(long, "feature", "value", [0.5], ["median"]).drop("n")
    names = features.sparkSession.createDataFrame([(c, i) for i, c in enumerate(numeric)], "feature string, _i int")
    return (names.join(missing, "feature", "left").join(med, "feature", "left")
            .orderBy("_i").select("feature", "median", F.coalesce("missing", F.lit(0)).alias("missing")))


def category_codes(features: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, code): distinct 'Unknown'-filled values in code-point order, from 0."""
    parts = None
    for c in categorical:
        vals = features.select(F.lit(c).alias("feature"),
                               F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("value")).distinct()
        parts = vals if parts is None else parts.unionByName(vals)
    # One window group per feature over its distinct values (a vocabulary).
    w = Window.partitionBy("feature").orderBy("value")
    return parts.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def fit_preprocessing(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> Preprocessing:
    """Fit medians, then mean and population deviation after filling, then codes."""
    numeric, categorical = tuple(numeric), tuple(categorical)
    prep = Preprocessing(numeric, categorical)
    if numeric:
        # Seven fitted numbers reach the driver.
        prep.medians = {c: None for c in numeric}
        prep.medians.update({r["feature"]: r["median"] for r in medians(train, numeric).collect()})
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(prep.medians[c]).cast("double")) for c in numeric]
        stats = train.agg(*[F.avg(x).alias(f"a_{c}") for x, c in zip(filled, numeric)],
                          *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, numeric)]).first()
        for c in numeric:
            mean = stats[f"a_{c}"]
            sd = stats[f"s_{c}"]
            prep.means[c] = 0.0 if mean is None else float(mean)
            prep.scales[c] = 1.0 if (sd is None or sd == 0 or math.isnan(sd)) else float(sd)
    if categorical:
        # The category lists are vocabularies (bounded by distinct values, not rows).
        rows = category_codes(train, categorical).orderBy("feature", "code").collect()
        prep.codes = {c: [] for c in categorical}
        for r in rows:
            prep.codes[r["feature"]].append(r["value"])
    return prep


def standardize_stats(prep: Preprocessing, spark) -> DataFrame:
    rows = [(c, prep.means[c], prep.scales[c]) for c in prep.numeric]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def assemble(features: DataFrame, prep: Preprocessing, keep=("employee_id", LABEL)) -> DataFrame:
    """One row per input row with every feature as a model-ready double."""
    return features.select(*keep, *prep.columns())


# -- reproducible stratified split --------------------------------------------

HASH_BUCKET_BITS = 16


def stratified_split(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED,
                     key: str = "employee_id", label: str = LABEL) -> DataFrame:
    """Mark round(share * n) rows of each class as test rows, chosen by a seeded hash.

    Rows are ordered within their class by xxhash64(seed, key).  The top bits
    of the hash pick one of 65,536 buckets; a small per-(class, bucket) count
    table gives each bucket's offset, and only rows inside one bucket are
    ranked against each other.  The choice depends on the key, label and
    seed only, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = features.select(key, label).withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - HASH_BUCKET_BITS))
    hist = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b")
    hist = hist.select(
        label, "_b", "_n",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.floor(F.sum("_n").over(Window.partitionBy(label)) * F.lit(test_share) + F.lit(0.5)).alias("_target"))
    # At most 2 * 65,536 rows: a bounded broadcast.
    marked = rows.join(F.broadcast(hist), [label, "_b"])
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    return marked.select(key, F.col(label).cast("int").alias(label),
                         (F.col("_before") + rank <= F.col("_target")).alias("in_test"))


# -- SMOTE oversampling ---------------------------------------------------------

NEIGHBOURS = 5
KNN_GROWTH = 2.0


def _dot(cols: list[str], weights) -> Column:
    return sum((F.col(c) * F.lit(float(w)) for c, w in zip(cols, weights)), F.lit(0.0))


def _dist(cols: list[str], left: str, right: str) -> Column:
    sq = [(F.col(f"{left}.{c}") - F.col(f"{right}.{c}")) ** 2 for c in cols]
    return F.sqrt(sum(sq, F.lit(0.0)))


def _principal_directions(pts: DataFrame, cols: list[str], dims: int) -> tuple[np.ndarray, int]:
    """Top principal directions (orthonormal columns) from one covariance aggregate."""
    m = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i in range(m) for j in range(i, m)]
    row = pts.agg(*aggs).first()
    n = row["n"] or 0
    if n == 0:
        return np.eye(m)[:, :dims], 0
    mean = np.array([row[f"s{i}"] or 0.0 for i in range(m)]) / n
    cov = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:dims]
    return vectors[:, order], n


def _pairs_in_reach(pending: DataFrame, pts: DataFrame, cols: list[str], proj: list[str], width: float, key: str,
                    everything: bool) -> DataFrame:
    """Each pending point with the other points of its own and the neighbouring cells.

    Unless the cells hold ``everything``, a neighbour further away than one
    cell width can't settle a point, so such pairs are dropped before any are moved.
    """
    offsets = F.array(*[F.struct(*[F.lit(o).alias(f"o{j}") for j, o in enumerate(combo)])
                        for combo in itertools.product((-1, 0, 1), repeat=len(proj))])
    cells = [F.floor(F.col(c) / width).cast("bigint") for c in proj]
    q = (pending.join(pts, key).select(key, "_need", *cols, *[c.alias(f"_c{j}") for j, c in enumerate(cells)])
         .withColumn("_o", F.explode(offsets))
         .select(key, "_need", *cols, *[(F.col(f"_c{j}") + F.col(f"_o.o{j}")).alias(f"_q{j}") for j in range(len(proj))]))
    r = pts.select(key, "_w", *cols, *[c.alias(f"_r{j}") for j, c in enumerate(cells)])
    cond = F.col(f"q.{key}") != F.col(f"r.{key}")
    for j in range(len(proj)):
        cond = cond & (F.col(f"q._q{j}") == F.col(f"r._r{j}"))
    pairs = (q.alias("q").join(r.alias("r"), cond)
             .select(F.col(f"q.{key}").alias(key), F.col("q._need").alias("_need"),
                     F.col(f"r.{key}").alias("nb_key"), F.col("r._w").alias("nb_weight"),
                     _dist(cols, "q", "r").alias("dist")))
    return pairs if everything else pairs.where(F.col("dist") <= width)


def exact_neighbours(points: DataFrame, cols: list[str], k: int = NEIGHBOURS, seed: int = SEED,
                     key: str = "_pid", grid_dims: int = 3, weight: str | None = None) -> DataFrame:
    """The k nearest other points of every point by Euclidean distance (ties by key).

    With ``weight``, each row stands for that many identical points (copies
    are each other's neighbours at distance 0), and a row's neighbours are
    the other rows, nearest first, until they cover the k nearest points;
    ``cum_before`` is the number of points in nearer neighbour rows.

    Points are projected on their top principal directions (orthonormal, so
    no projected difference exceeds the true distance) and binned into a grid
    of cell width w.  Each point is compared only with the points of its own
    and the neighbouring cells, an equi-join on the cell coordinates.  Any
    point outside that block differs by more than w in some direction, so
    when a point's k-th nearest distance inside is at most w, its answer is
    exact.  Unsettled points retry with cells twice as wide; once a cell spans
    the whole projected range every remaining point has seen all others.  So
    the result is always exact, and only sparse outliers pay for wide cells.

    Returns (key, nb_rank, nb_key, dist, nb_weight, cum_before).
    """
    spark = points.sparkSession
    w_col = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pts = points.select(key, *cols, w_col.alias("_w"))
    dims = max(1, min(grid_dims, len(cols)))
    directions, n = _principal_directions(pts, cols, dims)
    total = pts.agg(F.sum("_w")).first()[0] or 0
    empty = spark.createDataFrame([], f"{key} bigint, nb_rank int, nb_key bigint, dist double, "
                                      f"nb_weight bigint, cum_before bigint")
    if n < 2:
        return empty
    # Other points each row must cover: k (or all others), less its own copies.
    want = min(k, total - 1)
    proj = [f"_g{j}" for j in range(dims)]
    pts = pts.select("*", *[_dot(cols, directions[:, j]).alias(proj[j]) for j in range(dims)],
                     F.greatest(F.lit(want) - (F.col("_w") - 1), F.lit(0)).alias("_need")).checkpoint()
    b = pts.agg(*[F.min(c).alias(f"lo{j}") for j, c in enumerate(proj)],
                *[F.max(c).alias(f"hi{j}") for j, c in enumerate(proj)]).first()
    spans = [max(b[f"hi{j}"] - b[f"lo{j}"], 1e-12) for j in range(dims)]
    # Start with cells holding about 2k rows each on average.
    width = max((float(np.prod(spans)) * 2 * k / n) ** (1.0 / dims), 1e-9)

    settled_parts = []
    pending = pts.where(F.col("_need") > 0).select(key)
    if pending.isEmpty():
        return empty
    while True:
        last = all(width >= sp for sp in spans)
        pairs = _pairs_in_reach(pending, pts, cols, proj, width, key, everything=last)
        wq = Window.partitionBy(key).orderBy("dist", "nb_key")
        ranked = (pairs.withColumn("nb_rank", F.row_number().over(wq))
                  .withColumn("cum_before", F.coalesce(F.sum("nb_weight").over(
                      wq.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .where(F.col("cum_before") < F.col("_need")).checkpoint())
        if last:
            # Every cell block now covers the whole projected range: all other
            # points were candidates, so every answer is exact.
            settled_parts.append(ranked)
            break
        status = ranked.groupBy(key).agg(F.sum("nb_weight").alias("_c"), F.max("dist").alias("_kd"),
                                         F.first("_need").alias("_need"))
        ok = status.where((F.col("_c") >= F.col("_need")) & (F.col("_kd") <= width)).select(key)
        settled_parts.append(ranked.join(ok, key, "left_semi"))
        pending = pending.join(ok, key, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width *= KNN_GROWTH
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out.select(key, F.col("nb_rank").cast("int"), "nb_key", "dist", F.col("nb_weight").cast("bigint"),
                      F.col("cum_before").cast("bigint"))


def _unit_hash(*cols: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53)))


def smote(train: DataFrame, cols: list[str], k: int = NEIGHBOURS, seed: int = SEED,
          label: str = LABEL, key: str = "employee_id") -> DataFrame:
    """Oversample the smaller class to the larger one's size by interpolation.

    Each synthetic row is x + u * (y - x) with x a row of the smaller class, y
    one of its k nearest other rows of that class and u in [0, 1); the
    neighbour's rank and u come from hashes of x's key and the sample number.
    Samples are spread evenly over the smaller class's rows.  Copies of x
    are its nearest rows (distance 0), so they are searched once, as one
    vector with a multiplicity.
    """
    from workforce.operators.ranking import global_rank
    from workforce.session import checkpoint_root

    checkpoint_root(train.sparkSession)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(key, F.lit(False).alias("is_synthetic"), F.col(label).cast("int").alias(label),
                        *[F.col(c).cast("double").alias(c) for c in cols])
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    n_min = counts[minority]
    need = max(counts.values()) - n_min

    mins = global_rank(base.where(F.col(label) == minority), [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()],
                       rank_col="_pid")
    mins = mins.withColumn("_pid", F.col("_pid") - 1).checkpoint()
    # Identical rows collapse to one vector with a multiplicity, so a large
    # group of copies costs one point in the neighbour search.
    vecs = mins.groupBy(*cols).agg(F.min("_pid").alias("_vid"), F.count(F.lit(1)).alias("_w")).checkpoint()
    nbrs = exact_neighbours(vecs.select("_vid", *cols, "_w"), cols, k=k, seed=seed, key="_vid", weight="_w")
    same = [mins[c].eqNullSafe(vecs[c]) for c in cols]
    mins = mins.join(vecs.select(*[F.col(c) for c in cols], "_vid", "_w"), same).select(mins["*"], "_vid", "_w")

    per_row, extra = divmod(need, n_min)
    reps = F.lit(per_row) + F.when(F.col("_pid") < extra, 1).otherwise(0)
    samples = (mins.withColumn("_reps", reps).where(F.col("_reps") > 0)
               .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_reps")))))
    # Rank (1..k) of the chosen neighbour among the k nearest other rows; the
    # first (copies - 1) ranks are x's own copies.
    k_avail = min(k, n_min - 1)
    pick = (F.floor(_unit_hash(F.lit(seed), F.col(key), F.col("_j"), F.lit(1)) * F.lit(k_avail)) + 1).cast("long")
    samples = (samples.withColumn("_r", pick - (F.col("_w") - 1))
               .withColumn("_u", _unit_hash(F.lit(seed), F.col(key), F.col("_j"), F.lit(2))))
    nb = nbrs.select(F.col("_vid").alias("_nv"), "nb_key", "nb_weight", "cum_before")
    band = ((F.col("_vid") == F.col("_nv")) & (F.col("cum_before") < F.col("_r"))
            & (F.col("_r") <= F.col("cum_before") + F.col("nb_weight")))
    nb_vals = vecs.select(F.col("_vid").alias("nb_key"), *[F.col(c).alias(f"_y_{c}") for c in cols])
    joined = samples.join(nb, band, "left").join(nb_vals, "nb_key", "left")
    synth = joined.select(
        F.lit(None).cast("string").alias(key), F.lit(True).alias("is_synthetic"), F.lit(minority).cast("int").alias(label),
        *[(F.col(c) + F.col("_u") * (F.coalesce(F.col(f"_y_{c}"), F.col(c)) - F.col(c))).alias(c) for c in cols])
    return base.unionByName(synth)
