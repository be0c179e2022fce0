"""Attrition models: fit, compare, save and load the bundle, score employees.

The bundle is a Spark ML ``PipelineModel`` (fitted preprocessing as a SQL
stage, a vector assembler and the classifier) plus one row of metadata
(model name, feature list, test AUC) written beside it.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import risk_tier
from workforce.functions.numeric import round_even
from workforce.functions.text import display_feature_name
from workforce.operators.attrition import (CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SEED,
                                           TENURE_FEATURES, Preprocessing, assemble, fit_preprocessing,
                                           smote, stratified_split)
from workforce.operators.boosting import BoostedParams, BoostedTrees
from workforce.operators.forest import Forest, ForestParams

FOREST = "random_forest"
BOOSTED = "boosted_trees"
CANDIDATES = (FOREST, BOOSTED)
TOP_FACTORS = 3


def feature_lists(with_tenure: bool = True) -> tuple[tuple[str, ...], tuple[str, ...]]:
    numeric = tuple(c for c in NUMERIC_FEATURES if with_tenure or c not in TENURE_FEATURES)
    return numeric, CATEGORICAL_FEATURES


def _classifier(name: str, forest: ForestParams, boosted: BoostedParams):
    return Forest(LABEL, "employee_id", forest) if name == FOREST else BoostedTrees(LABEL, "employee_id", boosted)


def leave_probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("probability", vector_to_array(F.col("probability"))[1])


def auc(scored: DataFrame, score_col: str = "probability") -> float | None:
    """Area under the ROC curve of a probability column (ties count half)."""
    counts = scored.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=LABEL, metricName="areaUnderROC",
                                       numBins=0)
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(LABEL).cast("double"))))


@dataclass
class Split:
    features: DataFrame          # attrition_features rows
    train: DataFrame             # training rows (raw features)
    test: DataFrame              # test rows (raw features)
    prep: Preprocessing          # fitted on the training rows
    train_rows: int
    test_rows: int


def split_and_fit(features: DataFrame, with_tenure: bool = True, seed: int = SEED) -> Split:
    numeric, categorical = feature_lists(with_tenure)
    marks = stratified_split(features, seed=seed).select("employee_id", "in_test")
    marked = features.join(marks, "employee_id").checkpoint()
    train = marked.where(~F.col("in_test"))
    test = marked.where(F.col("in_test"))
    prep = fit_preprocessing(train, numeric, categorical)
    counts = marked.groupBy("in_test").count().collect()
    sizes = {r["in_test"]: r["count"] for r in counts}
    return Split(features, train, test, prep, sizes.get(False, 0), sizes.get(True, 0))


def oversampled_training(split: Split, seed: int = SEED) -> DataFrame:
    assembled = assemble(split.train, split.prep)
    return smote(assembled, list(split.prep.features), seed=seed).checkpoint()


def _vectorise(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    return VectorAssembler(inputCols=list(prep.features), outputCol="features").transform(rows)


def fit_candidate(name: str, train_rows: DataFrame, prep: Preprocessing,
                  forest: ForestParams | None = None, boosted: BoostedParams | None = None):
    """Fit one candidate on already-preprocessed rows (columns named as the features)."""
    forest, boosted = forest or ForestParams(), boosted or BoostedParams()
    return _classifier(name, forest, boosted).fit(_vectorise(train_rows, prep))


def predict_test(model, split: Split) -> DataFrame:
    test = _vectorise(assemble(split.test, split.prep), split.prep)
    return leave_probability(model.transform(test)).select("employee_id", F.col(LABEL).cast("int"), "probability")


@dataclass
class TrainingResult:
    split: Split
    aucs: dict[str, float | None]
    chosen: str
    bundle: "Bundle"


def choose(aucs: dict[str, float | None]) -> str:
    f = aucs.get(FOREST)
    b = aucs.get(BOOSTED)
    f = -math.inf if f is None else f
    b = -math.inf if b is None else b
    return FOREST if f >= b else BOOSTED


def train(features: DataFrame, with_tenure: bool = True, forest: ForestParams | None = None,
          boosted: BoostedParams | None = None, seed: int = SEED,
          predictions_dir: str | None = None) -> TrainingResult:
    """Split, preprocess, oversample, fit both candidates, compare by test AUC,
    then refit the winner on the training rows without oversampling.

    With ``predictions_dir`` each candidate's test-row probabilities are
    written there (``<dir>/<candidate>``) for later inspection.
    """
    split = split_and_fit(features, with_tenure, seed)
    oversampled = oversampled_training(split, seed)

    def test_auc(name: str) -> float | None:
        model = fit_candidate(name, oversampled, split.prep, forest, boosted)
        predictions = predict_test(model, split)
        if predictions_dir:
            predictions.write.mode("overwrite").parquet(f"{predictions_dir}/{name}")
            predictions = predictions.sparkSession.read.parquet(f"{predictions_dir}/{name}")
        return auc(predictions)

    aucs = {name: test_auc(name) for name in CANDIDATES}
    chosen = choose(aucs)
    bundle = fit_bundle(chosen, split.train, split.prep, forest, boosted, aucs[chosen])
    bundle.training = {"aucs": aucs, "chosen": chosen, "train_rows": split.train_rows, "test_rows": split.test_rows,
                       "test_leavers": split.test.where(F.col(LABEL) == 1).count(), "saved_auc": auc(bundle.transform(split.test))}
    return TrainingResult(split, aucs, chosen, bundle)


# -- the saved bundle -----------------------------------------------------------

@dataclass
class Bundle:
    model: PipelineModel
    name: str
    features: tuple[str, ...]
    test_auc: float | None
    training: dict | None = None

    def transform(self, features: DataFrame) -> DataFrame:
        """Leave probability per row of attrition features."""
        return leave_probability(self.model.transform(features))

    @property
    def classifier(self):
        return self.model.stages[-1]

    def importances(self) -> list[tuple[str, float]]:
        """Importance per feature, summing to 1; uniform if the model has none."""
        n = len(self.features)
        imp = getattr(self.classifier, "featureImportances", None)
        values = list(imp.toArray()) if imp is not None else []
        total = sum(values)
        if len(values) != n or total <= 0:
            values, total = [1.0] * n, float(n)
        return [(f, float(v) / float(total)) for f, v in zip(self.features, values)]

    def save(self, path: str) -> None:
        """Save under a new name, then let the metadata point to it.

        A save that is stopped leaves the earlier bundle, or none, but never a
        model beside the metadata of another.
        """
        folder = f"model-{uuid.uuid4().hex}"
        self.model.save(f"{path}/{folder}")
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"name": self.name, "features": list(self.features), "test_auc": self.test_auc,
                           "training": self.training, "folder": folder})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def exists_path(spark: SparkSession, path: str) -> bool:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return Bundle.exists_path(spark, f"{path}/meta/_SUCCESS")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        if not Bundle.exists(spark, path):
            raise FileNotFoundError(f"no saved attrition model at {path}")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return Bundle(PipelineModel.load(f"{path}/{meta['folder']}"), meta["name"], tuple(meta["features"]), meta["test_auc"],
                      meta.get("training"))


def fit_bundle(name: str, train_rows: DataFrame, prep: Preprocessing, forest: ForestParams | None,
               boosted: BoostedParams | None, test_auc: float | None) -> Bundle:
    """Fit preprocessing stage + assembler + classifier on raw training features."""
    forest, boosted = forest or ForestParams(), boosted or BoostedParams()
    stages = [SQLTransformer(statement=prep.sql()),
              VectorAssembler(inputCols=prep.input_columns(), outputCol="features")]
    stages.append(_classifier(name, forest, boosted))
    model = Pipeline(stages=stages).fit(train_rows)
    return Bundle(model, name, prep.features, test_auc)


def training_table(bundle: Bundle, spark: SparkSession) -> DataFrame:
    """One row per candidate: split sizes, test AUC and which one was chosen."""
    t = bundle.training or {}
    aucs = t.get("aucs", {})
    rows = [(name, t.get("train_rows"), t.get("test_rows"), aucs.get(name), name == t.get("chosen", bundle.name))
            for name in CANDIDATES]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, test_auc double, chosen boolean")


def importances_table(bundle: Bundle, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(bundle.importances(), "feature string, importance double")


def top_factor_row(importances: DataFrame, n: int = TOP_FACTORS) -> DataFrame:
    """The n most important features as display names in one row ('' when fewer)."""
    from workforce.operators.ranking import top_n

    top = top_n(importances, n, [F.col("importance").desc(), F.col("feature").asc()], rank_col="_r")
    agg = top.agg(*[F.max(F.when(F.col("_r") == i, display_feature_name(F.col("feature")))).alias(f"top_factor_{i}")
                    for i in range(1, n + 1)])
    return agg.select(*[F.coalesce(F.col(f"top_factor_{i}"), F.lit("")).alias(f"top_factor_{i}") for i in range(1, n + 1)])


def score_active(features: DataFrame, employees: DataFrame, bundle: Bundle) -> DataFrame:
    """Leave probability, tier and global factors for every active employee."""
    spark = features.sparkSession
    factors = top_factor_row(importances_table(bundle, spark)).first()
    active = features.where(F.col("termdate").isNull())
    scored = bundle.transform(active)
    score = round_even(F.col("probability"), 4)
    names = employees.select("employee_id", "first_name", "last_name", F.col("salary").alias("_salary"))
    return scored.join(names, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "department", "job_title",
        score.alias("risk_score"), risk_tier(score).alias("risk_label"),
        *[F.lit(factors[f"top_factor_{i}"]).alias(f"top_factor_{i}") for i in range(1, TOP_FACTORS + 1)],
        "age", "length_of_hire", F.col("_salary").alias("salary"),
        F.lit(bundle.name).alias("model_version"))


def risk_rows_for_store(scores: DataFrame) -> DataFrame:
    """New scores in the stored risk table's schema, stamped with the run time."""
    return scores.select(
        "employee_id", F.col("risk_score").cast("decimal(5,4)").alias("risk_score"), "risk_label",
        "top_factor_1", "top_factor_2", "top_factor_3", "model_version",
        F.current_timestamp().cast("timestamp_ntz").alias("scored_at"))
