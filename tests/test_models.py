"""One small training run, shared by all tests of the attrition model and the jobs that use it."""

import math
import os

import pytest

from workforce import jobs
from workforce.operators import models
from workforce.sources.tables import read_table, table_path
from workforce.sources.versions import replace_table


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    path = jobs.model_path(spark, small_dir)
    result = models.train(jobs.attrition_features(spark, small_dir), forest=models.ForestParams(num_trees=20, max_depth=5),
                          boosted=models.BoostedParams(max_iter=5, max_depth=3), predictions_dir=os.path.join(path, "candidates"))
    result.bundle.save(path)
    return result


def test_both_candidates_are_good_and_one_is_chosen(spark, small_dir, trained):
    rows = jobs.train_attrition(spark, small_dir).collect()
    assert {r.model for r in rows} == set(models.CANDIDATES)
    assert all(0.75 <= r.test_auc <= 1 for r in rows)
    best = max(rows, key=lambda r: r.test_auc)
    assert [r.test_auc for r in rows if r.chosen] == [best.test_auc]
    assert jobs.select_model(spark, small_dir).first().chosen == trained.chosen
    for name in (jobs.random_forest, jobs.boosted_trees):
        scored = name(spark, small_dir)
        assert scored.count() == rows[0].test_rows and scored.where("probability between 0 and 1").count() == rows[0].test_rows


def test_saved_model_is_measured_itself(spark, small_dir, trained):
    row = jobs.saved_model_evaluation(spark, small_dir).first()
    assert row.model == trained.chosen and row.selection_auc == trained.aucs[trained.chosen]
    again = models.Bundle.load(spark, jobs.model_path(spark, small_dir)).transform(trained.split.test)
    assert models.auc(again) == pytest.approx(row.saved_auc) and row.saved_auc >= 0.75
    assert (row.test_rows, row.leavers) == (trained.split.test.count(), trained.split.test.where("is_terminated = 1").count())


def test_fitted_model_scores_alike_after_loading(spark, small_dir, trained):
    loaded = models.Bundle.load(spark, jobs.model_path(spark, small_dir))
    score = lambda b: {r.employee_id: r.probability for r in b.transform(trained.split.test).select("employee_id", "probability").collect()}
    assert score(trained.bundle) == pytest.approx(score(loaded), abs=1e-12)


def test_importances_add_up_and_name_the_top_factors(spark, small_dir, trained):
    found = {r.feature: r.importance for r in jobs.feature_importances(spark, small_dir).collect()}
    assert set(found) == set(trained.bundle.features) and sum(found.values()) == pytest.approx(1)
    best = min(found, key=lambda f: (-found[f], f))
    shown = jobs.top_factors(spark, small_dir).first().top_factor_1
    assert shown.lower().replace(" ", "_") == best.lower()


def test_every_active_employee_gets_a_score_and_its_tier(spark, small_dir, trained):
    scores = jobs.score_attrition(spark, small_dir).collect()
    active = jobs.attrition_features(spark, small_dir).where("termdate is null")
    assert sorted(r.employee_id for r in scores) == sorted(r.employee_id for r in active.select("employee_id").collect())
    tier = lambda s: "High" if s >= 0.65 else "Medium" if s >= 0.35 else "Low"
    assert all(r.risk_label == tier(r.risk_score) for r in scores)


def test_new_scores_replace_the_stored_ones(spark, small_dir, trained, tmp_path):
    target = table_path(str(tmp_path), "attrition_risk")
    replace_table(read_table(spark, small_dir, "attrition_risk"), target)
    returned = jobs.results_write_back(spark, small_dir, target=target)
    stored = read_table(spark, str(tmp_path), "attrition_risk")
    assert sorted(returned.collect()) == sorted(stored.collect()) and {r.model_version for r in stored.collect()} == {trained.chosen}


def test_a_stopped_save_keeps_the_earlier_model(spark, small_dir, trained, tmp_path, monkeypatch):
    path = str(tmp_path / "bundle")
    trained.bundle.save(path)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(models.json, "dumps", stop)  # the model is written by then, its metadata isn't
        with pytest.raises(KeyboardInterrupt):
            trained.bundle.save(path)
    assert models.Bundle.load(spark, path).name == trained.chosen


def test_full_refresh_with_the_saved_model(spark, small_dir, trained, tmp_path):
    exports = {r[0]: r[1] for r in jobs.full_refresh(spark, small_dir, out_dir=str(tmp_path / "refresh")).collect()}
    assert exports and all(n > 0 for n in exports.values())
