"""The saved click tree on made-up impressions whose clicks depend on one category and one count."""

import os

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from quarry.plans.click_tree import fit_click_tree, ordered_levels, read_impressions, score_impressions, train_click_tree
from quarry.sources.tables import CLICK_CATEGORICAL, CLICK_NUMERIC


def impressions(spark, count, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        level, shown = int(rng.integers(0, 40)), int(rng.integers(0, 9))
        click = float(rng.random() < (0.9 if level % 2 and shown > 3 else 0.1))
        counts = [float(shown), None, *[0.0] * (len(CLICK_NUMERIC) - 2)]
        rows.append((k, click, *counts, f"level {level}", f"once {seed} {k}", *[None] * (len(CLICK_CATEGORICAL) - 2)))
    fields = ["impression_id long", "label double", *[f"{c} double" for c in CLICK_NUMERIC], *[f"{c} string" for c in CLICK_CATEGORICAL]]
    return spark.createDataFrame(rows, ", ".join(fields))


def test_saved_tree_scores_unseen_impressions(spark, tmp_out):
    log, new, model = (os.path.join(tmp_out, name) for name in ("log", "new", "model"))
    impressions(spark, 6000, 1).write.option("sep", "\t").csv(log)
    later = impressions(spark, 2000, 2)
    later.write.option("sep", "\t").csv(new)
    train_click_tree(spark, log, model)
    scored = score_impressions(spark, new, model)
    assert scored.count() == 2000
    assert scored.where("predicted <> label").count() / 2000 < 0.15  # 0.1 is noise
    flipped = os.path.join(tmp_out, "flipped")
    later.withColumn("label", 1 - F.col("label")).write.option("sep", "\t").csv(flipped)
    chances = [{r[0]: r[2] for r in score_impressions(spark, path, model).collect()} for path in (new, flipped)]
    assert chances[0] == chances[1]


def test_levels_follow_their_click_rate_and_rare_ones_are_left_out(spark, tmp_out):
    impressions(spark, 4000, 3).write.option("sep", "\t").csv(os.path.join(tmp_out, "log"))
    names, below = ordered_levels(read_impressions(spark, os.path.join(tmp_out, "log")))
    assert len(names["c1"]) == 40 and below["c1"] == 20 and names["c2"] == names["c3"] == []
    assert all(int(level.split()[1]) % 2 == 0 for level in names["c1"][:20])


def test_equal_labels(spark, tmp_out):
    log, model = os.path.join(tmp_out, "log"), os.path.join(tmp_out, "model")
    impressions(spark, 50, 4).withColumn("label", F.lit(0.0)).write.option("sep", "\t").csv(log)
    train_click_tree(spark, log, model)
    assert {r[2] for r in score_impressions(spark, log, model).collect()} == {0.0}


def test_features_are_prepared_once_for_the_tree(spark, monkeypatch):
    fit, given = DecisionTreeClassifier.fit, []

    def watched(tree, rows):
        given.append((rows, rows.storageLevel.useMemory))
        return fit(tree, rows)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", watched)
    fit_click_tree(impressions(spark, 200, 5))
    (rows, kept), = given
    assert kept and not rows.storageLevel.useMemory
