"""Pruned trees: the best subtree by brute force, one tree for many settings, and the searches built on it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sondeo.models import trees
from sondeo.plans import household_models as M
from sondeo.plans import household_search as S


@pytest.fixture(scope="module")
def rows(spark, sf001):
    _, down, _, test = M.tree_inputs(M.tables(spark, sf001))
    return down.withColumn("pobre", F.col("pobre").cast("double")).cache(), test.cache()


def every_subtree(nodes, i, depth):
    """(error, leaves) of every way to prune the tree below node i."""
    yield nodes.error[i], 1
    a, b = nodes.children[i]
    if a >= 0 and nodes.depth[i] < depth:
        for left in list(every_subtree(nodes, a, depth)):
            for right in every_subtree(nodes, b, depth):
                yield left[0] + right[0], left[1] + right[1]


@pytest.mark.parametrize("label,regression", [("pobre", False), ("log_ingtot", True)])
def test_pruned_tree_is_the_cheapest(rows, label, regression):
    down, test = rows
    model = trees.grow_tree(down, trees.TreeParams(4, 30), label, regression=regression)
    nodes = trees.TreeNodes(model)
    for complexity, depth in [(0.0, 4), (0.005, 4), (0.02, 3), (0.05, 4), (2.0, 4)]:
        own = np.unique(nodes.ends(complexity, depth)[nodes.leaves])
        price = complexity * nodes.error[0]
        cheapest = min(error + price * leaves for error, leaves in every_subtree(nodes, 0, depth))
        assert nodes.error[own].sum() + price * len(own) == pytest.approx(cheapest)
    assert len(np.unique(nodes.ends(2.0)[nodes.leaves])) == 1
    small = trees.pruned(model, 0.1)
    assert small.numNodes < model.numNodes and small.numFeatures == model.numFeatures
    assert small.setLeafCol("leaf").transform(test).select("leaf").distinct().count() <= (small.numNodes + 1) // 2


@pytest.mark.parametrize("label,regression", [("pobre", False), ("log_ingtot", True)])
def test_one_tree_gives_all_settings(rows, label, regression):
    down, test = rows
    grown = trees.grow_tree(down, trees.TreeParams(8, 30), label, regression=regression)
    nodes = trees.TreeNodes(grown)
    leaf = [int(r.leaf) for r in grown.setLeafCol("leaf").transform(test).orderBy("id").select("leaf").collect()]
    for complexity, depth in [(0.005, 8), (0.005, 3), (0.03, 5), (0.2, 8)]:
        alone = trees.fit_tree(down, trees.TreeParams(depth, 30, complexity), label, regression=regression)
        want = [r.prediction for r in alone.transform(test).orderBy("id").select("prediction").collect()]
        assert np.allclose(nodes.prediction[nodes.ends(complexity, depth)[nodes.leaves]][leaf], want)


def test_searches_cover_the_grid(spark, sf0001):
    grid = {"v": 3, "complexities": [0.005, 0.1], "min_sizes": (6, 30), "depths": (2, 5)}
    found = S.cv_tree_classifier(spark, sf0001, **grid).collect()
    assert [(r.cost_complexity, r.min_n, r.tree_depth) for r in found] == [(c, n, d) for c in (0.005, 0.1) for n in (6, 30) for d in (2, 5)]
    assert [r.best for r in found].index(True) == int(np.argmax([r.mean_recall for r in found])) and sum(r.best for r in found) == 1
    found = S.cv_tree_regressor(spark, sf0001, **grid).collect()
    assert [r.best for r in found].index(True) == int(np.argmin([r.mean_rmse for r in found])) and all(0 <= r.mean_recall <= 1 for r in found)
