"""Tree models on MLlib: pruned trees, exact vote shares, AdaBoost, leaf descriptions, importance.

All fitting is done by MLlib's distributed tree learners (binned split search on
executors). AdaBoost is a short loop of weighted tree fits whose row weights are
checkpointed every round, so the lineage never grows with the number of rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, work_folder


# Least share of the training rows in a leaf, so that a tree's size does not grow with the table.
SMALLEST_SHARE = 1e-4
# How many draws, one for every row and tree, one task of a forest's fit holds: 4 bytes each, and as much for known nodes.
DRAWS_PER_TASK = 80_000_000


@dataclass
class TreeParams:
    """CART-style settings: depth, minimum node size to split, complexity.

    A split must lower the tree's total error by ``cost_complexity`` times the error of its root for
    every leaf that it adds; the tree is grown without that rule and then pruned by it.
    """

    depth: int = 30
    min_n: int = 20
    cost_complexity: float = 0.01

    def spark_params(self) -> dict:
        """Settings for growing; the size needed to split a node becomes a minimum size of each child (a third of it)."""
        if self.depth > 30:
            raise ValueError(f"depth {self.depth}: MLlib grows trees of at most 30 levels")
        return {"maxDepth": int(self.depth), "minInstancesPerNode": max(1, int(round(self.min_n / 3))),
                "minWeightFractionPerNode": SMALLEST_SHARE}


def grow_tree(data: DataFrame, params: TreeParams, label: str, seed: int = 1, regression: bool = False):
    """An unpruned MLlib tree: of classes by Gini impurity, or of numbers by squared error."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.regression import DecisionTreeRegressor

    kind = DecisionTreeRegressor if regression else DecisionTreeClassifier
    return kind(labelCol=label, featuresCol="features", seed=seed, **params.spark_params()).fit(data)


class TreeNodes:
    """The nodes of a fitted tree from left to right, every parent before its children, and how to prune them.

    The error of a node is what it would add to the training error as a leaf: its misclassified rows,
    or its squared deviations from the mean.
    """

    def __init__(self, model):
        spark = SparkSession.active()
        self.path = work_folder(spark, "tree")
        model.write().save(self.path)
        self.table = spark.read.parquet(f"{self.path}/data")
        self.rows = sorted(self.table.collect(), key=lambda r: r["id"])  # as large as the model
        stats = np.array([r["impurityStats"] for r in self.rows])
        if hasattr(model, "numClasses"):
            self.error = stats.sum(1) - stats.max(1)
        else:
            self.error = np.maximum(0, stats[:, 2] - stats[:, 1] ** 2 / stats[:, 0])
        self.prediction = np.array([r["prediction"] for r in self.rows])
        self.children = [(r["leftChild"], r["rightChild"]) for r in self.rows]
        self.depth = np.zeros(len(self.rows), int)
        for i, own in enumerate(self.children):
            if own[0] >= 0:
                self.depth[list(own)] = self.depth[i] + 1
        self.leaves = np.array([i for i, own in enumerate(self.children) if own[0] < 0])

    def ends(self, complexity: float, depth: int = 30) -> np.ndarray:
        """For every node the one that its rows end in, once the tree is cut at ``depth`` and pruned.

        From the leaves upwards, a node keeps its children if their best subtrees cost less than the
        node as a leaf, where every leaf costs its error and the price of a leaf.
        """
        price = complexity * self.error[0]
        cost = self.error + price
        kept = np.zeros(len(cost), bool)
        for i in reversed(range(len(cost))):
            a, b = self.children[i]
            if a >= 0 and self.depth[i] < depth and cost[a] + cost[b] < cost[i] * (1 - 1e-12):
                cost[i], kept[i] = cost[a] + cost[b], True
        end = np.arange(len(cost))
        for i, own in enumerate(self.children):
            if own[0] >= 0 and not (kept[i] and end[i] == i):
                end[list(own)] = end[i]
        return end


def pruned(model, complexity: float):
    """The model with the branches cut that do not pay for their leaves."""
    nodes = TreeNodes(model)
    spark, end = nodes.table.sparkSession, nodes.ends(complexity)
    kept = [i for i in range(len(end)) if end[i] == i]
    if len(kept) == len(end):
        return model
    number = {old: new for new, old in enumerate(kept)}
    leaf = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": (-1, [], -1)}
    rows = []
    for i in kept:
        row, (a, b) = nodes.rows[i].asDict(), nodes.children[i]
        own = {"leftChild": number[a], "rightChild": number[b]} if a in number else leaf
        rows.append(tuple((row | own | {"id": number[i]})[c] for c in nodes.table.columns))
    path = work_folder(spark, "tree")
    spark.read.text(f"{nodes.path}/metadata").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(rows, nodes.table.schema).coalesce(1).write.parquet(f"{path}/data")
    return type(model).load(path)


def fit_tree(data: DataFrame, params: TreeParams, label: str, seed: int = 1, regression: bool = False):
    """A grown and pruned tree as an MLlib model."""
    return pruned(grow_tree(data, params, label, seed, regression), params.cost_complexity)


def sized_for_forest(data: DataFrame, num_trees: int, draws_per_task: int = DRAWS_PER_TASK) -> DataFrame:
    """``data`` in enough partitions for a forest's fit, which keeps a number for every row and tree.

    Partitions that are small enough stay as they are. Checkpoint what is costly to compute first: the rows are counted.
    """
    needed = -(-data.count() * num_trees // draws_per_task)
    return data.repartition(needed) if needed > data.rdd.getNumPartitions() else data


def leaf_predictions(model, depths: list[int]) -> np.ndarray:
    """What every tree of a forest predicts in each of its leaves, had it been grown to each of ``depths`` only.

    The array has the axes depth, tree and leaf (from left to right), and is as large as the model. A node's
    split does not depend on how deep the tree grows below it, so a tree cut at a depth is the tree grown to it.
    """
    spark = SparkSession.active()
    path = work_folder(spark, "forest")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction").toPandas()
    found = []
    for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):  # ids follow the tree from left to right
        left, right = tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy()
        level = np.zeros(len(tree), int)
        values = np.tile(tree["prediction"].to_numpy(), (len(depths), 1))
        for i in np.flatnonzero(left >= 0):
            own = [left[i], right[i]]
            level[own] = level[i] + 1
            for row, depth in zip(values, depths):
                if level[i] >= depth:
                    row[own] = row[i]
        found.append(values[:, left < 0])
    out = np.zeros((len(depths), len(found), max(v.shape[1] for v in found)))
    for t, values in enumerate(found):
        out[:, t, :values.shape[1]] = values
    return out


def tree_means(model, df: DataFrame, sizes: dict[str, int | tuple[int, int]]) -> DataFrame:
    """Add columns with the mean prediction of a forest's first trees: {column name: number of trees}.

    With (number of trees, depth) the trees count as if grown to that depth only. One pass finds every
    tree's leaf for a row; what the leaves predict goes to the tasks in a broadcast variable.
    """
    from pyspark.ml.functions import vector_to_array

    deepest = model.getMaxDepth()
    wanted = [n if isinstance(n, tuple) else (n, deepest) for n in sizes.values()]
    depths = sorted({depth for _, depth in wanted})
    bc = df.sparkSession.sparkContext.broadcast(leaf_predictions(model, depths))
    names = [f"m{i}" for i in range(len(wanted))]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def means(leaf: pd.Series) -> pd.DataFrame:
        predictions = bc.value
        out = np.empty((len(leaf), len(wanted)))
        for lo in range(0, len(leaf), 1024):  # bounds what a task holds for every row and tree
            at = np.stack(leaf.iloc[lo:lo + 1024].to_numpy()).astype(int)
            for d, depth in enumerate(depths):
                sums = np.cumsum(predictions[d][np.arange(at.shape[1]), at], axis=1)
                for i, (n, own) in enumerate(wanted):
                    if own == depth:
                        out[lo:lo + 1024, i] = sums[:, n - 1] / n
        return pd.DataFrame(out, columns=names)

    found = model.copy()
    for name in ("predictionCol", "rawPredictionCol", "probabilityCol"):
        if found.hasParam(name):
            found.set(found.getParam(name), "")
    found.set(found.leafCol, "_leaf")
    rows = found.transform(df).withColumn("_means", means(vector_to_array("_leaf")))
    return rows.withColumns({name: F.col(f"_means.{m}") for name, m in zip(sizes, names)}).drop("_leaf", "_means")


def vote_share(model, df: DataFrame, out: str = "probability") -> DataFrame:
    """Share of a forest's trees that predict class 1 (each tree votes with its leaf's class)."""
    return tree_means(model, df, {out: model.getNumTrees})


@dataclass
class AdaBoostModel:
    trees: list
    alphas: list[float]

    def first(self, rounds: int) -> AdaBoostModel:
        """The model as it was after so many rounds."""
        return AdaBoostModel(self.trees[:rounds], self.alphas[:rounds])

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        """Weighted share of the trees voting 1 (alpha-weighted)."""
        total = sum(self.alphas) or 1.0
        scored = df.withColumn("_s", F.lit(0.0))
        for i, (tree, a) in enumerate(zip(self.trees, self.alphas)):
            t = tree.copy().setPredictionCol("_tp").setRawPredictionCol("").setProbabilityCol("")
            scored = t.transform(scored).withColumn("_s", F.col("_s") + F.lit(a) * F.col("_tp")).drop("_tp")
        return scored.withColumn(out, F.col("_s") / F.lit(total)).drop("_s")


def fit_adaboost(data: DataFrame, rounds: int = 20, depth: int = 3, label: str = "pobre", seed: int = 1) -> AdaBoostModel:
    """AdaBoost.M1: each round fits a weighted tree, then multiplies the weights of its mistakes by (1-e)/e.

    Stops early when a tree is no better than chance (e >= 0.5) or perfect (e = 0).
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    rows = data.select("features", F.col(label).cast("double").alias(label), F.lit(1.0).alias("_w"))
    trees, alphas = [], []
    for r in range(rounds):
        rows = cut_lineage(rows)
        est = DecisionTreeClassifier(labelCol=label, featuresCol="features", weightCol="_w", maxDepth=depth,
                                     seed=seed + r, predictionCol="_tp", rawPredictionCol="", probabilityCol="")
        tree = est.fit(rows)
        scored = tree.transform(rows).withColumn("_miss", (F.col("_tp") != F.col(label)).cast("double"))
        agg = scored.agg(F.sum(F.col("_w") * F.col("_miss")).alias("bad"), F.sum("_w").alias("all")).first()
        e = (agg["bad"] or 0.0) / agg["all"]
        if e >= 0.5 and trees:
            break
        e = min(max(e, 1e-10), 0.5 - 1e-10)
        a = log((1 - e) / e)
        trees.append(tree)
        alphas.append(a)
        if e <= 1e-10:
            break
        rows = scored.select("features", label, (F.col("_w") * F.exp(F.lit(a) * F.col("_miss"))).alias("_w"))
    return AdaBoostModel(trees, alphas)


def _walk(node, names: list[str], path: list[str], out: list):
    kind = node.getClass().getSimpleName()
    if kind == "InternalNode":
        split = node.split()
        feature = names[split.featureIndex()]
        threshold = split.threshold()
        # full round-trip precision, so a rule selects exactly the rows of its leaf
        _walk(node.leftChild(), names, path + [f"{feature} <= {threshold!r}"], out)
        _walk(node.rightChild(), names, path + [f"{feature} > {threshold!r}"], out)
    else:
        out.append((" and ".join(path) if path else "(all rows)", float(node.prediction())))


def leaf_rules(model, names: list[str]) -> list[tuple[int, str, float]]:
    """(leaf index, rule, predicted value) in the order MLlib numbers leaves (left to right)."""
    out: list = []
    _walk(model._java_obj.rootNode(), names, [], out)
    return [(i, rule, pred) for i, (rule, pred) in enumerate(out)]


def tree_segments(model, names: list[str], train: DataFrame, label: str = "pobre") -> DataFrame:
    """One row per leaf: rule, rows reaching it, their share, class-1 share and predicted class."""
    spark = train.sparkSession
    rules = spark.createDataFrame(leaf_rules(model, names), "leaf int, rule string, prediction double")
    leafed = model.copy().setLeafCol("_leaf").setPredictionCol("_p").setRawPredictionCol("").setProbabilityCol("")
    counts = (leafed.transform(train).groupBy(F.col("_leaf").cast("int").alias("leaf"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("class_1_share")))
    total = train.count()
    return rules.join(counts, "leaf", "left").select(
        "leaf", "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) / F.lit(float(total))).alias("share"), "class_1_share",
        F.col("prediction").cast("int").alias("prediction"))


def importance_table(spark, names: list[str], values) -> DataFrame:
    """Predictors with importance > 0: share of the sum, 0-100 scale, rank (ties by name)."""
    from pyspark.sql import Window

    rows = [(n, float(v)) for n, v in zip(names, values) if float(v) > 0]
    df = spark.createDataFrame(rows, "predictor string, importance double")
    allw = Window.partitionBy()  # one row per predictor: model-sized
    lo, hi, tot = F.min("importance").over(allw), F.max("importance").over(allw), F.sum("importance").over(allw)
    scaled = F.when(hi > lo, F.lit(100.0) * (F.col("importance") - lo) / (hi - lo)).otherwise(F.lit(100.0))
    ranked = df.select("predictor", "importance", (F.col("importance") / tot).alias("share"), scaled.alias("scaled"))
    order = Window.orderBy(F.col("importance").desc(), F.col("predictor"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))
