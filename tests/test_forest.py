"""The random forest on made-up tables: exact splits, blocks, and the work of large tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigilkit.ml import forest


def _rows(spark, n):
    """Label 1 where a is above 6 and b is odd; c is noise."""
    rows = spark.range(n).select("id", (F.col("id") % 10).cast("double").alias("a"), (F.floor(F.col("id") / 10) % 4).cast("double").alias("b"),
                                 (F.xxhash64("id") % 50).cast("double").alias("c"))
    return rows.withColumn("label", ((F.col("a") > 6) & (F.col("b") % 2 == 1)).cast("double"))


def _fit(rows, n, trees=8, depth=6):
    cuts = [forest.cuts_of(np.arange(k, dtype=float), 64) for k in (10, 4)] + [forest.cuts_of(np.arange(-49, 50, dtype=float), 64)]
    return forest.fit(rows, ["a", "b", "c"], "label", ["id"], cuts, n, trees, depth, 2, 42)


def test_forest_learns_a_rule_and_is_the_same_after_loading(spark, tmp_path):
    rows = _rows(spark, 4000)
    fitted = _fit(rows, 4000)
    seen = rows.toPandas()
    got = fitted.probability([seen[c].to_numpy() for c in "abc"])
    assert ((got > 0.5) == (seen.label == 1)).all() and got.min() >= 0 and got.max() <= 1
    again = _fit(rows.repartition(5), 4000)
    assert (again.feature == fitted.feature).all() and np.array_equal(again.share, fitted.share, equal_nan=True)
    fitted.save(spark, str(tmp_path / "forest"))
    loaded = forest.Forest.load(spark, str(tmp_path / "forest"))
    assert (loaded.probability([seen[c].to_numpy() for c in "abc"]) == got).all()


def test_root_split_is_the_best_of_the_drawn_rows(spark):
    """With all rows alike in the other features, the only cut that gains is found in every tree."""
    rows = spark.range(600).select("id", (F.col("id") % 3).cast("double").alias("a"), F.lit(0.0).alias("b"))
    rows = rows.withColumn("label", (F.col("a") == 2).cast("double"))
    fitted = forest.fit(rows, ["a", "b"], "label", ["id"], [np.array([0.5, 1.5]), np.array([])], 600, 5, 3, 2, 1)
    assert (fitted.feature[:, 0] == 0).all() and (fitted.threshold[:, 0] == 1).all()
    assert (fitted.share[:, 1] == 0).all() and (fitted.share[:, 2] == 1).all() and (fitted.feature[:, 1:] == -1).all()


def test_jobs_do_not_grow_with_rows_or_trees(spark):
    """Every level of all trees is one pass over the rows, however many there are."""
    def stages(n, trees):
        name = f"forest{n}x{trees}"
        spark.sparkContext.setJobGroup(name, name)
        _fit(_rows(spark, n), n, trees, 4)
        tracker = spark.sparkContext.statusTracker()
        infos = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds]
        spark.sparkContext.setJobGroup("other", "other")
        return len(tracker.getJobIdsForGroup(name)), max(i.numTasks for i in infos if i)

    jobs, _ = stages(2_000, 5)
    many, tasks = stages(60_000, 40)
    assert many <= jobs + 2 and tasks <= 8


@pytest.mark.parametrize("depth", [0, 3, 5, 6, 8])
def test_one_look_up_finds_the_nodes_of_several_trees(depth):
    """The same nodes as by going down each tree node by node, leaves on the way included."""
    random = np.random.default_rng(1)
    trees = forest.Forest.empty([np.arange(k) + 0.5 for k in (6, 0, 40)], 3, 8)
    trees.feature[:, :255] = random.choice([-1, 0, 2, 2, 0], (3, 255))
    trees.threshold[:] = random.integers(0, 6, trees.threshold.shape)
    bins = np.stack([random.integers(0, k + 1, 500) for k in (6, 0, 40)])
    paths = trees.paths(range(3), depth)
    for tree, places in enumerate(paths.places(bins)):
        for row, place in zip(bins.T, places):
            node = 0
            for _ in range(depth):
                if trees.feature[tree, node] >= 0:
                    node = 2 * node + 1 + (row[trees.feature[tree, node]] > trees.threshold[tree, node])
            assert paths.nodes[tree][place] == node


@pytest.mark.parametrize("depth", [1, 4, 7])
def test_only_drawn_rows_of_wanted_nodes_arrive(depth):
    """Other rows are left behind on the way, so that nothing is looked up for them."""
    random = np.random.default_rng(2)
    trees = forest.Forest.empty([np.arange(k) + 0.5 for k in (6, 0, 40)], 2, 7)
    trees.feature[:, :127] = random.choice([0, 2], (2, 127))
    trees.threshold[:] = random.integers(0, 6, trees.threshold.shape)
    bins = np.stack([random.integers(0, k + 1, 500) for k in (6, 0, 40)])
    everywhere = trees.paths(range(2), depth)
    nodes = [n[place] for n, place in zip(everywhere.nodes, everywhere.places(bins))]
    wanted, drawn = [np.unique(n)[::2] for n in nodes], random.random((2, 500)) < 0.6
    paths = trees.paths(range(2), depth, wanted)
    for tree, (rows, places) in enumerate(paths.arrivals(paths.columns(bins), drawn)):
        assert rows.tolist() == np.flatnonzero(np.isin(nodes[tree], wanted[tree]) & drawn[tree]).tolist()
        assert (paths.nodes[tree][places] == nodes[tree][rows]).all()


def test_one_child_of_a_node_is_counted():
    """The rows of the larger child aren't counted again: they are what is left of the parent's."""
    trees = forest.Forest.empty([np.array([0.5])], 1, 2)
    trees.feature[0, 0] = 0
    bins, labels = np.repeat(np.array([0, 1], np.uint16), [9000, 1000]), np.arange(10_000) % 2
    block = pa.RecordBatch.from_pydict({"part": [0], "number": [0], "first_tree": [0], "bins": [bins.tobytes()],
                                        "labels": [labels.astype(np.uint8).tobytes()]})
    found, = forest._count(trees, [np.array([2])], 1, 42)(iter([block]))
    row, = found.to_pylist()
    by_label_and_bin = np.frombuffer(row["counts"], f"u{row['size']}").reshape(2, 2)
    assert (by_label_and_bin[:, 0] == 0).all() and (abs(by_label_and_bin[:, 1].astype(int) - 500) < 100).all()


@pytest.mark.parametrize("values,cuts", [([3, 1, 1], [2.0]), ([5, 5], []), (range(100), [24, 49, 74])])
def test_cuts(values, cuts):
    assert forest.cuts_of(np.array(values, dtype=float), 4).tolist() == cuts
