"""A random forest for two classes, for tables of any size.

Trees grow level by level, all at once. Each feature is cut into bins. Per
level one Spark job counts the labels by tree, node, feature and bin, adds the
counts up by a shuffle and picks each node's best split (Gini). Only splits
reach the driver. Every tree draws its rows with replacement, and every node
its features. Of two children of a node, only the one with fewer rows is
counted; the other one's counts are what is left of their parent's.

The rows are packed once: two bytes a feature, one block a partition. Work
and memory grow with the rows; the counts that are shuffled grow with the
blocks, so blocks are large, and trees are dealt to tasks of their own.

A row doesn't walk down a tree node by node. Each bin of a feature has a bit
pattern of the places it leaves open some levels further down, and the one
place that all features leave open is where the row ends up. Where no counted
node lies, no place is left open, so most rows drop out before they arrive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Packed rows per block and trees per task.
BLOCK_ROWS = 1_000_000
TREES_PER_TASK = 10
# Neighbouring nodes whose children's counts are added up and split together.
PARENTS_PER_GROUP = 32
# Rows that are taken down a tree at once, a multiple of four, and levels that they go in a step.
ROWS_PER_WALK = 32_768
LEVELS_PER_STEP = 5
# How often a row is drawn, by a random 16-bit number: a Poisson distribution with mean 1.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)
_FIRST_DRAWN = np.searchsorted(_DRAWS, 1).astype(np.uint16)
# Rows with label 0 and with label 1 are counted in one number: the first below 2^26, the second above.
_UNITS = np.array([1.0, 2.0 ** 26])

# Both labels occur among the rows of a node with this share of label 1.
_MIXED = "({0} > 0 AND {0} < 1)"


@dataclass
class Paths:
    """The nodes at the places some levels down several trees, and the ways there.

    A step has its levels and a table of bits for the places left open: in the first step by bin and tree, so that
    one look-up serves all trees, later on by tree, start and bin. The bins of all features stand side by side.
    """

    nodes: np.ndarray
    steps: list[tuple[int, np.ndarray]]
    firsts: np.ndarray

    def columns(self, bins: np.ndarray) -> np.ndarray:
        """Where in the tables the bins of each feature are."""
        return bins + self.firsts[:, None]

    def places(self, bins: np.ndarray) -> np.ndarray:
        """The place that each row reaches, by tree."""
        columns = self.columns(bins)
        place = np.zeros((len(self.nodes), bins.shape[1]), np.intp)
        for tree, found in enumerate(self._open(columns)):
            place[tree] = _only_bit(found)
            for levels, tables in self.steps[1:]:
                place[tree] = (place[tree] << levels) + _only_bit(self._left_open(tables[tree], place[tree], columns))
        return place

    def arrivals(self, columns: np.ndarray, drawn: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """By tree, those of its drawn rows for which a place is left open, and their places."""
        if not self.steps:
            for mine in drawn:
                rows = np.flatnonzero(mine)
                yield rows, np.zeros(len(rows), np.intp)
        for tree, found in enumerate(self._open(columns)):
            rows = np.flatnonzero((found != 0) & drawn[tree])
            place = _only_bit(_at(found, rows))
            for levels, tables in self.steps[1:]:
                found = self._left_open(tables[tree], place, columns, rows)
                some = np.flatnonzero(found)
                rows, place = _at(rows, some), (_at(place, some) << levels) + _only_bit(_at(found, some))
            yield rows, place

    def _open(self, columns: np.ndarray) -> np.ndarray:
        """The places left open after the first step, by tree and row."""
        if not self.steps:
            return np.empty((0, 0), np.uint32)
        table = self.steps[0][1]
        found = table.take(columns[0], axis=0, mode="clip")
        for c in columns[1:]:
            found &= table.take(c, axis=0, mode="clip")
        return np.ascontiguousarray(found.T)

    def _left_open(self, table: np.ndarray, place: np.ndarray, columns: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """The places left open after a later step of one tree, for all rows or the given ones."""
        found, start = None, place * table.shape[1]
        for c in columns:
            bits = _at(table, start + (c if rows is None else _at(c, rows)))
            found = bits if found is None else np.bitwise_and(found, bits, out=found)
        return found


def _at(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The values at positions that are known to exist, which saves a check of each."""
    return values.take(positions, mode="clip")


def _only_bit(patterns: np.ndarray) -> np.ndarray:
    """The position of each pattern's one bit: the exponent, if it is read as a floating-point number."""
    return (patterns.astype(np.float32).view(np.int32) >> 23) - 127


@dataclass
class Forest:
    """Per feature the cuts between bins; per tree and node its split and its share of label 1.

    Node n has the children 2n+1 and 2n+2. Rows in a bin above ``threshold`` go to the second. Leaves have feature -1.
    """

    cuts: list[np.ndarray]
    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray

    def bins(self, columns: list[np.ndarray]) -> np.ndarray:
        """The bins of each feature, one row of the result a feature."""
        return np.stack([np.searchsorted(c, x) for c, x in zip(self.cuts, columns)]).astype(np.uint16)

    def paths(self, trees: Iterable[int], depth: int, wanted: list[np.ndarray] | None = None) -> Paths:
        """The ways down to the nodes that are reached after ``depth`` splits, or before at a leaf.

        With ``wanted``, nodes at that depth by tree, the ways to all others are closed.
        """
        widths = [len(c) + 1 for c in self.cuts]
        nodes, steps = zip(*(self._paths(tree, depth, widths, None if wanted is None else wanted[tree]) for tree in trees))
        tables = [(min(LEVELS_PER_STEP, depth - i * LEVELS_PER_STEP), np.stack(t)) for i, t in enumerate(zip(*steps))]
        if tables:
            tables[0] = (tables[0][0], np.ascontiguousarray(tables[0][1][:, 0].T))
        return Paths(np.stack(nodes), tables, np.cumsum([0, *widths[:-1]]))

    def _paths(self, tree: int, depth: int, widths: list[int], wanted: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray]]:
        nodes, steps = np.zeros(1, np.intp), []
        for top in range(0, depth, LEVELS_PER_STEP):
            levels = min(LEVELS_PER_STEP, depth - top)
            steps.append(np.full((len(nodes), sum(widths)), 2 ** 2 ** levels - 1, np.uint32))
            tables = np.split(steps[-1], np.cumsum(widths[:-1]), axis=1)
            for level in range(levels):
                # All rows at a leaf go on to the left, where the same leaf stands again.
                leaf = self.feature[tree, nodes] < 0
                feature, threshold = np.where(leaf, 0, self.feature[tree, nodes]), np.where(leaf, 65535, self.threshold[tree, nodes])
                half = 2 ** (levels - level - 1)
                left = ((2 ** half - 1) << (2 * half * (np.arange(len(nodes)) % 2 ** level))).astype(np.uint32)
                right = left << np.uint32(half)
                for f, table in enumerate(tables):
                    mine = np.flatnonzero(feature == f)
                    if len(mine):
                        still_open = np.where(np.arange(table.shape[1]) > threshold[mine, None], ~left[mine, None], ~right[mine, None])
                        place = mine >> level
                        first = np.flatnonzero(np.diff(place, prepend=-1))
                        table[place[first]] &= np.bitwise_and.reduceat(still_open, first, axis=0)
                nodes = np.stack([np.where(leaf, nodes, 2 * nodes + 1), np.where(leaf, nodes, 2 * nodes + 2)], axis=1).ravel()
        if wanted is not None:
            is_wanted = np.isin(nodes, wanted)
            for step in steps:
                ends = min(len(step) * 2 ** LEVELS_PER_STEP, len(nodes))
                still_open = is_wanted.reshape(ends, -1).any(axis=1).reshape(len(step), -1)
                step &= (still_open << np.arange(still_open.shape[1])).sum(axis=1).astype(np.uint32)[:, None]
        return nodes, steps

    @cached_property
    def _full_paths(self) -> list[Paths]:
        depth = (self.feature.shape[1] + 1).bit_length() - 2
        trees = range(len(self.feature))
        return [self.paths(trees[t:t + TREES_PER_TASK], depth) for t in trees[::TREES_PER_TASK]]

    def probability(self, columns: list[np.ndarray]) -> np.ndarray:
        """The mean share of label 1 in the leaves that each row reaches."""
        bins = self.bins(columns)
        total = np.zeros(bins.shape[1])
        for at in range(0, len(total), ROWS_PER_WALK):
            part = bins[:, at:at + ROWS_PER_WALK].astype(np.intp)
            shares = iter(self.share)
            for paths in self._full_paths:
                for nodes, place, share in zip(paths.nodes, paths.places(part), shares):
                    total[at:at + ROWS_PER_WALK] += share[nodes].take(place)
        return total / len(self.feature)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes in use and the cuts as two tables."""
        tree, node = np.nonzero(~np.isnan(self.share))
        nodes = pa.table({"tree": tree, "node": node, "feature": self.feature[tree, node].astype(np.int64),
                          "threshold": self.threshold[tree, node].astype(np.int64), "share": self.share[tree, node]})
        spark.createDataFrame(nodes).write.parquet(f"{path}/nodes")
        cuts = [(i, c.tolist()) for i, c in enumerate(self.cuts)]
        spark.createDataFrame(cuts, "feature int, cuts array<double>").write.parquet(f"{path}/cuts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        cuts = [np.array(r.cuts, dtype=float) for r in spark.read.parquet(f"{path}/cuts").orderBy("feature").collect()]
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        depth = int(nodes.node.max() + 1).bit_length() - 1
        out = cls.empty(cuts, int(nodes.tree.max()) + 1, depth)
        for name in ("feature", "threshold", "share"):
            getattr(out, name)[nodes.tree, nodes.node] = nodes[name]
        return out

    @classmethod
    def empty(cls, cuts: list[np.ndarray], trees: int, depth: int) -> Forest:
        shape = (trees, 2 ** (depth + 1) - 1)
        return cls(cuts, np.full(shape, -1, np.int8), np.zeros(shape, np.uint16), np.full(shape, np.nan))


def cuts_of(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Cuts between all distinct values, or else between bins with about equally many rows."""
    distinct = np.unique(values)
    if len(distinct) <= max_bins:
        return (distinct[1:] + distinct[:-1]) / 2
    return np.unique(np.quantile(values, np.arange(1, max_bins) / max_bins, method="inverted_cdf"))


def _pack(forest: Forest, columns: list[str], label: str):
    """Rows of a partition as blocks: bins and labels as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, held, rows, number = TaskContext.get().partitionId(), [], 0, 0

        def block():
            bins, labels = (np.concatenate(x, axis=-1) for x in zip(*held))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "bins": [bins.tobytes()], "labels": [labels.tobytes()]})

        for b in batches:
            held.append((forest.bins([b[c].to_numpy(zero_copy_only=False) for c in columns]),
                         b[label].to_numpy(zero_copy_only=False).astype(np.uint8)))
            rows += b.num_rows
            if rows >= 2 * BLOCK_ROWS:
                yield block()
                held, rows, number = [], 0, number + 1
        if rows:
            yield block()
    return pack


def _node_features(seed: int, tree: int, nodes: np.ndarray, features: int, chosen: int) -> np.ndarray:
    """The features that each node may split by."""
    drawn = [np.random.default_rng([seed, tree, n]).permutation(features)[:chosen] for n in nodes]
    return np.array(drawn, np.int8).reshape(len(nodes), chosen)


def _groups(nodes: np.ndarray) -> np.ndarray:
    """The groups in which nodes are split, by their parents."""
    return ((nodes - 1) // 2 + 1) // PARENTS_PER_GROUP


def _count(forest: Forest, counted: list[np.ndarray], level: int, seed: int):
    """Label counts of the counted nodes by label, feature and bin, for each block and its trees."""
    width = sum(len(c) + 1 for c in forest.cuts)

    def block_counts(trees: list[int], bins: np.ndarray, labels: np.ndarray, key: list[int]) -> Iterator[np.ndarray]:
        paths = forest.paths(trees, level, counted)
        numbers = [np.searchsorted(counted[tree], nodes) * width for tree, nodes in zip(trees, paths.nodes)]
        random = [np.random.default_rng([seed, tree, *key]) for tree in trees]
        sums = [np.zeros(len(counted[tree]) * width) for tree in trees]
        for at in range(0, len(labels), ROWS_PER_WALK):
            columns, units = paths.columns(bins[:, at:at + ROWS_PER_WALK]), _UNITS.take(labels[at:at + ROWS_PER_WALK])
            # Four 16-bit numbers are cut from one of 64 bits.
            luck = [r.integers(0, 2 ** 64, -(-len(units) // 4), np.uint64).view(np.uint16)[:len(units)] for r in random]
            for total, number, mine, (rows, place) in zip(sums, numbers, luck, paths.arrivals(columns, [x >= _FIRST_DRAWN for x in luck])):
                start = _at(number, place)
                weight = _at(_DRAWS, _at(mine, rows)) * _at(units, rows)
                for c in columns:
                    np.add.at(total, start + _at(c, rows), weight)
        for total in sums:
            ones, zeros = np.divmod(total.reshape(-1, width), _UNITS[1])
            yield np.stack([zeros, ones], axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                labels = np.frombuffer(row["labels"], np.uint8)
                bins = np.frombuffer(row["bins"], np.uint16).reshape(-1, len(labels))
                trees = [t for t in range(row["first_tree"], min(row["first_tree"] + TREES_PER_TASK, len(counted))) if len(counted[t])]
                if trees:
                    for tree, counts in zip(trees, block_counts(trees, bins, labels, [row["part"], row["number"]])):
                        counts = counts.astype(np.min_scalar_type(int(counts.max())))
                        groups, first = np.unique(_groups(counted[tree]), return_index=True)
                        yield pa.RecordBatch.from_pydict({
                            "tree": [tree] * len(groups), "group": groups, "node": [-1] * len(groups), "size": [counts.itemsize] * len(groups),
                            "counts": [c.tobytes() for c in np.split(counts, first[1:])]})
    return count


def _best_splits(forest: Forest, open_nodes: list[np.ndarray], counted: list[np.ndarray], chosen: list[np.ndarray]):
    """For a group of nodes, the split with the greatest Gini gain, feature -1 where none gains, and all their counts."""
    widths = [len(c) + 1 for c in forest.cuts]
    width, ends = max(widths), np.cumsum(widths)

    def node_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the open nodes: those counted in blocks, and their siblings by what is left of the parents'."""
        tree, group = table["tree"][0].as_py(), table["group"][0].as_py()
        nodes = counted[tree][_groups(counted[tree]) == group]
        parents = (nodes - 1) // 2
        sums, whole = np.zeros((2, len(nodes), 2 * ends[-1]), np.int64)
        for node, size, data in zip(table["node"].to_pylist(), table["size"].to_pylist(), table["counts"]):
            found = np.frombuffer(data.as_buffer(), f"u{size}")
            if node < 0:
                sums += found.reshape(sums.shape)
            else:
                whole[np.searchsorted(parents, node)] = found
        if nodes[0] > 0:
            nodes, sums = np.concatenate([nodes, 4 * parents + 3 - nodes]), np.concatenate([sums, whole - sums])
        is_open = np.isin(nodes, open_nodes[tree])
        return nodes[is_open], sums[is_open].reshape(-1, 2, ends[-1])

    def best(table: pa.Table) -> pa.Table:
        tree = table["tree"][0].as_py()
        nodes, all_counts = node_counts(table)
        features = chosen[tree][np.searchsorted(open_nodes[tree], nodes)]
        per_node = features.shape[1]
        counts = np.zeros((len(nodes), per_node, 2, width), np.int64)
        for f, (end, w) in enumerate(zip(ends, widths)):
            node, nth = np.nonzero(features == f)
            counts[node, nth, :, :w] = all_counts[node, :, end - w:end]
        left = counts.cumsum(axis=3).swapaxes(2, 3).astype(float)
        total = left[:, :1, -1:]
        right = total - left

        def purity(x):
            n = x.sum(axis=-1)
            return (x ** 2).sum(axis=-1) / np.maximum(n, 1)

        gain = ((purity(left) + purity(right) - purity(total)) / np.maximum(total.sum(axis=-1), 1)).reshape(len(nodes), -1)
        at, row = gain.argmax(axis=1), np.arange(len(nodes))
        feature = features[row, at // width]

        def at_split(x):
            return np.broadcast_to(x, left.shape).reshape(len(nodes), -1, 2)[row, at]

        def share(x):
            return at_split(x)[:, 1] / np.maximum(at_split(x).sum(axis=-1), 1)

        smaller = 2 * nodes + np.where(at_split(left).sum(axis=-1) <= at_split(right).sum(axis=-1), 1, 2)
        all_counts = all_counts.astype(np.min_scalar_type(int(all_counts.max())))
        return pa.table({"tree": np.full(len(nodes), tree), "node": nodes.astype(np.int64),
                         "feature": np.where(gain[row, at] > 1e-12, feature, -1).astype(np.int64), "threshold": (at % width).astype(np.int64),
                         "share": share(total), "left_share": share(left), "right_share": share(right),
                         "smaller": smaller.astype(np.int64), "size": np.full(len(nodes), all_counts.itemsize), "counts": [c.tobytes() for c in all_counts]})
    return best


def fit(rows: DataFrame, columns: list[str], label: str, order: list[str], cuts: list[np.ndarray], count: int,
        trees: int, depth: int, features_per_node: int, seed: int) -> Forest:
    """Grow a forest on about ``count`` rows. ``order`` and the other columns sort them, so that equal tables give equal forests."""
    spark, forest = rows.sparkSession, Forest.empty(cuts, trees, depth)
    keys = [*order, *columns, label]
    parts = count // BLOCK_ROWS + 1
    # Many small blocks would cost as much as large ones: whatever the shuffle's width, pack no more than needed.
    blocks = (rows.select(*dict.fromkeys(keys)).repartition(parts, *keys).sortWithinPartitions(*keys).coalesce(parts)
              .mapInArrow(_pack(forest, columns, label), "part long, number long, bins binary, labels binary").checkpoint())
    tasks = -(-trees // TREES_PER_TASK)
    dealt = spark.range(0, tasks, 1, tasks).select((F.col("id") * TREES_PER_TASK).alias("first_tree"))
    work = blocks.crossJoin(dealt.hint("shuffle_replicate_nl"))
    open_nodes = counted = [np.array([0])] * trees
    known = None
    for level in range(depth):
        chosen = [_node_features(seed, tree, nodes, len(columns), features_per_node) for tree, nodes in enumerate(open_nodes)]
        counts = work.mapInArrow(_count(forest, counted, level, seed), "tree long, group long, node long, size long, counts binary")
        best = (counts.union(known) if known else counts).groupBy("tree", "group").applyInArrow(
            _best_splits(forest, open_nodes, counted, chosen),
            "tree long, node long, feature long, threshold long, share double, left_share double, right_share double, "
            "smaller long, size long, counts binary")
        if level + 1 < depth:
            best = best.checkpoint()
            known = best.where(f"feature >= 0 AND ({_MIXED.format('left_share')} OR {_MIXED.format('right_share')})").select(
                "tree", F.floor((F.col("node") + 1) / PARENTS_PER_GROUP).alias("group"), "node", "size", "counts")
        splits = best.drop("size", "counts").toPandas()
        tree, node = splits.tree.to_numpy(), splits.node.to_numpy()
        forest.feature[tree, node], forest.threshold[tree, node], forest.share[tree, node] = splits.feature, splits.threshold, splits.share
        splits = splits[splits.feature >= 0]
        tree = np.tile(splits.tree, 2)
        node = np.concatenate([2 * splits.node + 1, 2 * splits.node + 2])
        share = np.concatenate([splits.left_share, splits.right_share])
        forest.share[tree, node] = share
        mixed = (share > 0) & (share < 1)
        if not mixed.any():
            break
        open_nodes = [np.sort(node[mixed & (tree == t)]) for t in range(trees)]
        goes_on = mixed.reshape(2, -1).any(axis=0)
        counted = [np.sort(splits.smaller[goes_on & (splits.tree == t)].to_numpy()) for t in range(trees)]
    return forest
