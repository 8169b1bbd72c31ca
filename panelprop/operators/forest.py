"""Random forests that are grown, kept and applied on the executors.

Trees that grow until their leaves are pure have nodes in proportion to the
training rows, so a whole forest can be too large for one machine. Only the upper
part of each tree, which cuts the rows into groups of bounded size, is known to
the driver. Each group is then sent to a task that grows the rest of the tree
below it. These lower parts are rows of a table, and scoring sends each row to
the part that it falls into, once for each tree.
"""

from __future__ import annotations

import json
import math
import zlib
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.operators.blocks import distinct_rows, matrix
from panelprop.operators.trees import Rules, Tree, bin_edges, to_bins
from panelprop.session import shared_root

#: Distinct rows that one task grows a lower part from, and that it scores at a time.
GROUP_ROWS = 200_000
#: Shares of leaves are added up as whole numbers of this unit, so that their order does not matter.
_UNIT = 2.0**-40
_PART = "tree int, node int, feature binary, cut binary, left binary, value binary"


def features_tried(subset: str | float, width: int) -> int:
    """How many features a node chooses from: all, their square root or logarithm, or a share of them."""
    named = {"all": width, "sqrt": math.sqrt(width), "auto": math.sqrt(width), "log2": math.log2(max(width, 1)), "onethird": width / 3}
    found = named[subset] if subset in named else float(subset) * (width if "." in str(subset) else 1)
    return min(width, max(1, math.ceil(found)))


def _draw(random: np.random.Generator, nodes: int, width: int, tries: int) -> np.ndarray:
    """The features that may split each node."""
    return np.sort(random.random((nodes, width)).argpartition(tries - 1, 1)[:, :tries], 1)


def _first_cells(chosen: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the bins of each node's features begin if all lie one after the other."""
    own = sizes[chosen]
    return (np.cumsum(own) - own.ravel()).reshape(own.shape), int(own.sum())


def _add_by_bin(x: np.ndarray, node: np.ndarray, values: np.ndarray, chosen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of each of ``values`` by node, drawn feature and bin."""
    first, cells = _first_cells(chosen, sizes)
    cell = (first[node] + np.take_along_axis(x, chosen[node], 1)).ravel()
    return np.stack([np.bincount(cell, np.repeat(v, chosen.shape[1]), cells) for v in values])


def _best(sums: np.ndarray, chosen: np.ndarray, sizes: np.ndarray, rules: Rules) -> tuple[np.ndarray, ...]:
    """For each node whether it splits, feature and bin of the best split, and the sums on both sides."""
    first, own = _first_cells(chosen, sizes)[0].ravel(), sizes[chosen].ravel()
    drawn = np.repeat(np.arange(len(own)), own)
    upto = np.pad(np.cumsum(sums, 1), ((0, 0), (1, 0)))
    left, total = upto[:, 1:] - upto[:, first][:, drawn], (upto[:, first + own] - upto[:, first])[:, drawn]
    right = total - left
    gain = rules.quality(left[0], left[1]) + rules.quality(right[0], right[1]) - rules.quality(total[0], total[1])
    gain = np.where((left[2] > 0.5) & (right[2] > 0.5) & (gain > 1e-9 * total[1]), gain, -np.inf)
    node = drawn // chosen.shape[1]
    hits = np.flatnonzero(np.isfinite(gain) & (gain == np.maximum.reduceat(gain, first[:: chosen.shape[1]])[node]))[::-1]
    at = np.full(len(chosen), -1)
    at[node[hits]] = hits  # of equal splits the first is left
    return at >= 0, chosen.ravel()[drawn[at]], at - first[drawn[at]], left[:, at], right[:, at]


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Which nodes hold both labels."""
    return (sums[0] > 1e-9 * sums[1]) & (sums[0] < (1 - 1e-9) * sums[1])


def grow_part(x: np.ndarray, values: np.ndarray, depth: int, tries: int, sizes: np.ndarray, rules: Rules, random: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow a tree, all nodes of a level at once, from binned rows. ``values`` are
    each row's weight if its label is 1, its weight, and 1. Nodes without a split
    have feature -1; right children follow left ones."""
    node, sums, nodes, levels = np.zeros(len(x), np.int64), values.sum(1)[:, None], 0, []
    while True:
        count = sums.shape[1]
        level = {"feature": np.full(count, -1, np.int32), "cut": np.zeros(count, np.uint8), "left": np.zeros(count, np.int32), "value": sums[0] / np.maximum(sums[1], 1e-300)}
        levels.append(level)
        nodes += count
        mixed = np.flatnonzero(_mixed(sums))
        if not len(mixed) or len(levels) > depth:
            break
        place = np.full(count, -1)
        place[mixed] = np.arange(len(mixed))
        kept = place[node] >= 0
        x, values, node = x[kept], values[:, kept], place[node[kept]]
        chosen = _draw(random, len(mixed), x.shape[1], tries)
        splits, feature, cut, left, right = _best(_add_by_bin(x, node, values, chosen, sizes), chosen, sizes, rules)
        at = np.flatnonzero(splits)
        if not len(at):
            break
        level["feature"][mixed[at]], level["cut"][mixed[at]], level["left"][mixed[at]] = feature[at], cut[at], nodes + 2 * np.arange(len(at))
        place = np.full(len(mixed), -1)
        place[at] = 2 * np.arange(len(at))
        kept = splits[node]
        x, values, node = x[kept], values[:, kept], node[kept]
        node = place[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
        sums = np.stack([left[:, at], right[:, at]], 2).reshape(len(values), -1)
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def part_values(part: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The share of label 1 in the leaf that each binned row falls into."""
    node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[part["feature"][node[moving]] >= 0]):
        at = node[moving]
        node[moving] = part["left"][at] + (x[moving, part["feature"][at]] > part["cut"][at])
    return part["value"][node]


def _pack(edges: list[np.ndarray]):
    """All rows of a partition as one: binned features, positive share, weight and copies."""

    def run(batches):
        parts = [(to_bins(matrix(b.column("x")), edges), *(b.column(c).to_numpy(zero_copy_only=False) for c in ("y", "weight", "copies"))) for b in batches if b.num_rows]
        if parts:
            x, *others = (np.concatenate(column) for column in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), *(pa.array([v.tobytes()], pa.binary()) for v in (x, *others))], ["block", "x", "y", "weight", "copies"]
            )

    return run


def _bootstrapped(batches, trees: list[int], tops: list[Tree], width: int, seed: int):
    """For each block and tree: the drawn rows, the nodes they fall into and their values."""
    for batch in batches:
        for row in batch.to_pylist():
            x = np.frombuffer(row["x"], np.uint8).reshape(-1, width)
            y, weight, copies = (np.frombuffer(row[c], np.float64) for c in ("y", "weight", "copies"))
            for tree in trees:
                drawn = np.random.default_rng([seed, tree, row["block"]]).poisson(copies) * weight
                used = np.flatnonzero(drawn > 0)
                own = x[used]
                yield row["block"], tree, own, tops[tree].leaf_of(own, True), np.stack([drawn[used] * (y[used] == 1), drawn[used], np.ones(len(used))])


def _split_large(blocks: DataFrame, tops: list[Tree], waiting: dict[int, list[int]], tries: int, sizes: np.ndarray, rules: Rules, seed: int) -> dict[int, tuple]:
    """The best splits of the ``waiting`` nodes of each tree."""
    width = len(sizes)
    draws = lambda tree: _draw(np.random.default_rng([seed, tree, waiting[tree][0], 1]), len(waiting[tree]), width, tries)

    def add_up(batches):
        for _, tree, x, node, values in _bootstrapped(batches, list(waiting), tops, width, seed):
            place = np.full(len(tops[tree].feature), -1)
            place[waiting[tree]] = np.arange(len(waiting[tree]))
            kept = place[node] >= 0
            sums = _add_by_bin(x[kept], place[node[kept]], values[:, kept], draws(tree), sizes)
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["tree", "sums"])

    def choose(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        sums = sum(np.frombuffer(s, np.float64) for s in sorted(group["sums"].to_pylist())).reshape(3, -1)
        splits, feature, cut, left, right = _best(sums, draws(tree), sizes, rules)
        columns = {"tree": np.full(len(splits), tree, np.int32), "at": np.arange(len(splits), dtype=np.int32), "splits": splits, "feature": feature.astype(np.int32), "cut": cut.astype(np.int32)}
        return pa.table({**columns, "left": pa.array(left.T.tolist()), "right": pa.array(right.T.tolist())})

    found = blocks.mapInArrow(add_up, "tree int, sums binary").groupBy("tree").applyInArrow(
        choose, "tree int, at int, splits boolean, feature int, cut int, left array<double>, right array<double>"
    )
    return {(r.tree, waiting[r.tree][r["at"]]): r for r in found.collect()}


def _grow_tops(blocks: DataFrame, rows: int, positive: float, trees: int, depth: int, tries: int, sizes: np.ndarray, rules: Rules, seed: int) -> tuple[list[Tree], list[dict[int, int]]]:
    """The upper part of each tree, and the depth of its leaves that are to grow
    further, which have at most ``GROUP_ROWS`` rows. ``positive`` is the share of label 1."""
    tops, open_leaves = [Tree() for _ in range(trees)], [{0: 0} for _ in range(trees)]
    for top in tops:
        top.value[top.add((0, 0, rows))] = positive
    for level in range(depth):
        waiting = {t: [n for n, at in leaves.items() if at == level and tops[t].sums[n][2] > GROUP_ROWS] for t, leaves in enumerate(open_leaves)}
        waiting = {t: nodes for t, nodes in waiting.items() if nodes}
        if not waiting:
            break
        for (t, node), split in sorted(_split_large(blocks, tops, waiting, tries, sizes, rules, seed).items()):
            top = tops[t]
            del open_leaves[t][node]
            if split.splits:
                top.feature[node], top.bin[node] = split.feature, split.cut
                top.left[node], top.right[node] = top.add(split.left), top.add(split.right)
                for child in (top.left[node], top.right[node]):
                    positive, total, _ = top.sums[child]
                    top.value[child] = positive / total
                    if _mixed(np.array(top.sums[child])):
                        open_leaves[t][child] = level + 1
    for top, leaves in zip(tops, open_leaves):
        for node in [n for n, at in leaves.items() if at == depth]:
            del leaves[node]  # as deep as allowed: its share is known
    return tops, open_leaves


def _units(shares: np.ndarray) -> np.ndarray:
    return np.rint(shares / _UNIT).astype(np.int64)


def _by_node(node: np.ndarray, leaves) -> list[tuple[int, np.ndarray]]:
    """The positions of each of ``leaves`` in ``node``."""
    order = np.argsort(node, kind="stable")
    found, first = np.unique(node[order], return_index=True)
    return [(int(n), at) for n, at in zip(found, np.split(order, first[1:])) if n in leaves]


@dataclass
class Forest:
    """Upper parts of the trees, the leaves of each that grow on with their depth, and
    the table of lower parts. ``rows`` is the number of distinct training rows."""

    tops: list[Tree]
    leaves: list[dict[int, int]]
    edges: list[np.ndarray]
    rows: int
    parts: DataFrame

    def to_json(self) -> str:
        return json.dumps({"tops": [asdict(t) for t in self.tops], "leaves": [list(d.items()) for d in self.leaves], "edges": [e.tolist() for e in self.edges], "rows": self.rows})

    @staticmethod
    def from_json(text: str, parts: DataFrame) -> Forest:
        stored = json.loads(text)
        return Forest([Tree(**t) for t in stored["tops"]], [dict(d) for d in stored["leaves"]], [np.array(e, np.float64) for e in stored["edges"]], stored["rows"], parts)

    def score(self, df: DataFrame, features: str, out: str) -> DataFrame:
        """Add the mean share of label 1 in the leaves that each row falls into. Equal rows are scored once."""
        shared_root(df.sparkSession)  # checkpoints go to the shared folder
        rows = df.select(F.col(features).alias("x")).where(F.col("x").isNotNull()).distinct()
        rows = rows.select(F.monotonically_increasing_id().alias("id"), "x").checkpoint()
        tops, leaves, edges, width = self.tops, self.leaves, self.edges, len(self.edges)
        shares = max(1, math.ceil(rows.count() / max(self.rows, GROUP_ROWS)))  # so that groups stay as small as in training

        def send(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                x, ids = to_bins(matrix(batch.column("x")), edges), batch.column("id").to_numpy()
                share, known, sent = zlib.crc32(ids[:1].tobytes()) % shares, np.zeros(len(x), np.int64), []
                for tree, top in enumerate(tops):
                    node, values = top.leaf_of(x, True), _units(np.array(top.value))
                    values[list(leaves[tree])] = 0
                    known += values[node]
                    sent += [(tree, n, share, ids[at].tobytes(), x[at].tobytes()) for n, at in _by_node(node, leaves[tree])]
                sent.append((-1, 0, share, ids.tobytes(), known.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sent), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["tree", "node", "share", "ids", "x"])

        def value(sent: pa.Table, parts: pa.Table) -> pa.Table:
            ids, held = (b"".join(sent[c].to_pylist()) for c in ("ids", "x"))
            ids = np.frombuffer(ids, np.int64)
            if not len(ids):
                found = ids
            elif sent["tree"][0].as_py() < 0:  # what the upper parts know
                found = np.frombuffer(held, np.int64)
            elif parts.num_rows:
                part = {c: np.frombuffer(parts[c][0].as_py(), t) for c, t in (("feature", np.int32), ("cut", np.uint8), ("left", np.int32), ("value", np.float64))}
                found = _units(part_values(part, np.frombuffer(held, np.uint8).reshape(-1, width)))
            else:  # the tree drew no row
                found = np.repeat(_units(np.array(tops[sent["tree"][0].as_py()].value[:1])), len(ids))
            return pa.table({"id": ids, "value": found})

        keys = ["tree", "node", "share"]
        sent = rows.mapInArrow(send, "tree int, node int, share int, ids binary, x binary")
        parts = self.parts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        values = sent.groupBy(*keys).cogroup(parts.groupBy(*keys)).applyInArrow(value, "id long, value long")
        means = values.groupBy("id").agg((F.sum("value") * F.lit(_UNIT / len(tops))).alias(out))
        return df.join(rows.join(means, "id").select(F.col("x").alias(features), out), features, "left").select(*df.columns, out)


def fit_forest(
    rows: DataFrame, n_trees: int = 100, max_depth: int = 30, subset: str | float = "sqrt", impurity: str = "gini", bins: int = 32, seed: int = 42,
    features: str = "features", label: str = "target", weight: str | None = None,
) -> Forest:
    """Fit trees on bootstrapped rows with a feature array and a label of 0 or 1."""
    shared_root(rows.sparkSession)  # checkpoints go to the shared folder
    edges = bin_edges(rows, features, bins)
    if not edges:
        raise ValueError("there are no rows to fit a forest on")
    placed = distinct_rows(rows, features, label, weight)[0]
    blocks = placed.mapInArrow(_pack(edges), "block long, x binary, y binary, weight binary, copies binary").checkpoint()
    width, sizes = len(edges), np.array([len(e) + 1 for e in edges], np.int64)
    count = int(blocks.agg(F.sum(F.length("y") / 8)).first()[0])
    each = F.col(weight).cast("double") if weight else F.lit(1.0)
    positive = rows.agg(F.sum(F.when(F.col(label) == 1, each).otherwise(0.0)) / F.sum(each)).first()[0]
    tries, rules = features_tried(subset, width), Rules(impurity=impurity)
    tops, leaves = _grow_tops(blocks, count, positive, n_trees, max_depth, tries, sizes, rules, seed)

    def send(batches):
        for block, tree, x, node, values in _bootstrapped(batches, list(range(n_trees)), tops, width, seed):
            sent = [(tree, n, block, x[at].tobytes(), values[:2, at].T.tobytes()) for n, at in _by_node(node, leaves[tree])]
            if sent:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sent), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["tree", "node", "block", "x", "values"])

    def grow(group: pa.Table) -> pa.Table:
        tree, node = group["tree"][0].as_py(), group["node"][0].as_py()
        group = group.sort_by("block")
        x = np.frombuffer(b"".join(group["x"].to_pylist()), np.uint8).reshape(-1, width)
        values = np.frombuffer(b"".join(group["values"].to_pylist()), np.float64).reshape(-1, 2).T
        part = grow_part(x, np.vstack([values, np.ones(len(x))]), max_depth - leaves[tree][node], tries, sizes, rules, np.random.default_rng([seed, tree, node, 2]))
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()), **{c: pa.array([v.tobytes()], pa.binary()) for c, v in part.items()}})

    groups = sum(map(len, leaves))
    sent = blocks.mapInArrow(send, "tree int, node int, block long, x binary, values binary").repartition(max(1, min(groups, max(64, groups // 8))), "tree", "node")
    return Forest(tops, leaves, edges, count, sent.groupBy("tree", "node").applyInArrow(grow, _PART).checkpoint())
