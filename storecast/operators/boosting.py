"""Boosted regression trees, several models at once, stopped early each on its own rows.

The rows lie in packed blocks: a byte per feature, the label and the prediction so far. Each block
adds up its residuals per node and feature value, and a node's best split is found where the sums
of all blocks meet. A model whose rows fill one block has nothing to exchange, so its task grows
many trees in a row, all models side by side. With more blocks, every level of a tree is one Spark
job for all models together, which shuffles and adds the sums. Only splits and losses reach the
driver, and a model stops growing when its patience has run out.

The first tree fits the label with weight 1; later ones fit twice the residual, the negative
gradient of the squared loss, and count with the learning rate.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task functions of this module travel by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a block (about 60 MB with 21 features), and the most blocks: what is shuffled grows with
# their number, not with the rows.
BLOCK_ROWS, MOST_BLOCKS = 1_500_000, 16
# Trees that a task grows at most: few of a full block, so that it doesn't run for long, and more of
# smaller ones, where starting a task would take longer than growing a few trees.
TASK_ROUNDS, MOST_TASK_ROUNDS = 25, 200
# Rows that are added up at once.
PART_ROWS = 65_536
# So few rows are added up for all features in one go.
FEW_ROWS = 16_384
# Rounds after which the predictions are written out, which cuts their lineage.
CHECKPOINT_ROUNDS = 25
NEVER = dt.date(9999, 12, 31)
# Key of the model of every row that is grown beside those that stop early; theirs are lower.
FINAL = 1_000_000


@dataclass
class Trees:
    """Trees as arrays: the children of node i are 2i + 1 and 2i + 2; ``feature`` is -1 at leaves."""

    features: tuple[str, ...]
    feature: np.ndarray     # (trees, nodes)
    threshold: np.ndarray   # values up to it go left
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray        # reduction of the squared error
    treeWeights: list[float]

    def head(self, k: int) -> Trees:
        """The model as it was after ``k`` rounds."""
        return Trees(self.features, self.feature[:k], self.threshold[:k], self.value[:k],
                     self.rows[:k], self.gain[:k], self.treeWeights[:k])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows of feature values."""
        if np.isnan(x).any():
            raise ValueError("features must not be null")
        out, every = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, value, weight in zip(self.feature, self.threshold, self.value,
                                                     self.treeWeights):
            at = descend(feature, lambda f, node: x[every, f] > threshold[node], len(x))
            out += weight * value[at]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """``df``, which has the feature columns, with ``prediction``."""
        return with_predictions(df, self)

    def nodes(self) -> pd.DataFrame:
        """A row per node, as a saved tree model has them."""
        real = np.zeros(self.feature.shape, bool)
        real[:, 0] = True
        for i in range(self.feature.shape[1] // 2):
            real[:, 2 * i + 1] = real[:, 2 * i + 2] = real[:, i] & (self.feature[:, i] >= 0)
        tree, node = np.nonzero(real)
        split, rows = self.feature[real] >= 0, self.rows[real]
        return pd.DataFrame({
            "treeID": tree, "id": node, "prediction": self.value[real],
            "gain": self.gain[real] / np.maximum(rows, 1), "weight": rows,
            "leftChild": np.where(split, 2 * node + 1, -1),
            "rightChild": np.where(split, 2 * node + 2, -1), "featureIndex": self.feature[real],
            "threshold": [[t] for t in self.threshold[real]], "numCategories": -1})


def with_predictions(df: DataFrame, trees) -> DataFrame:
    """``df``, which has the feature columns, with the ``prediction`` of ``trees``."""
    model, kind = df.sparkSession.sparkContext.broadcast(dict(vars(trees))), type(trees)

    @F.pandas_udf("double")
    def predicted(x: pd.DataFrame) -> pd.Series:
        return pd.Series(kind(**model.value).predict(x.to_numpy(dtype=float)))

    # Columns by name in a struct: one argument whatever their number.
    return df.withColumn("prediction", predicted(F.struct(
        *[F.col(f).cast("double").alias(f) for f in trees.features])))


def descend(feature: np.ndarray, right, rows: int) -> np.ndarray:
    """The node where each row ends; ``right`` says which rows go right at their node's split."""
    at = np.zeros(rows, np.int64)
    for _ in range(int(math.log2(len(feature) + 1)) - 1):
        f = feature[at]
        at = np.where(f >= 0, 2 * at + 1 + right(np.maximum(f, 0), at), at)
    return at


def ends(block: dict, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node where each row of ``block`` ends."""
    bins, every = block["bins"], np.arange(len(block["label"]))
    return descend(feature, lambda f, node: bins[f, every] > cut[node], len(every))


def with_tree(block: dict, tree: dict, weight: float) -> dict:
    """``block`` with the tree's part added to its predictions."""
    value = tree["value"][ends(block, tree["feature"], tree["cut"])]
    return {**block, "predicted": block["predicted"] + weight * value}


def value_edges(table: DataFrame, features: Sequence[str], date: str, spans: DataFrame,
                most: int, spare: float = 1.0) -> dict[int, list[np.ndarray]]:
    """Per model and feature, the values at which its training rows may be split: between all
    different values where these are few, else at quantiles. Different values are counted exactly
    where an estimate is below ``spare`` times the most."""
    rows = table.select(date, *[F.col(f).cast("double").alias(f) for f in features]).join(
        F.broadcast(spans), F.col(date) < F.col("start")).groupBy("model")
    shares = [i / most for i in range(1, most)]
    found = {r["model"]: r for r in rows.agg(
        *[F.approx_count_distinct(f).alias(f"n_{f}") for f in features],
        *[F.percentile_approx(f, shares, 10_000).alias(f"q_{f}") for f in features]).collect()}
    few = [f for f in features if max(r[f"n_{f}"] for r in found.values()) <= spare * most]
    sets = {r["model"]: r for r in rows.agg(
        *[F.collect_set(f).alias(f) for f in few]).collect()} if few else {}
    edges: dict[int, list[np.ndarray]] = {}
    for model, r in found.items():
        edges[model] = []
        for f in features:
            values = np.sort(np.array(sets[model][f] if f in few else [], float))
            edges[model].append((values[1:] + values[:-1]) / 2 if 0 < len(values) <= most
                                else np.unique(np.array(r[f"q_{f}"] or [], float)))
    return edges


def packed(table: DataFrame, features: Sequence[str], label: str, date: str, keys: Sequence[str],
           spans: Sequence[tuple], edges: dict[int, list[np.ndarray]], block_rows: int,
           kind: type = np.uint8, together: bool = False) -> tuple[RDD, int]:
    """The blocks of all models, and their number per model: training rows and, where ``valid``, those that losses are taken of.

    Their number and rows follow from the table alone. A model's blocks are spread over partitions
    unless they are to lie ``together`` in one, which a task reads block by block.
    """
    number = min(MOST_BLOCKS, max(1, -(-table.count() // block_rows)))
    rows = table.select(*keys, date, F.col(label).cast("double").alias("__y"),
                        *[F.col(f).cast("double").alias(f) for f in features])
    rows = rows.repartition(number, *keys, date).sortWithinPartitions(*keys, date)
    bounds = [(m, np.datetime64(start), np.datetime64(end)) for m, start, end in spans]
    names = list(features)

    def pack(batches):
        held: dict[int, list] = {m: [] for m, _, _ in bounds}
        for batch in batches:
            day = batch.column(date).to_numpy(zero_copy_only=False).astype("datetime64[D]")
            y = batch.column("__y").to_numpy(zero_copy_only=False)
            x = [batch.column(f).to_numpy(zero_copy_only=False) for f in names]
            if any(np.isnan(v).any() for v in x):
                raise ValueError("features must not be null")
            for m, start, end in bounds:
                mine = day <= end
                bins = np.stack([np.searchsorted(e, v[mine]).astype(kind)
                                 for e, v in zip(edges[m], x)])
                held[m].append((bins, y[mine], day[mine] >= start))
        part = TaskContext.get().partitionId()
        for m, parts in held.items():
            if parts:
                bins, y, valid = (np.concatenate(p, axis=-1) for p in zip(*parts))
                yield pa.RecordBatch.from_pydict({
                    "model": pa.array([m], pa.int32()), "number": pa.array([part], pa.int32()),
                    "bins": [bins.tobytes()], "y": [y.tobytes()], "valid": [valid.tobytes()]})

    def unpack(r) -> dict:
        y = np.frombuffer(r["y"])
        return {"model": r["model"], "number": r["number"], "label": y,
                "bins": np.frombuffer(r["bins"], kind).reshape(len(names), len(y)),
                "valid": np.frombuffer(r["valid"], bool), "predicted": np.zeros(len(y))}

    made = rows.mapInArrow(pack, "model int, number int, bins binary, y binary, valid binary")
    place = {m: i for i, (m, _, _) in enumerate(bounds)}
    # Blocks are spread over tasks one by one, as there may be fewer rows than cores to use.
    blocks = made.rdd.map(lambda r: (place[r["model"]] * number + r["number"], r)).partitionBy(
        len(place) if together else min(number * len(place), 2 * MOST_BLOCKS),
        lambda at: at // number if together else at)
    return blocks.values().map(unpack), number


def sampled(block: dict, share: float, seed: int) -> np.ndarray:
    """Which rows of ``block`` a tree learns from."""
    used = ~block["valid"]
    if share < 1:
        used &= np.random.default_rng([seed, block["number"]]).random(len(used)) < share
    return used


def squared_error(block: dict) -> np.ndarray:
    """Number and squared error of the rows that losses are taken of."""
    error = (block["label"] - block["predicted"])[block["valid"]]
    return np.array([len(error), (error ** 2).sum()])


def level_sums(by_row: np.ndarray, at: np.ndarray, target: np.ndarray, used: np.ndarray, nodes: int,
               sizes: list[int], times: np.ndarray | None = None) -> np.ndarray:
    """Rows and targets of the ``used`` rows by (2, node of the level, feature and bin); a row
    counts as often as ``times`` says. ``by_row`` has the bins of a row side by side."""
    if len(used) <= FEW_ROWS:
        total = np.empty((2, nodes * sum(sizes)))
        cell = by_row[used] + (at[used] * sum(sizes))[:, None]
        cell += np.cumsum([0, *sizes[:-1]])
        for sums, weights in zip(total, (times, target)):
            sums[:] = np.bincount(cell.ravel(), None if weights is None else np.repeat(
                weights[used], len(sizes)), len(sums))
        return total.reshape(2, nodes, -1)
    total, most = np.zeros((2, nodes, sum(sizes))), max(sizes)
    rows = max(PART_ROWS, 4 * nodes * most)  # few enough for a processor's cache
    for start in range(0, len(used), rows):
        part = used[start:start + rows]
        first, low = at[part] * most, 0
        amounts = None if times is None else times[part], target[part]
        for values, size in zip(np.ascontiguousarray(by_row[part].T), sizes):
            cell = first + values
            for sums, weights in zip(total, amounts):
                sums[:, low:low + size] += np.bincount(cell, weights, nodes * most).reshape(
                    nodes, most)[:, :size]
            low += size
    return total


def node_sums(block: dict, tree: dict, level: int, sizes: list[int], first: bool, share: float,
              seed: int) -> list:
    """Rows and residuals per open node of ``level``, feature and bin; at the root also the loss."""
    out = [((block["model"], -1), squared_error(block))] if level == 0 else []
    used = sampled(block, share, seed)
    at = ends(block, tree["feature"], tree["cut"]) if level else np.zeros(len(used), np.int64)
    used = np.flatnonzero(used & tree["open"][at])
    low, target = 2 ** level - 1, (block["label"] - block["predicted"]) * (1 if first else 2)
    sums = level_sums(block["bins"].T, at - low, target, used, low + 1, sizes)
    return out + [((block["model"], low + int(i)), sums[:, i].copy())
                  for i in np.unique(at[used] - low)]


def splits(sums: np.ndarray, sizes: list[int], least: int,
           tried: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """For each node of ``sums``, whose shape is (2, nodes, cells): rows and total, then gain,
    feature, bin and the left side's rows and total of the best split; the feature is -1 where no
    split helps. ``tried`` says which features each node may use."""
    rows, total = sums[:, :, :sizes[0]].sum(axis=2)[:, :, None]
    starts = np.cumsum([0, *sizes[:-1]])
    n, s = so_far = np.cumsum(sums, axis=2)
    before = so_far[:, :, starts] - sums[:, :, starts]
    for i, (low, size) in enumerate(zip(starts, sizes)):
        so_far[:, :, low:low + size] -= before[:, :, i, None]
    right = rows - n
    able = (n >= least) & (right >= least)
    if tried is not None:
        able &= np.repeat(tried, sizes, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        # s ** 2 / n + (total - s) ** 2 / right - total ** 2 / rows with few arrays of this size.
        gain, other = s * s, total - s
        gain /= n
        other *= other
        other /= right
        gain += other
        gain -= total ** 2 / rows
    gain[~able] = 0.0
    best, every = gain.argmax(axis=1), np.arange(len(gain))
    rows, total, gain = rows[:, 0], total[:, 0], gain[every, best]
    helps = gain > 1e-12 * total ** 2 / rows
    feature = np.searchsorted(starts, best, "right") - 1
    return (rows, total, np.where(helps, gain, 0.0), np.where(helps, feature, -1),
            best - starts[feature], n[every, best], s[every, best])


def best_splits(sums: np.ndarray, sizes: list[int], least: int, tried: int,
                seeds: Sequence[list[int]]) -> list[tuple]:
    """``splits`` node by node, each with ``tried`` features that its seed draws."""
    some = np.zeros((len(seeds), len(sizes)), bool)
    for row, seed in zip(some, seeds):
        row[np.random.default_rng(seed).permutation(len(sizes))[:tried]] = True
    return list(zip(*splits(sums, sizes, least, some)))


def no_tree(depth: int) -> dict:
    """A tree of which only the root is open."""
    size = 2 ** (depth + 1) - 1
    return dict(feature=np.full(size, -1), open=np.arange(size) == 0,
                **{k: np.zeros(size) for k in ("cut", "value", "rows", "gain")})


def features_tried(params: dict, number: int) -> int:
    """How many of so many features a split chooses from."""
    share = params["featureSubsetStrategy"]
    return number if share == "all" else math.ceil(float(share) * number)


def more_trees(block: dict, rounds: range, sizes: list[int], params: dict, seed: int,
               known: Sequence[float] = (), stop=None) -> tuple[dict, list[dict], list[float]]:
    """``block``, which holds all rows of its model, after further ``rounds``; their trees, and the
    loss after each. It ends early where ``stop`` says so of all losses, the ``known`` ones before."""
    if not rounds:
        return block, [], []
    depth, least = params["maxDepth"], params["minInstancesPerNode"]
    tried = features_tried(params, len(sizes))
    bins, model, predicted = block["bins"], block["model"], block["predicted"]
    by_row, trees, losses = np.ascontiguousarray(bins.T), [], []
    for r in rounds:
        tree, at, sums = no_tree(depth), np.zeros(len(predicted), np.int64), None
        sample = sampled(block, params["subsamplingRate"], seed + r)
        target = (block["label"] - predicted) * (1 if r == 0 else 2)
        for level in range(depth):
            low, nodes = 2 ** level - 1, np.flatnonzero(tree["open"])
            if not len(nodes):
                break
            sums = sums_below(by_row, at, target, sample, tree, level, sizes, sums)
            tree["open"][:] = False
            for node, found in zip(nodes, best_splits(
                    sums[:, nodes - low], sizes, least, tried,
                    [[seed + r, model, node] for node in nodes])):
                add_split(tree, node, found, least, level + 1 < depth)
            step_down(by_row, at, tree, low)
        predicted = predicted + (1.0 if r == 0 else params["stepSize"]) * tree["value"][at]
        block = {**block, "predicted": predicted}
        n, error = squared_error(block)
        losses.append(float(error / n) if n else math.nan)
        trees.append({k: v for k, v in tree.items() if k != "open"})
        if stop and stop([*known, *losses]) is not None:
            break
    return block, trees, losses


def rounds_of_task(start: int, end: int, rows: int) -> range:
    """The rounds from ``start`` that one task grows for a block of so many rows."""
    most = min(MOST_TASK_ROUNDS, TASK_ROUNDS * max(1, BLOCK_ROWS // max(1, rows)))
    return range(start, min(end, start + most))


def sums_below(by_row: np.ndarray, at: np.ndarray, target: np.ndarray, sample: np.ndarray, tree: dict,
               level: int, sizes: list[int], above: np.ndarray | None) -> np.ndarray:
    """``level_sums`` of the open nodes. Of many rows only those of each pair's smaller node are
    added up; the other node has the rest of what was ``above`` them."""
    low, wanted = 2 ** level - 1, tree["open"]
    pairs = level > 0 and np.count_nonzero(sample) > PART_ROWS
    if pairs:
        rows = tree["rows"][low:2 * low + 1].reshape(-1, 2)
        both = wanted[low:2 * low + 1].reshape(-1, 2).any(axis=1)
        less = 2 * np.flatnonzero(both) + rows[both].argmin(axis=1)
        wanted = np.zeros(len(wanted), bool)
        wanted[low + less] = True
    sums = level_sums(by_row, at - low, target, np.flatnonzero(sample & wanted[at]), low + 1, sizes)
    if pairs:
        sums[:, less ^ 1] = above[:, less // 2] - sums[:, less]
    return sums


def step_down(by_row: np.ndarray, at: np.ndarray, tree: dict, low: int) -> None:
    """Move the rows at split nodes of the level that starts at ``low`` to the nodes below."""
    for start in range(0, len(at), PART_ROWS):
        part = slice(start, start + PART_ROWS)
        now, values = at[part], by_row[part]
        feature = tree["feature"][now]
        value = values.ravel()[np.arange(len(now)) * values.shape[1] + np.maximum(feature, 0)]
        at[part] = np.where((feature >= 0) & (now >= low), 2 * now + 1 + (value > tree["cut"][now]),
                            now)


def grow_in_tasks(state: RDD, models: Sequence[int], rounds: int, stop, sizes: dict,
                  settings: dict, seed: int) -> tuple[dict, dict, dict]:
    """Trees, losses and stop records of models with one block each. The final model follows the one before
    it, up to the best round that this has had so far."""
    grown, losses, done = {m: [] for m in models}, {m: [] for m in models}, {}
    held = []
    while True:
        # Per model: the rounds that are still to come, and the losses so far.
        now = {m: (len(grown[m]), rounds, losses[m]) for m in models if m not in done and m != FINAL}
        if FINAL in grown and len(grown[FINAL]) < best_so_far(losses[models[-2]]):
            now[FINAL] = len(grown[FINAL]), best_so_far(losses[models[-2]]), []
        if not now:
            break

        def further(block, now=now):
            m = block["model"]
            start, end, known = now.get(m, (0, 0, []))
            return more_trees(block, rounds_of_task(start, end, len(block["label"])), sizes[m],
                              settings[m], seed, known, None if m == FINAL else stop)

        kept = {*now, FINAL}
        after = state.filter(lambda b, kept=kept: b["model"] in kept).map(further).persist(
            StorageLevel.MEMORY_AND_DISK)
        held.append(after)
        for m, trees, found in after.map(lambda a: (a[0]["model"], *a[1:])).collect():
            grown[m] += trees
            losses[m] += found
            if m in now and m != FINAL:
                record = stop(losses[m])
                if record is not None or len(grown[m]) == rounds:
                    done[m] = record
        if len(held) > 1:
            held.pop(0).unpersist()
        state = after.map(lambda a: a[0])
    for rdd in held:
        rdd.unpersist()
    return grown, losses, done


def best_so_far(losses: Sequence[float]) -> int:
    """The round with the lowest loss, the earliest of several; 0 before the first one."""
    return int(np.nan_to_num(losses, nan=np.inf).argmin()) + 1 if len(losses) else 0


def grow(table: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], date: str,
         spans: dict[int, tuple | None], rounds: int, stop, params: dict, seed: int,
         final: dict | None = None) -> dict:
    """``{model: (trees, stop record)}`` for the models in ``spans``.

    A span is the first and last day that a model is validated on; it learns from all earlier rows.
    Without a span it learns from every row. ``stop`` gets the losses after each round so far and
    returns a record once the model is to stop; ``rounds`` is the most that are grown.

    With the settings ``final``, a model of every row grows beside the others, so that it doesn't
    have to wait for them. Its key is ``FINAL``, and it has as many trees as the last span's model
    had at its best round.
    """
    spark = table.sparkSession
    settings = {m: params for m in spans}
    if final:
        spans, settings = {**spans, FINAL: None}, {**settings, FINAL: final}
    spans = [(m, *(span or (NEVER, NEVER))) for m, span in spans.items()]
    edges = value_edges(table, features, date, spark.createDataFrame(
        [s[:2] for s in spans], "model int, start date"), params["maxBins"])
    sizes = {m: [len(e) + 1 for e in edges[m]] for m in edges}
    depth, least = params["maxDepth"], params["minInstancesPerNode"]
    share = {m: settings[m]["subsamplingRate"] for m in settings}
    tried = {m: features_tried(settings[m], len(features)) for m in settings}

    def made() -> dict:
        if final:
            grown[FINAL] = grown[FINAL][:best_so_far(losses[spans[-2][0]])]
        return {m: (assembled(tuple(features), grown[m], edges[m], params["stepSize"]), done.get(m))
                for m in grown}

    state, blocks = packed(table, features, label, date, keys, spans, edges, BLOCK_ROWS)
    state.persist(StorageLevel.MEMORY_AND_DISK)
    if blocks == 1:
        grown, losses, done = grow_in_tasks(state, [s[0] for s in spans], rounds, stop, sizes,
                                            settings, seed)
        state.unpersist()
        return made()
    active, older = [s[0] for s in spans], None
    grown, losses, done = {m: [] for m in active}, {m: [] for m in active}, {}

    for r in range(rounds + 1):
        trees = {m: no_tree(depth) for m in active}
        for level in range(depth):
            now = {m: t for m, t in trees.items() if t["open"].any()}
            if not now:
                break

            def sums(block, now=now, level=level, r=r):
                m = block["model"]
                return node_sums(block, now[m], level, sizes[m], r == 0, share[m],
                                 seed + r) if m in now else []

            def split(item, r=r):
                (m, node), total = item
                return item if node < 0 else ((m, node), best_splits(
                    total[:, None], sizes[m], least, tried[m], [[seed + r, m, node]])[0])

            found = state.flatMap(sums).reduceByKey(
                np.add, min(MOST_BLOCKS, 2 ** level * len(now)))
            found = dict(found.map(split).collect())
            if level == 0:
                if older is not None:
                    older.unpersist()
                for m in list(trees):
                    if r:
                        n, error = found.get((m, -1), (0, 0.0))
                        losses[m].append(float(error / n) if n else math.nan)
                        done[m] = stop(losses[m]) if m != FINAL else None
                        ended = done[m] is not None or m == FINAL and spans[-2][0] not in trees
                        if ended or r == rounds:
                            del trees[m]
            for m, t in trees.items():
                t["open"][:] = False
            for (m, node), result in found.items():
                if node >= 0 and m in trees:
                    add_split(trees[m], node, result, least, level + 1 < depth)
        active = list(trees)
        if not active:
            break
        for m, t in trees.items():
            grown[m].append({k: v for k, v in t.items() if k != "open"})
        weight = 1.0 if r == 0 else params["stepSize"]
        last = {m: {k: grown[m][-1][k] for k in ("feature", "cut", "value")} for m in active}
        older, state = state, state.filter(lambda b, last=last: b["model"] in last).map(
            lambda b, last=last, weight=weight: with_tree(b, last[b["model"]], weight)).persist(
            StorageLevel.MEMORY_AND_DISK)
        if r % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            state.checkpoint()
    state.unpersist()
    if older is not None:
        older.unpersist()
    return made()


def add_split(tree: dict, node: int, found: tuple, least: int, further: bool) -> None:
    """Enter what ``best_splits`` found for ``node``; its children stay open if they can be split."""
    rows, total, gain, feature, cut, left_rows, left_total = found
    tree["rows"][node], tree["value"][node] = rows, total / rows
    if feature < 0:
        return
    tree["feature"][node], tree["cut"][node], tree["gain"][node] = feature, cut, gain
    for child, n, s in ((2 * node + 1, left_rows, left_total),
                        (2 * node + 2, rows - left_rows, total - left_total)):
        tree["rows"][child], tree["value"][child] = n, s / n
        tree["open"][child] = further and n >= 2 * least


def assembled(features: tuple[str, ...], grown: list[dict], edges: list[np.ndarray],
              rate: float) -> Trees:
    """The model of the grown trees, with thresholds in place of bins."""
    made = {k: np.array([t[k] for t in grown]) for k in ("feature", "cut", "value", "rows", "gain")}
    threshold = np.zeros(made["cut"].shape)
    for at in zip(*np.nonzero(made["feature"] >= 0)):
        threshold[at] = edges[made["feature"][at]][int(made["cut"][at])]
    return Trees(features, made["feature"], threshold, made["value"], made["rows"], made["gain"],
                 [1.0] + [rate] * (len(grown) - 1))
