"""Tree-ensemble tables: prediction and path-dependent TreeSHAP as Spark jobs.

A fitted MLlib forest or boosted model is saved under the shared checkpoint
folder and its node table read back (one row per node, bounded by the model
size, never by the data). Each tree becomes, per leaf, the list of distinct
features on the leaf's path with

* the interval ``(lo, hi]`` a value must fall in to follow the path (continuous
  splits go left when ``x <= threshold``), and
* the cover fraction ``z``: the product of child/parent training weights of the
  path's splits on that feature.

With those, a leaf's term in the path-dependent conditional expectation is
``v * prod_j (j in S ? o_j : z_j)`` where ``o_j`` says whether the row follows
the path on feature j. Its Shapley values (Lundberg, Erion and Lee 2018,
arXiv:1802.03888) are computed from the polynomial ``prod_j (z_j + o_j t)``:
feature i gets ``v (o_i - z_i) sum_k w(k, p) b_k`` where ``b`` is the
polynomial with i's factor divided out and ``w(k, p) = k! (p - k - 1)! / p!``.
That is exactly what the recursive TreeSHAP algorithm computes, vectorised here
over rows and leaves with NumPy inside ``mapInPandas`` tasks; the tables are
broadcast once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.session import scratch_path

# Rows per NumPy block inside a task; bounds memory to rows × leaves × depth.
BLOCK_CELLS = 4_000_000
# Different splits of the leaves whose values are looked up together: a subtree of four leaves that
# hangs at depth four has as many.
RUN_SPLITS = 7

# Task functions of this module travel by value, so executors need only NumPy
# and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class TreeTables:
    """Per-leaf path arrays of an ensemble, padded to the largest tree and path."""

    values: np.ndarray      # (trees, leaves) leaf values, 0 for padding
    feat: np.ndarray        # (trees, leaves, depth) feature index, -1 for padding
    lo: np.ndarray          # (trees, leaves, depth) lower bound (exclusive)
    hi: np.ndarray          # (trees, leaves, depth) upper bound (inclusive)
    z: np.ndarray           # (trees, leaves, depth) cover fraction, 1 for padding
    weights: np.ndarray     # (trees,) tree weights in the ensemble sum
    n_features: int

    @property
    def n_trees(self) -> int:
        return len(self.weights)

    def head(self, k: int) -> "TreeTables":
        """The first ``k`` trees (a boosted model stopped after k rounds)."""
        return TreeTables(self.values[:k], self.feat[:k], self.lo[:k], self.hi[:k], self.z[:k],
                          self.weights[:k], self.n_features)


def node_table(spark: SparkSession, model) -> pd.DataFrame:
    """The node rows of a fitted MLlib tree ensemble (saved and read back)."""
    path = scratch_path(spark, "tree-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.gain",
        F.col("nodeData.impurityStats")[0].alias("weight"), "nodeData.rawCount",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
        "nodeData.split.numCategories")
    return nodes.toPandas()


def tables_from_nodes(nodes: pd.DataFrame, weights: Sequence[float], n_features: int) -> TreeTables:
    """Build the per-leaf path arrays from a node table."""
    trees = []
    for tree_id, tn in nodes.groupby("treeID", sort=True):
        if tree_id >= len(weights):
            continue
        size = int(tn["id"].max()) + 1
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        feature = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        weight = np.zeros(size)
        value = np.zeros(size)
        ids = tn["id"].to_numpy()
        left[ids], right[ids] = tn["leftChild"].to_numpy(), tn["rightChild"].to_numpy()
        feature[ids] = tn["featureIndex"].to_numpy()
        thr[ids] = [t[0] if len(t) else 0.0 for t in tn["threshold"]]
        weight[ids], value[ids] = tn["weight"].to_numpy(), tn["prediction"].to_numpy()
        if (tn["numCategories"].to_numpy()[tn["leftChild"].to_numpy() >= 0] != -1).any():
            raise ValueError("categorical splits are not supported")
        leaves = []
        stack = [(0, {})]
        while stack:
            nid, path = stack.pop()
            if left[nid] < 0:
                leaves.append((float(value[nid]), path))
                continue
            f, t = int(feature[nid]), float(thr[nid])
            parent_w = weight[nid]
            for child, go_left in ((int(left[nid]), True), (int(right[nid]), False)):
                ratio = weight[child] / parent_w if parent_w > 0 else 0.0
                lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
                if go_left:
                    hi = min(hi, t)
                else:
                    lo = max(lo, t)
                new = dict(path)
                new[f] = (lo, hi, z * ratio)
                stack.append((child, new))
        trees.append(leaves)
    n_leaves = max(len(t) for t in trees)
    depth = max(1, max(len(p) for t in trees for _, p in t))
    nt = len(trees)
    values = np.zeros((nt, n_leaves))
    feat = np.full((nt, n_leaves, depth), -1, dtype=np.int64)
    lo = np.full((nt, n_leaves, depth), -np.inf)
    hi = np.full((nt, n_leaves, depth), np.inf)
    z = np.ones((nt, n_leaves, depth))
    for t, leaves in enumerate(trees):
        for li, (v, path) in enumerate(leaves):
            values[t, li] = v
            for j, (f, (a, b, c)) in enumerate(sorted(path.items())):
                feat[t, li, j], lo[t, li, j], hi[t, li, j], z[t, li, j] = f, a, b, c
    return TreeTables(values, feat, lo, hi, z, np.asarray(weights, dtype=float), n_features)


def model_tables(spark: SparkSession, model, n_features: int) -> TreeTables:
    """Tree tables of a fitted RandomForest (weights 1/n) or GBT (its tree weights)."""
    if hasattr(model, "treeWeights") and model.__class__.__name__.startswith("GBT"):
        weights = list(model.treeWeights)
    else:
        n = model.getNumTrees if not callable(model.getNumTrees) else model.getNumTrees()
        weights = [1.0 / n] * n
    return tables_from_nodes(node_table(spark, model), weights, n_features)


def _follow(X: np.ndarray, tables: TreeTables, t: int) -> tuple[np.ndarray, np.ndarray]:
    """o (rows, leaves, depth): 1.0 where the row follows the leaf's path on that slot."""
    feat = tables.feat[t]
    xv = X[:, np.clip(feat, 0, None)]
    o = (xv > tables.lo[t][None]) & (xv <= tables.hi[t][None])
    o |= (feat < 0)[None]
    return o.astype(float), feat >= 0


def predict_block(X: np.ndarray, tables: TreeTables) -> np.ndarray:
    """Ensemble prediction Σ_t w_t tree_t(x) for a block of rows."""
    out = np.zeros(X.shape[0])
    for t in range(tables.n_trees):
        o, _ = _follow(X, tables, t)
        reach = o.prod(axis=2)
        out += tables.weights[t] * (reach @ tables.values[t])
    return out


def _shapley_weights(depth: int) -> np.ndarray:
    """W[p, k] = k! (p - k - 1)! / p! for 0 <= k < p <= depth."""
    w = np.zeros((depth + 1, depth + 1))
    for p in range(1, depth + 1):
        for k in range(p):
            w[p, k] = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
    return w


def expected_value(tables: TreeTables) -> float:
    """The ensemble's expected output under its training covers (the SHAP base value)."""
    reach = np.where(tables.feat >= 0, tables.z, 1.0).prod(axis=2)
    return float((tables.weights[:, None] * reach * tables.values).sum())


def _contributions(o: np.ndarray, valid: np.ndarray, z: np.ndarray,
                   values: np.ndarray) -> np.ndarray:
    """Shapley values (rows, leaves, depth) of one tree's slots, where ``o`` follows the path."""
    n, leaves, depth = o.shape
    p = valid.sum(axis=1)
    # coefficients of prod_j (z_j + o_j t) over the valid slots, degree first so each
    # coefficient is one contiguous (rows, leaves) array: (depth + 1, rows, leaves)
    q = np.zeros((depth + 1, n, leaves))
    q[0] = 1.0
    for j in range(depth):
        vj = valid[:, j]
        if not vj.any():
            continue
        # an unused slot is the factor 1 (z = 1, o = 0); after j + 1 factors the
        # degree is at most j + 1, so only those coefficients change
        zj = np.where(vj, z[:, j], 1.0)
        oj = np.where(vj, o[:, :, j], 0.0)
        top = j + 2
        q[1:top] = q[1:top] * zj + q[:top - 1] * oj
        q[0] *= zj
    wp = _shapley_weights(depth)[p].T                                 # (depth + 1, leaves)
    # Σ_k w(k, p) q_k: the weighted sum after dividing out a factor z_j (o_j = 0)
    qw = np.einsum("krl,kl->rl", q, wp)
    out = np.zeros((n, leaves, depth))
    for j in range(depth):
        vj = valid[:, j]
        if not vj.any():
            continue
        zj = z[:, j]
        oj = o[:, :, j]
        # where o_j = 1, divide out (t + z_j) top-down, b_{k-1} = q_k - z_j b_k,
        # and sum w(k, p) b_k in the same pass
        carry = np.zeros((n, leaves))
        acc = np.zeros((n, leaves))
        for k in range(depth, 0, -1):
            carry = q[k] - zj * carry
            acc += wp[k - 1] * carry
        scaled = np.divide(qw, zj, out=np.zeros_like(qw), where=zj > 0)
        acc = np.where(oj > 0, acc, scaled)
        out[:, :, j] = np.where(vj, values * (oj - zj) * acc, 0.0)
    return out


def _lookup(tables: TreeTables, t: int) -> tuple[list, np.ndarray, np.ndarray, int]:
    """Runs of neighbouring leaves of a tree, each with the few different splits they hang on; the
    places of the leaves' bounds among these splits; and the most splits of a run."""
    feat, lo, hi = (a[t].tolist() for a in (tables.feat, tables.lo, tables.hi))
    bounds = [[[(f, b) if f >= 0 and math.isfinite(b) else None for f, b in zip(fs, bs)]
               for fs, bs in zip(feat, side)] for side in (lo, hi)]
    runs: list[tuple[int, int, dict]] = []
    for leaf, pair in enumerate(zip(*bounds)):
        mine = dict.fromkeys(b for side in pair for b in side if b)
        start, known = (runs[-1][0], runs[-1][2] | mine) if runs else (leaf, mine)
        if runs and len(known) <= RUN_SPLITS:
            runs[-1] = (start, leaf + 1, known)
        else:
            runs.append((leaf, leaf + 1, mine))
    most = max(len(splits) for _, _, splits in runs)
    places = np.empty((2, *tables.feat[t].shape), np.int64)
    for start, end, splits in runs:
        at = {split: i for i, split in enumerate(splits)}
        # Beyond the splits, one bit is always set and the next one never is.
        for side, none in ((0, most), (1, most + 1)):
            places[side, start:end] = [[at[b] if b else none for b in leaf]
                                       for leaf in bounds[side][start:end]]
    return runs, places[0], places[1], most


def _add_looked_up(phi: np.ndarray, columns: np.ndarray, tables: TreeTables, t: int,
                   lookup: tuple) -> None:
    """Add the tree's values to ``phi`` (features, rows). They are computed once for each way in
    which a run's splits can turn out, and looked up for the rows."""
    runs, lo, hi, most = lookup
    ways = np.arange(2 ** most)[:, None, None] + 2 ** most
    parts = _contributions(((ways >> lo) & ~(ways >> hi) & 1).astype(float), tables.feat[t] >= 0,
                           tables.z[t], tables.values[t] * tables.weights[t])
    kind = np.min_scalar_type(2 ** most - 1)
    above: dict[tuple, np.ndarray] = {}
    for start, end, splits in runs:
        way = np.zeros(columns.shape[1], kind)
        for i, (f, bound) in enumerate(splits):
            if (f, bound) not in above:
                above[f, bound] = (columns[f] > bound).astype(kind)
            way |= above[f, bound] << kind.type(i)
        way, owner = way.astype(np.intp), tables.feat[t, start:end].ravel()
        values = parts[:, start:end].reshape(len(ways), -1)
        for f in {f for f, _ in splits}:
            phi[f] += values[:, owner == f].sum(axis=1)[way]


def shap_block(X: np.ndarray, tables: TreeTables) -> np.ndarray:
    """Path-dependent SHAP values (rows, features) of the ensemble for a block of rows."""
    n = X.shape[0]
    phi, columns = np.zeros((tables.n_features, n)), np.ascontiguousarray(X.T)
    for t in range(tables.n_trees):
        lookup = _lookup(tables, t) if n > 2 ** RUN_SPLITS else None
        if lookup and 2 ** lookup[-1] < n:
            _add_looked_up(phi, columns, tables, t, lookup)
            continue
        for part in _blocks(n, tables):
            o, valid = _follow(X[part], tables, t)
            parts = _contributions(o, valid, tables.z[t], tables.values[t])
            owner = (tables.feat[t].reshape(-1, 1) == np.arange(tables.n_features)).astype(float)
            phi[:, part] += tables.weights[t] * (parts.reshape(len(o), -1) @ owner).T
    return phi.T


def _blocks(n: int, tables: TreeTables) -> Iterator[slice]:
    per_row = max(1, tables.values.shape[1] * (tables.feat.shape[2] + 1))
    size = max(1, BLOCK_CELLS // per_row)
    for start in range(0, n, size):
        yield slice(start, min(n, start + size))


def predict_frame(df: DataFrame, tables: TreeTables, features: Sequence[str],
                  out_col: str = "prediction") -> DataFrame:
    """Append the ensemble prediction to every row of ``df`` (a mapInPandas job)."""
    bc = df.sparkSession.sparkContext.broadcast(dict(vars(tables)))
    features = list(features)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def run(batches):
        tab = TreeTables(**bc.value)
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            pred = np.empty(len(pdf))
            for sl in _blocks(len(pdf), tab):
                pred[sl] = predict_block(X[sl], tab)
            yield pdf.assign(**{out_col: pred})

    return df.mapInPandas(run, schema)


def shap_frame(df: DataFrame, tables: TreeTables, features: Sequence[str],
               keys: Sequence[str]) -> DataFrame:
    """Long table ``keys…, feature, value, shap, base_value`` for every row of ``df``.

    Rows are explained where they lie: each task takes its Arrow batches, so the
    work spreads over the cluster with the rows, and only the tree tables are
    shipped (broadcast once).
    """
    bc = df.sparkSession.sparkContext.broadcast(dict(vars(tables)))
    features, keys = list(features), list(keys)
    base = expected_value(tables)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("shap", T.DoubleType()), T.StructField("base_value", T.DoubleType())])
    names = np.asarray(features, dtype=object)

    def run(batches):
        tab = TreeTables(**bc.value)
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[features].to_numpy(dtype=float)
            phi = shap_block(X, tab)
            n, m = X.shape
            out = {k: np.repeat(pdf[k].to_numpy(), m) for k in keys}
            out["feature"] = np.tile(names, n)
            out["value"] = X.reshape(-1)
            out["shap"] = phi.reshape(-1)
            out["base_value"] = np.full(n * m, base)
            yield pd.DataFrame(out)

    return df.select(*keys, *features).mapInPandas(run, schema)


def gain_table(nodes: pd.DataFrame, weights: Sequence[float]) -> pd.DataFrame:
    """Per split node: feature index, the split's squared-error reduction and tree weight."""
    splits = nodes[nodes["leftChild"] >= 0]
    return pd.DataFrame({
        "tree": splits["treeID"].to_numpy(),
        "feature_index": splits["featureIndex"].to_numpy(),
        "gain": (splits["gain"] * splits["weight"]).to_numpy(),
        "tree_weight": np.asarray(weights)[splits["treeID"].to_numpy()],
    })
