"""Activity classifiers and their parameter grids.

A family fits a model, a plain dict of numpy arrays, on standardised features and gives a
probability for every class. Candidates whose settings agree share one fit: a forest of 200
trees also holds those of 50 and 100, and a tree cut at depth 10 is the tree of that depth.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import product

import numpy as np

SEED = 42
BINS = 16  # values of a feature that trees tell apart
Model = dict[str, np.ndarray]


@dataclass(frozen=True)
class Candidate:
    """``settings`` are given to the fit; ``part`` says which part of that fit is meant."""
    params: str
    settings: dict
    part: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Family:
    """``fit(x, y, n_classes, **settings)`` returns a model and ``probabilities(model, x)`` a row
    per row of ``x``. Write one of these to add a classifier to the search."""
    name: str
    candidates: list[Candidate]
    fit: Callable[..., Model]
    probabilities: Callable[[Model, np.ndarray], np.ndarray]


def train(family: Family, x: np.ndarray, y: np.ndarray, n_classes: int, settings: dict) -> Model:
    """Fit on features scaled by the mean and population spread of these very rows."""
    mean, spread = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    mean, spread = np.nan_to_num(mean), np.where(spread > 0, spread, 1.0)
    model = family.fit(_scaled(x, mean, spread), y, n_classes, **settings)
    return model | {"mean": mean, "spread": spread}


def probabilities(family: Family, model: Model, x: np.ndarray) -> np.ndarray:
    [found] = part_probabilities(family, model, [{}], x)
    return found


def part_probabilities(family: Family, model: Model, parts: list[dict],
                       x: np.ndarray) -> list[np.ndarray]:
    """The probabilities by each part of one fit, for candidates that share it."""
    x = _scaled(x, model["mean"], model["spread"])
    sums = [{"sum": s} for s in _tree_sums(model, parts, x)] if "roots" in model else [{}] * len(parts)
    found = [family.probabilities(model | part | known, x) for part, known in zip(parts, sums)]
    return [p / p.sum(axis=1, keepdims=True) for p in found]


def _scaled(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Missing values count as the feature's mean."""
    return np.nan_to_num((x - mean) / spread, nan=0.0, posinf=0.0, neginf=0.0)


def to_bytes(model: Model) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def from_bytes(data: bytes) -> Model:
    with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
        return dict(arrays)


def importances(model: Model) -> np.ndarray | None:
    """Share of the trees' gain, or mean absolute weight over classes; None for other models."""
    if "gain" in model:
        used = (model["level"] < model["depth"]) & (np.arange(len(model["gain"])) < _end(model))
        gain = np.bincount(model["feature"][used], model["gain"][used], len(model["mean"]))
        return gain / max(gain.sum(), 1e-300)
    if "weights" in model and "waves" not in model:
        return np.abs(model["weights"][:-1]).mean(axis=1)
    return None


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


# Linear models

def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _descend(x: np.ndarray, slope: Callable, curvature: float, n_out: int, l1: float, l2: float,
             steps: int = 400) -> np.ndarray:
    """Weights by accelerated proximal gradient steps; the last row, the offset, isn't penalised.
    ``slope`` gives the loss's derivative by the scores."""
    x = _with_one(x)
    rate = 1.0 / (curvature * np.linalg.norm(x, 2) ** 2 / len(x) + l2)
    free = np.r_[np.ones(x.shape[1] - 1), 0.0][:, None]
    weights = ahead = np.zeros((x.shape[1], n_out))
    momentum = 1.0
    for _ in range(steps):
        moved = ahead - rate * (x.T @ slope(x @ ahead) / len(x) + l2 * free * ahead)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * l1 * free, 0.0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights


def fit_logistic(x, y, n_classes, c=1.0, penalty="l2") -> Model:
    truth, strength = np.eye(n_classes)[y], 1.0 / (c * len(x))
    l1, l2 = (strength, 0.0) if penalty == "l1" else (0.0, strength)
    return {"weights": _descend(x, lambda s: softmax(s) - truth, 0.5, n_classes, l1, l2)}


def logistic_probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    return softmax(_with_one(x) @ model["weights"])


def fit_svm(x, y, n_classes, c=1.0, gamma=None) -> Model:
    """One margin per class with squared hinge loss. ``gamma`` asks for a radial kernel, by 256
    random waves whose products approach it. A logistic model turns margins into probabilities;
    it learns from margins of rows that the machine behind them hasn't seen."""
    model = {}
    if gamma is not None:
        rng = np.random.default_rng(SEED)
        width = 1.0 / max(x.shape[1] if gamma == "auto" else np.count_nonzero(x.std(axis=0)), 1)
        model = {"waves": rng.normal(0.0, np.sqrt(2 * width), (x.shape[1], 256)),
                 "phases": rng.uniform(0.0, 2 * np.pi, 256)}
        x = _waves(model, x)

    def machine(rows):
        sign = 2.0 * np.eye(n_classes)[y[rows]] - 1.0
        return _descend(x[rows], lambda s: -2 * sign * np.maximum(1 - sign * s, 0.0), 2.0,
                        n_classes, 0.0, 1.0 / (c * len(rows)))

    part = np.random.default_rng(SEED).permutation(len(x)) % 3
    margins = np.zeros((len(x), n_classes))
    for held in range(3):
        if (part == held).any() and (part != held).any():
            margins[part == held] = (_with_one(x[part == held])
                                     @ machine(np.flatnonzero(part != held)))
    slopes = np.geomspace(0.5, 20, 30)
    fit = [np.log(softmax(slope * margins)[np.arange(len(y)), y] + 1e-12).sum() for slope in slopes]
    return model | {"weights": machine(np.arange(len(x))), "slope": slopes[np.argmax(fit)]}


def _waves(model: Model, x: np.ndarray) -> np.ndarray:
    return np.sqrt(2 / 256) * np.cos(x @ model["waves"] + model["phases"])


def svm_probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    margins = _with_one(_waves(model, x) if "waves" in model else x) @ model["weights"]
    return softmax(model["slope"] * margins)


# Trees

def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    return cuts, np.stack([np.searchsorted(cuts[:, j], x[:, j]) for j in range(x.shape[1])], axis=1)


def _best_splits(bins, targets, weight, node, n_nodes, columns, min_rows):
    """Per node, the gain, column and bin of the split after which the targets' means differ
    most. ``columns`` lists those that each node may use."""
    tried = columns.shape[1]
    cell = ((node[:, None] * tried + np.arange(tried)) * BINS
            + np.take_along_axis(bins, columns[node], axis=1)).ravel()

    def below(values):
        total = np.bincount(cell, np.repeat(values, tried), n_nodes * tried * BINS)
        return total.reshape(n_nodes, tried, BINS).cumsum(axis=2)

    mass = below(weight)
    left, right = mass[..., :-1], mass[..., -1:] - mass[..., :-1]
    gain = np.zeros_like(left)
    for target in targets.T:
        total = below(weight * target)
        low, high = total[..., :-1], total[..., -1:] - total[..., :-1]
        gain += (low ** 2 / np.maximum(left, 1e-9) + high ** 2 / np.maximum(right, 1e-9)
                 - total[..., -1:] ** 2 / np.maximum(mass[..., -1:], 1e-9))
    gain = np.where((left >= min_rows) & (right >= min_rows), gain, 0.0).reshape(n_nodes, -1)
    best = gain.argmax(axis=1)
    nodes = np.arange(n_nodes)
    return gain[nodes, best], columns[nodes, best // (BINS - 1)], best % (BINS - 1)


def _grow(bins, cuts, targets, curvature, weight, depth, min_rows, tried, rng, first):
    """One tree, level by level: its node table, numbered from ``first``, and the value that it
    gives to each row. A node without a split leads to itself."""
    node, rows, n_nodes = np.zeros(len(bins), dtype=int), np.arange(len(bins)), 1
    fitted, levels = np.zeros_like(targets), []
    for level in range(depth + 1):
        total = lambda v: np.stack([np.bincount(node, weight[rows] * c, n_nodes)
                                    for c in v[rows].T], axis=1)
        value = total(targets) / np.maximum(total(curvature), 1e-9)
        fitted[rows] = value[node]
        columns = rng.random((n_nodes, bins.shape[1])).argpartition(tried - 1, axis=1)[:, :tried]
        gain, column, at = _best_splits(bins[rows], targets[rows], weight[rows], node, n_nodes,
                                        columns, min_rows)
        split = (gain > 1e-9) & (level < depth)
        child = first + n_nodes + 2 * (np.cumsum(split) - 1)
        levels.append({"feature": column, "cut": np.where(split, cuts[at, column], np.inf),
                       "left": np.where(split, child, first + np.arange(n_nodes)),
                       "value": value, "gain": np.where(split, gain, 0.0),
                       "level": np.full(n_nodes, level)})
        if not split.any():
            break
        going = split[node]
        rows, node = rows[going], node[going]
        node = child[node] - first - n_nodes + (bins[rows, column[node]] > at[node])
        first, n_nodes = first + n_nodes, 2 * int(split.sum())
    return {k: np.concatenate([one[k] for one in levels]) for k in levels[0]}, fitted


def _joined(trees: list[dict], depth: int) -> Model:
    sizes = [len(t["cut"]) for t in trees]
    return {k: np.concatenate([t[k] for t in trees]) for k in trees[0]} | {
        "roots": np.cumsum([0, *sizes[:-1]]), "trees": np.array(len(trees)),
        "depth": np.array(depth)}


def _end(model: Model) -> int:
    """Number of nodes in the trees that count."""
    n = int(model["trees"])
    return model["roots"][n] if n < len(model["roots"]) else len(model["cut"])


def _tree_sum(model: Model, x: np.ndarray) -> np.ndarray:
    if "sum" in model:
        return model["sum"]
    [total] = _tree_sums(model, [{}], x)
    return total


def _tree_sums(model: Model, parts: list[dict], x: np.ndarray) -> list[np.ndarray]:
    """For each part of the model, the sum of its trees' values for every row. All parts share one
    walk down the trees."""
    parts = [{k: int(part.get(k, model[k])) for k in ("trees", "depth")} for part in parts]
    roots, nodes = model["roots"][:max(part["trees"] for part in parts)], np.arange(len(model["cut"]))
    split = model["left"] != nodes
    parent = nodes.copy()
    parent[model["left"][split]] = parent[model["left"][split] + 1] = nodes[split]
    values = {}  # by depth, the value of each node's last ancestor that is not deeper
    for depth in {part["depth"] for part in parts}:
        above = nodes
        while (deep := model["level"][above] > depth).any():
            above = np.where(deep, parent[above], above)
        values[depth] = model["value"][above]
    right = _right(model, split, x)
    totals = {depth: np.zeros((len(x), model["value"].shape[1])) for depth in values}
    found = [np.zeros_like(totals[part["depth"]]) for part in parts]
    for done, root in enumerate(roots, 1):
        leaves, place = _leaves(root, split, right, len(x))
        for depth, total in totals.items():
            total += values[depth][leaves].take(place, axis=0)
        for i, part in enumerate(parts):
            if min(part["trees"], len(roots)) == done:
                found[i] = totals[part["depth"]].copy()
    return found


def _right(model: Model, split: np.ndarray, x: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Which rows go right at given nodes, a bit per row. Nodes that compare alike share the bits."""
    order = np.lexsort((model["cut"], np.where(split, model["feature"], -1)))
    feature, cut = model["feature"][order], model["cut"][order]
    new = split[order] & np.r_[True, (feature[1:] != feature[:-1]) | (cut[1:] != cut[:-1])
                               | ~split[order][:-1]]
    which = np.empty(len(order), dtype=int)
    which[order] = np.cumsum(new) - 1
    columns = np.ascontiguousarray(x.T)
    bits = np.zeros((int(new.sum()), -(-len(x) // 8)), dtype=np.uint8)
    for i, (f, c) in enumerate(zip(feature[new], cut[new])):
        bits[i] = np.packbits(columns[f] > c)
    return lambda nodes: bits[which[nodes]]


def _leaves(root: int, split: np.ndarray, right: Callable, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree's leaves, and for each of ``n`` rows the place of its leaf among them. Goes down level by
    level with all rows at once, as bits."""
    nodes, rows = np.array([root]), np.full((1, -(-n // 8)), 255, dtype=np.uint8)
    leaves, held = [], []
    while len(nodes):
        going = split[nodes]
        leaves.append(nodes[~going])
        held.append(rows[~going])
        after = nodes[-1] + 1
        high = rows[going] & right(nodes[going])
        rows = np.stack([rows[going] ^ high, high], axis=1).reshape(-1, rows.shape[1])
        nodes = after + np.arange(len(rows))
    leaves, held = np.concatenate(leaves), np.concatenate(held)
    place, numbers = np.zeros(n, dtype=np.uint32), np.arange(len(leaves))
    for bit in range(int(len(leaves) - 1).bit_length()):
        has = np.bitwise_or.reduce(held[numbers >> bit & 1 == 1], axis=0)
        place |= np.unpackbits(has, count=n).astype(np.uint32) << np.uint32(bit)
    return leaves, place


def fit_forest(x, y, n_classes, trees=100, min_leaf=1, features="sqrt") -> Model:
    """Trees on resampled rows, grown until their leaves are pure."""
    rng = np.random.default_rng(SEED)
    cuts, bins = _binned(x)
    truth, d = np.eye(n_classes)[y], x.shape[1]
    tried = max(1, int(np.sqrt(d) if features == "sqrt" else np.log2(d)))
    grown, nodes = [], 0
    for _ in range(trees):
        weight = np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x)).astype(float)
        drawn = weight > 0
        tree, _ = _grow(bins[drawn], cuts, truth[drawn], np.ones_like(truth[drawn]), weight[drawn],
                        len(x), min_leaf, tried, rng, nodes)
        grown.append(tree)
        nodes += len(tree["cut"])
    return _joined(grown, len(x))


def fit_boosting(x, y, n_classes, stages=100, rate=0.1, depth=3, subsample=1.0) -> Model:
    """Each stage is one tree whose leaves correct the scores of all classes at once. Its splits
    choose among a random third of the features. Stages end early once nothing is left to
    correct."""
    rng = np.random.default_rng(SEED)
    cuts, bins = _binned(x)
    truth = np.eye(n_classes)[y]
    scores, grown, nodes = np.zeros_like(truth), [], 0
    for _ in range(stages):
        found = softmax(scores)
        drawn = (rng.permutation(len(x)) < max(1, round(subsample * len(x)))).astype(float)
        tree, fitted = _grow(bins, cuts, truth - found, found * (1 - found) + 1e-3, drawn, depth, 1,
                             -(-x.shape[1] // 3), rng, nodes)
        tree["value"] = rate * tree["value"]
        scores += rate * fitted
        grown.append(tree)
        nodes += len(tree["cut"])
        if np.abs(truth - found).max() < 0.01:
            break
    return _joined(grown, depth)


def forest_probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    return _tree_sum(model, x) + 1e-12


def boosting_probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    return softmax(_tree_sum(model, x))


# The grids

LOGISTIC = Family("logistic_regression", [
    Candidate(f"C={c},penalty={penalty}", {"c": c, "penalty": penalty})
    for c, penalty in product([0.1, 1, 10, 100], ["l1", "l2"])],
    fit_logistic, logistic_probabilities)

FOREST = Family("random_forest", [
    Candidate(f"trees={trees},depth={depth or 'unlimited'},min_leaf={leaf},features={features}",
              {"trees": 200, "min_leaf": leaf, "features": features},
              {"trees": trees} | ({"depth": depth} if depth else {}))
    for trees, depth, leaf, features in product([50, 100, 200], [10, 20, None], [1, 2, 4],
                                                ["sqrt", "log2"])],
    fit_forest, forest_probabilities)

BOOSTING = Family("gradient_boosting", [
    Candidate(f"stages={stages},rate={rate},depth={depth},subsample={subsample}",
              {"stages": 200, "rate": rate, "depth": depth, "subsample": subsample},
              {"trees": stages})
    for stages, rate, depth, subsample in product([50, 100, 200], [0.05, 0.1, 0.2], [3, 5, 7],
                                                  [0.8, 0.9, 1.0])],
    fit_boosting, boosting_probabilities)

SVM = Family("svm", [
    Candidate(f"C={c},kernel={kernel},gamma={gamma}",
              {"c": c} | ({"gamma": gamma} if kernel == "rbf" else {}))
    for c, kernel, gamma in product([0.1, 1, 10], ["rbf", "linear"], ["scale", "auto"])],
    fit_svm, svm_probabilities)

FAMILIES = {f.name: f for f in (LOGISTIC, FOREST, BOOSTING, SVM)}
