"""Extract root-to-leaf paths from a saved tree model, the only way to reach them from Python."""

from collections.abc import Iterator, Mapping, Sequence
from math import inf
from typing import NamedTuple

import numpy as np

from wardlight.models.learners import Boosting, Forest
from wardlight.models.risk_model import CLASSIFIER, RiskModel
from wardlight.schema import CLASSES
from wardlight.sources.folder import Folder

MAX_NODES = 1_000_000

Tree = dict[int, dict]


class Condition(NamedTuple):
    """A path's feature bounds, ``low < x <= high``, and the fraction of training weight passing."""

    feature: int
    low: float = -inf
    high: float = inf
    share: float = 1.0


def extract_leaf_paths(model: RiskModel, model_dir: Folder) -> dict[str, np.ndarray]:
    """Return arrays of each leaf's condition fields and the ``value`` it adds to each class score.

    The arrays have one column per leaf, and shorter paths are padded with always-true conditions.
    For a forest, the score is the class probability. For boosted trees, it is the sum of the log
    odds of the binary decisions that lead to the class.
    """
    if not isinstance(model.learner, Forest | Boosting):
        raise ValueError(f"A {model.learner.kind} model has no trees.")
    if not model.classifier or model.classifier.totalNumNodes > MAX_NODES:
        raise ValueError(
            f"Only a model of 1 to {MAX_NODES} nodes can be sent to every task."
        )
    trees = _load_trees(model_dir)
    is_forest = isinstance(model.learner, Forest)
    paths, values = zip(
        *(_forest_leaves(trees) if is_forest else _boosted_leaves(trees, model))
    )

    max_length = max(1, *map(len, paths))
    padded = np.array(
        [[*path, *[Condition(0)] * (max_length - len(path))] for path in paths]
    )
    class_values = np.zeros((len(CLASSES), len(paths)))
    class_values[model.classes] = np.array(values).T
    arrays = dict(zip(Condition._fields, padded.T))
    return arrays | {"feature": arrays["feature"].astype(int), "value": class_values}


def _load_trees(model_dir: Folder) -> list[Tree]:
    nodes_df = (model_dir / CLASSIFIER).read("data").select("treeID", "nodeData.*")
    trees = {}
    for node in nodes_df.toArrow().to_pylist():
        trees.setdefault(node["treeID"], {})[node["id"]] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _forest_leaves(
    trees: Sequence[Tree],
) -> Iterator[tuple[list[Condition], list[float]]]:
    for tree in trees:
        cover = {node_id: sum(node["impurityStats"]) for node_id, node in tree.items()}
        for leaf, path in _traverse_tree(tree, cover, known={}):
            yield path, [
                count / cover[leaf["id"]] / len(trees)
                for count in leaf["impurityStats"]
            ]


def _boosted_leaves(
    trees: Sequence[Tree], model: RiskModel
) -> Iterator[tuple[list[Condition], list[float]]]:
    n_classes = len(model.classes)
    step_feature = len(model.design.features())
    for tree, weight in zip(trees, model.classifier.treeWeights):
        cover = {node_id: node["impurityStats"][0] for node_id, node in tree.items()}
        for step in range(n_classes - 1):
            # Lower classes never reach this step; its own class is negative, higher ones positive.
            signs = [0] * step + [-1] + [1] * (n_classes - step - 1)
            for leaf, path in _traverse_tree(tree, cover, known={step_feature: step}):
                yield path, [sign * 2 * weight * leaf["prediction"] for sign in signs]


def _traverse_tree(
    tree: Tree, cover: Mapping[int, float], known: Mapping[int, float]
) -> Iterator[tuple[dict, list[Condition]]]:
    """Yield each leaf reachable given the ``known`` feature values, with its other conditions."""
    stack = [(0, {})]
    while stack:
        node_id, path = stack.pop()
        node = tree[node_id]
        left = node["leftChild"]
        right = node["rightChild"]
        feature = node["split"]["featureIndex"]
        if left < 0:
            yield node, list(path.values())
            continue
        [threshold] = node["split"]["leftCategoriesOrThreshold"]
        if feature in known:
            stack.append((left if known[feature] <= threshold else right, path))
            continue
        _, low, high, cover_ratio = path.get(feature, Condition(feature))
        for child, bounds in (
            (left, (low, min(threshold, high))),
            (right, (max(low, threshold), high)),
        ):
            condition = Condition(
                feature, *bounds, cover_ratio * cover[child] / cover[node_id]
            )
            stack.append((child, path | {feature: condition}))
