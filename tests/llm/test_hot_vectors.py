"""Recall of the projection trees where a third of all vectors crowd around one direction."""

import math

import numpy as np

from strata.llm import vector_dedup


def units(values):
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def test_pairs_of_a_large_group_share_a_leaf():
    rng = np.random.default_rng(0)
    direction = np.eye(64)[0]

    def crowd(n):
        return math.sqrt(0.9) * direction + math.sqrt(0.1) * units(rng.normal(size=(n, 64)) * (direction == 0))

    table = np.concatenate([crowd(2000), units(rng.normal(size=(4000, 64)))])
    centre = table.mean(axis=0)
    nearest = np.quantile(np.linalg.norm(table - centre, axis=1), vector_dedup.CLOSER)
    one = crowd(4000)
    across = rng.normal(size=one.shape)
    other = 0.9 * one + math.sqrt(1 - 0.9 ** 2) * units(across - one * (across * one).sum(axis=1, keepdims=True))
    depth = math.ceil(math.log(1_000_000 / vector_dedup.LEAF_ROWS) / -math.log(vector_dedup.CHILD_SHARE))

    def missed(nearest):
        trees = vector_dedup._trees(0.9, centre, depth, nearest)
        placed = [vector_dedup._leaves(side, centre, trees, depth, 1) for side in (one, other)]
        first, second = (np.unique(leaf * 4096 + at) for leaf, at in placed)
        return 1 - len(np.unique(np.intersect1d(first, second) % 4096)) / len(one)

    assert missed(nearest) < 0.002 < missed(math.inf)
