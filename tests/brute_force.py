"""Brute-force NumPy reference implementations of the library's distributed algorithms."""

import hashlib
import itertools
import math

import numpy as np
import pandas as pd


def digests(ids):
    return pd.Series(
        [hashlib.md5(f"42:{row_id}".encode()).hexdigest() for row_id in ids]
    )


def first_by_digest(ids, n):
    """Return the indices of the first ``n`` ids in digest order."""
    return digests(ids).sort_values().index[:n].to_numpy()


def is_test(ids, test_one_in, classes=None):
    classes = np.zeros(len(ids)) if classes is None else np.asarray(classes)
    flags = np.zeros(len(ids), dtype=bool)
    for label in np.unique(classes):
        rows = np.flatnonzero(classes == label)
        flags[
            rows[first_by_digest(np.asarray(ids)[rows], -(-len(rows) // test_one_in))]
        ] = True
    return flags


def assign_folds(classes, n_folds):
    """Assign contiguous folds within each class. Rows must be sorted by id."""
    classes = np.asarray(classes)
    folds = np.zeros(len(classes), dtype=int)
    for label in np.unique(classes):
        for fold, rows in enumerate(
            np.array_split(np.flatnonzero(classes == label), n_folds)
        ):
            folds[rows] = fold
    return folds


def standardized(matrix, train=None):
    matrix = np.asarray(matrix, dtype=float)
    train = matrix if train is None else np.asarray(train, dtype=float)
    return (matrix - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), 1
    )


def least_squares(x, y, alpha=0.0):
    """Return the minimum-norm least-squares coefficients and the intercept."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    design = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    coefficients = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-11
    )[0]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def linear_predictions(x, y, x_test, alpha=0.0):
    coefficients, intercept = least_squares(standardized(x), y, alpha)
    return standardized(x_test, x) @ coefficients + intercept


def fit_logistic(x, y, l2=1.0):
    """Return the weights (intercept last) that minimize summed log loss plus l2 / 2 times the squared coefficients."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], l2), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * p * (1 - p) @ design + np.diag(penalty)
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (p - np.asarray(y)) + penalty * weights
        )
    return weights


def logistic_probabilities(x, y, x_test, l2=1.0):
    weights = fit_logistic(x, y, l2)
    return 1 / (1 + np.exp(-(x_test @ weights[:-1] + weights[-1])))


def roc_auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def pairwise_distances(points, other_points=None):
    other_points = points if other_points is None else other_points
    return np.stack(
        [np.sqrt(np.square(other_points - point).sum(axis=1)) for point in points]
    )


def k_nearest_neighbors(points, k):
    """Return the indices and distances of each row's k nearest neighbors (self first, ties by lowest index)."""
    distances = pairwise_distances(points)
    np.fill_diagonal(distances, -1)
    indices = np.stack([row.argsort(kind="stable")[:k].copy() for row in distances])
    return indices, np.take_along_axis(distances, indices, axis=1).clip(min=0)


def silhouettes(points, labels):
    membership = np.equal.outer(np.asarray(labels), np.unique(labels))
    distance_sums = pairwise_distances(points) @ membership
    sizes = membership.sum(axis=0)
    a = distance_sums[membership] / np.maximum(membership @ sizes - 1, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        membership @ sizes > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def dbscan(points, eps, min_samples):
    """Return DBSCAN cluster labels and core point flags. Rows must be sorted by id."""
    adjacency = pairwise_distances(points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels, n_clusters = np.full(len(points), -1), 0
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            frontier = np.array([seed])
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reached] = n_clusters
                frontier = np.flatnonzero(reached & is_core)
            n_clusters += 1
    return labels, is_core


def ward_merges(points):
    """Return Ward linkage merges as (left row, right row, height, size), merging the closest pair at each step."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    heights = pairwise_distances(points)
    np.fill_diagonal(heights, np.inf)
    min_heights, merges = heights.min(axis=1), []
    for _ in range(len(points) - 1):
        left = min_heights.argmin()
        right = heights[left].argmin()
        sizes[left] += sizes[right]
        merges.append((left, right, heights[left, right], int(sizes[left])))
        centroids[left] += (
            (centroids[right] - centroids[left]) * sizes[right] / sizes[left]
        )
        sizes[right] = 0
        is_stale = np.isfinite(min_heights) & (
            (min_heights == heights[left]) | (min_heights == heights[right])
        )
        row = (
            np.sqrt(2 * sizes * sizes[left] / (sizes + sizes[left]))
            * pairwise_distances(centroids[[left]], centroids)[0]
        )
        heights[left] = heights[:, left] = np.where(sizes > 0, row, np.inf)
        heights[right] = heights[:, right] = heights[left, left] = np.inf
        min_heights[is_stale] = heights[is_stale].min(axis=1)
    return merges


def ward_labels(merges, k):
    labels = np.arange(len(merges) + 1)
    for left, right, _, _ in merges[: len(merges) - k + 1]:
        labels[labels == right] = left
    return np.unique(labels, return_inverse=True)[1]


def cluster_cost(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in np.unique(labels)
    )


def kmeans_cost(points, k, n_starts):
    """Return the lowest cost that Lloyd's algorithm reaches over ``n_starts`` random initializations."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_starts):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(50):
            labels = pairwise_distances(centroids, points).argmin(axis=0)
            centroids = np.stack(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(cluster_cost(points, labels))
    return min(costs)


def exact_shapley_values(score_fn, row, background, feature_indices=None):
    """Compute Shapley values over all subsets of ``feature_indices``. Other features must not affect the score."""
    feature_indices = range(len(row)) if feature_indices is None else feature_indices
    coalition_values = {
        frozenset(coalition): score_fn(
            np.where(np.isin(np.arange(len(row)), coalition), row, background)
        ).mean()
        for size in range(len(feature_indices) + 1)
        for coalition in itertools.combinations(feature_indices, size)
    }
    shapley_values = np.zeros(len(row))
    for coalition, feature in itertools.product(coalition_values, feature_indices):
        if feature not in coalition:
            weight = 1 / (
                len(feature_indices)
                * math.comb(len(feature_indices) - 1, len(coalition))
            )
            shapley_values[feature] += weight * (
                coalition_values[coalition | {feature}] - coalition_values[coalition]
            )
    return shapley_values


def leaf_values(leaf, names, matrix):
    """Return the leaf's value for rows within its bounds and 0 for all other rows."""
    in_leaf = np.ones(len(matrix), dtype=bool)
    for bound in leaf["bounds"]:
        values = matrix[:, names.index(bound["feature"])]
        in_leaf &= bound["above"] is None or values > bound["above"]
        in_leaf &= bound["up_to"] is None or values <= bound["up_to"]
    return in_leaf * leaf["leaf_value"]


def leaf_probabilities(leaves, names, matrix):
    return sum(leaf_values(leaf, names, matrix) for leaf in leaves) / len(
        {leaf["tree_id"] for leaf in leaves}
    )
