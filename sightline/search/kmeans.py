"""In-memory k-means on a bounded number of weighted points, run within a single task.

Plain k-means leaves some clusters without a centroid once there are dozens. This version oversamples seeds
(Bahmani et al., 2012), merges the resulting clusters by Ward linkage (Ward, 1963), and refines them with a few
Lloyd iterations. Results depend only on the points and their order.
"""

import numpy as np

from sightline.functions.vectors import squared_norms
from sightline.search.blocks import iter_query_batches

SEEDS_PER_CENTROID = 6
MIN_SEEDS = 128
MAX_SEEDS = 2048
SEED_DRAWS = 4
NUM_ITERATIONS = 4
# Relative penalty on later centroids, so that rounding error never breaks a tie between equidistant ones.
TIE_TOLERANCE = 1e-11


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    origin = np.median(centres, axis=0)
    labels = np.empty(len(points), np.int64)
    shifted = centres - origin
    half_sq_norms = half_squared_norms(shifted)
    for rows in iter_query_batches(np.arange(len(points)), len(centres)):
        scores = (points[rows] - origin) @ shifted.T
        scores -= half_sq_norms
        labels[rows] = scores.argmax(axis=1)
    return labels


def half_squared_norms(centres: np.ndarray) -> np.ndarray:
    """Return the term to subtract from a point's dot product with each centroid so that the nearest scores highest."""
    return squared_norms(centres) * (1 + TIE_TOLERANCE * np.arange(len(centres))) / 2


def fit(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids to the weighted points."""
    means, sizes, _ = _cluster_stats(
        points, weights, sample_seeds(points, weights, max(k, _seed_count(k)))
    )
    if len(means) > k:
        labels = np.arange(len(means))
        for _, src, dst in _ward_merges(means, sizes)[: len(means) - k]:
            labels[labels == labels[src]] = labels[dst]
        means, _ = _weighted_means(means, sizes, labels)
    return settled(points, weights, means)


def estimate_split_gains(
    points: np.ndarray, weights: np.ndarray, expected_k: int
) -> tuple[list[float], float]:
    """Estimate the drop in the sum of squared errors (SSE) for each centroid after the first, and the residual SSE."""
    means, sizes, residual_sse = _cluster_stats(
        points, weights, sample_seeds(points, weights, _seed_count(expected_k))
    )
    return [cost for cost, _, _ in reversed(_ward_merges(means, sizes))], residual_sse


def sample_seeds(points: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Sample up to ``count`` distinct points, in proportion to weight times squared distance to earlier seeds."""
    rng = np.random.default_rng(0)
    seeds = points[:0]
    sq_dists = None
    for rounds_left in range(SEED_DRAWS, 0, -1):
        sampling_weights = weights if sq_dists is None else weights * sq_dists
        eligible = np.flatnonzero(sampling_weights)
        if not eligible.size or len(seeds) == count:
            break
        sample_order = np.argsort(
            rng.exponential(size=len(eligible)) / sampling_weights[eligible]
        )
        sampled = np.unique(
            points[eligible[sample_order[: -((len(seeds) - count) // rounds_left)]]],
            axis=0,
        )
        new_dists = squared_norms(points - sampled[nearest(points, sampled)])
        seeds = np.vstack([seeds, sampled])
        sq_dists = new_dists if sq_dists is None else np.minimum(sq_dists, new_dists)
    return seeds


def settled(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    n_iter: int = NUM_ITERATIONS,
) -> np.ndarray:
    """Run Lloyd iterations, dropping empty clusters, and round the centroids to the vectors' single precision."""
    for _ in range(n_iter):
        centres, _ = _weighted_means(points, weights, nearest(points, centres))
    return np.float32(centres).astype(float)


def _seed_count(k: int) -> int:
    return min(max(SEEDS_PER_CENTROID * k, MIN_SEEDS), MAX_SEEDS)


def _cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's mean and total weight, and the weighted sum of squared distances to those means."""
    _, labels = np.unique(nearest(points, centres), return_inverse=True)
    means, sizes = _weighted_means(points, weights, labels)
    return means, sizes, weights @ squared_norms(points - means[labels])


def _weighted_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.bincount(labels, weights)
    dim = points.shape[1]
    sums = np.bincount(
        (labels[:, None] * dim + np.arange(dim)).ravel(),
        (points * weights[:, None]).ravel(),
    )
    return sums.reshape(-1, dim)[sizes > 0] / sizes[sizes > 0, None], sizes[sizes > 0]


def _ward_merges(means: np.ndarray, sizes: np.ndarray) -> list[tuple[float, int, int]]:
    """Return all Ward merges by ascending cost, each as its cost and one member of each merged cluster.

    Uses the nearest-neighbour chain algorithm: mutual nearest neighbours can be merged immediately.
    """
    sizes = sizes.copy()
    sq_norms = squared_norms(means)
    costs = np.maximum(sq_norms[:, None] + sq_norms - 2 * (means @ means.T), 0) / (
        1 / sizes[:, None] + 1 / sizes
    )
    np.fill_diagonal(costs, np.inf)
    merges, chain = [], []
    while len(merges) < len(sizes) - 1:
        chain = chain or [int(sizes.argmax())]
        neighbor_costs = costs[chain[-1]]
        if len(chain) == 1 or neighbor_costs.min() < neighbor_costs[chain[-2]]:
            chain.append(int(neighbor_costs.argmin()))
            continue
        src, dst = chain.pop(), chain.pop()
        merges.append((float(costs[src, dst]), src, dst))
        numerator = (
            (sizes + sizes[src]) * costs[src]
            + (sizes + sizes[dst]) * costs[dst]
            - sizes * costs[src, dst]
        )
        costs[dst] = costs[:, dst] = numerator / (sizes + sizes[src] + sizes[dst])
        costs[src] = costs[:, src] = np.inf
        sizes[dst], sizes[src] = sizes[dst] + sizes[src], 0
    return sorted(merges)
