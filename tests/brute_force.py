"""Single-machine, textbook reference implementations of the models, used to verify the jobs."""

import math
from hashlib import md5

import numpy as np
import pandas as pd

from proportia import study
from tests.helpers import read_table_as_pandas


def read_complete_rows(data_dir: str, columns) -> pd.DataFrame:
    """Read measurements with finite `columns`, indexed by `row_id`; other non-finites become NaN."""
    df = read_table_as_pandas(data_dir, "measurements").set_index("row_id").sort_index()
    numeric_df = df[list(study.NUMERIC_COLUMNS)]
    df[numeric_df.columns] = numeric_df.where(np.isfinite(numeric_df))
    return df.dropna(subset=list(columns))


def shuffle_by_hash(df: pd.DataFrame) -> pd.DataFrame:
    return df.loc[
        sorted(df.index, key=lambda key: md5(f"42:{key}".encode()).hexdigest())
    ]


def split_train_test(
    df: pd.DataFrame, divisor: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a deterministic (train, test) split, holding out 1/`divisor` of the rows."""
    df, test_size = shuffle_by_hash(df), math.ceil(len(df) / divisor)
    return df.iloc[test_size:], df.iloc[:test_size]


def standardise(values, by=None) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    by = values if by is None else np.asarray(by, dtype=float)
    return (values - by.mean(axis=0)) / np.where(
        np.ptp(by, axis=0) > 0, by.std(axis=0), 1
    )


def assign_score_bins(scores: pd.Series, num_bins: int) -> pd.Series:
    positions = (len(scores) - 1) * np.arange(1, num_bins) / num_bins
    edges = np.interp(positions, np.arange(len(scores)), np.sort(scores))
    return pd.Series((scores.to_numpy()[:, None] > edges).sum(axis=1), scores.index)


def labels(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: (text or "").strip() or None)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(right - point).sum(axis=1)) for point in left])


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Fit ridge regression by least squares, adding one row per penalised coefficient."""
    num_features = x.shape[1]
    design = np.block(
        [
            [x, np.ones((len(x), 1))],
            [math.sqrt(alpha) * np.eye(num_features, num_features + 1)],
        ]
    )
    solution = np.linalg.lstsq(design, np.concatenate([y, np.zeros(num_features)]))[0]
    return solution[:-1], solution[-1]


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return (
        1
        - np.square(actual - predicted).sum() / np.square(actual - actual.mean()).sum()
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    if is_positive.all() or not is_positive.any():
        return math.nan
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def assign_nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster label of each point and the total inertia."""
    distance_matrix = distances(centroids, points)
    return distance_matrix.argmin(axis=0), np.square(distance_matrix.min(axis=0)).sum()


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        clusters, _ = assign_nearest_centroid(points, centroids)
        means = [
            points[clusters == i].mean(0) if i in clusters else c
            for i, c in enumerate(centroids)
        ]
        centroids, previous = np.array(means), centroids
        if np.square(centroids - previous).sum() <= tolerance:
            return centroids, iteration
    return centroids, 300


def fit_best_kmeans(points: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Return the labels and inertia of the best of ten k-means++ initialisations."""
    rng, results = np.random.default_rng(k), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = np.square(distances(centroids, points).min(axis=0))
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        results.append(
            assign_nearest_centroid(points, run_lloyd(points, centroids, 1e-6)[0])
        )
    return min(results, key=lambda result: result[1])


def silhouette_samples(distance_matrix: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each row's silhouette coefficient from the pairwise distance matrix."""
    is_member = clusters[:, None] == np.unique(clusters)
    distance_sums = distance_matrix @ is_member
    sizes = is_member.sum(axis=0)
    num_other_members = is_member @ sizes - 1
    a = distance_sums[is_member] / np.maximum(num_other_members, 1)
    b = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    denominator = np.maximum(a, b)
    return np.divide(
        b - a,
        denominator,
        out=np.zeros_like(a),
        where=(num_other_members > 0) & (denominator > 0),
    )


def principal_components(values) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the PCA eigenvalues, components and scores from an SVD of the standardised data."""
    points = standardise(values)
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = np.array(
        [axis * np.sign(axis[np.abs(axis) > 1e-9][0]) for axis in components]
    )
    return singular_values**2 / (len(points) - 1), components, points @ components.T
