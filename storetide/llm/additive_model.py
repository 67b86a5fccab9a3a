"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The model is a sum of lookup tables, one per feature and one per selected feature pair, so it is
easy to interpret and plot. Cyclic gradient boosting adds a shallow tree to each table in turn.
"""

import itertools
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink updates for leaves with few samples.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Binning and boosting hyperparameters."""

    rounds: int = 60
    learning_rate: float = 0.1
    tree_depth: int = 2
    feature_bins: int = 128
    pair_bins: int = 16
    pairs: int = 8


@dataclass
class ScoreTable:
    """A log-odds lookup table over one or two features, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    values: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.values.shape)


@dataclass
class AdditiveModel:
    """Predicts log-odds as an intercept plus one score from each table."""

    intercept: float
    tables: list[ScoreTable]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each feature row."""
        scores = (table.values.take(table.cells(rows)) for table in self.tables)
        return sum(scores, np.full(len(rows), self.intercept))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (np.cumsum(counts) - counts / 2) * num_bins // max(len(values), 1)
    bin_ends = np.flatnonzero(np.diff(bin_indices))
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


def _init_score_tables(
    rows: np.ndarray, features_per_table: int, num_bins: int
) -> list[ScoreTable]:
    edges = [_compute_bin_edges(column, num_bins) for column in rows.T]
    tables = []
    for features in itertools.combinations(range(len(edges)), features_per_table):
        table_edges = tuple(edges[feature] for feature in features)
        tables.append(
            ScoreTable(
                features,
                table_edges,
                np.zeros([len(bin_edges) + 1 for bin_edges in table_edges]),
            )
        )
    return tables


def _compute_gradient_histograms(
    table: ScoreTable, cell_indices, labels, log_odds
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each table cell."""
    probabilities = sigmoid(log_odds)
    return [
        np.bincount(cell_indices, weights, table.values.size).reshape(
            table.values.shape
        )
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]


def _compute_split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sum of each region for every combination of one split point per axis."""
    region_sums = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [
            np.split(region.cumsum(axis), [-1], axis) for region in region_sums
        ]
        region_sums = [
            side for left, total in prefix_sums for side in (left, total - left)
        ]
    return region_sums


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree to the histograms and return the Newton step for each cell.

    The two splits of a feature pair are chosen jointly, since neither may yield any gain alone.
    """
    updates = np.full(gradient.shape, gradient.sum() / (hessian.sum() + L2_PENALTY))
    split_sums = (
        zip(_compute_split_sums(gradient), _compute_split_sums(hessian))
        if depth >= gradient.ndim
        else ()
    )
    gains = np.asarray(
        sum(grad_sum**2 / (hess_sum + L2_PENALTY) for grad_sum, hess_sum in split_sums)
    )
    if gains.max(initial=0) > gradient.sum() ** 2 / (hessian.sum() + L2_PENALTY):
        best_splits = np.unravel_index(gains.argmax(), gains.shape)
        for region in itertools.product(
            *((slice(split + 1), slice(split + 1, None)) for split in best_splits)
        ):
            updates[region] = _fit_tree(
                gradient[region], hessian[region], depth - gradient.ndim
            )
    return updates


def _boost(
    model: AdditiveModel, tables: list[ScoreTable], rows, labels, config: BoostingConfig
) -> None:
    """Fit the tables to the model's residuals and append them to the model in place."""
    log_odds = model.log_odds(rows)
    cells_by_table = [table.cells(rows) for table in tables]
    for _ in range(config.rounds):
        for table, cell_indices in zip(tables, cells_by_table):
            tree = _fit_tree(
                *_compute_gradient_histograms(table, cell_indices, labels, log_odds),
                config.tree_depth
            )
            table.values += config.learning_rate * tree
            log_odds += config.learning_rate * tree.take(cell_indices)
    model.tables += tables


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest single-tree gain."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), []
    )
    _boost(
        model, _init_score_tables(rows, 1, config.feature_bins), rows, labels, config
    )
    log_odds = model.log_odds(rows)

    def compute_gain(table: ScoreTable) -> float:
        gradient, hessian = _compute_gradient_histograms(
            table, table.cells(rows), labels, log_odds
        )
        return (gradient * _fit_tree(gradient, hessian, config.tree_depth)).sum()

    pair_tables = sorted(
        _init_score_tables(rows, 2, config.pair_bins), key=compute_gain, reverse=True
    )
    _boost(model, pair_tables[: config.pairs], rows, labels, config)
    return model
