"""Brute-force, in-memory reference implementations of the statistics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from campaign_engine.columns import FEATURES, OUTCOME


def sigmoid(z):
    return (1 + np.tanh(z / 2)) / 2


def read_customers(data_dir):
    return pd.read_parquet(f"{data_dir}/customer_signals.parquet").set_index(
        "customer_id"
    )


def filter_scorable(customers):
    return customers[np.isfinite(customers[list(FEATURES)].astype(float)).all(axis=1)]


def filter_trainable(customers):
    return filter_scorable(customers[customers[OUTCOME].isin([0, 1])])


def fit_logistic_newton(x, y, weights, penalty):
    """Return the fitted intercept and coefficients, asserting convergence to a stationary point."""
    design = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [penalty] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(200):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - y)) + ridge @ beta
        beta -= (
            np.linalg.solve(
                (design.T * weights * p * (1 - p)) @ design + ridge, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-6
    return beta


@dataclass
class BalancedModel:
    """Class-balanced, L2-regularized logistic regression.

    Features are winsorized at the 2nd and 98th percentiles.
    """

    features: list
    lower: np.ndarray
    upper: np.ndarray
    beta: np.ndarray

    @classmethod
    def fit(cls, df, features=FEATURES):
        x = df[list(features)].to_numpy(float)
        y = df[OUTCOME].to_numpy(int)
        lower, upper = np.percentile(x, [2, 98], axis=0).round(9)
        beta = fit_logistic_newton(x.clip(lower, upper), y, balanced_weights(y), 1.0)
        return cls(list(features), lower, upper, beta)

    def probability(self, df):
        x = df[self.features].to_numpy(float).clip(self.lower, self.upper)
        return sigmoid(self.beta[0] + (x * self.beta[1:]).sum(axis=1))


def balanced_weights(y):
    return len(y) / (2 * np.bincount(y))[y]


def auc(outcomes, scores):
    """Compute ROC AUC by comparing every (buyer, non-buyer) pair."""
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores)
    score_diffs = scores[outcomes == 1][:, None] - scores[outcomes == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def assign_deciles(scores):
    edges = np.quantile(scores, np.arange(1, 10) / 10).round(9)
    return 10 - (edges[None, :] < np.asarray(scores)[:, None]).sum(axis=1)


def top_decile_lift(outcomes, scores):
    outcomes = np.asarray(outcomes)
    return outcomes[assign_deciles(scores) == 1].mean() / outcomes.mean()


def isotonic(totals, weights):
    """Fit isotonic regression with the max-min formula over all interval means, without pooling."""
    cum_totals = np.cumsum([0, *totals])
    cum_weights = np.cumsum([0, *weights])
    fitted = np.zeros(len(totals))
    for start in range(len(totals)):
        means = (cum_totals[start + 1 :] - cum_totals[start]) / (
            cum_weights[start + 1 :] - cum_weights[start]
        )
        suffix_min = np.minimum.accumulate(means[::-1])[::-1]
        fitted[start:] = np.maximum(fitted[start:], suffix_min)
    return fitted


def find_connected_components(edges):
    """Return the connected components by merging the node sets joined by each edge."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
