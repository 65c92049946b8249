"""Evaluation metrics and baselines for predictions and estimates, computed in pandas and DuckDB."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillroll.plans.sql import HISTORY


def query_sales(data_dir, statement: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {HISTORY} FROM ({statement})")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def cluster_quality(customers: pd.DataFrame) -> tuple[float, float]:
    """Return the within-cluster share of variance and the fraction of customers nearest their own centroid."""
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.cluster).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), centroids.index.get_indexer(customers.cluster)
    ]
    return (
        assigned_distances.sum() / (points.values**2).sum(),
        (assigned_distances == distances.min(axis=1)).mean(),
    )


def demand_errors(forecast: pd.DataFrame, data_dir) -> tuple[float, float, float]:
    """Return the mean squared error of the forecast, an all-zero baseline and a previous-week baseline."""
    last_week = query_sales(
        data_dir,
        """SELECT stock_code, sum(quantity) FROM sales
           WHERE sale_date BETWEEN '2025-01-20' AND '2025-01-26' GROUP BY ALL""",
    )
    naive_forecast = forecast.stock_code.map(dict(last_week)).fillna(0)
    predictions = (forecast.forecast_units, 0, naive_forecast)
    return tuple(
        ((prediction - forecast.actual_units) ** 2).mean() for prediction in predictions
    )


def revenue_errors(forecast: pd.DataFrame, data_dir) -> tuple[float, float]:
    """Return the mean absolute error of the forecast and of a trailing 28-day mean baseline."""
    [(mean,)] = query_sales(
        data_dir,
        "SELECT sum(amount) / 28 FROM sales WHERE sale_date BETWEEN '2024-12-30' AND '2025-01-26'",
    )
    predictions = (forecast.forecast_revenue, mean)
    return tuple(
        (prediction - forecast.actual_revenue).abs().mean()
        for prediction in predictions
    )


def purchases(data_dir, condition: str) -> set[tuple]:
    statement = f"SELECT customer_id, stock_code FROM sales WHERE customer_id NOT NULL AND {condition}"
    return set(query_sales(data_dir, statement))


def popularity_baseline(purchased: set[tuple], n: int = 10) -> set[tuple]:
    buyer_counts = pd.Series([code for _, code in purchased]).value_counts()
    ranking = sorted(buyer_counts.index, key=lambda code: (-buyer_counts[code], code))
    recommendations = set()
    for customer in {customer for customer, _ in purchased}:
        candidates = (code for code in ranking if (customer, code) not in purchased)
        recommendations.update(
            (customer, code) for _, code in zip(range(n), candidates)
        )
    return recommendations


def exact_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank equations of undirected (a, b, weight) edges directly."""
    nodes = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    system = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes))),
        )
    )
