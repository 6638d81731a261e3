"""Models trained on bar data. Training runs in Spark; only the coefficients are collected to the driver."""

from barwright.models.anomalies import bar_anomaly_scores
from barwright.models.clusters import ticker_clusters
from barwright.models.direction import next_direction_model
from barwright.models.volume import next_volume_forecast

__all__ = [
    "bar_anomaly_scores",
    "next_direction_model",
    "next_volume_forecast",
    "ticker_clusters",
]
