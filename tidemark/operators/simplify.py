"""Thinner tracks with a guaranteed greatest error.

Each vessel's day is thinned by itself in one task. A stretch is split at its worst report
until every dropped one lies close enough to where the kept ones put the vessel at that time;
then reports that turn out not to be needed are dropped as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.tracks import EARTH_METRES, on_earth

TOLERANCE = 100.0  # metres


def _errors(t: np.ndarray, x: np.ndarray, y: np.ndarray, a: int, b: int) -> np.ndarray:
    """Metres between the reports after ``a`` and before ``b`` and an even movement from ``a`` to ``b``."""
    inner = slice(a + 1, b)
    share = (t[inner] - t[a]) / max(t[b] - t[a], 1)
    lon, lat = np.radians(x[a] + (x[b] - x[a]) * share), np.radians(y[a] + (y[b] - y[a]) * share)
    to_lon, to_lat = np.radians(x[inner]), np.radians(y[inner])
    h = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_METRES * np.arcsin(np.sqrt(np.minimum(h, 1)))


def kept_reports(t: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance: float) -> list[int]:
    """Which reports of a track, ordered by time, have to stay."""
    kept, open_ = {0, len(t) - 1}, [(0, len(t) - 1)]
    while open_:
        a, b = open_.pop()
        errors = _errors(t, x, y, a, b)
        if len(errors) and errors.max() > tolerance:
            worst = a + 1 + int(errors.argmax())
            kept.add(worst)
            open_ += [(a, worst), (worst, b)]
    order, dropped = sorted(kept), True
    while dropped:
        dropped, k = False, 1
        while k < len(order) - 1:
            if _errors(t, x, y, order[k - 1], order[k + 1]).max() <= tolerance:
                del order[k]
                dropped = True
            else:
                k += 1
    return order


def track_simplify(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The reports of each vessel and UTC day that are enough to put it within ``tolerance`` metres of
    every other one, moving evenly between them. The first and last of a day stay. Positions that
    are no place on earth are passed over."""

    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("datetime", ignore_index=True)
        micros = rows["datetime"].to_numpy().astype("datetime64[us]").astype(np.int64)
        return rows.iloc[kept_reports(micros, rows["longitude"].to_numpy(), rows["latitude"].to_numpy(), tolerance)][["mmsi", "datetime", "longitude", "latitude"]]

    placed = df.where(on_earth() & F.col("mmsi").isNotNull() & F.col("datetime").isNotNull()).select("mmsi", "datetime", "longitude", "latitude", F.to_date("datetime").alias("day"))
    return placed.groupBy("mmsi", "day").applyInPandas(thin, "mmsi int, datetime timestamp_ntz, longitude double, latitude double")
