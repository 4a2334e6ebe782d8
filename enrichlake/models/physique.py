"""Physique models: weight imputation from height, and body type clustering."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlake.features.examples import plausible, plausible_bios
from enrichlake.functions.text import normalize_text_columns
from enrichlake.operators.joins import join_summary
from enrichlake.schemas import BIOS, MEASURES, RESULTS
from enrichlake.scratch import materialize
from enrichlake.sources.tables import read_table, read_tables

N_BODY_TYPES = 5

# Points in the same grid cell share a cluster, so no point is closer to another centroid by more
# than twice the cell diagonal (0.48). The plausible ranges span at most 1.2 million cells.
_GRID_CELL_SIZE = 1 / 6
_GRID_CELLS_PER_ROW = 2048
_RESTARTS = 4


def impute_weights(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Predict missing weights from height with a least-squares regression per sport and sex."""
    sports = results.select("athlete_id", *normalize_text_columns("sport")).distinct()
    measurements = bios.select(
        "athlete_id",
        *normalize_text_columns("sex"),
        *(plausible(m).alias(m) for m in MEASURES),
    )
    with_height = measurements.dropna(subset="height").distinct()
    samples = materialize(sports.join(with_height, "athlete_id"), "cases")
    regressions = (
        samples.dropna(subset="weight")
        .groupBy("sport", "sex")
        .agg(
            F.count("*").alias("n_train"),
            F.when(
                F.min("height") < F.max("height"), F.regr_slope("weight", "height")
            ).alias("slope"),
            *(F.avg(m).alias(f"avg_{m}") for m in MEASURES),
        )
    )
    prediction = F.col("avg_weight") + F.col("slope") * (
        F.col("height") - F.col("avg_height")
    )
    missing_weight = samples.where(F.col("weight").isNull())
    return join_summary(missing_weight, regressions, ["sport", "sex"], "left").select(
        "athlete_id",
        "sport",
        "sex",
        "height",
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        prediction.alias("predicted_weight"),
    )


def cluster_body_types(bios: DataFrame, n_clusters: int = N_BODY_TYPES) -> DataFrame:
    """Run k-means on height and weight per sex, numbering clusters by ascending centroid height.

    Spark aggregates the measurements into a fine grid in one pass. Lloyd's algorithm then runs on
    this bounded-size grid instead of scanning all athletes dozens of times.
    """
    measurements = (
        plausible_bios(bios)
        .select("athlete_id", *normalize_text_columns("sex"), *MEASURES)
        .distinct()
    )
    points = _with_grid_cells(materialize(measurements, "builds"), n_clusters)
    cells = points.groupBy("sex", "square").agg(
        F.count("*").alias("n"), *(F.avg(m).alias(m) for m in MEASURES)
    )
    clusters = cells.groupBy("sex").applyInPandas(
        lambda pdf: _cluster_grid_cells(pdf, n_clusters),
        "sex string, square bigint, cluster_no int, centre_height double, centre_weight double",
    )
    return join_summary(points, clusters, ["sex", "square"]).drop("square")


def _with_grid_cells(measurements: DataFrame, n_clusters: int) -> DataFrame:
    # Give the first n_clusters distinct points per sex their own cells, so there are enough cells
    # for all clusters even when the measurements are nearly identical.
    rank = F.row_number().over(Window.partitionBy("sex").orderBy(*MEASURES))
    ranked = measurements.select("sex", *MEASURES).distinct().withColumn("rank", rank)
    reserved_points = ranked.where(F.col("rank") <= n_clusters)
    joined = join_summary(measurements, reserved_points, ["sex", *MEASURES], "left")
    grid_row, grid_col = (F.floor(F.col(m) / _GRID_CELL_SIZE) for m in MEASURES)
    cell_id = F.coalesce(-F.col("rank"), grid_row * _GRID_CELLS_PER_ROW + grid_col)
    return joined.select(*measurements.columns, cell_id.alias("square"))


def _cluster_grid_cells(cells: pd.DataFrame, n_clusters: int) -> pd.DataFrame:
    cells = cells.sort_values("square")
    points = cells[list(MEASURES)].to_numpy()
    weights = cells["n"].to_numpy(float)
    k = min(n_clusters, len(points))
    rng = np.random.default_rng(0)
    runs = (_fit_kmeans(points, weights, k, rng) for _ in range(_RESTARTS))
    _, labels, centroids = min(runs, key=lambda run: run[0])
    cluster_numbers = np.argsort(np.lexsort((centroids[:, 1], centroids[:, 0]))) + 1
    return cells[["sex", "square"]].assign(
        cluster_no=cluster_numbers[labels],
        centre_height=centroids[labels, 0],
        centre_weight=centroids[labels, 1],
    )


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run weighted k-means to convergence and return the inertia, labels and centroids."""
    indices = np.arange(len(points))
    centroids = points[rng.choice(indices, k, replace=False, p=weights / weights.sum())]
    inertia = np.inf
    while True:
        distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        for empty_label in np.setdiff1d(np.arange(k), labels):
            can_reassign = np.bincount(labels, minlength=k)[labels] > 1
            labels[
                np.argmax(np.where(can_reassign, distances[indices, labels], -1))
            ] = empty_label
        sums = np.stack(
            [np.bincount(labels, weights * coords) for coords in points.T], axis=1
        )
        centroids = sums / np.bincount(labels, weights)[:, None]
        prev_inertia = inertia
        inertia = weights @ ((points - centroids[labels]) ** 2).sum(axis=1)
        if inertia >= prev_inertia:
            return inertia, labels, centroids


def weight_from_height_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing weights from height to recover athletes dropped by numeric validation."""
    return impute_weights(*read_tables(spark, data_dir, RESULTS, BIOS))


def physique_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five body types per sex, for use as a compact model feature."""
    return cluster_body_types(read_table(spark, data_dir, BIOS))
