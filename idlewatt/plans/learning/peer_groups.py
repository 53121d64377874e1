"""Cluster units into peer groups by outage frequency and duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from idlewatt.session import materialize

# Grid cell width in standard deviations. Both features are logs of bounded values and concentrate
# near the mean, so even a very large fleet occupies few cells.
GRID_CELL_SIZE = 0.02

# k-means can converge to a poor local optimum, so it is run with several seeds.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100

_FEATURE_COLUMNS = ("outage_events", "mean_hours")


def _standardize_features(units: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_features = [log(name) for name in _FEATURE_COLUMNS]
    moments = units.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        zeroifnull((feature - mean) / stddev) if stddev and stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]


def cluster_peer_groups(outages: DataFrame, group_count: int = 4) -> DataFrame:
    """Return each unit's event count, mean outage hours and k-means ``peer_group``.

    Units are first binned into grid cells of width :data:`GRID_CELL_SIZE`. Each cell is represented
    by the mean of its units and weighted by their count, so every unit contributes. k-means
    iterates over the cells, and the units are scanned only once more to assign the nearest
    centroid. Only units within one cell of a cluster boundary can contribute to a different
    centroid than in standard k-means.
    """
    units = materialize(
        outages.groupBy("plant_key").agg(
            count("*").alias("outage_events"), avg("duration_hours").alias("mean_hours")
        )
    )
    features = _standardize_features(units)
    cells = materialize(
        units.groupBy(
            array(*[floor(feature / GRID_CELL_SIZE) for feature in features]).alias(
                "cell"
            )
        )
        .agg(
            array_to_vector(array(*[avg(feature) for feature in features])).alias(
                "features"
            ),
            count("*").alias("units"),
        )
        .sortWithinPartitions("cell")
    )
    if cells.count() < 2:
        return units.withColumn("peer_group", lit(0))

    kmeans = KMeans(
        k=group_count,
        weightCol="units",
        predictionCol="peer_group",
        maxIter=MAX_ITERATIONS,
        tol=GRID_CELL_SIZE / 4,
    )
    models = [kmeans.fit(cells, {kmeans.seed: seed}) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unit_features = units.withColumn("features", array_to_vector(array(*features)))
    return best_model.transform(unit_features).drop("features")
