"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.operators.frames import constant_frame
from tillhouse.reports.customers import customer_activity
from tillhouse.session import map_concurrently
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Tables, Warehouse

SEGMENT_MODEL = TableSpec(
    "customer_segment_model",
    "segment bigint, centre array<double>, means array<double>, scales array<double>",
)

# Log-transform the features because all three have long-tailed distributions.
FEATURES = ("ln(1 + recency_days)", "ln(frequency)", "ln(monetary)")

_KMEANS_RESTARTS = 4
_CELLS_PER_DEVIATION = 10


def segment_customers(warehouse: Warehouse, star: Tables) -> DataFrame:
    """Train on customers with purchases in the star schema and return their activity with a ``segment`` column."""
    activity = customer_activity(star)
    train_segments(warehouse, activity)
    return assign_segments(warehouse, activity)


def train_segments(
    warehouse: Warehouse, activity: DataFrame, num_segments: int = 5
) -> None:
    """Fit segments on ``customer_activity`` rows and store the centroids and feature scaling parameters.

    Customers are first aggregated into fine grid cells, each located at its customers' mean and weighted by their
    count. K-means then runs on the cells, whose number does not grow with the customer count.
    """
    stats_columns = alias_columns(
        customers="count(*)",
        means=_array([f"avg({feature})" for feature in FEATURES]),
        deviations=_array([f"stddev_pop({feature})" for feature in FEATURES]),
    )
    num_customers, means, stddevs = activity.agg(*stats_columns).first()
    rows = []
    if num_customers:
        scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        centroids = _find_centres(
            with_columns(activity, point=_standardise_features(means, scales)),
            num_segments,
        )
        # Number segments by ascending spend so their ids stay stable across retraining.
        centroids.sort(key=lambda centroid: centroid[::-1])
        rows = [
            (segment, centroid, means, scales)
            for segment, centroid in enumerate(centroids)
        ]
    warehouse.table(SEGMENT_MODEL).overwrite(
        constant_frame(warehouse.spark, rows, SEGMENT_MODEL.columns)
    )


def assign_segments(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid. Also works for customers not seen during training."""
    model = sorted(warehouse.read(SEGMENT_MODEL).collect())
    if not model:
        return with_columns(activity, segment="CAST(NULL AS BIGINT)")
    scaled_df = with_columns(
        activity, point=_standardise_features(model[0].means, model[0].scales)
    )
    distances_df = with_columns(
        scaled_df, distances=_array([_squared_distance(row.centre) for row in model])
    )
    return distances_df.selectExpr(
        *activity.columns,
        "array_position(distances, array_min(distances)) - 1 AS segment",
    )


def _find_centres(customers: DataFrame, num_segments: int) -> list[list[float]]:
    """Run k-means on the grid cells with several seeds and return the centroids of the lowest-cost run."""
    axes = range(len(FEATURES))
    grid_keys = alias_columns(
        **{
            f"cell_{axis}": f"floor(point[{axis}] * {_CELLS_PER_DEVIATION})"
            for axis in axes
        }
    )
    cell_aggs = alias_columns(
        centre=_array([f"avg(point[{axis}])" for axis in axes]), customers="count(*)"
    )
    with staged(
        customers.groupBy(*grid_keys).agg(*cell_aggs).select("centre", "customers")
    ) as cells_df:
        sample_cells = cells_df.take(10 * num_segments)
        if len(sample_cells) <= num_segments:
            return [cell.centre for cell in sample_cells]
        # With very few points, k-means|| initialisation can pick fewer than k centroids, which crashes MLlib.
        init_mode = "random" if len(sample_cells) < 10 * num_segments else "k-means||"
        training_df = cells_df.withColumn("features", array_to_vector("centre"))

        def fit(seed: int) -> KMeansModel:
            k_means = KMeans(
                k=num_segments,
                weightCol="customers",
                initMode=init_mode,
                seed=seed,
                maxIter=50,
                tol=0.005,
            )
            return k_means.fit(training_df)

        best_model = min(
            map_concurrently(customers.sparkSession, fit, range(_KMEANS_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow(point[{axis}] - ({coordinate!r}D), 2)"
        for axis, coordinate in enumerate(centroid)
    )


def _standardise_features(means: Sequence[float], scales: Sequence[float]) -> str:
    return _array(
        [
            f"({feature} - ({mean!r}D)) * {scale!r}D"
            for feature, mean, scale in zip(FEATURES, means, scales)
        ]
    )


def _array(expressions: Sequence[str]) -> str:
    return f"array({', '.join(expressions)})"
