"""Shuffle rows in compressed bundles.

Spark's shuffle is row-based, so a sales record takes several times the space it does in a file. To reduce shuffle
size, the rows sent from one task to another are packed into a single value with columnar compression.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.operators import bundle_tasks
from tillhouse.operators.bundle_tasks import PLACE, TASK, Step

cloudpickle.register_pickle_by_value(bundle_tasks)


def shuffle_in_bundles(
    df: DataFrame, num_tasks: int, combiner: Step | None, reducer: Step | None
) -> DataFrame:
    """Shuffle each row to the task given by its ``TASK`` column, then drop ``TASK`` and ``PLACE``.

    ``combiner`` may pre-aggregate arbitrary subsets of the rows on the map side, and ``reducer`` runs on all rows that
    a task receives. Both must preserve the schema.
    """
    bundles_df = df.mapInArrow(
        partial(bundle_tasks.pack, combiner), f"{TASK} int, bundle binary"
    )
    shuffled_df = bundles_df.repartitionById(num_tasks, TASK)
    return shuffled_df.mapInArrow(
        partial(bundle_tasks.unpack, reducer), df.drop(TASK, PLACE).schema
    )
