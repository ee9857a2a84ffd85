"""Sets of intents that entities often hold together, by frequent-pattern trees."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.storage import ensure_checkpoint_dir


def intents_together(items: DataFrame, min_percent: int = 2) -> DataFrame:
    """``intents, n_entities``: every set of two or more intents that at least ``min_percent`` of all entities hold.

    ``items`` holds ``epk_id, intent``; repeated rows change nothing and a NULL entity is left out. Sets are in binary order. An entity's
    intents are gathered in one row, which the number of different intents bounds.
    """
    ensure_checkpoint_dir(items.sparkSession)
    held = items.where("epk_id is not null").groupBy("epk_id").agg(F.collect_set("intent").alias("items")).select("items").checkpoint()
    entities = held.count()
    # The exact share is tested below: as a fraction it could round up and lose sets at the limit.
    model = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * (1 - 1e-9)).fit(held)
    sets = model.freqItemsets.where((F.size("items") > 1) & (100 * F.col("freq") >= min_percent * entities))
    return sets.select(F.sort_array("items").alias("intents"), F.col("freq").alias("n_entities"))
