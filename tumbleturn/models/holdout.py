"""Time-based holdout: train on earlier weeks and forecast the latest week."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleturn.scratch import materialise
from tumbleturn.sources.releases import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """The ``predictions`` for the latest week and a single row of evaluation ``metrics``."""

    predictions: DataFrame
    metrics: DataFrame

    def publish(self, out_dir: str | None) -> DataFrame:
        """Publish both datasets, log the metrics and return the predictions."""
        datasets = {"predictions": self.predictions, "metrics": self.metrics}
        release = publish(self.predictions.sparkSession, out_dir, datasets)
        log.info("On the latest week: %s", release.read("metrics").first().asDict())
        return release.read("predictions")


def hold_out_latest_week(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and flag the latest week as ``held_out``; a single week yields no rows."""
    materialised_df = materialise(df)
    first_week, latest_week = materialised_df.agg(F.min("week"), F.max("week")).first()
    flagged_df = materialised_df.withColumn("held_out", F.col("week") == latest_week)
    return flagged_df.filter(F.lit(first_week != latest_week))
