"""Jobs that predict rates and recommend films."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import predictions
from reelpulse.plans import inputs
from reelpulse.session import materialize

log = logging.getLogger(__name__)


def rating_predictions(spark: SparkSession, root: str, from_date: str = "2004-07-01") -> DataFrame:
    """Predict the ratings dated ``from_date`` or later from those before it, and log the error."""
    ratings = materialize(predictions.on_scale(inputs.typed(spark, root)))
    later = F.col("event_time") >= F.lit(from_date).cast("date").cast("timestamp")
    model = predictions.learn_rates(ratings.filter(~later))
    predicted = materialize(predictions.predict_rates(ratings.filter(later), model))
    error = F.sqrt(F.avg((F.col("predicted") - F.col("rate")) ** 2))
    n, rmse = predicted.agg(F.count("*"), error).first()
    log.warning("%d ratings predicted, root mean squared error %s", n, rmse)
    return predicted


def film_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue films with the highest expected rate that each user has not rated."""
    return predictions.recommend_films(materialize(inputs.typed(spark, root)), inputs.films(spark, root), k)
