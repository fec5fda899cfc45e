"""How likely a flight is to arrive on time, learned from earlier flights."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import is_on_time
from flightmart.plans.curate import after_mark, parse_mark

# What is known of a flight before it departs. All are kinds, not amounts: with one
# weight per kind, the mean probability of each learned kind is its share on time.
KNOWN_BEFORE = {
    "airline": "airline_name",
    "origin": "origin_airport",
    "destination": "destination_airport",
    "hour": "cast(scheduled_departure div 100 as string)",
    "month": "cast(month(event_date) as string)",
    "weekday": "cast(dayofweek(event_date) as string)",
}


def predict_on_time(curated: DataFrame, mark: str | dt.date) -> DataFrame:
    """The flights dated after ``mark`` with ``ontime_probability``, learned
    by logistic regression from those up to it that have an arrival delay.

    Only :data:`KNOWN_BEFORE` enters a prediction, so actual times, delays and
    cancellations of a predicted flight do not matter. Carriers and airports that were
    not seen before count as one kind of their own. Without any flight to learn from,
    probabilities are null.
    """
    day = parse_mark(mark)
    known = [F.expr(value).alias(f"_{name}") for name, value in KNOWN_BEFORE.items()]
    learned = curated.where((F.col("event_date") <= F.lit(day)) & F.col("arrival_delay").isNotNull()).select(
        *known, is_on_time().cast("double").alias("_label")
    )
    asked = after_mark(curated, day)
    if learned.isEmpty():
        return asked.withColumn("ontime_probability", F.lit(None).cast("double"))
    names = [f"_{name}" for name in KNOWN_BEFORE]
    numbered, coded = [f"{n}_number" for n in names], [f"{n}_code" for n in names]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=names, outputCols=numbered, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbered, outputCols=coded, handleInvalid="keep"),
            VectorAssembler(inputCols=coded, outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol="_label", probabilityCol="_chances", maxIter=50, regParam=1e-6
            ),
        ]
    ).fit(learned)
    chances = model.transform(asked.select("*", *known))
    # A model of flights that were all on time, or all late, knows one class or two.
    return chances.withColumn("ontime_probability", F.coalesce(F.get(vector_to_array("_chances"), F.lit(1)), F.lit(0.0))).select(
        *curated.columns, "ontime_probability"
    )
