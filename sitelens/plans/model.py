"""A classifier of a building's vendor class (A-D) from the sample features.

Multinomial logistic regression on the numeric features of the development
sample: missing values imputed with training means, features standardised.
Buildings with a known class (A-D) train the model, except a held-out share
chosen by a hash of the building id, which measures accuracy.  Every sampled
building is scored.  Training is distributed (gradient aggregation over
partitions); nothing but model coefficients reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.plans import sample
from sitelens.session import materialize

LABEL = "inferred_building_class_num"
# Columns that identify or label a building rather than describe it.
NOT_FEATURES = {"vendor_id", "buildingid", "property_pricingtier", "property_pricingtier_num", "inferred_building_class", LABEL, "state",
                "enrollment_status", "territory", "building_activation_date", "min_deal_created"}
CLASSES = ("A", "B", "C", "D")


def feature_columns(df: DataFrame) -> list[str]:
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType)
    return [f.name for f in df.schema.fields if f.name not in NOT_FEATURES and isinstance(f.dataType, numeric)]


def classifier(feats: list[str]) -> Pipeline:
    """Mean imputation, scaling and multinomial logistic regression on the columns ``feats``."""
    imputed = [f"_i_{c}" for c in feats]
    return Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ])


def train_and_score(samples: DataFrame, holdout_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit on labelled, non-held-out rows; return every row with its prediction."""
    feats = feature_columns(samples)
    data = samples.select(
        "buildingid", LABEL, *[F.col(c).cast("double").alias(c) for c in feats]
    ).withColumn("is_holdout", F.pmod(F.xxhash64("buildingid", F.lit(seed)), F.lit(10_000)) < F.lit(10_000 * holdout_share))
    data = materialize(data, "model-input")
    train = data.where(F.col(LABEL).isNotNull() & ~F.col("is_holdout")).withColumn("label", F.col(LABEL) - 1.0)
    known = train.agg(*[F.count(c).alias(c) for c in feats]).first()
    feats = [c for c in feats if known[c]]  # a feature without any value has no mean to fill gaps with
    model = classifier(feats).fit(train)
    scored = model.transform(data)
    letters = F.array(*[F.lit(c) for c in CLASSES])
    prob = vector_to_array("probability")
    return scored.select(
        "buildingid",
        F.element_at(letters, F.col(LABEL)).alias("actual_class"),
        F.element_at(letters, F.col("prediction").cast("int") + 1).alias("predicted_class"),
        *[F.coalesce(F.get(prob, F.lit(i)), F.lit(0.0)).alias(f"p_{c}") for i, c in enumerate(CLASSES)],
        "is_holdout",
    )


def building_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the class model on the development sample and score every sampled building."""
    return train_and_score(sample.development_sample(spark, root))


def class_metrics(scored: DataFrame) -> DataFrame:
    """Per class A-D on the held-out rows with a known class: counts, precision and recall.

    ``holdout_accuracy`` (correct / held-out rows, the same on every row) is a
    scalar subquery over the same rows; everything else is one aggregation of
    at most 16 (actual, predicted) groups, combined map-side.
    """
    held = scored.where(F.col("is_holdout") & F.col("actual_class").isNotNull())
    pairs = held.groupBy("actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    classes = scored.sparkSession.createDataFrame([(c,) for c in CLASSES], "class string")
    actual = pairs.groupBy(F.col("actual_class").alias("class")).agg(
        F.sum("n").alias("actual_rows"),
        F.sum(F.when(F.col("actual_class") == F.col("predicted_class"), F.col("n"))).alias("correct"),
    )
    predicted = pairs.groupBy(F.col("predicted_class").alias("class")).agg(F.sum("n").alias("predicted_rows"))
    accuracy = held.select(
        F.try_divide(F.count(F.when(F.col("actual_class") == F.col("predicted_class"), 1)).cast("double"),
                     F.count(F.lit(1)).cast("double"))
    ).scalar()
    zero = F.lit(0).cast("bigint")
    counts = classes.join(actual, "class", "left").join(predicted, "class", "left").select(
        "class",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("actual_rows", "predicted_rows", "correct")],
    )
    return counts.select(
        "class", "actual_rows", "predicted_rows", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("predicted_rows").cast("double")).alias("precision"),
        F.try_divide(F.col("correct").cast("double"), F.col("actual_rows").cast("double")).alias("recall"),
        accuracy.alias("holdout_accuracy"),
    )


def class_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train the class model on the development sample and report held-out precision and recall per class."""
    return class_metrics(building_class_model(spark, root))


def estimate_classes(samples: DataFrame, others: DataFrame) -> DataFrame:
    """Class probabilities for the rows of ``others``, learned from all labelled rows of ``samples``.

    Nothing is learned from ``others``, so a row's result is the same whichever
    others are scored.  A class without labelled rows gets 0; without any
    labelled row all four are equally likely.  Of equal probabilities the earlier
    class is predicted.
    """
    rows = [df.select("buildingid", LABEL, *[F.col(c).cast("double").alias(c) for c in feature_columns(samples)])
            for df in (samples, others)]
    labelled = materialize(rows[0].where(F.col(LABEL).isNotNull()), "class-labels")
    present = [r[LABEL] for r in labelled.select(LABEL).distinct().orderBy(LABEL).collect()]  # at most four
    if len(present) > 1:
        place = F.array_position(F.lit(present), F.col(LABEL)) - 1
        known = labelled.agg(*[F.count(c).alias(c) for c in feature_columns(samples)]).first().asDict()
        model = classifier([c for c, n in known.items() if n]).fit(labelled.withColumn("label", place.cast("double")))
        scored = model.transform(rows[1]).withColumn("_p", vector_to_array("probability"))
        chances = [F.get("_p", F.lit(present.index(n))) if n in present else F.lit(0.0) for n in range(1, len(CLASSES) + 1)]
    else:
        scored = rows[1]
        chances = [F.lit(float(n in present) if present else 1 / len(CLASSES)) for n in range(1, len(CLASSES) + 1)]
    names = [f"probability_{c.lower()}" for c in CLASSES]
    found = scored.select("buildingid", *[p.alias(n) for p, n in zip(chances, names)])
    best = F.array_position(F.array(*names), F.greatest(*names)).cast("int")
    return found.select("buildingid", F.element_at(F.lit(list(CLASSES)), best).alias("predicted_class"), *names)


def unmatched_building_classes(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the vendor class of every building without a vendor record, with the sample's medians and labels."""
    cfg = sample.SampleConfig()
    tables = sample.load_inputs(spark, root)
    features = sample.build_feature_table(tables, cfg)
    medians = materialize(sample.state_feature_medians(features), "sample-medians")
    others = sample.build_feature_table(tables, cfg, sample.unmatched_profile(tables, cfg))
    found = estimate_classes(*(sample.with_state_ratios(df, medians).select(*sample.SAMPLE_COLUMNS) for df in (features, others)))
    ids = tables["buildings"].select(F.col("id").alias("building_id"), F.col("source_id").alias("buildingid"))
    return ids.join(found, "buildingid").drop("buildingid")
