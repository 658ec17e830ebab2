"""Infer prescriber specialties from prescribed ingredients using multinomial naive Bayes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.claims.profiles import build_profiles
from rxlake.models.features import is_train, split_by_prescriber
from rxlake.sources.scratch import materialize

# Most ingredients are rare, so use light smoothing to preserve the signal from each occurrence.
_SMOOTHING = 0.1


def infer_specialties(claims: DataFrame) -> DataFrame:
    """Return each prescriber's listed and predicted specialty from one year of materialized claims.

    The model is fitted on training prescribers with a known specialty, using only the ingredients
    they prescribe. Unseen ingredients are ignored; prescribers with no known ingredients get the
    most common specialty. The prediction and ``confidence`` are null only without training data.
    """
    listed_specialties = build_profiles(claims, ["specialty"]).select(
        "npi", F.nullif("specialty", F.lit("Unknown")).alias("listed_specialty")
    )
    ingredients = claims.groupBy("npi").agg(
        F.collect_set("generic_name").alias("ingredients")
    )
    prescribers = materialize(
        split_by_prescriber(listed_specialties.join(ingredients, "npi"))
    )
    is_mismatch = F.coalesce(
        F.col("listed_specialty") != F.col("predicted_specialty"), F.lit(False)
    )
    return _predict_specialties(prescribers).select(
        "npi",
        "split",
        "listed_specialty",
        "predicted_specialty",
        "confidence",
        is_mismatch.alias("mismatch"),
    )


def _predict_specialties(prescribers: DataFrame) -> DataFrame:
    train_df = prescribers.filter(is_train() & F.col("listed_specialty").isNotNull())
    if train_df.isEmpty():
        output_types = {"predicted_specialty": "string", "confidence": "double"}
        return prescribers.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    stages = [
        StringIndexer(
            inputCol="listed_specialty", outputCol="label", handleInvalid="keep"
        ),
        CountVectorizer(
            inputCol="ingredients", outputCol="features", vocabSize=2**31 - 1
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_specialty",
        labels=model.stages[0].labels,
    )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return label_decoder.transform(model.transform(prescribers)).withColumn(
        "confidence", confidence
    )
