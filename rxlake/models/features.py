"""Feature engineering for profiles: train/test split, numeric features and encoding."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.claims.profiles import specialty_or_unknown
from rxlake.functions.reuse import built_once
from rxlake.operators.ordering import add_running_totals
from rxlake.sources.literals import create_local_dataframe

# Profile columns used as model inputs: heavy-tailed amounts (log-transformed) and shares.
AMOUNT_COLUMNS = [
    "total_claims",
    "total_cost",
    "cost_per_claim",
    "brand_claims",
    "brand_cost",
    "distinct_drugs",
]
SHARE_COLUMNS = ["brand_claim_share", "brand_cost_share"]
MODEL_INPUTS = ("specialty", *AMOUNT_COLUMNS, *SHARE_COLUMNS)
NUMERIC_FEATURES = (*(f"log_{amount}" for amount in AMOUNT_COLUMNS), *SHARE_COLUMNS)

SPECIALTY_PREFIX = "specialty="

_FEATURE_VALUES_SCHEMA = (
    "npi string, slot int, split string, feature string, scaled_value double"
)


def split_by_prescriber(df: DataFrame, test_percent: int = 20) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` columns, derived from a hash of the NPI string."""
    split = F.when(F.col("bucket") < test_percent, "test").otherwise("train")
    return df.withColumn("bucket", F.pmod(F.hash("npi"), 100)).withColumn(
        "split", split
    )


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"


def summarise_split(examples: DataFrame) -> DataFrame:
    """Return one row with the size and positive rate of the training and test sets."""
    label = F.col("label")
    return examples.agg(
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        F.avg(F.when(is_train(), label)).alias("train_positive_rate"),
        F.avg(F.when(is_test(), label)).alias("test_positive_rate"),
    )


@built_once
def numeric_features() -> dict[str, Column]:
    """Return numeric feature expressions keyed by name. Undefined ratios default to 0."""
    exprs = [*map(F.log1p, AMOUNT_COLUMNS), *map(F.col, SHARE_COLUMNS)]
    return {name: F.zeroifnull(expr) for name, expr in zip(NUMERIC_FEATURES, exprs)}


def add_features(profiles: DataFrame) -> DataFrame:
    """Add numeric features and fill missing values so that every prescriber can be scored."""
    return profiles.withColumns(
        {**numeric_features(), "specialty": specialty_or_unknown()}
    )


def index_specialties(examples: DataFrame) -> DataFrame:
    """Index specialties by descending training frequency; unseen ones share the next index."""
    counts = examples.groupBy("specialty").agg(
        F.count_if(is_train()).alias("train_rows"),
        F.count_if(is_test()).alias("test_rows"),
    )
    is_seen = F.col("train_rows") > 0
    sort_cols = [F.desc("train_rows"), "specialty"]
    specialty_idx = F.col("running_seen") - is_seen.cast("int")
    return add_running_totals(counts, [], sort_cols, seen=is_seen.cast("int")).select(
        *counts.columns,
        is_seen.alias("seen"),
        specialty_idx.cast("int").alias("specialty_idx"),
    )


def fit_encoder(
    train_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> PipelineModel | None:
    """Fit a pipeline that assembles numeric columns and one-hot specialty into ``features``.

    Features are scaled by their training standard deviation but not centred, which keeps the
    vectors sparse. Returns None if the training set is empty.
    """
    counts = train_df.groupBy("specialty").count().collect()
    if not counts:
        return None
    specialties = [
        name for name, _ in sorted(counts, key=lambda row: (-row[1], row[0]))
    ]
    stages = [
        StringIndexerModel.from_labels(
            specialties, "specialty", "specialty_no", "keep"
        ),
        OneHotEncoder(inputCol="specialty_no", outputCol="specialty_slots"),
        VectorAssembler(
            inputCols=[*numeric_cols, "specialty_slots"], outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def feature_names(encoder: PipelineModel | None) -> list[str]:
    """Return feature names in slot order for a default-feature encoder or a model built on one."""
    specialties = encoder.stages[0].labels if encoder else []
    return [*NUMERIC_FEATURES, *(SPECIALTY_PREFIX + name for name in specialties)]


def encode_nonzero_features(examples: DataFrame) -> DataFrame:
    """Fit on the training set, encode all examples and return one row per non-zero feature."""
    empty_df = create_local_dataframe(examples.sparkSession, [], _FEATURE_VALUES_SCHEMA)
    encoder = fit_encoder(examples.filter(is_train()))
    if encoder is None:
        return empty_df
    vector = F.unwrap_udt("features")
    # Only sparse vectors store indices; use the array position for dense vectors.
    slot = F.coalesce(F.get(vector["indices"], F.col("entry")), F.col("entry"))
    numeric_name = F.get(F.lit(list(NUMERIC_FEATURES)), slot)
    feature_name = F.coalesce(
        numeric_name, F.concat(F.lit(SPECIALTY_PREFIX), "specialty")
    )
    return (
        encoder.transform(examples)
        .select("*", F.posexplode(vector["values"]).alias("entry", "scaled_value"))
        .filter(F.col("scaled_value") != 0)
        .withColumns({"slot": slot, "feature": feature_name})
        .select(empty_df.columns)
    )
