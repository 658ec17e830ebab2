"""Column names and schemas for the source data and the warehouse layers."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``base_schemas`` and append ``columns`` as nullable fields."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


class ClaimField(NamedTuple):
    """Mapping from a source column name to its name and type in silver."""

    raw: str
    name: str
    kind: DataType


# Columns required in every claims source.
CLAIM_FIELDS = [
    ClaimField("prscrbr_npi", "npi", TEXT),
    ClaimField("prscrbr_last_org_name", "last_org_name", TEXT),
    ClaimField("prscrbr_first_name", "first_name", TEXT),
    ClaimField("prscrbr_city", "city", TEXT),
    ClaimField("prscrbr_state_abrvtn", "state", TEXT),
    ClaimField("prscrbr_type", "specialty", TEXT),
    ClaimField("brnd_name", "brand_name", TEXT),
    ClaimField("gnrc_name", "generic_name", TEXT),
    ClaimField("tot_clms", "total_claims", LONG),
    ClaimField("tot_30day_fills", "total_30day_fills", DOUBLE),
    ClaimField("tot_day_suply", "total_day_supply", LONG),
    ClaimField("tot_drug_cst", "total_drug_cost", DOUBLE),
    ClaimField("tot_benes", "total_beneficiaries", LONG),
]
REQUIRED_COLUMNS = [field.raw for field in CLAIM_FIELDS]
OPTIONAL_COLUMNS = ["ge65_tot_clms"]
RAW_TEXT_COLUMNS = [*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS]
RAW_STATE = "prscrbr_state_abrvtn"

DRUG_KEY = ["brand_name", "generic_name"]
PROFILE_KEY = ["npi", "year"]
CLAIM_KEY = ["year", "npi", *DRUG_KEY]
CLAIM_AMOUNTS = ["total_claims", "total_drug_cost"]

# The source suppresses rows with fewer claims than this.
SUPPRESSION_THRESHOLD = 11

RAW_CLAIMS = build_schema(**dict.fromkeys(RAW_TEXT_COLUMNS, TEXT), file_year=INT)

CLAIM_UPDATES = build_schema(
    build_schema(
        update_id=LONG, issued_at=TIMESTAMP, received_at=TIMESTAMP, withdrawn=BOOLEAN
    ),
    RAW_CLAIMS,
)

FILE_LINES = build_schema(file_name=TEXT, line_no=LONG, file_year=INT, line_text=TEXT)

SILVER = build_schema(**{field.name: field.kind for field in CLAIM_FIELDS}, year=INT)

QUARANTINE = build_schema(RAW_CLAIMS, reasons=TEXT)

BRONZE_ARRIVALS = build_schema(RAW_CLAIMS, file_name=TEXT, batch_id=LONG)

# Updates to the same claim are ordered by these columns; the highest version takes precedence.
UPDATE_VERSION = build_schema(issued_at=TIMESTAMP, update_id=LONG)

TYPED_UPDATES = build_schema(SILVER, UPDATE_VERSION, withdrawn=BOOLEAN)

GOLD = build_schema(
    npi=TEXT,
    year=INT,
    specialty=TEXT,
    state=TEXT,
    total_claims=LONG,
    total_cost=DOUBLE,
    cost_per_claim=DOUBLE,
    brand_claims=LONG,
    brand_cost=DOUBLE,
    brand_claim_share=DOUBLE,
    brand_cost_share=DOUBLE,
    distinct_drugs=LONG,
)

QUALITY_LOG = build_schema(
    stage=TEXT,
    check_name=TEXT,
    check_value=DOUBLE,
    threshold=DOUBLE,
    passed=BOOLEAN,
    file_year=INT,
    checked_at=TIMESTAMP,
)

MODEL_RUNS = build_schema(
    run_id=LONG,
    run_name=TEXT,
    started_at=TIMESTAMP,
    model_name=TEXT,
    feature_year=INT,
    label_year=INT,
    states=TEXT,
    n_train=LONG,
    n_test=LONG,
    test_positive_rate=DOUBLE,
    hyperparams=ArrayType(build_schema(param=TEXT, setting=TEXT)),
    auroc=DOUBLE,
    precision_at_top_10pct=DOUBLE,
)

FORECASTS = build_schema(
    npi=TEXT, forecast_year=INT, score=DOUBLE, score_rank=LONG, flagged=BOOLEAN
)

# Actual outcome of a forecast; null until the forecast year has been loaded.
OUTCOMES = build_schema(outcome=INT, actual_brand_cost=DOUBLE)

FEED_QUALITY = build_schema(
    issue_date=DateType(),
    year=INT,
    updates=LONG,
    withdrawals=LONG,
    late_updates=LONG,
    invalid_rows=LONG,
    negative_cost_rows=LONG,
    specialty_null_rate=DOUBLE,
    passed=BOOLEAN,
)

LOAD_PROGRESS = build_schema(
    load_no=LONG, settings=TEXT, stage=TEXT, year=INT, logged_at=TIMESTAMP
)

STREAM_AUDITS = build_schema(inbox=TEXT, year=INT, n_rows=LONG)
