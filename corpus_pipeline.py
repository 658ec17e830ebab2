"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Null text is treated as empty, rows with a null or
non-unique id are processed normally, identical rows count as duplicates, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rxlake.llm import jaccard_join, packing, pii, quality, substring_dedup
from rxlake.llm.bpe import BytePairCodec
from rxlake.llm.queries import read_corpus
from rxlake.session import start_session
from rxlake.sources.scratch import materialize, create_scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_data = read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    return quality.filter_by_quality(docs, quality.fit_classifier(*training_data))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents this leaves empty."""
    return substring_dedup.remove_repeats(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]``."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in a training sequence."""
    return packing.pack_documents(docs, BytePairCodec(spark))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_dir, tidy=True)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the packing plan")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
