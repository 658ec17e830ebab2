"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import (
    jaccard_join,
    neighbours,
    packing,
    pii,
    quality,
    substring_dedup,
    url_filter,
)
from rxlake.llm.bpe import BytePairCodec
from rxlake.llm.pii_kinds import BASE_KINDS
from rxlake.llm.warc_archive import Archive, summarize_pages
from rxlake.sources.dataset import table_path
from rxlake.sources.scratch import create_scratch_folder

NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return substring_dedup.build_dedup_report(read_corpus(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then reconstruct and summarize each record."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive.store_pages(read_corpus(spark, data_dir, "pages"))
    return summarize_pages(archive.records())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both results."""
    encoded = BytePairCodec(spark).round_trip(read_corpus(spark, data_dir))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing documents into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(read_corpus(spark, data_dir), BytePairCodec(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.near_duplicate_groups(read_corpus(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the base spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_classifier(docs, read_corpus(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    pages = read_corpus(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
