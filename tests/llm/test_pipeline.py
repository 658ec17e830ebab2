"""End-to-end corpus pipeline tests. The low-quality text and the email address are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxlake.llm.bpe import BytePairCodec
from rxlake.sources.literals import create_local_dataframe
from rxlake.sources.scratch import materialize
from tests.llm.samples import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

PASSAGE = random_text("passage", 70)
CLEAN = {n: random_text(n, 40 + 3 * n) for n in range(60)} | {
    60: random_text("long", 50_000)
}
LOW_QUALITY = {n: random_text(n, n).replace(" ", "### ") for n in range(100, 140)}
EMPTY = {n: None if n % 2 else "" for n in range(150, 160)}
DUPLICATES = {200: CLEAN[50].replace(" ", "  ", 1), 201: f"{CLEAN[51]} one more"}
EDITED = {
    300: f"{random_text('a')} {PASSAGE} {random_text('b')}",
    301: f"{random_text('c')} {PASSAGE} {random_text('d')}",
    302: f"{random_text('e')} pat@example.org {random_text('f')}",
}


def make_data_folder(spark, folder, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs = with_clashing_columns(docs.withColumn("lang", F.lit(None).cast("string")))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = create_local_dataframe(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *(CLEAN | LOW_QUALITY | EMPTY | DUPLICATES | EDITED).items(),
        (7, CLEAN[7]),
        (None, random_text("g")),
    ]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY))
        for doc_id in CLEAN | LOW_QUALITY | EMPTY
        if doc_id != 60
    ]
    return make_data_folder(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def results(spark, folder):
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder)))
    return tables


def test_intermediate_stages_preserve_schema(results):
    for docs in results[1:-1]:
        assert docs.dtypes == results[0].dtypes
        assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()


def test_each_stage_changes_only_expected_documents(results):
    rows = [collect_multiset(docs, "doc_id", "text") for docs in results[:-1]]
    changed_ids = [
        {doc_id for doc_id, _ in before - after}
        for before, after in zip(rows, rows[1:])
    ]
    assert changed_ids == [set(LOW_QUALITY), {7, *DUPLICATES}, {301}, {302}]
    final_texts = dict(rows[-1].keys())
    assert CLEAN.items() <= final_texts.items() and final_texts[None] == random_text(
        "g"
    )
    assert PASSAGE in final_texts[300] and PASSAGE[100:200] not in final_texts[301]
    assert final_texts[302] == EDITED[302].replace("pat@example.org", "[EMAIL]")


def test_run_packs_all_remaining_tokens(spark, folder, results):
    packed_df = corpus_pipeline.run(spark, folder)
    packed_counts = Counter()
    for segment in packed_df.collect():
        packed_counts[segment.doc_id] += segment.n_tokens
    token_counts_df = results[-2].select("doc_id", BytePairCodec(spark).count("text"))
    assert packed_counts == dict(token_counts_df.collect())
    assert collect_multiset(packed_df) == collect_multiset(results[-1])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
