"""End-to-end tests of the five pipeline stages on a corpus with a known case for each."""

from random import Random

import pytest

import corpus_pipeline
from hyphae.sources.tables import create_small_df, table_path
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support import index_by_key


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(documents(spark, docs)),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return tables["documents"].dtypes


def test_each_stage_drops_only_expected_documents(spark, data_dir, out):
    rng = Random(0)
    benchmark_text = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 8000)
    clean = {i: generate_random_text(rng, 80) for i in range(150)} | {
        150: long_text,
        151: None,
        None: "no id",
    }
    # "grobnik" is a made-up word that stands in for an insult.
    toxic = {
        i: f"{generate_random_text(rng, 40)} grobnik {generate_random_text(rng, 40)}"
        for i in range(200, 250)
    }
    exact_duplicates = {300: clean[7], 301: clean[8].replace(" ", "", 3), 302: ""}
    near_duplicates = {400: f"{long_text} the end", 401: clean[9].upper()}
    contaminated = {
        500: f"{generate_random_text(rng, 50)} {benchmark_text} {generate_random_text(rng, 50)}"
    }
    docs = [
        *(clean | toxic | exact_duplicates | near_duplicates | contaminated).items(),
        (3, clean[3]),
    ]
    labels = [
        {"doc_id": i, "toxic": int(i in toxic)} for i in [*range(150), *toxic] if i % 4
    ]
    input_dtypes = write_tables(
        spark, data_dir, docs, labels, [{"item_id": 1, "text": benchmark_text}]
    )

    encoded = index_by_key(
        corpus_pipeline.run(spark, str(data_dir), out.root), "doc_id"
    )
    remaining_ids = {doc_id for doc_id, _ in docs}
    for (stage_name, _), dropped in zip(
        corpus_pipeline.STAGES, (toxic, exact_duplicates, near_duplicates, contaminated)
    ):
        remaining_ids -= dropped.keys()
        stage_df = spark.read.parquet(f"{out.root}/{stage_name}")
        assert (
            stage_df.dtypes == input_dtypes
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    assert encoded.keys() == clean.keys() and encoded[151]["token_ids"] == []
    assert encoded[0]["decoded"].replace("</w>", "").replace(" ", "") == clean[
        0
    ].replace(" ", "")


@pytest.mark.usefixtures("as_on_large_data")
def test_empty_tables_pass_through_all_stages(spark, data_dir):
    write_tables(spark, data_dir, [], [], [])
    assert corpus_pipeline.run(spark, str(data_dir)).collect() == []
