"""The pipeline from documents to token ids, and what all runs have in common."""

import re

import pandas as pd
import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from closebook.llm import bpe, queries
from closebook.llm.vocabulary import read_vocabulary
from tests.llm.made_up import collect_sorted_by_id, replace_random_words, generate_prose

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUERY_FUNCTIONS = (
    queries.main_texts,
    queries.near_duplicates,
    queries.quality_ratings,
    queries.personal_data_spans,
    queries.repeats_removed,
    queries.token_counts,
    queries.token_round_trips,
    queries.shard_places,
    queries.benchmark_leaks,
    queries.language_model_scores,
    corpus_pipeline.run,
)


def test_every_stage_takes_effect(spark, tmp_path):
    # The spoiled text and the address are made up for the test.
    clean = generate_prose(200, 1)
    item = generate_prose(30, 2)
    personal = f"{generate_prose(100, 3)} kim@example.com"
    junk = generate_prose(100, 5).replace(" ", "$$$ ")
    texts = [
        clean,
        replace_random_words(clean, 2, 0),
        f"{generate_prose(100, 4)}\n{item}",
        personal,
        junk,
        None,
        "",
        generate_prose(120, 6),
    ]
    rows = [(doc, text, None, None, None) for doc, text in enumerate(texts)]
    spark.createDataFrame([*rows, rows[-1]], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pd.DataFrame({"item_id": [0], "text": [item]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    docs, kept = queries.read_table(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == [
            tuple(column.split()) for column in DOCUMENT_SCHEMA.split(",")
        ]
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert kept == [[0, 1, 2, 3, 7, 7], [0, 2, 3, 7], [0, 3, 7], [0, 3, 7], [0, 3, 7]]
    decoder = bpe.Decoder(read_vocabulary())
    assert [decoder.decode(row.ids) for row in collect_sorted_by_id(docs)] == [
        clean,
        f"{generate_prose(100, 3)} [EMAIL]",
        texts[-1],
    ]


@pytest.mark.parametrize("run", QUERY_FUNCTIONS, ids=lambda run: run.__name__)
def test_empty_tables_give_no_rows(spark, sample_folder, tmp_path, run):
    for table in ("documents", "pages", "benchmark"):
        queries.read_table(spark, sample_folder, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "run",
    [queries.quality_ratings, queries.personal_data_spans, queries.shard_places],
    ids=lambda run: run.__name__,
)
def test_runs_made_of_built_in_functions_need_neither_arrow_nor_python_workers(
    spark, sample_folder, monkeypatch, run
):
    def refuse(*arguments, **options):
        raise AssertionError("rows left the JVM")

    for method in ("toArrow", "toPandas", "mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), method, refuse)
    monkeypatch.setattr(SparkSession, "createDataFrame", refuse)
    plan = run(spark, sample_folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
