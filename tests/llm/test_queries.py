"""End-to-end tests for the corpus queries and pipeline."""

import os
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from barmill.llm import queries
from barmill.llm.frames import staging
from barmill.llm.tables import CORPUS_TABLES, read_table
from barmill.sources.tables import table_path
from barmill.sql import duckdb_sql
from tests.helpers import assert_same_rows, collect_column, make_df, records
from tests.llm.corpora import apply_random_edits, make_random_text


@pytest.fixture(scope="module")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def join_corpus_table(df, corpus_dir, table_name):
    table = pq.read_table(table_path(corpus_dir, table_name))
    return df.toArrow().to_pandas().merge(table.to_pandas(), on="doc_id")


def write_corpus(spark, output_dir, **rows_by_table):
    for name, schema in CORPUS_TABLES.items():
        make_df(spark, schema, rows_by_table.get(name, [])).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.shared_lines,
        queries.nearest_vectors,
        queries.repeated_words,
    ],
)
def test_query_matches_duckdb_reference(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{table_path(corpus_dir, name)}'")
        expected = conn.sql(duckdb_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, corpus_dir).toArrow(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    pdf = join_corpus_table(
        queries.document_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.99
    assert pdf.rejected.mean() < 0.01


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    pdf = join_corpus_table(
        queries.toxicity_scores(spark, corpus_dir), corpus_dir, "labels"
    )
    pdf = pdf[pdf.held_out]
    assert pdf.query("toxic == 1").predicted.mean() > 0.85
    assert pdf.query("predicted == 1").toxic.mean() > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    pdf = (
        queries.language_model_scores(spark, corpus_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    assert (pdf.score - pdf.base_score).sum() > 0.25 * pdf.n_tokens.sum()


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    footer = "\nA footer of many documents"
    question = make_random_text("question", 30)
    texts = [make_random_text(n, 200) + footer for n in range(5)]
    texts += [
        "12345",
        None,
        texts[1],
        apply_random_edits(texts[2], 0, 1),
        f"{make_random_text(9, 200)} {question}",
    ]
    rows = [
        (n, text, "aa" if n else None, None, len(text or ""))
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[3]], benchmark=[(1, question)]
    )
    extra_columns = {
        name: lit(name) for name in ("score", "kept", "component_id", "n_hit", "others")
    }
    docs = input_docs = read_table(spark, data_dir, "documents").withColumns(
        extra_columns
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(collect_column(docs, "doc_id", ["doc_id"]))
        assert docs.dtypes == input_docs.dtypes
    assert ids_by_stage == [
        [0, 1, 2, 3, 3, 4, 7, 8, 9],
        [0, 1, 2, 3, 3, 4, 8, 9],
        [0, 1, 2, 3, 4, 9],
        [0, 1, 2, 3, 4],
    ]
    output_rows = records(docs, "doc_id")
    assert [row["text"] for row in output_rows] == [
        texts[0],
        *(make_random_text(n, 200) for n in range(1, 5)),
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "score"
        for row in output_rows
    )
    assert set(
        collect_column(corpus_pipeline.run(spark, data_dir), "doc_id", ["doc_id"])
    ) == set(range(5))


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.toxicity_scores, queries.nearest_vectors]
)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []


def test_staging_cleans_up_its_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staging(spark) as stage:
        table_dir = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert table_dir.exists()
        raise ZeroDivisionError
    assert table_dir.parent.exists() and not table_dir.exists()
