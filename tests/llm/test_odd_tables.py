"""Tests for document operators with null or duplicate ids, column collisions and empty input."""

import pytest
from pyspark.sql.functions import expr, lit

from barmill.llm.decontamination import flag_contamination
from barmill.llm.jaccard import near_duplicate_components
from barmill.llm.language_id import fit_language_classifier, identify_languages
from barmill.llm.language_model import fit_language_model, score_texts
from barmill.llm.line_dedup import remove_shared_lines
from barmill.llm.substring_dedup import remove_repeated_words
from barmill.llm.suffix_dedup import remove_repeated_bytes
from barmill.llm.toxicity import fit_toxicity_classifier, score_toxicity
from tests.helpers import records
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, documents

ONE, TWO, THREE = (" ".join(f"{letter}{n:04}" for n in range(40)) for letter in "abc")
ROWS = [(None, None), (None, ONE), (1, TWO), (1, TWO), (2, ONE), (2, THREE)]


def contamination(docs):
    items = docs.sparkSession.sql("SELECT 1 AS item_id, 'b0001 b0002' AS text")
    return flag_contamination(docs, items)


def languages(docs):
    return identify_languages(
        docs, fit_language_classifier(docs.withColumn("lang", lit("aa")))
    )


def toxicity(docs):
    return score_toxicity(docs, fit_toxicity_classifier(docs, docs, prior=0.1))


def likelihood(docs):
    return score_texts(docs, fit_language_model(docs))


# Maps each operator to one of its output columns and that column's expected values for ROWS.
EXPECTED = {
    contamination: ("n_hit", [0, 0, 2, 2, 0, 0]),
    near_duplicate_components: ("component_id", [None, 2, 1, 1, 2, 2]),
    remove_repeated_bytes: ("n_removed", [0, 239, 239, 239, 239, 0]),
    remove_shared_lines: ("n_dropped", [0, 1, 0, 0, 0, 0]),
    languages: ("lang_pred", ["und", *["aa"] * 5]),
    toxicity: ("predicted", [0] * 6),
    remove_repeated_words: ("n_removed", [0, 40, 40, 40, 40, 0]),
    likelihood: ("n_known", [1, *[41] * 5]),
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_preserves_input_columns_and_returns_one_result_per_row(spark, operator):
    output_column, expected = EXPECTED[operator]
    ids, texts = zip(*ROWS)
    extra_columns = {
        name: lit(name) for name in [*INTERNAL_COLUMN_NAMES, output_column.upper()]
    }
    docs = (
        documents(spark, texts, ids)
        .withColumns(extra_columns)
        .withColumn("gap", expr("int(NULL)"))
    )
    rows = records(operator(docs), "doc_id", "text")
    assert [(row["doc_id"], row["text"]) for row in rows] == ROWS
    assert [row[output_column] for row in rows] == expected
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert output_column.upper() not in rows[0] and rows[0]["gap"] is None


@pytest.mark.parametrize("operator", EXPECTED)
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_preserves_row_count_for_empty_table_or_empty_texts(spark, operator, texts):
    assert len(operator(documents(spark, texts)).collect()) == len(texts)
