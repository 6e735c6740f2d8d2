"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the other tables. All but the last stage preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from barmill.llm.decontamination import flag_contamination
from barmill.llm.frames import materialise
from barmill.llm.jaccard import near_duplicate_components
from barmill.llm.language_id import fit_language_classifier, identify_languages
from barmill.llm.line_dedup import remove_shared_lines
from barmill.llm.packing import pack_documents
from barmill.llm.tables import read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents."""
    identified_df = identify_languages(
        _pack_passthrough_columns(docs), fit_language_classifier(docs)
    )
    return _unpack_passthrough_columns(identified_df.filter("NOT rejected"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, and drop documents left blank."""
    deduplicated_df = remove_shared_lines(_pack_passthrough_columns(docs))
    retained_df = deduplicated_df.filter(
        (col("n_dropped") == 0) | col("kept").rlike(r"\S")
    )
    text = when(col("n_dropped") > 0, col("kept")).otherwise(col("text"))
    cleaned_df = _unpack_passthrough_columns(retained_df.withColumn("text", text), docs)
    return cleaned_df.withColumns({"n_chars": length("text").cast("long")})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _unpack_passthrough_columns(
        near_duplicate_components(_pack_passthrough_columns(docs)).filter(
            "is_representative"
        ),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    flagged_df = flag_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each chunk's token ids and sequence position."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting non-text columns so that outputs cannot overwrite them."""
    passthrough = struct("*").dropFields("text")
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _unpack_passthrough_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    passthrough = col("others")
    return rows.select(
        *(
            name if name == "text" else passthrough[name].alias(name)
            for name in docs.columns
        )
    )
