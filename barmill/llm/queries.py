"""Queries that run each corpus operator on a data directory's full tables and report per document.

Results contain SHA-256 digests instead of full texts, so runs are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from barmill.llm.decontamination import flag_contamination
from barmill.llm.jaccard import near_duplicate_components
from barmill.llm.language_id import fit_language_classifier, identify_languages
from barmill.llm.language_model import fit_language_model, score_texts
from barmill.llm.line_dedup import remove_shared_lines
from barmill.llm.packing import pack_documents
from barmill.llm.sampling import in_fold
from barmill.llm.substring_dedup import remove_repeated_words
from barmill.llm.suffix_dedup import remove_repeated_bytes
from barmill.llm.tables import read_table
from barmill.llm.top_k import to_fixed_point, top_inner_products
from barmill.llm.toxicity import fit_toxicity_classifier, score_toxicity
from barmill.operators.merge import lookup_join

_KEPT_DIGEST_EXPR = "sha2(kept, 256) AS kept_sha256"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's placement."""
    return pack_documents(_read_texts(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    components = near_duplicate_components(_read_texts(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarise the result per document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        _KEPT_DIGEST_EXPR,
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and summarise the result per document."""
    deduplicated = remove_shared_lines(_read_texts(spark, data_dir))
    return deduplicated.selectExpr("doc_id", "n_lines", "n_dropped", _KEPT_DIGEST_EXPR)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training.

    Labels are used only to select the confirmed toxic documents and to estimate the class prior.
    """
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    train_docs = docs.filter("NOT held_out")
    toxic_ids = labels.filter("toxic = 1").select("doc_id").distinct()
    toxic_docs = lookup_join(
        train_docs, toxic_ids, ["doc_id"], spread_by=["text"], how="left_semi"
    )
    scored = score_toxicity(
        docs, fit_toxicity_classifier(toxic_docs, train_docs, prior)
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by fixed-point inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and summarise the result per document."""
    deduplicated = remove_repeated_words(_read_texts(spark, data_dir))
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", _KEPT_DIGEST_EXPR)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a tenth of them from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(10, 0))
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
