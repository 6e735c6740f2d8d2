"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from barmill.llm.frames import (
    with_doc_key,
    let,
    lower_ascii,
    staging,
    materialise,
    unwrap_docs,
)
from barmill.operators.merge import salted_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines of ``text`` whose deduplication key occurs in at least ``min_documents`` documents.

    The key is the line trimmed of ASCII whitespace and ASCII-lowercased. Lines with keys shorter
    than ``min_length`` characters are never dropped. With ``keep_first``, the lowest ``doc_id``
    containing a key retains all its occurrences of that key. Adds ``n_lines``, ``n_dropped`` and
    ``kept`` (the remaining lines in their original order).

    Null or empty text counts as one empty line. Rows sharing a ``doc_id`` count as one document,
    but each row gets its own result. Null IDs are treated as a single ID that sorts last. Empty
    input returns an empty DataFrame.
    """
    keyed_docs = with_doc_key(docs)
    lines = split(coalesce("doc.text", lit("")), "\n")
    line_hashes = (
        keyed_docs.select("doc_key", posexplode(lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select(
            "doc_key", "position", unhex(md5(lower_ascii(col("line")))).alias("hash")
        )
    )
    with staging(docs.sparkSession) as stage:
        line_hashes = stage(line_hashes)
        shared_hashes = (
            line_hashes.select("hash", "doc_key.doc_id")
            .distinct()
            .groupBy("hash")
            .agg(count("*").alias("documents"), F.min("doc_id").alias("first"))
            .filter(col("documents") >= min_documents)
        )
        duplicates = salted_join(
            line_hashes,
            stage(shared_hashes),
            ["hash"],
            spread_by=["doc_key", "position"],
        )
        if keep_first:
            duplicates = duplicates.filter("NOT doc_key.doc_id <=> first")
        duplicates = materialise(
            duplicates.groupBy("doc_key").agg(collect_set("position").alias("dropped"))
        )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return unwrap_docs(
        keyed_docs.join(duplicates, "doc_key", "left"),
        n_lines=size(lines).cast("long"),
        n_dropped=size(dropped_positions).cast("long"),
        kept=let(lines, lambda lines: _reassemble_lines(lines, dropped_positions)),
    )


def _reassemble_lines(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(retained_positions, lambda position: lines[position]), "\n"
    )
