"""Detect benchmark passages in a corpus with a positional inverted index, using only Spark SQL.

Candidate start positions for a phrase come from intersecting the posting lists of its rarest words,
after subtracting each word's offset in the phrase. The few remaining candidates are verified against
the text, so the long posting lists of frequent words are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from barmill.llm.frames import (
    Stage,
    with_doc_key,
    let,
    lower_ascii,
    staging,
    materialise,
    unwrap_docs,
)
from barmill.operators.merge import lookup_join, salted_join

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each ``text`` overlaps benchmark ``items`` (``item_id``, ``text``).

    Each run of ``window`` consecutive words in an item is a phrase; a shorter item is a single
    phrase. Adds ``n_words``, ``n_hit`` (words covered by any phrase match), ``item_ids`` (the
    matching items, as sorted strings) and ``contaminated`` (true if ``n_hit`` is positive and at
    least ``min_percent`` of ``n_words``). See ``find_passages`` for ``slop``.

    Null or empty text has no words, in both documents and items. Every document row gets its own
    result, regardless of its id. Items that share an id are treated as one item; items with a null
    id count towards ``n_hit`` but are omitted from ``item_ids``. Empty ``items`` produce no matches,
    and empty ``docs`` produce an empty result.
    """
    keyed_docs = with_doc_key(docs)
    with staging(docs.sparkSession) as stage:
        matches = _search_phrases(keyed_docs, items, window, slop, stage)
        spans = sort_array(collect_set(struct("start", "end")))
        item_ids = sort_array(collect_set(col("item_id").cast("string"))).alias(
            "item_ids"
        )
        coverage = materialise(
            matches.groupBy("doc_key").agg(
                _count_covered_words(spans).alias("n_hit"), item_ids
            )
        )
    n_words = coalesce(regexp_count("doc.text", lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return unwrap_docs(
        keyed_docs.withColumn("n_words", n_words).join(coverage, "doc_key", "left"),
        "n_words",
        n_hit=n_hit,
        item_ids=coalesce("item_ids", array().cast("array<string>")),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * col("n_words")),
    )


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Return each phrase match as ``doc_id``, ``item_id`` and the word span ``start`` to ``end``.

    A positive ``slop`` enables proximity matching: the phrase's rarest word anchors the start, and
    every other word may be up to ``slop`` positions from its expected position. ``is_exact`` flags
    exact matches. Duplicate rows in either input do not produce duplicate matches.
    """
    with staging(docs.sparkSession) as stage:
        matches = _search_phrases(with_doc_key(docs), items, window, slop, stage)
        grouped = matches.groupBy("doc_key.doc_id", "item_id", "start", "end")
        return materialise(grouped.agg(F.max("is_exact").alias("is_exact")))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0
    )


def _search_phrases(
    keyed_docs: DataFrame, items: DataFrame, window: int, slop: int, stage: Stage
) -> DataFrame:
    """Find the occurrences of each ``phrase``, with one row per occurrence and source item."""
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    item_phrases = stage(_extract_phrases(items, window))
    phrases = stage(item_phrases.select("phrase", "words").distinct())
    terms = phrases.select("phrase", posexplode("words").alias("offset", "word"))
    terms = terms.select("phrase", "offset", xxhash64("word").alias("term"))
    index = stage(_build_inverted_index(keyed_docs, terms.select("term").distinct()))
    starts = stage(_intersect_postings(index, _select_rarest_terms(terms, index), slop))
    candidates = salted_join(starts, phrases, ["phrase"], spread_by=["doc_key"])
    matches = stage(_verify_candidates(candidates, keyed_docs, slop))
    return salted_join(
        matches, item_phrases.select("phrase", "item_id"), ["phrase"], ["doc_key"]
    )


def _extract_phrases(items: DataFrame, window: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    ngrams = items.select(
        "item_id", explode(let(_tokenize("text"), build_ngrams)).alias("words")
    )
    phrase_hash = unhex(md5(array_join("words", " ")))
    return ngrams.filter("size(words) > 0").distinct().withColumn("phrase", phrase_hash)


def _build_inverted_index(keyed_docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build postings (``term``, ``doc_key``, ``position``) for the words in ``vocabulary``."""
    words = keyed_docs.select(
        "doc_key", posexplode(_tokenize("doc.text")).alias("position", "word")
    )
    postings = words.select(xxhash64("word").alias("term"), "doc_key", "position")
    return lookup_join(
        postings, vocabulary, ["term"], ["doc_key", "position"], "left_semi"
    )


def _select_rarest_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Select each phrase's two rarest terms, with ``rank`` 0 and 1; ``ranks`` is their bitmask."""
    term_counts = index.groupBy("term").count()
    counted_terms = lookup_join(
        terms, term_counts, ["term"], ["phrase"], "left"
    ).fillna(0, ["count"])
    sorted_terms = sort_array(collect_list(struct("count", "offset", "term")))
    rarest_terms = counted_terms.groupBy("phrase").agg(
        F.slice(sorted_terms, 1, 2).alias("chosen")
    )
    return (
        rarest_terms.filter("chosen[0].count > 0")
        .selectExpr(
            "phrase", "shiftleft(1, size(chosen)) - 1 AS ranks", "posexplode(chosen)"
        )
        .selectExpr("phrase", "ranks", "pos AS rank", "col.term", "col.offset")
    )


def _intersect_postings(
    index: DataFrame, probe_terms: DataFrame, slop: int
) -> DataFrame:
    """Intersect the probe terms' postings to get candidate ``starts`` per document and phrase."""
    postings = lookup_join(index, probe_terms, ["term"], ["doc_key", "position"])
    start = col("position") - col("offset")
    tolerance = col("rank") * slop
    return (
        postings.withColumn(
            "start", explode(sequence(start - tolerance, start + tolerance))
        )
        .groupBy("doc_key", "phrase", "start", "ranks")
        .agg(expr("bit_or(shiftleft(1, rank)) AS seen"))
        .filter("seen = ranks")
        .groupBy("doc_key", "phrase")
        .agg(collect_list("start").alias("starts"))
    )


def _verify_candidates(
    candidates: DataFrame, keyed_docs: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidate starts where the full phrase matches, tokenizing each text only once."""

    def match_candidates(words: Column) -> Column:
        return transform(
            "claims", lambda candidate: _match_phrase(words, candidate, slop)
        )

    candidate_list = collect_list(struct("phrase", "starts", "words")).alias("claims")
    return (
        keyed_docs.join(candidates.groupBy("doc_key").agg(candidate_list), "doc_key")
        .select("doc_key", inline(let(_tokenize("doc.text"), match_candidates)))
        .select("doc_key", "phrase", inline("matches"))
    )


def _match_phrase(words: Column, candidate: Column, slop: int) -> Column:
    def matches_at(start: Column, tolerance: int) -> Column:
        def is_within_tolerance(word: Column, offset: Column) -> Column:
            positions = sequence(start + offset - tolerance, start + offset + tolerance)
            return exists(
                positions, lambda position: get(words, position).eqNullSafe(word)
            )

        return array_min(transform(candidate.words, is_within_tolerance))

    def build_match(start: Column) -> Column:
        return struct(
            greatest(start, lit(0)).alias("start"),
            least(start + size(candidate.words), size(words)).alias("end"),
            (matches_at(start, 0) if slop else lit(True)).alias("is_exact"),
        )

    matches = transform(
        F.filter(candidate.starts, lambda start: matches_at(start, slop)), build_match
    )
    return struct(candidate.phrase.alias("phrase"), matches.alias("matches"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the sorted ``spans``, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        newly_covered = max_end - greatest(acc.reach, span.start)
        return struct(
            max_end.alias("reach"), (acc.words + newly_covered).alias("words")
        )

    initial = struct(lit(0).alias("reach"), lit(0).alias("words"))
    return aggregate(spans, initial, merge_span, lambda acc: acc.words)
