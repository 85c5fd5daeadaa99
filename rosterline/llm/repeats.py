"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend matching.

1. Join documents on winnowed anchors. Each anchor in a text produces one seed, which points to the earliest document
   known to contain it. A passage shared by a million documents thus yields a million seeds rather than one per pair.
2. Chain seeds on the same diagonal, and extract the excerpt that each chain covers from the earlier document.
3. Extend the later document's seeds in both directions along the excerpts, keeping maximal matches of sufficient length.
4. An anchor's surrounding words may match a document other than the earliest one. Windows of a seeded anchor that no
   match covers are therefore unresolved, and are joined by fingerprint. These are the few at the ends of matches.

The last step makes the result exact: the earliest document containing a window has either supplied an excerpt or
reports the window as unresolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.frames import (
    map_texts,
    unique_column_name,
    with_computed,
    with_struct_fields,
)
from rosterline.llm.winnowing import (
    ANCHOR_SCHEMA,
    DEDUPLICATED_TEXT_SCHEMA,
    MATCH_SCHEMA,
    EXCERPT_SCHEMA,
    Winnowing,
    cut,
)
from rosterline.operators.joins import join_lookup
from rosterline.session import IntermediateStore, materialize

_SEED_CHAIN_WORDS = 128


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove from ``text`` each span of at least ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Duplicates are detected on
    the input, so the first occurrence of a passage is always kept. The remaining text is preserved byte for byte.
    ``anchor_words`` defaults to half of ``min_words`` and affects only performance: a smaller value produces fewer
    anchors but more chance matches.

    Every row is returned, with the original ``n_words``, ``n_removed``, and ``removed_spans``: the maximal zero-based,
    end-exclusive ranges of word positions. Null text stays null, and fully duplicated text becomes empty. Duplicates
    within a text or between rows with the same id are ignored. Rows with a null id are excluded from matching and
    keep their text unchanged.
    """
    temp_col = unique_column_name(docs, "remainder")
    return with_struct_fields(
        _with_deduplicated_text(docs, temp_col, min_words, anchor_words),
        F.col(temp_col),
    ).drop(temp_col)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Like :func:`remove_duplicate_spans`, but return only the input columns and drop fully duplicated rows."""
    temp_col = unique_column_name(docs, "remainder")
    deduplicated = F.col(temp_col)
    has_words_left = (deduplicated.n_removed == 0) | (
        deduplicated.n_removed < deduplicated.n_words
    )
    filtered_docs = _with_deduplicated_text(
        docs, temp_col, min_words, anchor_words
    ).filter(has_words_left)
    return filtered_docs.withColumn("text", deduplicated.text).drop(temp_col)


def _with_deduplicated_text(
    docs: DataFrame, output_col: str, min_words: int, anchor_words: int | None
) -> DataFrame:
    anchor_words = anchor_words or (min_words + 1) // 2
    if not 0 < anchor_words <= min_words:
        raise ValueError("an anchor must have between one word and min_words")
    duplicates = _find_duplicate_spans(docs, Winnowing(min_words, anchor_words)).select(
        F.struct("*").alias(output_col)
    )
    join_condition = [
        F.col("doc_id") == F.col(output_col).doc_id,
        F.xxhash64("text") == F.col(output_col).text_hash,
    ]
    deduplicated = map_texts(
        cut, DEDUPLICATED_TEXT_SCHEMA, F.col("text"), F.col(output_col).spans
    )
    return with_computed(
        docs.join(duplicates, join_condition, "left"), output_col, deduplicated
    )


def _find_duplicate_spans(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the duplicate ``spans`` of each text that has any, keyed by ``doc_id`` and ``text_hash``."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    seed_chains = _chain_seeds(
        _find_seed_matches(texts.mapInArrow(winnowing.anchors, ANCHOR_SCHEMA))
    )
    # Use the same projection in both joins so Spark shuffles the texts only once.
    texts_by_id = texts.selectExpr("doc_id AS holder", "text")
    # A document's excerpts are bounded by its length, even if source rows are duplicated.
    excerpts = (
        seed_chains.join(texts_by_id, F.expr("holder = source"))
        .mapInArrow(winnowing.quotes, EXCERPT_SCHEMA)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "last", "at", "quote")).alias("quotes"))
    )
    candidates = excerpts.join(texts_by_id, F.expr("holder = doc_id")).withColumn(
        "text_hash", F.xxhash64("text")
    )

    with IntermediateStore(docs.sparkSession) as intermediates:
        matches = intermediates.store(
            candidates.mapInArrow(winnowing.findings, MATCH_SCHEMA)
        )
        spans = matches.filter("high IS NULL").union(
            _find_duplicate_windows(matches.filter("high IS NOT NULL"))
        )
        distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
        return materialize(spans.groupBy("doc_id", "text_hash").agg(distinct_spans))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the unresolved windows whose fingerprint was also reported by a document with a smaller id."""
    id_ranges = windows.groupBy("high", "low").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = join_lookup(
        windows, id_ranges.filter("earliest < latest"), ["high", "low"], "inner"
    )
    return shared_windows.filter("doc_id > earliest").select(*windows.columns)


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """Match each anchor occurrence (``doc_id``, ``at``) to its source occurrence (``source``, ``source_at``).

    When one pair cannot represent all occurrences, the source is also matched to itself so that its windows are
    reported as unresolved.
    """
    anchor_window = (
        Window.partitionBy("anchor")
        .orderBy("doc_id", "at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = anchors.select(
        "doc_id",
        "at",
        F.coalesce("source", F.first("doc_id").over(anchor_window)).alias("source"),
        F.coalesce("source_at", F.first("at").over(anchor_window)).alias("source_at"),
        F.max("several").over(anchor_window).alias("several"),
        (F.isnotnull("source") | (F.row_number().over(anchor_window) > 1)).alias(
            "is_seed"
        ),
    ).filter("is_seed")
    seed = F.struct("doc_id", "at")
    self_seed = F.expr(
        "IF(several OR source = doc_id, named_struct('doc_id', source, 'at', source_at), NULL)"
    )
    return matches.select(
        "source", "source_at", F.inline(F.array(seed, self_seed))
    ).filter("doc_id IS NOT NULL")


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    """Merge each document pair's neighbouring seeds with the same ``shift`` into ranges from ``first`` to ``last``."""
    return (
        seeds.groupBy(
            "doc_id",
            "source",
            F.expr("at - source_at AS shift"),
            F.expr(f"at DIV {_SEED_CHAIN_WORDS}"),
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .groupBy("doc_id", "source")
        .agg(F.collect_list(F.struct("first", "last", "shift")).alias("stretches"))
    )
