"""Edit-distance similarity join that avoids comparing all pairs of strings.

If the shorter of two strings is split into segments, two edits affect at most two of them. The rest appear in the
longer string, shifted by at most two positions. Each string is therefore keyed by what remains after dropping any two
segments, and only strings that share a key are compared. There are no false negatives. Larger blocks use more
segments, so each key covers more of the string and false candidates stay rare.

Each string produces dozens of keys, and each key is a row to shuffle. Candidate keys are therefore used only for
large blocks; in small blocks, pairwise comparison is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.joins import join_lookup
from rosterline.session import materialize

MAX_EDITS = 2
TILE_ROWS = 256

# Pairs of (length difference, the part of that difference caused by the first of the two dropped segments).
# Assumes one edit per segment: two edits in one segment are found by dropping it with an adjacent segment, in which
# case the shift is irrelevant.
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in (-1, 0, 1)
    if abs(length_diff - shift) <= 1
]


def find_similar_pairs(df: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return all pairs of rows in the same ``block`` whose ``text`` is within Levenshtein distance 2, in code points.

    ``df`` must have the non-null columns ``id`` (unique), ``block`` and ``text``. The result has ``left_id``
    (the smaller id), ``right_id``, ``block`` and ``edits``.

    In blocks with more than ``tile_rows`` rows, strings are deduplicated before matching. When many rows share a
    string, the join is salted into tiles of about ``tile_rows`` rows, so that no single task writes all their pairs.
    """
    df = materialize(df.select("id", "block", "text"))
    large_blocks_df = materialize(
        df.groupBy("block").count().filter(F.col("count") > tile_rows).select("block")
    )
    small_df, large_df = (
        join_lookup(df, large_blocks_df, ["block"], how)
        for how in ("left_anti", "left_semi")
    )
    return _pairs_by_block(small_df).unionByName(_pairs_by_key(large_df, tile_rows))


def _pairs_by_block(df: DataFrame) -> DataFrame:
    """Compare all pairs within each block using a self-join. Both sides of the join reuse the same shuffle."""
    return (
        df.alias("one")
        .join(df.alias("other"), "block")
        .filter("one.id < other.id")
        .withColumn("edits", F.levenshtein("one.text", "other.text", MAX_EDITS))
        .filter("edits >= 0")
        .selectExpr("one.id AS left_id", "other.id AS right_id", "block", "edits")
    )


def _pairs_by_key(df: DataFrame, tile_rows: int) -> DataFrame:
    """Find exact and fuzzy string matches in each block, then expand them to row pairs with a salted join."""
    num_tiles = F.expr(f"CAST(ceil(count(*) / {tile_rows}) AS INT) AS tiles")
    texts_df = materialize(
        df.groupBy("block", "text").agg(num_tiles, F.expr("count(*) > 1 AS shared"))
    )
    exact_matches_df = texts_df.filter("shared").selectExpr(
        "block", "text", "tiles", "text AS other_text", "0 AS edits"
    )
    matches_df = exact_matches_df.unionByName(_find_similar_texts(texts_df))

    salted_df = join_lookup(df, texts_df, ["text", "block"], "inner").selectExpr(
        "id", "block", "text", "pmod(hash(id), tiles) AS tile"
    )
    replicated_df = matches_df.join(
        df.toDF("other_id", "block", "other_text"), ["other_text", "block"]
    ).selectExpr(
        "other_id", "block", "text", "edits", "explode(sequence(0, tiles - 1)) AS tile"
    )
    return (
        salted_df.join(replicated_df, ["text", "block", "tile"])
        .filter("edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS left_id",
            "greatest(id, other_id) AS right_id",
            "block",
            "edits",
        )
    )


def _find_similar_texts(texts_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of similar but non-identical strings in each block."""
    num_segments = F.expr(
        "greatest(3, CAST(ceil(log10(count(*))) AS INT) + 1) AS segments"
    )
    texts_df = join_lookup(
        texts_df, texts_df.groupBy("block").agg(num_segments), ["block"], "inner"
    )
    shorter_df = _explode_candidate_keys(texts_df, [(0, 0)])
    longer_df = _explode_candidate_keys(texts_df, _ALIGNMENTS).selectExpr(
        "block", "key", "text AS other_text"
    )
    # Force a sort-merge join: Spark estimates size from the unexploded rows and would broadcast far more than expected.
    return (
        shorter_df.join(longer_df.hint("merge"), ["key", "block"])
        .filter(
            "length(text) < length(other_text) OR (length(text) = length(other_text) AND text < other_text)"
        )
        .selectExpr(
            "block",
            "text",
            "tiles",
            "other_text",
            f"levenshtein(text, other_text, {MAX_EDITS}) AS edits",
        )
        .filter("edits > 0")
        .distinct()
    )


def _explode_candidate_keys(
    texts_df: DataFrame, alignments: list[tuple[int, int]]
) -> DataFrame:
    """Return one row per string and ``key``, a hash of the text before, between and after two dropped segments."""

    def segment_offset(segment: str) -> str:
        return f"CAST(({segment}) * size DIV segments AS INT)"

    prefix = f"left(text, {segment_offset('first')})"
    middle = f"substring(text, {segment_offset('first + 1')} + shift + 1, {segment_offset('second')} - {segment_offset('first + 1')})"
    suffix = f"right(text, size - {segment_offset('second + 1')})"
    hash_inputs = f"block, size, first, second, {prefix}, {middle}, {suffix}"
    alignment_structs = ", ".join(
        f"({length_diff} AS growth, {shift} AS shift)"
        for length_diff, shift in alignments
    )
    return (
        texts_df.selectExpr("*", f"inline(array({alignment_structs}))")
        .selectExpr(
            "*",
            "length(text) - growth AS size",
            "explode(sequence(1, segments - 1)) AS second",
        )
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .filter("size >= 0 AND (shift = growth DIV 2 OR second > first + 1)")
        .selectExpr("block", "text", "tiles", f"xxhash64({hash_inputs}) AS key")
    )
