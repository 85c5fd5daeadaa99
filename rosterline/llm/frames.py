"""DataFrame steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.texts import CHUNK_BYTES, Words, iter_chunks
from rosterline.operators.sequences import RunningSum, with_sequence_columns

_NUM_RANGES = 8_192


def map_texts(
    compute: Callable[..., pa.Array],
    returns: str,
    text: Column,
    *others: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """``compute(texts, *others)`` as a column. It gets a few texts at a time, so its working memory is bounded."""

    def in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(arrays[0], chunk_bytes):
                yield compute(*(array[chunk] for array in arrays))

    in_chunks.__name__ = getattr(compute, "func", compute).__name__
    return F.arrow_udf(in_chunks, returns)(text, *others)


def sanitized_text() -> Column:
    """``text``, with U+FFFD in place of bytes that are not UTF-8."""
    return F.make_valid_utf8("text")


def word_count() -> Column:
    """The number of runs of anything but ASCII white space in ``text``; 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(Words.of(texts).counts())

    return map_texts(count_words, "bigint", F.col("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``withColumn`` for a costly value. Passing it through a generator keeps later filters from computing it again."""
    return rows.withColumn(name, F.explode(F.array(value)))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly ``struct`` as columns."""
    name = unique_column_name(rows, "result")
    computed = with_computed(rows, name, struct)
    fields = computed.schema[name].dataType.names
    return computed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def row_key() -> Column:
    """A 128-bit digest of a whole document row. It tells rows apart even if their ids are null or equal.

    Operators decide on these keys, so that texts stay out of their shuffles.
    """
    return F.unhex(
        F.md5(F.to_json(F.struct("*").withField("text", F.xxhash64("text"))))
    ).alias("row_key")


def select_by_row_key(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The row of ``docs`` with each ``row_key`` of ``wanted``, as many times as its ``copies`` say."""
    once = docs.select(row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    # Both sides grow with the corpus, and dropping repeats has already sorted the texts by the key.
    taken = once.hint("merge").join(
        wanted.select("row_key", "copies").filter("copies > 0"), "row_key"
    )
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def uniform(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random, but is the same whenever a task is run again."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, drawn by the hash of ``key``. Only about twice as many reach the task that picks them."""
    draw = uniform(key, F.lit("sample"))
    return rows.filter(draw * rows.count() < 2 * limit + 100).orderBy(draw).limit(limit)


def running_total(
    ledger: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``total``: ``value`` summed within ``keys``, up to and including the row. ``order`` has no ties or nulls.

    The stored ``ledger`` is cut into some thousands of slices, so a key with most of its rows still fills a cluster.
    """
    slice_rows = max(16, ledger.count() // _NUM_RANGES)
    # Without keys all rows are one sequence. Spark would fold a literal key away, and turn joins on it into loops.
    keyed = ledger.withColumn(
        "sequence", F.struct(*keys) if keys else F.isnull(order[0])
    )
    return with_sequence_columns(
        keyed, ["sequence"], order, {"total": RunningSum(value)}, slice_rows=slice_rows
    ).drop("sequence")
