"""A distributed Bloom filter stored as a table, so neither building nor probing needs the whole filter on one node.

Each value sets a few bits of one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007). Building is then an aggregation by word and probing is a join on it. With 16 bits per value, the
false positive rate is about 1 in 250.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
_SCHEMA = "word bigint, bits bigint, words bigint"


@dataclass(frozen=True)
class BloomFilter:
    """A persisted Bloom filter. It tests membership with no false negatives but cannot list its values."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, df: DataFrame, column: str, folder: str) -> BloomFilter:
        """Build a filter from the non-null values of ``column`` and write it to ``folder``, which must not exist."""
        non_null_df = df.filter(F.isnotnull(column))
        distinct_count = non_null_df.agg(F.approx_count_distinct(column)).first()[0]
        num_words = distinct_count // _VALUES_PER_WORD + 1
        (
            non_null_df.groupBy(_word_index(column, num_words).alias("word"))
            .agg(
                F.bit_or(_bit_mask(column)).alias("bits"),
                F.lit(num_words).cast("bigint").alias("words"),
            )
            .write.parquet(folder)
        )
        return cls(df.sparkSession, folder)

    def screen(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false only if the value of ``column`` is definitely absent."""
        filter_df = self.spark.read.schema(_SCHEMA).parquet(self.folder)
        metadata = filter_df.select("words").first()
        words_df = filter_df.selectExpr("word AS _word", "bits AS _bits")
        mask = _bit_mask(column)
        return (
            df.join(
                words_df,
                _word_index(column, metadata.words if metadata else 1)
                == F.col("_word"),
                "left",
            )
            .withColumn(output_column, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
            .drop("_word", "_bits")
        )


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_words))


def _bit_mask(column: str) -> Column:
    positions = [
        f"CAST(xxhash64(1, {column}) >> {6 * index} & 63 AS INT)"
        for index in range(_BITS_PER_VALUE)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
