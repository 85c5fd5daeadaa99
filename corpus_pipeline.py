"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See the operators in :mod:`rosterline.llm` for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import bpe, language, mixing, plans
from rosterline.llm.near_duplicates import drop_near_duplicates
from rosterline.llm.repeats import deduplicate_substrings
from rosterline.session import IntermediateStore, materialize

MIN_LANGUAGE_SCORE = 0.8
MIN_PASSAGE_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score too low for every language in the labelled documents."""
    return language.filter_by_language_score(
        docs, language.train(docs), MIN_LANGUAGE_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = deduplicate_substrings(docs, MIN_PASSAGE_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count."""
    return mixing.mix(
        docs,
        mixing.round_robin_weights(plans.SOURCE_WEIGHTS),
        plans.MIX_BUDGET,
        plans.MAX_REPEATS,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, count the tokens, and flag whether the encoding round-trips."""
    encoded_df = bpe.round_trip(docs, plans.multilingual_tokenizer())
    metric_columns = {
        "n_tokens": F.array_size("token_ids").cast("bigint"),
        "decodes_exactly": F.col("decoded")
        == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return encoded_df.withColumns(metric_columns).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing the output of each stage."""
    docs = plans.documents(spark, sf_dir)
    with IntermediateStore(spark) as intermediates:
        for index, (_, stage) in enumerate(STAGES[:-1]):
            previous_docs, docs = docs, intermediates.store(stage(spark, docs, sf_dir))
            if index:
                intermediates.release(previous_docs)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
