"""Query plans that run each corpus operator on a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each plan takes ``(spark, data_dir)`` and reports on every row of its input table. Plans that can be expressed in SQL
are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import bpe, hnsw, importance, language, mixing, sharding, toxicity
from rosterline.llm.near_duplicates import cluster_near_duplicates
from rosterline.llm.pivot_index import PivotIndex
from rosterline.llm.repeats import remove_duplicate_spans
from rosterline.session import scratch_folder
from rosterline.sources.spreading import repartition_for_parsing

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def multilingual_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 80% of their five-word shingles."""
    return cluster_near_duplicates(
        documents(spark, data_dir).select("doc_id", "text")
    ).drop("row_key")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, using the positive label rate as the sample fraction."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = table(spark, data_dir, "labels")
    log_ratios = importance.fit_log_ratios(docs, labels.filter("quality = 1"))
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return importance.sample_gumbel_top_k(docs, log_ratios, fraction).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one fifth of the labels held out, then score every document."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.train(
        toxicity.labelled_sample(
            docs, table(spark, data_dir, "labels").filter(~held_out)
        )
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out, "score", predicted.alias("predicted"), "witness"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document, and return word counts and a hash of the rest."""
    deduplicated = remove_duplicate_spans(
        documents(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    single_spaced = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    weights = mixing.round_robin_weights(SOURCE_WEIGHTS)
    mix = mixing.plan_mix(documents(spark, data_dir), weights, MIX_BUDGET, MAX_REPEATS)
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards using a saved slot map. ``slot`` is the position within the shard."""
    docs = table(spark, data_dir, "documents")
    slot_map_dir = scratch_folder(spark, "slot-maps")
    sharding.plan_shards(docs, shards=16).save(spark, slot_map_dir)
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.build_manifest(docs, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, after quantising to steps of 1/256."""
    quantised = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))),
    )
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


EXACT_TOP_SCORES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using an HNSW index."""
    vectors = table(spark, data_dir, "embeddings")
    return hnsw.search(hnsw.build(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with one third of the documents held out, then predict every document's language."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    return bpe.round_trip(documents(spark, data_dir), multilingual_tokenizer()).select(
        "doc_id",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a ``held_out`` column that is true when ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
