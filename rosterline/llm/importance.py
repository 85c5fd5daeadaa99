"""Select high-quality text by importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-gram models are fitted on hashed unigrams and bigrams, one to the target documents and one to the whole raw
corpus. A document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_struct, hash_to_range
from rosterline.llm.frames import (
    bounded_sample,
    map_texts,
    row_key,
    running_total,
    select_by_row_key,
    uniform,
    sanitized_text,
    with_struct_fields,
)
from rosterline.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    iter_chunks,
    sequence_hashes,
)
from rosterline.session import materialize

BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 100_000


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    buckets: int = BUCKETS,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> np.ndarray:
    """Return each n-gram bucket's log-probability in the target documents minus its log-probability in ``docs``.

    The raw model is fitted on all rows. The target model is fitted on rows whose ``doc_id`` is in ``target_ids``,
    downsampled to at most ``max_target_documents`` ids. This limit lets the ids be broadcast, so both models are fitted
    in one scan without shuffling text. The target model is smoothed towards the raw model, so all log ratios are 0 when
    there is no target text.
    """
    sampled_ids = bounded_sample(
        target_ids.select("doc_id").dropna().distinct(), "doc_id", max_target_documents
    )
    flagged = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_ids.withColumn("is_target", F.lit(True))), "doc_id", "left"
    )
    partial_counts = flagged.mapInArrow(
        partial(_count_ngrams, buckets=buckets),
        "bucket bigint, raw bigint, target bigint",
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()

    raw, target = np.ones(buckets), np.zeros(buckets)
    raw[totals["bucket"].to_numpy()] += totals["sum(raw)"].to_numpy()
    target[totals["bucket"].to_numpy()] += totals["sum(target)"].to_numpy()
    raw /= raw.sum()
    return np.log((target / raw + buckets) / (target.sum() + buckets))


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the log importance weight summed over the text's n-grams, and ``n_grams``, their count.

    Null, empty and blank texts have no n-grams and a log weight of 0.
    """
    weights = map_texts(
        partial(_compute_log_weights, log_ratios=log_ratios),
        "log_weight double, n_grams bigint",
        sanitized_text(),
    )
    return with_struct_fields(docs, weights)


def sample_gumbel_top_k(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the rows using Gumbel top-k, rounding the sample size to the nearest integer.

    Returns ``doc_id``, ``log_weight``, ``n_grams``, a 1-based ``rank``, a ``selected`` flag and ``row_key`` for every
    input row. Texts without n-grams rank last. The noise is derived from a hash of the row and ``seed``, so results are
    deterministic and null or duplicate ids are safe. Identical rows tie and get consecutive ranks.
    """
    weighted = with_importance_weights(
        docs.select("doc_id", "text", row_key()), log_ratios
    ).drop("text")
    gumbel_noise = -F.log(-F.log(uniform("row_key", F.lit(seed))))
    sort_key = F.when(
        F.col("n_grams") > 0, -(F.col("log_weight") + gumbel_noise)
    ).otherwise(float("inf"))
    scored = materialize(
        weighted.withColumns(
            {"lateness": sort_key, "serial": F.monotonically_increasing_id()}
        )
    )

    ranked = running_total(scored, [], ["lateness", "row_key", "serial"], F.lit(1))
    is_selected = F.col("total") <= round(share * scored.count())
    return ranked.select(
        "doc_id",
        "log_weight",
        "n_grams",
        F.col("total").alias("rank"),
        is_selected.alias("selected"),
        "row_key",
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` selected by :func:`sample_gumbel_top_k`, unchanged."""
    return select_by_row_key(
        docs,
        sample_gumbel_top_k(docs, log_ratios, share, seed).withColumn(
            "copies", F.col("selected").cast("int")
        ),
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram of lower-cased words and punctuation runs."""
    words = Words.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
    text_idx = words.owners()
    unigram_hashes = words.hashes()
    has_next = words.room() > 1
    hashes = np.concatenate(
        [unigram_hashes, sequence_hashes(unigram_hashes, 2)[has_next]]
    )
    return np.concatenate([text_idx, text_idx[has_next]]), hash_to_range(
        hashes, buckets
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in batches:
        is_target = np.asarray(batch["is_target"].is_valid())
        for chunk in iter_chunks(batch["text"]):
            text_idx, bucket_ids = _hash_ngrams(batch["text"][chunk], buckets)
            raw_counts += np.bincount(bucket_ids, minlength=buckets)
            target_counts += np.bincount(
                bucket_ids[is_target[chunk][text_idx]], minlength=buckets
            )
    observed = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": observed,
            "raw": raw_counts[observed],
            "target": target_counts[observed],
        }
    )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    text_idx, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    return as_struct(
        log_weight=np.bincount(text_idx, log_ratios[bucket_ids], len(texts)).astype(
            float
        ),
        n_grams=np.bincount(text_idx, minlength=len(texts)),
    )
