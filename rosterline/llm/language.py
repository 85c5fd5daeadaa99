"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts within each task and sums the partial counts. The model is a single
matrix of log-probabilities, with a size bounded by the parameters. It is broadcast, so prediction needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_struct, mix64
from rosterline.llm.frames import (
    map_texts,
    unique_column_name,
    sanitized_text,
    with_computed,
    with_struct_fields,
)
from rosterline.llm.texts import iter_chunks, code_points, to_bytes
from rosterline.session import IntermediateStore

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24

# ASCII digits, punctuation and whitespace carry no language signal, so map them all to 0, the word boundary marker.
_LETTER_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)
)

# N-grams made up only of boundary markers hash to this bucket. They are ignored, so it stores the document count.
_DOC_COUNT_BUCKET = 0


@dataclass(frozen=True)
class CharacterNGrams:
    """Feature hasher that maps n-grams of 1 to ``longest`` lower-cased characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse count matrix for each n, as the bucket of each n-gram and the start offset of each text."""
        data, offsets = to_bytes(pc.utf8_lower(texts))
        characters, offsets = code_points(data.translate(_LETTER_TABLE), offsets)
        characters = np.insert(characters, np.repeat(offsets, self.longest), 0)
        starts = offsets[:-1] + self.longest * np.arange(len(texts))

        hashes = np.zeros(len(characters) - self.longest, np.uint32)
        for step, multiplier in enumerate(
            mix64(np.arange(self.longest)).astype(np.uint32) | 1
        ):
            hashes += characters[step : step + len(hashes)]
            hashes *= multiplier
            yield (hashes >> 32 - self.bits).astype(np.intp), starts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and its log-likelihood for each bucket of ``grams``."""

    grams: CharacterNGrams
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def train(
    docs: DataFrame, grams: CharacterNGrams | None = None, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a ``lang`` label. Rows are not deduplicated.

    Rows with a null text or language are skipped. If no rows remain, the model has no languages.
    """
    grams = grams or CharacterNGrams()
    labelled = docs.dropna(subset=["text", "lang"]).select(
        sanitized_text().alias("text"), "lang"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, grams=grams), "lang string, bucket bigint, n bigint"
    )
    with IntermediateStore(docs.sparkSession) as intermediates:
        totals = intermediates.store(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        if (
            totals.filter(F.col("bucket") == _DOC_COUNT_BUCKET).count() << grams.bits
            > MAX_MODEL_CELLS
        ):
            raise ValueError(
                f"too many languages for {grams.bits} bits of buckets; use fewer bits"
            )
        table = totals.toArrow()

    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << grams.bits))
    language_idx = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[language_idx.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, _DOC_COUNT_BUCKET].copy()

    # Ignore n-grams unseen in every language; they would otherwise favour the language with the least training text.
    feature_mask = counts.any(axis=0)
    feature_mask[_DOC_COUNT_BUCKET] = False
    smoothed = counts * feature_mask + smoothing
    log_likelihood = (
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * feature_mask
    )
    return LanguageModel(
        grams, languages, np.log(doc_counts / doc_counts.sum()), log_likelihood
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its probability.

    Predictions depend only on the row's text, and ties go to the first language by name. Texts that are null or contain
    no letters get ``'und'`` with score 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`identify` predicts a language scoring at least ``min_score``.

    If the model has no languages, fall back to keeping every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "prediction")
    scored = with_computed(docs, pred_col, _prediction_column(docs, model))
    return scored.filter(
        (F.col(pred_col).lang_pred != UNDETERMINED)
        & (F.col(pred_col).score >= min_score)
    ).drop(pred_col)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], grams: CharacterNGrams
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << grams.bits, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_count = counts[language][_DOC_COUNT_BUCKET] + len(texts)
            for chunk in iter_chunks(texts):
                for buckets, _ in grams.of(texts[chunk]):
                    counts[language] += np.bincount(buckets, minlength=1 << grams.bits)
            counts[language][_DOC_COUNT_BUCKET] = doc_count
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihood)
    predict = partial(
        _predict,
        grams=model.grams,
        languages=model.languages,
        log_prior=model.log_prior,
        matrix=matrix,
    )
    return map_texts(predict, "lang_pred string, score double", sanitized_text())


def _predict(
    texts: pa.Array,
    grams: CharacterNGrams,
    languages: list[str],
    log_prior: np.ndarray,
    matrix: Broadcast,
) -> pa.StructArray:
    if not languages:
        return as_struct(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    log_joint = np.repeat(log_prior[:, None], len(texts), axis=1)
    for buckets, starts in grams.of(texts):
        for total, log_likelihood in zip(log_joint, matrix.value, strict=True):
            total += np.add.reduceat(log_likelihood.take(buckets), starts)

    # Naive Bayes counts a character once per overlapping n-gram. Temperature scaling corrects for this overconfidence.
    temperature = grams.longest * (grams.longest + 1) / 2
    score = 1 / np.exp((log_joint - log_joint.max(axis=0)) / temperature).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return as_struct(
        lang_pred=pc.if_else(
            has_letter, pa.array(languages).take(log_joint.argmax(axis=0)), UNDETERMINED
        ),
        score=pc.if_else(has_letter, score, 0.0),
    )
