"""Toxicity detection with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence takes the score of its most toxic word (its witness), and a text takes the score of its most toxic sentence,
so a single insult is detected in a text of any length. Punctuation inside a word is ignored, words spelled out letter
by letter are rejoined, and the kernel tolerates other inserted characters.

Labels may apply to whole texts. Every sentence of a clean text is then treated as clean. In a toxic text, the toxic
sentences are those containing a word significantly associated with toxic texts or, if there is no such word, the
highest-scoring sentence. Training alternates between selecting witnesses in Spark and fitting the SVM to a bounded
number of them (Andrews, Tsochantaridis and Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_lists, as_struct, element_indices, find_true_runs
from rosterline.llm.frames import (
    bounded_sample,
    map_texts,
    unique_column_name,
    sanitized_text,
    with_computed,
    with_struct_fields,
)
from rosterline.llm.string_kernel import SubsequenceKernel, fit_svm
from rosterline.llm.texts import from_bytes, to_bytes
from rosterline.session import IntermediateStore

MAX_TEXTS_PER_LABEL = 6_000

_SENTENCE_END = r"[.!?]\s+|\n"
_PUNCTUATION = string.punctuation.encode()
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))
_CHUNK_BYTES = 4 << 20

# A word becomes a candidate if this toxic rate explains its occurrences far better than the base rate does.
_CANDIDATE_THRESHOLD = 0.95
# A candidate is dropped if a single stronger candidate explains at least this fraction of its toxic texts.
_COOCCURRENCE_THRESHOLD = 0.75

# Kernel cost can grow with the product of the string lengths, so longer words are scored but excluded from training.
_MAX_EXAMPLE_LENGTH = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A word's margin is ``bias`` plus its kernel values with ``landmarks``, weighted by ``coefficients``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        toxic_landmarks: number of most frequent toxic witnesses in the Nystroem basis.
        clean_landmarks: number of hard negatives (highest-scoring clean witnesses) added to the basis per pass.
        passes: number of times witnesses are reselected.
        max_witnesses: maximum number of distinct words per label that one pass adds to the training examples.
        cost: SVM penalty for a margin violation on a word that appears in one text.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    toxic_landmarks: int = 300
    clean_landmarks: int = 150
    passes: int = 3
    max_witnesses: int = 3_000
    cost: float = 1.0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_texts_per_label: int = MAX_TEXTS_PER_LABEL
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a bounded sample of ids labelled 0 or 1. Conflicting labels resolve to 1."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        bounded_sample(
            doc_labels.filter(f"toxic = {label}"), "doc_id", max_texts_per_label
        )
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )


def train(examples: DataFrame, config: TrainingConfig | None = None) -> ToxicityModel:
    """Fit a model to rows with a ``text`` (one or more sentences) and a ``toxic`` label (0 or 1).

    Rows with a null in either column are dropped, and texts are deduplicated. If either class is missing, or no word
    is associated with the toxic texts, the model classifies everything as clean.
    """
    config = config or TrainingConfig()
    model = ToxicityModel(config.kernel, pa.array([], pa.string()), np.zeros(0), -1.0)
    texts = (
        examples.groupBy(sanitized_text().alias("text"))
        .agg((F.max("toxic") == 1).alias("toxic"))
        .dropna()
    )
    sentence = F.explode(F.split("text", _SENTENCE_END)).alias("text")
    with IntermediateStore(examples.sparkSession) as scratch:
        sentences = scratch.store(
            texts.select(F.xxhash64("text").alias("origin"), "toxic", sentence)
        )
        candidates, hard_negatives = _select_top_examples(
            _find_candidate_words(sentences, scratch), config.max_witnesses
        )
        if not (candidates and hard_negatives):
            return model
        toxic, clean, clean_landmarks = candidates, {}, []
        for passes_left in reversed(range(config.passes + 1)):
            clean_landmarks += [
                word for word in hard_negatives if word not in clean_landmarks
            ][: config.clean_landmarks]
            clean = hard_negatives | clean
            model = _fit(toxic, clean, clean_landmarks, config)
            if passes_left:
                mined_toxic, hard_negatives = _select_top_examples(
                    _mine_witnesses(sentences, model, list(candidates)),
                    config.max_witnesses,
                )
                toxic = candidates | mined_toxic
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, at least 0.5 for a toxic text) and ``witness`` (the highest-scoring word).

    Each row is scored independently on its full text, and ties go to the first word. A text that is null or has no
    words scores 0 and has a null witness.
    """
    temp_col = unique_column_name(docs, "worst")
    scored = with_computed(docs, temp_col, _most_toxic_word(docs, model))
    sigmoid = 1 / (1 + F.exp(-4 * F.col(temp_col).margin))
    return scored.withColumns({"score": sigmoid, "witness": F.col(temp_col).word}).drop(
        temp_col
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the vocabulary and each token's vocabulary index and text index."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    punct_idx = np.flatnonzero(np.frombuffer(data.translate(_IS_PUNCTUATION), bool))
    stripped = from_bytes(
        data.translate(None, _PUNCTUATION),
        offsets - np.searchsorted(punct_idx, offsets),
        pa.string(),
    )
    tokens = pc.ascii_split_whitespace(stripped)
    encoded = tokens.flatten().dictionary_encode()
    text_idx = tokens.value_parent_indices().to_numpy()
    token_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[token_ids]

    starts, ends = find_true_runs(lengths == 1, text_idx)
    starts, run_lengths = starts[ends - starts > 2], (ends - starts)[ends - starts > 2]
    run_idx, letter_idx = element_indices(run_lengths)
    spelled_out = pc.binary_join(
        as_lists(
            encoded.dictionary.take(token_ids[starts[run_idx] + letter_idx]),
            run_lengths,
        ),
        "",
    )
    return (
        pa.concat_arrays([encoded.dictionary, spelled_out]),
        np.concatenate(
            [token_ids[lengths > 0], len(encoded.dictionary) + np.arange(len(starts))]
        ),
        np.concatenate([text_idx[lengths > 0], text_idx[starts]]),
    )


def _word_lists(texts: pa.Array) -> pa.ListArray:
    vocabulary, token_ids, text_idx = _tokenize(texts)
    return as_lists(
        vocabulary.take(token_ids[np.argsort(text_idx, kind="stable")]),
        np.bincount(text_idx, minlength=len(texts)),
    )


def _most_toxic_word(df: DataFrame, model: ToxicityModel) -> Column:
    weights = df.sparkSession.sparkContext.broadcast(
        model.kernel.fold(model.landmarks, model.coefficients)
    )
    score_fn = partial(
        _score_texts, kernel=model.kernel, weights=weights, bias=model.bias
    )
    return map_texts(
        score_fn,
        "word string, margin double",
        sanitized_text(),
        chunk_bytes=_CHUNK_BYTES,
    )


def _score_texts(
    texts: pa.Array, kernel: SubsequenceKernel, weights: Broadcast, bias: float
) -> pa.StructArray:
    vocabulary, token_ids, text_idx = _tokenize(texts)
    margins = (kernel.apply(vocabulary, weights.value) + bias)[token_ids]
    max_margins = np.full(len(texts), -np.inf)
    witness_ids = np.full(len(texts), -1)
    np.maximum.at(max_margins, text_idx, margins)
    tied = np.flatnonzero(margins == max_margins[text_idx])
    scored_rows, first_idx = np.unique(text_idx[tied], return_index=True)
    witness_ids[scored_rows] = token_ids[tied[first_idx]]
    return as_struct(
        word=vocabulary.take(pa.array(witness_ids, mask=witness_ids < 0)),
        margin=max_margins,
    )


def _find_candidate_words(
    sentences: DataFrame, scratch: IntermediateStore
) -> DataFrame:
    """Find the initial examples: words significantly associated with toxic texts, and words with negative evidence."""
    word = F.explode_outer(
        map_texts(_word_lists, "array<string>", F.col("text"))
    ).alias("word")
    occurrences = scratch.store(sentences.select("origin", "toxic", word).distinct())
    (toxic_rate,) = occurrences.agg(F.avg(F.col("toxic").cast("double"))).first()
    base_rate = min(max(toxic_rate or 0, 1e-6), 0.9)
    toxic_llr = math.log(_CANDIDATE_THRESHOLD / base_rate)
    clean_llr = math.log((1 - _CANDIDATE_THRESHOLD) / (1 - base_rate))
    evidence = F.col("in_toxic") * toxic_llr + F.col("in_clean") * clean_llr
    counts = occurrences.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"), F.expr("count_if(NOT toxic) AS in_clean")
    )
    words = scratch.store(counts.dropna().withColumn("evidence", evidence))

    # The evidence is a log-likelihood ratio, so fewer than one word is expected to pass this threshold by chance.
    # The threshold is capped at half the maximum evidence, since hardly any word could pass it on a small sample.
    vocab_size, max_evidence = words.agg(
        F.count("*"), F.greatest(F.max("evidence"), F.lit(0.0))
    ).first()
    candidates = words.filter(
        F.col("evidence") > min(math.log1p(vocab_size), max_evidence / 2)
    )
    toxic = candidates.join(
        _find_spurious_candidates(occurrences.filter("toxic").join(candidates, "word")),
        "word",
        "left_anti",
    )
    clean = words.filter("evidence < 0").selectExpr(
        "word", "false", "in_clean", "-evidence"
    )
    return toxic.selectExpr(
        "word", "true AS toxic", "in_toxic AS texts", "evidence AS priority"
    ).union(clean)


def _find_spurious_candidates(occurrences: DataFrame) -> DataFrame:
    """Find candidates that mostly co-occur with a stronger one, such as rare words in near-duplicate toxic texts."""
    strongest = (
        F.max(F.struct("evidence", "word")).over(Window.partitionBy("origin")).word
    )
    cooccurrences = (
        occurrences.withColumn("strongest", strongest)
        .groupBy("word", "in_toxic", "strongest")
        .count()
    )
    return cooccurrences.filter(
        f"word <> strongest AND count >= {_COOCCURRENCE_THRESHOLD} * in_toxic"
    ).select("word")


def _mine_witnesses(
    sentences: DataFrame, model: ToxicityModel, candidates: list[str]
) -> DataFrame:
    """Mine hard negatives from clean sentences, and the top witness of each toxic text that no candidate explains.

    Taking more witnesses from toxic texts would train the model on its own false positives.
    """
    scored = (
        with_struct_fields(sentences, _most_toxic_word(sentences, model))
        .drop("text")
        .dropna()
    )
    text_window = Window.partitionBy("origin")
    is_explained = F.max(F.col("word").isin(candidates)).over(text_window)
    is_needed = ~F.col("toxic") | (
        (F.col("margin") == F.max("margin").over(text_window)) & ~is_explained
    )
    text_count = F.count_distinct("origin")
    priority = F.when(F.col("toxic"), text_count).otherwise(F.max("margin"))
    witnesses = scored.withColumn("is_needed", is_needed).filter("is_needed")
    return witnesses.groupBy("word", "toxic").agg(
        text_count.alias("texts"), priority.alias("priority")
    )


def _select_top_examples(examples: DataFrame, limit: int) -> list[dict[str, int]]:
    """Return ``[toxic, clean]``, each mapping the label's top ``limit`` words by priority to their text counts."""
    with IntermediateStore(examples.sparkSession) as scratch:
        stored = scratch.store(examples.filter(F.length("word") <= _MAX_EXAMPLE_LENGTH))
        ranked = (
            stored.filter(label).orderBy(F.desc("priority"), "word")
            for label in ("toxic", "NOT toxic")
        )
        return [
            dict(words.limit(limit).select("word", "texts").collect())
            for words in ranked
        ]


def _fit(
    toxic: dict[str, int],
    clean: dict[str, int],
    clean_landmarks: list[str],
    config: TrainingConfig,
) -> ToxicityModel:
    toxic_landmarks = list(toxic)[: config.toxic_landmarks]
    # Augment each recurring toxic landmark by inserting a character at every interior position, so the SVM learns to
    # rely on subsequences that skip over an insertion.
    augmented = {
        f"{word[:pos]}*{word[pos:]}": toxic[word] / len(word)
        for word in toxic_landmarks
        if toxic[word] > 1
        for pos in range(1, len(word))
    }
    words = pa.array([*toxic, *augmented, *clean])
    labels = np.repeat([1, -1], [len(toxic) + len(augmented), len(clean)])
    costs = config.cost * np.array(
        [*toxic.values(), *augmented.values(), *clean.values()]
    )
    landmarks = pa.array([*toxic_landmarks, *clean_landmarks]).unique()
    return ToxicityModel(
        config.kernel,
        landmarks,
        *fit_svm(config.kernel, words, labels, costs, landmarks),
    )
