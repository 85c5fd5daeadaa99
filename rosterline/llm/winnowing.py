"""Per-partition steps of passage deduplication: select anchors, extract excerpts, extend seeds and remove spans.

See :mod:`rosterline.llm.repeats` for how these steps fit together. Positions are word offsets from the start of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterline.llm.arrays import (
    MULTIPLIERS,
    as_lists,
    as_struct,
    lengths_to_offsets,
    covered,
    element_indices,
    list_fields,
    mix64,
    run_starts,
    find_true_runs,
)
from rosterline.llm.texts import Words, iter_chunks, from_bytes, sequence_hashes

ANCHOR_SCHEMA = "anchor bigint, doc_id bigint, at bigint, several boolean, source bigint, source_at bigint"
EXCERPT_SCHEMA = "doc_id bigint, first bigint, last bigint, at bigint, quote string"
MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, high bigint, low bigint"
)
DEDUPLICATED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Winnowing:
    """Anchors each window of ``window_words`` words on its minimum-hash n-gram of ``anchor_words`` words.

    Identical windows have identical anchors, and adjacent windows usually share one (Schleimer, Wilkerson and Aiken,
    "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """

    window_words: int
    anchor_words: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per anchor and text, pre-joined within each batch.

        When texts in a batch share an anchor, only the earliest keeps it as its join key. The others record that text
        as their ``source`` and get salted keys, so a common passage does not create a hot key. ``several`` is true
        when the row's position does not represent every occurrence.
        """
        for batch in filter(len, batches):
            chunk_anchors = [
                self._chosen(batch["text"][chunk], chunk.start)
                for chunk in iter_chunks(batch["text"])
            ]
            anchor, row, position = map(
                np.concatenate, zip(*chunk_anchors, strict=True)
            )
            doc_id = batch["doc_id"].to_numpy()[row]
            order = np.lexsort((doc_id, anchor))
            anchor = anchor[order]
            row = row[order]
            doc_id = doc_id[order]
            position = position[order]

            is_first = run_starts(anchor)
            is_new_text = run_starts(anchor, row)
            group = np.cumsum(is_first) - 1
            first_idx = np.flatnonzero(is_first)[group]
            represented_count = np.where(
                is_first, 1, np.bincount(group[is_new_text])[group]
            )
            columns = {
                "anchor": np.where(
                    is_first, anchor, mix64(anchor, mix64(doc_id, row))
                ).view(np.int64),
                "doc_id": doc_id,
                "at": position,
                "several": np.bincount(group)[group] > represented_count,
                "source": pa.array(doc_id[first_idx], mask=is_first),
                "source_at": pa.array(position[first_idx], mask=is_first),
            }
            yield pa.record_batch(columns).filter(is_new_text)

    def quotes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the excerpt of the source ``text`` covered by the windows of each seed range in ``stretches``.

        ``at`` is the position in the later document that aligns with the excerpt's first word. The excerpt is empty
        when a document is its own source.
        """
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                requests = batch[chunk]
                sources = requests["text"].dictionary_encode()
                words = Words.of(sources.dictionary)
                row, seed_ranges = list_fields(requests["stretches"])
                first, last, shift = (
                    seed_ranges[name].to_numpy() for name in ("first", "last", "shift")
                )
                doc_id = requests["doc_id"].to_numpy()[row]
                text_idx = sources.indices.to_numpy()[row]

                start = np.maximum(
                    first - shift - (self.window_words - self.anchor_words), 0
                )
                end = np.minimum(
                    last - shift + self.window_words, words.counts()[text_idx]
                )
                end[doc_id == requests["source"].to_numpy()[row]] = 0
                ranges = zip(
                    (words.bounds[text_idx] + start).tolist(),
                    (words.bounds[text_idx] + end).tolist(),
                    strict=True,
                )
                excerpts = [
                    words.data[words.starts[a] : words.ends[b - 1]] if a < b else b""
                    for a, b in ranges
                ]
                columns = {
                    "doc_id": doc_id,
                    "first": first,
                    "last": last,
                    "at": start + shift,
                }
                yield pa.record_batch(
                    columns
                    | {"quote": pa.array(excerpts, pa.binary()).view(pa.string())}
                )

    def findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match each ``text`` against the source excerpts in ``quotes``.

        A confirmed match yields its ``start`` and exclusive ``end``. A window with a seeded anchor that lies in no
        match is unresolved, and also yields a 128-bit fingerprint in ``high`` and ``low``.
        """
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                docs = batch[chunk]
                words = Words.of(docs["text"])
                hashes = words.hashes()
                word_to_text = words.owners()
                row, excerpts = list_fields(docs["quotes"])
                starts, ends = self._extend(
                    words,
                    hashes,
                    row,
                    excerpts["at"].to_numpy(),
                    Words.of(excerpts["quote"]),
                )

                ngram_hashes, windows, anchor_idx = self._winnow(words, hashes)
                keys = mix64(ngram_hashes, word_to_text)
                seed_starts, seed_ends = (
                    np.minimum(words.bounds[row] + position, words.bounds[row + 1])
                    for position in (
                        excerpts["first"].to_numpy(),
                        excerpts["last"].to_numpy() + 1,
                    )
                )
                is_unmatched = ~covered(
                    starts, ends - self.window_words + 1, len(hashes)
                )[windows]
                unresolved = windows[is_unmatched][
                    np.isin(
                        keys[anchor_idx[is_unmatched]],
                        keys[covered(seed_starts, seed_ends, len(hashes))],
                    )
                ]

                start = np.concatenate([starts, unresolved])
                end = np.concatenate([ends, unresolved + self.window_words])
                is_confirmed, text_idx = (
                    np.arange(len(start)) < len(starts),
                    word_to_text[start],
                )
                columns = {
                    name: docs[name].take(text_idx) for name in ("doc_id", "text_hash")
                }
                columns |= {
                    "start": start - words.bounds[text_idx],
                    "end": end - words.bounds[text_idx],
                }
                for name, multiplier in zip(("high", "low"), MULTIPLIERS, strict=True):
                    window_hashes = sequence_hashes(
                        hashes, self.window_words, multiplier
                    ).view(np.int64)
                    columns[name] = pa.array(window_hashes[start], mask=is_confirmed)
                yield pa.record_batch(columns)

    def _winnow(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram hash at each word, the start index of each window, and the start index of its anchor."""
        ngram_hashes = sequence_hashes(hashes, self.anchor_words)
        ngrams_per_window = self.window_words - self.anchor_words + 1
        sort_keys = np.pad(
            ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64),
            (0, ngrams_per_window),
        )
        min_keys = sort_keys[: len(ngram_hashes)].copy()
        for offset in range(1, ngrams_per_window):
            np.minimum(
                min_keys, sort_keys[offset : offset + len(ngram_hashes)], out=min_keys
            )
        windows = np.flatnonzero(words.room() >= self.window_words)
        return ngram_hashes, windows, (min_keys[windows] & 0xFFFFFFFF).view(np.int64)

    def _chosen(
        self, texts: pa.Array, first_row: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, row index and position of each anchor."""
        words = Words.of(texts)
        ngram_hashes, _, anchor_idx = self._winnow(words, words.hashes())
        anchor_idx = anchor_idx[run_starts(anchor_idx)]
        text_idx = words.owners()[anchor_idx]
        return (
            ngram_hashes[anchor_idx],
            first_row + text_idx,
            anchor_idx - words.bounds[text_idx],
        )

    def _extend(
        self,
        words: Words,
        hashes: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        excerpts: Words,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each excerpt with its text and extend every seed in both directions until a word differs.

        Returns the start and end indices into ``words`` of the maximal matches that are at least one window long.
        """
        excerpt_idx, offset = element_indices(excerpts.counts())
        aligned_idx = (words.bounds[row] + position)[excerpt_idx] + offset
        in_bounds = (aligned_idx >= words.bounds[row][excerpt_idx]) & (
            aligned_idx < words.bounds[row + 1][excerpt_idx]
        )
        is_match = in_bounds.copy()
        is_match[in_bounds] = (
            hashes[aligned_idx[in_bounds]] == excerpts.hashes()[in_bounds]
        )
        starts, ends = find_true_runs(is_match, excerpt_idx)
        is_long_enough = ends - starts >= self.window_words
        return (
            aligned_idx[starts[is_long_enough]],
            aligned_idx[ends[is_long_enough] - 1] + 1,
        )


def cut(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the words in ``spans`` from each text, along with their trailing whitespace."""
    words = Words.of(texts)
    row, span = list_fields(spans)
    offset = words.bounds[row]
    word_to_text = words.owners()
    is_removed = covered(
        offset + span["start"].to_numpy(),
        offset + span["end"].to_numpy(),
        len(word_to_text),
    )
    starts, ends = find_true_runs(is_removed, word_to_text)
    text_idx = word_to_text[starts]

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.text_bounds[text_idx + 1]
    )
    retained_slices = map(
        slice, [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    spans_per_text = np.bincount(text_idx, minlength=len(texts))
    span_offsets = lengths_to_offsets(spans_per_text)
    text_bounds = (
        words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    remainder = from_bytes(
        b"".join(words.data[part] for part in retained_slices), text_bounds, pa.string()
    )
    merged_spans = as_struct(
        start=starts - words.bounds[text_idx], end=ends - words.bounds[text_idx]
    )
    return as_struct(
        text=pc.if_else(texts.is_valid(), remainder, None),
        n_words=words.counts(),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=as_lists(merged_spans, spans_per_text),
    )
