"""Remove substrings that also occur in an earlier document, using recompression symbols.

Each word window has an *anchor*: a high-level symbol determined only by the window's words.
Adjacent windows usually share an anchor, and the words they cover form a *passage*. Passages are
shuffled instead of windows. Anchors found in multiple documents are then verified as duplicates:

- identical passages are duplicates in full, which resolves the interior of every long match;
- if an anchor's passages differ, as at match boundaries, their windows are compared individually.

Passages are compared using 128 hash bits. Each step computes the minimum document id per key with
partial aggregation, so it tolerates skew from passages that occur in any fraction of the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct

from sojourn.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    is_space,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    run_bounds,
    mix64,
)
from sojourn.llm.recompression import window_anchors
from sojourn.llm.runtime import map_text_slices, materialize, text_or_empty
from sojourn.operators.joins import join_lookup

WINDOW_WORDS = 50

# Minimum anchor length as a fraction of the window. Shorter anchors would often match by chance.
_ANCHOR_SHARE = 0.16

# The text hash distinguishes rows with the same doc_id.
_ROW_KEYS = ["doc_id", "text_hash"]
_PASSAGE_SCHEMA = (
    "doc_id long, text_hash int, anchor long, fingerprint long, start int, end int"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: int, end: int>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_words, n_removed, text, removed)`` for every row. ``text`` is the remaining
    words joined by single spaces, and ``removed`` lists the removed word index ranges. Windows are
    matched against the original input.

    Null text has zero words, and text shorter than a window keeps all its words. Duplicates within
    a document, or across rows with the same id, are retained. Rows with a null id are excluded from
    matching. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    texts_with_id = texts.filter(isnotnull("doc_id"))
    passages = materialize(
        map_text_slices(
            texts_with_id,
            lambda rows: _extract_anchored_passages(rows, window),
            _PASSAGE_SCHEMA,
        )
    )
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(
            _has_multiple_values("doc_id").alias("shared"),
            _has_multiple_values("fingerprint").alias("diverges"),
        )
        .filter("shared")
    )
    candidates = materialize(
        _with_first_doc_id(materialize(join_lookup(passages, shared_anchors, "anchor")))
    )
    is_duplicate = col("doc_id") > col("origin")

    unresolved_texts = _with_spans(
        texts_with_id, candidates.filter(~is_duplicate & col("diverges")), "inner"
    )
    windows = materialize(
        map_text_slices(
            unresolved_texts,
            lambda rows: _extract_windows(rows, window),
            _PASSAGE_SCHEMA,
        )
    )
    all_candidates = candidates.unionByName(
        _with_first_doc_id(windows), allowMissingColumns=True
    )
    return map_text_slices(
        _with_spans(texts, all_candidates.filter(is_duplicate), "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _with_first_doc_id(passages: DataFrame) -> DataFrame:
    """Add ``origin``, the minimum id among documents containing the same passage."""
    join_keys = ["anchor", "fingerprint"]
    return join_lookup(
        passages,
        passages.groupBy(join_keys).agg(F.min("doc_id").alias("origin")),
        join_keys,
    )


def _with_spans(texts: DataFrame, passages: DataFrame, how: str) -> DataFrame:
    """Add each text's passages as a ``spans`` array, whose size is bounded by the word count."""
    spans = passages.groupBy(_ROW_KEYS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    # Force a sort-merge join: arrays use far more memory than the planner's size estimate suggests.
    return texts.join(materialize(spans).hint("merge"), _ROW_KEYS, how)


def _fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of word ranges using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _extract_anchored_passages(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    hashes = words.hashes()
    symbol_hashes, anchor_indices = window_anchors(
        hashes, window, round(_ANCHOR_SHARE * window)
    )
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = expand_ranges(words.offsets[:-1], window_counts)

    # A window with no symbol (e.g. inside a long run) is its own passage and its own anchor.
    symbols = np.where(
        anchor_indices[window_starts] < 0,
        -1 - window_starts,
        anchor_indices[window_starts],
    )
    bounds = run_bounds(symbols, lengths_to_parent_indices(window_counts))
    starts = window_starts[bounds[:-1]]
    ends = window_starts[bounds[1:] - 1] + window
    fingerprints = _fingerprints(hashes, starts, ends)
    anchors = fingerprints.copy()
    is_anchored = anchor_indices[starts] >= 0
    anchors[is_anchored] = symbol_hashes[anchor_indices[starts[is_anchored]]]
    return _build_passage_batch(rows, words, anchors, fingerprints, starts, ends)


def _extract_windows(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return every window within each row's spans, with two independent fingerprints."""
    words = Words.of(rows["text"])
    span_starts, span_ends = _spans_to_word_ranges(rows, words)
    starts = np.flatnonzero(
        _coverage_mask(span_starts, span_ends - window + 1, len(words.starts))
    )
    hashes = words.hashes()
    keys = (
        _fingerprints(word_hashes, starts, starts + window)
        for word_hashes in (hashes, mix64(hashes))
    )
    return _build_passage_batch(rows, words, *keys, starts, starts + window)


def _build_passage_batch(
    rows: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``_PASSAGE_SCHEMA`` batch, merging overlapping duplicates (e.g. in periodic text)."""
    order = np.argsort(fingerprints, kind="stable")
    anchors, fingerprints, starts, ends = (
        x[order] for x in (anchors, fingerprints, starts, ends)
    )
    overlap_groups = np.cumsum(starts >= np.roll(ends, 1))
    bounds = run_bounds(anchors, fingerprints, overlap_groups)
    text_order = np.argsort(starts[bounds[:-1]])
    first_indices = bounds[:-1][text_order]
    last_indices = bounds[1:][text_order] - 1
    row_indices = np.searchsorted(words.offsets, starts[first_indices], "right") - 1
    return pa.record_batch(
        {
            **{name: rows[name].take(row_indices) for name in _ROW_KEYS},
            "anchor": anchors[first_indices].view(np.int64),
            "fingerprint": fingerprints[first_indices].view(np.int64),
            "start": (starts[first_indices] - words.offsets[row_indices]).astype(
                np.int32
            ),
            "end": (ends[last_indices] - words.offsets[row_indices]).astype(np.int32),
        }
    )


def _spans_to_word_ranges(
    rows: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert row-relative spans to batch-relative word index ranges."""
    spans = rows["spans"].flatten()
    row_offsets = np.repeat(
        words.offsets[:-1], rows["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        spans.field("start").to_numpy() + row_offsets,
        spans.field("end").to_numpy() + row_offsets,
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    row_indices = lengths_to_parent_indices(words.counts)
    is_removed = _coverage_mask(*_spans_to_word_ranges(rows, words), len(row_indices))
    bounds = run_bounds(is_removed, row_indices)
    starts, ends = (
        endpoints[is_removed[bounds[:-1]]] for endpoints in (bounds[:-1], bounds[1:])
    )
    row_offsets = words.offsets[row_indices[starts]]
    removed_spans = pa.StructArray.from_arrays(
        [(endpoints - row_offsets).astype(np.int32) for endpoints in (starts, ends)],
        ["start", "end"],
    )

    # Keep each retained word's bytes. Unless it is last in its row, reuse the next byte as a space.
    data = words.data.copy()
    keep_mask = ~is_space(words.data)
    keep_mask[
        expand_ranges(words.starts[starts], words.ends[ends - 1] - words.starts[starts])
    ] = False
    retained_indices = np.flatnonzero(~is_removed)
    non_final_indices = retained_indices[:-1][
        row_indices[retained_indices[:-1]] == row_indices[retained_indices[1:]]
    ]
    data[words.ends[non_final_indices]], keep_mask[words.ends[non_final_indices]] = (
        0x20,
        True,
    )
    sizes = np.where(is_removed, 0, words.ends - words.starts)
    sizes[non_final_indices] += 1
    offsets = pa.py_buffer(lengths_to_offsets(sizes)[words.offsets].astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(row_indices[is_removed], minlength=len(rows)),
            "text": pa.StringArray.from_buffers(
                len(rows), offsets, pa.py_buffer(data[keep_mask])
            ),
            "removed": to_list_array(
                removed_spans, np.searchsorted(starts, words.offsets)
            ),
        }
    )
