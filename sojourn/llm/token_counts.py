"""Count tokens without materialising them by running a compiled transducer over chunks in parallel.

Texts are split into short chunks at arbitrary byte boundaries, and all chunks in a batch advance in
lockstep. Each chunk is summarised by a *state map* from entry state to exit state and token count.
State maps compose associatively, so a prefix scan combines them in a logarithmic number of steps.
Throughput is therefore the same for one long text as for many short ones.
"""

import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sojourn.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    replace_invalid_utf8,
)
from sojourn.llm.runtime import make_text_udf, text_or_empty
from sojourn.llm.transducer import PADDING, MergeRules, Transducer

_CHUNK_BYTES = 128
_LOOKBACK_BYTES = 24
_MAX_STATES = 250_000

# Sentinel that replaces the next (chunk, state) key after a text's last chunk.
_END = -1

# Cache the latest transducer per process to reuse compiled transitions across tasks.
_transducers: dict[str, Transducer] = {}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null or
    empty text has 0 tokens. All rows, including duplicates, and all other columns are preserved. An
    existing ``n_tokens`` column is overwritten.
    """
    spark = docs.sparkSession
    digest = hashlib.sha256(Path(model_file).read_bytes()).hexdigest()
    broadcast_rules = spark.sparkContext.broadcast(
        _load_merge_rules(model_file, digest)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            scan_texts(
                _get_transducer(digest, broadcast_rules), replace_invalid_utf8(texts)
            )
        )

    return docs.withColumn(
        "n_tokens", make_text_udf(spark, count_batch_tokens, "long")(text_or_empty())
    )


@cache
def _load_merge_rules(model_file: str, digest: str) -> MergeRules:
    return MergeRules.from_file(model_file)


def _get_transducer(digest: str, broadcast_rules: Broadcast) -> Transducer:
    if digest not in _transducers:
        _transducers.clear()
        _transducers[digest] = Transducer(broadcast_rules.value)
    if len(_transducers[digest].states) > _MAX_STATES:
        _transducers[digest].forget()
    return _transducers[digest]


def scan_texts(
    transducer: Transducer, texts: pa.Array, chunk_size: int = _CHUNK_BYTES
) -> np.ndarray:
    """Return the token count of each text, scanning it in chunks of ``chunk_size`` bytes."""
    data, offsets = get_string_buffers(texts)
    has_text = np.diff(offsets) > 0
    totals = np.zeros(len(texts), np.int64)
    if not has_text.any():
        return totals

    # The model prepends a space to every non-empty text.
    sizes = np.diff(offsets)[has_text] + 1
    chunk_counts = -(-sizes // chunk_size)
    remaining_bytes = np.repeat(sizes, chunk_counts) - chunk_size * expand_ranges(
        0, chunk_counts
    )
    chunks = np.full((len(remaining_bytes), chunk_size), PADDING, np.uint8)
    chunks[np.arange(chunk_size) < remaining_bytes[:, None]] = np.insert(
        data, offsets[:-1][has_text], 0x20
    )

    predicted_states = _guess_entry_states(transducer, chunks)
    predicted_states[lengths_to_offsets(chunk_counts)[:-1]] = transducer.NEUTRAL
    totals[has_text] = _count_chunk_tokens(
        transducer, chunks, predicted_states, chunk_counts
    )
    return totals


def _chunk_state_key(chunk_ids: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return chunk_ids << 32 | states


def _guess_entry_states(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict entry states by scanning each previous chunk's tail, from its last space if any."""
    lookback = np.roll(chunks[:, -_LOOKBACK_BYTES:], 1, axis=0)
    positions = np.arange(lookback.shape[1])
    lookback[
        positions < ((lookback == 0x20) * positions).max(axis=1, keepdims=True)
    ] = PADDING
    return transducer.run(lookback, np.full(len(chunks), transducer.NEUTRAL))[0]


def _count_chunk_tokens(
    transducer: Transducer,
    chunks: np.ndarray,
    predicted_states: np.ndarray,
    chunk_counts: np.ndarray,
) -> np.ndarray:
    """Build a state map per chunk and compose the maps to get each text's token count.

    Each map starts with only its predicted entry state, which is almost always correct. The
    previous chunk's exit states are added until the maps connect. In a long run such as ``aaaa``,
    this would fix only one chunk per iteration, so a confirmed state is also tried on all of the
    text's chunks that had the same prediction.
    """
    offsets = lengths_to_offsets(chunk_counts)
    row_indices = lengths_to_parent_indices(chunk_counts)
    pending_keys = _chunk_state_key(np.arange(len(chunks)), predicted_states)
    transitions = np.empty((3, 0), np.int64)
    start_keys = pending_keys[offsets[:-1]]
    while True:
        chunk_ids, states = np.divmod(pending_keys, 1 << 32)
        exit_states, counts = transducer.run(chunks[chunk_ids], states)
        next_keys = np.where(
            chunk_ids + 1 == offsets[row_indices[chunk_ids] + 1],
            _END,
            _chunk_state_key(chunk_ids + 1, exit_states),
        )
        transitions = np.hstack((transitions, (pending_keys, next_keys, counts)))
        frontier_keys, totals = _compose_state_maps(
            *transitions[:, np.argsort(transitions[0])], start_keys
        )
        if (frontier_keys == _END).all():
            return totals

        chunk_ids, states = np.divmod(frontier_keys[row_indices], 1 << 32)
        retry_chunk_ids = np.flatnonzero(
            (frontier_keys[row_indices] != _END)
            & (predicted_states == predicted_states[chunk_ids])
        )
        candidate_keys = np.concatenate(
            (
                next_keys[next_keys != _END],
                _chunk_state_key(retry_chunk_ids, states[retry_chunk_ids]),
            )
        )
        pending_keys = np.setdiff1d(candidate_keys, transitions[0])


def _compose_state_maps(
    keys: np.ndarray, next_keys: np.ndarray, counts: np.ndarray, start_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first unmapped key reached from each start key and the token count up to it.

    Uses a Hillis-Steele scan: after ``k`` steps, each entry represents ``2 ** k`` composed maps.
    """
    next_indices = np.searchsorted(keys, next_keys)
    has_next = keys.take(next_indices, mode="clip") == next_keys
    last_indices = np.where(has_next, next_indices, np.arange(len(keys)))
    prefix_counts = counts * has_next
    while (last_indices[last_indices] != last_indices).any():
        last_indices, prefix_counts = (
            last_indices[last_indices],
            prefix_counts + prefix_counts[last_indices],
        )
    start_indices = np.searchsorted(keys, start_keys)
    return (
        next_keys[last_indices[start_indices]],
        prefix_counts[start_indices] + counts[last_indices[start_indices]],
    )
