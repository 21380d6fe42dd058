"""Byte-level BPE encoding and decoding implemented with Spark higher-order functions.

Python only pre-tokenizes each block of documents into words and dictionary-encodes them. Spark
applies the merges to each distinct word in rank order, then reassembles the documents. Joining
every word to a corpus-wide lookup table would shuffle many times the input size. Instead, common
words are encoded once and broadcast, and each block encodes its remaining words locally.
"""

import base64
import json
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    arrays_zip,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    flatten,
    format_string,
    from_json,
    getbit,
    inline,
    lit,
    map_from_entries,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    zip_with,
)

from sojourn.llm.arrays import (
    blocks,
    get_string_buffers,
    to_list_array,
    run_bounds,
    slice_by_bytes,
)
from sojourn.llm.phrases import flat_map_phrases
from sojourn.llm.runtime import prepare_python_tasks, text_or_empty

_BLOCK_BYTES = 8 << 20
_BLOCK_SCHEMA = (
    "known array<array<int>>, words array<binary>, "
    "docs array<struct<doc_id: long, words: array<int>>>, merges string, sizes string"
)

# Approximate number of documents sampled for common words. The words and ids take at most 52 MB.
_SAMPLE_ROWS = 20_000
_MAX_COMMON_WORDS = 400_000
_COMMON_WORD_BYTES = 24
_COMMON_WORD_TASKS = 6
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})

# Token boundaries (before each byte and after the last) are stored in a 64-bit mask, from bit 1 up.
# A merge is packed as ``rank << 12 | start << 6 | end``, so merges sort in application order.
_SHORT_WORD_BYTES = 61
_CUT_BITS = 6

# Spark map lookups are linear scans, so a large map is hash-bucketed into an array of small maps.
_BUCKETS = 1 << 15

# A substring is looked up only if some token has the same length and prefix.
_PREFIX_BYTES = 4

# Fast path: most phrases are a single word and can skip the split pattern.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"

Lookup = Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _literal(value: list, data_type: str) -> Column:
    """Build a large literal from one JSON string; ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer. Each token is built by merges of ascending rank; the last rank is its id."""

    ranks: dict[bytes, int]

    @classmethod
    @cache
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = map(bytes.split, rank_file)
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def common_words(
        self, docs: DataFrame, max_words: int = _MAX_COMMON_WORDS
    ) -> pa.Table:
        """Return ``(word, ids)`` for up to ``max_words`` short words that are common in ``docs``.

        The words come from a sample, which affects the speed of ``encode`` but never its output.
        """
        sample_df = docs.sample(_SAMPLE_ROWS / max(docs.count(), _SAMPLE_ROWS), seed=0)
        word_batches_df = (
            self._blocks(sample_df, _WORD_IDS_SCHEMA.empty_table(), _BLOCK_BYTES)
            .select(explode("words").alias("word"))
            .filter(F.length("word") <= _COMMON_WORD_BYTES)
            .groupBy("word")
            .count()
            .orderBy(desc("count"), F.length("word"))
            .limit(max_words)
            .withColumn("task", pmod(F.hash("word"), lit(_COMMON_WORD_TASKS)))
            .repartitionById(_COMMON_WORD_TASKS, col("task"))
            .groupBy("task")
            .agg(collect_list("word").alias("words"))
        )
        word_ids = _word_ids(*map(lit, self._tables))
        encoded_df = word_batches_df.select(inline(arrays_zip("words", word_ids)))
        return (
            encoded_df.toDF(*_WORD_IDS_SCHEMA.names)
            .toArrow()
            .cast(_WORD_IDS_SCHEMA)
            .combine_chunks()
        )

    def encode(
        self,
        docs: DataFrame,
        known: pa.Table | None = None,
        block_bytes: int = _BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``(doc_id, ids)`` for every row, matching ``tiktoken`` without special tokens.

        Words in ``known``, the output of ``common_words``, reuse their precomputed token ids.

        Null or empty text produces no token ids. Duplicate rows and rows with a null ``doc_id``
        are preserved, other columns are ignored, and empty input returns no rows.
        """
        blocks_df = self._blocks(
            docs, known or _WORD_IDS_SCHEMA.empty_table(), block_bytes
        )

        def assemble_documents(word_ids: Column) -> Column:
            def encode_document(doc: Column) -> Column:
                ids = transform(doc["words"], lambda word_index: word_ids[word_index])
                return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

            return transform("docs", encode_document)

        new_word_ids = _word_ids(col("merges"), col("sizes"))
        encoded_df = blocks_df.select(
            inline(_let(concat("known", new_word_ids), assemble_documents))
        )
        # Flatten outside the higher-order functions to use codegen and avoid boxing each id.
        return encoded_df.withColumn("ids", flatten("ids"))

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes, which may include partial characters. Fails on an unknown id."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        token_bytes = _literal(tokens_by_id, "array<binary>")
        # array_join only accepts strings, but casts between binary and string preserve all bytes.
        token_strings = token_bytes.cast("array<string>")
        return array_join(
            transform(ids, lambda token_id: token_strings[token_id]), ""
        ).cast("binary")

    def _blocks(self, docs: DataFrame, known: pa.Table, block_bytes: int) -> DataFrame:
        """Return one row per block with its words, its documents and the vocabulary lookup tables.

        As literals, the tables would be copied into every plan description that Spark retains.
        """
        prepare_python_tasks(docs.sparkSession)
        texts_df = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(
            (known, self._tables)
        )
        encode_block = partial(
            _dictionary_encode_words, _split_pattern(), self._joinable
        )
        return texts_df.mapInArrow(
            lambda batches: map(
                partial(encode_block, *broadcast_tables.value),
                blocks(batches, block_bytes),
            ),
            _BLOCK_SCHEMA,
        )

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Boolean matrix marking the byte pairs that are adjacent in at least one token."""
        is_adjacent = np.zeros((256, 256), bool)
        for pair in {pair for token in self.ranks for pair in zip(token, token[1:])}:
            is_adjacent[pair] = True
        return is_adjacent

    @cached_property
    def _tables(self) -> tuple[str, str]:
        """JSON lookup tables: token to packed merge at offset 0, and prefix to candidate lengths."""
        merges, sizes = {}, {}
        for token, rank in self.ranks.items():
            merges[token] = rank << 2 * _CUT_BITS | min(len(token), _SHORT_WORD_BYTES)
            if len(token) >= _PREFIX_BYTES:
                sizes.setdefault(token[:_PREFIX_BYTES], {*range(2, _PREFIX_BYTES)}).add(
                    len(token)
                )
        return _to_bucketed_json(merges), _to_bucketed_json(
            {prefix: sorted(lengths) for prefix, lengths in sizes.items()}
        )


def _to_bucketed_json(table: dict[bytes, int | list[int]]) -> str:
    buckets = [""] * _BUCKETS
    for key, value in table.items():
        entry = json.dumps(
            {"k": base64.b64encode(key).decode(), "v": value}, separators=(",", ":")
        )
        buckets[zlib.crc32(key) % _BUCKETS] += f",{entry}"
    return (
        "["
        + ",".join(f"[{bucket[1:]}]" if bucket else "null" for bucket in buckets)
        + "]"
    )


def _word_ids(merges_json: Column, sizes_json: Column) -> Column:
    """Return the token ids of each word in the array column ``words``."""
    return _with_map(
        merges_json,
        "int",
        lambda lookup_merge: _with_map(
            sizes_json,
            "array<int>",
            lambda lookup_sizes: _encode_words(lookup_merge, lookup_sizes),
        ),
    )


def _with_map(
    bucketed_json: Column, value_type: str, body: Callable[[Lookup], Column]
) -> Column:
    """Parse a bucketed JSON map and pass its lookup function to ``body``.

    Parsing once per block is cheaper than transferring the parsed map.
    """
    schema = f"array<array<struct<k: binary, v: {value_type}>>>"
    buckets = _let(bucketed_json, lambda text: from_json(text, schema))
    return _let(
        transform(buckets, lambda entries: map_from_entries(entries)),
        lambda maps: body(lambda key: maps[crc32(key).bitwiseAND(_BUCKETS - 1)][key]),
    )


def _encode_words(lookup_merge: Lookup, lookup_sizes: Lookup) -> Column:
    def encode_word(word: Column) -> Column:
        short_word_tokens = _merge_short_word(word, lookup_merge, lookup_sizes)
        long_word_tokens = _merge_long_word(word, lookup_merge)
        tokens = when(F.length(word) <= _SHORT_WORD_BYTES, short_word_tokens).otherwise(
            long_word_tokens
        )
        return transform(
            tokens, lambda token: shiftright(lookup_merge(token), 2 * _CUT_BITS)
        )

    return transform("words", encode_word)


def _merge_short_word(
    word: Column, lookup_merge: Lookup, lookup_sizes: Lookup
) -> Column:
    """Tokenize a short word using a bitmask of token boundaries.

    Every substring in the vocabulary is a candidate merge. Candidates are processed by rank, then
    left to right. If both outer boundaries are still set, the merge clears the one between them.
    """
    lengths = range(_SHORT_WORD_BYTES + 2)
    one_based_ranges = _literal(
        [list(range(1, length + 1)) for length in lengths], "array<array<int>>"
    )
    default_sizes = lit(list(range(2, _PREFIX_BYTES)))
    one, two, initial_mask = (lit(value).cast("long") for value in (1, 2, -1))

    def find_merges_at(start: Column) -> Column:
        return transform(
            coalesce(
                lookup_sizes(substring(word, start, _PREFIX_BYTES)), default_sizes
            ),
            lambda size: lookup_merge(substring(word, start, size))
            + start * (1 << _CUT_BITS | 1),
        )

    # A 64-bit shift uses only the low six bits of the distance, so packed offsets need no masking.
    def shift_bits(direction: str, bits: Column, distance: Column) -> Column:
        return call_function(f"shift{direction}", bits, distance)

    def apply_merge(mask: Column, merge: Column) -> Column:
        start, end = shiftright(merge, _CUT_BITS), merge
        endpoint_bits = shift_bits("right", mask, start).bitwiseAND(
            shift_bits("right", mask, end)
        )
        keep_mask = bitwise_not(
            shift_bits("left", one, end) - shift_bits("left", two, start)
        )
        return when(
            endpoint_bits.bitwiseAND(one) == one, mask.bitwiseAND(keep_mask)
        ).otherwise(mask)

    def split_at_offsets(offsets: Column) -> Column:
        return transform(
            one_based_ranges[F.size(offsets) - 1],
            lambda end, start: substring(
                word, offsets[start], offsets[end] - offsets[start]
            ),
        )

    def extract_tokens(mask: Column) -> Column:
        positions = one_based_ranges[F.length(word) + 1]
        return _let(
            F.filter(positions, lambda pos: getbit(mask, pos) == 1), split_at_offsets
        )

    merges = array_compact(
        flatten(transform(one_based_ranges[F.length(word) - 1], find_merges_at))
    )
    return aggregate(sort_array(merges), initial_mask, apply_merge, extract_tokens)


def _merge_long_word(word: Column, lookup_merge: Lookup) -> Column:
    """Tokenize a word of any length, such as a separator line or a repeated letter.

    The state is a string of hex-encoded tokens, and each step merges all occurrences of the
    lowest-rank pair. A trailing space means merging is not finished. The loops are nested so that
    the remaining iterations can be skipped once it is.
    """

    def split_tokens(state: Column) -> Column:
        return split(trim(state), "  ")

    def rank_pair(left: Column, right: Column) -> Column:
        return _let(
            lookup_merge(unhex(concat(left, right))),
            lambda merge: when(
                merge.isNotNull(),
                struct(merge.alias("merge"), left.alias("a"), right.alias("b")),
            ),
        )

    def find_best_pair(tokens: Column) -> Column:
        return array_min(
            zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), rank_pair)
        )

    def merge_best_pair(state: Column) -> Column:
        def apply_merge(pair: Column) -> Column:
            old, new = (
                format_string(fmt, pair.a, pair.b) for fmt in (" %s  %s ", " %s%s ")
            )
            return when(pair.isNull(), rtrim(state)).otherwise(replace(state, old, new))

        return _let(_let(split_tokens(state), find_best_pair), apply_merge)

    def iterate(step: Callable[[Column], Column], initial_state: Column) -> Column:
        iterations = sequence(lit(0), sqrt(F.length(word)).cast("int"))
        return aggregate(
            iterations,
            initial_state,
            lambda state, _: when(state.endswith(" "), step(state)).otherwise(state),
        )

    final_state = iterate(
        lambda state: iterate(merge_best_pair, state),
        regexp_replace(F.hex(word), "..", " $0 "),
    )
    return transform(split_tokens(final_state), lambda hex_token: unhex(hex_token))


def _character_class_ranges(character_class: str) -> str:
    """Expand a character class, as matched by ``tiktoken``, into ranges for use inside ``[...]``."""
    starts = (start for start in range(0, 0x110000, 0x800) if start != 0xD800)
    code_points = (np.arange(start, start + 0x800, dtype="<u4") for start in starts)
    chunks = (chunk.tobytes().decode("utf-32-le") for chunk in code_points)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "sieve",
        pat_str=f"{character_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    matched = "".join(
        bytes(class_filter.encode_ordinary(chunk)).decode() for chunk in chunks
    )
    bounds = run_bounds(
        np.frombuffer(matched.encode("utf-32-le"), "<u4") - np.arange(len(matched))
    )
    return "".join(
        f"{matched[start]}-{matched[end - 1]}" for start, end in pairwise(bounds)
    )


@cache
def _split_pattern() -> re.Pattern:
    """Compile ``phrases.SPLIT_PATTERN`` with its character classes expanded to explicit ranges.

    Regex engines support different Unicode versions, so they would otherwise split text
    differently around letters that only one version defines.
    """
    letter, digit, space = map(_character_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _stable_partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each item's index after a stable partition that puts items with a true mask first."""
    unselected_positions = mask.sum() + np.cumsum(~mask)
    return np.where(mask, np.cumsum(mask), unselected_positions).astype(np.int32) - 1


def _split(phrases: pa.Array, pattern: re.Pattern) -> pa.ListArray:
    is_word = pc.match_substring_regex(phrases, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    single_words = to_list_array(phrases.filter(is_word), np.arange(is_word.sum() + 1))
    split_phrases = map(pattern.findall, phrases.filter(~is_word).to_pylist())
    return pa.concat_arrays(
        [single_words, pa.array(split_phrases, single_words.type)]
    ).take(_stable_partition_positions(is_word))


def _split_at_token_boundaries(
    words: pa.ListArray, joinable: np.ndarray
) -> pa.ListArray:
    """Split words at positions no token can span, keeping them short in scripts without spaces."""
    data, bounds = get_string_buffers(words.values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    subwords = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return to_list_array(
        subwords, np.searchsorted(offsets, bounds[words.offsets.to_numpy()])
    )


def _dictionary_encode_words(
    pattern: re.Pattern,
    joinable: np.ndarray,
    known: pa.Table,
    lookup_tables: tuple[str, str],
    block: pa.Table,
) -> pa.RecordBatch:
    """Return one row with the block's distinct words and each document as indices into them.

    The ``known`` words come first and are stored as token ids; the rest are stored as raw bytes.
    """
    columns = {}

    def to_word_indices(phrases: pa.Array) -> pa.ListArray:
        word_chunks = [
            _split(phrases[chunk], pattern)
            for chunk in (slice(0), *slice_by_bytes(phrases))
        ]
        words = _split_at_token_boundaries(pa.concat_arrays(word_chunks), joinable)
        encoded = words.values.dictionary_encode()
        known_indices = pc.index_in(encoded.dictionary, known["word"])
        is_known = known_indices.is_valid().to_numpy(zero_copy_only=False)
        columns["known"] = known["ids"].take(known_indices.drop_null()).combine_chunks()
        columns["words"] = encoded.dictionary.filter(~is_known)
        return to_list_array(
            _stable_partition_positions(is_known)[encoded.indices.to_numpy()],
            words.offsets,
        )

    word_indices = flat_map_phrases(block["text"], to_word_indices)
    doc_ids = block["doc_id"].combine_chunks()
    columns["docs"] = pa.StructArray.from_arrays(
        [doc_ids, word_indices], ["doc_id", "words"]
    )
    row = {
        name: to_list_array(values, [0, len(values)])
        for name, values in columns.items()
    }
    return pa.record_batch(
        row | {"merges": [lookup_tables[0]], "sizes": [lookup_tables[1]]}
    )
