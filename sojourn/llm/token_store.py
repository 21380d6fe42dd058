"""On-disk token id storage with one zstandard frame per document for single-read random access.

Short documents compress poorly on their own, so all frames share a dictionary trained on
serialised id arrays. A store is a folder containing:

- ``dictionary-<sha256>.zdict``;
- ``shards/*.zst``: frames of 2- or 4-byte little-endian ids, in ascending ``doc_id`` order;
- ``index/``: Parquet rows with ``doc_id``, ``start`` (global token offset), ``n_tokens``, and the
  frame's ``file``, ``offset``, ``length`` and ``dictionary_hash``;
- ``manifest.json``: written last as a commit marker; the store is invalid without it.

Each task attempt writes a uniquely named shard, and only shards referenced by the index, which
Spark commits, belong to the store. Failed or retried tasks therefore cannot corrupt it.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64
from tokenizers import Tokenizer

from sojourn.errors import SojournError
from sojourn.llm.arrays import (
    blocks,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    run_bounds,
    slice_by_bytes,
    replace_invalid_utf8,
)
from sojourn.llm.phrases import flat_map_phrases
from sojourn.llm.runtime import (
    broadcast_if_small,
    prepare_python_tasks,
    materialize,
    materialize_and_count,
    text_or_empty,
)
from sojourn.operators.ordering import running_total
from sojourn.sources.files import Location

# Maximum number of short documents, sampled by hash, used to train the dictionary.
_SAMPLE_ROWS = 2000
_SHORT_TEXT_BYTES = 8192
_DICTIONARY_BYTES = 64 << 10

_BLOCK_BYTES = 8 << 20
_PHRASE_CACHE_BYTES = 32 << 20
_PHRASES_PER_CALL = 256
_TOKENS_PER_READ = 1 << 20

_IDS_TYPE = pa.list_(pa.int32())
_FRAME_SCHEMA = "doc_id long, shard int, start long, n_tokens long, file string, offset long, length long"


class CorruptStoreError(SojournError):
    """Raised when a store's dictionary does not match the one used to compress its frames."""


class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer that caches phrases and adds no special tokens.

    Only plain byte-level tokenizers support per-phrase encoding; others encode the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_phrase = _is_plain_byte_level(json.loads(tokenizer_json))
        self.phrases = pa.array([], pa.string())
        self.ids = pa.array([], _IDS_TYPE)
        # Byte-level tokens represent each byte as one character.
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self.token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def encode(self, texts: pa.ChunkedArray) -> pa.ListArray:
        if self.by_phrase:
            return flat_map_phrases(texts, self._recall)
        batches = (
            replace_invalid_utf8(chunk[row_slice])
            for chunk in texts.chunks
            for row_slice in slice_by_bytes(chunk)
        )
        id_lists = [
            pa.array(self._ids(batch.to_pylist()), _IDS_TYPE) for batch in batches
        ]
        return pa.chunked_array(id_lists, _IDS_TYPE).combine_chunks()

    def _ids(self, inputs: list, **options: bool) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [encoding.ids for encoding in encodings]

    def _tokenize(self, phrases: pa.Array) -> pa.ListArray:
        """Encode phrases in batches, then split the ids by phrase using byte offsets."""
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(phrases), _PHRASES_PER_CALL):
            batch = phrases[start : start + _PHRASES_PER_CALL].to_pylist()
            id_batches.append(
                np.array(self._ids([batch], is_pretokenized=True)[0], np.int32)
            )
        ids = np.concatenate(id_batches)
        byte_offsets = lengths_to_offsets(pc.binary_length(phrases).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), byte_offsets),
        )

    def _recall(self, phrases: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self.phrases, phrases).fill_null(-1).to_numpy()
        cache_indices = np.full(len(phrases), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = phrases.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.phrases) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self.ids, self._tokenize(cache_misses)])
        if (
            ids.nbytes + self.phrases.nbytes + cache_misses.nbytes
            <= _PHRASE_CACHE_BYTES
        ):
            self.phrases, self.ids = pa.concat_arrays([self.phrases, cache_misses]), ids
        return ids.take(cache_indices)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and config["model"].get("type") == "BPE"
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, so its phrase cache is reused across tasks."""
    return Encoder(tokenizer_json)


@dataclass(frozen=True)
class Manifest:
    id_type: str
    end_id: int
    dictionary_hash: str
    tokenizer_hash: str

    @property
    def dictionary_file(self) -> str:
        return f"dictionary-{self.dictionary_hash}.zdict"


def _serialise_ids(ids: pa.ListArray, id_type: str, end_id: int) -> list[np.ndarray]:
    offsets = ids.offsets.to_numpy()
    terminated_ids = np.insert(
        ids.values.to_numpy().astype(id_type), offsets[1:], end_id
    )
    return [
        terminated_ids[start:end]
        for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
    ]


def _sample_texts(texts: DataFrame) -> pa.ChunkedArray:
    row_hash = xxhash64("doc_id", "text")
    stride = max(1, texts.count() // _SAMPLE_ROWS)
    short_texts = texts.filter(
        (row_hash % stride == 0) & (octet_length("text") <= _SHORT_TEXT_BYTES)
    )
    return (
        short_texts.distinct().orderBy(row_hash).limit(_SAMPLE_ROWS).toArrow()["text"]
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: use the samples as a raw content dictionary.
        return b"".join(samples)[-_DICTIONARY_BYTES:].rjust(8, b"\0")


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    shards: int | None = None,
) -> "TokenStore":
    """Encode each full text, append ``end_id``, and write the ids to a new store in ``folder``.

    ``folder`` must be on a file system accessible to both Spark and PyArrow. ``shards`` defaults to
    one shard per shuffle partition.

    Null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with the
    same id are all stored, ordered by text hash. Other columns are ignored. Empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    root = Location(spark, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    prepare_python_tasks(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder = _get_encoder(tokenizer_json)
    id_type = "<u2" if max(end_id + 1, len(encoder.token_bytes)) <= 1 << 16 else "<u4"
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    samples = _serialise_ids(encoder.encode(_sample_texts(texts)), id_type, end_id)
    dictionary = _train_dictionary([ids.tobytes() for ids in samples])
    manifest = Manifest(
        id_type, end_id, _sha256(dictionary), _sha256(tokenizer_json.encode())
    )
    (root / manifest.dictionary_file).publish_bytes(dictionary)
    (root / "shards").make_folder()

    broadcast_tokenizer_json = spark.sparkContext.broadcast(tokenizer_json)
    uri = root.uri()
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned_texts = texts.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    frames = partitioned_texts.sortWithinPartitions(*sort_keys).mapInArrow(
        lambda batches: _write_shard(
            batches,
            _get_encoder(broadcast_tokenizer_json.value),
            manifest,
            dictionary,
            uri,
        ),
        _FRAME_SCHEMA,
    )
    index = _with_global_offsets(materialize(frames))
    index.withColumn("dictionary_hash", lit(manifest.dictionary_hash)).write.parquet(
        (root / "index").path
    )
    (root / "manifest.json").publish_text(json.dumps(asdict(manifest)))
    return TokenStore(spark, folder)


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    manifest: Manifest,
    dictionary: bytes,
    uri: str,
) -> Iterator[pa.RecordBatch]:
    block_iter = blocks(batches, _BLOCK_BYTES)
    if (first_block := next(block_iter, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    shard_path = f"shards/{shard_id:07}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    fs, root = FileSystem.from_uri(uri)
    token_offset = 0
    with fs.open_output_stream(f"{root}/{shard_path}", compression=None) as file:
        for block in chain([first_block], block_iter):
            id_arrays = _serialise_ids(
                encoder.encode(block["text"]), manifest.id_type, manifest.end_id
            )
            frames = list(map(compressor.compress, id_arrays))
            token_counts, frame_lengths = (
                np.fromiter(map(len, buffers), np.int64)
                for buffers in (id_arrays, frames)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].combine_chunks(),
                    "shard": np.full(len(block), shard_id, np.int32),
                    "start": token_offset + lengths_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                    "file": pa.repeat(shard_path, len(block)),
                    "offset": file.tell() + lengths_to_offsets(frame_lengths)[:-1],
                    "length": frame_lengths,
                }
            )
            file.write(b"".join(frames))
            token_offset += token_counts.sum()


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative token offset to a corpus-wide offset."""
    shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    running_totals, num_shards = materialize_and_count(
        running_total(shard_totals, [], "shard", col("own"), "through")
    )
    global_start = col("start") + col("through") - col("own")
    return frames.join(broadcast_if_small(running_totals, num_shards), "shard").select(
        "doc_id", global_start.alias("start"), "n_tokens", "file", "offset", "length"
    )


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.parquet(
            (Location(self.spark, self.folder) / "index").path
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for all documents, or for the given ``index()`` rows.

        Only the requested frames are fetched, and adjacent frames are coalesced into one read.
        """
        prepare_python_tasks(self.spark)
        root = Location(self.spark, self.folder)
        manifest = Manifest(**json.loads((root / "manifest.json").read_text()))
        dictionary = (root / manifest.dictionary_file).read_bytes()
        uri = root.uri()
        if _sha256(dictionary) != manifest.dictionary_hash:
            raise CorruptStoreError(
                f"the dictionary in {self.folder} does not match its hash"
            )
        return (self.index() if entries is None else entries).mapInArrow(
            lambda batches: _read_frames(batches, manifest, dictionary, uri),
            "doc_id long, start long, ids array<int>",
        )


def _read_frames(
    batches: Iterable[pa.RecordBatch], manifest: Manifest, dictionary: bytes, uri: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    fs, root = FileSystem.from_uri(uri)
    for entries in _batch_contiguous_entries(batches):
        if entries["dictionary_hash"].unique().to_pylist() != [
            manifest.dictionary_hash
        ]:
            raise CorruptStoreError("these index rows belong to another dictionary")
        offsets = lengths_to_offsets(entries["length"].to_numpy()).tolist()
        with fs.open_input_file(f"{root}/{entries['file'][0]}") as file:
            compressed = file.read_at(offsets[-1], entries["offset"][0].as_py())
        buffers = [
            decompressor.decompress(compressed[start:end])
            for start, end in pairwise(offsets)
        ]
        ids = np.frombuffer(b"".join(buffers), manifest.id_type)
        id_lists = to_list_array(
            ids.astype(np.int32),
            lengths_to_offsets(list(map(len, buffers))) // ids.itemsize,
        )
        yield entries.select(["doc_id", "start"]).append_column("ids", id_lists)


def _batch_contiguous_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of index rows with contiguous frames and a bounded token count."""
    for batch in batches:
        skipped_bytes = (
            batch["offset"].to_numpy()
            - lengths_to_offsets(batch["length"].to_numpy())[:-1]
        )
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        for start, end in pairwise(run_bounds(file_ids, skipped_bytes)):
            run = batch[start:end]
            for row_slice in slice_by_size(
                run["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                yield run[row_slice]
