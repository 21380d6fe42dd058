"""Run the corpus operators with production parameters on a directory of Parquet tables."""

import hashlib
import os
import zlib
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from sojourn.errors import ConfigurationError
from sojourn.llm.byte_bpe import ByteBpe
from sojourn.llm.exact_dedup import index_texts
from sojourn.llm.impact_search import quantize_embeddings, top_inner_products
from sojourn.llm.mixing import Mix, plan_mix
from sojourn.llm.near_dedup import near_duplicate_classes
from sojourn.llm.quality import QualityModel, fit_quality_model
from sojourn.llm.substring_dedup import remove_duplicate_substrings
from sojourn.llm.token_counts import count_tokens
from sojourn.llm.token_store import write_token_store
from sojourn.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    weak_labels,
)
from sojourn.runtime import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 4096

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Keywords for common blocklist categories.
UNSAFE_HOST_WORDS = (
    "adult",
    "betting",
    "casino",
    "malware",
    "phishing",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Resolve a vocabulary file's path using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids_digest(
    hash_func: Callable[[memoryview], int | str], return_type: str
) -> Column:
    """Hash each row's ``ids``, serialized as little-endian unsigned 32-bit integers."""

    def hash_ids(id_lists: pa.Array) -> pa.Array:
        ids = memoryview(id_lists.values.to_numpy().astype("<u4"))
        return pa.array(
            [
                hash_func(ids[start:end])
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ]
        )

    return arrow_udf(hash_ids, return_type)("ids")


def _is_held_out() -> Column:
    """Flag a 20% holdout set by hashing ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def plan_default_mix(docs: DataFrame) -> Mix:
    """Plan a ``SOURCE_WEIGHTS`` mix targeting the corpus word count, capped at three epochs."""
    return plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3)


def _load_default_bpe() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))


def round_trip_bpe(docs: DataFrame, word_cache: pa.Table | None = None) -> DataFrame:
    """Return each document's BPE ``ids``, with digests of the ids and of the decoded bytes."""
    bpe = _load_default_bpe()
    return bpe.encode(docs, word_cache).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _ids_digest(lambda ids: hashlib.sha256(ids).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids")), 256).alias("decoded_sha256"),
        "ids",
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    store = write_token_store(docs, tokenizer_path, scratch_folder(spark), end_id=0)
    return store.read().select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        _ids_digest(zlib.crc32, "long").alias("ids_crc32"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_quality_model(docs, data_dir).scores(docs)
    predicted = col("accepted").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).decisions()


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. With no ground truth, the tree model is trained on weak labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(weak_labels(pages, URL_RULES, UNSAFE_HOST_WORDS))
    return classify_urls(pages, URL_RULES, model).drop("url")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return index_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).groups()


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for every vector whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and text digests."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_bpe(docs, _load_default_bpe().common_words(docs)).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over ``TOKEN_LIMIT``."""
    docs = read_table(spark, data_dir, "documents")
    model_path = tokenizer_file("piece_bpe_32k.model")
    return count_tokens(docs, model_path).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
