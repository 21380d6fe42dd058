"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import struct

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sojourn.statements import load_sql
from tests.support import assert_same_rows, make_dataframe, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key row bucket slot size draw copies count score strength label kept start ids words "
    "node digest position group_size n_tokens shard has.dot"
).split()

# Characters that count as whitespace under some definitions but not others.
RARE_SPACES = [
    chr(code) for code in (0x00, 0x1C, 0x1F, 0x85, 0xA0, 0x2009, 0x200B, 0x2028, 0x3000)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "word",
    "  two  spaces   between \n\n words ",
    "it's they'll DON'T 'quoted' 12345 3.14 a1b2",
    "naïve Straße ÉLAN ﬁn 日本語のテキスト 😀👍🏽 привет",
    "".join(f"a{space}b{space}  c {space} \n" for space in RARE_SPACES),
    "<|endoftext|> in<|endoftext|>side <s></s> <unk> <0x41> ▁marker▁",
    "x" * 700 + " " * 50 + "=" * 333 + "\n" * 9,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_prose(seed, count, vocabulary=5000):
    return " ".join(random_words(seed, count, vocabulary))


def corpus(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def assert_matches_sql(actual_df, folder, query_name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql("sojourn.llm", query_name))
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_tuples(actual_df), expected.fetchall())


def random_texts(seed, count):
    """Generate short texts that exercise tokenizer splitting and merging edge cases."""
    rng = random.Random(seed)
    parts = [
        *"     \n\r\t'.,=-01aeehinrsstTé日😀",
        "the",
        "ing",
        "'ll",
        "    ",
        *RARE_SPACES,
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(count)]


def read_sample_texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def pack_little_endian(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
