from hashlib import sha256

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from sojourn.llm import queries
from sojourn.llm.exact_dedup import index_texts, open_index
from tests.llm.support import (
    assert_matches_sql,
    corpus,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

ROWS = [
    *((i, random_prose(i % 25, 12)) for i in range(60)),
    *((100 + i, "a group with a third of all rows") for i in range(40)),
    (200, None),
    (201, ""),
    (202, None),
    (203, "Case"),
    (204, "case"),
    (205, "case "),
    (206, "repeated row"),
    (206, "repeated row"),
    (206, "same id, other text"),
    (None, "case"),
    (None, "only without an id"),
    (207, "long " * 200_000),
    (208, "long " * 200_000),
    (209, "long " * 199_999 + "Long "),
]


def brute_force_exact_dedup(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(ids), doc_id == keep_id, digest


def three_bit_hash(text):
    return shiftleft(xxhash64(text), 61)


@pytest.fixture(scope="module", params=[xxhash64, three_bit_hash])
def index(request, spark):
    docs_df = with_conflicting_columns(corpus(spark, ROWS))
    return index_texts(docs_df, bucket_bytes=200_000, text_hash=request.param)


def test_groups_by_exact_bytes_despite_hash_collisions(index):
    assert_same_rows(
        collect_tuples(index.groups()), list(brute_force_exact_dedup(ROWS))
    )


def test_keeps_one_unchanged_row_per_text(index):
    kept_rows = {
        row for row, result in zip(ROWS, brute_force_exact_dedup(ROWS)) if result[3]
    }
    assert index.survivors().columns == index.docs.columns
    expected = {row for row in collect_tuples(index.docs) if row[:2] in kept_rows}
    assert_same_rows(collect_tuples(index.survivors()), list(expected))


def test_find_looks_up_new_documents_by_text(spark, index):
    result_df = index.find(corpus(spark, [(1, "Case"), (2, "never indexed")]))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "keep_id"), [(1, 203), (2, None)]
    )


def test_splits_only_overflowing_buckets_and_preaggregates_hot_key(spark):
    rows = [(i, f"text {min(i, 200):03}") for i in range(300)]
    index = index_texts(corpus(spark, rows), bucket_bytes=25 * 72)
    slots = index.directory.slots.collect()
    assert sorted(slot.slot for slot in slots) == list(range(2**index.directory.depth))
    assert len({slot.local_depth for slot in slots}) > 1
    assert len({slot.bucket for slot in slots if slot.crowded}) == 1
    assert (
        max(
            count
            for _, count in collect_tuples(index.entries.groupBy("bucket").count())
        )
        <= 26
    )
    assert_same_rows(
        collect_tuples(index.groups()), list(brute_force_exact_dedup(rows))
    )


@pytest.mark.parametrize("text_hash", [xxhash64, three_bit_hash])
def test_incremental_update_of_reopened_index_matches_full_build(
    spark, tmp_path, text_hash
):
    old_rows = ROWS[::2]
    new_rows = ROWS[1::2]
    index_dir = str(tmp_path / "index")
    options = {"bucket_bytes": 3_000_000, "text_hash": text_hash}
    index_texts(corpus(spark, old_rows), index_dir, **options)
    base_index = open_index(spark, index_dir, text_hash)
    index = index_texts(corpus(spark, new_rows), earlier=base_index, **options)
    expected = list(brute_force_exact_dedup(ROWS))
    assert_same_rows(collect_tuples(index.groups()), expected[1::2])
    assert_same_rows(collect_tuples(index.find(corpus(spark, old_rows))), expected[::2])
    assert_same_rows(
        collect_tuples(base_index.find(corpus(spark, old_rows))),
        list(brute_force_exact_dedup(old_rows)),
    )


def test_incremental_update_splits_overflowing_buckets(spark):
    rows = [(i, f"text {i:03}") for i in range(300)]
    base_index = index_texts(corpus(spark, rows[:100]), bucket_bytes=25 * 72)
    index = index_texts(
        corpus(spark, rows[100:]), bucket_bytes=25 * 72, earlier=base_index
    )
    old_depths, new_depths = (
        dict(collect_tuples(idx.directory.slots, "slot", "local_depth"))
        for idx in (base_index, index)
    )
    doublings = index.directory.depth - base_index.directory.depth
    assert doublings > 0 and max(new_depths.values()) == index.directory.depth
    assert all(
        depth >= old_depths[slot >> doublings] for slot, depth in new_depths.items()
    )
    assert (
        max(
            count
            for _, count in collect_tuples(index.entries.groupBy("bucket").count())
        )
        <= 26
    )
    assert_same_rows(collect_tuples(index.survivors(), "doc_id", "text"), rows)


def test_opening_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_index(spark, str(tmp_path))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    index = index_texts(corpus(spark, []), str(tmp_path))
    assert index.groups().count() == index.survivors().count() == 0
    assert open_index(spark, str(tmp_path)).survivors().count() == 0


def test_query_matches_reference_sql(spark, sample_extract):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_extract), sample_extract, "exact_dedup"
    )
