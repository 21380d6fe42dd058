import math

import numpy as np
import pytest

from sojourn.llm import queries
from sojourn.llm.impact_search import (
    ImpactIndex,
    quantize_embeddings,
    top_inner_products,
)
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("spread, width", [(1, 3), (40, 16), (1000, 64), (10**8, 8)])
def test_single_shard_search_matches_brute_force(spread, width):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (500, width))
    ids = rng.permutation(500)
    index = ImpactIndex(ids, vectors)
    for query_id, query in [*zip(ids[:20], vectors), (-1, np.zeros(width, np.int64))]:
        ranked = sorted((-score, vec_id) for vec_id, score in zip(ids, vectors @ query))
        expected = [(vec_id, -score) for score, vec_id in ranked if vec_id != query_id][
            :5
        ]
        assert list(zip(*index.search(query, query_id, 5))) == expected


def test_score_bounds_prune_most_candidates():
    vectors = np.floor(np.random.default_rng(0).normal(0, 32, (2000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(2000), vectors)
    assert all(
        len(index.possible_members(vectors[row], row, 5)) <= 200 for row in range(10)
    )


def test_handles_edge_case_vectors_across_shards_and_blocks(spark):
    valid_rows = [
        *enumerate((np.random.default_rng(1).integers(-8, 8, (40, 3)) / 8).tolist()),
        *((i, [0.5, 0.5, 0.5]) for i in range(40, 60)),
        (60, [0.0, 0.0, 0.0]),
        (61, [4.0]),
        (61, [4.0]),
        (70, [-1 / 1024, 1.0, 1.0, 9.0]),
        (70, [-1 / 1024, 1.0, 1.0, 9.0]),
        (80, []),
    ]
    invalid_rows = [
        (90, None),
        (91, [None]),
        (92, [math.nan]),
        (93, [-math.inf]),
        (94, [3e38]),
    ]
    embeddings_df = make_dataframe(
        spark, [*valid_rows, *invalid_rows, (None, [9.0])], EMBEDDINGS_SCHEMA
    )
    vectors_df = with_conflicting_columns(
        quantize_embeddings(with_conflicting_columns(embeddings_df), 256)
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, 16, 4
    )

    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in {
        key: vector for key, vector in quantized if key % 10 == 0
    }.items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantized
            if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:5], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    vectors_df = quantize_embeddings(
        make_dataframe(spark, [(n, [1.0]) for n in range(count)], EMBEDDINGS_SCHEMA),
        256,
    )
    assert top_inner_products(vectors_df, vectors_df, 5).count() == count * (count - 1)


def test_query_matches_reference_sql(spark, sample_extract):
    assert_matches_sql(
        queries.top_k_search(spark, sample_extract), sample_extract, "top_k_search"
    )
