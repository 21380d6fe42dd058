from itertools import combinations
from unittest import mock

import pytest

from sojourn.llm import near_dedup
from sojourn.llm.runtime import prepare_python_tasks
from tests.support import make_dataframe, collect_tuples


@pytest.mark.parametrize("block_nodes, copies", [(12, 12), (4, 24)])
def test_tiles_cover_each_pair_once_without_extra_diagonal_tiles(
    spark, block_nodes, copies
):
    prepare_python_tasks(spark)
    node_bytes = near_dedup._BLOCK_BYTES // block_nodes
    bucket_rows = [
        (0, 0, node, node_bytes, 0 if node < 4 else node) for node in range(12)
    ]
    members_df = make_dataframe(
        spark, bucket_rows, "band int, leader long, node long, load long, root long"
    )
    nodes_df = make_dataframe(
        spark, [(node, [7] * 32) for node in range(12)], "node long, bands array<long>"
    )
    with mock.patch.object(near_dedup, "_pack", wraps=near_dedup._pack) as pack_spy:
        candidates_df = near_dedup._screen_buckets(
            members_df, nodes_df, near_dedup.SimilarityConfig()
        )
    candidates = collect_tuples(candidates_df, "node", "partners")
    pairs = sorted(
        tuple(sorted((node, other))) for node, others in candidates for other in others
    )
    assert pairs == [pair for pair in combinations(range(12), 2) if pair[1] >= 4]
    assert pack_spy.call_args.args[0].count() == copies
