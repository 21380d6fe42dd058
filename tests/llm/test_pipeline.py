from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from sojourn.llm.runtime import materialize
from tests.llm.support import corpus, random_prose, with_conflicting_columns
from tests.support import make_dataframe, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"

CLEAN_ROWS = [(i, random_prose(i, 60 + i), "abc"[i % 3]) for i in range(60)]
# Synthetic spam documents.
SPAM_ROWS = [(100 + i, f"BUY{i}!! " * 50, "a") for i in range(12)]
EDGE_CASE_ROWS = [
    (200, CLEAN_ROWS[0][1], "a"),
    (201, f"{CLEAN_ROWS[1][1]} appended", "b"),
    CLEAN_ROWS[2],
    (202, None, None),
    (203, "", "c"),
    (204, random_prose(99, 100_000), None),
    (None, random_prose(98, 80), "a"),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (row[0], int(row not in SPAM_ROWS))
        for row in CLEAN_ROWS[::2] + SPAM_ROWS[::2] + EDGE_CASE_ROWS
    ]
    make_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df = with_conflicting_columns(
        corpus(spark, CLEAN_ROWS + SPAM_ROWS + EDGE_CASE_ROWS)
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "quality_classifier", [row[0] for row in SPAM_ROWS]),
        ("quality_classifier", "exact_dedup", [0, 2, 202]),
        ("exact_dedup", "near_dedup", [201]),
    ],
)
def test_filter_stage_drops_expected_rows_and_leaves_others_unchanged(
    outputs, before, stage, dropped
):
    assert outputs[stage][0].asDict().keys() == outputs["input"][0].asDict().keys()
    assert Counter(outputs[stage]) <= Counter(outputs[before])
    dropped_rows = Counter(outputs[before]) - Counter(outputs[stage])
    assert sorted(row.doc_id for row in dropped_rows.elements()) == dropped


def test_mix_upsamples_documents_and_every_copy_is_encoded(outputs):
    mixed_rows = outputs["source_mix"]
    assert set(mixed_rows) <= set(outputs["near_dedup"])
    assert max(Counter(mixed_rows).values()) == 3
    digests = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed_rows
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in outputs["byte_bpe"])
        == digests
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
