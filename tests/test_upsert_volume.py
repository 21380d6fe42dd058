"""Upserts shuffle each payload once, and reads join only rows that a correction may supersede."""

import json

from sojourn.operators import joins
from tests.support import (
    collection,
    replica,
    session,
    settings,
    measure_rows_shuffled_and_written,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_rows_unaffected_by_corrections_are_not_shuffled(spark, warehouse, monkeypatch):
    def make_df(label, *bounds):
        return spark.range(*bounds).selectExpr("id", f"'{label}' AS label")

    table = warehouse.table(
        "totals", "id long, label string", "label", key=["label", "id"]
    )
    table.append(make_df("a", 10).union(make_df("b", 1000)))
    table.correct(make_df("a", 5), {"a": 5}, added=make_df("a", 10, 1000))
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 0)
    with settings(spark, NO_BROADCAST):
        assert measure_rows_shuffled_and_written(spark, table.read().collect)[0] <= 20
    assert table.read().count() == 2000
