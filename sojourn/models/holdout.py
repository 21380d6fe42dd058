"""Hold out the last four weeks of data from training for model evaluation."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from sojourn.runtime import cached, shared_folder
from sojourn.sources.files import Location

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 28


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions, with evaluation scores for the model and a simple baseline."""

    predictions: DataFrame
    scores: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the scores, persist them for ``read_model_scores``, and return the predictions."""
        log.info("%s: %s", model_name, self.scores)
        now = datetime.now(timezone.utc).isoformat()
        record = {"model": model_name, "scored_at": now, "scores": self.scores}
        folder = _scores_folder(self.predictions.sparkSession)
        (folder / f"{uuid.uuid4().hex}.json").publish_text(
            json.dumps(record, default=float)
        )
        return self.predictions


def _scores_folder(spark: SparkSession) -> Location:
    folder = Location(spark, shared_folder(spark)) / "model_scores"
    folder.make_folder()
    return folder


def read_model_scores(spark: SparkSession) -> DataFrame:
    """Read the scores of all reported runs from ``model_scores`` in the session's shared folder."""
    schema = "model string, scored_at timestamp, scores map<string, double>"
    return spark.read.json(_scores_folder(spark).path, schema, pathGlobFilter="*.json")


@contextmanager
def split_by_date(sessions: DataFrame) -> Iterator[DataFrame]:
    """Cache sessions within the context and add ``day``, the offset from the first holdout date."""
    with cached(sessions):
        last_day = sessions.agg(F.max(unix_date("start_date"))).first()[0] or 0
        yield sessions.withColumn(
            "day", unix_date("start_date") - (last_day - HOLDOUT_DAYS + 1)
        )


def in_holdout() -> Column:
    return col("day") >= 0
