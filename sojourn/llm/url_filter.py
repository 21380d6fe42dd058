"""Classify URLs as allowed or blocked using rules, with gradient-boosted trees as a fallback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.functions.text import ascii_lower
from sojourn.llm.runtime import quoted, materialize, materialize_with_totals
from sojourn.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 50_000

# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
_PRIOR_WEIGHT = 10
_FOLDS = 4

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    return urls.withColumns(
        {"url": url, "host": ascii_lower(host), "path": path, "query": query}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``(name, verdict)``; ties prefer longer hosts, then block."""
    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    matches = [
        when(rule.fits(), struct(lit(rule.name), lit(rule.verdict)))
        for rule in reversed(ranked)
    ]
    return coalesce(*matches, lit(None)).cast("struct<name: string, verdict: string>")


def _suffixes() -> dict[str, Column]:
    """Return the host and path components that are target-encoded as model features."""
    return {
        "top_level": substring_index("host", ".", -1),
        "domain": substring_index("host", ".", -2),
        "extension": regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1),
        "folder": regexp_extract("path", r"\A/([^/]*)/", 1),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character.

    The sum of ``count * log2(count)`` is accumulated in one pass over the sorted characters.
    """

    def count_log_count(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def accumulate(acc: Column, char: Column) -> Column:
        run_length = when(acc["last"] == char, acc["run"]).otherwise(0)
        total = (
            acc["total"] + count_log_count(run_length + 1) - count_log_count(run_length)
        )
        return struct(
            char.alias("last"), (run_length + 1).alias("run"), total.alias("total")
        )

    initial = struct(
        lit("").alias("last"), lit(0).alias("run"), lit(0.0).alias("total")
    )
    total = aggregate(sort_array(split(text, "")), initial, accumulate)["total"]
    length = greatest(F.length(text), lit(1))
    return log2(length) - total / length


def lexical_features() -> dict[str, Column]:
    """Return lexical features of the ``url``, ``host``, ``path`` and ``query`` columns."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / greatest(F.length(column), lit(1))

    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": count_matches("query", r"[^&]+"),
        "escapes": count_matches("url", r"%[0-9A-Fa-f]{2}"),
    }


def _fold_id() -> Column:
    return pmod(F.hash("url"), lit(_FOLDS))


def _target_encode_suffix(labelled: DataFrame, name: str, prior: float) -> DataFrame:
    """Compute each suffix's out-of-fold block rate for every fold.

    This keeps a URL's own label out of its features and prevents target leakage from rare suffixes.
    """
    rates = [
        (count_if((_fold_id() != fold) & col("blocked")) + _PRIOR_WEIGHT * prior)
        / (count_if(_fold_id() != fold) + _PRIOR_WEIGHT)
        for fold in range(_FOLDS)
    ]
    grouped = labelled.groupBy(_suffixes()[name].alias(name))
    return materialize(grouped.agg(array(*rates).alias(f"{name}_rates")))


def _with_features(
    urls: DataFrame, encodings: dict[str, DataFrame], prior: float
) -> DataFrame:
    urls = urls.withColumns(_suffixes())
    for name, encoding in encodings.items():
        urls = join_lookup(urls, encoding, name, "left")
    rates = [
        coalesce(col(f"{name}_rates")[_fold_id()], lit(prior)) for name in encodings
    ]
    values = [value.cast("double") for value in (*lexical_features().values(), *rates)]
    return urls.withColumn("features", array_to_vector(array(*values)))


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier (``trees``) and its suffix target encodings (``records``).

    If the training data lacks either class, the model only holds the overall block rate ``prior``.
    """

    prior: float
    records: dict[str, DataFrame]
    trees: GBTClassificationModel | None

    def with_risk(self, urls: DataFrame) -> DataFrame:
        if self.trees is None:
            return urls.withColumn("risk", lit(self.prior))
        scored = self.trees.transform(_with_features(urls, self.records, self.prior))
        return scored.withColumn("risk", vector_to_array(col("probability"))[1])


def weak_labels(
    pages: DataFrame, rules: Sequence[Rule], unsafe_words: Sequence[str]
) -> DataFrame:
    """Generate weak ``(url, blocked)`` labels for an unlabelled crawl.

    A URL takes the verdict of its matching rule. Without one, it is blocked if its host contains
    one of the lower-case ``unsafe_words``. All other URLs are labelled as allowed; without these
    negative examples, the model would generalise from one blocked section of a top-level domain
    to all of it.
    """
    host_words = split("host", "[^a-z]+")
    is_unsafe = arrays_overlap(
        host_words, lit(list(unsafe_words)).cast("array<string>")
    )
    blocked = coalesce(_longest_matching_rule(rules)["verdict"] == BLOCK, is_unsafe)
    return _with_url_parts(pages.select("url")).select("url", blocked.alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Fit a URL classifier on ``(url, blocked)`` rows, dropping duplicates and rows with nulls.

    Target encodings use all rows. The trees are trained on at most ``max_rows``, sampled by URL
    hash. With a single class, the model always predicts it; with no labels, it allows every URL.
    """
    labelled, totals = materialize_with_totals(
        _with_url_parts(labelled.select("url", "blocked").dropna().distinct()),
        prior=zeroifnull(avg(col("blocked").cast("double"))),
    )
    prior = totals["prior"]
    if prior in (0, 1):
        return UrlModel(prior, {}, None)
    encodings = {
        name: _target_encode_suffix(labelled, name, prior) for name in _suffixes()
    }
    sort_keys = (xxhash64("url"), "url", "blocked")
    sample = _with_features(
        labelled.orderBy(*sort_keys).limit(max_rows), encodings, prior
    )

    # Tree split points depend on row order, so sort the bounded sample deterministically.
    ordered = sample.repartition(1).sortWithinPartitions(*sort_keys)
    training = materialize(
        ordered.select("features", col("blocked").cast("double").alias("label"))
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(prior, encodings, classifier.fit(training))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, max_risk: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and model ``risk`` to rows with a ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lower-cased,
    and the path continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is
    blocked when its risk exceeds ``max_risk``.

    Returns one row per input row, including duplicates. Existing columns with the same names as
    the added ones are replaced.
    """
    packed = pages.select("url", struct(*map(quoted, pages.columns)).alias("page"))
    model_verdict = when(col("risk") > max_risk, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("ruling.name"),
        "verdict": coalesce("ruling.verdict", model_verdict),
        "risk": col("risk"),
    }
    input_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in new_cols
    }
    scored = model.with_risk(_with_url_parts(packed)).withColumn(
        "ruling", _longest_matching_rule(rules)
    )
    return scored.select(
        *(column.alias(name) for name, column in (input_cols | new_cols).items())
    )
