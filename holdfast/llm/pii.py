"""Detect and redact personally identifiable information (PII).

Regex patterns generate candidate spans, gradient-boosted trees score them on format and context,
and isotonic regression on a holdout set calibrates the scores into probabilities. A span is
redacted if it is certain (a validated strict match), or if it meets the threshold for its kind and
overlaps no higher-priority span. MLlib fits the model on a bounded sample; inference needs no
shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, flat_map_texts, with_computed_columns
from holdfast.llm.pii_candidates import (
    PII_KINDS,
    TRIGGER_PATTERN,
    Span,
    features,
    find_candidates,
)
from holdfast.llm.pii_examples import SEED
from holdfast.session import checkpoint, new_scratch_path

PII_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, score: double>>"
DEFAULT_THRESHOLD = 0.5

_SPAN_BATCH_SIZE = 4096
_CANDIDATE_SCHEMA = {
    "kind": "string",
    "start": "bigint",
    "end": "bigint",
    "values": "array<double>",
}


@dataclass(frozen=True)
class BoostingConfig:
    """Training and calibration settings for the PII classifier.

    At most ``max_candidates`` candidates are sampled by text hash, and one in ``calibrate_every``
    is held out for calibration. The threshold for each kind is the lowest probability, no less than
    ``min_probability``, at which the holdout set reaches ``min_precision``.
    """

    max_candidates: int = 12_000
    calibrate_every: int = 4
    n_trees: int = 20
    depth: int = 6
    learning_rate: float = 0.3
    min_probability: float = 0.3
    min_precision: float = 0.98
    seed: int = SEED


DEFAULT_BOOSTING_CONFIG = BoostingConfig()


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Gradient-boosted trees as flat node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each feature row, traversing all trees at once."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while (self.lefts[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                <= self.limits[nodes]
            )
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return self.values[nodes].sum(axis=1)


@dataclass(frozen=True, eq=False)
class PiiModel:
    """A tree ensemble with its margin-to-probability calibration curve and per-kind thresholds."""

    trees: TreeEnsemble
    margins: np.ndarray
    probabilities: np.ndarray
    thresholds: Mapping[str, float]

    def scores(self, text: str, spans: Iterable[Span]) -> list[float]:
        """Return each span's calibrated probability, in batches as the span count is unbounded."""
        spans, scores = iter(spans), []
        while rows := [
            features(text, span) for span in islice(spans, _SPAN_BATCH_SIZE)
        ]:
            margins = self.trees.margins(np.array(rows))
            scores += np.interp(margins, self.margins, self.probabilities).tolist()
        return scores


def fit_pii_model(
    annotated: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> PiiModel:
    """Fit a model on ``text`` and annotated ``spans`` (kind, start, end; null kind for non-PII).

    A candidate is positive if it exactly matches an annotated span and negative if it only overlaps
    one. All other candidates are unlabeled and dropped.
    ``pii_examples.generate_synthetic_examples`` produces rows in this format.
    """
    text_hash = F.xxhash64(F.lit(config.seed), "text").alias("key")
    exact_match = "s.kind <=> kind AND s.start = start AND s.end = end"
    sample = checkpoint(
        flat_map_texts(
            annotated,
            _extract_candidate_rows,
            _CANDIDATE_SCHEMA,
            text_hash,
            F.col("spans"),
        )
        .filter("exists(spans, s -> s.start < end AND start < s.end)")
        .withColumn(
            "label", F.expr(f"double(exists(spans, s -> {exact_match}) <=> true)")
        )
        .orderBy("key", "kind", "start", "end", "label")
        .limit(config.max_candidates)
        .select("key", "kind", "label", array_to_vector("values").alias("features"))
    )
    is_holdout = F.pmod("key", config.calibrate_every) == 0
    if sample.select(is_holdout, "label").distinct().count() < 4:
        raise ValueError(
            "Too few annotations: fitting and calibrating need right and wrong spans."
        )
    classifier = GBTClassifier(
        maxIter=config.n_trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=5,
        seed=config.seed,
    ).fit(sample.filter(~is_holdout))
    holdout = classifier.transform(sample.filter(is_holdout)).select(
        "kind", "label", vector_to_array("rawPrediction")[1].alias("margin")
    )
    calibrator = IsotonicRegression(
        featuresCol="margin", predictionCol="probability"
    ).fit(holdout)
    return PiiModel(
        export_trees(annotated.sparkSession, classifier),
        calibrator.boundaries.toArray(),
        calibrator.predictions.toArray(),
        _fit_thresholds(calibrator.transform(holdout), config),
    )


def with_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, with each span's kind, start, end, ``certain`` flag and model ``score``.

    Offsets are code points into the full text, end exclusive. Spans are sorted in ``PII_KINDS``
    order, then by start. Certain spans are always kept, even if they overlap. Other overlaps are
    resolved by highest score, then longest span, then earliest start. Null and empty texts have no
    spans. Rows are scanned independently, including duplicates. An existing ``pii_spans`` column is
    replaced.
    """

    def detect_spans(texts: pa.Array) -> Columns:
        return {"pii_spans": _detect_pii_spans(texts, model)}

    return with_computed_columns(docs, detect_spans, {"pii_spans": PII_SPANS_TYPE})


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans that ``with_pii_spans`` detects in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the tag of the first. Null texts stay null, and all other
    columns are unchanged.
    """
    redacted = with_computed_columns(
        docs, partial(_redact, model=model), {"text": "string"}
    )
    return redacted.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def _detect_pii_spans(texts: pa.Array, model: PiiModel) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, TRIGGER_PATTERN).fill_null(False)
    ):
        text = texts[row].as_py()
        if candidates := find_candidates(text):
            scores = dict(zip(candidates, model.scores(text, candidates)))
            selected = _select_spans(candidates, scores, model.thresholds, len(text))
            spans_by_row[row] = [
                (*span, candidates[span], scores[span]) for span in selected
            ]
    return spans_by_row


def _select_spans(
    is_certain: Mapping[Span, bool],
    scores: Mapping[Span, float],
    thresholds: Mapping[str, float],
    n_chars: int,
) -> list[Span]:
    def priority_key(span: Span) -> tuple:
        return (
            not is_certain[span],
            -scores[span],
            span.start - span.end,
            span.start,
            span.kind,
        )

    covered, selected = np.zeros(n_chars, bool), []
    for span in sorted(scores, key=priority_key):
        meets_threshold = scores[span] >= thresholds.get(span.kind, DEFAULT_THRESHOLD)
        if is_certain[span] or (
            meets_threshold and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _redact(texts: pa.Array, model: PiiModel) -> Columns:
    redacted = []
    for text, spans in zip(texts.to_pylist(), _detect_pii_spans(texts, model)):
        parts, position = [], 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        redacted.append("".join(parts) + text[position:] if spans else text)
    return {"text": redacted}


def _extract_candidate_rows(texts: pa.Array) -> tuple[np.ndarray, Columns]:
    strings = [text or "" for text in texts.to_pylist()]
    candidates = [
        (row, span)
        for row, text in enumerate(strings)
        for span in find_candidates(text)
    ]
    columns = {
        name: [getattr(span, name) for _, span in candidates] for name in Span._fields
    }
    columns["values"] = [features(strings[row], span) for row, span in candidates]
    return np.array([row for row, _ in candidates], np.int64), columns


def export_trees(
    spark: SparkSession, classifier: GBTClassificationModel
) -> TreeEnsemble:
    """Convert an MLlib model to a ``TreeEnsemble`` by saving it and reading back its node table.

    The table is safe to collect because its size is bounded by the number and depth of the trees.
    """
    model_path = new_scratch_path(spark, "trees")
    classifier.save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_index = {(node.treeID, node.id): row for row, node in enumerate(nodes)}
    weights = classifier.treeWeights
    node_table = [
        (
            max(node.split.featureIndex, 0),
            next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            node_index.get((node.treeID, node.leftChild), row),
            node_index.get((node.treeID, node.rightChild), row),
            weights[node.treeID] * node.prediction,
        )
        for row, node in enumerate(nodes)
    ]
    roots = [node_index[tree_id, 0] for tree_id in range(len(weights))]
    return TreeEnsemble(*map(np.array, (roots, *zip(*node_table))))


def _fit_thresholds(calibrated: DataFrame, config: BoostingConfig) -> dict[str, float]:
    """Return the decision threshold for each kind.

    It is the midpoint of the lowest probability that meets ``min_precision`` and the next lower one.
    """
    desc_window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    precision = F.sum(F.sum("label")).over(desc_window) / F.sum(F.count("*")).over(
        desc_window
    )
    next_lower = F.lead("probability", default=config.min_probability).over(desc_window)
    return dict(
        calibrated.filter(F.col("probability") >= config.min_probability)
        .groupBy("kind", "probability")
        .agg(precision.alias("precision"), next_lower.alias("next_lower"))
        .filter(F.col("precision") >= config.min_precision)
        .groupBy("kind")
        .agg(F.expr("min((probability + next_lower) / 2)"))
        .collect()
    )
