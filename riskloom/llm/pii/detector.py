"""Classification of candidate PII spans with gradient-boosted trees, and redaction of the detected spans."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.columns import require_columns
from riskloom.llm.calibration import fit_platt_scaling
from riskloom.llm.expressions import (
    TEXT_KEY,
    let,
    text_key,
    join_findings,
    replace_text,
)
from riskloom.llm.pii.candidates import KINDS, find_candidate_spans, span_features
from riskloom.llm.storage import scratch_tables, stored
from riskloom.sources.workspace import scratch_folder


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings for the PII detector.

    Attributes:
        most_candidates: Maximum number of candidates to fit on, sampled by hash.
        trees: Number of boosted trees.
        depth: Maximum tree depth.
        least_precision: Minimum precision on the held-out candidates. Each kind's threshold is the lowest
            probability, at least 0.5, that achieves it.
    """

    most_candidates: int = 50_000
    trees: int = 12
    depth: int = 6
    least_precision: float = 0.98


@dataclass(frozen=True)
class PiiDetector:
    """Fitted detector: ``trees`` as SQL over the span features, Platt scaling parameters and per-kind ``thresholds``.

    Public methods return every input row. Null and empty texts have no spans, duplicate rows get identical results,
    null ids are supported, and empty input produces empty output.
    """

    trees: list[str]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans``, structs of ``kind, start, end, certain, probability`` sorted by start, kind.

        All ``certain`` spans are included, even where kinds overlap. Others are dropped if an included span covers them.
        """
        require_columns(docs, ["doc_id", "text"], "documents")
        fields = struct("start", "kind", "end", "certain", "probability")
        spans_df = (
            self._selected(docs)
            .groupBy(*TEXT_KEY)
            .agg(array_sort(collect_list(fields)).alias("spans"))
        )
        labelled_spans = transform(
            "spans", lambda span: span.withField("kind", lit(list(KINDS))[span.kind])
        )
        joined_df = docs.select("doc_id", *text_key()).join(
            stored(spans_df, "spans"), TEXT_KEY, "left"
        )
        return joined_df.select(
            "doc_id", coalesce(labelled_spans, array()).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span with a placeholder such as ``<EMAIL>`` and update ``n_chars``, keeping all columns."""
        require_columns(docs, ["doc_id", "text"], "documents")
        outermost = self._selected(docs).filter("end > covered")
        redactions = array_sort(
            collect_list(struct("covered", "start", "end", "kind"))
        ).alias("cuts")
        placeholders = lit([f"<{kind.upper()}>" for kind in KINDS])

        # A character array reaches each span in constant time, whereas ``substring`` would scan from the start.
        def apply_redactions(characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(
                    F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
                )

            segments = transform(
                "cuts",
                lambda span: concat(
                    slice_text(span.covered, span.start), placeholders[span.kind]
                ),
            )
            return concat(
                array_join(segments, ""),
                slice_text(array_max("cuts.end"), size(characters)),
            )

        text = when(
            col("cuts").isNotNull(), let(split("doc.text", ""), apply_redactions)
        )
        return replace_text(
            join_findings(
                docs, stored(outermost.groupBy(*TEXT_KEY).agg(redactions), "cuts")
            ),
            text,
        )

    def _selected(self, docs: DataFrame) -> DataFrame:
        """Return the spans to redact, with ``covered`` set to the maximum end offset of the preceding spans."""
        probability = 1 / (1 + exp(-self.slope * col("margin") - self.intercept))
        scored_df = _with_margin(
            find_candidate_spans(docs).withColumns(span_features()), self.trees
        )
        scored_df = scored_df.withColumn(
            "probability", when(col("certain"), 1.0).otherwise(probability)
        )
        threshold = lit([self.thresholds[kind] for kind in KINDS])[col("kind")]
        sort_keys = [
            "start",
            desc("end"),
            desc("certain"),
            desc("probability"),
            "generator",
        ]
        preceding_window = (
            Window.partitionBy(*TEXT_KEY)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        selected_df = scored_df.filter(col("probability") >= threshold)
        selected_df = selected_df.withColumn(
            "covered", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        return selected_df.filter("certain OR end > covered")


def fit_detector(
    annotated: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> PiiDetector:
    """Train on ``doc_id``, ``text`` and the ground-truth ``spans``, an array of ``kind, start, end`` structs.

    A candidate is positive if it exactly matches a ground-truth span. The trees train on 75% of the texts, and the
    rest calibrate probabilities and thresholds. If either split is empty, only ``certain`` spans are detected.
    """
    require_columns(annotated, ["doc_id", "text", "spans"], "the annotated texts")
    features = span_features()
    labels = (
        annotated.select(*text_key(), inline("spans"))
        .select(*TEXT_KEY, "kind", "start", "end")
        .distinct()
    )
    labels = labels.withColumns(
        {"kind": array_position(lit(list(KINDS)), col("kind")) - 1, "label": lit(1.0)}
    )
    candidates = find_candidate_spans(annotated).join(
        labels, [*TEXT_KEY, "kind", "start", "end"], "left"
    )
    sample = candidates.orderBy(xxhash64(*TEXT_KEY, "generator", "start")).limit(
        settings.most_candidates
    )

    with scratch_tables(annotated.sparkSession) as scratch:
        examples = scratch.keep(sample.fillna({"label": 0.0}).withColumns(features))
        is_held_out = pmod("key_hash", lit(4)) == 0
        train_df = examples.filter(~is_held_out).select(
            array_to_vector(array(*features)).alias("features"), "label"
        )
        trees = (
            [] if train_df.isEmpty() else _fit_trees(train_df, list(features), settings)
        )
        held_out = (
            _with_margin(examples.filter(is_held_out), trees)
            .select("kind", "margin", "label")
            .collect()
        )
    if not trees or not held_out:
        return PiiDetector([], 0.0, 0.0, dict.fromkeys(KINDS, 1.0))

    intercept, slope = fit_platt_scaling(
        [row.label == 1 for row in held_out], [row.margin for row in held_out]
    )
    predictions = [
        (row.kind, 1 / (1 + math.exp(-slope * row.margin - intercept)), row.label)
        for row in held_out
    ]
    thresholds = {
        name: find_threshold_for_precision(
            [pred[1:] for pred in predictions if pred[0] == kind],
            settings.least_precision,
        )
        for kind, name in enumerate(KINDS)
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def find_threshold_for_precision(
    predictions: list[tuple[float, float]], min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision`` on (probability, label) pairs, or 1 if none."""
    ranked = sorted((pred for pred in predictions if pred[0] >= 0.5), reverse=True)
    next_probs = [prob for prob, _ in ranked[1:]] + [0.0]
    cumulative_tp = accumulate(label for _, label in ranked)
    thresholds = [
        max(0.5, (prob + next_prob) / 2)
        for num_selected, ((prob, _), next_prob, tp) in enumerate(
            zip(ranked, next_probs, cumulative_tp), start=1
        )
        if next_prob < prob and tp >= min_precision * num_selected
    ]
    return min(thresholds, default=1.0)


def _with_margin(candidates: DataFrame, trees: list[str]) -> DataFrame:
    # Wrap the sum in a generator so it is computed once instead of being inlined into every filter that uses it.
    margin = sum((expr(tree) for tree in trees), lit(0.0))
    return candidates.withColumn(
        "margin", explode(transform(array(margin), lambda x: x))
    )


def _fit_trees(
    train_df: DataFrame, feature_names: list[str], settings: DetectorSettings
) -> list[str]:
    """Fit a Spark ML GBT classifier and convert each weighted tree to SQL using the nodes of the saved model."""
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=0.4,
        maxBins=64,
        seed=0,
    )
    model = classifier.fit(train_df)
    with scratch_folder(train_df.sparkSession, "trees") as folder:
        model.write().save(folder.path)
        nodes = {
            (row.treeID, row.nodeData.id): row.nodeData
            for row in (folder / "data").read_table().collect()
        }

    def to_sql(tree_id: int, weight: float, node_id: int = 0) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{weight * node.prediction!r}D"
        condition = f"{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {to_sql(tree_id, weight, node.leftChild)}, {to_sql(tree_id, weight, node.rightChild)})"

    return [to_sql(tree_id, weight) for tree_id, weight in enumerate(model.treeWeights)]
