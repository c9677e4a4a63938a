"""Train the classifier for uncertain PII spans and apply it to documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.pii.boosting import BoostedTrees
from firmlake.llm.pii.candidates import FEATURES, KINDS, candidates_sql
from firmlake.llm.pii.examples import generate_synthetic_annotations
from firmlake.llm.pii.expressions import let, prefix_scan
from firmlake.llm.tables import select_id_and_text, store
from firmlake.llm.training import find_min_cost_threshold

MAX_TRAINING_ROWS = 50_000
N_SYNTHETIC_EXAMPLES = 12_000
FALSE_NEGATIVE_COST = 2.0
N_TREES = 30
_MAX_DEPTH = 5
_LEARNING_RATE = 0.4
_SPAN_FIELDS = ("kind", "start", "end", "certain", "score")
_KIND_RANK = f"array_position(array({', '.join(map(repr, KINDS))}), s.kind)"


@dataclass(frozen=True)
class Detector:
    """A trained span classifier and the per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train(
    annotated_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
    n_trees: int = N_TREES,
) -> Detector:
    """Train a detector on (text, spans) rows.

    ``spans`` lists the ground-truth (kind, start, end); null is treated as empty. A candidate is
    positive if its intersection over union with a ground-truth span of the same kind is at least
    0.9. Spark counts positives and negatives per feature vector, and at most ``max_rows``
    aggregated rows are collected to the driver.

    The trees are fitted on 75% of the texts. The rest are held out to calibrate per-kind
    thresholds, with a false negative costing ``false_negative_cost`` times a false positive.
    Kinds missing from the calibration set get a threshold of 0.5.
    """
    intersection = "least(s.end, c.end) - greatest(s.start, c.start)"
    union = "greatest(s.end, c.end) - least(s.start, c.start)"
    is_positive = f"exists(spans, s -> s.kind = c.kind AND {intersection} >= 0.9 * ({union})) IS TRUE"
    counts = (
        store(annotated_df.selectExpr("coalesce(text, '') AS text", "spans"))
        .withColumn("calibrates", F.expr("pmod(hash(text), 4) = 0"))
        .withColumn("c", F.explode(F.expr(candidates_sql())))
        .filter("NOT c.certain")
        .groupBy("calibrates", "c.kind", "c.features")
        .agg(F.expr(f"count_if({is_positive}) AS n_true"), F.count("*").alias("n"))
        .orderBy(F.xxhash64("calibrates", "features"))
        .limit(max_rows)
        .collect()
    )
    features = np.array([row.features for row in counts], int).reshape(
        -1, len(FEATURES)
    )
    is_calibration = np.array([row.calibrates for row in counts], bool)
    n_positive = np.array([row.n_true for row in counts], float)
    n_negative = np.array([row.n for row in counts]) - n_positive
    is_train = ~is_calibration
    trees = BoostedTrees.fit(
        features[is_train],
        n_positive[is_train],
        n_negative[is_train],
        n_trees,
        _MAX_DEPTH,
        _LEARNING_RATE,
    )

    probabilities = trees.predict(features)
    thresholds = {}
    for kind in KINDS:
        mask = is_calibration & np.array([row.kind == kind for row in counts], bool)
        thresholds[kind] = find_min_cost_threshold(
            probabilities[mask],
            false_negative_cost * n_positive[mask],
            n_negative[mask],
        )
    return Detector(trees, thresholds)


def default_detector(
    spark: SparkSession, n_examples: int = N_SYNTHETIC_EXAMPLES
) -> Detector:
    """Train a detector on synthetic sentences. The result is deterministic."""
    return train(generate_synthetic_annotations(spark, n_examples))


def detect(documents: DataFrame, detector: Detector) -> DataFrame:
    """Detect and redact PII, returning (doc_id, spans, redacted) for each row.

    ``spans`` lists (kind, start, end, certain, score), sorted in ``KINDS`` order and then by start.
    Offsets are in code points and end-exclusive. Certain matches are always included: email
    addresses, IPv4 addresses, 13 to 19 digits that pass the Luhn check, and a plus sign followed by
    9 to 15 digits. Other candidates are included if they meet their threshold and are not contained
    in another span. In ``redacted``, each group of overlapping spans is replaced by the first
    span's ``[KIND]`` placeholder.

    Null text is treated as empty, and long text is not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    return (
        select_id_and_text(documents)
        .selectExpr("doc_id", "text", f"{_selected_spans_sql(detector)} AS found")
        .selectExpr(
            "doc_id",
            f"{_sort_by_kind_sql('found')} AS spans",
            f"{_redact_sql('found')} AS redacted",
        )
    )


def _selected_spans_sql(detector: Detector) -> str:
    """Build SQL for the spans to redact, sorted by start and then longest first.

    Each span's ``reach`` is the maximum end offset of all preceding spans.
    """
    score = f"if(c.certain, 1D, {detector.trees.sql('c.features')})"
    scored = (
        f"transform({candidates_sql()}, c -> struct(c.start AS start, -c.end AS back, "
        f"NOT c.certain AS judged, -({score}) AS doubt, c.kind AS kind))"
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold:.9f}D"
        for kind, threshold in detector.thresholds.items()
    )
    accepted = f"sort_array(filter({scored}, s -> -s.doubt >= CASE s.kind {threshold_cases} END))"
    running_max_ends = prefix_scan(
        "transform(accepted, s -> -s.back)", "greatest({}, {})"
    )
    spans = (
        "transform(accepted, (s, i) -> struct(s.kind AS kind, s.start AS start, -s.back AS end, "
        "NOT s.judged AS certain, -s.doubt AS score, coalesce(get(reaches, i - 1), 0) AS reach))"
    )
    selected = f"filter({spans}, s -> s.certain OR s.end > s.reach)"
    return let("accepted", accepted, let("reaches", running_max_ends, selected))


def _sort_by_kind_sql(spans: str) -> str:
    fields = ", ".join(f"s.{name} AS {name}" for name in _SPAN_FIELDS)
    ranked = f"transform({spans}, s -> struct({_KIND_RANK}, struct({fields}) AS span))"
    return f"sort_array({ranked}).span"


def _redact_sql(spans: str) -> str:
    """Build SQL that replaces spans with placeholders.

    Slices a character array because ``substring`` would rescan the text for each span.
    """

    def slice_sql(start: str, end: str) -> str:
        return f"array_join(slice(chars, {start} + 1, {end} - {start}), '')"

    prefix_and_placeholder = (
        f"{slice_sql('s.reach', 's.start')} || '[' || upper(s.kind) || ']'"
    )
    segments = (
        f"transform({spans}, s -> if(s.start < s.reach, '', {prefix_and_placeholder}))"
    )
    suffix = slice_sql(f"array_max({spans}.end)", "size(chars)")
    redacted = let(
        "chars", "split(text, '')", f"array_join({segments}, '') || {suffix}"
    )
    return f"if(size({spans}) = 0, text, {redacted})"
