"""Exact edit-distance self-join within groups, some of which may be very large.

If two texts are at most k edits apart and one is split into k + 1 segments, the other contains one
of those segments unchanged at nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB
2011). After removing that segment, the remainders are still at most k edits apart. Oversized
buckets are therefore split recursively by shared segment until every bucket is small enough for
pairwise comparison. Neither the texts nor the candidate sets are truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join, union_by_name
from firmlake.storage.scratch import Snapshot, materialize

# A bucket is compared pairwise once that takes no more than this many comparisons per row.
COMPARISONS_PER_ROW = 128


def close_pairs(
    texts: DataFrame, max_distance: int, comparisons_per_row: int = COMPARISONS_PER_ROW
) -> DataFrame:
    """Return (scope, text_a, text_b, distance) for each same-scope pair within ``max_distance``.

    ``texts`` must contain distinct, non-null (scope, text) rows. In the result ``text_a < text_b``,
    and the Levenshtein distance counts insertions, deletions and substitutions of code points.
    """
    # Each text appears twice: as the shorter side of a pair, which is split into segments, and as
    # the longer side, which probes for them. ``gaps`` lists a probe's allowed length differences.
    rows = texts.select(
        "scope",
        "text",
        F.xxhash64("scope").alias("bucket"),
        F.col("text").alias("rest"),
        F.explode(F.array(F.lit(None), F.lit(list(range(max_distance + 1))))).alias(
            "gaps"
        ),
    )
    matches = []
    while True:
        flagged = Snapshot(
            _flag_oversized_buckets(rows, max_distance, comparisons_per_row),
            F.col("crowded"),
        )
        matches.append(_compare(flagged.rows.filter("NOT crowded"), max_distance))
        if not flagged.count:
            return union_by_name(matches).distinct()
        # Repartition because a bucket's rows were stored together and splitting multiplies them.
        oversized = _strip_common_affixes(flagged.rows.filter("crowded")).repartition(
            "bucket", "text"
        )
        rows = _split_buckets(oversized, max_distance)


def _flag_oversized_buckets(
    rows: DataFrame, max_distance: int, comparisons_per_row: int
) -> DataFrame:
    """Flag rows in buckets that need splitting. Drop buckets with only a text and its own probe."""
    comparisons = F.count("gaps") * F.count_if(F.col("gaps").isNull())
    is_splittable = F.bool_or(
        F.col("gaps").isNull() & (F.length("rest") > max_distance)
    )
    buckets = rows.groupBy("bucket").agg(
        (comparisons > 1).alias("shared"),
        (is_splittable & (comparisons > F.count("*") * comparisons_per_row)).alias(
            "crowded"
        ),
    )
    return lookup_join(
        rows, buckets.filter("shared").drop("shared"), ["bucket"], "inner"
    )


def _compare(rows: DataFrame, max_distance: int) -> DataFrame:
    shorter = rows.filter("gaps IS NULL").selectExpr(
        "scope", "bucket", "text AS shorter"
    )
    longer = rows.filter("gaps IS NOT NULL").selectExpr(
        "scope", "bucket", "text AS longer"
    )
    length_diff = F.length("longer") - F.length("shorter")
    return (
        shorter.join(longer, ["scope", "bucket"])
        .filter(
            length_diff.between(1, max_distance)
            | ((length_diff == 0) & (F.col("shorter") < F.col("longer")))
        )
        .select(
            "scope",
            F.least("shorter", "longer").alias("text_a"),
            F.greatest("shorter", "longer").alias("text_b"),
            F.levenshtein("shorter", "longer", max_distance).alias("distance"),
        )
        .filter("distance > 0")
    )


def _strip_common_affixes(rows: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, whose segments cannot split the bucket."""
    reversed_rest = F.reverse("rest")
    bucket_stats = rows.groupBy("bucket").agg(
        F.min(F.length("rest")).alias("shortest"),
        _common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        _common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)).alias("tail"),
    )
    # Materialize so Spark sees how few oversized buckets there are and avoids shuffling by bucket.
    affix_lengths = materialize(
        bucket_stats.selectExpr(
            "bucket", "head", "least(head + tail, shortest) AS n_shared"
        )
    )
    stripped = F.expr("substr(rest, head + 1, length(rest) - n_shared)")
    return lookup_join(rows, affix_lengths, ["bucket"], "inner").withColumn(
        "rest", stripped
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.array_position(F.array_append(char_matches, False), False)
    return F.least(first_mismatch - 1, F.length(left)).cast("int")


def _split_buckets(rows: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into one new bucket per segment that it contains or probes for."""
    n_segments = max_distance + 1
    # Some unchanged segment has at most ``segment`` edits before it and the remaining edits after.
    alignments = [
        F.named_struct(*map(F.lit, ("gap", gap, "segment", segment, "shift", shift)))
        for gap in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_distance - segment
    ]
    shorter_length = F.length("rest") - F.col("gap")
    start = F.floor(shorter_length * F.col("segment") / n_segments) + F.col("shift")
    end = F.floor(shorter_length * (F.col("segment") + 1) / n_segments) + F.col("shift")
    segment_text = F.substr("rest", start + 1, end - start)
    return (
        rows.select("*", F.inline(F.array(alignments)))
        .filter("if(gaps IS NULL, gap = 0 AND shift = 0, array_contains(gaps, gap))")
        .filter((shorter_length >= 0) & (start >= 0) & (end <= F.length("rest")))
        .select(
            "scope",
            "text",
            F.xxhash64("bucket", shorter_length, "segment", segment_text).alias(
                "bucket"
            ),
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
            F.when(F.col("gaps").isNotNull(), F.array("gap")).alias("gaps"),
        )
    )
