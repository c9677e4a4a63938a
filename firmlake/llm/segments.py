"""Index segments and probe substrings for an edit-distance similarity join.

Each text is split evenly into ``max_edits + 1`` segments. If two texts are within ``max_edits``,
some segment of the shorter one is unedited and has no more edits on either side than there are
segments on that side. This bounds its shift relative to both the start and end of the longer text.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import store
from firmlake.operators.joins import lookup_join, union_by_name, semi_join, anti_join


class Probe(NamedTuple):
    """A lookup of segment ``part``, offset by ``shift``, of a text shorter by ``surplus``."""

    surplus: int
    part: int
    shift: int


def build_index_probes(max_edits: int) -> list[Probe]:
    return [Probe(0, part, 0) for part in range(max_edits + 1)]


def build_probes(max_edits: int) -> list[Probe]:
    """Return all probes for texts shorter by 0 to ``max_edits``, including the index probes."""
    probes = []
    for length_diff, part in product(range(max_edits + 1), repeat=2):
        parts_after = max_edits - part
        shifts = range(
            max(-part, length_diff - parts_after),
            min(part, length_diff + parts_after) + 1,
        )
        probes += [Probe(length_diff, part, shift) for shift in shifts]
    return probes


def explode_probes(
    rows: DataFrame, text_col: str, probes: list[Probe], max_edits: int
) -> DataFrame:
    """Explode ``text_col`` into one row per probe, adding (own, sought_length, start, size, key).

    Using rows instead of columns for the probes keeps the generated code small enough to compile.
    """
    probe_structs = ", ".join(f"struct{tuple(probe)}" for probe in probes)
    start, end = (
        f"sought_length * {part} DIV {max_edits + 1}" for part in ("part", "(part + 1)")
    )
    # Slicing by code point scans from the start of the text. For ASCII, byte slicing is equivalent.
    substring_sql = (
        f"if(length = octet_length({text_col}), substring(binary({text_col}), start + 1, size), "
        f"binary(substring({text_col}, start + 1, size)))"
    )
    return (
        rows.withColumn("length", F.length(text_col))
        .selectExpr(
            "*", f"inline(array({probe_structs})) AS ({', '.join(Probe._fields)})"
        )
        .selectExpr(
            "*", "surplus = 0 AND shift = 0 AS own", "length - surplus AS sought_length"
        )
        .selectExpr(
            "*", f"int({start} + shift) AS start", f"int({end} - {start}) AS size"
        )
        .withColumn("key", F.expr(f"xxhash64(sought_length, part, {substring_sql})"))
    )


def split_crowded(entries: DataFrame, max_edits: int, limit: int) -> DataFrame:
    """Split buckets larger than ``limit`` in materialized (bucket, indexed, node, line) entries.

    Lines from the same template share whole segments, so comparing all pairs would take quadratic
    time. Removing the shared segment and the common prefix and suffix preserves their edit
    distance, so the remainder is indexed and probed again until the buckets are small enough or
    the text is too short to split. Pairs within ``max_edits`` are never separated.
    """
    skewed_buckets = store(
        _count_bucket_entries(entries).filter(F.col("n") > limit).select("bucket")
    )
    if skewed_buckets.isEmpty():
        return entries
    results = [anti_join(entries, skewed_buckets)]
    skewed = semi_join(entries, skewed_buckets).withColumn("rest", F.col("line"))
    pending = store(
        _explode_and_remove_segments(skewed, max_edits)
        .filter("key = bucket")
        .select(skewed.columns)
    )
    while not pending.isEmpty():
        stripped = _strip_common_affixes(pending)
        can_split = F.col("shortest") > max_edits
        children = store(
            _explode_and_remove_segments(stripped.filter(can_split), max_edits)
            .filter("sought_length = shortest")
            .withColumn("bucket", F.xxhash64("bucket", "key"))
            .withColumn("indexed", F.expr("indexed AND own"))
            .select(skewed.columns)
            .distinct()
        )
        with_counts = lookup_join(
            children, store(_count_bucket_entries(children)), ["bucket"], "inner"
        )
        results += [
            stripped.filter(~can_split),
            with_counts.filter(F.col("n") <= limit),
        ]
        pending = store(with_counts.filter(F.col("n") > limit).drop("n"))
    return union_by_name(rows.select(entries.columns) for rows in results)


def _count_bucket_entries(entries: DataFrame) -> DataFrame:
    """Return (bucket, n) for buckets with multiple entries, at least one of them indexed."""
    counts = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.max("indexed").alias("any")
    )
    return counts.filter("n > 1 AND any").drop("any")


def _explode_and_remove_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode ``rest`` into one keyed row per probe and remove the probed substring from it."""
    remainder = F.expr("left(rest, start) || substring(rest, start + size + 1)")
    return explode_probes(
        entries, "rest", build_probes(max_edits), max_edits
    ).withColumn("rest", remainder)


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest`` and add ``shortest``.

    ``shortest`` is the minimum remaining length, which is that of the bucket's indexed entries.
    The common prefix of a set of strings is the common prefix of its lexicographic min and max.
    """

    def prefix_length_sql(text_expr: str) -> str:
        min_chars, max_chars = (
            f"split({agg}({text_expr}), '')" for agg in ("min", "max")
        )
        matches = f"zip_with({min_chars}, {max_chars}, (a, b) -> a <=> b)"
        return f"array_position({matches} || array(false), false) - 1"

    affix_lengths = entries.groupBy("bucket").agg(
        F.expr(f"int(least({prefix_length_sql('rest')}, min(length(rest)))) AS front"),
        F.expr(f"int({prefix_length_sql('reverse(rest)')}) AS back"),
        F.expr("min(length(rest)) AS shortest"),
    )
    n_stripped = "least(front + back, shortest)"
    return lookup_join(entries, affix_lengths, ["bucket"], "inner").withColumns(
        {
            "rest": F.expr(f"substring(rest, front + 1, length(rest) - {n_stripped})"),
            "shortest": F.expr(f"shortest - {n_stripped}"),
        }
    )
