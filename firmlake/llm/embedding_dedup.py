"""Near-duplicate detection by cosine similarity, using an inverted multi-index.

Exact duplicates are merged first. Each distinct vector is indexed in its primary cell and probes
its nearest cells, where it is compared exactly with the vectors indexed there. The probe count is
tuned to the target recall: first on synthetic neighbours exactly at the threshold (the worst case),
then on the true neighbours of sampled queries, found by brute force over all rows.

Each vector dimension gets its own index and recall measurement. Vectors with a rare dimension share
a single cell instead, so they are compared exhaustively.

A large cluster of near duplicates would make the search quadratic. Its dense core is treated as a
clique: links between members are derived from counts, and members are compared only with vectors
outside the clique.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.blocks import flatten_list_array, to_list_array
from firmlake.llm.cliques import MAX_CLIQUES, NO_CLIQUE, Cliques
from firmlake.llm.multi_index import MultiIndex
from firmlake.llm.tables import store
from firmlake.llm.tiles import label_components, map_tiles, with_roots
from firmlake.operators.joins import lookup_join, union_by_name

log = logging.getLogger(__name__)

MIN_COSINE = 0.95
_SAMPLE_ROWS_PER_CODE = 8
_CALIBRATION_PAIRS = 4096
_ROWS_AT_ONCE = 512
_RARE_LENGTH_ROWS = 1024


@dataclass(frozen=True)
class IndexOptions:
    """Tuning options for the multi-index.

    The index is fitted on at most ``sample_rows`` vectors, and recall is measured with at most
    ``recall_queries`` of them against all rows. The grid scales with the table so that a cell holds
    about ``cell_size`` vectors. ``tile_size`` limits each unit of work and does not affect results.
    """

    target_recall: float = 0.98
    sample_rows: int = 32_768
    recall_queries: int = 1024
    cell_size: int = 64
    tile_size: int = 1024


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) input row.

    Two rows are linked if the search finds the pair and its double-precision cosine similarity is
    at least ``min_cosine``. ``n_links`` is the row's link count, ``component_id`` is the minimum id
    in its connected component, and ``kept`` flags rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    vectors = _prepare_vectors(embeddings)
    distinct_df = store(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    assigned_df = _assign_cells_and_cliques(
        distinct_df.drop("least_id"), min_cosine, options
    )
    verified_edges = map_tiles(
        _build_bucket_entries(assigned_df),
        F.lit(1),
        options.tile_size,
        partial(_verify_tiles, min_cosine=min_cosine),
        "src long, dst long, n_found long",
        probes="is_guest",
    )
    edges = store(verified_edges.unionByName(_build_clique_edges(assigned_df)))
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_found").alias("n_found")
    )
    components = with_roots(distinct_df.drop("vector"), edges.select("src", "dst"))
    component_ids = components.groupBy("root").agg(F.min("least_id").alias("name"))
    vector_results = (
        lookup_join(components, component_ids, ["root"], nulls_match=True)
        .join(degrees, "node", "left")
        .join(distinct_df.select("node", "vector"), "node")
    )
    return (
        lookup_join(vectors, vector_results, ["vector"])
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_found, 0) AS n_links",
            "coalesce(name, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector), nulling invalid or zero vectors. Float arrays are not upcast."""
    vector = F.col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    return embeddings.select(F.col("vec_id").cast("long"), valid_vector.alias("vector"))


def _assign_cells_and_cliques(
    distinct_df: DataFrame, min_cosine: float, options: IndexOptions
) -> DataFrame:
    """Add ``cells`` and ``clique`` columns, numbered independently for each vector dimension."""
    dim_col = F.size("vector")
    dim_counts = distinct_df.groupBy(dim_col.alias("length")).count().collect()
    max_count = max((n_rows for _, n_rows in dim_counts), default=0)
    modal_dim = min(
        (dim for dim, n_rows in dim_counts if n_rows == max_count), default=None
    )
    indexed_dims = {
        dim: n
        for dim, n in sorted(dim_counts)
        if dim == modal_dim or n > _RARE_LENGTH_ROWS
    }
    dfs = [
        _fit_index_and_assign(
            distinct_df.filter(dim_col == dim), n_rows, min_cosine, options
        )
        for dim, n_rows in indexed_dims.items()
    ]
    if len(indexed_dims) < len(dim_counts) or not dfs:
        rare_df = distinct_df.filter(~dim_col.isin(list(indexed_dims)))
        dfs.append(
            rare_df.withColumns({"cells": F.lit([0]), "clique": F.lit(NO_CLIQUE)})
        )
    return union_by_name(dfs)


def _fit_index_and_assign(
    distinct_df: DataFrame, n_rows: int, min_cosine: float, options: IndexOptions
) -> DataFrame:
    """Index equal-length vectors, assigning a ``clique`` and enough ``cells`` for target recall."""
    sample_table = (
        distinct_df.orderBy(F.xxhash64("vector")).limit(options.sample_rows).toArrow()
    )
    sample = _to_unit_vectors(sample_table["vector"].combine_chunks())
    cliques = Cliques.find(sample, min_cosine)
    # Use one point per clique, or it would attract many centroids and leave other cells oversized.
    train_vectors = np.vstack(
        [sample[cliques.of(sample) == NO_CLIQUE], cliques.centres]
    )
    n_codes = math.isqrt(n_rows // options.cell_size)
    index = MultiIndex.fit(
        train_vectors, max(1, min(n_codes, len(train_vectors) // _SAMPLE_ROWS_PER_CODE))
    )

    queries = sample[: options.recall_queries]
    query_nodes = sample_table["node"].to_numpy()[: options.recall_queries]
    query_groups = _compute_group_ids(query_nodes, cliques.of(queries))
    n_probes = estimate_probes_for_recall(
        index, train_vectors, min_cosine, options.target_recall
    )
    while True:
        assigned_df = store(
            _with_index_assignments(distinct_df, index, cliques, n_probes)
        )
        query_cells = index.nearest_cells(queries, n_probes)
        n_true, n_recalled = _count_recalled_edges(
            assigned_df, query_groups, queries, query_cells, min_cosine
        )
        log.info(
            "%d of %d cells reach %d of %d links",
            n_probes,
            index.n_cells,
            n_recalled,
            n_true,
        )
        if n_recalled >= options.target_recall * n_true or n_probes == index.n_cells:
            return assigned_df
        n_probes = min(2 * n_probes, index.n_cells)


def _build_bucket_entries(assigned_df: DataFrame) -> DataFrame:
    """Assign vectors to comparison buckets as (bucket, indexed, is_guest, node, copies, vector, cells).

    A cell has one bucket per clique indexed in it, plus one for its remaining vectors. A vector
    probing the cell is a probe (``is_guest``) in each of these buckets except its own clique's.
    """
    cell_key_template = "shiftleft(bigint(size(vector)), 32) + {}"
    cliques_by_cell = store(
        assigned_df.filter(F.col("clique") != NO_CLIQUE)
        .groupBy(F.expr(cell_key_template.format("cells[0]")).alias("place"))
        .agg(F.collect_set("clique").alias("resident"))
    )
    probes = assigned_df.select("*", F.posexplode("cells").alias("visit", "cell"))
    return (
        lookup_join(
            probes.withColumn("place", F.expr(cell_key_template.format("cell"))),
            cliques_by_cell,
            ["place"],
        )
        .withColumn(
            "hosts",
            F.expr(f"explode(array_append(nvl(resident, array()), {NO_CLIQUE}))"),
        )
        .withColumn("indexed", F.expr("visit = 0 AND hosts = clique"))
        .withColumn("is_guest", F.expr(f"hosts = {NO_CLIQUE} OR hosts != clique"))
        .filter("indexed OR is_guest")
        .selectExpr(
            f"place * {MAX_CLIQUES + 1} + hosts AS bucket",
            "indexed",
            "is_guest",
            "node",
            "copies",
            "vector",
            "if(indexed, cells, slice(cells, 1, 1)) AS cells",
        )
    )


def _build_clique_edges(assigned_df: DataFrame) -> DataFrame:
    """Return (src, dst, n_found) edges from each clique member to the clique's minimum node.

    ``n_found`` is the total row count of the other members.
    """
    clique_key = ["length", "clique"]
    members = assigned_df.filter(F.col("clique") != NO_CLIQUE).withColumn(
        "length", F.size("vector")
    )
    totals = members.groupBy(clique_key).agg(
        F.min("node").alias("dst"), F.sum("copies").alias("n")
    )
    return lookup_join(members, F.broadcast(totals), clique_key, "inner").selectExpr(
        "node AS src", "dst", "n - copies AS n_found"
    )


def estimate_probes_for_recall(
    index: MultiIndex, sample: np.ndarray, min_cosine: float, target_recall: float
) -> int:
    """Estimate the minimum probe count that reaches ``target_recall``.

    Unit vectors from ``sample`` are paired with random neighbours at exactly ``min_cosine``.
    """
    rng = np.random.default_rng(0)
    queries = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
    noise = rng.standard_normal(queries.shape)
    orthogonal = _l2_normalize_rows(
        noise - queries * (noise * queries).sum(axis=1, keepdims=True)
    )
    neighbours = min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal
    n_probes = 1
    while n_probes < index.n_cells:
        n_probes = min(2 * n_probes, index.n_cells)
        query_cells, neighbour_cells = (
            index.nearest_cells(side, n_probes) for side in (queries, neighbours)
        )
        hits = (query_cells == neighbour_cells[:, :1]) | (
            neighbour_cells == query_cells[:, :1]
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            return int(np.argmax(recalls >= target_recall)) + 1
    return n_probes


def _with_index_assignments(
    distinct_df: DataFrame, index: MultiIndex, cliques: Cliques, n_probes: int
) -> DataFrame:
    def assign_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors)
        nearest = index.nearest_cells(unit_vectors, n_probes)
        cells = to_list_array(
            nearest.ravel().astype(np.int32), np.arange(0, nearest.size + 1, n_probes)
        )
        clique_ids = pa.array(cliques.of(unit_vectors), pa.int32())
        return pa.StructArray.from_arrays([cells, clique_ids], ["cells", "clique"])

    assignment = F.arrow_udf(assign_vectors, "cells array<int>, clique int")("vector")
    return distinct_df.withColumn("place", assignment).select(
        *distinct_df.columns, "place.*"
    )


def _compute_group_ids(nodes: np.ndarray, clique_ids: np.ndarray) -> np.ndarray:
    """Return group ids that are shared within a clique and unique for every other vector."""
    return np.where(clique_ids == NO_CLIQUE, nodes, -1 - clique_ids)


def _count_recalled_edges(
    assigned_df: DataFrame,
    query_groups: np.ndarray,
    queries: np.ndarray,
    cells: np.ndarray,
    min_cosine: float,
) -> tuple[int, int]:
    """Return the queries' ground-truth edge count and how many of those edges the index recalls.

    Edges within a clique are excluded because they are always found and would mask other misses.
    """

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                is_edge = _to_unit_vectors(rows["vector"]) @ queries.T >= min_cosine
                group_ids = _compute_group_ids(
                    rows["node"].to_numpy(), rows["clique"].to_numpy()
                )
                is_edge &= group_ids[:, None] != query_groups
                probes = rows["cells"].flatten().to_numpy().reshape(len(rows), -1)
                is_candidate = (
                    _probed_cell_mask(cells[:, 0], probes)
                    | _probed_cell_mask(probes[:, 0], cells).T
                )
                yield pa.record_batch(
                    {
                        "n_true": [is_edge.sum()],
                        "n_met": [(is_edge & is_candidate).sum()],
                    }
                )

    return (
        assigned_df.mapInArrow(count_edges, "n_true long, n_met long")
        .groupBy()
        .sum()
        .first()
    )


def _probed_cell_mask(primary_cells: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return a boolean matrix where [i, j] is true if ``probes[i]`` contains ``primary_cells[j]``."""
    cells, inverse = np.unique(primary_cells, return_inverse=True)
    ranks = np.searchsorted(cells, probes).clip(max=len(cells) - 1)
    rows, cols = np.nonzero(cells[ranks] == probes)
    is_probed = np.zeros((len(probes), len(cells)), bool)
    is_probed[rows, ranks[rows, cols]] = True
    return is_probed[:, inverse]


def _verify_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    """Verify candidate pairs and return (src, dst, n_found) for each entry with a match.

    ``dst`` is the entry's component root within the tile, and ``n_found`` counts its matching rows.
    Two vectors that probe each other's primary cells are compared twice, so only the probe from the
    smaller node id is counted.
    """
    nodes, copies, is_indexed, is_probe = (
        np.asarray(tiles[name]) for name in ("node", "copies", "indexed", "probing")
    )
    values, value_offsets = flatten_list_array(tiles["vector"])
    cells, cell_offsets = flatten_list_array(tiles["cells"])
    n_found = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for start, stop in pairwise(bounds.tolist()):
        indexed_rows, probe_rows = (
            start + np.flatnonzero(mask[start:stop]) for mask in (is_indexed, is_probe)
        )
        if not len(indexed_rows) or not len(probe_rows):
            continue
        tile_values = values[value_offsets[start] : value_offsets[stop]]
        unit_vectors = _l2_normalize_rows(tile_values.reshape(stop - start, -1))
        is_edge = (
            unit_vectors[indexed_rows - start] @ unit_vectors[probe_rows - start].T
            >= min_cosine
        )
        n_probes = cell_offsets[indexed_rows[0] + 1] - cell_offsets[indexed_rows[0]]
        reverse_probes = cells[cell_offsets[indexed_rows, None] + np.arange(n_probes)]
        is_mutual = _probed_cell_mask(cells[cell_offsets[probe_rows]], reverse_probes)
        is_edge &= ~is_mutual | (nodes[probe_rows] < nodes[indexed_rows, None])
        if is_edge.any():
            n_found[indexed_rows] += is_edge @ copies[probe_rows]
            n_found[probe_rows] += copies[indexed_rows] @ is_edge
            indexed_pos, probe_pos = np.nonzero(is_edge)
            endpoints = indexed_rows[indexed_pos] - start, probe_rows[probe_pos] - start
            roots[start:stop] = start + label_components(stop - start, *endpoints)
    matched_rows = np.flatnonzero(n_found)
    return pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "n_found": n_found}
    ).take(matched_rows)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix of unit vectors."""
    return _l2_normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _l2_normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling them first so the squares cannot overflow."""
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    scaled = rows.astype(np.float64) / np.where(max_abs, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)
