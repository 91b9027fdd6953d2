"""Near-duplicate embedding detection with random-hyperplane LSH and connected components.

Each hash table buckets the vectors by the signs of a few random projections (Charikar, 2002), and
exact cosine similarities within a bucket are computed in one matrix product. Pairs are never
shuffled: each task emits a match count per vector and one edge to its local component root. Three
optimizations keep large clusters tractable:

- Identical vectors are deduplicated first and carry a copy count.
- A *core* is a dense cluster whose members lie within half the threshold angle of its centroid.
  All members therefore match each other, so they are counted instead of compared pairwise.
- An oversized bucket is split into blocks, and each block pair (a *tile*) is compared separately.

The number of hash tables grows with the data. They are processed a few per pass, so the shuffle
files on disk only ever hold the vector copies for those few tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from reelmarket.llm.arrays import to_list_array, run_offsets
from reelmarket.llm.components import EDGE_SCHEMA, UnionFind, min_per_component
from reelmarket.llm.tasks import (
    Columns,
    bounded_sample,
    collect_as_arrow,
    map_batches,
    map_groups,
    store,
)
from reelmarket.operators.joins import lookup_join

# Target number of unrelated vectors per bucket, used to choose the signature length.
BUCKET_SIZE = 256
MIN_BITS = 6

# Minimum number of sampled vectors needed to form a core. This bounds the number of cores.
MIN_CORE_SAMPLE = 8

_NO_CORE = -1
_ROUNDING_MARGIN = 1e-9
_FIXED_POINT_SCALE = 2.0**18


@dataclass(frozen=True)
class Hyperplanes:
    """Random projections for ``tables`` LSH tables with ``bits`` hyperplanes each."""

    tables: int
    bits: int
    seed: int

    def normals(self, dimension: int) -> np.ndarray:
        """Return the normal vectors, one column per hyperplane, ordered by table."""
        shape = (dimension, self.tables * self.bits)
        return np.rint(
            np.random.default_rng(self.seed).standard_normal(shape) * _FIXED_POINT_SCALE
        )

    def signatures(self, unit_vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature in every table that ``normals`` covers.

        Fixed-point arithmetic makes the dot products exact, so every task computes the same signs
        for a vector regardless of the BLAS library's summation order.
        """
        signs = np.rint(unit_vectors * _FIXED_POINT_SCALE) @ normals > 0
        by_table = signs.reshape(
            len(unit_vectors), normals.shape[1] // self.bits, self.bits
        )
        return by_table @ (1 << np.arange(self.bits))


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    block_size: int = 1024,
    core_sample: int = 2048,
    seed: int = 0,
    tables_per_pass: int = 2,
) -> DataFrame:
    """Match rows of ``vectors(vec_id, embedding, label)`` with cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of direct matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id). Pairs below the threshold never match. A pair exactly at the threshold is found
    with probability ``recall`` at any data size, and more similar pairs with higher probability.
    Cores are detected from a sample of ``core_sample`` vectors. Increasing ``tables_per_pass`` uses
    more disk and fewer jobs without changing the result.

    Only rows with the same label and dimension are compared. A row has no matches if its id, label
    or vector is null, or if the vector is empty, zero or has a null or non-finite element.
    Duplicate rows match each other. Other columns are ignored; empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1."
        )
    if tables_per_pass < 1:
        raise ValueError("A pass needs at least one table.")
    keyed_vectors = _with_digest(vectors)
    valid_vectors = keyed_vectors.filter(col("digest").isNotNull())
    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    planes = Hyperplanes(*choose_lsh_params(max_label_count, threshold, recall), seed)
    sample = collect_as_arrow(
        bounded_sample(valid_vectors, core_sample, "vec_id", "digest").select(
            "embedding"
        )
    )
    centroids = {
        unit_vectors.shape[1]: _find_core_centroids(unit_vectors, threshold)
        for _, unit_vectors in _unit_vectors_by_dimension(sample["embedding"])
    }
    distinct_vectors = store(
        _hash_distinct_vectors(valid_vectors, planes, centroids, threshold)
    )

    def run_pass(first_table: int) -> DataFrame:
        tiles = _assign_tiles(
            distinct_vectors, first_table, tables_per_pass, block_size
        ).repartition("tile")
        compare = partial(_compare_tiles, planes, threshold)
        return store(map_groups(tiles, "tile", compare, f"{EDGE_SCHEMA}, found long"))

    pass_results = map(run_pass, range(0, planes.tables, tables_per_pass))
    matches = reduce(
        DataFrame.unionByName, pass_results, store(_link_core_members(distinct_vectors))
    )
    edges = matches.filter(col("node") != col("target")).select("node", "target")
    results = (
        distinct_vectors.join(
            min_per_component(distinct_vectors, edges, "first_id"), "node", "left"
        )
        .join(
            matches.groupBy("node").agg(F.sum("found").alias("found")), "node", "left"
        )
        .select(
            "digest",
            (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("least", "first_id").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    vector_digests = store(keyed_vectors.select("vec_id", "digest"))
    return lookup_join(vector_digests, store(results), "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def choose_lsh_params(
    vector_count: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of tables and bits per table needed for ``recall`` at the threshold."""
    num_bits = max(MIN_BITS, math.ceil(math.log2(vector_count / BUCKET_SIZE)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)), num_bits


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and a 128-bit ``digest``, which is null for invalid rows."""
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        xxhash64(lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    ]
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
        when(is_valid, struct(*hash_parts)).alias("digest"),
    )


def _unit_vectors_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        values = pc.list_flatten(embeddings.take(rows)).to_numpy()
        matrix = values.astype(np.float64).reshape(-1, dimension)
        # Rescale first so that squaring extreme values cannot overflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _core_cosine_threshold(threshold: float) -> float:
    return math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN


def _find_core_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the sample's dense clusters, densest first."""
    is_neighbour = unit_vectors @ unit_vectors.T >= _core_cosine_threshold(threshold)
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for row in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        members = is_neighbour[row] & unassigned
        if unassigned[row] and members.sum() >= MIN_CORE_SAMPLE:
            vector_sum = unit_vectors[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~members
    return np.reshape(centroids, (-1, unit_vectors.shape[1]))


def _hash_distinct_vectors(
    valid_vectors: DataFrame,
    planes: Hyperplanes,
    centroids: dict[int, np.ndarray],
    threshold: float,
) -> DataFrame:
    """Return one row per distinct vector with its node id, LSH signatures and core id."""
    distinct_vectors = valid_vectors.groupBy("digest", "space", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        signatures = np.empty((len(batch), planes.tables), np.int64)
        core_ids = np.full(len(batch), _NO_CORE)
        for rows, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            dimension = unit_vectors.shape[1]
            signatures[rows] = planes.signatures(
                unit_vectors, planes.normals(dimension)
            )
            if len(centroids.get(dimension, ())):
                in_core = unit_vectors @ centroids[
                    dimension
                ].T >= _core_cosine_threshold(threshold)
                core_ids[rows] = np.where(
                    in_core.any(axis=1), in_core.argmax(axis=1), _NO_CORE
                )
        signature_lists = to_list_array(
            signatures.ravel(), np.arange(len(batch) + 1) * planes.tables
        )
        return dict(
            zip(batch.column_names, batch.columns),
            signatures=signature_lists,
            core=core_ids,
        )

    input_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in distinct_vectors.dtypes
    )
    hashed = map_batches(
        distinct_vectors,
        hash_batch,
        f"{input_schema}, signatures array<long>, core int",
    )
    return hashed.withColumn("node", monotonically_increasing_id())


def _link_core_members(distinct_vectors: DataFrame) -> DataFrame:
    """Link each core member to the core's smallest node id and count its matches in the core."""
    members = distinct_vectors.filter(col("core") != _NO_CORE).select(
        struct("space", "core").alias("spot"), "node", "copies"
    )
    cores = members.groupBy("spot").agg(
        F.min("node").alias("target"), F.sum("copies").alias("all")
    )
    match_count = (col("all") - col("copies")).alias("found")
    return lookup_join(members, store(cores), "spot").select(
        "node", "target", match_count
    )


def _assign_tiles(
    distinct_vectors: DataFrame, first_table: int, num_tables: int, block_size: int
) -> DataFrame:
    """Assign each vector to one bucket per table and replicate it to every tile of its block.

    Only oversized buckets are split into multiple blocks. The largest core in such a bucket gets
    dedicated blocks, which are paired only with the regular blocks holding the other vectors.
    """
    signatures = F.slice("signatures", first_table + 1, num_tables)
    table_id = col("place") + first_table
    entries = distinct_vectors.select(
        "*", posexplode(signatures).alias("place", "signature")
    ).select(
        xxhash64("space", table_id, "signature").alias("bucket"),
        table_id.alias("table"),
        *("node", "copies", "core", "embedding"),
    )
    largest_core = F.max(when(col("core") != _NO_CORE, struct("count", "core")))
    core_size = coalesce("largest.count", lit(0))
    oversized_buckets = (
        entries.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest_core.alias("largest"))
        .filter(col("size") > block_size)
        .select(
            "bucket",
            col("largest.core").alias("main_core"),
            ceil(core_size / block_size).alias("core_blocks"),
            ceil((col("size") - core_size) / block_size).alias("open_blocks"),
        )
    )
    joined = lookup_join(entries, store(oversized_buckets), "bucket", "left")
    num_regular_blocks = coalesce("open_blocks", lit(1))
    num_core_blocks = coalesce("core_blocks", lit(0))
    in_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    block_id = when(in_core, num_regular_blocks + pmod(node_hash, num_core_blocks))
    num_tiles = when(in_core, num_regular_blocks).otherwise(
        num_regular_blocks + num_core_blocks
    )
    replicated = joined.filter(num_regular_blocks > 0).select(
        *entries.columns,
        block_id.otherwise(pmod(node_hash, num_regular_blocks)).alias("block"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    )
    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    side = signum(col("block") - col("partner")).cast("tinyint")
    return replicated.withColumns({"tile": tile_id, "side": side}).drop(
        "bucket", "block", "partner"
    )


def _compare_tiles(
    planes: Hyperplanes, threshold: float, tiles: pa.Table
) -> Iterator[Columns]:
    for rows, unit_vectors in _unit_vectors_by_dimension(tiles["embedding"]):
        yield _verify_candidate_pairs(
            tiles.drop_columns("embedding").take(rows), unit_vectors, planes, threshold
        )


def _verify_candidate_pairs(
    tiles: pa.Table, unit_vectors: np.ndarray, planes: Hyperplanes, threshold: float
) -> Columns:
    """Verify each tile's candidate pairs, counting a pair only in the first table it collides in.

    Signatures for earlier tables can exceed the vector's size, so they are recomputed, not shuffled.
    """
    table_ids, side, core_ids, copies = (
        tiles[name].to_numpy() for name in ("table", "side", "core", "copies")
    )
    normals = planes.normals(unit_vectors.shape[1])
    node_ids, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    union_find = UnionFind(len(node_ids))
    match_counts = np.zeros(len(node_ids), np.int64)

    offsets = run_offsets(tiles["tile"].to_numpy())
    for tile in np.flatnonzero(np.diff(offsets) > 1):
        rows = np.arange(offsets[tile], offsets[tile + 1])
        left_rows = rows[side[rows] <= 0]
        right_rows = rows[side[rows] >= 0]
        left_indices, right_indices = np.nonzero(
            unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
        )
        left = left_rows[left_indices]
        right = right_rows[right_indices]
        is_canonical_pair = (side[left] != 0) | (left < right)
        is_new = is_canonical_pair & (
            (core_ids[left] == _NO_CORE) | (core_ids[left] != core_ids[right])
        )
        if not is_new.any():
            continue
        tile_start = rows[0]
        for prev_signatures in planes.signatures(
            unit_vectors[rows], normals[:, : table_ids[tile_start] * planes.bits]
        ).T:
            left, right = left[is_new], right[is_new]
            is_new = (
                prev_signatures[left - tile_start]
                != prev_signatures[right - tile_start]
            )
        left, right = left[is_new], right[is_new]
        np.add.at(match_counts, node_indices[left], copies[right])
        np.add.at(match_counts, node_indices[right], copies[left])
        union_find.link(node_indices[left], node_indices[right])

    matched = np.flatnonzero(match_counts)
    return {
        "node": node_ids[matched],
        "target": node_ids[union_find.roots[matched]],
        "found": match_counts[matched],
    }
