"""Find near-duplicate vectors with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and projection never increases that distance. Vectors are sorted by their cell in a grid of width
epsilon on the leading principal axes. The sorted sequence is then self-joined recursively: a pair
of intervals is pruned if their bounding boxes are more than epsilon apart, and is split further
otherwise. Spark recurses down to blocks, and tasks continue the recursion within each block pair.

Pruning effectiveness depends on the data. When variance is spread evenly across many axes, little
is pruned and runtime is quadratic in the number of vectors, though per-task memory stays bounded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    hypot,
    lit,
    sequence,
    struct,
    transform,
    zip_with,
)

from quarterline.llm.arrays import Ragged, find_connected_components
from quarterline.llm.corpus import deduplicate_by_id, read_corpus_table
from quarterline.llm.steps import (
    keeps_only_result,
    with_global_row_number,
    materialise,
    repartition_for_compute,
)
from quarterline.operators.graphs import connected_components
from quarterline.operators.joins import lookup_join

GRID_AXES = 8
BLOCK_VECTORS = 4096

_FAN_OUT = 8
_MAX_PCA_DIMENSIONS = 1024
_COMPONENTS_PER_BLOCK = 1 << 22
_COMPARISON_BATCH_SIZE = 512
# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9
# Partial result per block pair: a vector's link count and the `root` it is connected to.
_JOIN_RESULT_SCHEMA = "vec_id long, n_links long, root long"


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Scale vectors by powers of two, which is exact and avoids overflow or underflow in squares."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_similar_pairs(
    a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs whose cosine similarity is at least `threshold`.

    A dot product prefilter skips the division for pairs that are clearly below the threshold.
    """
    dot_products = a @ b.T
    a_norm = np.linalg.norm(a, axis=1)
    b_norm = np.linalg.norm(b, axis=1)
    is_candidate = dot_products >= np.outer(
        a_norm * (threshold - _FLOAT_TOLERANCE), b_norm
    )
    i, j = np.divmod(np.flatnonzero(is_candidate), len(b))
    is_similar = dot_products[i, j] / (a_norm[i] * b_norm[j]) >= threshold
    return i[is_similar], j[is_similar]


def _compute_principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the leading principal axes of the vectors as matrix columns.

    A single matrix of sums is collected to the driver. To bound its size, PCA uses only the first
    dimensions of high-dimensional vectors. Any orthonormal axes produce the same links.
    """
    n_pca_dims = min(n_dims, _MAX_PCA_DIMENSIONS)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_pca_dims + 1, n_pca_dims + 1))
        for batch in batches:
            normalised = _normalise_vectors(batch["embedding"])[:, :n_pca_dims]
            augmented = np.column_stack([normalised, np.ones(len(batch))])
            sums += augmented.T @ augmented
        if sums.any():
            yield pa.record_batch(
                {"entry": np.arange(sums.size), "total": sums.ravel()}
            )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "entry long, total double"
    )
    totals = partial_sums.groupBy("entry").sum("total").toArrow().sort_by("entry")
    sums = totals[1].to_numpy().reshape(n_pca_dims + 1, n_pca_dims + 1)
    scatter_matrix = (
        sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    )
    leading_axes = np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1][:, :GRID_AXES]
    return np.pad(leading_axes, [(0, n_dims - n_pca_dims), (0, 0)])


def _with_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projection onto the axes (`point`) and grid order position (`place`)."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _normalise_vectors(batch["embedding"]) @ axes
            offsets = np.arange(len(batch) + 1) * axes.shape[1]
            yield batch.append_column(
                "point", Ragged(points.ravel(), offsets).to_list()
            )

    projected = vectors.mapInArrow(
        project, f"{vectors.schema.toDDL()}, point array<double>"
    )
    with_cells = projected.withColumn(
        "cell", transform("point", lambda x: floor(x / epsilon))
    )
    return with_global_row_number(with_cells, "place", "cell", "vec_id").drop("cell")


def _find_candidate_block_pairs(
    sorted_vectors: DataFrame,
    n_vectors: int,
    n_axes: int,
    block_vectors: int,
    epsilon: float,
) -> DataFrame:
    """Return the block pairs (`left` <= `right`) that may contain vectors within epsilon."""
    interval_sizes = [block_vectors]
    while interval_sizes[-1] * _FAN_OUT < n_vectors:
        interval_sizes.append(interval_sizes[-1] * _FAN_OUT)
    coordinates = [col("point")[axis] for axis in range(n_axes)]
    bounding_box = array(
        *(struct(F.min(x).alias("low"), F.max(x).alias("high")) for x in coordinates)
    )

    def compute_gap(a: Column, b: Column) -> Column:
        return greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))

    distance = aggregate(
        zip_with("left_box", "right_box", compute_gap), lit(0.0), hypot
    )
    pairs = sorted_vectors.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for size in reversed(interval_sizes):
        boxes = materialise(
            sorted_vectors.groupBy(expr(f"place DIV {size} AS at")).agg(
                bounding_box.alias("box")
            )
        )
        for side in "left", "right":
            child_intervals = sequence(
                col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, explode(child_intervals))
            pairs = pairs.join(boxes.toDF(side, f"{side}_box"), side)
        is_candidate = (col("left") <= col("right")) & (distance <= epsilon)
        pairs = pairs.filter(is_candidate).select("left", "right")
    return pairs


def _join_intervals(
    vectors: np.ndarray, points: np.ndarray, left: slice, right: slice, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j of similar vectors, with i in `left` and j in `right`."""
    a, b = points[left], points[right]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(0)
    if left.start >= right.stop or gaps @ gaps > 2 - 2 * threshold + _FLOAT_TOLERANCE:
        return
    if max(len(a), len(b)) <= _COMPARISON_BATCH_SIZE:
        i, j = _find_similar_pairs(vectors[left], vectors[right], threshold)
        i, j = i + left.start, j + right.start
        yield i[i < j], j[i < j]
        return
    longer = left if len(a) >= len(b) else right
    midpoint = (longer.start + longer.stop) // 2
    for half in slice(longer.start, midpoint), slice(midpoint, longer.stop):
        intervals = (half, right) if len(a) >= len(b) else (left, half)
        yield from _join_intervals(vectors, points, *intervals, threshold)


def _serialise_block(rows: pa.Table) -> pa.Table:
    """Serialise a block to one binary value, so it is replicated as a single row per block pair."""
    content = rows.sort_by("place").select(["vec_id", "copies", "embedding"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, content.schema) as writer:
        writer.write(content)
    return pa.table(
        {"block": rows["block"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _join_blocks(blocks: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Join two blocks or self-join one, returning link counts and component roots, not every pair."""
    tables = [
        pa.ipc.open_stream(content.as_buffer()).read_all()
        for content in blocks["content"]
    ]
    rows = pa.concat_tables(tables)
    embeddings = rows["embedding"].combine_chunks()
    copies = rows["copies"].to_numpy()
    vectors = _rescale_vectors(embeddings)
    points = _normalise_vectors(embeddings) @ axes
    left = slice(0, len(tables[0]))
    right = slice(len(rows) - len(tables[-1]), len(rows))
    vec_ids = rows["vec_id"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    forests = [(vec_ids, vec_ids)]
    for i, j in _join_intervals(vectors, points, left, right, threshold):
        np.add.at(n_links, i, copies[j])
        np.add.at(n_links, j, copies[i])
        forests.append(find_connected_components(vec_ids[i], vec_ids[j]))
    nodes, roots = find_connected_components(*np.hstack(forests))
    result = {
        "vec_id": vec_ids,
        "n_links": n_links,
        "root": roots[np.searchsorted(nodes, vec_ids)],
    }
    return pa.table(result).filter(n_links > 0)


def _grid_order_join(
    vectors: DataFrame,
    n_dims: int,
    n_vectors: int,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    epsilon = math.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)
    block_vectors = min(block_vectors, math.ceil(_COMPONENTS_PER_BLOCK / n_dims))
    axes = _compute_principal_axes(vectors, n_dims)
    sorted_vectors = _with_grid_order(vectors, axes, epsilon)
    pairs = _find_candidate_block_pairs(
        sorted_vectors, n_vectors, axes.shape[1], block_vectors, epsilon
    )
    blocks = (
        sorted_vectors.drop("point")
        .withColumn("block", expr(f"place DIV {block_vectors}"))
        .groupBy("block")
        .applyInArrow(_serialise_block, "block long, content binary")
    )
    exploded_pairs = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    return (
        repartition_for_compute(exploded_pairs.join(blocks, "block"), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(
            lambda pair: _join_blocks(pair.sort_by("block"), axes, threshold),
            _JOIN_RESULT_SCHEMA,
        )
    )


@keeps_only_result
def embedding_components(
    embeddings: DataFrame, threshold: float = 0.95, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Return `n_links`, `component_id` (the component's minimum id) and `kept` for each `vec_id`.

    Two `embedding` vectors are linked if their double-precision cosine similarity is at least
    `threshold`. Null, empty and zero vectors, and those with a null or non-finite element, have no
    links. Vectors of different lengths are never linked to each other. Rows with a null id are
    dropped, and duplicate ids keep the maximum vector. Extra columns are ignored, and empty input
    returns an empty result. Identical vectors are deduplicated before the join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    input_vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    deduplicated = deduplicate_by_id(input_vectors, "vec_id", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = deduplicated.filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )
    distinct_vectors = materialise(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )

    join_results = embeddings.sparkSession.createDataFrame(
        [], _JOIN_RESULT_SCHEMA
    ).limit(0)
    n_dims = F.size("embedding")
    for length, n_vectors in (
        distinct_vectors.groupBy(n_dims).count().filter("count > 1").collect()
    ):
        vectors = distinct_vectors.filter(n_dims == length)
        partial_results = _grid_order_join(
            vectors, length, n_vectors, threshold, block_vectors
        )
        join_results = join_results.union(partial_results)
    join_results = materialise(join_results)

    edges = join_results.filter("vec_id != root").selectExpr(
        "vec_id AS high", "root AS low"
    )
    roots = connected_components(edges).withColumnRenamed("node", "vec_id")
    link_counts = join_results.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    linked_vectors = (
        distinct_vectors.join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "embedding",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "vec_id").alias("root"),
        )
        .filter("n_links > 0")
    )
    component_id = coalesce("root", "vec_id")
    return lookup_join(
        deduplicated, linked_vectors, ["embedding"], ["vec_id"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings, regardless of label, at a cosine similarity threshold of 0.95."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))
