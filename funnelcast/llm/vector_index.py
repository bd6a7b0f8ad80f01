"""Exact top-k inner product search within score windows, using a distributed hyperplane tree.

The root's split points partition the rows into cells. Each cell is divided into tiles of bounded size, so
skewed cells stay distributed, and each tile's subtree is built in a task (see ``gnat``). Only the root and its
distance range table are broadcast. Queries are batched into blocks and search their nearest cell first. They
then search, with tightened lower bounds, the remaining cells that the distance ranges cannot prune.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from funnelcast.llm.batches import prepare_text_workers
from funnelcast.llm.gnat import (
    SCORE_LIMIT,
    Node,
    Queries,
    DistanceBounds,
    TopKSearch,
    Tile,
    pairwise_distances,
    farthest_point_sample,
    lift_to_sphere,
)
from funnelcast.models.kernels import to_matrix
from funnelcast.operators.skew import get_broadcast_threshold
from funnelcast.runtime import checkpoint, get_shuffle_partitions

TILE_SCHEMA = "cell long, lane long, low array<double>, high array<double>, tile binary"
SEARCH_RESULT_SCHEMA = "query_id long, window long, vec_id long, score long"


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Each component x is quantized to floor(``scale`` * x); no other setting affects results.

    The root has one split point per ``cell_rows`` rows, up to ``max_cells``, chosen from a sample of three rows per
    split point. A tile holds at most about ``tile_components`` components, and a block at most ``block_queries`` queries.
    """

    scale: int = 256
    cell_rows: int = 4096
    max_cells: int = 256
    tile_components: int = 2**22
    fanout: int = 16
    leaf_rows: int = 256
    block_queries: int = 2048


DEFAULT_INDEX_SETTINGS = IndexSettings()


def is_indexable(vector_col: str, scale: int) -> Column:
    """Check that a vector is non-null, has only finite components, and is small enough for scores to fit in 63 bits."""
    max_abs = coalesce(
        greatest(F.abs(array_min(vector_col)), F.abs(array_max(vector_col))).cast(
            "double"
        ),
        lit(0),
    )
    # Spark orders NaN above every number, so NaN components fail the limit check.
    return ~exists(vector_col, isnull) & (
        F.size(vector_col) * F.pow(scale * max_abs + 1, 2) < SCORE_LIMIT
    )


@dataclass(frozen=True)
class _VectorSpace:
    """Quantized vector space. Vectors are zero-padded to ``width``, and their norm is at most ``radius``."""

    scale: int
    width: int
    radius: float

    def integers(self, vectors: pa.Array) -> np.ndarray:
        matrix = np.zeros(
            (len(vectors), self.width), np.min_scalar_type(-2 - int(self.radius))
        )
        mask = np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]
        matrix[mask] = np.floor(
            self.scale * vectors.flatten().to_numpy().astype(np.float64)
        )
        return matrix

    def points(self, vectors: pa.Array) -> np.ndarray:
        return lift_to_sphere(self.integers(vectors), self.radius)

    def columns(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(zero_copy_only=False),
            self.integers(batch["embedding"]),
        )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """Distributed vector index. The ``tiles`` of cell C are split across ``lanes[C]`` lanes (salt buckets).

    Queries are replicated once per lane, and the number of lanes is kept small.
    """

    tiles: DataFrame
    root: Broadcast
    lanes: tuple[int, ...]
    space: _VectorSpace
    settings: IndexSettings

    @classmethod
    def of(
        cls, df: DataFrame, settings: IndexSettings = DEFAULT_INDEX_SETTINGS
    ) -> "VectorIndex":
        """Build an index. Rows need a unique ``vec_id``, a non-null ``label`` and an ``embedding`` that ``is_indexable``."""
        spark = df.sparkSession
        prepare_text_workers(spark)
        num_rows, space = _compute_vector_stats(df, settings.scale)
        splits = _choose_root_splits(
            df, space, min(settings.max_cells, math.ceil(num_rows / settings.cell_rows))
        )

        @arrow_udf("long")
        def find_nearest_split(vectors: pa.Array) -> pa.Array:
            return pa.array(
                pairwise_distances(space.points(vectors), splits).argmin(axis=1)
            )

        assigned_df = df.withColumn("cell", find_nearest_split("embedding"))
        cell_sizes = np.zeros(len(splits))
        for cell, size in assigned_df.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        tile_counts = np.ceil(
            cell_sizes * space.width / settings.tile_components
        ).astype(int)
        lanes = np.minimum(
            tile_counts,
            np.ceil(cell_sizes / max(num_rows, 1) * get_shuffle_partitions(spark)),
        ).astype(int)

        def build_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            (group,) = group.sort_by("vec_id").combine_chunks().to_batches()
            cell = group["cell"][0].as_py()
            distances = pairwise_distances(space.points(group["embedding"]), splits)
            tile = pickle.dumps(
                Tile.of(
                    *space.columns(group),
                    space.radius,
                    settings.fanout,
                    settings.leaf_rows,
                )
            )
            join_keys = {"cell": [cell], "lane": [key[0].as_py() % lanes[cell]]}
            return pa.table(
                join_keys
                | {
                    "low": [distances.min(axis=0)],
                    "high": [distances.max(axis=0)],
                    "tile": [tile],
                }
            )

        first_tile, num_tiles = (
            lit(a.tolist())[col("cell")]
            for a in (tile_counts.cumsum() - tile_counts, tile_counts)
        )
        tiled_df = assigned_df.withColumn(
            "number", (first_tile + pmod(xxhash64("vec_id"), num_tiles)).cast("int")
        )
        partitioned_df = tiled_df.repartitionById(max(1, int(lanes.sum())), "number")
        tiles = checkpoint(
            partitioned_df.groupBy("number").applyInArrow(build_tile, TILE_SCHEMA)
        )
        return cls(
            tiles,
            spark.sparkContext.broadcast(_build_root_node(tiles, splits)),
            tuple(lanes.tolist()),
            space,
            settings,
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per query and score window, ordered by descending score and then by id.

        ``queries`` are indexed rows with equal-length ``floors`` and ``ceilings`` arrays of inclusive score bounds.
        A query matches rows with its own label if ``same_label`` is set, or with any other label otherwise, and never
        matches itself. The result has ``query_id``, ``window`` (0-based), ``vec_id``, ``score`` and ``rank`` (1-based).
        """
        queries = checkpoint(queries)
        num_tasks = max(1, math.ceil(queries.count() / self.settings.block_queries))
        nearest_cell_hits = checkpoint(
            _keep_top_k(
                self._visit(queries.coalesce(num_tasks), True, k, same_label), k
            )
        )
        if len(self.lanes) == 1:
            return nearest_cell_hits
        kth_hits = nearest_cell_hits.filter(col("rank") == k).groupBy(
            col("query_id").alias("vec_id")
        )
        kth_scores = kth_hits.agg(
            expr("map_from_entries(collect_list(struct(window, score))) AS reached")
        )
        floors = expr(
            "transform(floors, (given, at) -> coalesce(try_element_at(reached, bigint(at)), given))"
        )
        tightened_queries = checkpoint(
            queries.join(kth_scores, "vec_id", "left")
            .withColumn("floors", floors)
            .drop("reached")
        )
        other_cell_hits = self._visit(
            tightened_queries.coalesce(num_tasks), False, k, same_label
        )
        return checkpoint(
            _keep_top_k(nearest_cell_hits.drop("rank").unionByName(other_cell_hits), k)
        )

    def _visit(
        self, queries: DataFrame, nearest_cell: bool, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows per tile for each query and score window.

        Searches each query's nearest cell if ``nearest_cell`` is set, and otherwise the other cells that cannot be pruned.
        """
        root = self.root
        lanes = self.lanes
        space = self.space
        block_queries = self.settings.block_queries

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.Table.from_batches([batch]).to_batches(block_queries):
                    block = Queries(
                        *space.columns(chunk),
                        to_matrix(chunk["floors"]),
                        to_matrix(chunk["ceilings"]),
                    )
                    bounds = DistanceBounds(root.value, block.vectors, space.radius)
                    for cell in np.flatnonzero(lanes):
                        mask = bounds.meets(cell, block.floors, block.ceilings) & (
                            (bounds.home == cell) == nearest_cell
                        )
                        for lane in range(lanes[cell]) if mask.any() else ():
                            serialized = pickle.dumps(block[mask])
                            yield pa.record_batch(
                                {"cell": [cell], "lane": [lane], "block": [serialized]}
                            )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(batch["tile"], batch["block"]):
                    tile, block = (pickle.loads(value.as_buffer()) for value in pair)
                    yield pa.record_batch(
                        TopKSearch(tile, block, space.radius, k, same_label).found()
                    )

        spark, tiles = queries.sparkSession, self.tiles
        blocks = checkpoint(
            queries.mapInArrow(route_queries, "cell long, lane long, block binary")
        )
        (total_bytes,) = blocks.agg(F.sum(length("block"))).first()
        if (total_bytes or 0) <= get_broadcast_threshold(spark):
            blocks = broadcast(blocks)
        else:
            # A lane's cost is the product of its two join sides, so Spark must not coalesce partitions by byte size.
            tiles, blocks = (
                side.repartition(2 * sum(lanes), "cell", "lane").hint("merge")
                for side in (tiles, blocks)
            )
        return (
            tiles.join(blocks, ["cell", "lane"])
            .select("tile", "block")
            .mapInArrow(search_tiles, SEARCH_RESULT_SCHEMA)
        )


def _compute_vector_stats(df: DataFrame, scale: int) -> tuple[int, _VectorSpace]:
    squared_norm = expr(
        f"aggregate(embedding, 0D, (total, x) -> total + pow(floor({scale} * double(x)), 2))"
    )
    num_rows, width, max_squared_norm = df.agg(
        count("*"), F.max(F.size("embedding")), F.max(squared_norm)
    ).first()
    return num_rows, _VectorSpace(scale, width or 1, math.sqrt(max_squared_norm or 0))


def _choose_root_splits(
    df: DataFrame, space: _VectorSpace, num_splits: int
) -> np.ndarray:
    if num_splits <= 1:
        return np.zeros((1, space.width + 1))
    sample = (
        df.orderBy(xxhash64("vec_id"))
        .limit(3 * num_splits)
        .select("embedding")
        .toArrow()
    )
    return farthest_point_sample(
        space.points(sample["embedding"].combine_chunks()), num_splits
    )


def _build_root_node(tiles: DataFrame, splits: np.ndarray) -> Node:
    """Build the root by merging tile distance ranges per cell. Collects at most ``max_cells`` squared rows."""
    ranges = tiles.select(
        "cell", posexplode(arrays_zip("low", "high")).alias("split", "range")
    )
    low, high = np.zeros((2, len(splits), len(splits)))
    for split, cell, *bounds in (
        ranges.groupBy("split", "cell")
        .agg(F.min("range.low"), F.max("range.high"))
        .collect()
    ):
        low[split, cell], high[split, cell] = bounds
    return Node(splits, low, high)


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query and window. Spark applies the rank limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id", "window").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
