"""Near-duplicate vectors by an exact metric range join.

On the unit sphere a least cosine is a greatest distance. Every vector lives in the cell of its nearest
pivot. By the triangle inequality, a vector can have a neighbour in another cell only if that cell's
boundary is within the distance, so it visits just those cells, and of two cells only one sends visitors
to the other. Each cell then compares its residents with each other and with its visitors, which meets
every pair exactly once.

Each label has pivots of its own. More of them mean fewer comparisons but more visits, so their number
is chosen by trying it out on a small draw.

Identical vectors are merged beforehand, and a cell that is still too large is cut into tiles. Tasks
return counts and a spanning forest, never the pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from funnelcast.llm.batches import lengths_to_offsets
from funnelcast.llm.components import UnionFind, with_component_ids
from funnelcast.llm.documents import hash_to_uniform
from funnelcast.models.kernels import to_matrix
from funnelcast.operators.skew import lookup_join, size_aware_join
from funnelcast.runtime import checkpoint, ship_package

# Only vectors that agree in these are compared.
GROUP = ("label", "width")

# Rounding errors stay far below this. It widens every bound, and cosines this close to the limit are recomputed.
MARGIN = 1e-9

ROWS_AT_ONCE = 256

# Numbers of pivots are tried out on this many vectors. Shuffling a visitor costs about as much as so many comparisons.
PROBE_ROWS = 256
VISIT_COST = 1000

# A label's pivots are sent to each slice of this many of its vectors.
SLICE_ROWS = 16_384


@dataclass(frozen=True)
class RangeJoinSettings:
    """Only ``min_cosine`` affects the result. A label gets at most ``max_pivots``, and one per ``cell_rows``."""

    min_cosine: float = 0.98
    cell_rows: int = 512
    max_pivots: int = 1024
    tile_rows: int = 4096

    @property
    def radius(self) -> float:
        """The greatest distance between linked unit vectors."""
        return math.sqrt(max(0.0, 2 - 2 * self.min_cosine) + MARGIN)


DEFAULT_RANGE_JOIN = RangeJoinSettings()


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """In double precision and times a power of two, which is exact and keeps the squares in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's home cell, and a matrix that tells which other cells it visits.

    A point x at home with pivot h is at least (d(x, p)² - d(x, h)²) / (2 d(h, p)) away from anything that is
    nearer to pivot p, because every way there crosses the plane halfway between the two pivots.
    """
    squares = (pivots**2).sum(axis=1)
    remoteness = squares - 2 * points @ pivots.T
    home = remoteness.argmin(axis=1)
    apart = np.sqrt(
        np.maximum(0, squares[home, None] + squares - 2 * pivots[home] @ pivots.T)
        + MARGIN
    )
    near_boundary = (
        remoteness - remoteness.min(axis=1, keepdims=True) <= 2 * radius * apart
    )
    # Which of two cells sends the visitors alternates, so that all receive about equally many.
    step = np.arange(len(pivots)) - home[:, None]
    return home, near_boundary & (step != 0) & ((step > 0) == (step % 2 == 0))


def choose_pivots(
    drawn: np.ndarray, most: int, vectors: int, radius: float
) -> np.ndarray:
    """The first 2 to ``most`` of some ``drawn`` unit vectors that make the least work for a label of that size."""
    probes = drawn[-PROBE_ROWS:]

    def work_per_vector(count: int) -> float:
        home, visits = assign_cells(probes, drawn[:count], radius)
        compared = (visits[:, home] + (home[:, None] == home) / 2)[
            ~np.eye(len(probes), dtype=bool)
        ].mean()
        return vectors * compared + VISIT_COST * visits.sum(axis=1).mean()

    return drawn[
        : min(
            sorted({min(most, 2 << power) for power in range(most.bit_length())}),
            key=work_per_vector,
        )
    ]


def _with_cell_assignments(
    vectors: DataFrame, settings: RangeJoinSettings
) -> DataFrame:
    """Add each vector's ``home`` cell and the cells that it ``visits``. A small label is a single cell."""
    sizes = checkpoint(
        vectors.groupBy(*GROUP).count().filter(col("count") > settings.cell_rows)
    )
    at_home = {"home": lit(0).cast("long"), "visits": array().cast("array<long>")}
    if sizes.isEmpty():
        return vectors.withColumns(at_home)

    def pivots_of(drawn: pa.Table) -> pa.Table:
        points = _l2_normalize(to_matrix(drawn.sort_by("draw")["embedding"]))
        chosen = choose_pivots(
            points, drawn["most"][0].as_py(), drawn["count"][0].as_py(), settings.radius
        )
        return drawn.select([*GROUP, "count"])[:1].append_column(
            "pivots", pa.array([chosen.ravel()])
        )

    def place(rows: pa.Table, sent: pa.Table) -> pa.Table:
        points = _l2_normalize(to_matrix(rows["embedding"]))
        pivots = to_matrix(sent["pivots"]).reshape(-1, points.shape[1])
        starts = range(0, len(points), ROWS_AT_ONCE)
        found = (
            assign_cells(points[start : start + ROWS_AT_ONCE], pivots, settings.radius)
            for start in starts
        )
        home, visits = map(np.concatenate, zip(*found))
        visited = pa.ListArray.from_arrays(
            lengths_to_offsets(visits.sum(axis=1)).astype(np.int32), visits.nonzero()[1]
        )
        return (
            rows.drop_columns(["count", "slice"])
            .append_column("home", [home])
            .append_column("visits", visited)
        )

    small = size_aware_join(vectors, sizes, GROUP, "left_anti").withColumns(at_home)
    large = size_aware_join(vectors, sizes, GROUP, "inner")
    most = least(ceil(col("count") / settings.cell_rows), lit(settings.max_pivots))
    drawn = large.withColumns({"draw": hash_to_uniform("embedding"), "most": most})
    drawn = drawn.filter(col("draw") * col("count") < col("most") + PROBE_ROWS)
    pivots = drawn.groupBy(*GROUP).applyInArrow(
        pivots_of, f"{sizes.schema.toDDL()}, pivots array<double>"
    )
    slices = ceil(col("count") / SLICE_ROWS)
    sliced = large.withColumn("slice", pmod(xxhash64("node"), slices)).groupBy(
        *GROUP, "slice"
    )
    sent = pivots.withColumn("slice", explode(sequence(lit(0), slices - 1))).groupBy(
        *GROUP, "slice"
    )
    return checkpoint(
        sliced.cogroup(sent)
        .applyInArrow(place, small.schema.toNullable())
        .unionByName(small)
    )


def _replicate_to_tiles(vectors: DataFrame, settings: RangeJoinSettings) -> DataFrame:
    """Every vector in each tile (label, width, cell, ``down``, ``across``) that needs it.

    A cell's residents are dealt into the first parts and its visitors into further ones. A tile compares
    the part ``down`` of the residents with itself or with one later part, ``across``.
    """
    placed = _with_cell_assignments(vectors, settings)
    in_cells = placed.select(
        *vectors.columns,
        "home",
        explode(array_append("visits", col("home"))).alias("cell"),
    )
    resident = col("cell") == col("home")
    cell = [*GROUP, "cell"]
    parts = in_cells.groupBy(*cell).agg(
        ceil(count_if(resident) / settings.tile_rows).alias("resident_parts"),
        ceil(count_if(~resident) / settings.tile_rows).alias("visitor_parts"),
    )
    draw = xxhash64("node")
    residents = col("resident_parts")
    part = col("part")
    own_part = when(resident, pmod(draw, residents)).otherwise(
        residents + pmod(draw, "visitor_parts")
    )
    partners = sequence(
        lit(0),
        when(resident, residents + col("visitor_parts")).otherwise(residents) - 1,
    )
    return (
        size_aware_join(
            in_cells, checkpoint(parts.filter(residents > 0)), cell, "inner"
        )
        .select(
            *vectors.columns,
            "cell",
            own_part.alias("part"),
            explode(partners).alias("partner"),
        )
        .withColumns(
            {"down": least(part, "partner"), "across": greatest(part, "partner")}
        )
        .drop("partner")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    node, copies, part = (tile[name].to_numpy() for name in ("node", "copies", "part"))
    down, across = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("down", "across")
    )
    exact = _rescale(to_matrix(tile["embedding"]))
    squares = (exact**2).sum(axis=1)
    unit = exact / np.sqrt(squares)[:, None]
    links = np.zeros(len(node))
    forest = UnionFind(len(node))
    for start in range(0, len(down), ROWS_AT_ONCE):
        rows = down[start : start + ROWS_AT_ONCE]
        columns = across[start:] if len(down) == len(node) else across
        cosines = unit[rows] @ unit[columns].T
        if len(down) == len(node):
            cosines[rows[:, None] >= columns] = -np.inf
        for row, column in np.argwhere(np.abs(cosines - min_cosine) <= MARGIN):
            one, other = rows[row], columns[column]
            cosines[row, column] = (
                exact[one] @ exact[other] / math.sqrt(squares[one] * squares[other])
            )
        found = np.nonzero(cosines >= min_cosine)
        left, right = rows[found[0]], columns[found[1]]
        links += np.bincount(left, copies[right], len(node)) + np.bincount(
            right, copies[left], len(node)
        )
        forest.link(left, right)
    return pa.table(
        {"node": node, "other": node[forest.roots], "links": links.astype(np.int64)}
    ).filter(links > 0)


def _map_rows_to_nodes(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each row's id with its distinct vector's ``node`` and ``copies``. Only repeated vectors are looked up again."""
    columns = "vec_id", "node", "copies"
    repeated = size_aware_join(
        rows,
        vectors.filter("copies > 1").drop("vec_id"),
        ["label", "embedding"],
        "inner",
    )
    return (
        vectors.filter("copies = 1")
        .select(*columns)
        .unionByName(repeated.select(*columns))
    )


def find_similar_vectors(
    embeddings: DataFrame, settings: RangeJoinSettings = DEFAULT_RANGE_JOIN
) -> DataFrame:
    """Link the rows of equal ``label`` whose ``embedding`` has a cosine of ``min_cosine`` or more, missing none.

    Gives for every row ``vec_id``, ``n_links`` to other rows, ``component_id``, the least id it reaches, and
    ``kept``, whether that is its own. Vectors of different widths are not compared. A row links with
    nothing if its label is null or its vector is null, empty, zero, or holds a null or non-finite number.
    Repeated rows link with each other, and null ids are passed over for ``component_id``. Further columns
    are ignored, and no rows give no rows.
    """
    ship_package(embeddings.sparkSession)
    # NaN counts as greater than infinity.
    lowest = array_min("embedding")
    highest = array_max("embedding")
    finite = (lowest > -math.inf) & (highest < math.inf) & ~exists("embedding", isnull)
    usable = coalesce(
        col("label").isNotNull() & finite & ((lowest != 0) | (highest != 0)), lit(False)
    )
    rows = embeddings.filter(usable).select("vec_id", "label", "embedding")

    distinct = rows.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    )
    vectors = checkpoint(
        distinct.withColumns(
            {"width": size("embedding"), "node": monotonically_increasing_id()}
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, settings.min_cosine)

    tiles = _replicate_to_tiles(vectors.drop("vec_id"), settings).groupBy(
        *GROUP, "cell", "down", "across"
    )
    found = checkpoint(
        tiles.applyInArrow(join_tile, "node long, other long, links long")
    )
    totals = checkpoint(found.groupBy("node").agg(F.sum("links").alias("links")))
    members = checkpoint(_map_rows_to_nodes(rows, vectors))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    counted = checkpoint(
        lookup_join(members, totals, ["node"]).select("vec_id", "node", n_links)
    )
    linked = with_component_ids(counted, found.drop("links"), "vec_id").select(
        "vec_id", "n_links", "component_id"
    )
    alone = embeddings.filter(~usable).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
