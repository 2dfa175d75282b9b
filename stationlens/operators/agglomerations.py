"""Grid-based clustering of directly or transitively linked cities, avoiding all-pairs comparisons in dense areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, rint, xxhash64

from stationlens.functions.weather import round_for_ordering
from stationlens.operators.components import connected_components
from stationlens.operators.lookup import Lookup
from stationlens.operators.nearest import NearestSearch
from stationlens.sources.scratch import checkpoint

# Cell side as a fraction of the link distance. The diagonal is below 1, so all cities within a cell are linked.
_CELL_SIDE = 0.7
# Linked cells are at most two cells apart. Using only forward offsets visits each pair of cells once.
_NEIGHBOUR_OFFSETS = [
    (north, east)
    for north in range(3)
    for east in range(-2, 3)
    if (north, east) > (0, 0)
]
_CELLS_PER_BLOCK_SIDE = 128


def find_agglomerations(positions: DataFrame, link_degrees: float = 0.02) -> DataFrame:
    """Return each city's ``group_name`` (the first city in its cluster by name) and ``group_size``.

    The graph's nodes are grid cells rather than cities, so no node has more than 24 edges.
    """
    cell_size = _CELL_SIDE * link_degrees
    cell_keys = {
        "row": rint(col("lat") / cell_size),
        "column": rint(col("lon") / cell_size),
    }
    cities = checkpoint(positions.withColumns(cell_keys))
    cells = checkpoint(
        cities.groupBy(*cell_keys).agg(
            F.min("city").alias("node"), count("*").alias("n_cities")
        )
    )

    components = connected_components(_find_linked_cells(cities, cells, link_degrees))
    labelled_cells = checkpoint(
        cells.join(components, "node", "left").withColumn(
            "group_name", coalesce("root", "node")
        )
    )
    group_sizes = Lookup(
        labelled_cells.groupBy("group_name").agg(F.sum("n_cities").alias("group_size")),
        "group_name",
    )
    groups = Lookup(
        group_sizes.attach(labelled_cells).select(
            *cell_keys, "group_name", "group_size"
        ),
        *cell_keys,
    )
    return groups.attach(cities).select("city", "group_name", "group_size")


def _find_linked_cells(
    cities: DataFrame, cells: DataFrame, link_degrees: float
) -> DataFrame:
    """Return an edge for each pair of cells whose closest points are within the link distance."""
    offsets = expr(
        f"inline(array({', '.join(f'({north}, {east})' for north, east in _NEIGHBOUR_OFFSETS)}))"
    )
    cell_offsets = cells.select(
        "row", "column", col("node").alias("a"), offsets.alias("north", "east")
    )
    candidate_pairs = cell_offsets.withColumns(
        {"to_row": col("row") + col("north"), "to_column": col("column") + col("east")}
    )
    target_cells = cells.select("row", "column", "node").toDF(
        "to_row", "to_column", "b"
    )
    adjacent_pairs = candidate_pairs.join(target_cells, ["to_row", "to_column"])

    points = cities.select("row", "column", "lat", "lon").distinct()
    query_points = Lookup(adjacent_pairs, "row", "column").attach(points)

    # Encode the cell as two extra, widely spaced dimensions to restrict each search to its target cell.
    def build_coordinates(row: str, column: str) -> Column:
        return array(
            "lat", "lon", *[col(axis) * (10 * link_degrees) for axis in (row, column)]
        ).alias("_at")

    matches = NearestSearch(["lat", "lon", "b"], dimensions=4).join(
        query_points.select("*", build_coordinates("to_row", "to_column")),
        points.select(
            xxhash64("lat", "lon").alias("_id"), build_coordinates("row", "column")
        ),
    )
    block = xxhash64(
        *[rint(col(axis) / _CELLS_PER_BLOCK_SIDE) for axis in ("row", "column")]
    )
    return (
        matches.filter(round_for_ordering("distance") <= link_degrees)
        .select("a", "b", block.alias("block"))
        .distinct()
    )
