"""The road network graph, with junctions derived from the endpoints of the current roads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.graphs.components import canonical_edge, drop_self_loops
from tailback.operators.lineage import materialize
from tailback.operators.ordered import with_global_index


@dataclass(frozen=True)
class RoadNetwork:
    """A graph of junctions and roads, where each road's `src` and `dst` are vertex IDs.

    Each of the `size` junctions has an ID (`vertex`), a location (`place`) and a degree
    (`road_ends`). IDs follow a Z-order curve, so an ID range covers a compact area on the map.
    """

    junctions: DataFrame
    roads: DataFrame
    size: int

    @classmethod
    def of(cls, roads: DataFrame) -> "RoadNetwork":
        """Build the network from the output of `geometry.get_latest_roads`."""
        roads = materialize(roads.drop("msg_time", "num_coordinates", "length_m"))
        endpoints = (
            roads.select(F.explode(F.array("src", "dst")).alias("place"))
            .groupBy("place")
            .agg(F.count("*").alias("road_ends"))
            .withColumn("curve", geo.z_order(F.col("place")))
        )
        junctions, num_junctions = with_global_index(
            endpoints, ["curve", "place"], "vertex"
        )
        for endpoint_col in ("src", "dst"):
            vertex_ids = junctions.select("place", F.col("vertex").alias(endpoint_col))
            roads = (
                roads.withColumnRenamed(endpoint_col, "place")
                .join(vertex_ids, "place")
                .drop("place")
            )
        return cls(junctions.drop("curve"), materialize(roads), num_junctions)

    @property
    def open_roads(self) -> DataFrame:
        """The roads that are currently open."""
        return self.roads.filter(~F.col("closed"))

    @property
    def links(self) -> DataFrame:
        """Undirected edges (`src < dst`) with the number of `roads` between their junctions."""
        pairs = drop_self_loops(self.roads).groupBy(*canonical_edge())
        return pairs.agg(F.count("*").alias("roads"))

    def hubs(self, num_hubs: int) -> DataFrame:
        """Return the `num_hubs` junctions with the highest degree."""
        return self.junctions.orderBy(F.desc("road_ends"), "place").limit(num_hubs)

    def with_place(self, df: DataFrame, vertex_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the location of the junction whose ID is in `vertex_col`."""
        return df.join(
            self.junctions.select("vertex", "place").toDF(vertex_col, output_col),
            vertex_col,
        )
