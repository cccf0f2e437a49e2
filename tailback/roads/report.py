"""Reports on the observation graph: its size, its hubs and its bottlenecks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.groups import first_per_key, union_with_label, top
from tailback.operators.lineage import materialize
from tailback.roads import graph
from tailback.roads.geometry import parse_geometry
from tailback.roads.graph import EDGE_COLS, SOURCE_COLS, TARGET_COLS, VERTEX_COLS
from tailback.schemas import EVENT_ORDER
from tailback.sources.batches import BatchLog
from tailback.sources.topics import Topic

TOP_N = 10
PREVIEW_MESSAGES = 5
PREVIEW_EDGES = 10

# Format strings for the report's bottleneck and hub lines.
EDGE_LINE_FORMAT = (
    "Location: %s | Segment: %s -> %s | Congestion Ratio: %.3f | Delay: %d seconds"
)
HUB_LINE_FORMAT = "Vertex: %s | Degree: %d"

SECTION_TITLES = {
    "vertex_count": "Vertices",
    "edge_count": "Edges",
    "top_connected": "Best connected vertices",
    "lowest_ratio": "Segments with the lowest congestion ratio",
    "highest_delay": "Segments with the highest delay",
}


def _format_vertex(columns: tuple[str, str]) -> Column:
    return F.format_string("%.6f,%.6f", *(F.round(name, 6) for name in columns))


def _format_edge_line() -> Column:
    endpoints = _format_vertex(SOURCE_COLS), _format_vertex(TARGET_COLS)
    ratio = F.round("congestion_ratio", 3)
    return F.format_string(
        EDGE_LINE_FORMAT, "point", *endpoints, ratio, "delay_seconds"
    )


def _format_hub_line() -> Column:
    return F.format_string(HUB_LINE_FORMAT, _format_vertex(SOURCE_COLS), "amount")


def _bottleneck_sort_keys() -> dict[str, Column]:
    """Return the sort key for each bottleneck section. The worst edge has the lowest value."""
    return {
        "lowest_ratio": F.col("congestion_ratio"),
        "highest_delay": -F.col("delay_seconds").cast("long"),
    }


def preview_observations(
    observations: DataFrame, limit: int = PREVIEW_MESSAGES
) -> DataFrame:
    """Return the earliest observations with their speeds and coordinate counts."""
    earliest = top(
        graph.replace_coordinates_with_count(observations), limit, *EVENT_ORDER
    )
    return earliest.select(
        "position", "point", "currentSpeed", "freeFlowSpeed", "num_coordinates"
    )


def summary(vertices: DataFrame, edges: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Summarise the graph's size, highest-degree vertices, and slowest and most delayed edges."""
    count_exprs = F.lit(1).alias("position"), F.count("*").alias("amount")
    degrees = (
        graph.explode_endpoints(edges)
        .groupBy(*VERTEX_COLS)
        .count()
        .toDF(*SOURCE_COLS, "amount")
    )
    sections = {
        "vertex_count": vertices.agg(*count_exprs),
        "edge_count": edges.agg(*count_exprs),
        "top_connected": top(degrees, top_n, F.desc("amount"), *SOURCE_COLS),
        **{
            name: top(edges, top_n, sort_key, *EDGE_COLS)
            for name, sort_key in _bottleneck_sort_keys().items()
        },
    }
    return union_with_label("section", sections).select(
        "section", "position", "amount", *EDGE_COLS
    )


def format_summary_lines(report: DataFrame) -> list[str]:
    """Format a `summary` as text lines.

    Collecting is safe: a summary has two counts and three short lists regardless of graph size.
    """
    text = (
        F.when(F.col("point").isNotNull(), _format_edge_line())
        .when(F.col("src_latitude").isNotNull(), _format_hub_line())
        .otherwise(F.col("amount").cast("string"))
    )
    rows = sorted(report.select("position", "section", text.alias("text")).collect())
    lines = []
    for section, title in SECTION_TITLES.items():
        lines += [f"{title}:", *(row.text for row in rows if row.section == section)]
    return lines


def _load_graph(spark: SparkSession, topic: Topic) -> tuple[DataFrame, DataFrame]:
    """Load observations and edges from one topic read, so they stay consistent as data arrives."""
    observations = materialize(graph.observations(parse_geometry(topic.read(spark))))
    return observations, materialize(graph.build_edges_by_position(observations))


def _print_report(
    observations: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    report = materialize(summary(vertices, edges))
    preview_observations(observations).show(truncate=False)
    edges.show(PREVIEW_EDGES, truncate=False)
    print("\n".join(format_summary_lines(report)))
    return report


def analyse(spark: SparkSession, topic: Topic) -> DataFrame:
    """Build a geometry topic's full graph, print previews, then print and return the summary."""
    observations, edges = _load_graph(spark, topic)
    return _print_report(observations, graph.vertices(observations), edges)


def store_and_analyse(spark: SparkSession, topic: Topic, output_dir: str) -> DataFrame:
    """Write a topic's graph, print its report, and return its edges with endpoint degrees.

    The `vertices` and `edges` tables are committed atomically as the latest batch in `output_dir`.
    """
    observations, edges = _load_graph(spark, topic)
    batch_log = BatchLog(spark, output_dir)
    with batch_log.adding("graph") as staging_dir:
        graph.compute_degrees(edges).write.parquet((staging_dir / "vertices").address)
        edges.write.parquet((staging_dir / "edges").address)
    latest_dir = batch_log.folders()[-1]
    vertices, edges = (
        spark.read.parquet(f"{latest_dir}/{name}") for name in ("vertices", "edges")
    )
    _print_report(observations, vertices, edges)
    return graph.with_endpoint_degrees(edges, vertices)


def find_worst_roads(edges: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the slowest and most delayed roads with moving traffic.

    Each road is ranked by its worst edge and includes a formatted report line.
    """
    moving_edges = edges.filter(F.col("congestion_ratio") > 0)

    def rank_roads(sort_key: Column) -> DataFrame:
        order_cols = ["severity", *EDGE_COLS]
        worst_edges = first_per_key(
            moving_edges.withColumn("severity", sort_key), ["point"], order_cols
        )
        return top(worst_edges, top_n, *order_cols).drop("severity")

    sections = {
        name: rank_roads(sort_key) for name, sort_key in _bottleneck_sort_keys().items()
    }
    return union_with_label("section", sections).withColumn(
        "report_line", _format_edge_line()
    )
