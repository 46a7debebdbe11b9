"""Table and column lineage: edge lists and impact search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import checkpoint_root


def edges(links: DataFrame, level: str = "table") -> DataFrame:
    """Distinct dependencies at table or column level with counts and time span."""
    if level == "table":
        base = links.where(
            F.col("source_table_full_name").isNotNull() & F.col("target_table_full_name").isNotNull()
        ).select(
            F.col("source_table_full_name").alias("source_table"),
            F.lit(None).cast("string").alias("source_column"),
            F.col("target_table_full_name").alias("target_table"),
            F.lit(None).cast("string").alias("target_column"),
            "event_time",
        )
    elif level == "column":
        base = links.where(
            F.col("source_table_full_name").isNotNull()
            & F.col("source_column_name").isNotNull()
            & F.col("target_table_full_name").isNotNull()
            & F.col("target_column_name").isNotNull()
        ).select(
            F.col("source_table_full_name").alias("source_table"),
            F.col("source_column_name").alias("source_column"),
            F.col("target_table_full_name").alias("target_table"),
            F.col("target_column_name").alias("target_column"),
            "event_time",
        )
    else:
        raise ValueError("level must be 'table' or 'column'")
    return base.groupBy("source_table", "source_column", "target_table", "target_column").agg(
        F.count(F.lit(1)).alias("links"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def entity_types(links: DataFrame) -> DataFrame:
    return links.select("entity_type").distinct()


def table_graph(links: DataFrame, direction: str = "downstream") -> DataFrame:
    """Distinct table edges oriented for a search: columns ``src``, ``dst``.

    Downstream follows source to target; upstream follows target back to
    the tables it reads from.
    """
    pairs = links.where(
        F.col("source_table_full_name").isNotNull() & F.col("target_table_full_name").isNotNull()
    ).select(
        F.col("source_table_full_name").alias("s"), F.col("target_table_full_name").alias("t")
    ).distinct()
    if direction == "downstream":
        return pairs.select(F.col("s").alias("src"), F.col("t").alias("dst"))
    if direction == "upstream":
        return pairs.select(F.col("t").alias("src"), F.col("s").alias("dst"))
    raise ValueError("direction must be 'upstream' or 'downstream'")


def busiest_source(links: DataFrame) -> str | None:
    """The table with the most distinct downstream tables (ties by name)."""
    graph = table_graph(links, "downstream")
    row = (
        graph.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("src"))
        .select("src")
        .first()
    )
    return row[0] if row else None


def _spread(graph: DataFrame, reached: DataFrame, depth: int, max_depth: int | None = None) -> DataFrame:
    """All ``(node, depth)`` that the edges ``(src, dst)`` lead to from those ``reached``, which are at ``depth``.

    Breadth-first search as a loop of joins: each round joins the newest
    nodes to the edges, removes nodes already reached (a left anti join),
    and stops when a round adds nothing or ``max_depth`` is reached, so
    cycles end. Each round checkpoints only the nodes that it adds, which
    are the next frontier.
    """
    frontier = reached
    while (max_depth is None or depth < max_depth) and not frontier.isEmpty():
        depth += 1
        frontier = (
            frontier.join(graph, frontier.node == graph.src)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        reached = reached.unionByName(frontier)
    return reached


def impact(
    links: DataFrame,
    start: str,
    direction: str = "downstream",
    max_depth: int | None = None,
) -> DataFrame:
    """Every table reachable from ``start`` with its fewest steps; the start itself only if a cycle leads back to it."""
    spark = links.sparkSession
    checkpoint_root(spark)
    graph = table_graph(links, direction).persist()
    first = graph.where(F.col("src") == start).select(F.col("dst").alias("node")).distinct()
    reached = _spread(graph, first.withColumn("depth", F.lit(1)).checkpoint(), 1, max_depth)
    graph.unpersist()
    return reached.select(F.col("node").alias("table_name"), "depth")


def _written_and_read(links: DataFrame) -> DataFrame:
    """``(table_name, written, event_time, event_date)``: each write and read of a table. A table that a record copies to itself is only written."""
    source, target = F.col("source_table_full_name"), F.col("target_table_full_name")
    uses = F.array(
        F.struct(target.alias("table_name"), F.lit(True).alias("written")),
        F.struct(F.when(~source.eqNullSafe(target), source).alias("table_name"), F.lit(False).alias("written")),
    )
    return links.select(F.explode(uses).alias("use"), "event_time", "event_date").select("use.*", "event_time", "event_date").where("table_name IS NOT NULL")


def unread_tables(links: DataFrame, since: dt.date) -> DataFrame:
    """``(table_name, last_written, last_read)`` of tables written but not read from ``since`` on; the times are those of the whole log."""
    recent = F.col("event_date") >= F.lit(since)
    uses = _written_and_read(links).groupBy("table_name").agg(
        F.max(F.when(F.col("written"), F.col("event_time"))).alias("last_written"),
        F.max(F.when(~F.col("written"), F.col("event_time"))).alias("last_read"),
        F.count_if(recent & F.col("written")).alias("writes"),
        F.count_if(recent & ~F.col("written")).alias("reads"),
    )
    return uses.where("writes > 0 AND reads = 0").drop("writes", "reads")


def writing_jobs(links: DataFrame, since: dt.date) -> DataFrame:
    """Distinct ``(table_name, job_id)`` of jobs that wrote a table from ``since`` on."""
    writes = links.where((F.col("event_date") >= F.lit(since)) & (F.col("entity_type") == "JOB"))
    pairs = writes.select(F.col("target_table_full_name").alias("table_name"), F.col("entity_id").alias("job_id"))
    return pairs.dropna().distinct()


def column_exposure(links: DataFrame, sensitive: DataFrame | None = None, column: str = "customer_key") -> DataFrame:
    """Every column that data of sensitive columns flows into, with the fewest links to it and who reads its table.

    ``sensitive`` holds ``(table_name, column_name)``; without it, every column
    named ``column`` is sensitive. These have depth 0. Readers are the distinct
    users of all records that read the table, whichever columns they name.
    """
    checkpoint_root(links.sparkSession)
    node = lambda side: F.struct(F.col(f"{side}_table").alias("table_name"), F.col(f"{side}_column").alias("column_name"))
    graph = edges(links, "column").select(node("source").alias("src"), node("target").alias("dst")).checkpoint()
    nodes = graph.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    if sensitive is None:
        first = nodes.where(F.col("node.column_name") == column)
    else:
        named = sensitive.select(F.struct("table_name", "column_name").alias("node"))
        first = nodes.join(named, "node", "left_semi")
    reached = _spread(graph, first.withColumn("depth", F.lit(0)).checkpoint(), 0)
    reads = links.groupBy(F.col("source_table_full_name").alias("table_name")).agg(
        F.countDistinct("created_by").alias("readers"), F.max("event_time").alias("last_read")
    )
    return reached.select("node.*", "depth").join(reads, "table_name", "left").select(
        "table_name", "column_name", "depth", F.coalesce("readers", F.lit(0)).alias("readers"), "last_read"
    )
