"""The route network: PageRank, connected components and hop distances.

The graph comes from operated flights (Cancelled = 0) with both airport ids.
One aggregate over the facts gives the flights of every route (combined
map-side, so its size is the number of routes, not flights); it is stored, and
nodes, edges and the hub all come from it.  The iterative algorithms then run as
Spark joins and aggregations over that edge list; the driver only loops and
reads one convergence figure per round.  Every few rounds the current state is
checkpointed to the shared checkpoint folder, which cuts the lineage so a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.functions.expressions import count_if
from aerolap.operators.filters import cancelled_predicate
from aerolap.operators.graphs import connected_components
from aerolap.session import checkpoint_dir, stored

DAMPING = 0.85
#: Rounds without a smaller change after which PageRank gives up with an error.
STALLED_ROUNDS = 20


def route_counts(flights: DataFrame) -> DataFrame:
    """All flights (n) and operated flights (w) from src to dst; the one scan of the facts."""
    return stored(flights.groupBy(F.col("OriginAirportID").alias("src"),
                                  F.col("DestAirportID").alias("dst")).agg(
        F.count(F.lit(1)).alias("n"), count_if(cancelled_predicate(False)).alias("w")), "routes")


def route_nodes(routes: DataFrame) -> DataFrame:
    """Airport ids seen as origin or destination of an operated flight."""
    ids = routes.where("w > 0").select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def route_edges(routes: DataFrame) -> DataFrame:
    """Directed edges (src, dst) with weight w = operated flights from src to dst."""
    return routes.where("w > 0").dropna(subset=["src", "dst"]).select("src", "dst", "w")


def route_pagerank(flights: DataFrame, damping: float = DAMPING, tol: float | None = None,
                   checkpoint_every: int = 10,
                   accuracy: float = 1e-8) -> DataFrame:
    """Weighted PageRank of the airports; dangling airports spread their rank evenly.

    Each round every edge sends rank * w / out(src) to its destination, the
    total rank of airports without out-edges is shared by all, and the
    teleport term (1 - damping) / N is added.  One aggregate per round returns
    the L1 change and the next dangling total to the driver (two numbers);
    rounds stop when the change falls below ``tol``.  Round states are cached
    and checkpointed every ``checkpoint_every`` rounds.

    The distance to the fixed point is at most damping / (1 - damping) times the
    last change, and every rank is at least (1 - damping) / N, so by default
    ``tol`` is set to give each rank a relative error below ``accuracy``.
    """
    spark = flights.sparkSession
    checkpoint_dir(spark)
    routes = route_counts(flights)
    edges = route_edges(routes)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .checkpoint())
    nodes = route_nodes(routes)
    flagged = (nodes.join(out, nodes["id"] == out["src"], "left")
               .select("id", F.col("src").isNull().alias("dangling")).checkpoint())
    n = flagged.count()
    if n == 0:
        return spark.createDataFrame([], "airport_id int, pagerank double")
    if tol is None:
        tol = accuracy * (1.0 - damping) / n * (1.0 - damping) / damping
    state = flagged.withColumn("pr", F.lit(1.0 / n))
    dm = state.agg(F.sum(F.when(F.col("dangling"), F.col("pr")))).first()[0] or 0.0
    held = None
    least, since = float("inf"), 0
    for round_no in count(1):
        # Each airport's row joined to its out-links emits its own marker (with its
        # current rank) and one share of rank per link; one grouped sum gives the
        # next ranks and keeps the previous one beside it, so the change needs no
        # second join.  The previous state is referenced once per round.
        joined = state.join(links.withColumnRenamed("src", "id"), "id", "left")
        parts = joined.select(F.explode(F.array(
            F.struct(F.col("id").alias("node"), F.lit(0.0).alias("c"),
                     F.col("dangling").alias("d"), F.col("pr").alias("prev")),
            F.struct(F.col("dst").alias("node"), (F.col("pr") * F.col("p")).alias("c"),
                     F.lit(None).cast("boolean").alias("d"),
                     F.lit(None).cast("double").alias("prev")),
        )).alias("x")).where(F.col("x.node").isNotNull())
        teleport = (1.0 - damping) / n + damping * dm / n
        nxt = parts.groupBy(F.col("x.node").alias("id")).agg(
            F.max("x.d").alias("dangling"), F.sum("x.c").alias("in"),
            F.max("x.prev").alias("prev")).select(
            "id", "dangling", (F.lit(teleport) + F.lit(damping) * F.col("in")).alias("pr"),
            "prev")
        nxt = nxt.checkpoint() if round_no % checkpoint_every == 0 else nxt.cache()
        change, dm = nxt.agg(F.sum(F.abs(F.col("pr") - F.col("prev"))),
                             F.sum(F.when(F.col("dangling"), F.col("pr")))).first()
        dm = dm or 0.0
        if held is not None:
            held.unpersist()
        held = nxt
        state = nxt.select("id", "dangling", "pr")
        if change is None or change < tol:
            break
        # The change shrinks by the damping factor a round until only rounding is left.
        least, since = (change, 0) if change < least else (least, since + 1)
        if since >= STALLED_ROUNDS:
            raise RuntimeError(f"ranks still change by {change} a round; tol={tol} is out of reach")
    return state.select(F.col("id").cast("int").alias("airport_id"), F.col("pr").alias("pagerank"))


def route_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected route graph, labelled by their smallest id."""
    routes = route_counts(flights)
    nodes = route_nodes(routes)
    roots = connected_components(route_edges(routes).select("src", "dst"))
    labels = nodes.join(roots, nodes["id"] == roots["node"], "left").select(
        "id", F.coalesce("root", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").cast("int").alias("airport_id"), F.col("label").cast("int").alias("component_id"),
        "component_size")


def busiest_origin(routes: DataFrame) -> DataFrame:
    """One row: the origin airport with most flights (any status), ties to the smaller id."""
    per = routes.where(F.col("src").isNotNull()).groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("n"))
    return per.orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).select("id")


def min_hops_from_hub(flights: DataFrame, source: int | None = None) -> DataFrame:
    """Fewest operated legs from ``source`` (default: the busiest origin) to each airport.

    Breadth-first search as joins: each round joins the frontier to the edge
    list, keeps airports not reached before, and records the smallest
    predecessor on the previous level as ``via``.
    """
    spark = flights.sparkSession
    checkpoint_dir(spark)
    routes = route_counts(flights)
    edges = route_edges(routes).select("src", "dst")
    if source is None:
        start = busiest_origin(routes)
    else:
        start = spark.createDataFrame([(int(source),)], "id int")
    reached = start.select(F.col("id"), F.lit(0).alias("hops"),
                           F.lit(None).cast("int").alias("via")).checkpoint()
    frontier = reached
    for level in count(1):
        step = (edges.join(frontier.select(F.col("id").alias("src")), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("via")))
        new = (step.join(reached.select("id"), "id", "left_anti")
               .select("id", F.lit(level).alias("hops"), F.col("via").cast("int")).checkpoint())
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new
    return reached.select(F.col("id").cast("int").alias("airport_id"),
                          F.col("hops").cast("int"), F.col("via").cast("int"))
