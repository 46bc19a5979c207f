"""Collaboration graph: actors and directors linked by the films they share.

Both jobs iterate joins and aggregates until nothing changes, and cut the
lineage of each round with ``checkpoint()`` in the shared checkpoint folder,
so a lost executor re-runs one round, not the whole history.

* Connected components use the alternating large-star / small-star
  algorithm (Kiveris et al., "Connected Components in MapReduce and
  Beyond", 2014), which converges in O(log^2 n) rounds and never holds
  more edges than the input.  A component is named by its least vertex.
* Degrees of separation are a breadth-first search over the bipartite
  actor-director graph: each round expands the newest actors to their
  directors and those directors to their actors, so every edge is followed
  at most once and no actor-to-actor pair list is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.winners import top_actor
from cinelytics.session import ensure_checkpoint_dir, work_path

ACTOR_PREFIX = "A:"
DIRECTOR_PREFIX = "D:"


def _vertices_and_links(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    actors = films.where(F.col("actor").isNotNull()).select(
        F.concat(F.lit(ACTOR_PREFIX), "actor").alias("vertex"))
    directors = films.where(F.col("director").isNotNull()).select(
        F.concat(F.lit(DIRECTOR_PREFIX), "director").alias("vertex"))
    vertices = actors.unionByName(directors).distinct()
    linked = films.where(F.col("actor").isNotNull() & F.col("director").isNotNull())
    a = F.concat(F.lit(ACTOR_PREFIX), "actor")
    d = F.concat(F.lit(DIRECTOR_PREFIX), "director")
    return vertices, linked.select(a.alias("a"), d.alias("b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges from (a, b) pairs, without self loops or repeats."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the least vertex of u's closed neighbourhood.

    The least vertices are saved before the join, so both of its sides are
    plain shuffles and adaptive execution can split a hub's neighbours.
    """
    adj = _both_ways(edges)
    least = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return _canonical(adj.where(F.col("v") > F.col("u")).join(least, "u")
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    lower = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    least = lower.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    spokes = lower.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centres))


def _star_violations(edges: DataFrame) -> int:
    """Vertices that keep the graph from being a forest of stars centred on their least vertex.

    In such a forest every vertex that is the larger end of an edge has
    exactly one edge, and no vertex is both a larger and a smaller end.  Both
    conditions are read from one aggregate over the vertices' roles.
    """
    roles = (edges.select(F.col("hi").alias("x"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo"))
             .unionByName(edges.select(F.col("lo").alias("x"), F.lit(0).alias("as_hi"),
                                       F.lit(1).alias("as_lo"))))
    per_vertex = roles.groupBy("x").agg(F.sum("as_hi").alias("hi"), F.max("as_lo").alias("lo"))
    return per_vertex.where((F.col("hi") > 1) | ((F.col("hi") > 0) & (F.col("lo") > 0))).count()


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every linked vertex but each component's least one, which names it.

    ``links`` holds undirected links in columns ``a`` and ``b``; links of a
    vertex to itself and repeated ones do no harm.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _canonical(links).checkpoint()
    while _star_violations(edges):
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
    return edges.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))


def collaboration_components(films: DataFrame) -> DataFrame:
    """Every actor ('A:name') and director ('D:name') vertex with its component's least vertex."""
    vertices, links = _vertices_and_links(films)
    return (vertices.join(connected_components(links), "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


# The same components in DuckDB SQL: labels improve along edges until none changes.
COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT 'A:' || actor AS a, 'D:' || director AS d FROM films
      WHERE actor IS NOT NULL AND director IS NOT NULL),
adj AS (SELECT a AS u, d AS v FROM e UNION SELECT d, a FROM e),
vx AS (SELECT 'A:' || actor AS x FROM films WHERE actor IS NOT NULL
       UNION SELECT 'D:' || director FROM films WHERE director IS NOT NULL),
cc(vertex, component) USING KEY (vertex) AS (
  SELECT x, x FROM vx
  UNION
  SELECT p.u, p.c FROM (
    SELECT adj.u, min(w.component) AS c FROM cc w JOIN adj ON adj.v = w.vertex GROUP BY adj.u) p
  JOIN recurring.cc r ON r.vertex = p.u
  WHERE p.c < r.component)
SELECT vertex, component FROM cc
"""


def actor_separation(films: DataFrame) -> DataFrame:
    """Hops from the actor with most films to every actor reachable through shared directors.

    Each round writes only the actors and directors it reached first; earlier
    rounds are read back together.
    """
    spark = films.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_path(spark, "separation")
    links = (films.where(F.col("actor").isNotNull() & F.col("director").isNotNull())
             .select("actor", "director").distinct().checkpoint(eager=True))
    top_actor(films).select("actor").write.parquet(f"{path}/actors/hops=0")
    links.select("director").limit(0).write.parquet(f"{path}/directors/hops=0")
    hops = 0
    while True:
        reached = spark.read.parquet(f"{path}/actors")
        newest = spark.read.parquet(f"{path}/actors/hops={hops}")
        if newest.isEmpty():
            return reached.select("actor", F.col("hops").cast("int").alias("hops"))
        hops += 1
        (newest.join(links, "actor").select("director").distinct()
         .join(spark.read.parquet(f"{path}/directors").select("director"), "director", "left_anti")
         .write.parquet(f"{path}/directors/hops={hops}"))
        (spark.read.parquet(f"{path}/directors/hops={hops}").join(links, "director").select("actor").distinct()
         .join(reached.select("actor"), "actor", "left_anti")
         .write.parquet(f"{path}/actors/hops={hops}"))


# The same search in DuckDB SQL: each level adds the actors first reached through a director.
ACTOR_SEPARATION_SQL = """
WITH RECURSIVE
l AS (SELECT DISTINCT actor, director FROM films WHERE actor IS NOT NULL AND director IS NOT NULL),
src AS (SELECT actor FROM films WHERE actor IS NOT NULL GROUP BY actor
        ORDER BY count(*) DESC, actor DESC LIMIT 1),
sep(actor, hops) USING KEY (actor) AS (
  SELECT actor, 0 FROM src
  UNION
  SELECT n.actor, min(w.hops) + 1 FROM sep w
    JOIN l a ON a.actor = w.actor
    JOIN l n ON n.director = a.director
  WHERE NOT EXISTS (SELECT 1 FROM recurring.sep r WHERE r.actor = n.actor)
  GROUP BY n.actor)
SELECT actor, CAST(hops AS INTEGER) AS hops FROM sep
"""
