"""Traversals of the co-star graph.

Two people are linked when they have acting credits on the same title.  The
traversals never build person pairs: they walk the bipartite graph of
(title, person) memberships instead, person -> title -> person, which has
one edge per distinct credit rather than one per pair of cast members.

The driver only keeps the round counter and a convergence test.  What a round
found is written to the shared folder, which cuts the lineage: a lost executor
recomputes one round, not the whole traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import drop_folder, fresh_folder
from marquee.operators.relational import BROADCAST_MAX_ROWS, checkpointed, stored


def _semi(edges: DataFrame, keys: DataFrame, on: str, n_keys: int) -> DataFrame:
    """Edges whose ``on`` value is among ``keys``; broadcast when few keys."""
    if n_keys <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    return edges.join(keys, on, "left_semi")


def co_star_hops(credits: DataFrame, source: str) -> DataFrame:
    """Least number of co-star links from ``source`` to every reachable person.

    Breadth-first search: each round goes from the newest people to their
    titles and on to the people on those.  What is next to a level lies in the
    level before it, in itself or in the next one, so leaving out the newest
    titles and people is enough to find new ones.  A round writes its own
    people and titles, never those of earlier rounds; all levels are read
    together at the end.  Titles too many to broadcast take their memberships out
    of the graph, so that later rounds shuffle only what no round has reached.
    Repeated credits do not change distances.
    """
    spark = credits.sparkSession
    folder = fresh_folder(spark, "co-star-hops")
    edges = stored(credits.select("tconst", "nconst").distinct(), f"{folder}/memberships/0")
    kept = 0

    def written(found: DataFrame, kind: str, level: int) -> tuple[DataFrame, int]:
        level_rows = stored(found, f"{folder}/{kind}/hops={level}")
        return level_rows, level_rows.count()

    start = edges.where(F.col("nconst") == F.lit(source)).select("nconst").distinct()
    people, n_people = written(start, "people", 0)
    titles = spark.createDataFrame([], "tconst string")
    level = 0
    while n_people > 0:
        level += 1
        titles, n_titles = written(
            _semi(edges, people, "nconst", n_people)
            .select("tconst")
            .distinct()
            .join(titles, "tconst", "left_anti"),
            "titles",
            level,
        )
        if n_titles > BROADCAST_MAX_ROWS:
            reached = titles.withColumn("reached", F.lit(True))
            parted = stored(edges.join(reached, "tconst", "left"), f"{folder}/memberships/{level}")
            drop_folder(spark, f"{folder}/memberships/{kept}")
            kept = level
            casts = parted.where("reached").select("nconst")
            edges = parted.where("reached IS NULL").drop("reached")
        else:
            casts = _semi(edges, titles, "tconst", n_titles).select("nconst")
        people, n_people = written(
            casts.distinct().join(people, "nconst", "left_anti"), "people", level
        )
    return spark.read.schema("nconst string, hops int").parquet(f"{folder}/people")


def _rooted(parents: DataFrame, folder: str) -> DataFrame:
    """(person, component): follow each person's parent up to one that is its own parent.

    Every step takes the parent's parent, which halves the way that is left.  Both
    sides of the join are written tables, so adaptive execution can split the parent of
    a giant component.
    """
    step, moved = 0, True
    while moved:
        step += 1
        up = parents.select(F.col("person").alias("component"), F.col("component").alias("above"))
        jumped = stored(
            parents.join(up, "component").select(
                "person", F.col("above").alias("component"), (F.col("above") < F.col("component")).alias("moved")
            ),
            f"{folder}/step={step}",
        )
        moved = not jumped.where("moved").isEmpty()
        parents = jumped.select("person", "component")
    return parents


def co_star_components(credits: DataFrame) -> DataFrame:
    """Label every performer with the smallest nconst of their component.

    People are numbered in the order of their ids, so that labels are numbers.
    In each round, everybody points to the smallest person they share a title with,
    and all who lead to the same person are merged into that one.  Those who are left
    share no title with a smaller person, so each round leaves at most half of the people
    that still have co-stars, and later rounds only handle what is left of the graph.
    Merging goes to the smaller number, so the last label is the smallest id.  A
    person without co-stars keeps their own id.
    """
    folder = fresh_folder(credits.sparkSession, "co-star-components")
    named = stored(credits.select("tconst", "nconst").distinct(), f"{folder}/memberships")
    people = checkpointed(
        named.select("nconst").distinct().orderBy("nconst")
        .withColumn("person", F.monotonically_increasing_id())
    )
    edges = stored(named.join(people, "nconst").select("tconst", "person"), f"{folder}/edges/0")
    labels = people.withColumn("component", F.col("person"))
    level = 0
    while True:
        level += 1
        least = (
            edges.groupBy("tconst")
            .agg(F.min("person").alias("least"), F.max("person").alias("most"))
            .where("least < most")
        )
        parents = stored(
            edges.join(least, "tconst").groupBy("person").agg(F.min("least").alias("component")),
            f"{folder}/parents/{level}",
        )
        if parents.isEmpty():
            break
        roots = _rooted(parents, f"{folder}/roots/{level}")
        merged = roots.select(F.col("person").alias("component"), F.col("component").alias("root"))
        labels = labels.join(merged, "component", "left").select(
            "nconst", "person", F.coalesce("root", "component").alias("component"))
        edges = stored(
            edges.join(roots, "person").select("tconst", F.col("component").alias("person")).distinct(),
            f"{folder}/edges/{level}",
        )
    names = people.select(
        F.col("person").alias("component"), F.col("nconst").alias("component_name")
    )
    return labels.join(names, "component").select("nconst", F.col("component_name").alias("component"))
