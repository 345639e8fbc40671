"""A Merkle manifest of a dataset, and the climb from every document to its root.

Each document is a leaf.  The leaves of a source form a tree in which three neighbours have one
parent, and the roots of the sources form a last tree above them.  Built levels are stored as
rows that are linked to their parent: a row is a page, which holds five levels of up to 243
nodes.  A recursive query climbs from every page of leaves to the root.  On its way it appends the
siblings that a proof needs and folds the hash that each document has now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.order import numbered
from tessera.session import materialize

FAN, LEVELS = 3, 5
PAGE = FAN ** LEVELS
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Number of the tree over the sources.
TOP = -1


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values as text, each after its byte count and a colon; null is a dash."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(value.cast("string")) for value in values]), 256)


def levels_of(nodes: Column, depth: Column) -> Column:
    """The nodes, then ``depth`` levels above them; every three neighbours have one parent."""
    def parents(below: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(below), F.lit(FAN)), lambda k: F.sha2(
            F.array_join(F.slice(below, k, F.lit(FAN)), ""), 256))

    kind = "array<array<string>>"
    return F.aggregate(F.array_repeat(F.lit(0), depth), F.array(nodes).cast(kind), lambda levels, _: F.concat(
        levels, F.array(parents(F.element_at(levels, -1)))).cast(kind))


def pages_of(nodes: DataFrame, tier: int) -> DataFrame:
    """One tier of pages from nodes (tree, n, i, digest, leaf); ``n`` counts the nodes of the tree."""
    paged = nodes.groupBy("tree", "n", F.floor(F.col("i") / PAGE).alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("i", "digest", "leaf"))).alias("items"))
    depth = F.size(F.filter(F.array(*[F.lit(FAN ** k) for k in range(LEVELS)]), lambda reach: reach < F.col("n")))
    levels = F.when(F.size("items") > 0, levels_of(F.col("items.digest"), depth))
    more, below_top = F.col("n") > PAGE, F.col("tree") != TOP
    up = F.when(more, F.col("page")).when(below_top, F.col("tree"))
    name = lambda tree, level, page: F.concat_ws(".", tree.cast("string"), level.cast("string"), page.cast("string"))
    above = F.floor(up / PAGE)
    return materialize(paged.select(
        "tree", "n", "page", name(F.col("tree"), F.lit(tier), F.col("page")).alias("id"),
        F.when(more, name(F.col("tree"), F.lit(tier + 1), above)).when(below_top, name(F.lit(TOP), F.lit(0), above)).alias("parent"),
        (up % PAGE).cast("int").alias("place"), (~more & below_top).alias("closes"), levels.alias("levels"),
        F.col("items.leaf").alias("leaves")), "manifest-pages")


def top_of(levels: str) -> str:
    return f"element_at(element_at({levels}, -1), 1)"


def tree_pages(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """All tiers of the trees whose lowest nodes are given; ``largest`` is their greatest ``n``."""
    tiers = [pages_of(nodes, 0)]
    while largest > PAGE:
        following = tiers[-1].where(F.col("n") > PAGE).select(
            "tree", F.ceil(F.col("n") / PAGE).alias("n"), F.col("page").alias("i"), F.expr(top_of("levels")).alias("digest"),
            F.lit(None).cast(nodes.schema["leaf"].dataType).alias("leaf"))
        tiers.append(pages_of(following, len(tiers)))
        largest = -(-largest // PAGE)
    return tiers


def build_manifest(docs: DataFrame, present: dict[str, Column] | None = None) -> DataFrame:
    """The linked pages of the manifest of all documents.

    ``present`` gives columns as they are in a copy that is to be checked; without it the copy
    equals the documents.  Sources are ordered by their bytes, null first, documents of a source
    by ``doc_id``, null first, then by their hash.  Repeated rows are leaves of their own; an
    empty table has no pages.  Columns other than ``COLUMNS`` do not count.
    """
    present = present or {}
    leaves = materialize(docs.select(
        F.col("source").cast("string").alias("source"), "doc_id", leaf_digest([F.col(c) for c in COLUMNS]).alias("digest"),
        leaf_digest([present.get(c, F.col(c)) for c in COLUMNS]).alias("present")), "manifest-leaves")
    ordered = numbered(leaves, ["source", "doc_id", "digest"], "position")
    # a source is counted by the stretches it lies in, as one may hold most documents
    stretches = ordered.groupBy("source", "part").agg(F.min("position").alias("low"), F.count("*").alias("n"))
    sources = numbered(stretches.groupBy("source").agg(F.min("low").alias("first"), F.sum("n").alias("n")), ["source"], "tree").drop("part")
    size = sources.agg(F.count("*").alias("n"), F.max("n").alias("largest")).first()
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    known = stretches.alias("s").join(sources.alias("t"), same).select("s.source", "s.part", "t.tree", "t.n", "t.first")
    placed = ordered.alias("o").join(known.alias("k"), (F.col("o.part") == F.col("k.part")) & F.col("o.source").eqNullSafe(F.col("k.source")))
    tiers = tree_pages(placed.select("k.tree", "k.n", (F.col("position") - F.col("first")).alias("i"), "digest",
                                     F.struct("o.doc_id", "digest", "present").alias("leaf")), size["largest"] or 0)
    roots = None
    for tier in tiers:
        closing = tier.where("closes").select(
            F.lit(TOP).cast("long").alias("tree"), F.lit(size["n"]).alias("n"), F.col("tree").alias("i"),
            F.expr(top_of("levels")).alias("digest"), F.lit(None).cast(tier.schema["leaves"].dataType.elementType).alias("leaf"))
        roots = closing if roots is None else roots.unionAll(closing)
    pages = None
    for tier in tiers + tree_pages(roots, size["n"]):
        pages = tier if pages is None else pages.unionAll(tier)
    return pages.select("id", "parent", "place", "closes", "levels", "leaves")


def siblings(levels: str, place: str) -> str:
    """SQL for the hashes beside the way up from ``place``, level by level from left to right."""
    return f"""aggregate(slice({levels}, 1, size({levels}) - 1), struct(int({place}) as i, '' as found), (s, nodes) -> struct(
        int(s.i div {FAN}) as i, concat(s.found, array_join(slice(nodes, s.i - s.i % {FAN} + 1, s.i % {FAN}), ''),
        array_join(slice(nodes, s.i + 2, {FAN - 1} - s.i % {FAN}), '')) as found), s -> s.found)"""


def folded(levels: str, place: str, digest: str) -> str:
    """SQL for the hash at the top of a page if the node at ``place`` had ``digest``."""
    return f"""aggregate(slice({levels}, 1, size({levels}) - 1), struct(int({place}) as i, {digest} as up), (s, nodes) -> struct(
        int(s.i div {FAN}) as i, sha2(concat(array_join(slice(nodes, s.i - s.i % {FAN} + 1, s.i % {FAN}), ''), s.up,
        array_join(slice(nodes, s.i + 2, {FAN - 1} - s.i % {FAN}), '')), 256) as up), s -> s.up)"""


CLIMB = f"""
WITH RECURSIVE climb(page, parent, place, top, subroot, others, present) AS (
  SELECT id, parent, place, {top_of("levels")}, CASE WHEN closes THEN {top_of("levels")} END, '',
         transform(leaves, (leaf, k) -> {folded("levels", "k", "leaf.present")})
  FROM {{pages}} WHERE leaves[0] IS NOT NULL
  UNION ALL
  SELECT c.page, p.parent, p.place, {top_of("p.levels")},
         coalesce(c.subroot, CASE WHEN p.closes THEN {top_of("p.levels")} END),
         concat(c.others, {siblings("p.levels", "c.place")}),
         transform(c.present, digest -> {folded("p.levels", "c.place", "digest")})
  FROM climb c JOIN {{pages}} p ON p.id = c.parent)
SELECT page, top AS root, subroot, others, present FROM climb WHERE parent IS NULL
"""


def climb(pages: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root, siblings, folded_root and verified for every leaf.

    ``siblings`` holds the hashes of the proof from the leaf to the root, joined.
    ``folded_root`` is the root that the present hash leads to; it equals ``root`` if the document
    is unchanged.
    """
    spark = pages.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the rows grow with the dataset
    try:
        reached = materialize(spark.sql(CLIMB, pages=pages), "manifest-climb")
    finally:
        spark.conf.set(limit, before)
    own = F.expr(f"""transform(leaves, (leaf, k) -> struct(leaf.doc_id as doc_id, leaf.digest as leaf, subroot, root,
        concat({siblings("levels", "k")}, others) as siblings, present[k] as folded_root))""")
    found = pages.join(reached, F.col("id") == F.col("page")).select(F.inline(own))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
