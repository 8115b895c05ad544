"""Pairs of similar texts: shared character pairs, and few typing slips.

Both searches are exact. They compare only texts that share a key which similar texts must
share: a rare character pair, or the same text after deleting a few characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_white_space(text: str | Column) -> Column:
    """The text without any white space, Unicode's included."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}", "")


def character_pairs(text: str) -> Column:
    """The distinct pairs of adjacent characters; none for texts of fewer than two."""
    size = F.length(text)
    places = F.when(size > 1, F.sequence(F.lit(1), size - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.substring(F.col(text), i, F.lit(2))))


def similar_pairs(texts: DataFrame, block: list[str], text: str, share: float) -> DataFrame:
    """Pairs of distinct texts of a block whose character pairs share at least ``share`` of their union.

    Returns ``block``, ``text`` and ``other`` with ``text`` before ``other``. Two such texts must
    share one of each one's rarest character pairs (all but the most frequent ``share`` of them),
    so only texts that meet there are compared. Needs ``spark.checkpoint.dir``.
    """
    sets = texts.select(*block, text).distinct().withColumn("pairs", character_pairs(text)).where(F.size("pairs") > 0)
    spread = sets.select(*block, text, F.explode("pairs").alias("pair"))
    uses = spread.groupBy(*block, "pair").agg(F.count(F.lit(1)).alias("uses"))
    ranked = (
        spread.join(uses.where("uses > 1"), [*block, "pair"], "left")
        .groupBy(*block, text)
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(1)).alias("uses"), "pair"))).alias("ranked"))
        .checkpoint()
    )
    size = F.size("ranked")
    # Rounded down with care: a share such as 0.6 of 5 must not become 3 and a little more.
    needed = F.ceil(size * F.lit(share) - F.lit(1e-9)).cast("int")
    rare = F.slice("ranked", F.lit(1), size - needed + 1)
    keyed = ranked.select(*block, text, F.transform("ranked", lambda r: r["pair"]).alias("pairs"), F.explode(rare).alias("key"))
    keyed = keyed.where("key.uses > 1").withColumn("key", F.col("key.pair"))
    others = keyed.select(*block, "key", F.col(text).alias("other"), F.col("pairs").alias("other_pairs"))
    size, other_size = F.size("pairs"), F.size("other_pairs")
    met = keyed.join(others, [*block, "key"]).where(
        (F.col(text) < F.col("other")) & (size >= other_size * share - 1e-9) & (other_size >= size * share - 1e-9)
    )
    shared = F.size(F.array_intersect("pairs", "other_pairs"))
    alike = shared >= (size + other_size - shared) * F.lit(share) - 1e-9
    return met.where(alike).select(*block, text, "other").distinct()


def deletions(text: str, most: int) -> Column:
    """The text, and every text left after deleting up to ``most`` of its characters."""
    found = reached = F.array(F.col(text))
    for _ in range(most):
        reached = F.array_distinct(F.flatten(F.transform(reached, _one_deleted)))
        found = F.array_union(found, reached)
    return found


def _one_deleted(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def near_records(left: DataFrame, right: DataFrame, first: str, second: str, most: int = 2) -> DataFrame:
    """Pairs of records whose two texts together differ by at most ``most`` edits.

    ``left`` and ``right`` hold distinct ``first`` and ``second``. An edit inserts, deletes or
    replaces a character. Returns both texts of both sides (``other_`` before those of ``right``)
    and ``distance``. Texts within ``n`` edits have a text in common after deleting ``n``
    characters from each, so the records meet on such texts, for every way to divide the edits.
    """

    def keyed(records: DataFrame) -> DataFrame:
        ways = []
        for edits in range(most + 1):
            shortened = records.select("*", F.lit(edits).alias("_edits"), F.explode(deletions(first, edits)).alias("_a"))
            ways.append(shortened.select("*", F.explode(deletions(second, most - edits)).alias("_b")))
        return reduce(DataFrame.unionByName, ways).select(first, second, F.struct("_edits", "_a", "_b").alias("key"))

    other = keyed(right).select("key", F.col(first).alias(f"other_{first}"), F.col(second).alias(f"other_{second}"))
    distance = F.levenshtein(first, f"other_{first}") + F.levenshtein(second, f"other_{second}")
    met = keyed(left).join(other, "key").drop("key").withColumn("distance", distance)
    return met.where(F.col("distance") <= most).distinct()

