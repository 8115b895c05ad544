"""Everything within a distance on the globe, counted without comparing all pairs.

Positions are points in space, so that neither the poles nor the 180th meridian need care, and
lie in small cubes. A cube that is wholly within reach of a position counts as one member of
its neighbourhood, with all it holds; only cubes that the sphere of reach cuts through are
compared position by position. At a busy spot nearly all cubes are whole, and positions with
the same members share one neighbourhood, which is counted once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_008.8  # metres, of a sphere


def usable_position(longitude: Column, latitude: Column) -> Column:
    """Whether a fix can be a place: in range, and not the 0, 0 of a device without one."""
    inside = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    return F.coalesce(inside, F.lit(False))


def _point(longitude: Column, latitude: Column) -> dict[str, Column]:
    across = F.cos(F.radians(latitude)) * EARTH_RADIUS
    return {
        "x": across * F.cos(F.radians(longitude)),
        "y": across * F.sin(F.radians(longitude)),
        "z": F.sin(F.radians(latitude)) * EARTH_RADIUS,
    }


def neighbourhoods(rows: DataFrame, owner: str, value: str, metres: float, parts: int = 8) -> DataFrame:
    """Add ``nearby``, the rows of the same ``owner`` at most ``metres`` away (the row itself
    included), and ``values``, the distinct non-null ``value`` among them.

    ``rows`` have usable ``longitude`` and ``latitude`` in degrees. Distances are along the
    surface. ``parts`` cubes span the reach. Needs ``spark.checkpoint.dir``.
    """
    reach = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))  # the straight line of that arc
    side = reach / parts
    axes = ("x", "y", "z")
    placed = rows.select(F.col(owner).alias("owner"), F.col(value).alias("value"), "longitude", "latitude")
    # Positions are compared by their point, so that 180 degrees east and west are one place.
    placed = placed.withColumns(_point(F.col("longitude"), F.col("latitude")))
    placed = placed.withColumns({f"c{a}": F.floor(F.col(a) / side) for a in axes})
    cube = F.struct(*[f"c{a}" for a in axes])
    held = (
        placed.groupBy("owner", "longitude", "latitude", *axes, cube.alias("cube"), "value")
        .agg(F.count(F.lit(1)).alias("held"))
        .checkpoint()
    )
    positions = held.groupBy("owner", "longitude", "latitude", *axes, "cube").agg(F.sum("held").alias("held"))
    edges = [pick(a).alias(f"{name}_{a}") for a in axes for name, pick in (("low", F.min), ("high", F.max))]
    cubes = positions.groupBy("owner", "cube").agg(*edges)
    # Blocks are as wide as the reach; a cube is shown to the positions of its block and of those beside it.
    block = [F.floor(F.col(f"cube.c{a}") / parts).alias(f"b{a}") for a in axes]
    around = cubes.select("*", *block)
    for a in axes:
        around = around.withColumn(f"b{a}", F.explode(F.sequence(F.col(f"b{a}") - 1, F.col(f"b{a}") + 1)))
    met = positions.select("*", *block).drop("cube", "held").join(around, ["owner", *[f"b{a}" for a in axes]])

    def square(terms):
        return sum((t * t for t in terms), F.lit(0.0))

    nearest = square(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in axes)
    farthest = square(F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a)) for a in axes)
    met = met.where(nearest <= reach**2).select("owner", "longitude", "latitude", *axes, "cube", (farthest <= reach**2).alias("whole"))
    met = met.checkpoint()
    place = F.struct("longitude", "latitude")
    others = positions.select("owner", "cube", place.alias("other"), *[F.col(a).alias(f"o{a}") for a in axes])
    apart = square(F.col(a) - F.col(f"o{a}") for a in axes)
    single = met.where(~F.col("whole")).join(others, ["owner", "cube"]).where(apart <= reach**2)
    # A member is a whole cube (no place of its own) or one position of a cube.
    members = met.where("whole").select("owner", place.alias("place"), "cube", F.lit(None).cast("struct<longitude:double,latitude:double>").alias("other"))
    members = members.unionByName(single.select("owner", place.alias("place"), "cube", "other")).checkpoint()
    # Equal sets of members have equal sums of hashes; two sums of 64 bits leave no room for chance.
    marks = [F.sum(F.xxhash64("cube", "other", F.lit(seed)).cast("decimal(20,0)")).alias(f"mark{seed}") for seed in (1, 2)]
    sets = members.groupBy("owner", "place").agg(*marks)
    shown = sets.groupBy("owner", "mark1", "mark2").agg(F.min("place").alias("place"))
    content = held.select("owner", "cube", place.alias("other"), "value", "held")
    shown_members = shown.join(members, ["owner", "place"])
    counted = (
        shown_members.where("other is null").drop("other").join(content.drop("other"), ["owner", "cube"])
        .unionByName(shown_members.where("other is not null").join(content, ["owner", "cube", "other"]).drop("other"))
        .groupBy("owner", "mark1", "mark2", "value").agg(F.sum("held").alias("held"))
        .groupBy("owner", "mark1", "mark2").agg(F.sum("held").alias("nearby"), F.count("value").alias("values"))
    )
    found = sets.join(counted, ["owner", "mark1", "mark2"]).select("owner", "place.*", "nearby", "values")
    found = found.select(*[F.col(c).alias(f"_{c}") for c in ("owner", "longitude", "latitude")], "nearby", "values")
    same = F.col(owner).eqNullSafe(F.col("_owner"))
    for c in ("longitude", "latitude"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(found, same).select(*rows.columns, "nearby", "values")
