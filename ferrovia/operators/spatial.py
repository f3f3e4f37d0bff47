"""Spatial joins expressed as equi-joins on grid cells.

Spark has no spatial index; a bare distance predicate would plan as a nested
loop over all pairs. Each operator here first pairs rows that share a grid
cell (a hash join), then applies the exact distance test.

Skew: points cluster around stations, so one cell may hold a large share of
one side. The denser side of a cell is dealt to several sub-keys and the other
side is copied to each of them, so a hot cell is worked on by several tasks.
Radius pairs measure how many sub-keys each cell needs; geodesic searches use
a fixed number (``salt``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ferrovia.functions import geo
from ferrovia.session import materialize

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

# Cell sizes in degrees for geodesic searches, finest first. The last level
# spans the globe, so its 3 x 3 block holds every target.
GEODESIC_LEVELS_DEG = (0.05, 0.2, 0.8, 3.2, 12.8, 51.2, 204.8)
# Lower bounds used to prove that nothing outside a 3 x 3 block is nearer:
# a degree of latitude is at least 110.5 km on WGS84, and no radius of
# curvature is below 6335 km.
_MIN_METRES_PER_DEG_LAT = 110_500.0
_MIN_RADIUS_M = 6_335_000.0
# No radius of curvature is above this one.
_MAX_RADIUS_M = 6_400_000.0
# Levels of the tree of target cells, as indexes of GEODESIC_LEVELS_DEG from the root on. Cells of the
# first four levels are so large that the globe has at most 102,000 of them.
_TREE_LEVELS = (5, 4, 3, 2, 1)


def _salted(df: DataFrame, key_cols: Sequence[str], salt: int) -> DataFrame:
    if salt <= 1:
        return df.withColumn("_salt", F.lit(0))
    return df.withColumn("_salt", F.pmod(F.xxhash64(*key_cols), F.lit(salt)).cast("int"))


def _replicated(df: DataFrame, salt: int) -> DataFrame:
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(max(salt, 1) - 1))))


def _neighbour_cells(cx: Column, cy: Column) -> Column:
    return F.explode(F.array(*[F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy"))
                               for dx, dy in _NEIGHBOURS]))


# ------------------------------------------------------------- flat radius
def _with_flat_xy(df: DataFrame) -> DataFrame:
    return df.filter("lat is not null and lon is not null").withColumns(
        {"_x": geo.flat_x_km("lon"), "_y": geo.flat_y_km("lat")})


def flat_pairs_within(left: DataFrame, right: DataFrame, radius_km: float,
                      right_keys: Sequence[str], part_rows: int = 20_000) -> DataFrame:
    """All (left, right) pairs whose flat-projection distance is at most ``radius_km``.

    Both inputs carry ``lat`` and ``lon``; rows with a NULL coordinate pair
    with nothing. Cells are ``radius_km`` wide, so every pair within the
    radius shares a cell once the left side is copied to its 3 x 3
    neighbourhood, and each pair is produced exactly once. A cell with more than
    ``part_rows`` right rows is dealt to as many parts as it needs. Adds
    ``distance_km`` (unrounded); the join columns are dropped.
    """
    size = float(radius_km)
    lft = (_with_flat_xy(left).drop("lat", "lon").withColumnsRenamed({"_x": "_lx", "_y": "_ly"})
           .withColumn("_cell", _neighbour_cells(F.floor(F.col("_lx") / size), F.floor(F.col("_ly") / size)))
           .withColumns({"_cx": F.col("_cell.cx"), "_cy": F.col("_cell.cy")}).drop("_cell"))
    rgt = (_with_flat_xy(right).drop("lat", "lon").withColumnsRenamed({"_x": "_rx", "_y": "_ry"})
           .withColumns({"_cx": F.floor(F.col("_rx") / size), "_cy": F.floor(F.col("_ry") / size)}))
    dense = (rgt.groupBy("_cx", "_cy").count().filter(F.col("count") > part_rows)
             .select("_cx", "_cy", F.ceil(F.col("count") / part_rows).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    rgt = rgt.join(dense, ["_cx", "_cy"], "left").withColumn("_part", F.pmod(F.xxhash64(*right_keys), parts)).drop("_parts")
    lft = lft.join(dense, ["_cx", "_cy"], "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return (lft.join(rgt, ["_cx", "_cy", "_part"])
               .withColumn("distance_km", geo.flat_distance_km("_lx", "_ly", "_rx", "_ry"))
               .filter(F.col("distance_km") <= F.lit(size))
               .drop("_cx", "_cy", "_part", "_lx", "_ly", "_rx", "_ry"))


# Sides of the square cells of ``count_in_circles`` are powers of two of this many km.
_SMALLEST_CELL_KM = 1 / 64
_HALVINGS = 2


def count_in_circles(centres: DataFrame, points: DataFrame, key: str, group: str, weight: str,
                     radii_km: Sequence[float], measure: Callable[[Column], Column] = lambda km: km) -> DataFrame:
    """Sum of ``weight`` per centre, radius and ``group`` over the points in the circle: no pairs are built for most.

    Each circle is cut into square cells, large ones inside and ever smaller ones towards its edge. Cells wholly
    inside add their stored sums; only points in the small cells on the edge are measured one by one. Distances are
    those of the flat projection; ``measure`` may round them, by less than a metre. Rows with a NULL coordinate
    count nowhere. Returns ``key``, ``radius_km``, ``group`` and ``weight``; a group without points has no row.
    """
    margin = 0.001
    levels = {r: max(0, math.floor(math.log2(r / 16 / _SMALLEST_CELL_KM))) for r in radii_km}
    circles = F.explode(F.array(*[F.struct(F.lit(float(r)).alias("radius_km"), F.lit(fine + _HALVINGS).alias("level"))
                                  for r, fine in levels.items()]))

    def side(level: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), level) * _SMALLEST_CELL_KM

    def reach(sign: int) -> Column:
        """Distance from the centre to the nearest (-1) or farthest (1) place of the cell."""
        half = side(F.col("level")) / 2
        gaps = [F.greatest(F.abs(F.col(at) - (F.col(c) + 0.5) * 2 * half) + sign * half, F.lit(0.0))
                for at, c in (("_x", "_cx"), ("_y", "_cy"))]
        return F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1])

    def span(at: str) -> Column:
        return F.explode(F.sequence(*[F.floor((F.col(at) + d * (F.col("radius_km") + margin)) / side(F.col("level")))
                                      for d in (-1, 1)]))

    inside = reach(1) <= F.col("radius_km") - margin
    cells = (_with_flat_xy(centres).select(key, "_x", "_y", circles.alias("_c")).select(key, "_x", "_y", "_c.*")
             .withColumn("_cx", span("_x")).withColumn("_cy", span("_y")).filter(reach(-1) <= F.col("radius_km") + margin))
    for _ in range(_HALVINGS):
        quarters = F.array(*[F.struct((F.col("level") - 1).alias("level"), (F.col("_cx") * 2 + i).alias("_cx"),
                                      (F.col("_cy") * 2 + j).alias("_cy")) for i in (0, 1) for j in (0, 1)])
        whole = F.array(F.struct("level", "_cx", "_cy"))
        cells = (cells.select(key, "_x", "_y", "radius_km", F.explode(F.when(inside, whole).otherwise(quarters)).alias("_c"))
                 .select(key, "_x", "_y", "radius_km", "_c.*").filter(reach(-1) <= F.col("radius_km") + margin))

    def at_levels(df: DataFrame, wanted: set[int]) -> DataFrame:
        return df.withColumn("level", F.explode(F.array(*map(F.lit, sorted(wanted))))).withColumns(
            {c: F.call_function("shiftright", F.col(c), F.col("level")) for c in ("_cx", "_cy")})

    placed = _with_flat_xy(points).select(
        group, weight, F.col("_x").alias("_px"), F.col("_y").alias("_py"),
        F.floor(F.col("_x") / _SMALLEST_CELL_KM).alias("_cx"), F.floor(F.col("_y") / _SMALLEST_CELL_KM).alias("_cy"))
    finest = min(levels.values())
    base = placed.withColumns({c: F.floor(F.col(c) / 2 ** finest) * 2 ** finest for c in ("_cx", "_cy")})
    sums = at_levels(base.groupBy("_cx", "_cy", group).agg(F.sum(weight).alias(weight)),
                     {fine + k for fine in levels.values() for k in range(_HALVINGS + 1)})
    sums = sums.groupBy("level", "_cx", "_cy", group).agg(F.sum(weight).alias(weight))
    cell = ["level", "_cx", "_cy"]
    # A circle becomes hundreds of cells, which the size of the table of centres does not show: no broadcast.
    full = cells.filter(inside).hint("merge").join(sums, cell)
    edge = (cells.filter(~inside).hint("merge").join(at_levels(placed, set(levels.values())), cell)
            .filter(measure(geo.flat_distance_km("_x", "_y", "_px", "_py")) <= F.col("radius_km")))
    out = [key, "radius_km", group]
    return (full.select(*out, weight).unionByName(edge.select(*out, weight))
            .groupBy(*out).agg(F.sum(weight).alias(weight)))


# ---------------------------------------------------------- geodesic search
def _lower_bound_m(lat: Column, deg: float) -> Column:
    """Smallest geodesic distance from a point to anything outside its 3 x 3 block."""
    lat_bound = F.lit(deg * _MIN_METRES_PER_DEG_LAT)
    lon_bound = F.lit(_MIN_RADIUS_M) * F.asin(
        F.least(F.lit(1.0), F.cos(F.radians(F.abs(lat))) * F.lit(math.sin(math.radians(min(deg, 90.0))))))
    return F.least(lat_bound, lon_bound)


def _cells(df: DataFrame, lat: str, lon: str, deg: float) -> DataFrame:
    return (df.withColumn("_cx", F.floor(F.col(lat) / deg).cast("long"))
              .withColumn("_cy", F.floor(F.col(lon) / deg).cast("long")))


def _block_cells(df: DataFrame, lat: str, lon: str, deg: float) -> DataFrame:
    out = df.withColumn("_cell", _neighbour_cells(F.floor(F.col(lat) / deg).cast("long"),
                                                  F.floor(F.col(lon) / deg).cast("long")))
    return (out.withColumn("_cx", F.col("_cell.cx")).withColumn("_cy", F.col("_cell.cy"))
               .drop("_cell"))


def _nearest_cells(points: DataFrame, targets: DataFrame, point_key: Sequence[str]) -> DataFrame:
    """Each point with the cells (of the last tree level) that can hold its nearest target.

    Walks down a tree of cells that hold targets, each four times as wide and high as its children. At every
    level a cell stays only if its nearest place is no farther than the farthest place of another cell. Both are
    known to 1 % of the distance, so a point on the other side of the globe keeps a strip of cells.
    """
    deg = GEODESIC_LEVELS_DEG[_TREE_LEVELS[-1]]
    occupied = [targets.select(F.floor(F.col("t_lat") / deg).alias("_cx"), F.floor(F.col("t_lon") / deg).alias("_cy")).distinct()]
    for _ in _TREE_LEVELS[1:]:
        up = [F.floor(F.col(c) / 4).alias(c) for c in ("_cx", "_cy")]
        occupied.insert(0, occupied[0].select(*up).distinct())
    kept = [*point_key, "lat", "lon"]
    roots = occupied[0].agg(F.collect_list(F.struct("_cx", "_cy"))).scalar()
    found = points.select(*kept, F.explode(roots).alias("_c")).select(*kept, "_c.*")
    for depth, level in enumerate(_TREE_LEVELS):
        deg = GEODESIC_LEVELS_DEG[level]
        if depth:
            children = occupied[depth].groupBy(*[F.floor(F.col(c) / 4).alias(c) for c in ("_cx", "_cy")]).agg(
                F.collect_list(F.struct("_cx", "_cy")).alias("_c"))
            found = (found.join(F.broadcast(children) if depth < 4 else children, ["_cx", "_cy"])
                     .select(*kept, F.explode("_c").alias("_c")).select(*kept, "_c.*"))
        angle = geo.haversine_km("lat", "lon", (F.col("_cx") + 0.5) * deg, (F.col("_cy") + 0.5) * deg) / geo.EARTH_RADIUS_KM
        half = math.radians(deg) * math.sqrt(0.5)  # no place of a cell is farther from its middle
        found = (found.withColumn("_angle", angle)
                 .withColumn("_limit", F.min((F.col("_angle") + half) * _MAX_RADIUS_M + 1).over(Window.partitionBy(*point_key)))
                 .filter((F.col("_angle") - half) * _MIN_RADIUS_M <= F.col("_limit")).drop("_angle", "_limit"))
    return found


def nearest_target(points: DataFrame, targets: DataFrame, point_key: Sequence[str],
                   target_cols: Sequence[str], tie_cols: Sequence[str],
                   salt: int = 4, levels: Sequence[float] = GEODESIC_LEVELS_DEG[:3]) -> DataFrame:
    """For every point, the target with the smallest geodesic distance.

    ``points`` has ``point_key`` columns plus ``lat``/``lon``; ``targets`` has
    ``target_cols`` (which include ``tie_cols``) plus ``t_lat``/``t_lon``.
    Returns one row per point with a non-NULL position: the point key,
    ``target_cols`` and ``distance_m``. Ties go to the smallest ``tie_cols``.

    Points near a target are settled on growing grid cells: a point is done when
    its best candidate in the 3 x 3 block is no farther than the proven lower
    bound for anything outside the block. Points still open after the last of
    ``levels`` are far from all targets; they look for the cells that can hold the
    nearest one in a tree of cells. So no point is measured against all targets.
    The open points of each level are stored, which keeps the plan of
    the next level linear in the number of levels.
    """
    remaining = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    tgt = targets.filter(F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
    best_struct = F.struct(F.col("distance_m"), *[F.col(c) for c in tie_cols],
                           *[F.col(c) for c in target_cols if c not in tie_cols])

    def best_of(p: DataFrame, t: DataFrame) -> DataFrame:
        pairs = _salted(p, point_key, salt).join(_replicated(t, salt), ["_cx", "_cy", "_salt"])
        cand = geo.with_geodesic_m(pairs, "lat", "lon", "t_lat", "t_lon", "distance_m")
        return cand.groupBy(*point_key).agg(F.min(best_struct).alias("_best"), F.first("lat").alias("_plat"))

    def result(best: DataFrame) -> DataFrame:
        return best.select(*point_key, *[F.col(f"_best.{c}").alias(c) for c in target_cols],
                           F.col("_best.distance_m").alias("distance_m"))

    out = None
    for deg in levels:
        best = best_of(_cells(remaining, "lat", "lon", deg), _block_cells(tgt, "t_lat", "t_lon", deg))
        settled = materialize(best.filter(F.col("_best.distance_m") <= _lower_bound_m(F.col("_plat"), deg)))
        out = result(settled) if out is None else out.unionByName(result(settled))
        remaining = materialize(remaining.join(settled.select(*point_key), list(point_key), "left_anti"))
        if remaining.isEmpty():
            return out
    leaf = GEODESIC_LEVELS_DEG[_TREE_LEVELS[-1]]
    far = result(best_of(_nearest_cells(remaining, tgt, point_key), _cells(tgt, "t_lat", "t_lon", leaf)))
    return far if out is None else out.unionByName(far)


def level_for_radius(lat: Column, radius_m: Column,
                     levels: Sequence[float] = GEODESIC_LEVELS_DEG) -> Column:
    """Index of the finest level whose 3 x 3 block surely holds a circle of ``radius_m``."""
    expr = F.lit(len(levels) - 1)
    for i in reversed(range(len(levels) - 1)):
        expr = F.when(_lower_bound_m(lat, levels[i]) >= radius_m, F.lit(i)).otherwise(expr)
    return expr


def _may_be_within(lat: Column, lon: Column, to_lat: Column, to_lon: Column, radius_m: Column) -> Column:
    """False only for positions that are surely farther apart than ``radius_m``; much cheaper than the distance."""
    turn = F.radians(F.abs(to_lon - lon))
    sideways = F.lit(_MIN_RADIUS_M) * F.asin(F.cos(F.radians(lat)) * F.sin(turn))
    return (F.abs(to_lat - lat) * _MIN_METRES_PER_DEG_LAT <= radius_m) & ((turn > math.pi / 2) | (sideways <= radius_m))


# Cells in which ``radius_to_nearest`` counts points, in degrees.
_COUNT_LEVELS_DEG = (0.0125, 0.025, 0.05, 0.1, 0.2)
_MAX_METRES_PER_DEG = 111_700.0


def radius_to_nearest(centres: DataFrame, points: DataFrame, limit: int, slack_m: float = 0.0) -> DataFrame:
    """Shrink ``radius_m`` of each centre where a smaller circle is known to hold its ``limit`` nearest points.

    Points are counted per grid cell. If the 3 x 3 cells around a centre hold ``limit`` points, the nearest ones are
    no farther than the farthest place of these cells. ``slack_m`` is added to that. So dense areas cost no more than sparse ones.
    """
    sizes = F.explode(F.array(*map(F.lit, _COUNT_LEVELS_DEG))).alias("_deg")
    cell = [F.floor(F.col(c) / F.col("_deg")).cast("long").alias(k) for c, k in (("lat", "_cx"), ("lon", "_cy"))]
    counts = (points.select("lat", "lon", sizes).select("_deg", *cell).groupBy("_deg", "_cx", "_cy")
              .agg(F.count(F.lit(1)).alias("_n")))
    places = centres.select("c_lat", "c_lon").distinct()
    around = places.select("c_lat", "c_lon", sizes).select(
        "c_lat", "c_lon", "_deg", _neighbour_cells(F.floor(F.col("c_lat") / F.col("_deg")).cast("long"),
                                                   F.floor(F.col("c_lon") / F.col("_deg")).cast("long")).alias("_c"))
    reach = F.col("_deg") * (2 * math.sqrt(2) * _MAX_METRES_PER_DEG)
    enough = (around.select("c_lat", "c_lon", "_deg", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy"))
              .join(counts, ["_deg", "_cx", "_cy"]).groupBy("c_lat", "c_lon", "_deg").agg(F.sum("_n").alias("_n"))
              .filter(F.col("_n") >= limit).groupBy("c_lat", "c_lon").agg((F.min(reach) + slack_m).alias("_reach")))
    return centres.join(enough, ["c_lat", "c_lon"], "left").withColumn(
        "radius_m", F.least("radius_m", "_reach")).drop("_reach")


# Cell sizes of ``points_within`` in degrees.
_CIRCLE_LEVELS_DEG = (0.05, 0.1, 0.2, 0.4, 0.8, 3.2, 12.8, 51.2, 204.8)


def points_within(centres: DataFrame, points: DataFrame, point_key: Sequence[str],
                  salt: int = 4, levels: Sequence[float] = _CIRCLE_LEVELS_DEG) -> DataFrame:
    """All (centre, point) pairs with geodesic distance at most the centre's radius.

    ``centres`` has ``c_lat``, ``c_lon`` and ``radius_m``; ``points`` has
    ``lat`` and ``lon``. Each centre picks the finest grid level able to hold
    its circle and is copied to that level's 3 x 3 block; points are keyed at
    every level. Adds ``distance_m`` (unrounded).
    """
    c = (centres.filter(F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull())
                .withColumn("_level", level_for_radius(F.col("c_lat"), F.col("radius_m"), levels)))
    c = c.withColumn("_deg", F.element_at(F.array(*[F.lit(float(d)) for d in levels]),
                                          F.col("_level") + 1))
    c = c.withColumn("_cell", _neighbour_cells(F.floor(F.col("c_lat") / F.col("_deg")).cast("long"),
                                               F.floor(F.col("c_lon") / F.col("_deg")).cast("long")))
    c = (c.withColumn("_cx", F.col("_cell.cx")).withColumn("_cy", F.col("_cell.cy"))
          .drop("_cell", "_deg"))
    c = _replicated(c, salt)
    p = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    p = p.withColumn("_lv", F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), F.floor(F.col("lat") / F.lit(float(d))).cast("long").alias("cx"),
                 F.floor(F.col("lon") / F.lit(float(d))).cast("long").alias("cy"))
        for i, d in enumerate(levels)])))
    p = (p.withColumn("_level", F.col("_lv.level")).withColumn("_cx", F.col("_lv.cx"))
          .withColumn("_cy", F.col("_lv.cy")).drop("_lv"))
    p = _salted(p, point_key, salt)
    pairs = c.join(p, ["_level", "_cx", "_cy", "_salt"]).filter(
        _may_be_within(*map(F.col, ("c_lat", "c_lon", "lat", "lon", "radius_m"))))
    return (geo.with_geodesic_m(pairs, "c_lat", "c_lon", "lat", "lon", "distance_m")
                 .filter(F.col("distance_m") <= F.col("radius_m"))
                 .drop("_level", "_cx", "_cy", "_salt"))
