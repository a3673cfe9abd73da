"""Zone polygons and the point-in-polygon join.

The join is a broadcast equi-join on a cell key followed by an exact test,
never a nested loop:

* the map is cut into square tiles of ``cell_size`` degrees, and a tile that
  zone borders cross is quartered again and again, into cells that suit the
  usual size of the zones there;
* a cell that no edge of a zone touches is wholly inside or wholly outside
  that zone, decided once from its centre; inside cells match every point
  in them without any per-point test;
* a cell that an edge touches keeps the zone's edges of that cell's row
  that reach east of the cell's west side; points there get the exact
  ray-crossing and on-edge test against that short list.

So cells are small only along borders, and only as small as the zones there:
a layer that mixes tiny with huge zones needs no fine grid all over the huge ones.
A point finds its tile first, which tells how often it was quartered, and then its cell.

The index grows with the zone layer, not with the points, and its size is
checked before it is broadcast; above the bound both sides are shuffled on
the cell key instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.crs import is_geographic, to_lonlat
from zonal.functions.geometry import meets_box, strictly_inside_sql
from zonal.session import shared_dir, stored

DEFAULT_CELL_SIZE = None
# A zone of usual size is about this many cells wide.
CELLS_PER_ZONE = 10
# With no cell size given, tiles are this many such cells wide for a zone of typical extent.
TILE_CELLS = 4
# Tiles are quartered at most this often, so that a sliver of a zone does not fill the index.
MOST_HALVINGS = 7
# Cells a zone's boundary touches are found with this much slack, so rounding
# in the clipped edge ends can only add boundary cells, never miss one.
_PAD = 1e-9
# Index entries (cell candidates plus edges, about 40 bytes each) allowed in a broadcast.
DEFAULT_BROADCAST_ENTRIES = 2_000_000


def zones_lonlat(zones: DataFrame) -> DataFrame:
    """Bring zone rings to longitude/latitude from any system that ``to_lonlat`` knows."""
    def converted(p: Column) -> Column:
        lon, lat = to_lonlat(F.col("crs"), p["x"], p["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    # The projections make a large expression, which layers in degrees do without.
    if zones.where(~(F.col("crs").isNull() | is_geographic(F.col("crs")))).isEmpty():
        return zones
    return zones.withColumn("rings", F.transform("rings", lambda ring: F.transform(ring, converted)))


def zone_points(zones: DataFrame) -> DataFrame:
    """Every ring point in longitude and latitude; ring and point count from 1 in the given order."""
    rings = zones_lonlat(zones).select("crs", "GEOID", F.posexplode("rings").alias("ring", "points"))
    points = rings.select("crs", "GEOID", "ring", F.posexplode("points").alias("point", "p"))
    return points.select("crs", "GEOID", (F.col("ring") + 1).alias("ring"), (F.col("point") + 1).alias("point"),
                         F.col("p.x").alias("longitude"), F.col("p.y").alias("latitude"))


def zone_neighbours(zones: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Pairs (a, b) of zone codes, as numbers and both ways, whose ring points meet.

    Points lie in squares as wide as the tolerance, so those that meet are in
    the same square or in adjoining ones.
    """
    points = zone_points(zones).select(
        F.col("GEOID").cast("double").alias("code"), F.col("longitude").alias("x"), F.col("latitude").alias("y"),
        F.floor(F.col("longitude") / tolerance).alias("i"), F.floor(F.col("latitude") / tolerance).alias("j")).distinct()
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    near = points.withColumn("di", F.explode(around)).withColumn("dj", F.explode(around)).select(
        F.col("code").alias("b"), F.col("x").alias("xb"), F.col("y").alias("yb"),
        (F.col("i") + F.col("di")).alias("i"), (F.col("j") + F.col("dj")).alias("j"))
    meet = ((F.col("code") != F.col("b")) & (F.abs(F.col("x") - F.col("xb")) < tolerance)
            & (F.abs(F.col("y") - F.col("yb")) < tolerance))
    return points.join(near, ["i", "j"]).where(meet).select(F.col("code").alias("a"), "b").distinct()


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per ring edge: GEOID, NAME, ring, x1, y1, x2, y2.

    Open rings are closed by an edge from the last vertex back to the first;
    on a closed ring that edge has length zero and changes nothing.
    """
    rings = zones.select("GEOID", "NAME", F.posexplode("rings").alias("ring", "pts"))
    rings = rings.where(F.size("pts") > 0)
    edge = F.expr("transform(sequence(0, size(pts) - 1), i -> named_struct("
                  "'x1', pts[i].x, 'y1', pts[i].y, "
                  "'x2', pts[(i + 1) % size(pts)].x, 'y2', pts[(i + 1) % size(pts)].y))")
    return (rings.select("GEOID", "NAME", "ring", F.explode(edge).alias("e"))
            .select("GEOID", "NAME", "ring", "e.*"))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("int")


def choose_cell_size(zones: DataFrame, cells_per_zone: int = CELLS_PER_ZONE) -> float:
    """A grid cell size from the zone layer: the median zone extent over ``cells_per_zone``.

    Rounded to two significant digits so reruns pick the same grid. Finer
    cells make more points skip the exact test; coarser cells keep the index small.
    """
    prof = zone_geometry_profile(zones_lonlat(zones))
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    median = prof.agg(F.percentile_approx(extent, 0.5).alias("m")).first()["m"]
    if not median or median <= 0:
        return 0.1
    raw = median / cells_per_zone
    return float(f"{raw:.2g}")


def choose_tile_size(zones: DataFrame) -> float:
    """A tile size that gives each zone a few tiles on average, whatever mix of sizes the layer has.

    The root of the mean squared extent counts a huge zone by its area, so its inside
    is not cut into more tiles than the whole layer has zones.
    """
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    typical = zone_geometry_profile(zones_lonlat(zones)).agg(F.sqrt(F.avg(extent * extent))).first()[0]
    return float(f"{typical * TILE_CELLS / CELLS_PER_ZONE:.2g}") if typical else 1.0


def _steps(v: Column, tile: float, d: Column) -> Column:
    """The row or column, ``d`` times halved, in which a coordinate lies."""
    # Halving is exact in binary, so the cells of a tile never reach over its border.
    return F.floor(v / F.lit(tile) * F.pow(F.lit(2.0), d)).cast("int")


def _banded(edges: DataFrame, tile: float) -> DataFrame:
    """Edges once per row r that they reach, with rows of the edge's depth d."""
    return edges.withColumn("r", F.explode(F.sequence(
        _steps(F.least("y1", "y2") - _PAD, tile, F.col("d")), _steps(F.greatest("y1", "y2") + _PAD, tile, F.col("d")))))


def _touched(banded: DataFrame, tile: float) -> DataFrame:
    """(GEOID, d, r, c) of the cells that edges touch: each edge is clipped to the row, then followed."""
    g = F.lit(tile) / F.pow(F.lit(2.0), "d")
    dy = F.col("y2") - F.col("y1")

    def x_at(y: Column) -> Column:
        return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / dy
    xa = F.when(dy == 0, F.least("x1", "x2")).otherwise(x_at(F.greatest(F.least("y1", "y2"), F.col("r") * g)))
    xb = F.when(dy == 0, F.greatest("x1", "x2")).otherwise(
        x_at(F.least(F.greatest("y1", "y2"), (F.col("r") + 1) * g)))
    return banded.select("GEOID", "d", "r", F.explode(F.sequence(
        _steps(F.least(xa, xb) - _PAD, tile, F.col("d")),
        _steps(F.greatest(xa, xb) + _PAD, tile, F.col("d")))).alias("c")).distinct()


def _quartered(tiles: DataFrame) -> DataFrame:
    """The cells (d, r, c) of tiles (tr, tc) that are halved ``d`` times."""
    inner = F.expr("sequence(0, shiftleft(1, d) - 1)")
    return (tiles.withColumn("i", F.explode(inner)).withColumn("j", F.explode(inner))
            .withColumns({"r": F.expr("shiftleft(tr, d) + i"), "c": F.expr("shiftleft(tc, d) + j")}).drop("i", "j"))


def build_zone_index(zones: DataFrame, cell_size: float) -> DataFrame:
    """Index of the zone layer: one row per cell (d, r, c) with its candidate zones.

    Columns: d int (how often the cell's tile was halved), r int, c int,
    cands array<struct<GEOID, NAME, interior, edges>>, where ``edges`` is empty
    for interior cells.
    """
    tile = float(cell_size)
    edges = zone_edges(zones_lonlat(zones)).withColumn("d", F.lit(0))
    extents = edges.groupBy("GEOID").agg(F.greatest(
        F.max(F.greatest("x1", "x2")) - F.min(F.least("x1", "x2")),
        F.max(F.greatest("y1", "y2")) - F.min(F.least("y1", "y2"))).alias("extent"))

    # Tiles that borders cross, halved until a usual zone there is wide enough in cells.
    crossed = _touched(_banded(edges, tile), tile).select("GEOID", F.col("r").alias("tr"), F.col("c").alias("tc"))
    halvings = F.round(F.log2(F.lit(tile * CELLS_PER_ZONE) / F.greatest(
        F.percentile_approx("extent", 0.5), F.lit(tile / 1e6)))).cast("int")
    depths = crossed.join(extents, "GEOID").groupBy("tr", "tc").agg(
        F.greatest(F.lit(0), F.least(F.lit(MOST_HALVINGS), halvings)).alias("d"))
    crossed = stored(crossed.join(depths, ["tr", "tc"]), "crossed-tiles")

    # Tiles between the crossed ones of a row may lie inside the zone as a whole.
    spans = crossed.groupBy("GEOID", "tr").agg(F.min("tc").alias("c0"), F.max("tc").alias("c1"))
    between = spans.select("GEOID", "tr", F.explode(F.sequence("c0", "c1")).alias("tc")).join(
        crossed, ["GEOID", "tr", "tc"], "left_anti")
    cells = _quartered(crossed).drop("tr", "tc").withColumn("whole", F.lit(False)).unionByName(between.select(
        "GEOID", F.lit(0).alias("d"), F.col("tr").alias("r"), F.col("tc").alias("c"), F.lit(True).alias("whole")))

    # Edges by row, in the depths that the zone's cells have.
    used = cells.select("GEOID", "d", "r").distinct()
    banded = _banded(edges.drop("d").join(used.select("GEOID", "d").distinct(), "GEOID"), tile).join(
        used, ["GEOID", "d", "r"], "left_semi")
    bands = banded.groupBy("GEOID", "d", "r").agg(F.collect_list(F.struct(
        "x1", "y1", "x2", "y2", F.greatest("x1", "x2").alias("xmax"))).alias("band"))
    boundary = _touched(banded, tile).withColumn("is_boundary", F.lit(True))
    g = F.lit(tile) / F.pow(F.lit(2.0), "d")
    cells = (cells.join(boundary, ["GEOID", "d", "r", "c"], "left").join(bands, ["GEOID", "d", "r"], "left")
             .withColumns({"xc": (F.col("c") + 0.5) * g, "yc": (F.col("r") + 0.5) * g, "xw": F.col("c") * g - _PAD}))

    centre_inside = F.expr(
        "aggregate(coalesce(band, array()), 0, (acc, e) -> acc + "
        "IF((e.y1 > yc) <> (e.y2 > yc) AND "
        "xc < e.x1 + (yc - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1), 1, 0)) % 2 = 1")
    is_boundary = F.coalesce(F.col("is_boundary"), F.lit(False))
    local_edges = F.expr("transform(filter(band, e -> e.xmax >= xw), "
                         "e -> named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2))")
    kept = cells.where(is_boundary | centre_inside).select(
        "GEOID", "d", "r", "c", "whole", (~is_boundary).alias("interior"),
        F.when(is_boundary, local_edges).otherwise(F.expr("slice(transform(band, e -> named_struct("
               "'x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2)), 1, 0)")).alias("edges"))

    # Where other zones' borders cross a tile that lies inside this one, it shares their cells.
    whole = kept.where("whole").select("GEOID", F.col("r").alias("tr"), F.col("c").alias("tc"), "interior", "edges").join(
        depths, ["tr", "tc"], "left").fillna(0, ["d"])
    named = kept.where("NOT whole").drop("whole").unionByName(_quartered(whole).drop("tr", "tc")).join(
        edges.select("GEOID", "NAME").distinct(), "GEOID")
    return named.groupBy("d", "r", "c").agg(
        F.collect_list(F.struct("GEOID", "NAME", "interior", "edges")).alias("cands"))


def index_entries(index: DataFrame) -> int:
    """Candidates plus edges held by an index: the measure of its broadcast size."""
    row = index.select(F.sum(F.expr(
        "size(cands) + aggregate(cands, 0, (acc, z) -> acc + size(z.edges))")).alias("n")).first()
    return int(row["n"] or 0)


def _tile_depths(index: DataFrame) -> DataFrame:
    """How often each tile (_tr, _tc) of an index was halved."""
    return index.groupBy(F.expr("shiftright(r, d)").alias("_tr"), F.expr("shiftright(c, d)").alias("_tc")).agg(
        F.max("d").alias("_d"))


def point_zone_matches(points: DataFrame, index: DataFrame, x: str = "longitude",
                       y: str = "latitude", cell_size: float = 0.1,
                       broadcast: bool = True) -> DataFrame:
    """Add ``matches`` = array of (GEOID, NAME) of every zone strictly containing the point.

    Two equi-joins, on the tile and on the cell; no row of ``points`` is dropped or repeated.
    """
    tile = float(cell_size)
    tiles = _tile_depths(index)
    # Most cells lie wholly in their zones, so their points take the cell's list as it is.
    named = "z -> named_struct('GEOID', z.GEOID, 'NAME', z.NAME)"
    idx = index.select(
        F.col("d").alias("_d"), F.col("r").alias("_r"), F.col("c").alias("_c"),
        F.expr(f"transform(filter(cands, z -> z.interior), {named})").alias("_whole"),
        F.expr("nullif(filter(cands, z -> NOT z.interior), array())").alias("_border"))
    if broadcast:
        tiles, idx = F.broadcast(tiles), F.broadcast(idx)
    placed = points.withColumns({"_tr": _cell(F.col(y), tile), "_tc": _cell(F.col(x), tile)}).join(
        tiles, ["_tr", "_tc"], "left").drop("_tr", "_tc")
    joined = placed.withColumns({"_r": _steps(F.col(y), tile, F.col("_d")),
                                 "_c": _steps(F.col(x), tile, F.col("_d"))}).join(idx, ["_d", "_r", "_c"], "left")
    test = strictly_inside_sql(f"`{x}`", f"`{y}`", "z.edges", tag="e")
    none = F.array().cast("array<struct<GEOID:string,NAME:string>>")
    matches = F.when(F.col("_border").isNull(), F.coalesce("_whole", none)).otherwise(
        F.expr(f"concat(_whole, transform(filter(_border, z -> {test}), {named}))"))
    return joined.withColumn("matches", matches).drop("_d", "_r", "_c", "_whole", "_border")


# Checkpointed indexes of this process, by application, zone contents and requested cell size.
_INDEX_CACHE: dict[tuple, tuple[DataFrame, int, float]] = {}


def prepare_index(zones: DataFrame, cell_size: float | None = DEFAULT_CELL_SIZE,
                  max_entries: int = DEFAULT_BROADCAST_ENTRIES) -> tuple[DataFrame, bool, float]:
    """Build and checkpoint the zone index.

    Returns the index, whether its measured size allows a broadcast, and the
    cell size used. The checkpoint goes to the shared checkpoint folder, so
    a lost executor never forces the index to be rebuilt from the zones; jobs
    of one application over the same zones reuse it.
    """
    spark = zones.sparkSession
    shared_dir(spark)
    # The contents decide: a zone layer may be replaced under the same path.
    contents = zones.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("GEOID", "NAME", "rings", "crs")),
                         F.sum(F.xxhash64("rings", "GEOID", "NAME", "crs") % (1 << 40))).first()
    key = (spark.sparkContext.applicationId, tuple(contents), cell_size)
    if key not in _INDEX_CACHE:
        g = cell_size or choose_tile_size(zones)
        index = build_zone_index(zones, g).checkpoint(eager=True)
        _INDEX_CACHE[key] = (index, index_entries(index), g)
    index, entries, g = _INDEX_CACHE[key]
    return index, entries <= max_entries, g


def with_matches(points: DataFrame, zones: DataFrame, cell_size: float | None = DEFAULT_CELL_SIZE,
                 x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Each point once, with ``matches``: code and name of every zone that strictly contains it."""
    index, small, g = prepare_index(zones, cell_size)
    return point_zone_matches(points, index, x, y, g, broadcast=small)


def with_uniform(boxes: DataFrame, zones: DataFrame, cell_size: float | None = DEFAULT_CELL_SIZE) -> DataFrame:
    """Add ``uniform``: whether all places in the box west, south, east, north surely lie in the same zones.

    That holds for a box within one cell of the index that no edge of the cell meets.
    """
    index, small, g = prepare_index(zones, cell_size)
    tiles = _tile_depths(index)
    borders = index.select("d", "r", "c", F.explode("cands").alias("z")).where("NOT z.interior").select(
        "d", "r", "c", F.explode("z.edges").alias("e"))
    # A cell also lists edges east of it, for the crossing test; none of those meets a box within the cell.
    width = F.lit(g) / F.pow(F.lit(2.0), "d")
    borders = borders.where(meets_box(F.col("c") * width, F.col("r") * width, (F.col("c") + 1) * width,
                                      (F.col("r") + 1) * width, F.col("e"), 2 * _PAD))
    if small:
        tiles, borders = F.broadcast(tiles), F.broadcast(borders)
    placed = boxes.withColumns({"_tr": _cell(F.col("south"), g), "_tc": _cell(F.col("west"), g)}).withColumn(
        "_one", (F.col("_tr") == _cell(F.col("north"), g)) & (F.col("_tc") == _cell(F.col("east"), g))).join(
        tiles, ["_tr", "_tc"], "left").drop("_tr", "_tc")
    d = F.col("_d")
    placed = placed.withColumns({"_r": _steps(F.col("south"), g, d), "_c": _steps(F.col("west"), g, d)})
    one = F.col("_one") & (d.isNull() | ((F.col("_r") == _steps(F.col("north"), g, d))
                                         & (F.col("_c") == _steps(F.col("east"), g, d))))
    # Boxes of several cells need no look at the edges.
    placed = placed.withColumn("_one", F.coalesce(one, F.lit(False))).withColumn("_r", F.when(F.col("_one"), F.col("_r")))
    here = (F.col("d") == F.col("_d").outer()) & (F.col("r") == F.col("_r").outer()) & (F.col("c") == F.col("_c").outer())
    box = [F.col(side).outer() for side in ("west", "south", "east", "north")]
    met = borders.where(here & meets_box(*box, F.col("e"), _PAD)).exists()
    return placed.withColumn("_met", met).withColumn("uniform", F.col("_one") & ~F.col("_met")).drop(
        "_d", "_r", "_c", "_one", "_met")


def assign_zones(points: DataFrame, zones: DataFrame, cell_size: float | None = DEFAULT_CELL_SIZE,
                 x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Each point once per zone that strictly contains it; once with NULL zone otherwise.

    Adds ``county_code`` (GEOID text) and ``county_name`` (NAME) to the point columns.
    """
    return (with_matches(points, zones, cell_size, x, y).withColumn("m", F.explode_outer("matches"))
            .withColumn("county_code", F.col("m.GEOID"))
            .withColumn("county_name", F.col("m.NAME"))
            .drop("matches", "m"))


def spatial_join(points: DataFrame, zones: DataFrame, cell_size: float | None = DEFAULT_CELL_SIZE,
                 x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Inner point-in-polygon join: one row per (point, containing zone) with GEOID."""
    return (with_matches(points, zones, cell_size, x, y).withColumn("m", F.explode("matches"))
            .withColumn("GEOID", F.col("m.GEOID")).drop("matches", "m"))


def zone_geometry_profile(zones: DataFrame) -> DataFrame:
    """Per zone: ring and vertex counts and the bounding box of its coordinates."""
    pts = F.flatten("rings")
    return zones.select(
        "GEOID", "NAME",
        F.size("rings").cast("int").alias("rings"),
        F.size(pts).cast("bigint").alias("vertices"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_x"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_x"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_y"))


ZONE_RULES = ["open_ring", "short_ring", "bad_geoid", "state_mismatch", "null_name",
              "repeated_geoid"]


def zone_checks(zones: DataFrame) -> DataFrame:
    """Violation counts of the zone layer rules, every rule present."""
    per_zone = zones.select(
        "GEOID",
        F.size(F.filter("rings", lambda r: (F.size(r) > 0) & (
            (r[0]["x"] != F.element_at(r, -1)["x"]) | (r[0]["y"] != F.element_at(r, -1)["y"]))
        )).alias("open_ring"),
        F.size(F.filter("rings", lambda r: F.size(r) < 4)).alias("short_ring"),
        F.when(~F.coalesce(F.col("GEOID").rlike("^[0-9]{5}$"), F.lit(False)), 1)
        .otherwise(0).alias("bad_geoid"),
        F.when(~F.col("STATEFP").eqNullSafe(F.substring("GEOID", 1, 2)), 1)
        .otherwise(0).alias("state_mismatch"),
        F.when(F.col("NAME").isNull(), 1).otherwise(0).alias("null_name"))
    totals = per_zone.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ZONE_RULES[:-1]],
        (F.count("GEOID") - F.count_distinct("GEOID")).cast("bigint").alias("repeated_geoid"))
    stack = ", ".join(f"'{r}', coalesce({r}, 0L)" for r in ZONE_RULES)
    return totals.selectExpr(f"stack({len(ZONE_RULES)}, {stack}) as (rule, violations)")


# Reference SQL (DuckDB, tables registered as views under their names).
ZONE_GEOMETRY_PROFILE_SQL = """
SELECT GEOID, NAME, len(rings)::INT AS rings, len(flatten(rings))::BIGINT AS vertices,
       list_min(list_transform(flatten(rings), lambda p: p.x)) AS min_x,
       list_min(list_transform(flatten(rings), lambda p: p.y)) AS min_y,
       list_max(list_transform(flatten(rings), lambda p: p.x)) AS max_x,
       list_max(list_transform(flatten(rings), lambda p: p.y)) AS max_y
FROM zones
"""

ZONE_CHECKS_SQL = """
WITH r AS (SELECT unnest(rings) AS ring FROM zones)
SELECT 'open_ring' AS rule,
       (SELECT count(*) FROM r WHERE len(ring) > 0
          AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y))::BIGINT AS violations
UNION ALL SELECT 'short_ring', (SELECT count(*) FROM r WHERE len(ring) < 4)::BIGINT
UNION ALL SELECT 'bad_geoid', (SELECT count(*) FROM zones WHERE NOT coalesce(regexp_full_match(GEOID, '[0-9]{5}'), false))::BIGINT
UNION ALL SELECT 'state_mismatch', (SELECT count(*) FROM zones WHERE STATEFP IS DISTINCT FROM substr(GEOID, 1, 2))::BIGINT
UNION ALL SELECT 'null_name', (SELECT count(*) FROM zones WHERE NAME IS NULL)::BIGINT
UNION ALL SELECT 'repeated_geoid', (SELECT count(GEOID) - count(DISTINCT GEOID) FROM zones)::BIGINT
"""
