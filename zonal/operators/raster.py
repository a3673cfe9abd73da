"""Raster pixels to located, labelled points.

Pixels arrive as rows ``(path, band, row, col, value)``; the file table gives
each file's layer, affine transform, CRS and NoData sentinel. Band 1 holds
the class. Repeated deliveries of a pixel are identical copies and count once;
pixels of files that were never registered cannot be located and are left to
the quarantine report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.crs import crs_kind, is_albers, is_supported, lonlat_to_albers, with_albers_lonlat
from zonal.functions.sizing import join_small

LAYERS = ("domestic", "public")
CLASSES = (1, 2, 3, 4)
# Pixel columns of a block: class_0 for undeclared classes, then one for each class.
BLOCK_CLASSES = [f"class_{k}" for k in (0, *CLASSES)]
# Pixels of a run: long enough to save work, short enough that few runs meet a border.
RUN_PIXELS = 8
# Raster files are metadata (a few per tens of millions of pixels); above this
# many rows the file table is shuffled instead of broadcast.
FILE_BROADCAST_ROWS = 2_000_000


def _files_meta(files: DataFrame) -> DataFrame:
    return files.select("path", "layer", "height", "width", "transform", "crs", "nodata")


def file_key(files: DataFrame) -> tuple[DataFrame, str]:
    """The file metadata with a compact shuffle key, and that key's column name.

    The key is a 64-bit hash of the path, checked to be collision-free with
    one small aggregate over the file table; should two paths ever collide,
    the path itself is the key.
    """
    meta = _files_meta(files).withColumn("file_key", F.xxhash64("path"))
    row = meta.agg(F.count_distinct("path").alias("paths"),
                   F.count_distinct("file_key").alias("keys")).first()
    if row["paths"] == row["keys"]:
        return meta, "file_key"
    return meta.drop("file_key"), "path"


def band1(pixels: DataFrame) -> DataFrame:
    return pixels.where(F.col("band") == 1).select("path", "row", "col", "value")


def is_nodata(value: Column, nodata: Column) -> Column:
    return nodata.isNotNull() & (value == nodata)


def is_valid(value: Column, nodata: Column) -> Column:
    """Neither NaN nor the file's NoData sentinel."""
    return ~F.isnan(value) & ~F.coalesce(is_nodata(value, nodata), F.lit(False))


def raster_scan(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Band 1 of every registered file, one row per (path, row, col), values as delivered.

    The de-duplicating shuffle carries the compact file key, not the path.
    """
    meta, key = file_key(files)
    registered = join_small(band1(pixels), meta.select(*dict.fromkeys(["path", key])), ["path"],
                            "inner", FILE_BROADCAST_ROWS)
    unique = registered.select(key, "row", "col", "value").dropDuplicates([key, "row", "col"])
    named = join_small(unique, meta.select(*dict.fromkeys([key, "path", "layer"])), [key], "inner",
                       FILE_BROADCAST_ROWS)
    return named.select("path", "layer", "row", "col", "value")


def centre_x(t: Column, row: Column, col: Column) -> Column:
    return t[0] * (col + 0.5) + t[1] * (row + 0.5) + t[2]


def centre_y(t: Column, row: Column, col: Column) -> Column:
    return t[3] * (col + 0.5) + t[4] * (row + 0.5) + t[5]


def pixel_centers(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Centre of every band-1 pixel in its file's own coordinates (no reprojection)."""
    scan = raster_scan(files, pixels).select("path", "row", "col")
    located = join_small(scan, files.select("path", "transform"), ["path"], "inner",
                         FILE_BROADCAST_ROWS)
    t = F.col("transform")
    return located.select("path", "row", "col",
                          centre_x(t, F.col("row"), F.col("col")).alias("x"),
                          centre_y(t, F.col("row"), F.col("col")).alias("y"))


def reproject_points(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Pixel centres of Albers files converted to longitude/latitude degrees."""
    albers = files.where(is_albers(F.col("crs"))).select("path")
    centres = join_small(pixel_centers(files, pixels), albers, ["path"], "left_semi",
                         FILE_BROADCAST_ROWS)
    return with_albers_lonlat(centres, "x", "y", "longitude", "latitude").select(
        "path", "row", "col", "longitude", "latitude")


def valid_pixels(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Distinct valid band-1 pixels of registered files with the file's metadata.

    NoData and NaN pixels are dropped before the de-duplicating shuffle, and
    only (file key, row, col, value) cross it, with an 8-byte file key in place
    of the path string; the file metadata is joined after.
    """
    meta, key = file_key(files)
    lookup = meta.select(*dict.fromkeys(["path", key, "nodata"]))
    checked = join_small(band1(pixels), lookup, ["path"], "inner", FILE_BROADCAST_ROWS)
    valid = (checked.where(is_valid(F.col("value"), F.col("nodata")))
             .select(key, "row", "col", "value")
             .dropDuplicates([key, "row", "col"]))
    located = join_small(valid, meta.drop("nodata"), [key], "inner", FILE_BROADCAST_ROWS)
    return located.drop("file_key")


def _spread(blocks: DataFrame, *columns: str) -> DataFrame:
    """Blocks over all shuffle partitions.

    They are few bytes but much work later on, so they are spread by number, not by size. The order of ``columns``
    has to differ from that of a grouping before, or Spark would keep its few partitions.
    """
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def pixel_blocks(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Distinct valid band-1 pixels with their file's metadata, 64 neighbours of a raster row in each row.

    ``block`` counts the blocks of a raster row. Bit ``i`` of ``class_k`` is set when the block's pixel ``i``
    has class ``k``, and of ``class_0`` when its class is none of the declared ones. Repeated pixels set
    the same bit again, so tasks merge nearly all rows before the shuffle.
    """
    meta, key = file_key(files)
    lookup = meta.select(*dict.fromkeys(["path", key, "nodata"]))
    checked = join_small(band1(pixels), lookup, ["path"], "inner", FILE_BROADCAST_ROWS)
    valid = checked.where(is_valid(F.col("value"), F.col("nodata")) & F.col("row").isNotNull() & F.col("col").isNotNull())
    valid = valid.select(key, "row", F.shiftright("col", 6).alias("block"), F.expr("shiftleft(1L, col & 63)").alias("bit"),
                         F.coalesce(F.col("value").cast("int"), F.lit(0)).alias("category"))
    declared = F.col("category").isin(*CLASSES)
    blocks = valid.groupBy(key, "row", "block").agg(
        F.bit_or(F.when(declared, 0).otherwise(F.col("bit"))).alias("class_0"),
        *[F.bit_or(F.when(F.col("category") == k, F.col("bit")).otherwise(0)).alias(f"class_{k}") for k in CLASSES])
    return join_small(_spread(blocks, "block", "row", key), meta.drop("nodata"), [key], "inner", FILE_BROADCAST_ROWS).drop("file_key")


def _boxed(runs: DataFrame, pixels: int) -> DataFrame:
    """Add the box of longitudes and latitudes, west, south, east and north, that holds a run of ``pixels`` neighbours.

    It is NULL where the run may bend out of the box of its two ends.
    """
    ends = locate(runs).withColumnsRenamed({"longitude": "x0", "latitude": "y0"})
    ends = locate(ends.withColumn("col", F.col("col") + (pixels - 1))).withColumn("col", F.col("col") - (pixels - 1))
    # Along a row of constant northing, an Albers place moves one way in both degrees on each side of the central meridian.
    t, row, col = F.col("transform"), F.col("row"), F.col("col")
    one_way = (t[3] == 0) & (centre_x(t, row, col) * centre_x(t, row, col + (pixels - 1)) > 0)
    # Spark compiles array functions apart from the steps around them. Without this one, locating the ends and all that
    # follows would be one method, and larger than the JVM compiles.
    known = F.forall(F.array("x0", "y0", "longitude", "latitude"), F.isnotnull)
    ends = ends.withColumn("boxed", known & F.when(is_albers(F.col("crs")), one_way).otherwise(True))
    boxed = F.col("boxed")
    return ends.withColumns({
        "west": F.when(boxed, F.least("x0", "longitude")), "east": F.when(boxed, F.greatest("x0", "longitude")),
        "south": F.when(boxed, F.least("y0", "latitude")), "north": F.when(boxed, F.greatest("y0", "latitude")),
    }).drop("x0", "y0", "longitude", "latitude", "boxed")


def block_runs(blocks: DataFrame) -> DataFrame:
    """Each block as one run of 64 neighbours from ``col`` on, with the box that holds it."""
    return _boxed(blocks.withColumn("col", F.col("block") * 64).drop("block"), 64)


def cut_runs(runs: DataFrame) -> DataFrame:
    """Blocks that are not ``uniform`` cut into runs of ``RUN_PIXELS`` neighbours, with the box that holds each.

    Uniform blocks stay whole, as ``settled`` rows without a box.
    """
    # An array function keeps this step, too, out of the method that locates the ends.
    masks = ", ".join(f"'{c}', shiftrightunsigned({c}, part * {RUN_PIXELS}) & {(1 << RUN_PIXELS) - 1}" for c in BLOCK_CLASSES)
    cut = F.expr(f"transform(sequence(0, {64 // RUN_PIXELS - 1}), part -> "
                 f"named_struct('col', col + part * {RUN_PIXELS}, {masks}))")
    whole = F.array(F.struct("col", *BLOCK_CLASSES))
    runs = runs.withColumn("parts", F.when(F.col("uniform"), whole).otherwise(cut)).drop(
        "west", "south", "east", "north", "col", *BLOCK_CLASSES)
    runs = runs.select("*", F.inline("parts")).drop("parts").where(" | ".join(BLOCK_CLASSES) + " != 0")
    runs = _boxed(runs, RUN_PIXELS)
    settled = F.col("uniform")
    return runs.withColumns({side: F.when(~settled, F.col(side)) for side in ("west", "south", "east", "north")}
                            | {"settled": settled}).drop("uniform")


def run_points(runs: DataFrame) -> DataFrame:
    """A point for each run that is ``settled`` or ``uniform``, and one for each pixel of the others, with its pixels per class."""
    at = F.when(F.col("settled") | F.col("uniform"), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.lit(RUN_PIXELS - 1)))
    points = runs.withColumn("at", F.explode(at))
    points = points.withColumns({c: F.expr(f"bit_count(IF(at < 0, {c}, shiftright({c}, at) & 1))") for c in BLOCK_CLASSES}
                                | {"col": F.col("col") + F.greatest("at", F.lit(0))})
    return locate(points.where(" + ".join(BLOCK_CLASSES) + " > 0")).select(
        "longitude", "latitude", F.col("layer").alias("well_type"), *BLOCK_CLASSES)


def locate(df: DataFrame) -> DataFrame:
    """Add longitude/latitude of the pixel centre; Albers files are inverse-projected."""
    t, row, col = F.col("transform"), F.col("row"), F.col("col")
    x, y = centre_x(t, row, col), centre_y(t, row, col)
    albers = is_albers(F.col("crs"))
    df = df.withColumns({"_x": x, "_y": y, "_albers": albers})
    df = with_albers_lonlat(df, "_x", "_y", "_lon", "_lat", mask=F.col("_albers"))
    return (df.withColumn("longitude", F.when(F.col("_albers"), F.col("_lon")).otherwise(F.col("_x")))
            .withColumn("latitude", F.when(F.col("_albers"), F.col("_lat")).otherwise(F.col("_y")))
            .drop("_x", "_y", "_lon", "_lat", "_albers"))


def pixel_points(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Valid pixels as points keyed by (path, row, col), with layer and class."""
    located = locate(valid_pixels(files, pixels))
    return located.select(
        "path", "row", "col", "longitude", "latitude",
        F.col("layer").alias("well_type"),
        F.col("value").cast("int").alias("category"))


def raster_to_points(files: DataFrame, pixels: DataFrame, ordered: bool = True) -> DataFrame:
    """The point table: longitude, latitude, well_type, category of every valid pixel.

    ``ordered`` sorts by latitude, longitude, well_type as the written table is;
    downstream joins use the unordered form and skip that sort.
    """
    pts = pixel_points(files, pixels).select("longitude", "latitude", "well_type", "category")
    return pts.orderBy("latitude", "longitude", "well_type") if ordered else pts


def rated_points(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Valid pixels as points with the model's confidence (0 to 1) in their class, NULL where missing.

    Both bands of a pixel meet in one aggregation, which also removes repeats.
    """
    meta, key = file_key(files)
    lookup = meta.select(*dict.fromkeys(["path", key, "nodata"]))
    values = join_small(pixels.where(F.col("band").isin(1, 2)), lookup, ["path"], "inner", FILE_BROADCAST_ROWS)
    values = values.where(is_valid(F.col("value"), F.col("nodata")))
    both = values.groupBy(key, "row", "col").agg(*[
        F.max(F.when(F.col("band") == band, F.col("value"))).alias(name)
        for band, name in ((1, "value"), (2, "rating"))]).where("value IS NOT NULL")
    scales = files.select("path", F.when(F.col("sample_type") == "uint8", 100.0).otherwise(1.0).alias("scale"))
    known = meta.drop("nodata").join(scales, "path")
    located = locate(join_small(both, known, [key], "inner", FILE_BROADCAST_ROWS))
    return located.select("longitude", "latitude", F.col("layer").alias("well_type"),
                          F.col("value").cast("int").alias("category"),
                          (F.col("rating") / F.col("scale")).alias("confidence"))


def class_blocks(meta: DataFrame, pixels: DataFrame) -> DataFrame:
    """Distinct valid band-1 pixels of each file and class, 64 neighbours of a raster row in each row.

    ``meta`` is the file metadata with a compact key, ``file``. Bit ``i`` of ``cells`` is set when the block's
    pixel ``i`` has the class, so tasks merge nearly all rows before the shuffle.
    """
    checked = join_small(band1(pixels), meta.select("path", "file", "nodata"), ["path"], "inner", FILE_BROADCAST_ROWS)
    blocks = checked.where(is_valid(F.col("value"), F.col("nodata"))).groupBy(
        "file", "row", F.shiftright("col", 6).alias("block"), F.col("value").cast("int").alias("category")).agg(
        F.bit_or(F.coalesce(F.expr("shiftleft(1L, col & 63)"), F.lit(1))).alias("cells"))
    return _spread(blocks, "block", "row", "file")


def block_pixels(blocks: DataFrame) -> DataFrame:
    """The pixels of ``class_blocks``, one in each row."""
    pixels = blocks.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(63)))).where("shiftright(cells, at) & 1 = 1")
    return pixels.withColumn("col", F.col("block") * 64 + F.col("at")).drop("block", "at", "cells")


def _square(x: Column, y: Column, albers: bool) -> list[Column]:
    """Which square of the plane holds a place: 100 km wide in Albers metres, one degree wide otherwise."""
    side = 100_000.0 if albers else 1.0
    return [F.lit(albers).alias("albers"), F.floor(x / side).alias("i"), F.floor(y / side).alias("j")]


def file_squares(files: DataFrame) -> DataFrame:
    """The squares that each raster file may cover: albers, i, j, then file, transform, height, width and files there."""
    t, albers = F.col("transform"), F.coalesce(is_albers(F.col("crs")), F.lit(False))
    side = F.when(albers, 100_000.0).otherwise(1.0)
    corners = [(row, col) for row in (F.lit(0), F.col("height")) for col in (F.lit(0), F.col("width"))]

    def squares(places: list[Column]) -> Column:
        margin = 1e-6  # for rounding
        return F.explode(F.sequence(F.floor(F.least(*places) / side - margin), F.floor(F.greatest(*places) / side + margin)))

    x, y = ([t[k] * col + t[k + 1] * row + t[m] for row, col in corners] for k, m in ((0, 2), (3, 5)))
    return files.withColumn("albers", albers).withColumn("i", squares(x)).withColumn("j", squares(y)).select(
        "albers", "i", "j", "file", "transform", "height", "width",
        F.count(F.lit(1)).over(Window.partitionBy("albers", "i", "j")).alias("files_there"))


def layer_cell_agreement(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """How often each domestic class meets each public class, over all valid domestic pixels.

    A domestic centre finds the public files near it by the square that it lies
    in, and is brought into their grids. Pixels of a class that lie on the same
    public pixel are counted together before the layers meet in an equi-join on
    (file, cell), where cell is row * width + column. A pixel that meets several
    public files counts for each; one that meets none counts once, with a NULL class.
    """
    meta, key = file_key(files)
    meta = meta.withColumn("file", F.col(key))
    blocks = class_blocks(meta, pixels)

    def layer_pixels(layer: str, *columns: str) -> DataFrame:
        own = meta.where(F.col("layer") == layer).select("file", *columns)
        return block_pixels(join_small(blocks, own, ["file"], "inner", FILE_BROADCAST_ROWS))

    grids = file_squares(meta.where(F.col("layer") == "public"))
    systems = [row["albers"] for row in grids.select("albers").distinct().collect()] or [False]
    lon, lat = F.col("longitude"), F.col("latitude")
    east, north = lonlat_to_albers(lon, lat)
    points = locate(layer_pixels("domestic", "transform", "crs")).select(
        F.struct("file", "row", "col").alias("pixel"), F.col("category").alias("domestic_class"), lon, lat,
        east.alias("east"), north.alias("north"))
    places = [(F.col("east"), F.col("north")) if albers else (lon, lat) for albers in systems]
    placed = points.select("pixel", "domestic_class", F.explode(F.array(*[
        F.struct(*_square(x, y, albers), x.alias("x"), y.alias("y")) for albers, (x, y) in zip(systems, places)])).alias("p"))
    near = join_small(placed.select("pixel", "domestic_class", "p.*"), grids.withColumnRenamed("file", "public_file"),
                      ["albers", "i", "j"], "left")
    t = F.col("transform")
    x, y, area = F.col("x") - t[2], F.col("y") - t[5], t[0] * t[4] - t[1] * t[3]
    near = near.withColumns({"public_row": F.floor((t[0] * y - t[3] * x) / area),
                             "public_col": F.floor((t[4] * x - t[1] * y) / area)})
    inside = F.expr("public_row >= 0 AND public_row < height AND public_col >= 0 AND public_col < width")
    # Which pixel it is only matters where it may meet several files.
    several = F.lit(True) if len(systems) > 1 else F.col("files_there") > 1
    counted = near.groupBy(
        "domestic_class", F.when(several, F.col("pixel")).alias("pixel"), F.when(inside, F.col("public_file")).alias("file"),
        F.when(inside, F.expr("public_row * width + public_col")).alias("cell")).agg(F.count(F.lit(1)).alias("n"))

    # No filter by row, which Spark would move before the blocks and so make them anew for this layer.
    inside = F.expr("row >= 0 AND row < height AND col >= 0 AND col < width")
    public = layer_pixels("public", "height", "width").select(
        "file", F.when(inside, F.col("row").cast("bigint") * F.col("width") + F.col("col")).alias("cell"),
        F.col("category").alias("public_class"))
    met = counted.join(public, ["file", "cell"], "left").groupBy("domestic_class", "pixel", "public_class").agg(
        F.sum("n").alias("n"))
    # A pixel that may meet several files has met none only if it found no class in any of them.
    classes = F.count("public_class").over(Window.partitionBy("domestic_class", "pixel"))
    missed = F.col("pixel").isNotNull() & F.col("public_class").isNull()
    cells = F.when(missed, F.when(classes == 0, 1).otherwise(0)).otherwise(F.col("n"))
    return met.select("domestic_class", "public_class", cells.alias("n")).groupBy("domestic_class", "public_class").agg(
        F.sum("n").alias("cells")).where("cells > 0")


def category_value_counts(points: DataFrame) -> DataFrame:
    """Points per class that occurs, in class order."""
    return (points.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("cells")).orderBy("category"))


def raster_inventory(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Per registered file: size, CRS kind, NoData and band-1 delivery counts."""
    meta, key = file_key(files)
    keyed = join_small(band1(pixels), meta.select(*dict.fromkeys(["path", key, "nodata"])), ["path"],
                       "inner", FILE_BROADCAST_ROWS)
    # Per pixel first (partial aggregation collapses repeats inside each task), then per file.
    per_pixel = (keyed.groupBy(key, "row", "col")
                 .agg(F.count(F.lit(1)).alias("n"), F.first("value").alias("value"),
                      F.first("nodata").alias("nodata")))
    v, nd = F.col("value"), F.col("nodata")
    per_file = per_pixel.groupBy(key).agg(
        F.sum("n").alias("delivered_rows"),
        F.count(F.lit(1)).alias("pixels"),
        F.count_if(F.isnan(v)).alias("nan_pixels"),
        F.count_if(~F.isnan(v) & F.coalesce(is_nodata(v, nd), F.lit(False))).alias("nodata_pixels"))
    keyed_files = files.join(meta.select(*dict.fromkeys(["path", key])), ["path"], "inner") \
        if key != "path" else files
    out = keyed_files.join(per_file, [key], "left")
    zero = F.lit(0).cast("bigint")
    delivered = F.coalesce(F.col("delivered_rows").cast("bigint"), zero)
    pix = F.coalesce(F.col("pixels").cast("bigint"), zero)
    nan = F.coalesce(F.col("nan_pixels").cast("bigint"), zero)
    nod = F.coalesce(F.col("nodata_pixels").cast("bigint"), zero)
    return out.select(
        "path", "layer", "height", "width", crs_kind(F.col("crs")).alias("crs_kind"), "nodata",
        delivered.alias("delivered_rows"), pix.alias("pixels"), nan.alias("nan_pixels"),
        nod.alias("nodata_pixels"), (pix - nan - nod).alias("valid_pixels"),
        (delivered - pix).alias("repeated_rows"))


RASTER_RULES = ["unknown_layer", "unsupported_crs", "bad_class", "off_grid", "orphan_rows",
                "repeated_rows", "conflicting_repeats"]


def raster_checks(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Violation counts of the raster input rules, every rule present.

    One shuffle on the pixel's key serves the pixel rules; registered files go by
    their compact key there, so only orphans carry their path. The file rules read
    only the small file table.
    """
    file_rules = files.agg(
        F.count_if(~F.col("layer").isin(*LAYERS) | F.col("layer").isNull()).alias("unknown_layer"),
        F.count_if(~is_supported(F.col("crs"))).alias("unsupported_crs"))
    meta, key = file_key(files)
    meta = meta.select(*dict.fromkeys(["path", key, "height", "width", "nodata"]), F.lit(True).alias("_reg"))
    flagged = join_small(pixels, meta, ["path"], "left", FILE_BROADCAST_ROWS)
    if key != "path":
        flagged = flagged.withColumn("path", F.when(F.col("_reg").isNull(), F.col("path")))
    reg = F.coalesce(F.col("_reg"), F.lit(False))
    v = F.col("value")
    bad_class = (reg & (F.col("band") == 1) & ~F.isnan(v)
                 & ~F.coalesce(is_nodata(v, F.col("nodata")), F.lit(False))
                 & ~v.isin(*[float(c) for c in CLASSES]))
    off_grid = reg & ((F.col("row") < 0) | (F.col("row") >= F.col("height"))
                      | (F.col("col") < 0) | (F.col("col") >= F.col("width")))
    per_key = flagged.groupBy(*dict.fromkeys(["path", key, "band", "row", "col"])).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad_class).alias("bad_class"),
        F.count_if(off_grid).alias("off_grid"),
        F.count_if(~reg).alias("orphan_rows"),
        # More than one distinct value <=> min != max; Spark orders NaN above all values
        # and takes NaN = NaN, so NaN counts as one value without a distinct aggregate.
        (F.min(v) != F.max(v)).alias("conflicting"))
    pixel_rules = per_key.agg(
        F.sum("bad_class").alias("bad_class"), F.sum("off_grid").alias("off_grid"),
        F.sum("orphan_rows").alias("orphan_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.count_if("conflicting").alias("conflicting_repeats"))
    left = file_rules.selectExpr(
        "stack(2, 'unknown_layer', cast(unknown_layer as bigint), "
        "'unsupported_crs', cast(unsupported_crs as bigint)) as (rule, violations)")
    right = pixel_rules.selectExpr(
        "stack(5, " + ", ".join(f"'{r}', cast(coalesce({r}, 0) as bigint)"
                                for r in RASTER_RULES[2:]) + ") as (rule, violations)")
    return left.unionByName(right)


def pixel_duplicates(pixels: DataFrame) -> DataFrame:
    """Per (path, band) with repeated pixels: rows, distinct pixels, repeats."""
    per_key = pixels.groupBy("path", "band", "row", "col").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy("path", "band").agg(
        F.sum("n").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).cast("bigint").alias("pixels"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_pixels"))
        .where(F.col("repeated_pixels") > 0)
        .select("path", "band", "delivered_rows", "pixels",
                (F.col("delivered_rows") - F.col("pixels")).alias("repeated_rows"),
                "repeated_pixels"))


def orphan_pixels(files: DataFrame, pixels: DataFrame) -> DataFrame:
    """Per (path, band) of pixels whose path has no file row: counts and extent seen."""
    orphans = join_small(pixels, files.select("path"), ["path"], "left_anti", FILE_BROADCAST_ROWS)
    per_key = orphans.groupBy("path", "band", "row", "col").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("path", "band").agg(
        F.sum("n").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).cast("bigint").alias("pixels"),
        F.max("row").cast("int").alias("max_row"),
        F.max("col").cast("int").alias("max_col"))


def require_layers(files: DataFrame, layers=LAYERS) -> None:
    """Fail clearly when a layer has no registered file (a one-row aggregate of the file table)."""
    row = files.agg(*[F.count_if(F.col("layer") == l).alias(l) for l in layers]).first()
    missing = [l for l in layers if not row[l]]
    if missing:
        raise ValueError(f"no registered raster file for layer(s): {', '.join(missing)}")


def require_clean_inputs(checks: DataFrame,
                         rules=("unknown_layer", "unsupported_crs", "bad_class")) -> None:
    """Stop extraction when a blocking raster rule has violations."""
    bad = {r["rule"]: r["violations"] for r in checks.where(F.col("rule").isin(*rules)).collect()
           if r["violations"]}
    if bad:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(bad.items()))
        raise ValueError(f"raster inputs violate blocking rules: {detail}")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# queries above whose result plain SQL can state; the tests compare both.
RASTER_SCAN_SQL = """
SELECT DISTINCT p.path, f.layer, p."row", p.col, p.value
FROM raster_pixels p JOIN raster_files f ON p.path = f.path
WHERE p.band = 1
"""

PIXEL_CENTERS_SQL = """
SELECT DISTINCT p.path, p."row", p.col,
       f.transform[1] * (p.col + 0.5::DOUBLE) + f.transform[2] * (p."row" + 0.5::DOUBLE) + f.transform[3] AS x,
       f.transform[4] * (p.col + 0.5::DOUBLE) + f.transform[5] * (p."row" + 0.5::DOUBLE) + f.transform[6] AS y
FROM raster_pixels p JOIN raster_files f ON p.path = f.path
WHERE p.band = 1
"""

RASTER_INVENTORY_SQL = """
WITH px AS (
    SELECT path, "row", col, count(*) AS n, any_value(value) AS v
    FROM raster_pixels WHERE band = 1 GROUP BY path, "row", col),
per_file AS (
    SELECT px.path, sum(n) AS delivered, count(*) AS pixels,
           count_if(isnan(v)) AS nan_p,
           count_if(NOT isnan(v) AND f.nodata IS NOT NULL AND v = f.nodata) AS nod
    FROM px JOIN raster_files f ON px.path = f.path GROUP BY px.path)
SELECT f.path, f.layer, f.height, f.width,
       CASE WHEN f.crs IS NULL THEN 'none' WHEN upper(trim(f.crs)) = 'EPSG:5070' THEN 'albers'
            ELSE 'geographic' END AS crs_kind,
       f.nodata,
       coalesce(delivered, 0)::BIGINT AS delivered_rows, coalesce(pixels, 0)::BIGINT AS pixels,
       coalesce(nan_p, 0)::BIGINT AS nan_pixels, coalesce(nod, 0)::BIGINT AS nodata_pixels,
       (coalesce(pixels, 0) - coalesce(nan_p, 0) - coalesce(nod, 0))::BIGINT AS valid_pixels,
       (coalesce(delivered, 0) - coalesce(pixels, 0))::BIGINT AS repeated_rows
FROM raster_files f LEFT JOIN per_file USING (path)
"""

PIXEL_DUPLICATES_SQL = """
WITH k AS (SELECT path, band, "row", col, count(*) AS n FROM raster_pixels GROUP BY path, band, "row", col)
SELECT path, band, sum(n)::BIGINT AS delivered_rows, count(*)::BIGINT AS pixels,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count_if(n > 1)::BIGINT AS repeated_pixels
FROM k GROUP BY path, band HAVING count_if(n > 1) > 0
"""

ORPHAN_PIXELS_SQL = """
WITH k AS (
    SELECT path, band, "row", col, count(*) AS n FROM raster_pixels
    WHERE path NOT IN (SELECT path FROM raster_files) GROUP BY path, band, "row", col)
SELECT path, band, sum(n)::BIGINT AS delivered_rows, count(*)::BIGINT AS pixels,
       max("row")::INT AS max_row, max(col)::INT AS max_col
FROM k GROUP BY path, band
"""

RASTER_CHECKS_SQL = """
WITH px AS (
    SELECT p.*, f.path IS NOT NULL AS reg, f.height, f.width, f.nodata
    FROM raster_pixels p LEFT JOIN raster_files f ON p.path = f.path),
k AS (
    SELECT path, band, "row", col, count(*) AS n, count(DISTINCT value) AS nv
    FROM raster_pixels GROUP BY path, band, "row", col)
SELECT 'unknown_layer' AS rule,
       (SELECT count(*) FROM raster_files WHERE layer IS NULL OR layer NOT IN ('domestic', 'public'))::BIGINT AS violations
UNION ALL SELECT 'unsupported_crs',
       (SELECT count(*) FROM raster_files WHERE crs IS NOT NULL
          AND upper(trim(crs)) NOT IN ('EPSG:5070', 'EPSG:4326', 'EPSG:4269')
          AND NOT starts_with(trim(crs), '+proj=longlat'))::BIGINT
UNION ALL SELECT 'bad_class',
       (SELECT count(*) FROM px WHERE reg AND band = 1 AND NOT isnan(value)
          AND (nodata IS NULL OR value <> nodata) AND value NOT IN (1, 2, 3, 4))::BIGINT
UNION ALL SELECT 'off_grid',
       (SELECT count(*) FROM px WHERE reg AND ("row" < 0 OR "row" >= height OR col < 0 OR col >= width))::BIGINT
UNION ALL SELECT 'orphan_rows', (SELECT count(*) FROM px WHERE NOT reg)::BIGINT
UNION ALL SELECT 'repeated_rows', (SELECT coalesce(sum(n - 1), 0) FROM k)::BIGINT
UNION ALL SELECT 'conflicting_repeats', (SELECT count(*) FROM k WHERE nv > 1)::BIGINT
"""

CATEGORY_VALUE_COUNTS_SQL = """
WITH px AS (
    SELECT p.path, p."row", p.col, any_value(p.value) AS v, any_value(f.nodata) AS nodata
    FROM raster_pixels p JOIN raster_files f ON p.path = f.path
    WHERE p.band = 1
    GROUP BY p.path, p."row", p.col),
valid AS (
    SELECT CASE WHEN isnan(v) OR (nodata IS NOT NULL AND v = nodata) THEN NULL ELSE v END AS valid_value
    FROM px)
SELECT CAST(trunc(valid_value) AS INT) AS category, count(*)::BIGINT AS cells
FROM valid WHERE valid_value IS NOT NULL
GROUP BY 1
"""
