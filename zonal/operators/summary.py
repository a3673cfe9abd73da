"""Zone summaries: class counts, shares, mean and dominant class per zone.

All counts come from one grouped aggregation of conditional counts, so the
35-column summary costs one partial aggregate, one small shuffle and one
projection, with no joins between per-scope tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.numeric import round_half_even, safe_ratio
from zonal.functions.ordering import rows_between
from zonal.operators.raster import BLOCK_CLASSES, CLASSES, LAYERS
from zonal.session import stored

# Scopes of the summary: column prefix and the layer it keeps (None = all cells).
SCOPES = (("", None), ("dom_", "domestic"), ("pub_", "public"))


def summary_columns() -> list[str]:
    cols = ["county_code", "county_name", "total_grid_cells", "domestic_cells", "public_cells"]
    for prefix, _ in SCOPES:
        cols += [f"{prefix}cells_cat_{k}" for k in CLASSES]
        cols += [f"{prefix}pct_cat_{k}" for k in CLASSES]
        cols += [f"{prefix}avg_category", f"{prefix}dominant_category"]
    return cols


def assigned_cells(assigned: DataFrame) -> DataFrame:
    """Cells that found a zone with a name; the rest are left out of the summary."""
    return assigned.where(F.col("county_code").isNotNull() & F.col("county_name").isNotNull()
                          & (F.col("county_code") != ""))


def zone_layer_class_counts(assigned: DataFrame) -> DataFrame:
    """Long-form cells per (county_code, well_type, category): the additive core."""
    return (assigned.where(F.col("county_code").isNotNull())
            .groupBy("county_code", "well_type", "category")
            .agg(F.count(F.lit(1)).alias("cells")))


def class_rows(assigned: DataFrame) -> DataFrame:
    """Cells per zone, layer and class, from labelled rows that hold their number of cells per class.

    Undeclared classes come as one row without a class.
    """
    counts = assigned.groupBy("county_code", "county_name", "well_type").agg(*[F.sum(c).alias(c) for c in BLOCK_CLASSES])
    rows = [F.struct((F.lit(k) if k else F.lit(None).cast("int")).alias("category"), F.col(f"class_{k}").alias("cells"))
            for k in (0, *CLASSES)]
    return counts.select("county_code", "county_name", "well_type", F.inline(F.array(*rows))).where("cells > 0")


def _count_aggs(layer: Column, cls: Column, weight: Column) -> list[Column]:
    aggs = [F.sum(weight).alias("total_grid_cells")]
    aggs += [F.sum(F.when(layer == l, weight).otherwise(0)).alias(f"{l}_cells") for l in LAYERS]
    for prefix, l in SCOPES:
        for k in CLASSES:
            cond = (cls == k) if l is None else ((layer == l) & (cls == k))
            aggs.append(F.sum(F.when(cond, weight).otherwise(0)).alias(f"{prefix}cells_cat_{k}"))
    bad = ~cls.isin(*CLASSES) | cls.isNull() | ~layer.isin(*LAYERS) | layer.isNull()
    aggs.append(F.sum(F.when(bad, weight).otherwise(0)).alias("_undeclared"))
    return aggs


def _derive(counts: DataFrame, fail_on_undeclared: bool = True) -> DataFrame:
    """Shares, mean class and dominant class from the per-zone count columns."""
    if fail_on_undeclared:
        counts = counts.where(F.when(
            F.col("_undeclared") > 0,
            F.raise_error(F.lit("cells with a class outside 1-4 or a layer other than "
                                "domestic and public")))
            .otherwise(F.lit(True)))
    out = [F.col("county_code").cast("double").alias("county_code"),
           F.col("county_name"),
           F.col("total_grid_cells").cast("bigint").alias("total_grid_cells"),
           F.col("domestic_cells").cast("bigint").alias("domestic_cells"),
           F.col("public_cells").cast("bigint").alias("public_cells")]
    for prefix, layer in SCOPES:
        total = F.col("total_grid_cells" if layer is None else f"{layer}_cells")
        counts_k = [F.col(f"{prefix}cells_cat_{k}").cast("bigint") for k in CLASSES]
        out += [c.alias(f"{prefix}cells_cat_{k}") for c, k in zip(counts_k, CLASSES)]
        out += [round_half_even(safe_ratio(c, total) * 100, 2).alias(f"{prefix}pct_cat_{k}")
                for c, k in zip(counts_k, CLASSES)]
        weighted = sum((c * k for c, k in zip(counts_k, CLASSES)), F.lit(0))
        out.append(round_half_even(safe_ratio(weighted, total), 2).alias(f"{prefix}avg_category"))
        # First maximum wins, so ties go to the lowest class; an empty scope gives class 1.
        arr = F.array(*counts_k)
        out.append(F.element_at(F.array(*[F.lit(k) for k in CLASSES]),
                                F.array_position(arr, F.array_max(arr)).cast("int"))
                   .cast("int").alias(f"{prefix}dominant_category"))
    return counts.select(*out)


def zonal_summary(assigned: DataFrame, ordered: bool = True,
                  fail_on_undeclared: bool = True, weight: Column | None = None) -> DataFrame:
    """The 35-column zone summary from labelled cells (one row per code and name).

    A row counts as ``weight`` cells, if that is given.
    """
    cells = assigned_cells(assigned)
    counts = cells.groupBy("county_code", "county_name").agg(
        *_count_aggs(F.col("well_type"), F.col("category"), F.lit(1) if weight is None else weight))
    out = _derive(counts, fail_on_undeclared)
    return out.orderBy("county_code") if ordered else out


def summary_from_counts(counts: DataFrame, names: DataFrame, ordered: bool = True) -> DataFrame:
    """The summary from long-form counts (county_code, well_type, category, cells)
    and zone names (county_code, county_name); used to fold in new deliveries."""
    named = counts.join(names, ["county_code"], "inner")
    wide = named.groupBy("county_code", "county_name").agg(
        *_count_aggs(F.col("well_type"), F.col("category"), F.col("cells")))
    out = _derive(wide)
    return out.orderBy("county_code") if ordered else out


def summary_totals(summary: DataFrame) -> DataFrame:
    """Number of zones, total cells and mean cells per zone."""
    return summary.agg(
        F.count(F.lit(1)).alias("zones"),
        F.coalesce(F.sum("total_grid_cells"), F.lit(0)).cast("bigint").alias("total_cells"),
    ).withColumn("mean_cells", safe_ratio(F.col("total_cells"), F.col("zones")))


SUMMARY_RULES = ["layer_totals", "class_totals", "share_totals", "zero_total", "empty_layer"]


def summary_checks(summary: DataFrame) -> DataFrame:
    """Rows of the summary breaking each documented consistency rule."""
    def class_sum(prefix: str) -> Column:
        return sum((F.col(f"{prefix}cells_cat_{k}") for k in CLASSES), F.lit(0))

    def share_off(prefix: str, total: str) -> Column:
        shares = sum((F.col(f"{prefix}pct_cat_{k}") for k in CLASSES), F.lit(0.0))
        return (F.col(total) > 0) & (F.abs(shares - 100) > 0.02 + 1e-9)

    scopes = [("", "total_grid_cells"), ("dom_", "domestic_cells"), ("pub_", "public_cells")]
    layer_bad = (F.col("domestic_cells") + F.col("public_cells")) != F.col("total_grid_cells")
    class_bad = F.lit(False)
    share_bad = F.lit(False)
    for prefix, total in scopes:
        class_bad = class_bad | (class_sum(prefix) != F.col(total))
        share_bad = share_bad | share_off(prefix, total)
    agg = summary.agg(
        F.count_if(layer_bad).alias("layer_totals"),
        F.count_if(class_bad).alias("class_totals"),
        F.count_if(share_bad).alias("share_totals"),
        F.count_if(F.col("total_grid_cells") == 0).alias("zero_total"),
        F.count_if((F.col("domestic_cells") == 0) | (F.col("public_cells") == 0)).alias("empty_layer"))
    stack = ", ".join(f"'{r}', cast({r} as bigint)" for r in SUMMARY_RULES)
    return agg.selectExpr(f"stack({len(SUMMARY_RULES)}, {stack}) as (rule, violations)")


def top_zones(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k zones with most cells; ties to the lower code (a distributed top-k)."""
    top = summary.orderBy(F.desc("total_grid_cells"), F.asc("county_code")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("total_grid_cells"), F.asc("county_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "county_code",
                      "county_name", "total_grid_cells")


def dominant_class_distribution(summary: DataFrame) -> DataFrame:
    """Zones per dominant class with their share of all zones (one decimal)."""
    from pyspark.sql import Window
    counts = summary.groupBy("dominant_category").agg(F.count(F.lit(1)).alias("zones"))
    # One row per class: the window over the whole result stays tiny.
    total = F.sum("zones").over(Window.partitionBy())
    return (counts.withColumn("pct", round_half_even(safe_ratio(F.col("zones"), total) * 100, 1))
            .orderBy("dominant_category"))


def layer_agreement(summary: DataFrame) -> DataFrame:
    """Per zone, whether both layers have the same dominant class, and the share of zones that differ.

    A layer without cells in a zone has no dominant class there.
    """
    zones = stored(summary.select(
        "county_code", "county_name",
        F.when(F.col("domestic_cells") > 0, F.col("dom_dominant_category")).alias("dom_dominant_category"),
        F.when(F.col("public_cells") > 0, F.col("pub_dominant_category")).alias("pub_dominant_category"))
        .withColumn("agree", F.col("dom_dominant_category") == F.col("pub_dominant_category")), "layer-agreement")
    differing = zones.agg(F.avg(F.when(F.col("agree"), 0.0).when(~F.col("agree"), 1.0)))
    return zones.withColumn("differing_share", differing.scalar())


def table_page(summary: DataFrame, page: int = 1, name_filter: str = "",
               page_size: int = 50) -> DataFrame:
    """One page of the summary under a case-insensitive name filter, in layout order."""
    rows = summary
    if name_filter:
        rows = rows.where(F.lower(F.col("county_name")).contains(name_filter.lower()))
    found = rows_between(rows, summary_columns(), page_size * (page - 1) + 1, page_size * page)
    return found.select("position", "county_code", "county_name", "total_grid_cells",
                        "avg_category", "dominant_category").orderBy("position")


def match_rate(assigned: DataFrame) -> DataFrame:
    """Matched and unmatched rows of the zone assignment with percentages."""
    return match_percentages(assigned.agg(F.count(F.lit(1)).alias("total"),
                                          F.count("county_code").alias("matched")))


def match_percentages(counts: DataFrame) -> DataFrame:
    """Add the unmatched rows and percentages to counts of total and matched rows."""
    return counts.select(
        "total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"),
        (safe_ratio(F.col("matched"), F.col("total")) * 100).alias("matched_pct"),
        (safe_ratio(F.col("total") - F.col("matched"), F.col("total")) * 100).alias("unmatched_pct"))


def unmatched_points(assigned: DataFrame) -> DataFrame:
    """Points that lie in no zone (including those only on borders)."""
    return assigned.where(F.col("county_code").isNull()).select(
        "longitude", "latitude", "well_type", "category")


def top_zone_names(assigned: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most cells, namesakes merged; ties by name (code-point order)."""
    from pyspark.sql import Window
    counts = (assigned.where(F.col("county_name").isNotNull()).groupBy("county_name")
              .agg(F.count(F.lit(1)).alias("cells")))
    binary_name = F.col("county_name").cast("binary")
    top = counts.orderBy(F.desc("cells"), binary_name.asc()).limit(k)
    w = Window.orderBy(F.desc("cells"), F.col("county_name").cast("binary").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "county_name", "cells")
