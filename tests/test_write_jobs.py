"""Write jobs over the small tables: outputs replace earlier ones and match the lazy queries."""

import tempfile

from pyspark.sql import functions as F

from zonal.plans import cells, exports, jobs


def test_pipeline_writes(spark, sf001):
    out = tempfile.mkdtemp(prefix="zonal-jobs-")
    for _ in range(2):   # a rerun gives the same tables
        rep = jobs.extract_points(spark, sf001, f"{out}/points")
        jobs.assign_points(spark, sf001, f"{out}/points", f"{out}/labelled")
        srep = jobs.summarise_zones(spark, f"{out}/labelled", f"{out}/summary")
    assert sum(r["points"] for r in rep["per_layer"].collect()) == spark.read.parquet(f"{out}/points").count()
    stored = spark.read.parquet(f"{out}/summary")
    lazy = cells.zonal_summary(spark, sf001)
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0
    assert {r["rule"]: r["violations"] for r in srep["checks"].collect()}["class_totals"] == 0


def test_load_folder_writes_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="zonal-tables-")
    rep = jobs.load_folder(spark, sf001, out)
    for row in rep["catalog"].collect():
        table = spark.table(f"zonal_study.{row['table_name']}")
        assert table.count() == row["row_count"]
        assert table.columns[:5] == row["first_columns"]
    status = exports.ingest_folder(spark, sf001)
    assert status.where(F.col("status") == "loaded").count() == rep["catalog"].count()


def test_csv_outputs_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="zonal-csv-")
    jobs.extract_points(spark, sf001, f"{out}/points", fmt="csv")
    jobs.assign_points(spark, sf001, f"{out}/points", f"{out}/labelled", fmt="csv")
    jobs.summarise_zones(spark, f"{out}/labelled", f"{out}/summary", fmt="csv")
    stored = spark.read.option("header", True).schema(cells.zonal_summary(spark, sf001).schema).csv(f"{out}/summary")
    lazy = cells.zonal_summary(spark, sf001)
    assert stored.count() == lazy.count()
    assert stored.select("county_code", "total_grid_cells").exceptAll(
        lazy.select("county_code", "total_grid_cells")).count() == 0
