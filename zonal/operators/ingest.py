"""Loading the export folder into one clean table per file.

Files are split into lines of fields by ``zonal.sources.exports``; this
module names the tables and columns, applies the zone-code row rule to
tab-separated exports, infers column types as a delimited-file loader does,
and reports per file whether it loaded. Work is per file and per column, so
it spreads across the cluster by file; only one small row per file or per
column is ever grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from zonal.functions.numeric import (DECIMAL_OR_INF_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN,
                                     coerce_number, strip_ws)
from zonal.functions.sizing import join_small
from zonal.sources.exports import FOLDER_PREFIX, export_lines, export_manifest, selected_files

# Field values a delimited-file loader reads as missing (besides the empty field).
MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Files are metadata-sized; per-file tables are broadcast below this many rows.
FILE_ROWS = 1_000_000
OUTCOME_COLUMNS = ("County_Code", "Population", "Crude_Rate")


class ExportFolder:
    """One parse of an export folder, shared by every report built from it.

    The decoded lines are checkpointed once (to the shared checkpoint folder),
    so header, metadata, row-rule and status plans read them instead of
    decoding and splitting every file again.
    """

    def __init__(self, exports: DataFrame):
        self.exports = exports
        self._lines = None
        self._status = None
        self._manifest = None
        self._reports = None

    @property
    def manifest(self) -> DataFrame:
        if self._manifest is None:
            self._manifest = export_manifest(self.exports)
        return self._manifest

    @property
    def lines(self) -> DataFrame:
        if self._lines is None:
            from zonal.session import shared_dir
            shared_dir(self.exports.sparkSession)
            self._lines = export_lines(self.exports).checkpoint(eager=True)
        return self._lines

    @property
    def columns(self) -> DataFrame:
        return header_columns(self.lines)

    @property
    def meta(self) -> DataFrame:
        return _file_meta(self.lines, self.columns)

    @property
    def rows(self) -> DataFrame:
        rows = join_small(self.lines.where(~F.col("is_header")), self.meta, ["file_name"], "inner", FILE_ROWS)
        return rows.withColumn("kept", _kept(F.col("kind"), F.col("fields"), F.col("code_pos")))

    @property
    def reports(self) -> DataFrame:
        if self._reports is None:
            from zonal.session import shared_dir
            shared_dir(self.exports.sparkSession)
            self._reports = file_reports(self).checkpoint(eager=True)
        return self._reports

    @property
    def status(self) -> DataFrame:
        if self._status is None:
            self._status = status_of(self.reports)
        return self._status


def as_folder(exports) -> ExportFolder:
    return exports if isinstance(exports, ExportFolder) else ExportFolder(exports)


def is_missing(value: Column) -> Column:
    return value.isNull() | (value == "") | value.isin(*MISSING_TOKENS)


def clean_table_name(file_name: Column) -> Column:
    """Stem without commas, other non-[A-Za-z0-9_] as '_', '_' before a digit, 'table' if empty."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    name = F.regexp_replace(F.regexp_replace(stem, ",", ""), "[^A-Za-z0-9_]", "_")
    name = F.when(name.rlike("^[0-9]"), F.concat(F.lit("_"), name)).otherwise(name)
    return F.when(name == "", F.lit("table")).otherwise(name)


def table_names(exports) -> DataFrame:
    """Table name of each manifest file and whether another file gives the same name."""
    manifest = as_folder(exports).manifest.withColumn("table_name", clean_table_name(F.col("file_name")))
    same = F.count(F.lit(1)).over(Window.partitionBy(F.lower("table_name")))
    return manifest.select("file_name", "table_name", (same > 1).alias("clash"))


@F.udf(ArrayType(StringType()))
def _unique_names(names: list[str | None]) -> list[str | None]:
    """Names of one header with a number added to those that are taken, whatever their case."""
    taken: set[str] = set()
    out = []
    for name in names:
        new, k = name, 0
        while new is not None and new.lower() in taken:
            k += 1
            new = f"{name}_{k}"
        if new is not None:
            taken.add(new.lower())
        out.append(new)
    return out


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per header field: file_name, position, original, cleaned (NULL for notes)."""
    header = lines.where("is_header").select("file_name", F.posexplode("fields").alias("position", "original"))
    notes = F.lower(strip_ws(F.col("original"))) == "notes"
    header = header.withColumn("_notes", notes)
    by_file = Window.partitionBy("file_name", "_notes").orderBy("position")
    i = F.row_number().over(by_file) - 1
    base = F.regexp_replace(strip_ws(F.col("original")), "[^A-Za-z0-9_]", "_")
    base = F.when((base == "") | base.rlike("^[0-9]"), F.concat(F.lit("col_"), i.cast("string"))).otherwise(base)
    header = header.withColumn("_base", F.when(~F.col("_notes"), base))
    # One row per file: its header fields in order.
    fields = header.groupBy("file_name").agg(F.sort_array(F.collect_list(
        F.struct(F.col("position").cast("int").alias("position"), "original", "_base"))).alias("f"))
    named = F.arrays_zip(F.col("f.position"), F.col("f.original"), _unique_names(F.col("f._base")))
    named = named.cast("array<struct<position: int, original: string, cleaned: string>>")
    return fields.select("file_name", F.inline(named))


def column_name_cleaning(exports) -> DataFrame:
    return as_folder(exports).columns


def _file_meta(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Per file: code-column position, column count, balanced quoting, data rows read."""
    code_pos = F.min(F.when(F.lower("original").contains("county") & F.lower("original").contains("code"),
                            F.col("position")))
    notes_pos = F.min(F.when(F.col("cleaned").isNull(), F.col("position")))
    per_col = columns.groupBy("file_name").agg(
        code_pos.alias("code_pos"), notes_pos.alias("notes_pos"),
        F.count("cleaned").cast("int").alias("column_count"))
    per_line = lines.groupBy("file_name").agg(
        F.first("kind").alias("file_kind"),
        F.count_if(~F.col("is_header")).cast("bigint").alias("rows_read"),
        F.bool_and("balanced").alias("file_balanced"))
    return per_line.join(per_col, ["file_name"], "left")


def _kept(kind: Column, fields: Column, code_pos: Column) -> Column:
    """The zone-code rule of tab-separated exports: code, trimmed, a number above 0."""
    code = strip_ws(F.try_element_at(fields, code_pos + 1))
    valid = F.coalesce(code.rlike(DECIMAL_OR_INF_PATTERN) & (code.try_cast("double") > 0), F.lit(False))
    return (kind != "xls") | code_pos.isNull() | valid


def data_rows(exports) -> DataFrame:
    """Data lines of every readable file with file metadata and the row-rule flag ``kept``."""
    return as_folder(exports).rows


def ingest_row_audit(exports) -> DataFrame:
    """Per parsable tab-separated file: rows read, kept by the code rule, removed."""
    exports = as_folder(exports)
    meta = exports.meta.where(
        (F.col("file_kind") == "xls") & F.col("file_balanced") & (F.col("column_count") > 0))
    kept = data_rows(exports).groupBy("file_name").agg(F.count_if("kept").alias("rows_kept"))
    out = meta.join(kept, ["file_name"], "left").select(
        "file_name", F.col("rows_read").cast("bigint").alias("rows_read"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"))
    return out.withColumn("rows_removed", F.col("rows_read") - F.col("rows_kept"))


def ingest_rejects(exports) -> DataFrame:
    """Lines of tab-separated files that the zone-code rule removes."""
    rows = data_rows(exports).where(F.col("file_balanced") & (F.col("column_count") > 0))
    rejected = rows.where((F.col("kind") == "xls") & ~F.col("kept"))
    notes = F.try_element_at("fields", F.col("notes_pos") + 1)
    code = F.try_element_at("fields", F.col("code_pos") + 1)
    return rejected.select(
        "file_name", "line",
        F.when(F.col("notes_pos").isNotNull() & (notes != ""), notes).alias("notes"),
        F.when(F.col("code_pos").isNotNull(), code).alias("code_text"))


def file_status(exports) -> DataFrame:
    """Load status of every manifest file: loaded, replaced by a later namesake, or failed."""
    return as_folder(exports).status


def file_reports(exports) -> DataFrame:
    """What reading each selected file gave: file_name, modified, readable, row_count, column_count."""
    folder = as_folder(exports)
    files = selected_files(folder.exports).select(
        "file_name", "modified", (F.octet_length("content") > 0).alias("filled"))
    kept = folder.rows.groupBy("file_name").agg(F.count_if("kept").alias("rows_kept"))
    read = files.join(folder.meta, ["file_name"], "left").join(kept, ["file_name"], "left")
    readable = (F.col("filled") & F.col("rows_read").isNotNull() & F.coalesce("file_balanced", F.lit(False))
                & (F.coalesce("column_count", F.lit(0)) > 0))
    return read.select(
        "file_name", "modified", readable.alias("readable"),
        F.when(readable, F.coalesce("rows_kept", F.lit(0))).cast("bigint").alias("row_count"),
        F.when(readable, F.col("column_count")).cast("int").alias("column_count"))


def status_of(reports: DataFrame) -> DataFrame:
    """Load status from the newest report of each file.

    Of readable files whose names clean to the same table name, the last in
    name order is loaded and replaces the others.
    """
    versions = Window.partitionBy("file_name").orderBy(F.desc("modified"))
    newest = reports.withColumn("_v", F.row_number().over(versions)).where("_v = 1").withColumn(
        "table_name", clean_table_name(F.col("file_name")))
    last = F.max(F.when(F.col("readable"), F.col("file_name"))).over(
        Window.partitionBy(F.lower("table_name")))
    status = (F.when(~F.col("readable"), F.lit("failed"))
              .when(F.col("file_name") == last, F.lit("loaded")).otherwise(F.lit("replaced")))
    return newest.select("file_name", "table_name", status.alias("status"), "row_count", "column_count")


def ingest_status(exports) -> DataFrame:
    """The status report of loading the folder, one row per manifest file."""
    return file_status(exports)


def loaded_columns(exports) -> DataFrame:
    """Columns of every loaded table: table_name, file_name, position, column_name."""
    exports = as_folder(exports)
    status = file_status(exports).where(F.col("status") == "loaded").select("file_name", "table_name")
    cols = column_name_cleaning(exports).where(F.col("cleaned").isNotNull())
    return cols.join(status, ["file_name"], "inner").select(
        "table_name", "file_name", "position", F.col("cleaned").alias("column_name"))


def column_types(exports) -> DataFrame:
    """Type of every named column, inferred over all data rows of its file before the row rule."""
    exports = as_folder(exports)
    rows = data_rows(exports)
    cols = column_name_cleaning(exports).where(F.col("cleaned").isNotNull()).select(
        "file_name", "position", F.col("cleaned").alias("column_name"))
    cells = rows.select("file_name", "kept", F.posexplode("fields").alias("position", "value"))
    value = F.col("value")
    present = ~is_missing(value)
    # Counted per position first; the few results then find their column names.
    stats = cells.groupBy("file_name", "position").agg(
        F.count_if(present).alias("present"),
        F.count_if(present & value.rlike(INTEGER_PATTERN)).alias("ints"),
        F.count_if(present & strip_ws(value).rlike(DECIMAL_OR_INF_PATTERN)).alias("numbers"),
        F.count_if(present & F.col("kept")).alias("present_kept"))
    sizes = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("kept").alias("kept_rows"))
    out = cols.join(stats, ["file_name", "position"], "left").join(sizes, ["file_name"], "left").fillna(
        0, ["present", "ints", "numbers", "present_kept", "rows_read", "kept_rows"])
    dtype = (F.when((F.col("ints") == F.col("rows_read")) & (F.col("rows_read") > 0), "bigint")
             .when(F.col("numbers") == F.col("present"), "double").otherwise("string"))
    return out.select("file_name", "position", "column_name", dtype.alias("data_type"),
                      (F.col("kept_rows") - F.col("present_kept")).cast("bigint").alias("nulls"))


def export_type_inference(exports) -> DataFrame:
    """Column types of each loaded table, with the NULLs that its kept rows hold."""
    exports = as_folder(exports)
    status = file_status(exports).where(F.col("status") == "loaded").select("file_name", "table_name")
    return column_types(exports).join(status, ["file_name"]).select(
        "table_name", "column_name", "data_type", "nulls", "file_name", "position")


def catalog_summary(exports) -> DataFrame:
    """Every loaded table with row count, column count and first five column names."""
    exports = as_folder(exports)
    status = file_status(exports).where(F.col("status") == "loaded")
    cols = loaded_columns(exports).groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
    first = F.slice(F.transform("cols", lambda c: c["column_name"]), 1, 5)
    return status.join(cols, ["table_name"], "left").select(
        "table_name", "row_count", "column_count", F.coalesce(first, F.array().cast("array<string>"))
        .alias("first_columns"))


def _typed_text(value: Column, dtype: Column) -> Column:
    """A field as the loaded table holds it, written back as text."""
    v = F.when(~is_missing(value), value)
    return (F.when(dtype == "bigint", strip_ws(v).try_cast("bigint").cast("string"))
            .when(dtype == "double", strip_ws(v).try_cast("double").cast("string"))
            .otherwise(v))


def outcome_files(exports) -> DataFrame:
    """Loaded tables with County_Code, Population and Crude_Rate: where each column lies (p_*), and the rate's type."""
    wanted = ["County", "County_Code", "Deaths", "Population", "Crude_Rate"]
    per_file = export_type_inference(exports).groupBy("file_name", "table_name").agg(
        *[F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(f"p_{c}") for c in wanted],
        F.max(F.when(F.col("column_name") == "Crude_Rate", F.col("data_type"))).alias("rate_type"))
    return per_file.where(" AND ".join(f"p_{c} IS NOT NULL" for c in OUTCOME_COLUMNS))


def _field(column: str) -> Column:
    """The text of a column of an outcome file, NULL where the file or the line lacks it."""
    return F.when(F.col(f"p_{column}").isNotNull(), F.try_element_at("fields", F.col(f"p_{column}") + 1))


def outcome_rows(exports) -> DataFrame:
    """Rows of every loaded outcome table (with County_Code, Population and Crude_Rate).

    Columns are picked by position from each file's header, so no pivot or
    shuffle of the rows is needed.
    """
    exports = as_folder(exports)
    rows = data_rows(exports).where("kept").select("file_name", "line", "fields")
    joined = join_small(rows, outcome_files(exports), ["file_name"], "inner", FILE_ROWS)
    return joined.select(
        F.col("table_name").alias("outcome"),
        F.when(~is_missing(_field("County")), _field("County")).alias("County"),
        *[coerce_number(_field(c)).alias(c) for c in ("County_Code", "Deaths", "Population", "Crude_Rate")],
        _typed_text(_field("Crude_Rate"), F.col("rate_type")).alias("rate_text"),
        F.col("line"))


OUTCOME_RULES = ("repeated_code", "no_population", "rate_mismatch", "unflagged_rate", "total_deaths")


def outcome_checks(exports) -> DataFrame:
    """Violations of each rule in every outcome table, for review before any fit.

    Rates are per 100,000 and those from fewer than 20 deaths should be flagged.
    The file's Total line must fit its rows, of which each suppressed count
    stands for 0 to 9 deaths.
    """
    exports = as_folder(exports)
    files = outcome_files(exports)
    deaths, population, rate = (F.col(c) for c in ("Deaths", "Population", "Crude_Rate"))
    found = outcome_rows(exports).groupBy("outcome").agg(
        (F.count("County_Code") - F.count_distinct("County_Code")).alias("repeated_code"),
        F.count_if(population.isNull() | (population <= 0)).alias("no_population"),
        F.count_if((population > 0) & (F.abs(rate - 100000 * deaths / population) > 0.1)).alias("rate_mismatch"),
        F.count_if(rate.isNotNull() & (deaths < 20)).alias("unflagged_rate"),
        F.coalesce(F.sum("Deaths"), F.lit(0.0)).alias("deaths"),
        F.count_if(deaths.isNull()).alias("suppressed"))
    is_total = F.lower(strip_ws(F.try_element_at("fields", F.col("notes_pos") + 1))) == "total"
    totals = join_small(data_rows(exports).where(is_total), files, ["file_name"], "inner", FILE_ROWS).groupBy(
        F.col("table_name").alias("outcome")).agg(F.max_by(coerce_number(_field("Deaths")), "line").alias("total"))
    # A table without rows still has all rules.
    rows = files.select(F.col("table_name").alias("outcome")).join(found, "outcome", "left").join(
        totals, "outcome", "left").fillna(0, ["deaths", "suppressed"])
    off = (F.col("total") < F.col("deaths")) | (F.col("total") > F.col("deaths") + 9 * F.col("suppressed"))
    rows = rows.withColumn("total_deaths", F.when(off, 1).otherwise(0))
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(rule), F.lit(0)).cast("bigint")
                                .alias("violations")) for rule in OUTCOME_RULES])
    return rows.select("outcome", F.inline(listed))


CHANGE_COLUMNS = {"deaths": "Deaths", "population": "Population", "rate": "Crude_Rate"}


def release_changes(exports: DataFrame) -> DataFrame:
    """Zones that each re-release of an outcome file added, removed or changed, with both figures.

    Every version is read as a file of its own. Each row then takes part twice,
    as new in its release and as old in the next one, and one grouping by
    release, zone code and occurrence brings the two sides together.
    """
    current = selected_files(exports).select("path", "file_name")
    versions = exports.dropDuplicates(["path", "modified"]).join(current, "path")
    version = F.concat(F.unix_micros("modified").cast("string"), F.lit("~"), "file_name")
    folder = ExportFolder(versions.select(F.concat(F.lit(FOLDER_PREFIX), version).alias("path"), "modified", "content"))

    wanted = ("County_Code", *CHANGE_COLUMNS.values())
    releases = column_name_cleaning(folder).groupBy("file_name").agg(
        *[F.min(F.when(F.col("cleaned") == c, F.col("position"))).alias(f"p_{c}") for c in wanted])
    releases = releases.where(" AND ".join(f"p_{c} IS NOT NULL" for c in OUTCOME_COLUMNS)).join(
        folder.reports.where("readable").select("file_name", "modified"), "file_name")
    name = F.regexp_replace("file_name", "^-?[0-9]+~", "")
    following = F.lead("modified").over(Window.partitionBy("name").orderBy("modified"))
    before = F.lag("modified").over(Window.partitionBy("name").orderBy("modified"))
    releases = releases.withColumn("name", name).withColumns({"following": following, "before": before})

    rows = join_small(folder.rows.where("kept").select("file_name", "line", "fields"), releases,
                      ["file_name"], "inner", FILE_ROWS)
    rows = rows.withColumn("county_code", coerce_number(_field("County_Code"))).where("county_code IS NOT NULL")
    same_code = Window.partitionBy("file_name", "county_code").orderBy("line")
    figures = F.struct(*[strip_ws(_field(c)).alias(k) for k, c in CHANGE_COLUMNS.items()])
    rows = rows.withColumns({"occurrence": F.row_number().over(same_code), "figures": figures})
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("modified")).alias("release"), F.lit(True).alias("is_new")),
        F.struct(F.col("following").alias("release"), F.lit(False).alias("is_new")))
    paired = rows.select("name", "county_code", "occurrence", "figures", F.inline(sides)).where(
        "release IS NOT NULL").groupBy("name", "release", "county_code", "occurrence").agg(
        F.max(F.when(F.col("is_new"), F.col("figures"))).alias("new"),
        F.max(F.when(~F.col("is_new"), F.col("figures"))).alias("old"))

    def same(k: str) -> Column:
        old, new = F.col("old")[k], F.col("new")[k]
        return old.eqNullSafe(new) | F.coalesce(coerce_number(old) == coerce_number(new), F.lit(False))

    equal = same("deaths") & same("population") & same("rate")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~equal, "changed"))
    return paired.select(
        F.col("name").alias("file_name"), F.col("release").alias("modified"), "county_code", "occurrence",
        change.alias("change"), *[F.col(side)[k].alias(f"{side}_{k}") for k in CHANGE_COLUMNS
                                  for side in ("old", "new")]).where("change IS NOT NULL")


def typed_table(rows: DataFrame, columns: list) -> DataFrame:
    """A table from the lines of one file; ``columns`` holds its position, column_name and data_type rows."""
    def typed(column) -> Column:
        raw = F.try_element_at("fields", F.lit(column["position"] + 1))
        value = F.when(~is_missing(raw), raw)
        if column["data_type"] != "string":
            value = strip_ws(value).try_cast(column["data_type"])
        return value.alias(column["column_name"])

    return rows.orderBy("line").select(*map(typed, sorted(columns, key=lambda c: c["position"])))


# Reference SQL (DuckDB, tables registered as views under their names).
TABLE_NAMES_SQL = """
WITH latest AS (
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY modified DESC) AS v FROM exports),
files AS (
    SELECT substr(path, 9) AS file_name FROM latest
    WHERE v = 1 AND starts_with(path, 'exports/') AND strpos(substr(path, 9), '/') = 0
      AND substr(path, 9) <> ''
      AND (ends_with(substr(path, 9), '.csv') OR ends_with(substr(path, 9), '.xls'))
      AND substr(path, 9) NOT IN ('cell_categories.csv', 'cell_categories_with_zones.csv')),
named AS (
    SELECT file_name,
           regexp_replace(replace(regexp_replace(file_name, '\\.[^.]*$', ''), ',', ''),
                          '[^A-Za-z0-9_]', '_', 'g') AS base
    FROM files),
fixed AS (
    SELECT file_name,
           CASE WHEN base = '' THEN 'table'
                WHEN regexp_matches(base, '^[0-9]') THEN '_' || base ELSE base END AS table_name
    FROM named)
SELECT file_name, table_name, count(*) OVER (PARTITION BY lower(table_name)) > 1 AS clash
FROM fixed
"""
