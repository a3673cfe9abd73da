"""The outcome export folder, delivered as a table of file versions.

Each row of the exports table is one version of one file: path, modified
time and raw bytes. These functions list versions, pick the files the loader
takes, decide their text encoding and split them into lines of fields, all
as DataFrame operations distributed by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.ordering import global_position

FOLDER_PREFIX = "exports/"
SUFFIXES = {".csv": "csv", ".xls": "xls"}
# Cell-level outputs of the point flow that live in the same folder but are not outcome tables.
EXCLUDED_FILES = ("cell_categories.csv", "cell_categories_with_zones.csv")
DELIMITERS = {"csv": ",", "xls": "\t"}
# A code point that Unicode reserves for internal use, so no text holds it.
FIELD_MARK = "\ufdd0"


def export_versions(exports: DataFrame) -> DataFrame:
    """Every version of every path, newest first, with the current one marked."""
    w = Window.partitionBy("path").orderBy(F.desc("modified"))
    older = F.lead("content").over(w)
    return exports.select(
        "path", "modified",
        F.row_number().over(w).cast("int").alias("version"),
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.when(older.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("content") != older).alias("changed"),
    ).withColumn("is_current", F.col("version") == 1).select(
        "path", "modified", "version", "is_current", "bytes", "changed")


def latest_versions(exports: DataFrame) -> DataFrame:
    """The newest version of each path (one group per path, a handful of rows each)."""
    w = Window.partitionBy("path").orderBy(F.desc("modified"))
    return (exports.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v"))


def folder_files(exports: DataFrame) -> DataFrame:
    """Current files directly in the folder (not in sub-folders), with file_name."""
    name = F.substring(F.col("path"), len(FOLDER_PREFIX) + 1, (1 << 31) - 1)
    return (latest_versions(exports)
            .where(F.col("path").startswith(FOLDER_PREFIX) & ~name.contains("/") & (name != ""))
            .withColumn("file_name", name))


def file_kind(file_name: Column) -> Column:
    """'csv' or 'xls' from the case-sensitive suffix, else NULL."""
    kind = F.lit(None).cast("string")
    for suffix, k in SUFFIXES.items():
        kind = F.when(file_name.endswith(suffix), F.lit(k)).otherwise(kind)
    return kind


def selected_files(exports: DataFrame) -> DataFrame:
    """Files the loader takes: current version, right suffix, not excluded."""
    files = folder_files(exports).withColumn("kind", file_kind(F.col("file_name")))
    return files.where(F.col("kind").isNotNull() & ~F.col("file_name").isin(*EXCLUDED_FILES))


def export_manifest(exports: DataFrame) -> DataFrame:
    """Selected files numbered in code-point order of their names."""
    # Only names, times and lengths are numbered; file contents stay where they are.
    files = selected_files(exports).select(
        "file_name", "kind", "modified", F.octet_length("content").cast("bigint").alias("bytes"))
    numbered = global_position(files, [F.col("file_name").asc()], "position")
    return numbered.select(
        F.col("position").cast("int").alias("position"), "file_name", "kind", "modified", "bytes")


def encoding_of(content: Column, kind: Column) -> Column:
    """UTF-8 when the bytes are valid UTF-8; else Latin-1 for tab-separated files, else NULL.

    The check runs on the raw bytes, so no byte is ever replaced silently.
    """
    valid = F.is_valid_utf8(content.cast("string"))
    return (F.when(valid, F.lit("utf-8"))
            .when(kind == "xls", F.lit("latin-1"))
            .otherwise(F.lit(None).cast("string")))


def decoded_files(exports: DataFrame) -> DataFrame:
    """Selected files with their encoding and decoded text (NULL when undecodable)."""
    files = selected_files(exports).withColumn("encoding", encoding_of(F.col("content"), F.col("kind")))
    text = (F.when(F.col("encoding") == "utf-8", F.decode("content", "UTF-8"))
            .when(F.col("encoding") == "latin-1", F.decode("content", "ISO-8859-1")))
    return files.withColumn("text", text)


def export_encoding(exports: DataFrame) -> DataFrame:
    return decoded_files(exports).select("file_name", "encoding")


def _split_fields(line: Column, kind: Column) -> Column:
    """Fields of a delimited line: split at delimiters outside double quotes, then unquote."""
    delimiter = F.when(kind == "xls", F.lit("\t")).otherwise(F.lit(","))
    # Every second part between quotes lies outside them; only there do delimiters count.
    marked = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, delimiter, F.lit(FIELD_MARK))).otherwise(part))
    raw = F.split(F.array_join(marked, '"'), FIELD_MARK, -1)
    return F.transform(raw, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def export_lines(exports: DataFrame) -> DataFrame:
    """Non-blank lines of each decodable selected file, split into fields.

    Columns: file_name, kind, line (1-based over all lines), is_header, fields,
    balanced (false when the line has an unterminated quote).
    """
    files = decoded_files(exports).where(F.col("text").isNotNull())
    files = files.withColumn("_all", F.split("text", "\r?\n", -1))
    # Position of the first non-blank line, found on the file's array (no window over its lines).
    first = F.array_position(F.transform("_all", lambda l: F.length(l) > 0), True) - 1
    # A column of its own: next to posexplode it would be worked out anew for every line.
    files = files.withColumn("_first", first)
    lines = files.select("file_name", "kind", "_first", F.posexplode("_all").alias("pos", "raw"))
    lines = lines.where(F.length("raw") > 0)
    first = F.col("_first")
    quotes = F.length("raw") - F.length(F.replace(F.col("raw"), F.lit('"'), F.lit("")))
    return lines.select(
        "file_name", "kind", (F.col("pos") + 1).cast("int").alias("line"),
        (F.col("pos") == first).alias("is_header"),
        _split_fields(F.col("raw"), F.col("kind")).alias("fields"),
        (quotes % 2 == 0).alias("balanced"))


# Reference SQL (DuckDB, tables registered as views under their names).
EXPORT_VERSIONS_SQL = """
SELECT path, modified,
       (row_number() OVER w)::INT AS version,
       row_number() OVER w = 1 AS is_current,
       octet_length(content)::BIGINT AS bytes,
       CASE WHEN lead(content) OVER w IS NULL THEN NULL ELSE content <> lead(content) OVER w END AS changed
FROM exports
WINDOW w AS (PARTITION BY path ORDER BY modified DESC)
"""

EXPORT_MANIFEST_SQL = """
WITH latest AS (
    SELECT path, modified, content,
           row_number() OVER (PARTITION BY path ORDER BY modified DESC) AS v
    FROM exports),
files AS (
    SELECT substr(path, 9) AS file_name, modified, content FROM latest
    WHERE v = 1 AND starts_with(path, 'exports/') AND strpos(substr(path, 9), '/') = 0
      AND substr(path, 9) <> '')
SELECT (row_number() OVER (ORDER BY file_name))::INT AS position, file_name,
       CASE WHEN ends_with(file_name, '.csv') THEN 'csv' ELSE 'xls' END AS kind,
       modified, octet_length(content)::BIGINT AS bytes
FROM files
WHERE (ends_with(file_name, '.csv') OR ends_with(file_name, '.xls'))
  AND file_name NOT IN ('cell_categories.csv', 'cell_categories_with_zones.csv')
"""
