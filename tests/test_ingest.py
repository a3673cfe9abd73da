"""Loading a hand-built export folder: encodings, names, the code rule, types, status."""

import datetime as dt

import pytest

from zonal.operators import ingest
from zonal.sources import exports as folder

T0 = dt.datetime(2025, 1, 1)


def tsv(lines, encoding):
    return ("\r\n".join(lines) + "\r\n").encode(encoding)


# Rows of an invented mortality export, made up for the test.
XLS_LINES = [
    '"Notes"\t"County"\t"County Code"\t"Deaths"\t"Population"\t"Crude Rate"',
    '""\t"Alpha"\t"01001"\t30\t100000\t30.0',
    '""\t"Peña"\t"01003"\t12\t40000\tUnreliable',
    '""\t"Zero"\t"0"\t1\t10\t1.0',
    '""\t"Text"\t"1d"\t1\t10\t1.0',
    '""\t"Absent"\t"NaN"\t1\t10\t1.0',
    '"Total"\t\t\t45\t140030\t32.1',
    '"Footer text, with a comma"\t\t\t\t\t',
]
CSV_LINES = ['"County","County Code","95% CI","Rate (%)","a b","a-b"',
             '"Alpha, AB",01001,2.5,0.3,1,2', '"Beta",01003,,0.4,3,4']


@pytest.fixture(scope="module")
def exports(spark):
    rows = [
        ("exports/Underlying Cause of Death, 1999-2020-non AD.xls", T0, tsv(XLS_LINES, "latin-1")),
        ("exports/2020 rates.v2.csv", T0, tsv(CSV_LINES, "utf-8")),
        ("exports/cell_categories.csv", T0, b"longitude,latitude\r\n1,2\r\n"),
        ("exports/notes.txt", T0, b"not a table"),
        ("exports/OLD.XLS", T0, tsv(XLS_LINES, "utf-8")),
        ("exports/archive/deep.xls", T0, tsv(XLS_LINES, "utf-8")),
        ("exports/empty.csv", T0, b""),
        ("exports/Deaths 2019.xls", T0, tsv(XLS_LINES[:3], "utf-8")),
        ("exports/Deaths-2019.xls", T0, tsv(XLS_LINES[:2], "utf-8")),
        ("exports/Deaths-2019.xls", T0 - dt.timedelta(days=1), tsv(XLS_LINES[:4], "utf-8")),
    ]
    return spark.createDataFrame(rows, "path string, modified timestamp, content binary")


def test_manifest_and_encoding(exports):
    manifest = [r["file_name"] for r in folder.export_manifest(exports).orderBy("position").collect()]
    assert manifest == ["2020 rates.v2.csv", "Deaths 2019.xls", "Deaths-2019.xls", "Underlying Cause of Death, 1999-2020-non AD.xls", "empty.csv"]
    enc = {r["file_name"]: r["encoding"] for r in folder.export_encoding(exports).collect()}
    assert enc["Underlying Cause of Death, 1999-2020-non AD.xls"] == "latin-1"
    assert enc["empty.csv"] == "utf-8"
    versions = folder.export_versions(exports).where("path = 'exports/Deaths-2019.xls'").orderBy("version").collect()
    assert [(v["version"], v["is_current"], v["changed"]) for v in versions] == [(1, True, True), (2, False, None)]


def test_names(exports):
    names = {r["file_name"]: (r["table_name"], r["clash"]) for r in ingest.table_names(exports).collect()}
    assert names["Underlying Cause of Death, 1999-2020-non AD.xls"] == ("Underlying_Cause_of_Death_1999_2020_non_AD", False)
    assert names["2020 rates.v2.csv"] == ("_2020_rates_v2", False)
    assert names["Deaths 2019.xls"] == ("Deaths_2019", True)
    cols = {(r["file_name"], r["position"]): r["cleaned"] for r in ingest.column_name_cleaning(exports).collect()}
    csv = [cols[("2020 rates.v2.csv", i)] for i in range(6)]
    assert csv == ["County", "County_Code", "col_2", "Rate____", "a_b", "a_b_1"]
    assert cols[("Deaths 2019.xls", 0)] is None and cols[("Deaths 2019.xls", 2)] == "County_Code"


def test_lines_keep_fields(exports):
    lines = {(r["file_name"], r["line"]): r for r in folder.export_lines(exports).collect()}
    name = "Underlying Cause of Death, 1999-2020-non AD.xls"
    assert lines[(name, 1)]["is_header"] and lines[(name, 3)]["fields"][1] == "Peña"
    assert lines[(name, 8)]["fields"] == ["Footer text, with a comma", "", "", "", "", ""]
    assert lines[("2020 rates.v2.csv", 2)]["fields"][0] == "Alpha, AB"


def test_lines_do_not_search_their_file_again(exports):
    # The header's place is found per file, below the step that makes a row of each line.
    plan = folder.export_lines(exports)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" in plan and "array_position" not in plan[:plan.index("Generate posexplode")]


def test_row_rule_and_rejects(exports):
    audit = {r["file_name"]: r for r in ingest.ingest_row_audit(exports).collect()}
    name = "Underlying Cause of Death, 1999-2020-non AD.xls"
    assert (audit[name]["rows_read"], audit[name]["rows_kept"], audit[name]["rows_removed"]) == (7, 2, 5)
    assert "2020 rates.v2.csv" not in audit
    rejects = sorted((r["line"], r["notes"], r["code_text"]) for r in ingest.ingest_rejects(exports).collect()
                     if r["file_name"] == name)
    assert rejects == [(4, None, "0"), (5, None, "1d"), (6, None, "NaN"), (7, "Total", ""),
                       (8, "Footer text, with a comma", "")]


def test_status_types_and_outcomes(exports):
    status = {r["file_name"]: r for r in ingest.ingest_status(exports).collect()}
    assert status["empty.csv"]["status"] == "failed" and status["empty.csv"]["row_count"] is None
    assert status["Deaths 2019.xls"]["status"] == "replaced"
    assert status["Deaths-2019.xls"]["status"] == "loaded" and status["Deaths-2019.xls"]["row_count"] == 1
    name = "Underlying Cause of Death, 1999-2020-non AD.xls"
    assert (status[name]["row_count"], status[name]["column_count"]) == (2, 5)
    types = {(r["table_name"], r["column_name"]): (r["data_type"], r["nulls"])
             for r in ingest.export_type_inference(exports).collect()}
    table = "Underlying_Cause_of_Death_1999_2020_non_AD"
    assert types[(table, "County_Code")] == ("string", 0)   # '1d' keeps the codes as text
    assert types[(table, "Deaths")] == ("double", 0)        # the footer leaves a gap
    assert types[(table, "Crude_Rate")][0] == "string"
    assert types[("_2020_rates_v2", "col_2")] == ("double", 1)
    assert types[("_2020_rates_v2", "County_Code")] == ("bigint", 0)
    rows = {r["County"]: r for r in ingest.outcome_rows(exports).collect() if r["outcome"] == table}
    assert rows["Alpha"]["County_Code"] == 1001.0 and rows["Alpha"]["Crude_Rate"] == 30.0
    assert rows["Peña"]["Crude_Rate"] is None and rows["Peña"]["rate_text"] == "Unreliable"
    catalog = {r["table_name"]: r for r in ingest.catalog_summary(exports).collect()}
    assert catalog[table]["first_columns"] == ["County", "County_Code", "Deaths", "Population", "Crude_Rate"]
    assert "Deaths_2019" in catalog and "empty" not in catalog


def test_short_wide_and_repeated_headers(spark):
    """A footer without tabs, a line of 5,000 quoted fields and clashing names; made up for the test."""
    wide = "\t".join(['"x"'] * 5000)
    rows = [("exports/short.xls", T0, tsv([*XLS_LINES[:3], '"---"', wide], "utf-8")),
            ("exports/names.csv", T0, tsv(["a b,a-b,a_b_1", '"1,5",2,3'], "utf-8"))]
    exports = spark.createDataFrame(rows, "path string, modified timestamp, content binary")
    audit = {r["file_name"]: (r["rows_read"], r["rows_kept"]) for r in ingest.ingest_row_audit(exports).collect()}
    assert audit == {"short.xls": (4, 2)}
    rejects = {r["line"]: r["code_text"] for r in ingest.ingest_rejects(exports).collect()}
    assert rejects == {4: None, 5: "x"}
    names = ingest.column_name_cleaning(exports).where("file_name = 'names.csv'").orderBy("position").collect()
    assert [r["cleaned"] for r in names] == ["a_b", "a_b_1", "a_b_1_1"]
    status = {r["file_name"]: r["status"] for r in ingest.ingest_status(exports).collect()}
    assert status == {"short.xls": "loaded", "names.csv": "loaded"}
    fields = folder.export_lines(exports).where("file_name = 'names.csv' and line = 2").first()["fields"]
    assert fields == ["1,5", "2", "3"]
