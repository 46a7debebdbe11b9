import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import census

# Made-up landing files: cells with quotes, line breaks, accents, leading zeros and marks, and names that Spark's readers skip.
FILES = {
    "sub/plain.csv": "zip,name\n00501,\"a, \"\"b\"\"\nc\"\n00502,\n".encode(),
    "marked.csv": "﻿zip,name\n1,é€\n".encode(),
    "latin.csv": "zip,name\n1,é ü\n".encode("latin-1"),
    "_zones.csv": b"zip,zone\n00601,north\n",
    ".no name.csv": b"zip\n1\n",
    "_hidden.csv": "﻿zip,zone\n00602,süd\n".encode(),
    "broken.parquet": b"PAR1 not a table",
    "notes.txt": b"x",
    "a b.csv": b"x\n1\n",
    "a_b.csv": b"x\n2\n",
}
CELLS = {
    "plain": [("00501", 'a, "b"\nc'), ("00502", None)], "marked": [("1", "é€")], "latin": [("1", "é ü")],
    "_zones": [("00601", "north")], "_hidden": [("00602", "süd")],
}


def _folder(files):
    root = tempfile.mkdtemp(prefix="tessera-landing-")
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(content)
    return root


def _year(**columns):
    out = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), out)
    return out.getvalue().to_pybytes()


YEARS = {
    "census_zip_codes_2011_5yr.parquet": _year(geo_id=["00501", "2", "2"], poverty=[1.0, None, None]),
    "census_zip_codes_2012_5yr.parquet": _year(income=[5.0], poverty=[2.0], geo_id=["00501"]),
}


def test_panel_from_yearly_files(spark):
    root = _folder(FILES | YEARS)
    found = census.census_panel_from_files(spark, root, "landing_years", ["income", "poverty", "rent"], "landing_gold.panel")
    rows = sorted(((r["primary_key"], r["geo_id"], r["year"], r["measures"]) for r in found.collect()), key=lambda r: r[0])
    measures = lambda income, poverty: {"income": income, "poverty": poverty, "rent": None}
    assert rows == [
        ("00501_2011", "00501", "2011", measures(None, 1.0)), ("00501_2012", "00501", "2012", measures(5.0, 2.0)),
        ("2_2011", "2", "2011", measures(None, None)), ("2_2011", "2", "2011", measures(None, None)),
    ]
    assert {r["status"] for r in spark.table(census.INGEST_REPORT_TABLE).collect()} == {"ok", "failed", "collision"}
    with pytest.raises(ValueError, match="no yearly census file"):
        census.census_panel_from_files(spark, _folder(FILES), "landing_years")
