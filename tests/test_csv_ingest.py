"""CSV exports come back as they were written, and a bad line keeps the earlier table."""

from __future__ import annotations

import gzip
import math

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from tabulon.plans import claims, signal
from tabulon.schemas import CLAIMS_SCHEMA, EVENT_SCHEMA
from tabulon.session import job_path
from tabulon.sources import SchemaMismatch
from tabulon.sources.staging import latest_version

# Lines made up for the test.
EVENT = ["9007199254740993", "1.0", "NaN", "", "0.1", "-1e-300"] + ["2.5"] * 24


def write_events(folder, lines):
    with gzip.open(folder / "collisions.csv.gz", "wt") as file:
        file.write("\n".join(lines) + "\n")
    (folder / "collisions.csv").mkdir(exist_ok=True)
    (folder / "collisions.csv.gz").rename(folder / "collisions.csv" / "part.csv.gz")


@pytest.mark.parametrize("bad", [EVENT[:-1], EVENT + ["1"], ["1.5"] + EVENT[1:], EVENT[:-1] + ["x"], EVENT[:-1] + ["1d"], [""]])
def test_malformed_event_line_keeps_the_earlier_table(spark, tmp_path, bad):
    write_events(tmp_path, [",".join(EVENT)] * 2)
    rows = signal.signal_csv_ingest(spark, str(tmp_path)).collect()
    assert len(rows) == 2 and rows[0]["event_id"] == 9007199254740993 and rows[0]["lepton_eta"] is None
    assert math.isnan(rows[0]["lepton_pt"]) and rows[0]["missing_energy_magnitude"] == -1e-300
    stored = job_path(spark, "signal_csv_ingest", f"{tmp_path}/collisions.csv")
    before = latest_version(spark, stored)
    write_events(tmp_path, [",".join(EVENT), ",".join(bad), ",".join(EVENT)])
    with pytest.raises((PySparkException, Py4JError)):
        signal.signal_csv_ingest(spark, str(tmp_path))
    assert latest_version(spark, stored) == before and spark.read.parquet(before).count() == 2


def test_claims_text_comes_back_unchanged(spark, tmp_path):
    texts = [None, "", "?", " ? ", 'say "so", now', "back\\slash\\", "two\nlines\r\nthree", "Ünï 日本", "\t", '"', ",", "NaN", "null"]
    rows = [tuple(t if f.dataType.simpleString() == "string" else None if i % 2 else 3 if f.dataType.simpleString() in ("int", "bigint") else float("nan")
                  for f in CLAIMS_SCHEMA) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    for name, columns in (("a", table.columns), ("b", table.columns[::-1])):
        table.select(columns).coalesce(1).write.csv(f"{tmp_path}/{name}/vehicle_claims.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        got = claims.claims_csv_ingest(spark, f"{tmp_path}/{name}")
        assert got.columns == table.columns and sorted(map(repr, got.collect())) == sorted(map(repr, table.collect()))
    table.drop("Cat9").write.csv(f"{tmp_path}/c/vehicle_claims.csv", header=True)
    with pytest.raises(SchemaMismatch):
        claims.claims_csv_ingest(spark, f"{tmp_path}/c")
    table.selectExpr("* except (Var1)", "'1,5' as Var1").write.csv(f"{tmp_path}/d/vehicle_claims.csv", header=True)
    with pytest.raises((PySparkException, Py4JError)):
        claims.claims_csv_ingest(spark, f"{tmp_path}/d")
    assert len(EVENT_SCHEMA) == len(EVENT)
