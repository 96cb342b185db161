"""Jobs over readings keep each task's share small: rows are dealt out before they are sorted, grouped or written by key."""

import os
import re

import pytest

from smogwatch.operators import index, readings
from smogwatch.plans import readings as jobs
from smogwatch.schemas import MEASURES, READING_COLUMNS, RESPONSE_SCHEMA
from smogwatch.sources import tables

COLUMNS = [*READING_COLUMNS[:-1], "ww", "raf10", "source_file"]


def some_readings(spark, path):
    """Readings of two months in four files, made up for the test."""
    rows = [(f"0{s}", f"2019{m:02d}{d:02d}060000", *("1.5" for _ in MEASURES), "mq", "mq", f"synop.2019{m:02d}.csv.gz")
            for s in range(4) for m in (5, 6) for d in range(1, 11)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).repartition(4)
    frame.write.parquet(f"{path}/synop_readings.parquet")
    spark.createDataFrame([("00", "A"), ("01", "A")], "insee string, commune string").write.parquet(f"{path}/weather_sites.parquet")
    return tables.readings(spark, str(path))


def first_step(frame) -> str:
    """The first step above the scan of readings that holds or deals out rows."""
    plan = frame._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet [numer_sta" in line)
    return next(m[1] for line in plan[scan::-1] if (m := re.search(r"\b(Exchange|\w*Aggregate|Sort|Window\w*) ?[(\[]?", line)))


def test_equal_readings_meet_before_they_are_counted(spark, tmp_path):
    assert first_step(readings.dedupe_readings(some_readings(spark, tmp_path))) == "Exchange"


def test_station_days_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    assert first_step(readings.first_readings(some_readings(spark, tmp_path))) == "Exchange"


def test_wind_readings_are_dealt_out_before_copies_go(spark, tmp_path):
    stations = spark.createDataFrame([("00", "A")], "insee string, commune string")
    answers = spark.createDataFrame([], RESPONSE_SCHEMA)
    assert first_step(index.pollution_rose(some_readings(spark, tmp_path), stations, answers)) == "Exchange"


@pytest.mark.parametrize(("job", "folders"), [(jobs.land_readings, 2), (jobs.quarantine_readings, 2)])
def test_few_files_are_written_for_each_key(spark, tmp_path, job, folders):
    some_readings(spark, tmp_path)
    assert job(spark, str(tmp_path), f"{tmp_path}/out").count() == 80
    written = [d for d, _, names in os.walk(f"{tmp_path}/out") for n in names if n.endswith(".parquet")]
    assert len(set(written)) == folders and len(written) <= 2 * folders
