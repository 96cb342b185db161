"""Payloads are parsed once, broker messages keep their columns, and means are exact for long numbers."""

import datetime as dt
import decimal

import pytest

from smogwatch.functions import parsing as P
from smogwatch.operators import model as M
from smogwatch.operators import records as REC
from smogwatch.schemas import MESSAGE_SCHEMA
from smogwatch.sources import topics


def messages(spark, *values):
    at = dt.datetime(2020, 1, 2, 3, 4, 5)
    return spark.createDataFrame([("airq.live", 0, i, at, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)


@pytest.mark.parametrize("job", [
    lambda m: M.valid_rows(REC.live_records(m)), REC.history_rows, REC.late_messages, REC.classify_messages, REC.hourly_topic_counts])
def test_each_payload_is_parsed_once(spark, job):
    plan = job(messages(spark, "{}").repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_broker_rows_become_messages(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = spark.sql("""select cast('k' as binary) key, cast('{"é": 1}' as binary) value, 'airq.live' topic, 3 partition,
                            9L offset, timestamp '2020-01-02T03:04:05.678901Z' timestamp, 0 timestampType""")
        found = topics._from_kafka(rows)
        assert found.first() == ("airq.live", 3, 9, dt.datetime(2020, 1, 2, 3, 4, 5, 678901), '{"é": 1}')
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert found.columns == MESSAGE_SCHEMA.fieldNames()


def test_means_of_long_numbers_are_exact(spark):
    groups = {"a": ["2.6749999"], "b": ["12345678901234.5", "12345678901234.5"], "c": ["2.675"], "d": ["-2.675"],
              "e": ["0.004999999999999", "0.005"], "f": ["mq", "1", "2", "2"], "g": ["mq"]}
    rows = spark.createDataFrame([(g, t) for g, texts in groups.items() for t in texts], "g string, t string")
    got = {r.g: r.m for r in rows.groupBy("g").agg(P.exact_mean(P.measure_decimal("t")).alias("m")).collect()}
    for g, texts in groups.items():
        values = [decimal.Decimal(t) for t in texts if t != "mq"]
        cent = decimal.Decimal("0.01")
        assert got[g] == ((sum(values) / len(values)).quantize(cent, decimal.ROUND_HALF_UP) if values else None)
