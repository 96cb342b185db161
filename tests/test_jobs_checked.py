"""Jobs whose result SQL cannot state exactly, checked by brute force, round trips or bounds.

* Sketches are compared with exact counts and ranks computed in plain Python.
* Published JSON is decoded again and must give back the records it came from.
* Message classification is recomputed message by message with Python's json module.
* Landed and archived tables are compared with the rows they were made from.
"""

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.plans import index, messages, model, publish, readings
from smogwatch.schemas import HISTORY_TOPIC, LIVE_TOPIC, RECORD_FIELDS, RECORD_SCHEMA
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def root_of(folder):
    return os.path.join(data_root(), folder)


def rank_ok(values, answer, q):
    """True when ``answer`` sits at an ascending rank within 0.01*n of ceil(q*n)."""
    v = sorted(values)
    n = len(v)
    k = math.ceil(q * n)
    lo, hi = k - 0.01 * n, k + 0.01 * n
    return any(lo <= i + 1 <= hi and x == answer for i, x in enumerate(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_stations_per_day_within_five_percent(spark, folder):
    root = root_of(folder)
    exact = {
        r["day"]: r["n"]
        for r in readings.parse_day(spark, root).where("day is not null")
        .groupBy("day").agg(F.countDistinct("numer_sta").alias("n")).collect()
    }
    got = {r["day"]: r["approx_stations"] for r in readings.approx_stations_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_measure_quantiles_ranks(spark, folder):
    root = root_of(folder)
    values = {}
    for r in readings.parse_measures(spark, root).where("obs_time is not null and t is not null").collect():
        values.setdefault(r["numer_sta"], []).append(r["t"])
    got = readings.approx_measure_quantiles(spark, root).collect()
    assert {r["numer_sta"] for r in got} == set(values)
    for r in got:
        v = values[r["numer_sta"]]
        assert r["n"] == len(v)
        assert rank_ok(v, r["t_p50"], 0.5), r
        assert rank_ok(v, r["t_p90"], 0.9), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_index_percentiles_ranks(spark, folder):
    root = root_of(folder)
    values = {}
    for r in index.flatten_index(spark, root).where("valeur is not null").collect():
        values.setdefault(r["commune"], []).append(r["valeur"])
    got = index.approx_index_percentiles(spark, root).collect()
    assert {r["commune"] for r in got} == set(values)
    for r in got:
        v = values[r["commune"]]
        assert r["n"] == len(v)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert rank_ok(v, r[col], q), (r, col)


def decoded_matches(df, fields=RECORD_FIELDS):
    """Every row's value decodes, with the record schema, to exactly its own non-null fields."""
    back = df.select("*", F.from_json("value", RECORD_SCHEMA).alias("d"))
    for r in back.collect():
        payload = json.loads(r["value"])
        assert set(payload) == {f for f in fields if r[f] is not None}, r
        for f in fields:
            assert r["d"][f] == r[f], (f, r)
        if r["type_valeur"] is not None and "é" in r["type_valeur"]:
            assert r["type_valeur"] in r["value"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_json_round_trip(spark, folder):
    root = root_of(folder)
    records = publish.enrich_inner(spark, root)
    encoded = publish.encode_json(spark, root)
    joined = encoded.join(records, ["insee", "date"], "inner")
    assert encoded.count() == records.count() == joined.count()
    decoded_matches(joined)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_sink_counts_and_payloads(spark, folder):
    root = root_of(folder)
    routed = publish.route_records(spark, root)
    sunk = publish.topic_sink(spark, root)
    want = {(r["topic"], r["insee"], r["date"]) for r in routed.collect()}
    got = [(r["topic"], r["insee"], r["date"]) for r in sunk.collect()]
    assert len(got) == len(set(got)) == routed.count()
    assert set(got) == want
    assert {t for t, _, _ in got} <= {HISTORY_TOPIC, LIVE_TOPIC}
    decoded_matches(routed.drop("topic").join(sunk.select("insee", "date", "value"), ["insee", "date"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_range_publishes_indexed_days_of_the_range(spark, folder):
    root = root_of(folder)
    out = publish.backfill_range(spark, root)
    rows = out.collect()
    assert {r["topic"] for r in rows} <= {HISTORY_TOPIC}
    keys = [(r["insee"], r["date"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert r["date"].day <= 27
        assert dt.date(2017, 12, 1) <= r["date"] < dt.date(2020, 2, 1)
        assert r["qualificatif"] in (0, 1, None)
    inner = {(r["insee"], r["date"]) for r in publish.enrich_inner(spark, root).collect()}
    assert set(keys) <= inner
    decoded_matches(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_to_date_and_daily_increment_payloads(spark, folder):
    root = root_of(folder)
    to_date = publish.backfill_to_date(spark, root)
    rows = to_date.collect()
    assert {r["topic"] for r in rows} <= {HISTORY_TOPIC}
    for r in rows:
        assert dt.date(2019, 1, 1) <= r["date"] <= dt.date(2020, 2, 29)
    decoded_matches(to_date)
    inc = publish.daily_increment(spark, root)
    for r in inc.collect():
        assert r["date"] == dt.date(2019, 6, 15)
        assert r["topic"] == (HISTORY_TOPIC if r["type_valeur"] == "réelle" else LIVE_TOPIC)
    decoded_matches(inc)


def brute_status(value):
    """Classify one payload in plain Python, first failing check wins."""
    if value is None or value == "":
        return "bad_json"

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(value, parse_constant=no_constants)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    if not isinstance(doc.get("insee"), str):
        return "no_station"
    day = doc.get("date")
    try:
        ok_day = isinstance(day, str) and ISO_DAY.match(day) and dt.date.fromisoformat(day)
    except ValueError:
        ok_day = False
    if not ok_day:
        return "no_date"

    def number(x):
        if isinstance(x, bool) or x is None:
            return None
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, str) and NUMBER.match(x.strip(" \t\r\n\f")):
            return float(x.strip(" \t\r\n\f"))
        return None

    if number(doc.get("valeur")) is None:
        return "no_index"
    if number(doc.get("qualificatif")) not in (0.0, 1.0):
        return "no_label"
    return "ok"


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_messages_quarantine_matches_brute_force(spark, folder):
    root = root_of(folder)
    raw = spark.read.parquet(os.path.join(root, "topic_messages.parquet")).collect()
    want = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"]): (brute_status(r["value"]), len(r["value"] or ""))
        for r in raw
    }
    got = messages.decode_messages_quarantine(spark, root).collect()
    assert len(got) == len(raw)
    bad = [
        (k, want[k], (r["status"], r["payload_chars"]))
        for r in got
        for k in [(r["topic"], r["kafka_partition"], r["kafka_offset"])]
        if want[k] != (r["status"], r["payload_chars"])
    ]
    assert not bad, bad[:5]


def half_away(x):
    if x is None:
        return None
    d = Decimal(repr(x))
    return int(abs(d).quantize(Decimal(1), rounding=ROUND_HALF_UP)) * (1 if d >= 0 else -1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_to_archive_round_trip(spark, folder):
    root = root_of(folder)
    records = publish.backfill_to_date(spark, root).collect()
    archive = messages.history_to_archive(spark, root).collect()
    assert len(archive) == len(records)

    def from_record(r):
        return (
            r["date_indice"] or r["date"], r["insee"], half_away(r["t"]), half_away(r["valeur"]),
            half_away(r["pmer"]), r["couleur_html"], None if r["qualificatif"] is None else str(r["qualificatif"]),
        )

    def from_archive(a):
        return (
            a["date_indice"], a["insee"], None if a["t"] is None else int(a["t"]),
            None if a["valeur"] is None else int(a["valeur"]), None if a["pmer"] is None else int(a["pmer"]),
            a["couleur_html"], a["qualificatif"],
        )

    assert sorted(map(from_record, records), key=repr) == sorted(map(from_archive, archive), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_retrain_from_backfill_counts_are_consistent(spark, folder):
    root = root_of(folder)
    r = messages.retrain_from_backfill(spark, root).first()
    cells = ["n_train", "n_test", "c00", "c01", "c10", "c11"]
    table = session.table_name("archive")
    messages.history_to_archive(spark, root, table)
    assert [r[c] for c in cells] == [model.train_evaluate(spark, root, table).first()[c] for c in cells]
    assert [r[c] for c in cells] != [model.train_evaluate(spark, root).first()[c] for c in cells]
    assert r["n_test"] == r["c00"] + r["c01"] + r["c10"] + r["c11"]
    assert r["n_train"] > 0 and r["n_test"] > 0
    assert r["accuracy"] == pytest.approx((r["c00"] + r["c11"]) / r["n_test"])
    assert r["precision"] == r["recall"] == r["accuracy"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_examples_random_is_seeded_and_complete(spark, folder):
    root = root_of(folder)
    first = model.split_examples_random(spark, root)
    n = model.examples(spark, root).count()
    counts = {r["split"]: r["count"] for r in first.groupBy("split").count().collect()}
    assert sum(counts.values()) == n
    assert set(counts) <= {"train", "test"}
    again = {r["split"]: r["count"] for r in model.split_examples_random(spark, root).groupBy("split").count().collect()}
    assert again == counts
    if n >= 1000:
        assert 0.80 <= counts.get("train", 0) / n <= 0.90


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_readings_keeps_every_valid_time_row(spark, folder, tmp_path):
    root = root_of(folder)
    out = str(tmp_path / "landed")
    landed = readings.land_readings(spark, root, out=out)
    parsed = readings.parse_measures(spark, root).where("obs_time is not null")
    columns = parsed.columns
    assert landed.count() == parsed.count()
    assert landed.select(columns).exceptAll(parsed).count() == parsed.exceptAll(landed.select(columns)).count() == 0
    wrong_month = landed.where(F.col("month") != F.trunc("day", "month")).count()
    assert wrong_month == 0
    assert landed.where(F.to_date("obs_time") != F.col("day")).count() == 0
    bad = readings.landed_quarantine(spark, out)
    raw = spark.read.parquet(os.path.join(root, "synop_readings.parquet"))
    assert bad.count() + landed.count() == raw.count()
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"bad_time"}
    unusable = raw.where(~F.col("date").rlike(r"^[0-9]{14}$") | F.col("date").isNull())
    assert unusable.exceptAll(bad.drop("reason")).count() == 0
