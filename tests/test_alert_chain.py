"""Forecasts, model choice, archive upkeep and service latency, against plain Python over the same rows."""

import datetime as dt
import os

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from smogwatch.operators import model as M
from smogwatch.operators import records as REC
from smogwatch.plans import forecasts, messages, model, publish, scoring, upkeep
from smogwatch.schemas import FEATURES, LIVE_TOPIC, archive_schema
from smogwatch.sources import archive as A
from smogwatch.sources import tables
from smogwatch.streaming import archive as AR
from smogwatch.streaming import latency
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def usable(r):
    return all(r[f] is not None and r[f] >= 0 for f in FEATURES)


def test_forecasts_know_only_the_days_before(spark, root):
    records = {(r.insee, r.date): r for r in publish.enrich_inner(spark, root).collect()}
    day = dt.timedelta(days=1)
    want = {(s, d + day): (r.qualificatif, records[s, d + day].qualificatif if (s, d + day) in records else None)
            for (s, d), r in records.items() if usable(r) and d + day >= dt.date(2019, 7, 1)}
    got = forecasts.forecast_next_day(spark, root).collect()
    assert {(r.insee, r.date): (r.today, r.actual) for r in got} == want and len(got) == len(want)
    assert {r.prediction for r in got} == {0, 1}


def test_raw_tables_lead_to_one_verdict_per_unmeasured_record(spark, root):
    live = [r for r in publish.route_records(spark, root).collect() if r.topic == LIVE_TOPIC and usable(r)]
    got = forecasts.raw_to_alerts(spark, root).collect()
    assert sorted((r.insee, r.date, *(r[f] for f in FEATURES)) for r in got) == sorted(
        (r.insee, r.date, *(r[f] for f in FEATURES)) for r in live)
    assert {(r.prediction, r.verdict) for r in got} == {(0, "alert"), (1, "ok")}


def test_most_accurate_model_is_chosen_and_saved(spark, root, tmp_path):
    path = str(tmp_path / "model")
    rows = {r.model: r for r in forecasts.compare_models(spark, root, path).collect()}
    cells = ["n_test", "c00", "c01", "c10", "c11"]
    known = model.train_evaluate(spark, root).select(*cells).first()
    assert [rows["naive_bayes"][c] for c in cells] == list(known)
    assert all(r.c00 + r.c01 + r.c10 + r.c11 == r.n_test == known.n_test for r in rows.values())
    del rows["majority"]
    best = min(rows.values(), key=lambda r: (-r.accuracy, r.model))
    assert [r.model for r in rows.values() if r.chosen] == [best.model]
    scored = scoring.score_live_batch(spark, root, path).collect()
    positions = scoring.score_live_batch(spark, root).select("topic", "kafka_partition", "kafka_offset")
    assert len(scored) == positions.count() > 0
    assert {(r.prediction, r.verdict) for r in scored} <= {(0, "alert"), (1, "ok")}
    assert all((r.prob_alert >= 0.5) == (r.prediction == 0) for r in scored if r.prob_alert != 0.5)


@pytest.mark.parametrize("kind", [DecisionTreeClassifier, LogisticRegression])
def test_saved_pipelines_score_as_before(spark, tmp_path, kind):
    rows = spark.createDataFrame([(float(i % 2), *[float(i % 2 * 9 + i % 5)] * 6) for i in range(60)], ["label", *FEATURES])
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="vector"), kind(featuresCol="vector")]
    model = M.PipelineClassifier(Pipeline(stages=stages).fit(rows))
    model.save(spark, str(tmp_path / "m"))
    again = M.load_model(spark, str(tmp_path / "m"))
    got = again.score(rows).collect()
    assert got == model.score(rows).collect()
    assert all(r.prediction == r.label and (r.prob_alert > 0.5) == (r.label == 0) for r in got)


def test_archive_gaps_are_filled_once(spark, root):
    table = messages.new_archive(spark)
    A.append_archive(model.archive_rows(spark, root), table)
    had = {(r.insee, r.date_indice) for r in spark.table(table).collect()}
    measured = publish.route_records(spark, root).where("topic <> 'airq.live'").collect()
    want = sorted((r.insee, r.date_indice or r.date) for r in measured if (r.insee, r.date_indice or r.date) not in had)
    assert sorted((r.insee, r.date_indice) for r in upkeep.repair_archive_gaps(spark, root, table).collect()) == want
    assert want and upkeep.repair_archive_gaps(spark, root, table).count() == 0


def test_settling_keeps_every_row(spark, root):
    before, after = model.archive_rows(spark, root), upkeep.settle_forecasts(spark, root)
    weather = [c for c in before.columns if c not in ("valeur", "couleur_html", "qualificatif", "type_valeur")]
    assert before.select(weather).exceptAll(after.select(weather)).count() == 0 and before.count() == after.count()
    kept = before.where("type_valeur is distinct from 'prévision'")
    assert kept.exceptAll(after).count() == 0


def test_an_archive_of_batch_and_streamed_rows_is_settled_in_place(spark, root):
    table = messages.new_archive(spark)
    A.append_archive(model.archive_rows(spark, root), table)
    AR.stream_archive(spark, root, table)
    before = A.scan_archive(spark, table)
    want = REC.settle_forecasts(before, upkeep._measured_index(spark, root)).collect()
    assert before.where("type_valeur = 'prévision'").count() > sum(r.type_valeur == "prévision" for r in want)
    for _ in range(2):
        got = upkeep.settle_forecasts(spark, root, table).collect()
        assert sorted(got, key=str) == sorted(want, key=str)


def archived(insee, day, value, kind):
    row = dict.fromkeys(archive_schema().fieldNames())
    return tuple((row | {"insee": insee, "date_indice": day, "valeur": value, "type_valeur": kind, "qualificatif": "1"}).values())


def test_only_forecasts_with_a_measured_index_are_settled(spark):
    day, other = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    rows = [archived("A", day, None, "prévision")] * 2 + [
        archived("A", day, None, "réelle"), archived("A", other, None, "prévision"), archived(None, day, None, "prévision")]
    measured = spark.createDataFrame(
        [("A", day, 2.5, "#fff", 0, "réelle")],
        "insee string, date date, valeur double, couleur_html string, qualificatif int, type_valeur string")
    once = REC.settle_forecasts(spark.createDataFrame(rows, archive_schema()), measured)
    got = sorted((str(r.insee), r.date_indice.day, str(r.valeur), r.qualificatif, r.type_valeur) for r in once.collect())
    assert got == [("A", 1, "3", "0", "réelle"), ("A", 1, "3", "0", "réelle"), ("A", 1, "None", "1", "réelle"),
                   ("A", 2, "None", "1", "prévision"), ("None", 1, "None", "1", "prévision")]
    assert REC.settle_forecasts(once, measured).exceptAll(once).count() == 0


def test_verdicts_are_counted_by_month(spark):
    day = dt.date(2020, 1, 5)
    scored = [("A", day, "alert"), ("A", day, "ok"), ("B", day, "alert"), ("B", day, "ok"), ("B", day, "ok"),
              ("C", day, "ok"), ("D", day, "ok"), ("A", None, "ok")]
    measured = [("A", day, "Mauvais", 0), ("B", day, "Bon", 1), ("C", day, None, None)]
    got = REC.verdict_quality(
        spark.createDataFrame(scored, "insee string, date date, verdict string"),
        spark.createDataFrame(measured, "insee string, date date, word string, qualificatif int"))
    assert {tuple(r) for r in got.collect()} == {
        (dt.date(2020, 1, 1), 7, 5, 1, 1, 1, 2, 0.5, 0.5), (None, 1, 0, 0, 0, 0, 0, None, None)}


def test_latency_is_measured_to_the_first_filing(spark, root):
    at = ["topic", "kafka_partition", "kafka_offset"]
    first = {}
    for r in tables.read_table(spark, root, "verdict_filings").collect():
        key = tuple(r[c] for c in at)
        first[key] = min(first.get(key, r.filed_at), r.filed_at)
    live = scoring.score_live_batch(spark, root).select(at).join(tables.messages(spark, root).select(*at, "msg_ts"), at)
    want = {}
    for r in live.collect():
        filed = first.get(tuple(r[c] for c in at))
        want[tuple(r[c] for c in at)] = (filed, None if filed is None else pytest.approx((filed - r.msg_ts).total_seconds()))
    got = latency.stream_alert_latency(spark, root)
    assert {tuple(r[c] for c in at): (r.filed_at, r.delay_s) for r in got.collect()} == want
    assert got.where(F.col("filed_at").isNull()).count() > 0
