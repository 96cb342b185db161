"""Publishing, archiving and scoring on small tables whose results are worked out by hand."""

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from smogwatch import session
from smogwatch.functions import codec, parsing
from smogwatch.operators import model as M
from smogwatch.operators import records as REC
from smogwatch.plans import messages, model, publish, readings, scoring
from smogwatch.schemas import HISTORY_TOPIC, LIVE_TOPIC, MEASURES, MESSAGE_SCHEMA, READING_COLUMNS, RESPONSE_SCHEMA
from smogwatch.sources import archive as A
from smogwatch.sources import tables
from smogwatch.sources.topics import utc_wall_time
from smogwatch.streaming import alerts, archive, monitor

JUNE = "synop.201906.csv.gz"


def reading(station, time, t, file=JUNE):
    return (station, time, *[t if m == "t" else "mq" for m in MEASURES], file)


def answer(commune, day, kind="réelle", word="Bon", status=200):
    index = None if word is None else (day, "3", "#fff", word, kind)
    return (commune, dt.date.fromisoformat(day), status, dt.datetime(2020, 3, 1), index)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two stations of one commune and one without a commune, with readings and answers around June 2019."""
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [
        reading("A", "20190615000000", "10"), reading("A", "20190615030000", "11"), reading("A", "20190615060000", "mq"),
        reading("A", "20190615090000", "99", "synop.201907.csv.gz"),  # landed late, in the next month's file
        reading("B", "20190614000000", "5.005"), reading("C", "20190615000000", "7"),
        reading("A", "20190628000000", "20"), reading("A", "2019061500000", "50"),
    ]
    answers = [answer("X", "2019-06-15"), answer("X", "2019-06-14", "prévue", "Mauvais"), answer("X", "2019-06-28"),
               answer("X", "2019-06-13", word=None), answer("X", "2019-05-02"), answer("Y", "2019-06-15")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in READING_COLUMNS)).write.parquet(f"{folder}/synop_readings.parquet")
    spark.createDataFrame([("A", "X"), ("B", "X"), ("C", None)], "insee string, commune string").write.parquet(
        f"{folder}/weather_sites.parquet")
    spark.createDataFrame(answers, RESPONSE_SCHEMA).write.parquet(f"{folder}/index_responses.parquet")
    return folder


def published(df):
    """Topic, station, day, temperature and label, as the payloads have them."""
    rows = [(r.topic, json.loads(r.value)) for r in df.collect()]
    return sorted((t, v["insee"], v["date"][5:], v.get("t"), v.get("qualificatif")) for t, v in rows)


def test_backfills_publish_the_expected_records(spark, landed):
    h = HISTORY_TOPIC
    days = [(h, "A", "06-14", None, 0), (h, "A", "06-15", 10.5, 1), (h, "B", "06-14", 5.01, 0), (h, "B", "06-15", None, 1)]
    assert published(publish.backfill_range(spark, landed)) == days
    late = [(h, "A", "06-13", None, None), (h, "A", "06-28", 20.0, 1), (h, "B", "06-13", None, None), (h, "B", "06-28", None, 1)]
    assert published(publish.backfill_to_date(spark, landed)) == sorted(days + late, key=lambda r: r[:3])


def test_daily_increment_routes_records_and_allows_for_months_without_file(spark, landed):
    assert published(publish.daily_increment(spark, landed)) == [
        (HISTORY_TOPIC, "A", "06-15", 10.5, 1), (HISTORY_TOPIC, "B", "06-15", None, 1)]
    assert published(publish.daily_increment(spark, landed, dt.date(2019, 6, 15))) == [
        (LIVE_TOPIC, "A", "06-14", None, 0), (LIVE_TOPIC, "B", "06-14", 5.01, 0)]
    assert published(publish.daily_increment(spark, landed, dt.date(2019, 5, 3))) == []


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")  # show all pushed filters
    return df._jdf.queryExecution().toString()


def test_plans_join_without_a_calendar_and_prune_the_scan(spark, landed):
    for job in (publish.enrich_inner, publish.enrich_optional, publish.station_day_air_quality):
        text = plan(job(spark, landed))
        assert "explode" not in text.lower() and "GreaterThanOrEqual(date,20171201)" in text
    assert "GreaterThanOrEqual(date,20190101), LessThan(date,20200101)" in plan(readings.filter_station_day(spark, landed))
    files, _, _ = publish._file_months_inputs(spark, landed, dt.date(2019, 6, 15), dt.date(2019, 6, 15))
    text = plan(files)
    assert "GreaterThanOrEqual(source_file,synop.201906)" in text and "LessThan(source_file,synop.201907)" in text


def test_quarantines_hold_whole_rows(spark, landed, tmp_path):
    readings.quarantine_readings(spark, landed, str(tmp_path / "r"))
    raw = tables.readings(spark, landed)
    assert spark.read.parquet(str(tmp_path / "r")).select(*raw.columns).exceptAll(raw).count() == 0
    root = topic_folder(spark, tmp_path, [live(0), (LIVE_TOPIC, 0, 1, dt.datetime(2020, 1, 1), "{broken")])
    messages.decode_messages_quarantine(spark, root, str(tmp_path / "m"))
    raw = tables.messages(spark, root)
    back = spark.read.parquet(str(tmp_path / "m")).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and back.count() == 2


def record(**fields):
    own = {"insee": "A", "date": "2020-01-01", "rr6": 1, "td": 2, "dd": 3, "ff": 4, "valeur": 5, "vv": 6, "qualificatif": 1}
    return json.dumps(own | fields)


def live(offset, topic=LIVE_TOPIC, **fields):
    return (topic, 0, offset, dt.datetime(2020, 1, 1, 5, offset), record(**fields))


def topic_folder(spark, tmp_path, rows):
    """A data folder whose message table is a folder of part files."""
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/topic_messages.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "saved")
    M.NaiveBayesModel([0, 1], [1, 1], [-0.7, -0.7], [[-1.0] * 6, [-2.0] * 6],
                      ["rr6", "td", "dd", "ff", "valeur", "vv"]).save(spark, path)
    return path


def test_streams_read_folders_of_part_files(spark, tmp_path, model_dir):
    root = topic_folder(spark, tmp_path, [live(i) for i in range(5)] + [live(9, HISTORY_TOPIC)])
    assert messages.topic_source(spark, root).count() == 6
    assert archive.stream_archive(spark, root).count() == 1
    assert archive.stream_resume(spark, root, files_per_batch=1, first_batches=1).count() == 1
    assert alerts.stream_score(spark, root, model_dir).where("prediction = 0").count() == 5
    assert alerts.stream_alerts(spark, root, model_dir).where("verdict = 'alert'").count() == 5
    assert scoring.score_live_batch(spark, root, model_dir).where("verdict = 'alert'").count() == 5
    assert monitor.stream_topic_hourly_counts(spark, root).agg(F.sum("n_valid")).first()[0] == 6


def test_streams_without_valid_messages_give_no_rows(spark, tmp_path, model_dir):
    root = topic_folder(spark, tmp_path, [(LIVE_TOPIC, 0, 0, dt.datetime(2020, 1, 1), "no json")])
    assert messages.topic_source(spark, root, HISTORY_TOPIC).count() == 0
    for job in (alerts.stream_score, alerts.stream_alerts, alerts.stream_score_alerts):
        assert job(spark, root, model_dir).count() == 0
    assert archive.stream_archive(spark, root).count() == 0


def test_batch_and_streamed_rows_share_an_archive(spark, tmp_path):
    root = topic_folder(spark, tmp_path, [live(i, HISTORY_TOPIC) for i in range(4)])
    table = messages.new_archive(spark)
    rows = REC.history_rows(tables.messages(spark, root))
    A.append_archive(rows, table)
    assert archive.stream_archive(spark, root, table).count() == 8
    A.append_archive(rows, table)
    assert A.scan_archive(spark, table).count() == 12


def test_failed_stream_raises_its_error(spark, tmp_path):
    root = topic_folder(spark, tmp_path, [live(0)])
    from smogwatch.streaming.runner import finish, with_trigger

    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    rows = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{root}/topic_messages.parquet")
    query = with_trigger(rows.writeStream.foreachBatch(fail).option("checkpointLocation", f"{root}/c")).start()
    with pytest.raises(Exception, match="made to fail"):
        finish(query)


def test_only_single_json_objects_decode(spark):
    good = ['{"insee":"1"}', ' {"insee":"1"} \n', "{}", '{"insee":{"a":[1]}}']
    bad = [None, "", "null", "1", "[]", '[{"insee":"1"}]', '{"insee":"1"} x', '{"insee":"1"}{"insee":"2"}',
           '{"insee":"1"},{"insee":"2"}', "{'insee':'1'}", '{"valeur":NaN}', '{"insee":"1"', '{"insee":"1"},', '{"insee":1}]']
    df = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, ok boolean")
    got = codec.parsed_messages(df, "value", "ok").withColumn("found", codec.is_object("j"))
    assert got.where("ok <> found").collect() == []


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        times = [dt.datetime(2018, 3, 25, h, 30) for h in (1, 2, 3)]
        rows = spark.createDataFrame([("t", 0, i, t, "{}") for i, t in enumerate(times)], MESSAGE_SCHEMA)
        hours = [r.hour_start for r in REC.hourly_topic_counts(rows).orderBy("hour_start").collect()]
        assert hours == [t.replace(minute=0) for t in times]
        instants = spark.createDataFrame([(1540686600,), (1540690200,)], "s long").select(
            utc_wall_time(F.timestamp_seconds("s")).alias("t"))
        assert [r.t for r in instants.collect()] == [dt.datetime(2018, 10, 28, 0, 30), dt.datetime(2018, 10, 28, 1, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    odd = spark.createDataFrame([("20190101000000\n",), ("20190101000000",)], "date string")
    assert odd.where(parsing.obs_time("date").isNotNull()).count() == 1


def test_landed_files_are_read_by_header(spark, tmp_path):
    columns = ["t", "extra", *[c for c in READING_COLUMNS[:-1] if c != "t"]]
    for name, value in (("synop.201906.csv.gz", "280.1"), ("synop.201907.csv.gz", "mq")):
        line = ";".join(value if c == "t" else c for c in columns)
        (tmp_path / name).write_bytes(gzip.compress(f"{';'.join(columns)}\n{line}\n".encode()))
    rows = tables.read_reading_files(spark, str(tmp_path)).orderBy("source_file").collect()
    assert [(r.t, r.numer_sta, r.source_file) for r in rows] == [
        ("280.1", "numer_sta", "synop.201906.csv.gz"), ("mq", "numer_sta", "synop.201907.csv.gz")]
    (tmp_path / "answers.json").write_text(json.dumps(
        {"commune": "X", "date": "2019-06-15", "status": 200, "indices": {"valeur": "3", "qualificatif": "Bon"}}))
    one = tables.read_response_files(spark, str(tmp_path / "answers.json")).first()
    assert (one.commune, one.date, one.indices.valeur) == ("X", dt.date(2019, 6, 15), "3")


def test_saved_model_predicts_alike_and_one_class_is_an_error(spark, tmp_path):
    rows = spark.createDataFrame([(float(i % 2), *[float(i + j) * (1 + i % 2 * j) for j in range(6)]) for i in range(20)],
                                 "label double, rr6 double, td double, dd double, ff double, valeur double, vv double")
    fitted = M.fit_naive_bayes(rows)
    fitted.save(spark, str(tmp_path / "m"))
    assert M.NaiveBayesModel.load(spark, str(tmp_path / "m")).transform(rows).collect() == fitted.transform(rows).collect()
    with pytest.raises(ValueError, match="at least two"):
        M.fit_naive_bayes(rows.where("label = 0"))


def test_training_saves_the_model_where_told(spark, tmp_path):
    from tests.conftest import data_root

    path = str(tmp_path / "m")
    model.train_evaluate(spark, f"{data_root()}/sf0.001", model_dir=path)
    assert M.NaiveBayesModel.load(spark, path).classes == [0, 1]


def test_shared_folder_comes_from_the_session(spark):
    assert session.run_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_columns_are_found_once_per_file(spark, tmp_path):
    (tmp_path / "synop.201905.csv").write_text(";".join(READING_COLUMNS[:-1]) + "\n" + ";".join("1" * 15) + "\n")
    plan = tables.read_reading_files(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    per_row, join, per_file = plan.partition("Join LeftOuter")
    assert join and "array_position" in per_file and "array_position" not in per_row
