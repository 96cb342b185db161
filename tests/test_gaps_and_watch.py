"""Filled gaps, estimates, calibrated alerts and the watching streams, against plain Python over the same rows."""

import datetime as dt
import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from smogwatch.operators import calibration
from smogwatch.operators import gaps as G
from smogwatch.operators import index as I
from smogwatch.operators import model as M
from smogwatch.plans import gaps, index, model, scoring
from smogwatch.schemas import FEATURES, MEASURES, READING_COLUMNS, RESPONSE_SCHEMA
from smogwatch.streaming import watch
from smogwatch.streaming.runner import STATE_STORE, start_changes
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    places = [("a", 10.0, 179.9), ("b", 10.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 10.0, 178.0),
              ("f", math.nan, 10.0), ("g", 91.0, 0.0), ("h", 10.0, 179.9), ("i", None, 0.0)]
    got = G.neighbours(spark.createDataFrame(places, "insee string, latitude double, longitude double"), 100).collect()
    assert {(r.insee, r.giver, r.place) for r in got} == {
        ("a", "h", 1), ("a", "b", 2), ("b", "a", 1), ("b", "h", 2), ("h", "a", 1), ("h", "b", 2), ("c", "d", 1), ("d", "c", 1)}


def test_far_neighbours_fill_what_the_first_ones_lack(spark):
    day, n = dt.date(2020, 1, 1), G.FIRST_ASKED + 3
    sites = [(f"s{i:02}", 45.0 + i / 100, 5.0) for i in range(n)]
    daily = [(s, day, 1.5 if i == n - 1 else None, float(i) if i else None) for i, (s, *_) in enumerate(sites)]
    filled = G.fill_from_near(
        spark.createDataFrame([("s00", day), ("gone", day)], "insee string, date date"),
        spark.createDataFrame(daily, "insee string, date date, rr6 double, td double"),
        spark.createDataFrame(sites, "insee string, latitude double, longitude double"), measures=["rr6", "td"])
    assert {tuple(r) for r in filled.collect()} == {
        ("s00", day, 1.5, 1.0, f"s{n - 1:02}", "s01"), ("gone", day, None, None, None, None)}


def test_estimates_beat_the_mean_and_cover_every_gap(spark, root):
    answers = index.scan_index(spark, root)
    known = {(r.commune, r.date): r.valeur for r in I.flatten_index(answers).collect()}
    days = {(r.commune, r.date): known.get((r.commune, r.date)) for r in answers.select("commune", "date").distinct().collect()}

    def held_out(commune, date):
        return int(hashlib.md5(f"13|{commune}|{date}".encode()).hexdigest()[:8], 16) % 100 >= 85

    want = {(*k, v is not None, v) for k, v in days.items() if v is None or held_out(*k)}
    got = gaps.estimate_missing_index(spark, root).collect()
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
    assert all(r.estimate >= 0 and math.isfinite(r.estimate) for r in got)
    learned = [v for k, v in days.items() if v is not None and not held_out(*k)]
    mean, judged = sum(learned) / len(learned), [r for r in got if r.held_out]
    if len(judged) >= 500:
        assert sum((r.estimate - r.actual) ** 2 for r in judged) <= 0.7 ** 2 * sum((mean - r.actual) ** 2 for r in judged)


def test_held_out_values_influence_no_estimate(spark, root):
    hints = G.index_hints(index.scan_index(spark, root)).checkpoint()
    value = F.col("indices.valeur")
    changed = index.scan_index(spark, root).join(
        hints.where("held_out").select("commune", "date", "held_out"), ["commune", "date"], "left").withColumn(
        "indices", F.when(F.col("held_out") & value.isNotNull(), F.col("indices").withField("valeur", F.lit("999")))
        .otherwise(F.col("indices"))).select(*RESPONSE_SCHEMA.names)
    columns = ["commune", "date", *G.INDEX_HINTS, "known"]
    assert sorted(map(str, hints.select(*columns).collect())) == sorted(map(str, G.index_hints(changed).select(*columns).collect()))


def test_estimates_without_any_known_value(spark):
    answers = spark.createDataFrame([("C1", dt.date(2020, 1, 1), 503, dt.datetime(2020, 1, 2), None)], RESPONSE_SCHEMA)
    assert [r.estimate for r in G.estimate_index(G.index_hints(answers)).collect()] == [0.0]


def test_every_requested_day_gets_a_verdict_despite_gaps(spark, root):
    got = gaps.alerts_despite_gaps(spark, root).collect()
    filled = {(r.insee, r.date): r for r in gaps.fill_from_near_stations(spark, root).collect()}
    commune = {r.insee: r.commune for r in spark.read.parquet(f"{root}/weather_sites.parquet").collect() if r.commune}
    answers = index.scan_index(spark, root)
    asked = {tuple(r) for r in answers.select("commune", "date").distinct().collect()}
    known = {(r.commune, r.date): r.valeur for r in I.flatten_index(answers).collect()}
    bayes = model.fitted(model.split_examples(spark, root))
    assert sorted((r.insee, r.date) for r in got) == sorted(k for k in filled if (commune[k[0]], k[1]) in asked)
    for r in got:
        near, actual = filled[r.insee, r.date], known.get((commune[r.insee], r.date))
        assert [r[m] for m in G.WEATHER] == [near[m] for m in G.WEATHER]
        assert r.weather_filled == any(near[f"{m}_from"] not in (None, r.insee) for m in G.WEATHER)
        assert r.index_estimated == (actual is None) and (actual is None or r.valeur == actual)
        alert, ok = (p + sum((r[f] or 0) * t for f, t in zip(FEATURES, theta, strict=True))
                     for p, theta in zip(bayes.priors, bayes.thetas, strict=True))
        usable = all(r[f] is not None and r[f] >= 0 for f in FEATURES)
        assert r.verdict == (("ok" if ok > alert else "alert") if usable else None)


def rising_curve(points):
    """Least-squares non-decreasing fit of (x, y) pairs, by merging neighbours that fall; returns its knots."""
    pools = []
    for x in sorted({x for x, _ in points}):
        ys = [y for other, y in points if other == x]
        pools.append([[x], sum(ys), len(ys)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            xs, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + xs, pools[-1][1] + total, pools[-1][2] + n]
    return [(x, total / n) for xs, total, n in pools for x in xs]


def on_curve(knots, x):
    if x <= knots[0][0]:
        return knots[0][1]
    for (x0, y0), (x1, y1) in zip(knots, knots[1:]):
        if x <= x1:
            return y0 + (y1 - y0) * (x - x0) / (x1 - x0)
    return knots[-1][1]


def test_probabilities_follow_the_held_out_share_of_alerts(spark, root):
    split = model.split_examples(spark, root)
    bayes = model.fitted(split)
    points = [(r.margin, 1.0 - r.label) for r in calibration.with_margin(bayes, split.where("split = 'test'")).collect()]
    knots = rising_curve(points)
    position = ["topic", "kafka_partition", "kafka_offset"]
    live = {tuple(r[c] for c in position): r for r in calibration.with_margin(bayes, scoring.scored_live(spark, root)).collect()}
    got = scoring.calibrated_alerts(spark, root).collect()
    assert len(got) == len(live)
    for r in got:
        same = live[tuple(r[c] for c in position)]
        assert (r.insee, r.date, r.prediction) == (same.insee, same.date, same.prediction)
        assert r.p_alert == pytest.approx(on_curve(knots, same.margin), abs=1e-9)


def test_no_probability_without_held_out_examples(spark):
    bayes = M.NaiveBayesModel([0, 1], [1, 1], [0.0, 0.0], [[1.0], [0.0]], ["vv"])
    rows = spark.createDataFrame([(1.0, 0.0)], "vv double, label double")
    assert [r.p_alert for r in calibration.calibrated(bayes, rows.limit(0), rows).collect()] == [None]


def in_order_of_arrival(spark, tmp_path, rows, schema, job, read):
    """Drain one file of ``rows`` after the other through the same checkpoint; the state read after each."""
    states, folder = [], str(tmp_path / "in")
    for part in rows:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        start_changes(job(spark.readStream.schema(schema).parquet(folder)), str(tmp_path / "out"), str(tmp_path / "check"))
        states.append({tuple(r) for r in read(str(tmp_path / "out")).collect()})
    return states


def test_late_reports_shorten_split_and_end_silences(spark, tmp_path):
    def report(station, at, value="1"):
        return (station, at, value, *["mq"] * (len(MEASURES) - 1), "file")

    def at(day, hour=0):
        return dt.datetime(2020, 1, day, hour)

    sites = spark.createDataFrame([("a",), ("b",), ("never",)], "insee string")
    store = spark.conf.get(STATE_STORE)
    first, second, third = in_order_of_arrival(
        spark, tmp_path,
        [[report("a", "20200101000000"), report("a", "20200109000000"), report("b", "20200101120000"), report("x", "20200301000000")],
         [report("a", "20200104000000"), report("a", "20200104000000"), report("b", "20200105000000", "mq"), report("b", "2020010500")],
         [report("b", "20200108000000"), report("a", "20200102000000"), report("a", "20200103000000")]],
        ", ".join(f"{c} string" for c in READING_COLUMNS),
        lambda rows: watch.report_days(rows, sites), lambda out: watch.read_outages(spark, out))
    assert first == {("a", at(1), at(9)), ("b", at(1, 12), None)}
    assert second == {("a", at(1), at(4)), ("a", at(4), at(9)), ("b", at(1, 12), None)}
    assert third == {("a", at(4), at(9)), ("b", at(1, 12), at(8))}  # b's last report is just 24 hours old
    assert spark.conf.get(STATE_STORE) == store


def test_alarms_follow_late_and_replaced_answers(spark, tmp_path):
    def answer(day, word, fetched=1):
        return ("C1", dt.date(2020, 1, day), 200, dt.datetime(2020, 2, fetched), (None, "1", None, word, None))

    first, second, third = in_order_of_arrival(
        spark, tmp_path,
        [[answer(1, "Mauvais"), answer(3, "Médiocre"), answer(6, "Bon"), answer(4, None)],
         [answer(7, "Bon"), answer(9, "Mauvais")],
         [answer(3, "Bon", 2), answer(8, "Moyen"), answer(2, "moyen")]],
        RESPONSE_SCHEMA, I.chosen_answers, lambda out: watch.read_alarms(watch.read_chosen(spark, out)))
    day = {n: dt.date(2020, 1, n) for n in range(1, 10)}
    assert first == {("C1", day[3], None)}
    assert second == {("C1", day[3], day[7])}
    assert third == {("C1", day[9], None)}
