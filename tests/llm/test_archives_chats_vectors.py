"""Round trips of web archives and chats, and nearest vectors against all distances."""

import gzip
import hashlib
import math
import os
import random
import re

import numpy as np

from smogwatch.llm.chat import chat_digests, format_chats
from smogwatch.llm.nearest import nearest
from smogwatch.llm.warc import archive_round_trip, read_archives, salvage, write_archives

PAGES = "page_id long, url string, html string, digest string"


def test_pages_survive_the_archive(spark):
    # Made up for the test: pages that hold what separates records.
    long, tricky = "é" * 600, "a\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n"
    rows = [(1, "u", long), (5, None, long), (9, "u\r\nX: y", long), (2, "u", "short"), (3, "u", "short"), (4, "u", None),
            (6, "u", ""), (7, "u", tricky), (8, "u", "x" * 300_000), (None, "u", long), (2, "u", "short")]
    got = archive_round_trip(spark.createDataFrame([(*r, "own") for r in rows], PAGES).repartition(3)).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page in (1, 5)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert archive_round_trip(spark.createDataFrame([], PAGES)).count() == 0


def test_archive_files_stay_under_a_byte_bound(spark, tmp_path):
    sizes = [10] * 40 + [3000] * 20 + [30_000] * 3
    pages = spark.createDataFrame([(i, "u", chr(97 + i % 26) * n + str(i), "own") for i, n in enumerate(sizes)], PAGES)
    write_archives(pages.coalesce(1), str(tmp_path / "pages"), records_per_file=20, file_bytes=20_000)
    files = {}
    for r in read_archives(spark, str(tmp_path / "pages")).collect():
        files.setdefault(r.file, []).append(r.record_id)
    assert sorted(i for own in files.values() for i in own) == sorted(f"<page:{i}>" for i in range(len(sizes)))
    for file, own in files.items():
        assert len(own) == 1 or len(own) <= 20 and os.path.getsize(file.removeprefix("file:")) <= 20_000
    assert len(files) < len(sizes) / 2


def record(name, payload):
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:"
            f"{hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def test_damaged_archives_give_their_other_records(spark, tmp_path):
    # Deliberately corrupted for the test: one payload byte and one compressed byte are changed, and the end is cut off.
    a, b, c = record("a", b"first"), bytearray(record("b", b"second")), record("c", b"third")
    b[-6] ^= 1
    found = list(salvage(a + bytes(b) + c + a[:40]))
    assert [r and r["warc-record-id"] for _, _, r in found] == ["a", None, "c", None]
    assert [s for _, s, _ in found] == [0, len(b), 0, 40]
    members = [bytearray(gzip.compress(r)) for r in (a, record("b", b"x" * 50), c)]
    members[1][40] ^= 255
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members))
    rows = sorted(read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.position)
    assert [r.record_id for r in rows] == ["a", None, "c"] and rows[1].skipped == len(members[1])
    assert bytes(rows[2].payload) == b"third"


def test_archives_of_other_versions_and_unread_members_are_told():
    # Deliberately corrupted for the test: one payload byte is changed, and one member is gzipped twice.
    a, b, c = (record(n, p).replace(b"WARC/1.0", b"WARC/1.1") for n, p in (("a", b"first"), ("b", b"second"), ("c", b"third")))
    b = b.replace(b"second", b"sfcond")
    assert [(s, r and r["warc-record-id"]) for _, s, r in salvage(a + b + c)] == [(0, "a"), (len(b), None), (0, "c")]
    inner = gzip.compress(a)
    found = list(salvage(gzip.compress(inner) + gzip.compress(c)))
    assert [(s, r and r["warc-record-id"]) for _, s, r in found] == [(len(inner), None), (0, "c")]


def test_records_have_the_fields_that_the_standard_asks_for(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x" * 1000), (2, "http://b", "x" * 1000), (3, None, None)], "page_id int, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    records = [r for f in (tmp_path / "w").glob("part-*") for _, _, r in salvage(f.read_bytes())]
    assert sorted(r["warc-type"] for r in records) == ["response", "response", "revisit"]
    for r in records:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["warc-date"]) and r["warc-record-id"] and r["content-length"]
        assert ("warc-profile" in r) == (r["warc-type"] == "revisit")


def test_gzip_members_are_inflated_once():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 20000\r\n\r\n" + random.Random(1).randbytes(20000) + b"\r\n\r\n"
    one = gzip.compress(record)
    seen = []

    class Watched(bytes):
        """Counts the bytes that are looked at."""

        def __getitem__(self, key):
            seen.append(key)
            return super().__getitem__(key)

    for n in (200, 400):
        assert sum(r is not None for _, _, r in salvage(Watched(one * n))) == n
    assert max(k.stop - k.start for k in seen) < 100


def test_chats_read_back(spark):
    # Made up for the test: turns whose texts and roles hold control strings.
    chats = {
        1: [("user", "hi"), ("assistant", "<s>a</s>\\<+>"), ("assistant", "[INST]b"), ("user", "")],
        2: [("assistant", "<\\s>"), ("us\ner%0A", "</s>[INST] ok [/INST]")],
        3: [("user", "x" * 100_000), ("assistant", "\n\n<\\\\/s>")],
        4: [("", "")],
    }
    rows = [(c, n, r or None, t or None, "own") for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    schema = "conv_id long, turn int, role string, text string, segments string"
    turns = spark.createDataFrame(rows[::-1], schema)
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    for c, own in chats.items():
        learned = "".join(t for r, t in own if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), digest), c
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_chats(turns.where("conv_id = 1")).first().formatted.count("<s>") == 3
    odd = spark.createDataFrame([(None, None, None, None, None), (5, 1, "user", "a", ""), (5, 1, "user", "a", "")], schema)
    assert sorted(r.n_turns for r in chat_digests(odd).collect()) == [1, 2]
    assert chat_digests(turns.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 32)) * 3
    points = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 32))
    points[100] = points[101] = points[0]  # ties
    rows = [(i, p.tolist(), "own") for i, p in enumerate(points)]
    odd = [None, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    rows += [(5000 + 50 * i, v, "own") for i, v in enumerate(odd)] + [(None, [1.0] * 32, "own")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)
    got = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert math.isclose(r.score, np.linalg.norm(points[r.query_id] - points[r.vec_id]), rel_tol=1e-12, abs_tol=1e-12)
    assert set(found) == set(range(0, 3000, 50)) and {len(v) for v in found.values()} == {10}
    assert found[0][:2] == [100, 101]
    hits = 0
    for q, own in found.items():
        far = np.linalg.norm(points - points[q], axis=1)
        far[q] = np.inf
        hits += len(set(own) & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = vectors.where("vec_id < 4")
    assert nearest(few, few).count() == 12
    assert nearest(few.limit(0), few).count() == 0
