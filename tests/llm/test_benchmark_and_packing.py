"""Benchmark search against every window, and packed tokens against the tokenizer's own output."""

import collections
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogwatch.llm import decontaminate
from smogwatch.llm.decontaminate import find_contamination
from smogwatch.llm.packing import pack
from tests.llm.odd import ODD, documents

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("pattern_bytes", [32 << 20, 700])
def test_contamination_matches_every_window(spark, monkeypatch, pattern_bytes):
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", pattern_bytes)  # the smaller one takes several passes
    rng = random.Random(6)
    text = lambda n: [rng.choice("abcdé") + str(rng.randrange(3)) for _ in range(n)]
    items = {f"q{i}": text(rng.choice([3, 9, 10, 14, 30])) for i in range(30)} | {"none": []}
    rows = list(ODD)
    for i in range(20, 60):
        own = text(rng.randrange(40))
        for item in rng.sample(list(items.values()), rng.randrange(3)):
            own += item[: rng.randrange(8, 31)] + text(5)
        rows.append((i, ", ".join(own).upper()))
    windows = collections.defaultdict(set)
    for item, own in items.items():
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            windows[tuple(own[k : k + n])].add(item)
    want = []
    for _, t in rows:
        own, hit, found = words(t), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(own[k : k + n])]
        want.append((len(own), len(hit), sorted(found), bool(hit)))
    benchmark = spark.createDataFrame(
        [(k, " ".join(v)) for k, v in items.items()] + [("null", None), (None, None)], "item_id string, text string")
    got = find_contamination(documents(spark, rows), benchmark).collect()
    assert sorted((r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted(want)
    assert find_contamination(documents(spark, rows), benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(documents(spark, []), benchmark).count() == 0


def test_windows_of_equal_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(decontaminate.WindowSearch, "_key", staticmethod(lambda last, window: 1))
    items = [("a", b"one two three"), ("b", b"one two threes"), ("c", b"one two three"), (None, b"six two three")]
    search, = decontaminate.searches(items)
    found = {at: set(ids) for at, ids in search.find(b"x one two three six two three one two threes two two three".split())}
    assert found == {1: {"a", "c"}, 4: set(), 7: {"b"}}


def test_packed_tokens_read_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = os.path.join(folder, "byte_bpe_50k.json")
    rows = ODD + [(i, f"It's  {i} words,\n\n and 漢字 {'x' * i}  ") for i in range(20, 60)]
    rows += [(100, "a" + " " * 1_000_000 + "b"), (101, "\n" * 1_000_000)]  # made up: too long for the pattern search
    pieces = pack(documents(spark, rows), vocabulary).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    lengths = []
    for _, own in sorted(sequences.items()):
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and len(p.ids) == 4 * p.length
            at += p.length
        lengths.append(at)
    assert set(lengths[:-1]) == {1024} and 0 < lengths[-1] <= 1024
    tokenizer = Tokenizer.from_file(vocabulary)
    of = collections.defaultdict(lambda: np.zeros(0, np.int64))
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id not in (None, 7):  # ids that several rows share
            of[p.doc_id] = np.concatenate([of[p.doc_id], np.frombuffer(p.ids, "<u4")])
    for i, text in rows:
        if i not in (None, 7):
            assert of[i].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert pack(documents(spark, []), vocabulary).count() == 0
