"""Token ids against the tokenizers library, whitened vectors against numpy, and source differences against plain Python."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogwatch.llm.bpe import decode, encode
from smogwatch.llm.divergence import divergence
from smogwatch.llm.whitening import whiten
from tests.llm.odd import ODD, documents


def test_texts_encode_and_decode_as_the_library_does(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(3)
    known = [chr(c) for c in range(1, 0x110000, 7) if not 0xD800 <= c < 0xE000] + list(" \n" * 5000)
    rows = ODD + [  # made up: runs of one letter, special tokens in the text, separators that aren't white space
        (20, "aaa aaaa aaaaa bababab"), (21, "x<|endoftext|>Y <|startoftext|><|ENDOFTEXT|>"), (22, "a\x1cb\x1f c\x85d\xa0e"),
        (23, "ΟΔΟΣ İstanbul e\u0301 it's we'LL 12½Ⅷ"), (24, "ab" * 60_000)]
    rows += [(i, "".join(rng.choice(known) for _ in range(300))) for i in range(100, 160)]
    got = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), r.decoded) for r in got), key=str) == sorted(
        ((i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want), key=str)
    assert encode(documents(spark, []), vocabulary).count() == 0


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(5)
    mix = rng.normal(size=(5, 5)) * 40
    x = np.floor(rng.normal(size=(300, 5)) @ mix).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)] + [(i, x[0].tolist(), "own") for i in range(1000, 1200)]
    odd = [(None, x[1].tolist(), None), (7, None, None), (8, [1, None, 3, 4, 5], None), (9, [], None), (10, [1, 2], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, whitened string").repartition(5)
    got = whiten(vectors, 4)
    fit = np.unique(x, axis=0)
    centre = fit.mean(0)
    variance, axes = np.linalg.eigh(np.cov((fit - centre).T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    assert (got.n, got.sums) == (len(fit), fit.sum(0).tolist()) and got.identity_error < 1e-9
    assert got.explained == pytest.approx((variance / variance.sum())[:4])
    found = got.rows.collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in [*rows, odd[0]])
    want = (np.array([r.x for r in found]) - centre) @ axes[:, :4] / np.sqrt(variance[:4])
    values = np.array([r.whitened for r in found])
    assert np.abs(np.abs(values) - np.abs(want)).max() < 1e-9
    assert np.allclose(values * np.sign(values[0]), want * np.sign(want[0]))


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id int, x array<int>")
    assert [r.whitened for r in whiten(same).rows.collect()] == [[], []]
    assert whiten(same.limit(0)).rows.count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id int, x array<int>")
    assert {len(r.whitened) for r in whiten(line).rows.collect()} == {1}


@pytest.mark.parametrize("top", [5, 50])
def test_divergence_matches_plain_python(spark, top):
    rng = random.Random(8)
    vocabulary = [*(f"w{chr(97 + i % 26)}{'é' * (i // 26)}" for i in range(60)), "Z", "[x", "東京"]
    rows = [(rng.choice(["de", "en"]), f"s{min(rng.randrange(6), 3)}", " 1".join(rng.choices(vocabulary[: rng.randrange(9, 63)], k=40)))
            for _ in range(200)]
    rows += [(None, None, None), ("", "", "alone"), ("de", "empty", ""), ("en", "s1", "common " * 5000), ("fr", "a", "x"), ("fr", "b", None)]
    counts, docs, totals = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(own)
        totals[lang or ""].update(own)
        docs[lang or ""].update(set(own))
    want = set()
    for lang in totals:
        kept = [t for t, n in docs[lang].items() if n >= 30]

        def shares(n):
            whole = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // whole for t in kept}

        own, q = {s: shares(n) for (x, s), n in counts.items() if x == lang}, shares(totals[lang])
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - other[t]) for t in kept), s) for s, other in own.items() if s != source]
            terms = [(q[t] - p[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                want |= {(lang, source, part, item, -v, k) for k, (v, item) in enumerate(found, 1)}
    df = spark.createDataFrame([(*r, "own", "own") for r in rows], "lang string, source string, text string, term string, n string").repartition(4)
    got = [tuple(r) for r in divergence(df, top=top).collect()]
    assert len(got) == len(want) and set(got) == want
    assert divergence(df.where(F.lit(False))).count() == 0
