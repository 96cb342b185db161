"""Near-duplicates, repeated lines and repeated passages against brute force over all pairs."""

import random
import re

import numpy as np
import xxhash

from smogwatch.llm import simhash
from smogwatch.llm.line_dedup import drop_repeated_lines
from smogwatch.llm.simhash import drop_near_duplicates, near_duplicates
from smogwatch.llm.substring_dedup import remove_repeats
from tests.llm.odd import ODD, documents


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    own = words(lower(text))
    shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def edited_copies(seed, n_texts=40, length=200):
    """Texts, and copies of some in which a few words differ."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_texts):
        text = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(rng.choice([1, 1, 3])):
            text = list(text)
            text[rng.randrange(length)] = "Changed"
            out.append(" ".join(text))
    rng.shuffle(out)
    return out


def components(prints):
    """Least id that links of at most three bits reach, by merging until nothing changes."""
    ids, codes = list(prints), np.array(list(prints.values()), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    least = np.array(ids)
    while True:
        merged = np.where(near, least, least.max()).min(1)
        if (merged == least).all():
            return dict(zip(ids, least.tolist(), strict=True))
        least = merged


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)  # trees of several levels even for few texts
    rows = list(enumerate(edited_copies(1), start=10)) + [r for r in dict(ODD).items() if r[0] is not None]
    prints = {i: fingerprint(t) for i, t in rows}
    want = components(prints)
    got = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(got) == len(rows) and len(set(want.values())) < len(rows)
    kept = drop_near_duplicates(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_different_texts_under_one_id_all_stay(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(7, a), (7, b), (7, a), (3, c), (7, c), (8, b), (None, a)]
    kept = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(7, a), (7, b), (3, c), (None, a)], key=str)


def test_links_across_tree_borders_are_kept():
    """Codes around each other's vantage borders share a leaf whenever they are within reach."""
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 32, 400, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes ^ (np.uint64(1) << rng.integers(0, 32, 400).astype(np.uint64))]))
    rows, leaf, lives = simhash.VantageTree(codes, 5, 0).route(codes, 1)
    together = {(a, b) for n in np.unique(leaf) for a in rows[(leaf == n) & lives] for b in rows[leaf == n]}
    for a, b in zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 1), strict=True):
        assert (a, b) in together or (b, a) in together


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(2)
    lines = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(3, 9))] for _ in range(60)]
    rows = []
    for i in range(50):
        own = []
        for _ in range(5):
            line = list(rng.choice(lines))
            edit = rng.randrange(4)
            if edit == 1:
                line[rng.randrange(len(line))] = "Other"
            elif edit == 2:
                line.insert(rng.randrange(len(line) + 1), f"new{rng.randrange(9)}")
            elif edit == 3 and rng.random() < 0.5:
                line.pop(rng.randrange(len(line)))
            own.append(" ".join(line))
        rows.append((i, "\n".join(own)))
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            own = words(lower(line))
            if not any(own == other or min(len(own), len(other)) >= 5 and one_edit(own, other) for other in seen):
                kept.append(line)
            seen.append(own)
        want[i] = "\n".join(kept)
    got = drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert any(want[i] != t for i, t in rows)


def test_short_and_unspaced_lines_go_when_they_repeat(spark):
    rows = [(1, "Read more\n\n空气质量今天很好\none two three four"), (2, "read  MORE\n\n空气质量今天很好\none two three five"),
            (3, "more\nMore\n空气质量今天不好")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "\none two three five", 3: "more\n空气质量今天不好"}


def test_lines_with_equal_hashes_but_other_words_stay(spark):
    # Made up for the test: two words whose polynomial hashes modulo 2**64 are equal for any odd base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"{one} and again {one} end"), (2, f"{other} and again {other} end"), (3, one), (4, other), (5, one)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == dict(rows) | {5: ""}


def test_passages_with_one_other_word_stay(spark):
    # Made up for the test: two words whose polynomial hashes modulo 2**64 are equal for any odd base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(49)]
    rows = [(1, " ".join([one, *rest])), (2, " ".join([other, *rest])), (3, " ".join([one, *rest]))]
    assert {r.doc_id: r.n_removed for r in remove_repeats(documents(spark, rows)).collect()} == {1: 0, 2: 0, 3: 50}


def test_a_passage_in_every_document_stays_once(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = spark.range(3000).selectExpr("id doc_id", f"concat('own', id, ' {passage} end', id) text")
    got = remove_repeats(rows).groupBy("n_removed", "n_words").count().collect()
    assert {tuple(r) for r in got} == {(0, 62, 1), (60, 62, 2999)}


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(4)
    new = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 60, 130)]
    texts = {}
    for i in range(40):
        own = new(rng.randrange(80))
        for passage in rng.sample(shared, rng.randrange(3)):
            own += passage[rng.randrange(3) :] + new(rng.randrange(40))
        texts[i] = own
    least = {}
    for i, own in texts.items():
        for k in range(len(own) - 49):
            least.setdefault(tuple(own[k : k + 50]), i)
    got = {r.doc_id: r for r in remove_repeats(documents(spark, [(i, "  ".join(t)) for i, t in texts.items()])).collect()}
    removed = 0
    for i, own in texts.items():
        gone = {j for k in range(len(own) - 49) if least[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        removed += len(gone)
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].text == " ".join(w for j, w in enumerate(own) if j not in gone)
    assert removed


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD)
    assert near_duplicates(docs).count() == len(ODD)
    lines = drop_repeated_lines(docs)
    assert lines.columns == docs.columns and sorted(lines.collect(), key=str) == sorted(docs.collect(), key=str)
    passages = remove_repeats(docs).collect()
    assert sorted(r.n_words for r in passages) == sorted(len(words(t)) for _, t in ODD)
    assert all(r.n_removed == 0 for r in passages)
    for operator in (near_duplicates, drop_near_duplicates, drop_repeated_lines, remove_repeats):
        assert operator(docs.limit(0)).count() == 0


def test_crowded_leaves_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng, one = np.random.default_rng(8), np.uint64(1)
    codes = rng.integers(0, 1 << 64, 600, dtype=np.uint64)
    for low, high in ((0, 32), (32, 64), (0, 64)):
        codes = np.concatenate([codes, codes[:200] ^ (one << rng.integers(low, high, 200).astype(np.uint64))])
    codes = np.unique(codes)
    links = [simhash.links_in_leaf(codes, np.ones(len(codes), bool), 3, half) for half in simhash.HALVES]
    parent = np.arange(len(codes))
    simhash.join_groups(parent, *(np.searchsorted(codes, np.concatenate(side)) for side in zip(*links, strict=True)))
    want = np.arange(len(codes))
    simhash.join_groups(want, *np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3))
    assert (parent == want).all() and len(set(want)) < len(codes)
