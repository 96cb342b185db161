"""Finding benchmark passages in documents by Wu-Manber search over words.

Every run of ten consecutive benchmark words is a pattern. The search looks at
the last two words of its current position: a table says how far it may jump
without missing a pattern, and only where it may not jump are the patterns that
end in those two words compared.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import LETTERS_AND_DIGITS, fresh, stored

WINDOW_WORDS = 10
#: Bytes of benchmark text searched for at a time. A larger benchmark takes more passes over the documents.
PATTERN_BYTES = 16 << 20
#: Windows whose items a search remembers; beyond it, the memory starts afresh.
REMEMBERED_WINDOWS = 100_000


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


class WindowSearch:
    """Wu-Manber search for the word windows of one length in some items' texts.

    Windows are places in the joined texts, sorted by a hash of their last two
    words and one of the whole, so equal endings lie side by side. This takes about
    a seventh of the memory of the windows themselves.
    """

    def __init__(self, length: int, items: list[tuple[str | None, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.names, self.text = [name for name, _ in items], b"".join(b" ".join(words) + b" " for _, words in items)
        keys, places, owners, at = array("Q"), array("Q"), array("I"), 0
        for owner, (_, words) in enumerate(items):
            starts = list(accumulate((len(w) + 1 for w in words), initial=at))
            for i in range(len(words) - self.block + 1):
                last = b" ".join(words[i : i + self.block])
                first = i + self.block - length  # of the window that ends here
                self.shifts[last] = min(self.shifts.get(last, self.longest_shift), max(-first, 0))
                if first >= 0:
                    keys.append(self._key(last, self.text[starts[first] : starts[first + length] - 1]))
                    places.append(starts[first])
                    owners.append(owner)
            at = starts[-1]
        order = np.argsort(np.frombuffer(keys, np.uint64), kind="stable")
        self.keys, self.places, self.owners = (array(a.typecode, np.asarray(a)[order].tobytes()) for a in (keys, places, owners))
        self.known: dict[bytes, frozenset[str] | None] = {}

    @staticmethod
    def _key(last: bytes, window: bytes) -> int:
        return xxhash.xxh32_intdigest(last) << 32 | xxhash.xxh32_intdigest(window)

    def items(self, last: bytes, window: bytes) -> frozenset[str] | None:
        """Ids of the items that hold ``window``, whose last words are ``last``; None if there is no such item."""
        if window in self.known:
            return self.known[window]
        key, whole = self._key(last, window), window + b" "
        owners = set()
        for i in range(bisect_left(self.keys, key), len(self.keys)):
            if self.keys[i] != key:
                break
            if self.text.startswith(whole, self.places[i]):
                owners.add(self.owners[i])
        if len(self.known) >= REMEMBERED_WINDOWS:
            self.known.clear()
        found = frozenset(self.names[i] for i in owners if self.names[i] is not None) if owners else None
        self.known[window] = found
        return found

    def find(self, words: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """Start and items of every occurrence, from left to right."""
        length, block, far, shift_of = self.length, self.block, self.longest_shift, self.shifts.get
        end = length
        while end <= len(words):
            last = b" ".join(words[end - block : end])
            shift = shift_of(last, far)
            if shift:
                end += shift
                continue
            items = self.items(last, b" ".join(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def searches(items: list[tuple[str | None, bytes | None]]) -> list[WindowSearch]:
    """One search per window length: ten words, or all words of an item that has fewer."""
    by_length: dict[int, list[tuple[str | None, list[bytes]]]] = {}
    for item_id, text in items:
        words = words_of(text)
        if words:
            by_length.setdefault(min(WINDOW_WORDS, len(words)), []).append((item_id, words))
    return [WindowSearch(n, own) for n, own in sorted(by_length.items())]


def hits_in(text: bytes | None, patterns: list[WindowSearch]) -> tuple[int, list[int], list[int], list[str]]:
    """Number of words, starts and ends of the covered runs of words, and ids of the items found."""
    words, found, items = words_of(text), [], set()
    for search in patterns:
        for at, ids in search.find(words):
            found.append((at, at + search.length))
            items |= ids
    starts, ends = [], []
    for start, end in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return len(words), starts, ends, sorted(items)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the benchmark passages each one holds.

    Adds ``n_words``, ``n_hit`` (words inside any benchmark window), ``items``
    (ids of the items found, sorted as text) and ``contaminated``; input columns
    of these names are replaced. A null or empty text has no words. An item
    without id still marks words; an item without words is never found.

    The benchmark reaches the tasks in parts of about ``PATTERN_BYTES`` bytes,
    each with its own stored pass over the documents, so a task holds one part at
    a time. An item larger than a part stays whole.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PATTERN_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    columns, out = [], documents
    for i in range(parts):
        rows = (
            benchmark.where(F.col("text").isNotNull() & (part == i))
            .select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct().collect()
        )
        shared = documents.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in rows])
        columns.append(fresh("hits"))
        out = out.withColumn(columns[-1], _search(shared)(F.col("text").cast("binary")))
        if i + 1 < parts:
            out = stored(out, "benchmark-hits")
    spans = F.array_sort(F.flatten(F.array(*(F.arrays_zip(F.col(c).starts, F.col(c).ends) for c in columns))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen.upto, s.ends).alias("upto"),
            (seen.n + F.greatest(F.lit(0), s.ends - F.greatest(seen.upto, s.starts))).alias("n"),
        ),
    ).n
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in columns)))))
    return (
        out.withColumns({"n_words": F.col(columns[0]).n_words, "n_hit": covered, "items": items})
        .withColumn("contaminated", F.col("n_hit") > 0).drop(*columns)
    )


def _search(shared):
    @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<string>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = searches(shared.value)
        for batch in texts:
            yield pd.DataFrame([hits_in(t, patterns) for t in batch], columns=["n_words", "starts", "ends", "items"])

    return search
