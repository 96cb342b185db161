"""How the words of each source differ from those of other sources and of its whole language.

Words are counted once per task and then summed. A word's difference depends only
on how often its source and its language have it, so words with equal counts form
a cell. Differences are worked out and ranked per cell, and only the cells that
reach the top of a ranking are opened into words again.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.common import stored

#: Byte table that lower-cases A-Z, keeps other letters and every non-ASCII byte, and blanks the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
GROUP = ["lang", "source"]
#: Words that a task counts before it passes them on, and words compared at a time.
HELD = 500_000
AT_A_TIME = 4096
#: Words of a language whose differences between sources one task sums.
WORDS_PER_TASK = 5000
SCALE = 1_000_000_000
ADDED = 5


def word_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each ``term`` per ``lang`` and ``source``.

    Each group also has a row with an empty term, so that those without words
    stay known. Nulls become empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                terms = pa.array([b"", *n], pa.binary()).cast(pa.string())
                yield pa.record_batch(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), terms,
                     pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.get, n)], pa.int64())],
                    [*GROUP, "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in (*GROUP, "text")), strict=True):
                n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                words = text.encode().translate(LETTERS).split()
                n.update(words)
                docs.update(set(words))
                if len(n) > HELD:
                    yield from passed_on()
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield from passed_on()
        yield from passed_on()

    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    # All counts of a language's word meet in one task, so nothing has to move to sum them over sources too.
    return counted.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of all words, in whole billionths and one more; exact for any count below 10**18."""
    count, total, terms = (c.cast("decimal(19,0)") for c in (count, total, terms))
    return F.lit(1) + F.call_function("div", (count + ADDED) * F.lit(SCALE), total + terms * ADDED)


def _between_sources(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language, summed over some of its words."""
    names = sources.source.sort_values(ignore_index=True)
    sources = sources.set_index("source").loc[names]
    totals = np.zeros((len(names), len(names)), np.int64)
    term, column = pd.factorize(counts.term)[0], names.searchsorted(counts.source)
    order = np.argsort(term, kind="stable")
    for first in range(0, int(term.max(initial=-1)) + 1, AT_A_TIME):
        own = order[slice(*np.searchsorted(term[order], [first, first + AT_A_TIME]))]
        shares = np.tile(sources.absent.to_numpy(), (term[own[-1]] - first + 1, 1))
        shares[term[own] - first, column[own]] = counts.p.to_numpy()[own]
        for k in range(len(names)):
            totals[k] += np.abs(shares - shares[:, k : k + 1]).sum(0)
    at, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources.lang.iloc[0] if len(names) else "", "source": names.to_numpy()[at],
                         "item": names.to_numpy()[other], "value": totals[at, other]})


def divergence(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Ranked differences of every ``lang`` and ``source``, with ``part``, ``item``, ``value`` and ``rank`` from 1.

    ``part`` is ``pair`` for the other sources of the language, by the sum of
    differences over all its words, and ``term`` for the ``top`` words that a
    source uses more than its language does. Larger values come first, ties in
    the order of the items' UTF-8 bytes. Only words in at least ``min_docs``
    documents of their language count; repeated rows are documents of their own.
    Null texts, languages and sources are empty ones. A source without words
    still has pairs, a language's only source has none, and an empty table gives
    no rows. Other columns are ignored.
    """
    same = Window.partitionBy("lang", "term")  # as many rows as the language has sources
    counted = stored(word_counts(documents).select(
        *GROUP, "term", "n", F.sum("n").over(same).alias("in_lang"), F.sum("docs").over(same).alias("docs"),
        (F.col("source") == F.min("source").over(same)).alias("first"),
    ).where((F.col("term") == "") | (F.col("docs") >= min_docs)), "word-counts")
    kept = counted.where("term != ''").select(*GROUP, "term", "n", "in_lang")

    once = F.col("first") & (F.col("term") != "")
    langs = counted.groupBy("lang").agg(
        F.sum(F.when(once, F.col("in_lang")).otherwise(0)).alias("lang_total"), F.count_if(once).alias("terms"))
    sources = stored(counted.groupBy(*GROUP).agg(F.sum("n").alias("total")).join(langs, "lang"), "sources")
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))

    largest_first = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    cells = kept.groupBy(*GROUP, "n", "in_lang").agg(F.count("term").alias("terms_here")).join(sources, GROUP).select(
        *GROUP, "n", "in_lang", "terms_here", (p - q).alias("value")).where("value > 0")
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms_here").alias("terms_here")).withColumn(
        "place", F.row_number().over(largest_first)).where(F.col("place") <= top)
    before = F.sum("terms_here").over(largest_first) - F.col("terms_here")
    reached = values.withColumn("before", before).where(F.col("before") < top).select(*GROUP, "value")
    opened = kept.join(cells.join(reached, [*GROUP, "value"]).drop("terms_here"), [*GROUP, "n", "in_lang"])
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = opened.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    parts = 1 + (sources.agg(F.max("terms")).first()[0] or 0) // WORDS_PER_TASK
    deal = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("deal")
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("absent")
    left = kept.join(sources, GROUP).select(*GROUP, "term", p.alias("p"), deal).groupBy("lang", "deal")
    right = sources.select(*GROUP, absent, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("deal")).groupBy("lang", "deal")
    pairs = left.cogroup(right).applyInPandas(_between_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")).select(
        *GROUP, F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return terms.unionAll(pairs)
