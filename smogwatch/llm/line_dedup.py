"""Removing lines that repeat an earlier line, exactly or but for one word.

The search works on deletion neighbourhoods: a line is hashed once whole and
once without each of its words. Lines that agree without the word at one
position differ in that word alone, and a line that equals another without one
word lacks that word. As different words can have equal hashes, a line only goes
after its words were compared with those of the earlier line. Only lines that share an exact half with another line, as any
two within one edit do, get neighbourhoods at all. In lines of a few words one
word is much of what they say, so these are only compared whole.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import fresh, stored
from smogwatch.llm.textgroups import RunHashes, mixed, word_hashes

#: Lines of fewer words repeat another only if all words are the same.
MIN_WORDS = 5
#: Texts whose words are in memory at a time while lines are hashed.
TEXTS_AT_ONCE = 500
HALVES = ("k1", "k2", "k3", "k4")
PLACE = ("doc_id", "tag", "line")


class _Lines:
    """Word runs of the lines of some texts, but for lines without words."""

    def __init__(self, texts: list[bytes | None], wanted: list[set[int]] | None = None):
        words, self.text, self.line, counts = [], [], [], []
        for i, text in enumerate(texts):
            for j, line in enumerate((text or b"").lower().split(b"\n")):
                if wanted is None or j in wanted[i]:
                    own = line.split()
                    if own:
                        words += own
                        self.text.append(i)
                        self.line.append(j)
                        counts.append(len(own))
        self.words = words
        self.n = np.array(counts, np.int64)
        self.end = np.cumsum(self.n)
        self.start = self.end - self.n
        self.runs = RunHashes(word_hashes(words))

    def whole(self) -> np.ndarray:
        return mixed(self.runs.of(self.start, self.end)).view(np.int64)

    def spoken(self) -> list[bytes]:
        return [b" ".join(self.words[a:b]) for a, b in zip(self.start.tolist(), self.end.tolist(), strict=True)]

    def halves(self) -> list[np.ndarray]:
        """First and second half of the line, were it or its partner the shorter one."""
        out = []
        for n in (self.n, self.n - 1):
            for side, (a, b) in enumerate(((self.start, self.start + n // 2), (self.end - (n - n // 2), self.end))):
                marked = self.runs.of(a, b) + (2 * n + side).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                out.append(mixed(marked).view(np.int64))
        return out

    def without_each_word(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word of every line: the line's number, the word's position, and the hash of the rest."""
        line = np.repeat(np.arange(len(self.n)), self.n)
        at, sums, back = np.arange(len(line)), self.runs.sums, self.runs.back
        rest = sums[at] - sums[self.start[line]] + (sums[self.end[line]] - sums[at + 1]) * back[1]
        return line, at - self.start[line], mixed(rest * back[self.start[line]]).view(np.int64)


def _line_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            texts = batch.iloc[at : at + TEXTS_AT_ONCE]
            lines = _Lines(texts.text.tolist())
            own = texts[["group", "doc_id", "tag"]].iloc[lines.text].reset_index(drop=True)
            short = lines.n < MIN_WORDS
            halves = {k: pd.arrays.IntegerArray(h, short) for k, h in zip(HALVES, lines.halves(), strict=True)}
            yield own.assign(line=lines.line, code=lines.whole(), **halves)


def repeats(line: str, earlier: bytes) -> bool:
    """Whether the words of ``line`` are those of ``earlier``, but for one if both lines are long enough."""
    own, other = line.encode().lower().split(), earlier.split()
    if own == other:
        return True
    short, long = sorted((own, other), key=len)
    if len(short) < MIN_WORDS or len(long) > len(short) + 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(short, long, strict=False)) if a != b), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :]


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one, in the columns they came with.

    Lines are compared as lower-cased words (A-Z only). One goes if an earlier
    line, by ``doc_id`` and then line number, has the same words or, where both
    have at least ``MIN_WORDS`` words, differs by one word put in, left out or
    changed. Lines without words stay, and so do all lines of rows without id,
    which aren't compared either. A text may end up empty, but no row goes. Null
    texts stay null. Rows that repeat id and text are treated alike.
    """
    parts = max(documents.select(F.spark_partition_id().alias("p")).distinct().count(), 1)
    group, tag = fresh("group"), fresh("tag")
    rows = documents.withColumn(tag, F.xxhash64("text")).withColumn(
        group, F.pmod(F.xxhash64("doc_id", tag), F.lit(8 * parts)).cast("int"))
    lines = stored(
        rows.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select(F.col(group).alias("group"), F.col("doc_id").cast("long"), F.col(tag).alias("tag"),
                F.col("text").cast("binary").alias("text"))
        .mapInPandas(_line_codes, "group int, doc_id long, tag long, line int, code long, "
                                  + ", ".join(f"{k} long" for k in HALVES)), "lines")
    place = F.struct(*PLACE)
    firsts = stored(lines.groupBy("code").agg(
        F.min(F.struct(*PLACE, "group")).alias("first"), F.max(place).alias("last"),
        *(F.first(k).alias(k) for k in HALVES)), "distinct-lines")

    halves = firsts.where(F.col(HALVES[0]).isNotNull()).select("code", F.explode(F.array(*HALVES)).alias("half"))
    shared = stored(halves.groupBy("half").agg(F.min("code").alias("a"), F.max("code").alias("b"))
                    .where("a <> b").select("half"), "shared-halves")
    alike = halves.join(shared, "half", "left_semi").select("code").distinct()
    first = F.struct(*(F.col(f"first.{c}") for c in PLACE))
    chosen = firsts.join(alike.withColumn("alike", F.lit(True)), "code", "left").where(
        F.col("alike") | (first < F.col("last"))).select("code", "first.*", F.coalesce("alike", F.lit(False)).alias("alike"))

    def neighbourhoods(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        of: dict[tuple, dict[int, tuple[int, bool]]] = {}
        for doc, t, line, *code in zip(*(wanted.column(c).to_pylist() for c in (*PLACE, "code", "alike")), strict=True):
            of.setdefault((doc, t), {})[line] = tuple(code)
        keys = list(zip(texts.column("doc_id").to_pylist(), texts.column(tag).to_pylist(), strict=True))
        use = list({key: i for i, key in enumerate(keys) if key in of}.values())
        text = texts.column("text").take(pa.array(use, pa.int64())).to_pylist()
        found = _Lines([t.encode() for t in text], [set(of[keys[i]]) for i in use])
        who = [keys[use[i]] for i in found.text]
        codes = [of[k][j] for k, j in zip(who, found.line, strict=True)]
        near = np.array([c[1] for c in codes], bool)
        line, position, rest = (c[np.repeat(near, found.n)] for c in found.without_each_word())
        line = np.concatenate([np.arange(len(who)), line])
        columns = [np.array(c, np.int64)[line] for c in (
            [k[0] for k in who], [k[1] for k in who], found.line, [c[0] for c in codes])]
        return pa.table({
            "key": pa.array(np.concatenate([found.whole(), rest]), mask=~near[line]),
            "position": np.concatenate([np.full(len(who), -1), position]).astype(np.int32),
            "doc_id": columns[0], "tag": columns[1], "line": columns[2].astype(np.int32), "code": columns[3],
            "words": pa.concat_arrays([pa.array(found.spoken(), pa.binary()), pa.nulls(len(rest), pa.binary())])})

    texts = rows.groupBy(group)
    chosen_lines = stored(texts.cogroup(chosen.groupBy("group")).applyInArrow(
        neighbourhoods, "key long, position int, doc_id long, tag long, line int, code long, words binary"), "variants")
    variants = chosen_lines.where("key IS NOT NULL").drop("words")
    met = stored(variants.groupBy("key").agg(F.min("code").alias("a"), F.max("code").alias("b"))
                 .where("a <> b").select("key"), "shared-variants")
    meeting = stored(variants.join(met, "key", "left_semi"), "meeting-variants")
    left_out, whole = meeting.where("position >= 0"), meeting.where("position < 0")
    own = F.struct(*PLACE, "code")
    earliest = left_out.groupBy("key", "position").agg(F.min(own).alias("least"), F.max(own).alias("most")).where(
        "least < most").select("key", "position", "least")
    changed = left_out.join(earliest, ["key", "position"]).where(own > F.col("least")).select("code", F.col("least.code").alias("earlier"))
    longer = left_out.select("key", own.alias("there")).distinct()
    both = whole.select("key", own.alias("here")).join(longer, "key")
    lacking = both.select(F.greatest("here", "there")["code"].alias("code"), F.least("here", "there")["code"].alias("earlier"))
    near = stored(changed.union(lacking).groupBy("code").agg(F.min("earlier").alias("earlier")), "near-lines")

    words = chosen_lines.where("words IS NOT NULL").select(F.col("code").alias("earlier"), "words")
    repeated = firsts.where(first < F.col("last")).select(F.col("code").alias("earlier"), first.alias("first")).join(words, "earlier")
    again = lines.select("group", *PLACE, F.col("code").alias("earlier")).join(repeated, "earlier").where(place > F.col("first"))
    once = firsts.select("code", "first.*").join(near, "code").join(words, "earlier")
    gone = again.select("group", *PLACE, "words").union(once.select("group", *PLACE, "words"))

    names = documents.columns

    def without(texts: pa.Table, gone: pa.Table) -> pa.Table:
        of: dict[tuple, dict[int, bytes]] = {}
        for doc, t, line, earlier in zip(*(gone.column(c).to_pylist() for c in (*PLACE, "words")), strict=True):
            of.setdefault((doc, t), {})[line] = earlier
        keys = zip(texts.column("doc_id").to_pylist(), texts.column(tag).to_pylist(), strict=True)
        out = [text if key not in of or text is None else
               "\n".join([line for j, line in enumerate(text.split("\n")) if j not in of[key] or not repeats(line, of[key][j])])
               for key, text in zip(keys, texts.column("text").to_pylist(), strict=True)]
        return texts.select(names).set_column(names.index("text"), "text", pa.array(out, texts.schema.field("text").type))

    return texts.cogroup(gone.groupBy("group")).applyInArrow(without, documents.schema)
