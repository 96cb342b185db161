"""Chat transcripts as training text, in Spark expressions only.

A conversation becomes ``<s>role``, a line break, the turn's text and ``</s>``,
one block after the other. Neighbouring turns of one role share a block, with
``<+>`` between their texts, so every original turn can be read back. Control
strings inside a text get a backslash after their first character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns here or instructions in common chat templates; a text never holds them bare.
CONTROLS = r"([<\[])(\\*)(/?s>|\+>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|\+>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _text(column: str) -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def _unlearned(text: Column) -> Column:
    return F.struct(text.alias("text"), F.lit(False).alias("loss"))


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, and whether it bears loss) and their concatenation ``formatted``.

    Turns are ordered by turn number (null first), then role and text, so ties
    and repeated rows have a fixed order and all stay. A null role or text
    counts as empty; a null ``conv_id`` is a conversation of its own. Other
    columns are ignored. A conversation is one string, so it must fit a row.
    """
    chats = turns.select("conv_id", "turn", _text("role"), _text("text")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    after = F.concat(F.slice(F.col("turns.role"), 2, F.size("turns")), F.array(F.lit(None).cast("string")))
    around = F.arrays_zip(F.col("turns").alias("own"), before.alias("before"), after.alias("after"))
    segments = F.flatten(F.transform(
        F.filter(around, lambda t: t["own"].isNotNull()),
        lambda t: F.array(
            _unlearned(F.when(t["before"].eqNullSafe(t["own"]["role"]), F.lit("<+>"))
                      .otherwise(F.concat(F.lit("<s>"), _escape_role(t["own"]["role"]), F.lit("\n")))),
            F.struct(escape(t["own"]["text"]).alias("text"), (t["own"]["role"] == learn_role).alias("loss")),
            _unlearned(F.when(t["after"].eqNullSafe(t["own"]["role"]), F.lit("")).otherwise(F.lit("</s>"))),
        ),
    ))
    return chats.select("conv_id", segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The original turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, "</s>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(b, r"^<s>[^\n]*\n", ""), r"<\+>", -1),
        lambda text: F.struct(
            _unescape_role(F.regexp_extract(b, r"^<s>([^\n]*)\n", 1)).alias("role"), unescape(text).alias("text")
        ),
    )))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what reads back from the result: turns, learned text and sizes."""
    chats = format_chats(turns).withColumn("back", read_turns(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("segments")))
    lines = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
