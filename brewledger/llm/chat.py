"""Chat training text from event logs: fold streamed messages, then render them with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"


# A turn is BEGIN + role + MIDDLE + text + END.
BEGIN, MIDDLE, END = "<s>[INST]", "[/INST]", "</s>"
# The control strings, with any backslashes after their first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of each conversation's event log.

    `events` has conv_id, seq (order in the log), message (number of the
    message in its conversation), kind, role and text.  A `start` or
    `regenerate` event begins the text anew with its own text, `delta` adds to
    it and `edit` replaces it.  So the final text is that of the last event that
    is no delta and of all deltas after it.  The role is the last one given.
    Null texts add nothing, and deltas without a start count from the log's beginning.
    An event delivered again counts once; of different events of a message with the same
    seq, one that begins or replaces the text goes before a delta, and then the greatest text.
    """
    fresh = F.col("kind") != DELTA
    log = F.array_sort(F.collect_list(F.struct("seq", fresh.alias("fresh"), F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        log.alias("log"),
        F.max(F.when(fresh, F.col("seq"))).alias("since"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    repeated = lambda e, i: F.coalesce(F.get("log", i + 1)["seq"] == e["seq"], F.lit(False))
    once = F.filter("log", lambda e, i: ~repeated(e, i))
    last = F.filter(once, lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return folded.select(
        "conv_id", "message", "role", F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text")
    )


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left as it was."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo escape()."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that the loss covers.

    `messages` has conv_id, message, role and text.  Returns conv_id,
    `formatted`, and `loss_spans`: start and length in characters of every
    assistant text, in order.  Turns with the same message number follow each other by role and text,
    assistant turns last.  Null roles and texts count as empty.  Control
    strings inside roles and texts are escaped; read_turns gives them back.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turns = messages.select(
        "conv_id",
        "message",
        (F.coalesce("role", F.lit("")) == "assistant").alias("learn"),
        F.concat(F.lit(BEGIN), role, F.lit(MIDDLE)).alias("head"),
        text.alias("text"),
    )
    length = F.char_length("head") + F.char_length("text") + len(END)
    earlier = Window.partitionBy("conv_id").orderBy("message", "learn", "head", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = (F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.char_length("head")).cast("int")
    turn = F.struct("start", "learn", F.concat("head", "text", F.lit(END)).alias("turn"), F.char_length("text").alias("length"))
    whole = turns.withColumn("start", start).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learned = F.filter("turns", lambda t: t["learn"])
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    begin, middle, end = (f"\\Q{part}\\E" for part in (BEGIN, MIDDLE, END))
    turn = f"(?s){begin}(.*?){middle}(.*?){end}"
    roles, texts = (F.regexp_extract_all(formatted, F.lit(turn), F.lit(part)) for part in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )
