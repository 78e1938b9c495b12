"""Chat training text from event logs.

A chat is logged as it happens: messages begin, grow by streamed pieces, are
edited and regenerated. The log is folded into the final messages, which are
written in a template that marks turns and which text to learn from.

Events have the columns ``conv_id``, ``seq`` (their order in the conversation),
``turn`` (the message's place), ``event``, ``role`` and ``text``:

- ``start``: a message begins, with its role; the text may be null.
- ``delta``: a piece is appended to the message.
- ``edit``: the text replaces what the message held.
- ``regenerate``: the message is begun anew.

After an edit or a new start of a message, replies logged earlier under later
turns no longer belong to the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every "<|", so a text holds no control string; see ``unescape``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take one backslash out of every "<", backslashes, "|"."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of every conversation: ``conv_id``, ``turn``, ``role`` and ``text``.

    Events are gathered per message, never per conversation, so a conversation of
    any length spreads over the cluster. Events with equal ``seq`` apply in the
    order of their kind and text; exact repeats of an event apply once. A message
    without text is empty, one without a start has the role "". Events without a
    conversation, turn or sequence number are ignored.
    """
    kinds = ["start", "delta", "edit", "regenerate"]
    events = (events.select("conv_id", "seq", "turn", "event", "role", "text")
              .where(F.col("event").isin(kinds)).dropna(subset=["conv_id", "seq", "turn"]).distinct())
    anew = F.col("event") != "delta"
    logged = F.sort_array(F.collect_list(F.struct(
        "seq", (F.col("event") == "delta").alias("piece"), "event", F.coalesce("text", F.lit("")).alias("text"))))
    messages = events.groupBy("conv_id", "turn").agg(
        logged.alias("log"), F.min("seq").alias("began"),
        F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("seq"))).alias("changed"),
        F.max_by("role", F.when(anew & F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(anew, F.struct("seq", "event"))).alias("last"), F.max("seq").alias("ended"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    current = F.coalesce(F.col("ended") > F.max("changed").over(earlier), F.lit(True))
    # From the last start, edit or new beginning on, the pieces add up to the text.
    pieces = F.filter("log", lambda e: F.col("last").isNull() | (e["seq"] > F.col("last.seq"))
                      | (e["seq"] == F.col("last.seq")) & (e["piece"] | (e["event"] == F.col("last.event"))))
    return (messages.withColumn("current", current).where("current")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """Write messages in the template, one row per turn.

    Returns ``conv_id``, ``turn``, ``segment``, and ``loss_start`` and ``loss_end``:
    the characters of the segment to learn from (equal if none). The segments of a
    conversation, in the order of their turns, are its training text. Texts are
    escaped, and roles URL-encoded, so nothing in them can pass for a control string.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    start = F.char_length(head)
    return messages.select(
        "conv_id", "turn", F.concat(head, body, F.lit(TURN_END + "\n")).alias("segment"),
        start.alias("loss_start"),
        (start + F.when(F.col("role") == LEARNED_ROLE, F.char_length(body)).otherwise(0)).alias("loss_end"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold an event log and render the final messages; see ``fold_events`` and ``render``."""
    return render(fold_events(events))


def read_back(segments: DataFrame) -> DataFrame:
    """Parse rendered segments: ``role``, ``text`` and ``learned`` (the text under the loss mask)."""
    part = lambda group: F.regexp_extract(
        "segment", r"(?s)\A<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n\z", group)
    learned = F.col("segment").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return segments.select("conv_id", "turn", F.url_decode(part(1)).alias("role"),
                           unescape(part(2)).alias("text"), unescape(learned).alias("learned"),
                           F.char_length("segment").alias("segment_chars"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row():
        return [[current], [turns], [said.hexdigest()], [learned_chars], [learned.hexdigest()], [chars]]

    current, out = None, []
    for batch in batches:
        for conv, role, text, under, size in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "role", "text", "learned", "segment_chars"))):
            if conv != current:
                if current is not None:
                    out.append(row())
                current, turns, learned_chars, chars = conv, 0, 0, 0
                said, learned = hashlib.sha256(), hashlib.sha256()
            said.update(f"{role}\n{text}\n".encode())
            learned.update(under.encode())
            turns, learned_chars, chars = turns + 1, learned_chars + len(under), chars + size
        yield from (pa.RecordBatch.from_arrays([pa.array(x) for x in r], names) for r in out)
        out = []
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in row()], names)


def chat_digests(segments: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its segments.

    Each conversation is streamed through its task in the order of its turns and
    never held as a whole.
    """
    ordered = read_back(segments).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(_digest, """conv_id bigint, n_turns bigint, turns_sha256 string,
        loss_chars bigint, loss_sha256 string, formatted_chars bigint""")
