"""Conversations rebuilt from their event logs and rendered for training.

A chat service logs events, not messages: text arrives in streamed deltas, a user edits a
message, an assistant answers anew. Per message, events are put in sequence and folded: an
edit replaces what was there, a regeneration discards it, a delta is appended. Messages are
then rendered as marked turns.

The template is ``<turn role="...">``, a new line, the text, ``</turn>`` and a new line. Text
that itself holds a marker gets one more backslash behind its ``<``, which reading removes, so
no text can end its turn or open another, and every text is restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``message_id``,
    ``role``, ``kind`` (``delta``, ``edit`` or ``regenerate``) and ``text``. Exact repeats of
    an event are deliveries of the same one and count once. Null text is empty, events of
    other kinds are ignored. Returns ``conv_id``, ``seq`` (of the message's first event),
    ``role`` and ``text``. Grouping is per message, so a long conversation is spread over tasks.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    messages = (
        events.where(F.col("kind").isin("delta", "edit", "regenerate"))
        .groupBy("conv_id", "message_id")
        .agg(F.min("seq").alias("seq"), F.max("role").alias("role"), F.array_sort(F.collect_set(event)).alias("log"))
    )
    resets = F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"])
    last = F.coalesce(F.array_max(resets), F.element_at("log", 1)["seq"])
    live = F.filter("log", lambda e: (e["seq"] >= F.col("last")) & (e["kind"] != "regenerate"))
    return messages.withColumn("last", last).select(
        "conv_id", "seq", "role", F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")
    )


def render_turns(messages: DataFrame) -> DataFrame:
    """Messages as marked turns with the span to train on.

    Returns ``conv_id``, ``seq``, ``turn`` (the rendered text; a conversation is its turns in
    order), and ``loss_start`` and ``loss_chars``, the span of an assistant's text within the
    turn in code points (0 and 0 for other roles). Null text is empty; a null role is written
    as an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    for character, code in (("%", "%25"), ('"', "%22"), ("<", "%3C"), (">", "%3E"), ("\n", "%0A")):
        role = F.replace(role, F.lit(character), F.lit(code))
    head, body = F.concat(F.lit('<turn role="'), role, F.lit('">\n')), escape(F.coalesce("text", F.lit("")))
    trained = F.col("role").eqNullSafe("assistant")
    return messages.select(
        "conv_id", "seq", F.concat(head, body, F.lit(END)).alias("turn"),
        F.when(trained, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(body)).otherwise(0).alias("loss_chars"),
    )


def read_turns(turns: DataFrame) -> DataFrame:
    """Role, text and trained text of rendered turns: the inverse of :func:`render_turns`."""
    head = F.instr("turn", ">\n") + 1
    role = F.substring(F.col("turn"), F.lit(len('<turn role="') + 1), head - len('<turn role="">\n'))
    for character, code in (("\n", "%0A"), (">", "%3E"), ("<", "%3C"), ('"', "%22"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(character))
    text = F.substring(F.col("turn"), head + 1, F.length("turn") - head - len(END))
    trained = F.substring(F.col("turn"), F.col("loss_start") + 1, F.col("loss_chars"))
    return turns.select("*", role.alias("role"), unescape(text).alias("text"), unescape(trained).alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: sizes and digests of what is read back from its rendered turns."""
    # One string per digest and conversation is what the digest is defined over.
    read = read_turns(turns).select("conv_id", F.struct("seq", "role", "text", "loss_text").alias("t"), F.length("turn").alias("size"))
    whole = read.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list("t")).alias("turns"), F.sum("size").alias("formatted_chars")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("turns", lambda t: t["loss_text"]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
