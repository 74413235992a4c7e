"""Chat transcripts as training examples: one for each assistant turn.

Prefix-target expansion turns a conversation into one example per assistant
turn.  The example's prompt is everything before the reply, and only the reply
is trainable.  All examples of a conversation are prefixes of one transcript,
so the transcript is stored once and an example refers into it;
:func:`render` cuts the full texts where they are needed.  Storage grows with
the conversation, not with its square.

A turn is written as a header line ``### role:``, the text, and a line
``</turn>``.  Header marks and turn ends inside a text get a leading backslash,
and so do already escaped ones, so :func:`read_turns` restores every text
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carapace.llm.arrays import let, running_total

TURN_END = "\n</turn>\n"
_CONTROL = r"(\\*(?:### |</turn>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``transcript``, ``examples``.

    ``examples`` has, for each turn of ``trained_role``, its number in the
    transcript (``turn``, from 0), the length of the prompt (``prompt_chars``,
    which ends with the reply's header) and of the reply as written
    (``reply_chars``, without the turn's end).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow their number, ties their role and text; repeated
    rows stay.  NULL roles and texts count as empty, NULL turn numbers come
    first, and rows without ``conv_id`` form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform(
        F.sort_array(F.collect_list(said)),
        lambda t: F.struct(
            (t["role"] == trained_role).alias("trained"),
            F.length(_header(t["role"])).alias("header_chars"),
            F.concat(_header(t["role"]), escape(t["text"]), F.lit(TURN_END)).alias("text"),
        ),
    )
    df = turns.groupBy("conv_id").agg(written.alias("written"))
    df = df.withColumn("ends", running_total(F.transform("written", lambda t: F.length(t["text"]).cast("long"))))
    placed = F.transform(
        F.arrays_zip("written", "ends"),
        lambda z, i: F.when(
            z["written"]["trained"],
            F.struct(
                i.alias("turn"),
                (z["ends"] - F.length(z["written"]["text"]) + z["written"]["header_chars"]).alias("prompt_chars"),
                (F.length(z["written"]["text"]) - z["written"]["header_chars"] - len(TURN_END)).cast("long").alias("reply_chars"),
            ),
        ),
    )
    transcript = F.array_join(F.transform("written", lambda t: t["text"]), "")
    return df.select("conv_id", transcript.alias("transcript"), F.array_compact(placed).alias("examples"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript, as array<struct<role, text>>."""
    parts = F.split(transcript, TURN_END, -1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            F.url_decode(part.substr(F.lit(5), F.instr(part, ":\n") - 5)).alias("role"),
            unescape(part.substr(F.instr(part, ":\n") + 2, F.length(part))).alias("text"),
        ),
    )


def _rendered(formatted: DataFrame) -> DataFrame:
    """Like :func:`render`, with the ``rest`` of the transcript after the last example.

    A conversation without a trained turn has one row with NULL ``turn``, and
    all of it is ``rest``.
    """
    text, start, length = F.col("transcript"), F.col("e.prompt_chars").cast("int"), F.col("e.reply_chars").cast("int")
    last = F.col("at").isNull() | (F.col("at") + 1 == F.col("n_examples"))
    placed = formatted.select("conv_id", "transcript", F.size("examples").alias("n_examples"), F.posexplode_outer("examples").alias("at", "e"))
    return placed.select(
        "conv_id",
        "e.turn",
        text.substr(F.lit(1), start).alias("prompt"),
        text.substr(start + 1, length).alias("reply"),
        F.when(last, text.substr(F.coalesce(start + length, F.lit(0)) + 1, F.length(text))).alias("rest"),
    )


def render(formatted: DataFrame) -> DataFrame:
    """The examples in full: ``conv_id``, ``turn``, ``prompt`` and ``reply`` as the model sees them."""
    return _rendered(formatted).filter("turn is not null").drop("rest")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold, read back from their full texts.

    ``formatted_chars`` adds up prompts and replies of all examples, so a turn
    counts once for each example it is part of.  ``loss_chars`` and
    ``loss_sha256`` cover the text under the loss mask of all examples.
    ``turns_sha256`` covers role and text of all turns: those of the last
    example, which holds all earlier ones, and those that follow it.
    """
    whole = F.concat(F.coalesce("prompt", F.lit("")), F.coalesce("reply", F.lit("")), "rest")
    said = lambda read: F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = let(
        read_turns(whole),
        lambda read: F.struct(F.size(read).cast("long").alias("n_turns"), F.sha2(F.array_join(said(read), ""), 256).alias("turns_sha256")),
    )
    examples = _rendered(format_conversations(turns)).select(
        "conv_id",
        "turn",
        unescape(F.col("reply")).alias("reply"),
        F.coalesce(F.length("prompt") + F.length("reply"), F.lit(0)).cast("long").alias("chars"),
        F.when(F.col("rest").isNotNull(), digest).alias("digest"),
    )
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "reply"))), lambda e: e["reply"]), "")
    return (
        examples.groupBy("conv_id")
        .agg(
            F.first("digest", ignorenulls=True).alias("digest"),
            loss.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
            F.count("turn").alias("n_examples"),
        )
        .select(
            "conv_id",
            "digest.n_turns",
            "digest.turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
