"""Chat formatting into training windows of a bounded size.

Long conversations are cut between turns into windows that fit a token budget. Prefix
sums of the turns' tokens say which window a turn belongs to. Every window opens with
the conversation's system turn and repeats the latest turns before it, as far as room
and ``history`` allow. The loss mask covers each assistant text once, where it is new;
repeated turns are context only.

Turns stand between control strings. Texts and roles may hold those strings themselves:
``<|`` is written ``<\\|``, and ``<\\|`` gets one more backslash, so that nothing in a text
reads as control and the original can be restored.

Null texts and roles are empty. Turns are ordered by ``turn``, then role and text; rows
that repeat a turn are turns of their own. A turn larger than the budget is a window by
itself and is never cut. Conversations without rows don't occur in the output.

Everything is built from DataFrame functions. A conversation is sorted as one window
partition, which Spark spills to disk when it is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on a line of its own, so its line breaks are written as backslash and n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def estimated_tokens(block: Column) -> Column:
    """Tokens of a formatted turn: a quarter of its bytes, plus four for the control strings."""
    return F.ceil(F.octet_length(block) / 4) + 4


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens) -> DataFrame:
    """One row per window: ``conv_id, window, formatted, loss_spans, repeated_turns, tokens``.

    ``loss_spans`` holds ``start`` (from 0) and ``length`` in characters of ``formatted``;
    the first ``repeated_turns`` turns of the window were already new in an earlier one.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    header = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    rows = (
        turns.withColumns({"header": F.length(header), "n_text": F.length(escape(F.col("text"))), "block": F.concat(header, escape(F.col("text")), F.lit(END))})
        .withColumns({"n": F.row_number().over(ordered), "cost": tokens(F.col("block")), "chars": F.length("block")})
        .withColumn("system", (F.col("n") == 1) & (F.col("role") == "system"))
        .withColumns({
            "at": F.coalesce(F.sum(F.when(~F.col("system"), F.col("cost"))).over(before), F.lit(0)),
            "char_at": F.coalesce(F.sum("chars").over(before), F.lit(0)),
            "room": F.greatest(F.lit(2), budget - F.coalesce(F.sum(F.when(F.col("system"), F.col("cost"))).over(whole), F.lit(0))),
        })
        # New turns that begin in the same half of the room share a window; the other half is slack and history.
        .withColumn("half", F.floor(F.col("room") / 2))
        .withColumn("place", F.when(~F.col("system"), F.struct(F.floor(F.col("at") / F.col("half")).alias("cell"), (F.col("cost") > F.col("half")).alias("large"))))
        .withColumn("opens", (F.lag("place").over(ordered) != F.col("place")).cast("int"))
        .withColumn("window", F.coalesce(F.sum("opens").over(upto), F.lit(0)))
    )
    # The turns that begin within ``history`` tokens before this one.
    recent = Window.partitionBy("conv_id").orderBy("at").rangeBetween(-history, -1)
    past = F.when(~F.col("system"), F.struct("at", "n", "block", "chars"))
    windows = (
        rows.withColumn("past", F.collect_list(past).over(recent))
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("n", "block"))).alias("new"),
            F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", F.struct("char_at", "header", "n_text")))).alias("targets"),
            F.min("char_at").alias("first_char"),
            F.min(F.when(~F.col("system"), F.col("at"))).alias("first_at"),
            F.sum(F.when(~F.col("system"), F.col("cost"))).alias("new_cost"),
            F.min_by("past", "n").alias("past"),
            F.max("room").alias("room"),
            F.max(F.when(F.col("system"), F.struct("block", "chars", "cost"))).alias("own_system"),
        )
        .withColumn("lead", F.when(F.col("window") > 0, F.first("own_system").over(Window.partitionBy("conv_id").orderBy("window"))))
        .withColumn("spare", F.col("room") - F.coalesce("new_cost", F.lit(0)))
        .withColumn("past", F.array_sort(F.filter("past", lambda t: F.col("first_at") - t["at"] <= F.col("spare"))))
    )
    repeated = F.when(F.col("lead").isNotNull(), F.array(F.col("lead.block"))).otherwise(F.array().cast("array<string>"))
    repeated = F.concat(repeated, F.transform("past", lambda t: t["block"]))
    shift = F.coalesce("lead.chars", F.lit(0)) + F.aggregate("past", F.lit(0), lambda total, t: total + t["chars"]) - F.col("first_char")
    repeated_tokens = F.coalesce("lead.cost", "own_system.cost", F.lit(0)) + F.when(F.size("past") > 0, F.col("first_at") - F.col("past")[0]["at"]).otherwise(0)
    return windows.select(
        "conv_id", "window",
        F.array_join(F.concat(repeated, F.transform("new", lambda t: t["block"])), "").alias("formatted"),
        F.transform("targets", lambda t: F.struct((t["char_at"] + t["header"] + shift).cast("int").alias("start"), t["n_text"].alias("length"))).alias("loss_spans"),
        F.size(repeated).alias("repeated_turns"),
        (F.coalesce("new_cost", F.lit(0)) + repeated_tokens).alias("tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as ``role, text``, with escapes undone."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    body = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.substr(b, F.lit(len(START) + 1)))
    return F.transform(body, lambda b: F.struct(
        _unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.instr(b, "\n") + 1)).alias("text"),
    ))


def read_targets(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, with escapes undone."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, masked texts and their digests.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_windows``.
    """
    turns = F.slice(read_turns(F.col("formatted")), F.col("repeated_turns") + 1, F.size(read_turns(F.col("formatted"))))
    parts = windows.select(
        "conv_id", "window", F.length("formatted").alias("chars"), turns.alias("turns"),
        F.array_join(read_targets(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    ).select(
        "conv_id", "chars", F.size("turns").alias("n"),
        F.struct("window", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "loss").alias("part"),
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"), F.array_sort(F.collect_list("part")).alias("parts")
    ).select(
        "conv_id", "n_turns", F.sha2(joined("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("bigint").alias("loss_chars"), F.sha2(joined("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "n_windows",
    )
