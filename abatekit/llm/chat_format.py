"""Conversations as training windows with a loss mask, and back again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
# What each escape sequence stands for inside a role or text; a backslash itself is doubled.
ESCAPES = (("\\#", "###"), ("\\/", "</turn>"), ("\\:", ": "))


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for written, meant in ESCAPES:
        out = F.replace(out, F.lit(meant), F.lit(written))
    return out


def unescape(text: Column) -> Column:
    def plain(part: Column) -> Column:
        for written, meant in ESCAPES:
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def turn_tokens(text: Column) -> Column:
    """Token estimate of a formatted turn: one for every four UTF-8 bytes and four for its marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Cut each conversation into windows of at most ``budget`` estimated tokens.

    ``turns`` has ``conv_id, turn, role, text``. Running sums of the turns' tokens choose
    spans of whole turns; a turn alone may exceed the budget, as texts are never cut. Each
    later window repeats the system turn and up to ``history`` turns before its span, if
    these fit in a quarter of the budget. Loss falls on the assistant texts of the span
    only, so every assistant text is a target once.

    Returns ``conv_id`` and ``windows``, an array of ``repeated`` (how many turns at the
    start are repeats) and ``segments`` (pieces of text in order, with ``loss`` set on
    targets). A turn is written ``### role: text</turn>``; marks inside texts are escaped.
    Null roles and texts count as empty. Turns with equal or null ``turn`` numbers stay
    separate, in order of role and text; repeated rows are turns of their own.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         escape(F.coalesce("text", F.lit(""))).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    summed = (clean.withColumn("tokens", turn_tokens(F.col("text")))
              .withColumn("at", F.row_number().over(order))
              .withColumn("upto", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    talks = summed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text", "tokens", "upto"))).alias("t"))

    t, n = F.col("t"), F.size("t")
    head = F.when(t[0]["role"] == "system", t[0]["tokens"]).otherwise(F.lit(0).cast("long"))
    room = F.lit(budget - budget // 4) - head

    def grow(state: Column, turn: Column) -> Column:
        opens = (turn["upto"] - state["before"] > room) & (turn["at"] - 1 > F.element_at(state["starts"], -1))
        return F.when(opens, F.struct(F.concat(state["starts"], F.array(turn["at"] - 1)).alias("starts"),
                                      (turn["upto"] - turn["tokens"]).alias("before"))).otherwise(state)

    first = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("before"))
    starts = F.aggregate("t", first, grow)["starts"]

    def window(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), n)
        system = F.when((t[0]["role"] == "system") & (start > 0), F.slice(t, 1, 1)).otherwise(F.slice(t, 1, 0))
        back = F.filter(F.slice(t, F.greatest(F.size(system) + 1, start - history + 1),
                                F.greatest(F.lit(0), F.least(F.lit(history), start - F.size(system)))),
                        lambda x: F.get(t, start - 1)["upto"] - x["upto"] + x["tokens"] <= budget // 4)
        again = F.concat(system, back)
        return F.struct(F.size(again).alias("repeated"), F.flatten(F.concat(
            F.transform(again, lambda x: _segments(x, F.lit(False))),
            F.transform(F.slice(t, start + 1, end - start), lambda x: _segments(x, x["role"] == "assistant")),
        )).alias("segments"))

    return talks.select("conv_id", "t", starts.alias("starts")).select(
        "conv_id", F.transform("starts", window).alias("windows"))


def _segments(turn: Column, loss: Column) -> Column:
    piece = lambda text, on: F.struct(text.alias("text"), on.alias("loss"))
    return F.array(piece(F.concat(F.lit("### "), escape(turn["role"]), F.lit(": ")), F.lit(False)),
                   piece(turn["text"], loss), piece(F.lit(END), F.lit(False)))


def read_windows(formatted: DataFrame) -> DataFrame:
    """Recover the conversations from the text of their windows.

    Returns ``conv_id, turns`` (array of ``role, text`` without the repeats), ``targets``
    (the texts under the loss mask, in order) and ``formatted_chars``.
    """
    def text(window: Column) -> Column:
        return F.array_join(F.transform(window["segments"], lambda s: s["text"]), "")

    def turns(window: Column) -> Column:
        written = F.split(text(window), END)
        return F.transform(F.slice(written, window["repeated"] + 1, F.size(written) - 1 - window["repeated"]), _turn)

    return formatted.select(
        "conv_id", F.flatten(F.transform("windows", turns)).alias("turns"),
        F.flatten(F.transform("windows", lambda w: F.transform(
            F.filter(w["segments"], lambda s: s["loss"]), lambda s: unescape(s["text"])))).alias("targets"),
        F.aggregate("windows", F.lit(0).cast("long"), lambda n, w: n + F.length(text(w))).alias("formatted_chars"))


def _turn(written: Column) -> Column:
    role = F.substring_index(written, ": ", 1)
    return F.struct(unescape(F.substr(role, F.lit(5))).alias("role"),
                    unescape(F.substr(written, F.length(role) + 3)).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what came back, one row for each."""
    back = read_windows(format_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"), F.sha2(target, 256).alias("loss_sha256"), "formatted_chars")
