"""Format conversations of typed parts as training text, with Spark SQL functions alone.

Each turn becomes ``<|turn|>role<|text|>content<|end|>``. Content is a list of parts: text
stands as it is, an image, audio clip or document as a numbered placeholder such as
``<|image:2|>``, with its reference and the tokens it will expand to recorded beside the
text. A control string can't come from a text: ``<|`` there is written ``<\\|``, and so on
for more backslashes, which `unescape` undoes exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens that one unit of an attachment expands to: an image tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 640}


def escape(c: Column) -> Column:
    return F.regexp_replace(c, r"<(\\*)\|", r"<$1\\|")


def unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a plain text turn; NULL gives an empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn_from: str = "assistant",
                         unit_tokens: Mapping[str, int] = UNIT_TOKENS) -> DataFrame:
    """One row per conversation: `formatted`, `n_turns`, `loss` and `attachments`.

    `parts` is an array of (kind, text, ref, units). `loss` lists the contents of the
    `learn_from` role: the turn's number, the code point where the content starts in
    `formatted` and in its turn, and its length. `attachments` lists number, turn, kind,
    ref and tokens. Turns go by `turn`, then role and content; repeated rows all stay. A
    NULL role is '', a NULL list of parts is empty, an unknown kind counts no tokens. A
    conversation is one value, so it has to fit in a row.
    """
    attached = lambda p: p["kind"] != "text"
    per_unit = F.create_map(*[F.lit(x) for pair in unit_tokens.items() for x in pair])
    rows = turns.select(
        F.col(conversation), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(parts), F.array().cast(turns.schema[parts].dataType)).alias("parts"))
    ordered = Window.partitionBy(conversation).orderBy("turn", "role", "parts")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("number", F.row_number().over(ordered)).withColumn(
        "seen", F.coalesce(F.sum(F.size(F.filter("parts", attached))).over(before), F.lit(0)))
    # Parts that are attachments, with their numbers in the conversation.
    rows = rows.withColumn("files", F.transform(F.filter("parts", attached), lambda p, i: F.struct(
        (F.col("seen") + i + 1).alias("number"), F.col("number").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
        (F.coalesce(per_unit[p["kind"]], F.lit(0)) * F.coalesce(p["units"], F.lit(0))).alias("tokens"))))
    place = lambda i: F.col("seen") + F.size(F.filter(F.slice("parts", 1, i + 1), attached))
    # Neighbouring texts are escaped as one, or a control string could hide across their border.
    pieces = F.transform("parts", lambda p, i: F.struct(
        F.when(attached(p), F.concat(F.lit("<|"), p["kind"], F.lit(":"), place(i), F.lit("|>"))).alias("mark"), F.coalesce(p["text"], F.lit("")).alias("text")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    content = F.aggregate(pieces, start, lambda so_far, p: F.when(p["mark"].isNull(), F.struct(
        so_far["done"].alias("done"), F.concat(so_far["open"], p["text"]).alias("open"))).otherwise(F.struct(
            F.concat(so_far["done"], escape(so_far["open"]), p["mark"]).alias("done"), F.lit("").alias("open"))),
        lambda so_far: F.concat(so_far["done"], escape(so_far["open"])))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))).withColumn("content", content)
    rows = rows.withColumn("written", F.concat("head", "content", F.lit(END)))
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)))
    loss = F.when(F.col("role") == learn_from, F.struct(
        F.col("number").alias("turn"), (F.col("start") + F.length("head")).alias("start"),
        F.length("head").alias("start_in_turn"), F.length("content").alias("length")))
    whole = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct("number", "written", loss.alias("loss"), "files"))).alias("all"))
    return whole.select(
        conversation, F.array_join("all.written", "").alias("formatted"), F.size("all").cast("long").alias("n_turns"),
        F.filter("all.loss", lambda x: x.isNotNull()).alias("loss"), F.flatten("all.files").alias("attachments"))


def turns_of(formatted: Column) -> Column:
    """The written turns of a formatted conversation."""
    return F.filter(F.split(formatted, r"(?<=<\|end\|>)"), lambda t: t != "")


def read_turn(written: Column) -> Column:
    """(role, text) of a written turn, unescaped."""
    inner = F.substring(written, len(TURN) + 1, F.length(written) - len(TURN) - len(END))
    role = F.substring_index(inner, TEXT, 1)
    return F.struct(unescape(role).alias("role"), unescape(F.substring(inner, F.length(role) + len(TEXT) + 1, F.length(inner))).alias("text"))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    written = turns_of(formatted)
    return F.transform(loss, lambda s: unescape(F.substring(written[s["turn"] - 1], s["start_in_turn"] + 1, s["length"])))
