"""Format conversations as training windows of a limited number of tokens.

Running sums of turn tokens place each turn in a span of its conversation, so
windows always begin and end with whole turns. Every window after the first
repeats the conversation's system turn and the last turns of the window
before; these and all turns but the assistant's are masked from the loss. Each
assistant turn counts towards the loss once. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgrid.llm.mixing import running_sums
from railgrid.llm.text_columns import word_count

#: Tokens (see ``token_count``, plus the turn's markers) of a window's new turns, and of the turns it repeats; the system turn comes on top.
NEW_TOKENS, HISTORY_TOKENS, MARKER_TOKENS = 2048, 512, 4
#: UTF-8 bytes that a token holds on average; scripts without spaces are measured by them.
TOKEN_BYTES = 4
START, END = "<|im_start|>", "<|im_end|>\n"


def token_count(text: Column) -> Column:
    """The text's words, or its bytes by ``TOKEN_BYTES`` where that is more."""
    return F.greatest(word_count(text), F.ceil(F.octet_length(text) / TOKEN_BYTES))


def escaped(text: Column) -> Column:
    """The text without the two characters that open a control string; a backslash is put between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escaped_role(role: Column) -> Column:
    """Like ``escaped``, and on one line: a line feed is written ``<n|``."""
    return F.replace(F.regexp_replace(role, r"<(\\*n?)\|", r"<\\$1|"), F.lit("\n"), F.lit("<n|"))


def unescaped_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n|"), F.lit("\n")), r"<\\(\\*n?)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, first_token, formatted, n_repeated, loss) from turns (conv_id, turn, role, text), a row per window.

    ``first_token`` orders a conversation's windows. ``n_repeated`` turns at
    the window's start are repeats. ``loss`` holds (start, length) of the text
    under the loss mask, in characters of ``formatted``. A turn is never cut:
    one larger than half the budget gets a window of its own. Null texts and
    roles are empty, null turns come last, and turns alike in number follow by role and text.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sized = filled.withColumn("tokens", token_count(F.col("text")) + MARKER_TOKENS)
    placed = running_sums(sized, ["conv_id"], ["turn", "role", "text"], {"before": "tokens"})
    half = NEW_TOKENS // 2
    placed = placed.withColumns({"span": F.floor(F.col("before") / half), "large": F.col("tokens") > half})

    spans = placed.groupBy("conv_id", "span", "large").agg(
        F.min("before").alias("first_token"), F.sum("tokens").alias("held"), F.min(F.when((F.col("before") == 0) & (F.col("role") == "system"), F.struct("role", "text"))).alias("system")
    )
    in_order = Window.partitionBy("conv_id").orderBy("first_token")
    spans = spans.withColumns({"next_token": F.lead("first_token").over(in_order), "system": F.first("system", ignorenulls=True).over(in_order)})
    of = spans.select(F.col("conv_id").alias("_conv"), F.col("span").alias("_span"), F.col("large").alias("_large"), "first_token", "held", "next_token")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("span") == F.col("_span")) & (F.col("large") == F.col("_large"))
    turn_in_span = placed.join(of, same)
    columns = ["conv_id", "first_token", "repeated", "before", "role", "text"]
    is_system = (F.col("before") == 0) & (F.col("role") == "system")
    recent = F.col("first_token") + F.col("held") - F.col("before") <= HISTORY_TOKENS
    repeats = F.when(F.col("next_token").isNotNull() & recent & ~is_system, F.array("first_token", "next_token")).otherwise(F.array("first_token"))
    own = turn_in_span.withColumn("window", F.explode(repeats)).select(
        "conv_id", F.col("window").alias("first_token"), (F.col("window") != F.col("first_token")).alias("repeated"), "before", "role", "text"
    )
    system = spans.where("first_token > 0 and system is not null").select(
        "conv_id", "first_token", F.lit(True).alias("repeated"), F.lit(0).cast("long").alias("before"), "system.role", "system.text"
    )

    header = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    pieces = own.unionByName(system).select(*columns, header.alias("header"), escaped(F.col("text")).alias("body"))
    pieces = pieces.withColumn("piece", F.concat("header", "body", F.lit(END)))
    earlier = Window.partitionBy("conv_id", "first_token").orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("header")
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    pieces = pieces.withColumn("loss", F.when(target, F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))))
    windows = pieces.groupBy("conv_id", "first_token").agg(
        F.array_sort(F.collect_list(F.struct("before", "piece"))).alias("pieces"),
        F.count_if("repeated").alias("n_repeated"),
        F.array_sort(F.collect_list("loss")).alias("loss"),
    )
    return windows.select("conv_id", "first_token", F.array_join("pieces.piece", "").alias("formatted"), "n_repeated", "loss")


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: each conversation's turns once, and the text under its loss mask.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). The first digest is over role, line feed, text and line
    feed of every turn, the second over the masked-in text alone. A
    conversation comes together in one row here, as its digests need.
    """
    turns = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(turns, F.col("n_repeated").cast("int") + 1, F.size(turns) - 1 - F.col("n_repeated").cast("int"))

    def plain(turn: Column) -> Column:
        line = F.locate("\n", turn)
        role = F.substring(turn, F.lit(len(START) + 1), line - len(START) - 1)
        return F.concat(unescaped_role(role), F.lit("\n"), unescaped(F.substring(turn, line + 1, F.length(turn))), F.lit("\n"))

    loss = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id", "first_token", F.size(new).alias("turns"), F.array_join(F.transform(new, plain), "").alias("text"),
        F.array_join(loss, "").alias("loss"), F.length("formatted").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first_token", "text", "loss"))).alias("windows"),
        F.sum("turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_text = F.array_join("windows.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("windows.text", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"), F.sha2(loss_text, 256).alias("loss_sha256"), "formatted_chars",
    )
