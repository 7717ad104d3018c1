"""Chat conversations formatted into training windows of a bounded number of tokens.

Prefix sums of turn tokens cut a conversation into spans of whole turns. Each span becomes a window that
opens with the conversation's system turn and a limited history of earlier turns; a loss mask covers the
assistant texts of the span itself, so a text repeated as history is never a target twice.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts every ``<|`` gets a
backslash between its two characters (and ``<\\|`` another one), which ``unescape`` takes back out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that the marks around a turn stand for.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def count_tokens(text: Column) -> Column:
    """About how many tokens a byte-level tokenizer makes of the text, rather more than fewer.

    Four plain letters, two digits, a sign or a repeated blank count as one, any other character as its UTF-8 bytes:
    scripts without spaces have few merges in most vocabularies.
    """
    plain = F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[0-9]{1,2}|\s(?=\s)|[\x00-\x7F&&[^A-Za-z0-9\s]]"))
    return plain + F.octet_length(F.regexp_replace(text, r"[\x00-\x7F]+", ""))


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Callable[[Column], Column] = count_tokens) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, repeated, loss.

    turns has conv_id, turn, role and text; other columns are ignored. ``repeated`` counts the turns at the
    window's start that an earlier window already showed. ``loss`` lists the code-point ranges (start,
    end exclusive) of the window's own assistant texts. ``tokens`` gives a text's number of tokens.

    Null roles and texts count as empty. Rows of equal turn are all kept, in the order of role and text. A
    window exceeds the budget only where a single turn does: turns are never cut. Long turns are shown with less
    history, and without the system turn if both don't fit. History reaches back over two spans at most. An empty
    table has no windows.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    spans = Window.partitionBy("conv_id").orderBy("span")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", (tokens(F.col("text")) + MARK_TOKENS).cast("long"))
    sums = rows.withColumns({
        "end": F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "rules": F.coalesce(F.max(F.when(F.col("role") == "system", F.col("tokens"))).over(whole), F.lit(0)),
    }).withColumn("start", F.col("end") - F.col("tokens"))
    # A span holds the turns that start in one cell of the prefix sums. The last one may reach into the next cell as
    # far as the budget allows, at the cost of some history; if it is longer, it is a span of its own.
    stride = F.greatest(F.lit(budget - history) - F.col("rules"), F.lit(budget // 4))
    cell = F.floor(F.col("start") / stride)
    room = F.greatest(F.lit(budget - history // 2) - F.col("rules"), stride)
    own = (sums.withColumn("span", 2 * cell + (F.col("end") - cell * stride > room).cast("long")).groupBy("conv_id", "span")
           .agg(F.array_sort(F.collect_list(F.struct("start", "role", "text", "tokens"))).alias("turns"),
                F.sum("tokens").alias("own")))
    opened = own.withColumns({
        "earlier": F.flatten(F.collect_list("turns").over(spans.rowsBetween(-2, -1))),
        "system": F.first(F.try_element_at(F.filter("turns", lambda t: t["role"] == "system"), F.lit(1)), ignorenulls=True)
                   .over(spans.rowsBetween(Window.unboundedPreceding, -1)),
        "window": F.row_number().over(spans) - 1,
    })
    # What is repeated must leave room for the span's own turns.
    fitting = opened.withColumn("system", F.when(F.col("system")["tokens"] + F.col("own") <= budget, F.col("system")))
    reach = F.least(F.lit(history), F.lit(budget) - F.col("own") - F.coalesce(F.col("system")["tokens"], F.lit(0)))
    recent = fitting.withColumn("reach", reach).withColumn(
        "recent", F.filter("earlier", lambda t: t["start"] >= F.col("turns")[0]["start"] - F.col("reach")))
    seen = F.coalesce(F.try_element_at("recent", F.lit(1))["start"], F.col("turns")[0]["start"])
    shown = recent.withColumn("again", F.when(F.col("system")["start"] < seen, F.concat(F.array("system"), "recent")).otherwise(F.col("recent")))
    written = shown.withColumn("parts", F.transform(F.concat("again", "turns"), lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), t["role"].alias("role"))))
    repeated = F.size("again")

    def extend(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        target = (state["n"] >= repeated) & (part["role"] == "assistant")
        loss = F.when(target, F.concat(state["loss"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["loss"])
        return F.struct((end + len(END)).alias("at"), (state["n"] + 1).alias("n"), loss.alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return written.select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        repeated.alias("repeated"),
        F.aggregate("parts", nothing, extend, lambda state: state["loss"]).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """What each window adds to its conversation, read from the written text alone.

    Adds ``said`` (one string ``role\\ntext\\n`` per turn not shown before) and ``targets`` (the texts under
    the loss mask), both unescaped.
    """
    turns = F.split("text", r"<\|im_start\|>")
    new = F.slice(turns, F.col("repeated") + 2, F.size(turns))
    return windows.withColumns({
        "said": F.transform(new, lambda t: F.concat(unescape(F.left(t, F.length(t) - len(END))), F.lit("\n"))),
        "targets": F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))),
    })


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and fingerprint what the windows hold, one row per conversation.

    A conversation's turns and its targets are each hashed as one string, so a row gathers its whole text.
    """
    windows = read_back(format_windows(turns)).select("conv_id", F.struct(
        "window", F.array_join("said", "").alias("said"), F.array_join("targets", "").alias("targets"),
        F.size("said").cast("long").alias("turns"), F.length("text").cast("long").alias("chars")).alias("w"))
    whole = windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("w")).alias("w"), F.sum("w.turns").alias("n_turns"), F.sum("w.chars").alias("formatted_chars"))
    targets = F.array_join("w.targets", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"), "formatted_chars")
