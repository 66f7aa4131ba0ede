"""Training conversations from trees of replies.

Messages point to the message they answer. Paths from every last reply up to
its root are found by iterative self-joins over ancestors at distance 1, 2, 4
and so on, so their number grows with the logarithm of the depth. Paths are
ranked by the scores of their messages, and each chosen path is formatted as
one conversation, with the spans to learn from (assistant texts) beside it.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from twinseek.session import checkpoint_dir

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
LEARNT_ROLE = "assistant"

# Control strings of this and other common chat templates: in texts, a backslash parts their first character from the rest.
ESCAPE = r"(<|\\[)(\\\\*)(\\||/?s>|/?INST\\]|/?SYS)"
UNESCAPE = r"(<|\\[)\\\\(\\\\*)(\\||/?s>|/?INST\\]|/?SYS)"


def escape(text: str) -> str:
    """SQL for a text whose control strings are taken apart; ``unescape`` restores it exactly."""
    return f"regexp_replace({text}, '{ESCAPE}', '$1\\\\\\\\$2$3')"


def unescape(text: str) -> str:
    return f"regexp_replace({text}, '{UNESCAPE}', '$1$2$3')"


def thread_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages (conversation, node, parent, role, text, score) of plain turn-by-turn conversations.

    Every turn answers the one before it. Repeated turn numbers are ordered by
    role and text; null turns come first. Null roles and texts count as empty.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")}
    order = W.partitionBy("conversation").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        *[value.alias(c) for c, value in text.items()]).withColumn("at", F.row_number().over(order))
    return rows.select("conversation", F.struct("conversation", "at").alias("node"),
                       F.when(F.col("at") > 1, F.struct("conversation", (F.col("at") - 1).alias("at"))).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, distance): every message on the way from each last reply to its root.

    A parent that is not among the messages counts as none. Replies that
    answer each other in a circle are an error.
    """
    checkpoint_dir(messages.sparkSession)
    nodes = messages.select("node")
    jumps = messages.where("parent IS NOT NULL").select("node", F.col("parent").alias("above")) \
        .join(nodes.toDF("above"), "above", "left_semi").select("node", "above").checkpoint()
    paths = nodes.join(jumps.select(F.col("above").alias("node")), "node", "left_anti") \
        .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    reach, total = 1, messages.count()
    while not jumps.isEmpty():
        if reach > total:
            raise ValueError("messages answer each other in a circle")
        further = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), F.col("distance") + reach)
        paths = paths.union(further).checkpoint()
        jumps = jumps.join(jumps.toDF("above", "top"), "above").select("node", F.col("top").alias("above")).checkpoint()
        reach *= 2
    return paths


def format_turns(turns: str) -> Column:
    """One conversation as text, from an array of structs (role, text)."""
    return F.expr(f"array_join(transform({turns}, t -> concat('{START}', {escape('t.role')}, '{BODY}', "
                  f"{escape('t.text')}, '{END}')), '')")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as an array of structs (role, text)."""
    parts = f"filter(split({formatted}, '\\\\Q{END}\\\\E', -1), p -> p <> '')"
    role = f"substring(substring_index(p, '{BODY}', 1), {len(START) + 1})"
    body = f"substring(p, char_length(substring_index(p, '{BODY}', 1)) + {len(BODY) + 1})"
    return F.expr(f"transform({parts}, p -> struct({unescape(role)} AS role, {unescape(body)} AS text))")


def _learnt_spans(turns: str) -> Column:
    frame = len(START) + len(BODY)
    spans = (f"aggregate({turns}, struct(0 AS at, cast(array() AS array<struct<start:int,end:int>>) AS spans), (a, t) -> "
             f"struct(a.at + {frame + len(END)} + char_length({escape('t.role')}) + char_length({escape('t.text')}) AS at, "
             f"CASE WHEN t.role = '{LEARNT_ROLE}' THEN concat(a.spans, array(struct("
             f"a.at + {frame} + char_length({escape('t.role')}) AS start, "
             f"a.at + {frame} + char_length({escape('t.role')}) + char_length({escape('t.text')}) AS end))) "
             "ELSE a.spans END AS spans), a -> a.spans)")
    return F.expr(spans)


def format_conversations(messages: DataFrame, paths_per_conversation: int = 1) -> DataFrame:
    """The best paths of every conversation: (conversation, rank, score, formatted, loss_spans).

    A path's score is the mean over its messages (null counts as 0); ties go
    to the smaller last node. ``loss_spans`` are the code points of assistant
    texts in ``formatted``, ends exclusive.
    """
    steps = reply_paths(messages).join(messages.select("node", "conversation", F.coalesce("score", F.lit(0.0)).alias("score")), "node")
    ranked = steps.groupBy("conversation", "leaf").agg(F.avg("score").alias("score")) \
        .withColumn("rank", F.row_number().over(W.partitionBy("conversation").orderBy(F.desc("score"), "leaf"))) \
        .where(F.col("rank") <= paths_per_conversation).drop("conversation")
    chosen = steps.select("leaf", "node", "distance").join(ranked, "leaf").join(
        messages.select("node", "conversation", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")), "node")
    whole = chosen.groupBy("conversation", "leaf", "rank", "score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", "text"))).alias("turns"))
    return whole.select("conversation", "rank", "score", format_turns("turns").alias("formatted"),
                        _learnt_spans("turns").alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations of a table of turns, and read counts and digests back from the formatted texts."""
    learnt = f"array_join(transform(loss_spans, s -> {unescape('substring(formatted, s.start + 1, s.end - s.start)')}), '')"
    return format_conversations(thread_turns(turns)) \
        .withColumns({"turns": read_turns("formatted"), "learnt": F.expr(learnt)}) \
        .select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
                F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                F.char_length("formatted").cast("long").alias("formatted_chars"))
