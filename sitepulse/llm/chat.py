"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

Only the reply of an example is trained on.  Turns are marked by control
strings; the same strings inside a text are escaped, so every example can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>"
TRAINED_ROLE = "assistant"
# Control strings of chat templates, split behind their first character, where escapes are put.
_FIRST, _REST = r"([<\[])", r"(/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """A text in which each control string, escaped or not, has one more backslash behind its first character."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn_no, text, loss_start, loss_chars) for each assistant turn.

    ``text`` holds the conversation up to that turn, and the loss applies to
    ``loss_chars`` characters from ``loss_start`` (from 0).  If other turns
    follow the last reply, one more row holds the whole conversation without
    a loss.  Input columns: conv_id, turn, role, text.  A null role or text is
    empty; rows with equal turn are ordered by role and text and all stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Roles are URL-encoded, so that the first line break ends them.
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")))
    marked = whole.select("conv_id", F.col("turns.role").alias("roles"), heads.alias("heads"), F.transform("turns", lambda t: escaped(t["text"])).alias("bodies"))
    parts = F.zip_with("heads", "bodies", lambda head, body: F.concat(head, body, F.lit(TURN_END)))
    numbered = marked.select("conv_id", "heads", "bodies", parts.alias("parts"), F.posexplode("roles").alias("turn_no", "role"))
    trained = F.col("role") == TRAINED_ROLE
    wanted = numbered.where(trained | (F.col("turn_no") == F.size("parts") - 1))
    n = F.col("turn_no")
    context = F.array_join(F.slice("parts", F.lit(1), n), "")
    return wanted.select(
        "conv_id", "turn_no", F.array_join(F.slice("parts", F.lit(1), n + 1), "").alias("text"),
        F.when(trained, F.length(context) + F.length(F.get("heads", n))).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(F.get("bodies", n))).otherwise(0).alias("loss_chars"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when they are read back: its turns, and all text under the loss."""
    reply = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "turn_no").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_list(F.struct("turn_no", reply.alias("reply"))))["reply"], "").alias("loss"))
    marked = F.split("longest", TURN_END)
    turns = F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda t: F.concat(
        F.url_decode(F.substring_index(F.substring(t, len(TURN_START) + 1, 2**31 - 1), "\n", 1)), F.lit("\n"),
        unescaped(F.substring(t, F.locate("\n", t) + 1, F.length(t))), F.lit("\n")))
    return read.select("conv_id", (F.size(marked) - 1).cast("bigint").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
