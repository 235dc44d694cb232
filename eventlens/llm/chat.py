"""Format the best branches of reply trees as conversations for training.

A message answers its parent.  Self-joins that double their reach walk from every
message to its root, which gives each root-to-leaf path its length and mean score;
the best paths of every tree are formatted, one conversation each.

A conversation marks each turn as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.
Inside texts a backslash is put into everything that could open a mark (``<|``), so marks
are never ambiguous and ``read_turns`` gives every text back unchanged.  ``loss_spans``
names the characters to learn from: the texts of the assistant.

Defined results: a null text is empty, a null role has an empty name, a null score is 0.  A reply to a
message that does not exist is a root.  Messages that answer each other in a circle have no
root and are left out, with all replies to them.  Rows that share tree and message id are formatted one
after another, ordered by role and text.  A null tree id or message id is a value like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import store
from eventlens.session import run_folder

TURN_START, TURN_END, TRAINED_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"
BEFORE_ALL = -(1 << 62)


def escape(text: Column) -> Column:
    """Text in which nothing can be read as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def as_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which every turn answers the one before.

    A null turn comes first.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(BEFORE_ALL))
    earlier = Window.partitionBy("tree_id").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (conversations.select(F.col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text", F.lit(0).alias("score"))
            .withColumn("parent_id", F.max("message_id").over(earlier)))


def _in_open_trees(table: DataFrame, how: str) -> DataFrame:
    """Rows of trees in which some path has not reached its root (``left_semi``), or all others (``left_anti``)."""
    waiting = table.where("above IS NOT NULL").select(F.col("node.tree_id").alias("tree_id")).distinct()
    same = F.col("node.tree_id").eqNullSafe(F.col("waiting.tree_id"))
    return table.join(waiting.alias("waiting"), same, how)


def _ancestors(messages: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Walk from every message to its root in steps that double.

    Table k names the 2^k-th ancestor (``above``, null beyond the root) of the messages in trees of more
    than 2^(k-1) levels.  The other result has the length and total score of every message's path.
    """
    above = F.when(F.col("parent_id").isNotNull(), F.struct("tree_id", F.col("parent_id").alias("message_id")))
    first = (messages.select(F.struct("tree_id", "message_id").alias("node"), above.alias("above"), F.coalesce("score", F.lit(0)).alias("score"))
             .groupBy("node").agg(F.max("above").alias("above"), F.lit(1).alias("length"), F.max("score").cast("double").alias("total")))
    tables = [store(first, folder, "ancestors-0")]
    done = _in_open_trees(tables[0], "left_anti")
    before, waiting = None, tables[0].where("above IS NOT NULL").count()
    # Every round brings some path to its root until only circles are left.
    while waiting and waiting != before:
        now = _in_open_trees(tables[-1], "left_semi")
        beyond = now.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("length").alias("more"), F.col("total").alias("extra"))
        tables.append(store(now.join(beyond, "above", "left").select(
            "node", F.col("next").alias("above"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("extra", F.lit(0.0))).alias("total")), folder, f"ancestors-{len(tables)}"))
        before, waiting = waiting, tables[-1].where("above IS NOT NULL").count()
        done = done.union(_in_open_trees(tables[-1], "left_anti"))
    if waiting:
        done = done.union(_in_open_trees(tables[-1], "left_semi").where("above IS NULL"))
    return tables, done


def best_paths(messages: DataFrame, branches: int, folder: str) -> DataFrame:
    """The messages (``node``) on the ``branches`` best root-to-leaf paths of every tree, with their ``step``.

    Paths rank by mean score, then length, then smallest leaf.
    """
    tables, paths = _ancestors(messages, folder)
    leaves = paths.join(tables[0].select(F.col("above").alias("node")), "node", "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "node")
    found = store(leaves.withColumn("tree_id", F.col("node.tree_id")).withColumn("branch", F.row_number().over(best))
                  .where(F.col("branch") <= branches).select("branch", "node", F.col("length").alias("step")), folder, "leaves")
    for k, table in enumerate(tables[:-1]):
        higher = found.where(F.col("step") > (1 << k)).join(table, "node")
        found = found.union(store(higher.select("branch", F.col("above").alias("node"), F.col("step") - (1 << k)), folder, f"path-{k}"))
    return found


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of every tree.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.  Returns tree_id, branch
    (1 is the best), ``text`` and ``loss_spans`` (start and end in code points, end exclusive).
    """
    path = best_paths(messages, branches, run_folder(messages.sparkSession, "chat"))
    content = escape(F.coalesce("text", F.lit("")))
    turns = messages.select(F.struct("tree_id", "message_id").alias("node"), F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
    turn = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "content", F.lit(TURN_END))
    so_far = (Window.partitionBy("tree_id", "branch").orderBy("step", "role", "content").rowsBetween(Window.unboundedPreceding, 0))
    placed = (turns.join(path, "node").select(F.col("node.tree_id").alias("tree_id"), "branch", "step", "role", "content", turn.alias("turn"))
              .withColumn("end", F.sum(F.length("turn")).over(so_far) - len(TURN_END)))
    learned = F.when(F.col("role") == TRAINED_ROLE, F.struct((F.col("end") - F.length("content")).alias("start"), "end"))
    parts = placed.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(F.struct("end", "turn", learned.alias("learned")))).alias("parts"))
    return parts.select("tree_id", "branch", F.array_join("parts.turn", "").alias("text"), F.array_compact("parts.learned").alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(role) + 2)).alias("text"))

    parts = F.split(text, TURN_END.replace("|", r"\|"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(text: Column, loss_spans: Column) -> Column:
    """The texts below the loss mask of a formatted conversation, in order."""
    return F.transform(loss_spans, lambda span: unescape(F.substr(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))
