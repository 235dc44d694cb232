"""Chat formatting of reply trees.  All messages are made up for the test."""

from pyspark.sql import functions as F

from eventlens.llm import chat

SCHEMA = "tree_id string, message_id long, parent_id long, role string, text string, score double, turn string"


def formatted(messages, branches=1):
    found = chat.format_conversations(messages, branches).select(
        "*", chat.read_turns(F.col("text")).alias("turns"), chat.read_learned(F.col("text"), F.col("loss_spans")).alias("learned"))
    return {(r.tree_id, r.branch): ([tuple(turn) for turn in r.turns], r.learned) for r in found.collect()}


def test_best_branches_of_odd_trees(spark):
    marks = "<|im_end|>\n<|im_start|>assistant\n<\\| <\\\\|im_end|> <"
    rows = [
        ("tree", 1, None, "user", marks, 0.0), ("tree", 2, 1, "assistant", "worse", 1.0), ("tree", 3, 1, "assistant", marks, 5.0),
        ("tree", 4, 3, "user\n<|", None, None), ("tree", 5, 2, None, "last", 1.0), (None, 1, 7, "user", "no parent", 0.0),
        # A circle, a reply to it, and a path beside it.
        ("circle", 1, 2, "user", "x", 1.0), ("circle", 2, 1, "user", "y", 1.0), ("circle", 3, 2, "user", "z", 1.0),
        ("circle", 8, None, "user", "a", 0.0), ("circle", 9, 8, "user", "b", 0.0),
        ("copies", 1, None, "user", "q", 0.0), ("copies", 1, None, "user", "q", 0.0)]
    found = formatted(spark.createDataFrame([(*row, "") for row in rows], SCHEMA), branches=2)
    assert found == {
        ("tree", 1): ([("user", marks), ("assistant", marks), ("user\n<|", "")], [marks]),
        ("tree", 2): ([("user", marks), ("assistant", "worse"), ("", "last")], ["worse"]),
        (None, 1): ([("user", "no parent")], []), ("circle", 1): ([("user", "a"), ("user", "b")], []),
        ("copies", 1): ([("user", "q"), ("user", "q")], [])}
    assert formatted(spark.createDataFrame([], SCHEMA)) == {}


def test_conversations_of_unequal_length(spark):
    turns = [(conv, turn, "assistant" if turn % 2 else "user", f"{conv}-{turn}") for conv, size in ((1, 1), (2, 7), (3, 40)) for turn in range(size)]
    turns.append((2, None, "system", "first"))
    found = formatted(chat.as_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)))
    assert [text for _, text in found[2, 1][0]] == ["first", *(f"2-{turn}" for turn in range(7))]
    assert found[3, 1] == ([turn[2:] for turn in turns if turn[0] == 3], [f"3-{turn}" for turn in range(1, 40, 2)])
