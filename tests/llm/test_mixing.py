"""Topics of documents; all texts are made up for the test."""

from pyspark.sql import functions as F

from eventlens.llm import mixing


def test_topics_are_learned_from_all_texts(spark):
    # Few of many texts are about something else, in words of their own.
    common, rare = (" ".join(f"{kind}{i}" for i in range(60)) for kind in ("common", "rare"))
    texts = spark.range(20_000).select(F.when(F.col("id") % 5_000 == 77, F.lit(rare)).otherwise(F.lit(common)).alias("text"))
    found = texts.select(mixing.profiles(F.col("text")).alias("found")).select("found.*")
    centres = mixing.fit_topics(found)
    topics = found.groupBy(mixing.nearest_topic(F.col("profile"), centres).alias("topic")).count().collect()
    assert sorted(row["count"] for row in topics) == [4, 19_996]


def test_long_and_missing_texts_have_a_profile(spark):
    rows = [("word " * 100_000,), (None,), ("",), ("a b",)]
    found = spark.createDataFrame(rows, "text string").select(mixing.profiles(F.col("text")).alias("found"))
    assert [(row.found.tokens, len(row.found.profile)) for row in found.collect()] == [(n, 512) for n in (100_000, 0, 0, 2)]
