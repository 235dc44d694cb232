"""Periodic runs against a scan over all periods.  The texts are made up for the test."""

import random

from eventlens.llm import periodic


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at - start + period >= max(24, 3 * period):
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_and_kept_words_equal_a_scan_over_all_periods(spark):
    rng = random.Random(11)
    texts = [None, "", "a " * 23, "a " * 24, "\t\n"]
    for _ in range(60):
        words = rng.choices(["a", "b", "é", "word"][:rng.randint(1, 4)], k=rng.randint(0, 500))
        start = rng.randrange(len(words) + 1)
        period = 1 + (len(words) - start) // rng.randint(3, 9)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        texts.append(" \n".join(words))
    docs = spark.createDataFrame([(i % 50, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    found = sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.text) for r in periodic.collapse_runs(docs).collect())
    expected = []
    for doc_id, text in rows:
        words = text.split()
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert found == sorted(expected)
    assert periodic.collapse_runs(docs.limit(0)).collect() == []
