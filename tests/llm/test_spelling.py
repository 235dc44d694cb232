"""Spelling variants against a comparison of all word pairs.  The words are made up for the test."""

import random
from collections import Counter

from eventlens.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, letter in enumerate(a) if letter != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts: Counter, ratio: int) -> dict:
    form, linked = {}, {word: [other for other in counts if near(word, other)] for word in counts}
    for word, others in linked.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(linked[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abé", k=rng.randint(1, 9)))
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            counts[word[:at] + rng.choice(["", "a", "ÿ"]) + word[at + rng.randrange(2):]] += rng.choice([1, 2, 7, 50])
    # Words far longer than others, one of them a variant of a variant.
    long = "".join(rng.choices("abcdef", k=3000))
    counts.update({long: 90, long[:700] + "x" + long[700:]: 9, long[:700] + "xx" + long[700:]: 2})
    del counts[""]
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string").repartition(3)
    found = spelling.group_variants(words, min_letters=1, min_count=2, ratio=3).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(Counter({w: n for w, n in counts.items() if n > 1}), 3)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger-ÄRGER no2no\nİx"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert Counter(r.word for r in spelling.words_in(docs).collect()) == Counter(["Ärger", "Ärger", "no", "no", "x", "x"])
    assert spelling.group_variants(spelling.words_in(docs.limit(0))).collect() == []
