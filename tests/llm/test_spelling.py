"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
from collections import Counter

from spokeflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    words = {word: n for word, n in counts.items() if word and len(word) >= 7 and n >= 2}
    form, near = {}, {}
    for word, n in words.items():
        others = [other for other in words if one_edit(word, other)]
        near[word] = len(others)
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, near[word], words.get(form[word])) for word, n in words.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("aeéÿlnst", k=rng.randint(7, 11)))
        n = rng.choice([2, 30, 400])
        counts[word] += n
        for _ in range(6):
            at, edit = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice(["", "o", "aé"])[:1] * (edit > 0) + word[at + (edit != 1) :]
            counts[word] += rng.choice([1, 2, 3, 35])
    counts |= {"x" * 30_000: 3, "x" * 29_999 + "y": 40, "short": 9, None: 5}
    rows = [(word, "k") for word, n in counts.items() for _ in range(n)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, key string")).collect()
    assert {tuple(row) for row in found} == expected(counts) and len(found) == len(expected(counts))
    assert any(row.form != row.root for row in found if row.form)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-Straßen ABCDEFG1hijklmn\nÀbcdefg"), (2, None), (3, "")], "doc_id long, text string")
    assert [row.word for row in letter_runs(docs).collect()] == ["straßen", "abcdefg", "hijklmn", "Àbcdefg"]
    assert spelling_variants(letter_runs(docs.limit(0))).collect() == []
