"""Nearly equal descriptions, against comparing every pair."""

import os
import random
from tillroll.operators.edits import nearly_equal_texts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def altered(rng, text, n):
    """The text with ``n`` random edits."""
    letters = list(text)
    for _ in range(n):
        i = rng.randrange(len(letters))
        letters[i : i + rng.choice([0, 1])] = rng.choice(["", "X", "É", "桜"])
        letters = letters or ["A"]
    return "".join(letters)


def test_pairs_against_all_pairs(spark):
    """Texts made up for the test: common words, repeating letters, short and long ones, and near copies."""
    rng = random.Random(2)
    words = ["SET", "OF", "RED", "CAFÉ", "BOX", "AAAA", "A", "TINS", "桜"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))) for _ in range(80)]
    texts += [altered(rng, text, rng.choice([1, 1, 2, 3, 8])) for text in texts for _ in range(3)] + ["A" * n for n in range(1, 35)]
    found = nearly_equal_texts(spark.createDataFrame([(text,) for text in [*texts, None, ""]], "text string"), "text").collect()
    distinct = sorted(set(texts))
    expected = {
        (a, b): edits(a, b)
        for i, a in enumerate(distinct)
        for b in distinct[i + 1 :]
        if 10 * abs(len(a) - len(b)) <= max(len(a), len(b)) and 10 * edits(a, b) <= max(len(a), len(b))
    }
    assert len(expected) > 100
    assert len(found) == len(expected) and {(r.text_a, r.text_b): r.distance for r in found} == expected
