"""Spelling variants against a plain comparison of all words, on made-up words."""

import random

import pytest

from feedloom.llm import spelling_variants
from feedloom.llm.spelling_variants import group_variants, letter_runs


def made_up_words():
    """Words with copies, words one or two letters off, short, rare and very long ones."""
    rng = random.Random(3)
    words = {"ab": 9, "lonely": 4, "q" * 300: 7, "q" * 299: 40, "": 3, "étésàÿz": 6, "étésàÿ": 30}
    for _ in range(120):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 9)))
        n = 5 ** rng.randint(1, 4)
        for _ in range(4):
            words[word] = n
            n = max(4, n // rng.choice([1, 5, 6]))
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abcz") + word[k + 1 :], word[:k] + "b" + word[k:]])
    return words


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [64 << 20, 64])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling_variants, "FILTER_BYTES", filter_bytes)
    counts = made_up_words()
    rows = [(w, n) for w, n in counts.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n int").selectExpr("explode(array_repeat(word, n)) as word", "1 as n")
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms, want = {}, {}
    for w, n in known.items():
        others = sorted((-m, v) for v, m in known.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        forms[w] = form
        want[w] = [form, n, len(others), known[form] if form else None]
    for w in want:
        root = w
        while forms[root]:
            root = forms[root]
        want[w].insert(1, root)
    found = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in group_variants(words).collect()}
    assert found == want and sum(r[0] is not None for r in want.values()) > 20


def test_no_words_give_no_groups(spark):
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([("It's ÉTÉ, x9Yz",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == ["it s ÉtÉ x yz", "", None]
