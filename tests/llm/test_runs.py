import random

import numpy as np
import pytest

from spokewise.llm import runs
from spokewise.llm.runs import collapse_repeats


def expected(text):
    """Try every period, then drop stretches that a smaller period explains."""
    words = (text or "").encode().split()
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    found = sorted((a, b - a, q) for (a, b), q in best.items())
    gone = {k for a, n, q in found for k in range(a + q, a + n)}
    return found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def periodic(rng, period, repeats, letters="abc"):
    once = [rng.choice(letters) for _ in range(period)]
    return [once[i % period] for i in range(int(period * repeats))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "x " + "a b c d " * 3 + "a b c", "A a " * 5, "é " * 9]
    for period in [2, 3, 7, 15, 16, 17, 31, 32, 33, 48, 63, 64, 65, 100, 129]:
        for repeats in (3.9, 4, 4.3, 9):
            around = [rng.choice("abcxyz") for _ in range(rng.randint(0, 40))]
            found.append(" ".join(around + periodic(rng, period, repeats, "abcdefgh") + around))
    # A run inside the period of another, over and over.
    inner = periodic(rng, 3, 8) + periodic(rng, 5, 1) + ["q"] * 9
    found.append(" ".join((inner * 5 + periodic(rng, 20, 6, "ab") + ["z"]) * 5))
    found += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 400))) for _ in range(40)]
    return found


def test_runs_match_every_period_tried(documents, texts):
    rows = collapse_repeats(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}


def test_long_periods_and_repeated_rows(documents):
    rng = random.Random(8)
    once = [str(rng.randint(0, 900)) for _ in range(5003)]
    rows = [(1, " ".join(["start", *once * 5, "end"]))] * 2
    found = collapse_repeats(documents(rows)).collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(1, 5 * 5003, 5003)]] * 2
    assert {r.collapsed for r in found} == {" ".join(["start", *once, "end"])}


def test_one_word_a_million_times_is_quick():
    words = np.append(np.zeros(1_000_000, dtype=np.uint64), np.uint64(9))
    assert runs.find_runs(words, 1_000_000).tolist() == [[0, 1_000_000, 1]]


def test_empty_table(documents):
    assert collapse_repeats(documents([(1, "a")]).where("false")).count() == 0
