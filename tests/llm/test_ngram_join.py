import random

import numpy as np
import pytest

from spokewise.llm import ngram_join


def shingles(text, n):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def expected(texts, n, percent):
    """Components by comparing every pair."""
    sets, group = {i: shingles(t, n) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_texts(seed):
    """Copies with few and many edits, a passage shared by unlike texts, and short texts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    base = [word() for _ in range(150)]
    passage = [word() for _ in range(60)]
    texts = []
    for i in range(110):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(80)] + passage) for _ in range(70)]
    texts += [None, "", " \n", "one", "One", "two words", "TWO words", "a b c", "a b c d", "a b c", "\u00c9 a b", "\u00e9 a b", texts[0], texts[0].upper()]
    return dict(enumerate(texts, start=5))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(documents, n, percent):
    texts = made_texts(n)
    found = ngram_join.group_near_duplicates(documents(list(texts.items())), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(texts, n, percent)


def test_repeated_rows_and_empty_tables(documents):
    df = documents([(3, "a b c d e f"), (3, "a b c d e f"), (1, None)])
    assert sorted(r.component_id for r in ngram_join.group_near_duplicates(df).collect()) == [1, 3, 3]
    assert ngram_join.group_near_duplicates(df.where("false")).count() == 0


@pytest.mark.parametrize("frequent", [0.0, 0.5, 1.0])
def test_linked_sets_share_a_signature(frequent):
    rng = np.random.default_rng(3)
    for size in [2, 9, 10, 30, 127, 140, 900]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            drop = rng.permutation(len(a))[: len(a) // 10]
            b = np.delete(a, drop)
            levels = lambda x: np.where(x % np.uint64(1000) < 1000 * frequent, 9, 1).astype(np.uint8)
            found = [dict(zip(*map(np.ndarray.tolist, ngram_join.signatures(x, levels(x), 90)))) for x in (a, b)]
            shared = found[0].keys() & found[1].keys()
            assert any(min(found[0][s], found[1][s]) * 190 >= 90 * (len(a) + len(b)) for s in shared)


def test_sketches_never_reject_a_link():
    rng = np.random.default_rng(4)
    for size in [1, 5, 255, 256, 257, 3000]:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = a[: len(a) - len(a) // 10]
        sketches = [ngram_join.parity_sketches(x, np.array([0, len(x)]))[0] for x in (a, b)]
        assert ngram_join.sketch_allows(*sketches, len(a), len(b), 90)


def test_words_with_swapped_blocks_are_different(documents):
    # Made-up words of 4,096 letters twice over, in both orders.
    x, y = "ab" * 2048, "cd" * 2048
    rows = [(1, x + y), (2, y + x), (3, x + y)]
    found = ngram_join.group_near_duplicates(documents(rows), n=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1}
