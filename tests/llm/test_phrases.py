import random
import re
from collections import Counter

from spokewise.llm import phrases
from spokewise.llm.phrases import mine_phrases


def expected(rows, least, longest, explained, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    found = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}

    def inside(short, long):
        return short[0] == long[0] and any(long[i : i + len(short) - 1] == short[1:] for i in range(1, len(long) - len(short) + 2))

    out = []
    for lang in totals:
        rows = []
        for key, a in found.items():
            if key[0] != lang or any(len(x) > len(key) and 100 * b >= explained * a and inside(key, x) for x, b in found.items()):
                continue
            cuts = []
            for k in range(2, len(key)):
                left, right = counts[key[:k]], counts[(lang, *key[k:])]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(key[1:]).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(text, lang, 1) for text, lang in rows], "text string, lang string, word long").repartition(3)
    return sorted(tuple(r) for r in mine_phrases(docs, **options).collect())


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["The", "of", "É", "ñu", "new", "york", "city", "hall", "a-b", "x" * 5000, " wide"]
    rows = [(None, "en"), ("", None), ("  \t\n.,", "en"), ("solo", "fr")]
    for i in range(120):
        words = rng.choices(vocabulary, weights=[9, 8, 3, 3, 2, 2, 2, 2, 1, 1, 1], k=rng.randint(1, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((text + "New York City Hall " * rng.randint(0, 3), rng.choice(["en", "en", "und", None])))
    rows += rows[:7]
    for options in ({"least": 3, "top": 2000}, {"least": 5, "top": 7}):
        options |= {"longest": 4, "explained": 80}
        assert mined(spark, rows, **options) == expected(rows, **options)


def test_ties_go_by_phrase_and_repeats_overlap(spark):
    rows = [("b c. a b, z y", None)] * 2 + [("q q q q", None)]
    found = [(r[2], r[3]) for r in mined(spark, rows, least=2, longest=2)]
    assert found == [("z y", 2), ("q q", 3), ("a b", 2), ("b c", 2)]


def test_empty_table(spark):
    assert mined(spark, [("", "en")], least=1) == []
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_are_added_up_over_texts_that_hold_few(spark):
    rows = [(f"new york {' '.join(f'w{i}x{j}' for j in range(50))}", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    words = phrases._merged(phrases._count(docs).drop("texts"), 40)
    found = phrases._count(docs, phrases.Frequent.of(words, 1, 600 * 52), most=1000).collect()
    assert [(len(r.prefix), r.counts) for r in found] == [(1, [600])]
