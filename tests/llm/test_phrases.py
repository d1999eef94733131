import re
from collections import Counter, defaultdict

import numpy as np

from starloom.llm import phrases
from starloom.llm.phrases import collocations

DOCS = "lang string, text string, phrase string, a int"


def made_up_docs():
    """Frequent phrases in invented words, with odd separators, null and empty texts, repeated rows and one very long text."""
    rng = np.random.default_rng(3)
    rows = []
    for lang in ("xx", "yy", None):
        for size in (0, 1, 40, 400, 30_000):
            words = rng.choice(["alpha", "Beta", "gamma", "DELTA", "x", "Äther", "\x00", "b c"], size)
            ends = rng.choice([" ", "  ", "\t", ". ", ",", "\r\n", ";"], size, p=[0.8, 0.05, 0.05, 0.03, 0.03, 0.02, 0.02])
            rows.append((lang, "".join(map("".join, zip(words, ends))), "x", 1))
    return rows + [("xx", None, None, None), ("yy", " . ", "x", 1), ("zz", "only once here", "x", 1)] + 12 * [("ww", "so it goes", "x", 1)]


def expected(rows, most_words, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        low = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases_ = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        best = []
        for p, a in phrases_.items():
            if not any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in phrases_.items()):
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(best), 1)]
    return sorted(found)


def test_phrases_equal_those_of_counting_all(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, DOCS)
    for most_words in (2, 3, 4):
        assert sorted(map(tuple, collocations(docs, most_words).collect())) == expected(rows, most_words, 10)


def test_common_words_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP", 2000)
    monkeypatch.setattr(phrases, "COMMON", 3)
    rows = [(lang, text, "x", 1) for lang, text, *_ in made_up_docs()] + [("xx", "alpha alpha alpha beta " * 20_000, "x", 1)]
    found = collocations(spark.createDataFrame(rows, DOCS), 4)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, 10)


def test_best_of_each_language_and_empty_table(spark):
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    assert {r["lang"]: r["count"] for r in collocations(docs, k=4).groupBy("lang").count().collect()} == {"xx": 4, "yy": 4, "und": 4, "ww": 1}
    assert collocations(docs.limit(0)).count() == 0
