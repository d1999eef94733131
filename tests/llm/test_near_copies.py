import re

import numpy as np

from starloom.llm.components import components
from starloom.llm.near_copies import drop_near_copies, least_matches, near_copy_groups
from starloom.llm.shingles import shingle_set

DOCS = "doc_id bigint, text string, node string"


def made_up_texts():
    """Random words: families of edited copies, short, empty and null texts, and one very long word run."""
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    texts = []
    for size in (30, 80, 200):
        base = word(size)
        for edits in range(0, size // 6, 2):
            copy = list(base)
            for at in rng.integers(0, size, edits):
                copy[at] = word(1)[0]
            texts.append(" ".join(copy))
    texts += [" ".join(word(60_000)), "one", "One", "one two", "one\ttwo", "", None, " \n ", texts[0], texts[0].upper()]
    return texts


def expected_groups(texts, n_words):
    """Smallest index reachable over links of similarity 0.8, from the sets of all pairs."""
    sets = []
    for text in texts:
        low = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        span = min(n_words, len(words))
        sets.append({tuple(words[i:i + span]) for i in range(len(words) - span + 1)} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group, [len(s) for s in sets]


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    for n_words in (2, 5):
        rows = near_copy_groups(docs, n_words).collect()
        first = {}
        for r in sorted(rows):
            first.setdefault(r["group"], r["doc_id"])
        group, sizes = expected_groups(texts, n_words)
        got = {r["doc_id"]: r["doc_id"] if r["group"] is None else first[r["group"]] for r in rows}
        assert [got[i] for i in range(len(texts))] == group
        assert {r["doc_id"]: r["n_shingles"] for r in rows} == dict(enumerate(sizes))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (2, "A b c d e f", "y"), (2, "A b c d e f", "y"), (None, "a b c d e f", "z"),
            (4, "something else", None), (5, None, "n"), (5, None, "n"), (6, "", "e")]
    kept = drop_near_copies(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(
        map(str, [rows[1], rows[4], rows[5], rows[6], rows[7]]))
    assert drop_near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_pruning_bounds_and_pieces():
    assert 0 < least_matches(20, 0.8) < 16 and least_matches(160, 0.8) > 90
    text = " ".join(f"Word{i}" for i in range(500_000))
    assert len(shingle_set(text, 2)) == 499_999


def test_texts_are_shuffled_once_to_keep_one_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, "u v w x y z")], "doc_id bigint, text string")
    kept = drop_near_copies(docs)
    above_the_join = kept._jdf.queryExecution().executedPlan().toString().split("LeftSemi")[0]
    assert "Aggregate" in above_the_join and "Exchange" not in above_the_join
    assert sorted(r["text"] for r in kept.collect()) == ["a b c d e f", "u v w x y z"]
