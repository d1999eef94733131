import math
import re

from starloom.llm.licenses import NOTICES, PHRASES, quoted_notices, scan_licenses

DOCS = "doc_id bigint, text string, label string, p string"
MIT = next(text for text, label in NOTICES.items() if label == "mit")


def made_up_docs():
    """Notices quoted, reworded, cut and buried in invented prose, with odd and repeated rows."""
    prose = " ".join(f"word{i % 97} and the of in" for i in range(3000))
    words = MIT.split()
    texts = ["Released Under the MIT license, under the MIT License", "Apache License, Version 2.0", None, "", " . ", "cc-by-nc/cc by nc",
             "under the éMIT license", "This work is licensed under the GNU General Public License, version 3.",
             f"{prose} {MIT} {prose}", " ".join(words[:len(words) // 2]), " ".join(w for i, w in enumerate(words) if i % 9), prose]
    return [(i, t, "x", "x") for i, t in enumerate(texts)] + [(0, texts[0], "x", "x"), (None, texts[7], "x", "x")]


def quoted_by_comparing_all(text, share):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    found = {}
    for notice, label in NOTICES.items():
        wanted = re.findall("[a-z0-9]+", notice.lower())
        length = 1 << math.ceil(math.log2(2 * len(wanted)))
        for at in range(0, max(len(words) - length // 2, 1), length // 2):
            both = len(set(words[at:at + length]) & set(wanted)) / len(set(wanted))
            if both >= share:
                found[label] = max(both, found.get(label, 0))
    return found


def test_notices_equal_those_of_comparing_all(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, DOCS).select("doc_id", "text")
    for share in (0.5, 0.8):
        found = {}
        for r in quoted_notices(docs, share=share).collect():
            key = (r["doc_id"], r["label"])
            found[key] = max(r["containment"], found.get(key, 0))
        assert found == {(i, label): c for i, text, *_ in rows for label, c in quoted_by_comparing_all(text, share).items()}


def test_licenses_of_each_row(spark):
    found = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(made_up_docs(), DOCS)).collect()}
    assert found[0] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert found[1] == (5, 1, 0, 0, "apache-2", "apache-2", 1.0)
    assert found[2] == found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5] == (6, 2, 0, 3, "cc-by-nc", "cc-by-nc", 1.0)
    assert found[6] == (4, 0, None, None, "", "", 0.0)
    assert found[7][4:] == found[None][4:] == ("", "gnu-gpl", 1.0)
    assert found[8][4:] == ("", "mit", 1.0) and found[9][5] == "" and found[10][5] == "mit" and found[11][5] == ""
    assert scan_licenses(spark.createDataFrame(made_up_docs(), DOCS)).count() == len(made_up_docs())
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
    assert set(PHRASES.values()) == {"mit", "apache-2", "cc-by-nc"}
