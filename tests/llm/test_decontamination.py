"""Passages of test items against a search word by word, over texts made up for the tests."""

import hashlib
import random
import re

from flowstats.llm.decontamination import contamination, without_passages


def _words(text):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return [w for w in re.split("[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower) if w]


def _one_off(found, passage):
    if len(found) == len(passage):
        return sum(a != b for a, b in zip(found, passage)) == 1
    long, short = (found, passage) if len(found) > len(passage) else (passage, found)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _report(text, items, window=10):
    words, hit, near, found = _words(text), set(), set(), set()
    exact = set()
    for item, body in items:
        body = _words(body)
        for at in range(max(1, len(body) - window + 1)) if body else ():
            passage = body[at: at + window]
            n = len(passage)
            for start in range(len(words)):
                if words[start: start + n] == passage:
                    hit.update(range(start, start + n))
                    found.add(item)
                    exact.add(tuple(passage))
                for m in (n - 1, n, n + 1):
                    if n >= 4 and start + m <= len(words) and _one_off(words[start: start + m], passage):
                        near.add(tuple(passage))
    ids = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(words), len(hit), len(found), ids, bool(hit), len(near - exact)


def test_contamination_equals_a_search_word_by_word(spark, table):
    draw = random.Random(2)
    plain = [" ".join(draw.choices("abcdefghijklmnop", k=40)) for _ in range(30)]
    items = [(i, " ".join(draw.choices("abcdefghijklmnop", k=n))) for i, n in enumerate([30, 14, 10, 7, 5, 4, 3, 2, 1])]
    items += [(20, None), (21, ""), (22, "é ß"), (22, "é ß"), (None, "x1 x2")]
    texts = plain[:]
    for _, item in items[:4]:
        words = item.split()
        for i in range(1, len(words) - 1, 3):
            for changed in (words[:i] + ["new"] + words[i:], words[:i] + ["new"] + words[i + 1:],
                            words[:i] + words[i + 1:], words):
                texts.append(" ".join(plain[i].split()[:5] + changed + plain[i].split()[5:9]))
    texts += [None, "", "é ß, é. ß", "x1, X2", texts[-1], texts[-1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, text_key int")
    rows = {r.doc_id: tuple(r)[1:] for r in contamination(docs, table(items, "item_id int, text string")).collect()}
    listed = [(i, t) for i, t in items if i is not None]
    for i, text in enumerate(texts):
        if text != "x1, X2":
            assert rows[i] == _report(text, listed), text
    assert sum(r[-1] > 0 for r in rows.values()) > 30
    left = without_passages(docs, table([items[0]], "item_id int, text string"))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(texts) if not _report(t, [items[0]])[1]}
