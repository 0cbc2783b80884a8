"""Near-duplicates, ranked search and spelling variants against brute force on small rows made up here."""

import collections
import math
import random
import re

import numpy as np
import pytest

from reelrank.llm import lexical, minhash, spelling
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_documents import groups

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def edited_texts():
    """Families of copies with one to many replaced words, and the odd texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for family in range(4):
        base = [draw.choice(words) for _ in range(90)]
        for copy in range(40):
            text = list(base)
            for _ in range(copy // 4):
                text[draw.randrange(90)] = draw.choice(words)
            texts.append(" ".join(text).upper() if copy % 5 == 0 else " ".join(text))
    return texts


def word_shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, edited_texts):
    sets = [word_shingles(t) for t in edited_texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(links, range(len(sets)))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(edited_texts)], "doc_id long, text string, id string, n_shingles int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)}
    assert len(links) > 200


def test_near_duplicates_of_repeated_and_no_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicate_groups(docs).collect()) == [(1, 1, True), (1, 1, True), (2, 2, True)]
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_index_meets_all_signatures_within_the_threshold(spark):
    draw = np.random.default_rng(2)
    values = draw.integers(0, 2**16, (60, minhash.VALUES)).astype("<u2")
    for row in range(30):
        values[row + 30] = values[row]
        values[row + 30, draw.choice(minhash.VALUES, row % 20, replace=False)] ^= 1
    pair = [(i, values[i].view("<i8").tolist(), values[i + 30].view("<i8").tolist()) for i in range(30)]
    frame = spark.createDataFrame(pair, "i long, a array<long>, b array<long>")
    rows = frame.select("i", minhash.differing_values(frame["a"], frame["b"]).alias("n"), minhash.index_keys(frame["a"]).alias("x"), minhash.index_keys(frame["b"]).alias("y")).collect()
    assert all(r.n == r.i % 20 for r in rows)
    assert all(set(r.x) & set(r.y) for r in rows if r.n <= minhash.MOST_DIFFERENT)


def ranked(documents, items, k):
    """Best documents of every item by the formula, in plain Python."""
    def terms(text):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (text or "").translate(UPPER_TO_LOWER))

    counts = {d: c for d, t in documents if (c := collections.Counter(terms(t)))}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = collections.Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -minus) for rank, (minus, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranked_search_equals_brute_force(spark, edited_texts, monkeypatch):
    documents = list(enumerate(edited_texts))
    items = [(1, "w1 W2 w3, w3"), (2, None), (3, ""), (4, "日本語 long same text"), (5, edited_texts[60]), (6, "unknown"), (7, "W1 w2 w3 w3")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in documents], "doc_id long, text string, score int")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")

    def found(k):
        return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in lexical.rank_documents(docs, queries, k).collect())

    assert found(10) == ranked(documents, items, 10)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 200)
    assert found(3) == ranked(documents, items, 3)
    assert lexical.rank_documents(docs.limit(0), queries).count() == lexical.rank_documents(docs, queries.limit(0)).count() == 0


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(1)
    letters = "abé"
    words = collections.Counter("".join(draw.choice(letters) for _ in range(draw.randint(5, 8))) for _ in range(4000))
    text = " ".join(w.upper().replace("É", "é") if i % 2 else w for i, w in enumerate(words.elements()))
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("abc 1234567 ... abcde×fg", 4)], "text string, n int")
    counts = words + collections.Counter(["abcde×fg"])
    counts = {w: n for w, n in counts.items() if n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    links = {w: [o for o in counts if o != w and near(w, o)] for w in counts}
    forms = {w: best for w, others in links.items() if others and counts[best := min(others, key=lambda o: (-counts[o], o))] >= 2 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variant_groups(spelling.word_counts(docs)).collect()}
    assert found == {w: (forms.get(w), root(w), n, len(links[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}
    assert len(forms) > 20
    assert spelling.variant_groups(spelling.word_counts(docs.limit(0))).count() == 0
