"""Spelling variants among made-up words, compared with a search through all single edits."""

import random
import re
from collections import Counter

import pytest

from nimbus.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int"


def brute_force(rows):
    """form, root, n, n_near and form_n of each word, from its counts alone."""
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[spelling.noisy(re.sub("[A-Z]", lambda m: m[0].lower(), run), spelling.zlib.crc32(f"{doc_id}:".encode()))] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def cuts(w):
        return {(i, w[:i] + w[i + 1 :]) for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and short in {c for _, c in cuts(long)}

    of = {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if v != w and near(v, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        of[w] = (form, n, len(others), counts.get(form))

    def root(w):
        return root(of[w][0]) if of[w][0] else w

    return {w: (form, root(w), n, near_n, form_n) for w, (form, n, near_n, form_n) in of.items()}


@pytest.mark.parametrize("crowd", [spelling.CROWD, 10])
def test_variants_equal_brute_force(spark, monkeypatch, crowd):
    # A crowd of 10 words deals out most keys over several tasks.
    monkeypatch.setattr(spelling, "CROWD", crowd)
    draw = random.Random(3)
    pool = ["".join(draw.choice("abÉé") for _ in range(draw.randrange(4, 9))) for _ in range(150)]
    texts = [" ".join(draw.choice(pool[: draw.randrange(1, 150)]) for _ in range(60)) for _ in range(40)]
    rows = [(i, t, "w", 1) for i, t in enumerate([*texts, None, "", "7 ?!", "Z" * 3000 + " " + "z" * 3001 + " " + "z" * 3000, *["z" * 3001 + "-" + "Z" * 3000] * 3])]
    rows += [rows[0], (None, texts[1], "w", 1)]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows) and len(found) > 50


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 4)
    text = "some words, and longerwords  x" * 3
    assert [w for runs in spelling._runs(text) for w in runs] == spelling.LETTERS.findall(text)


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
