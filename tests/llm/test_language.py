"""Language identification on made-up languages with different syllables."""

import random
import zlib

import numpy as np

from nimbus.llm import language

SCHEMA = "doc_id bigint, text string, lang string, score int"
SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["ßo", "kat", "im", "ner"], "cc": ["жа", "ми", "то"]}


def written(lang, n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))


def longest_phrases(text, sample):
    """How many phrases of ``sample`` a text needs, by trying every length."""
    count = at = 0
    while at < len(text):
        size = 0
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + max(size, 1), count + 1
    return count


def test_phrases_equal_a_plain_search():
    samples = tuple((name, written(name, 60, 1)) for name in SYLLABLES)
    parser = language.parser(samples)
    texts = [written("aa", 12, 2), written("bb", 9, 3), "kakato qq renmi", "xyz"]
    found = np.concatenate(list(parser.bits(language.pa.array(texts)))) / parser.weights
    expected = [[longest_phrases(t.encode(), s.encode()) for _, s in samples] for t in texts]
    assert found.round(9).tolist() == expected


def test_held_out_documents_get_their_language(spark):
    names = list(SYLLABLES)
    rows = [(i, written(names[i % 3], 5 + i % 40, i), names[i % 3], 1) for i in range(300)]
    odd = [(1000, None, "aa", 1), (1001, " 12 ?", "aa", 1), (1002, written("bb", 50_000, 7), None, 1), (None, "KATO mi", None, 1), rows[0]]
    found = language.languages(spark.createDataFrame([*rows, *odd], SCHEMA)).collect()
    known = {i: lang for i, _, lang, _ in rows} | {1000: "und", 1001: "und", 1002: "bb", None: "aa"}
    assert len(found) == 305 and all(r.lang_pred == known[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None, 1), (2, None, "aa", 1)], SCHEMA)
    assert [(r.lang_pred, r.score) for r in language.languages(frame).collect()] == [("und", 0.0)] * 2
    assert language.languages(frame.limit(0)).count() == 0
