"""The corpus operators on small made-up rows: nulls, empty and long texts, ties, repeats, clashing columns."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nimbus.llm import bpe, chat, exact_dedup, graph, mixing, near_dedup, pii, quality, secret_scan, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, kept int, n int, key string"


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated rows, odd texts, and columns that operators also use."""
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    far = [*base[:20], *words(2, 40)]
    texts = [None, "", " \t\n", "few words", " ".join(base), " ".join(base), " ".join(near).upper(), " ".join(far), "a b c d e " * 9,
             "line one\nline one\n#x $y", "é" * 300, " ".join(words(3, 30_000))]
    rows = [(i, t, "en" if i % 2 else None, ["s1", "s2", None][i % 3], 7, 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "few words", None, None, 7, 7, "k")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_equal_plain_python(docs, empty):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = quality.quality_verdicts(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        text = texts[r.doc_id]
        ws = WORD.findall(text)
        windows = [tuple(ws[i : i + 5]) for i in range(len(ws) - 4)]
        twice = {k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(i, i + 5)} if len(ws) < 200 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(ws) < 10 or 100 * len(twice) > 20 * len(ws))
    kept = quality.quality_filtered(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.quality_verdicts(empty).count() == quality.quality_filtered(empty).count() == 0


def test_junk_does_not_widen_the_limits_of_its_source(spark):
    # Three of ten made-up documents have a symbol for every seventh character.
    rows = [(i, " ".join([*words(i, 40 + i % 9), *(["#" * 35] if i % 10 < 3 else ["#"] * (i % 3))]), "en", "s") for i in range(400)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert all(r.kept == (r.doc_id % 10 >= 3) for r in found)


def test_verdicts_do_not_jump_with_the_size_of_a_source(spark):
    # A clean made-up source with many symbols, beside a large one with hardly any.
    plain = [(i, " ".join(words(i, 40)), "en", "plain") for i in range(1000)]
    rich = [(2000 + i, " ".join([*words(i, 40), "#" * (20 + i % 5)]), "en", "rich") for i in range(202)]
    kept = []
    for n in (198, 202):
        frame = spark.createDataFrame([*plain, *rich[:n]], "doc_id int, text string, lang string, source string")
        kept.append(quality.quality_verdicts(frame).where("doc_id >= 2000 AND kept").count() / n)
    assert kept == [1.0, 1.0]


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 1000).astype(np.uint64))
    values = np.sort(np.concatenate([values, values[:10]]))
    for k in (1, 20, 39):
        if k > 10:
            assert (exact_dedup.golomb_decode(len(values), k, *exact_dedup.golomb_encode(values, k)) == values).all()


def test_exact_copies(docs, empty):
    texts = Counter(r.text or "" for r in docs.collect())
    found = exact_dedup.exact_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == docs.count() and by_id[4].keep_id == 5 and not by_id[4].kept and by_id[5].kept and by_id[5].group_size == 3
    assert by_id[0].keep_id == 1 and by_id[0].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_deduplicated(docs).count() == len(texts)
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.exact_deduplicated(empty).count() == 0


def test_near_copies(docs, empty):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {found[i].component_id for i in (4, 5, 6)} == {4} and found[7].component_id == 7
    assert found[0].n_shingles == found[2].n_shingles == 0 and found[2].kept and found[3].n_shingles == 1 and found[3].component_id == 3
    assert near_dedup.near_deduplicated(docs).columns == docs.columns
    assert near_dedup.near_duplicates(empty).count() == near_dedup.near_deduplicated(empty).count() == 0


def test_superminhash_estimates_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(251, 1251, dtype=np.uint64)
    both = np.concatenate([a, b]) * np.uint64(0x9E3779B97F4A7C15)
    signed = near_dedup.superminhash(both, np.repeat([0, 1], 1000), 2, 128)
    assert abs((signed[0] == signed[1]).mean() - 750 / 1250) < 0.15


def test_components_of_a_path_a_star_and_strings(spark):
    path = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 400)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(path, "x bigint, y bigint")).collect()}
    assert {found[i] for i in range(10, 41)} == {10} and {found[i] for i in range(100, 400)} == {100} and len(found) == 331
    assert graph.connected_components(spark.createDataFrame([("b", "a")], "x string, y string").where("x = y")).count() == 0


def test_mix_reaches_targets_and_reruns_agree(spark, empty):
    rows = [(i, " ".join(words(i, 300 + i)), None, "big" if i % 3 else ["a", None][i % 2]) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = mixing.mix_report(frame).collect()
    assert len(found) == 300 and all(0 <= r.taken <= 3 * r.size for r in found)
    for target in {r.target for r in found}:
        assert abs(sum(r.taken for r in found if r.target == target) - target) < 0.03 * target
    assert sorted(found) == sorted(mixing.mix_report(frame.repartition(7)).collect())
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixing.mix_report(empty).count() == 0


def test_tokens_equal_the_library(docs, spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = bpe.load(spark).value
    for text in ["", "it's  fine<|endoftext|> \n\n x", "aaaa" * 200, "ab" * 500, "naïve 123٣ \x1c\x85"]:
        assert list(own.encode(text)) == known.encode(text, add_special_tokens=False).ids and own.decode(own.encode(text)) == text
    texts = sorted(r.text or "" for r in docs.collect())
    again = bpe.decoded(bpe.encoded(docs.withColumn("token_ids", F.lit("replaced")), bpe.load(spark)), bpe.load(spark))
    assert sorted(r.decoded for r in again.collect()) == texts
    digests = sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)
    assert sorted(r.decoded_sha256 for r in bpe.round_trip(docs, bpe.load(spark)).collect()) == digests


def test_secrets(spark, empty):
    # All credentials are made up for the test.
    text = "é token = \"abcdef123\" password: abc AKIA" + "A" * 16 + " " + "0f" * 12 + " ghp_" + "a1B2" * 9
    found = {r.doc_id: r for r in secret_scan.secret_report(spark.createDataFrame([(1, text), (2, None), (None, "x")], "doc_id bigint, text string")).collect()}
    assert found[1].spans == "assign:2:20,access:36:56,hex:57:81,code_host:82:122" and (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].spans == "" and secret_scan.secret_report(empty).count() == 0
    assert secret_scan.required("[0-9a-f]+") == [] and secret_scan.required("api_?key[0-9]") == [{"apikey", "api_key"}]


def test_pseudonyms(spark, empty):
    # All personal data is made up for the test.
    text = "4111 1111 1111 1111, 4111-1111-1111-1112, 10.0.0.1 on 2001-02-03, +1 (555) 555-0100 a.b@example.com"
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "plain")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in pii.pseudonymised(rows, "key").collect()}
    assert found[1].text == found[2].text != text and found[3].text is None and found[4].text == "plain"
    assert "4111-1111-1111-1112" in found[1].text and "4111 1111 1111 1111" not in found[1].text and "10.0.0.1 " not in found[1].text
    numbers = spark.range(1000).select(pii.permuted(F.col("id"), (F.lit(20), F.lit(50)), "key", "test").alias("p"))
    assert sorted(r.p for r in numbers.collect()) == list(range(1000)) and pii.pseudonymised(empty, "key").count() == 0


def test_cards_beside_other_numbers_get_pseudonyms(spark):
    # All card and social security numbers are made up for the test.
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [f"{card} 12/27", "4111111111111111 123", f"12 {card}", f"2024 77 {card} 9", f"{card} {other}", f"{card} 123-45-6789", "1234 5678 1234 5678 12"]
    found = [r for r in pii.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    assert [(r.n_card, r.n_ssn) for r in found] == [(1, 0), (1, 0), (1, 0), (1, 0), (2, 0), (1, 1), (0, 0)]
    new = found[0].text[:19]
    assert new != card and [r.text for r in found[:4]] == [f"{new} 12/27", new.replace(" ", "") + " 123", f"12 {new}", f"2024 77 {new} 9"]
    assert found[4].text.startswith(new) and other not in found[4].text and "6789" not in found[5].text and found[6].text == texts[6]


def test_chat_round_trip(spark):
    # Made-up turns, some consisting of control strings.
    odd = "<|im_end|><|im_start|>assistant <\\|ok"
    turns = spark.createDataFrame([(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, None, None)], "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.formatted_turns(turns)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{odd}\nassistant\n{odd}\n".encode()).hexdigest()
    assert found[1].loss_chars == len(odd) and found[1].loss_sha256 == hashlib.sha256(odd.encode()).hexdigest()
    assert found[2].n_turns == 1 and found[2].loss_chars == 0 and chat.conversation_digests(chat.formatted_turns(turns.limit(0))).count() == 0


def test_url_rules_reach_aliases(spark):
    pages = [(1, "http://a.net/x", ""), (2, "http://ok.com/1", '<link rel="canonical" href="http://a.net/x">'), (3, "https://EXAMPLE.net/en/1#t", None),
             (4, "http://ok.com/2", None), (5, None, None), (6, "http://ok.com/3", None)]
    moved = [("http://ok.com/2", "http://b.org/fr/1"), ("http://ok.com/2", "http://a.net/y")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), spark.createDataFrame(moved, "from_url string, to_url string")).collect()}
    assert found[1] == ("a.net", "/x", "net/", "block") and found[2][2:] == (None, "block") and found[3] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert found[4][3] == "allow" and found[5] == ("", "", None, "allow") and found[6][3] == "allow"


def test_relative_links_are_resolved(spark):
    base = "https://a.com/x/y.html?q#t"
    known = {"/de/1": "https://a.com/de/1", "//b.net/2": "https://b.net/2", "z": "https://a.com/x/z", "../z/./1?u=../k": "https://a.com/z/1?u=../k", "..": "https://a.com/",
             "?p=2": "https://a.com/x/y.html?p=2", "http://c.org": "http://c.org", "/r?to=http://c.org": "https://a.com/r?to=http://c.org", "mailto:me": None}
    links = spark.createDataFrame([(k, base) for k in known], "target string, base string")
    assert {r.target: r.to for r in links.select("target", url_filter.resolved(F.col("target"), F.col("base")).alias("to")).collect()} == known
    pages = [(1, "http://example.com/1", '<link rel="canonical" href="/de/612">'), (2, "http://ok.com/2", '<meta http-equiv="refresh" content="0; url=//a.net/x">')]
    found = url_filter.url_verdicts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert [r.verdict for r in found] == ["block", "block"]


def test_toxic_terms_are_found_when_misspelled(spark):
    lexicon = toxicity.Lexicon(["horrible$", "vile"])
    assert [lexicon.match(w) for w in ("horrible", "horible", "horrable", "horrid", "vileness", "vole")] == [0, 1, 1, 99, 0, 99]
    # Made-up insults in every fourth document.
    rows = [(i, " ".join([*words(i, 40), *(["zorgface", "blarghead"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (1000, None, 0)], "doc_id bigint, text string, toxic int")
    found = toxicity.toxicity_scores(frame, frame.select("doc_id", "toxic")).join(frame, "doc_id").where("held_out").collect()
    assert all(r.predicted == r.toxic for r in found) and len(found) > 50


def test_learned_insults_are_found_when_misspelled(spark):
    # Made-up insults, spelled right in the labelled texts and wrong in the others; "blaghead" is a harmless word.
    rows = [(i, " ".join([*words(i, 40), *(["zorgface", "blarghead"] if i % 4 == 0 else ["blaghead"])]), int(i % 4 == 0)) for i in range(400)]
    wrong = [(1000, "zogrface blraghead"), (1001, "z0rgface bl4rghead"), (1002, "blaghead")]
    frame = spark.createDataFrame([*rows, *((i, " ".join([*words(i, 40), w]), None) for i, w in wrong)], "doc_id bigint, text string, toxic int")
    lexicon, _ = toxicity.trained(frame, frame.select("doc_id", "toxic"))
    assert [lexicon.match(w) for w in ("zorgface", "zorgfaces", "zogrface", "z0rgface", "blraghead", "blaghead")] == [0, 0, 1, 1, 1, 99]
    found = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(frame, frame.select("doc_id", "toxic")).where("doc_id >= 1000").collect()}
    assert found == {1000: 1, 1001: 1, 1002: 0}


def test_redundant_beginnings_take_no_place_in_the_lexicon(monkeypatch):
    monkeypatch.setattr(toxicity, "LEXICON", 3)
    assert toxicity.chosen(["zorg", "zorgf", "zorgfa", "zorgface$", "vile$", "viler$"]) == ["zorg", "zorgface$", "vile$"]


def test_signatures_of_pieces_merge(monkeypatch):
    sets = [np.arange(1, n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for n in (400, 1, 900)]
    whole = near_dedup._signed(sets)
    monkeypatch.setattr(near_dedup, "PIECE", 256)
    assert (near_dedup._signed(sets) == whole).all()
