"""All personal data and credentials here are made up for the tests."""

import datetime as dt
import re

from nimbus.llm import pii, secret_scan


def test_dates_and_phone_numbers_keep_their_form(spark):
    forms = {"%Y-%m-%d": r"\d{4}-\d\d-\d\d", "%d.%m.%Y": r"\d\d\.\d\d\.\d{4}", "%m/%d/%Y": r"\d\d/\d\d/\d{4}"}
    day = dt.date(1999, 12, 31)
    phones = {"555-123-4567": r"\d{3}-\d{3}-\d{4}", "212.555.0188": r"\d{3}\.\d{3}\.\d{4}", "030 1234567": r"0\d\d \d{7}"}
    unchanged = ["31.02.1999", "99/99/1999", "555-123-4567-89", "1.2.3"]
    texts = [f"on {day:{f}}, then" for f in forms] + [f"call {p}." for p in phones] + unchanged
    found = [r.text for r in pii.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    days = {dt.datetime.strptime(text[3:13], form).date() for text, form in zip(found, forms)}
    assert len(days) == 1 and days != {day}
    for text, (old, form) in zip(found[3:], phones.items()):
        assert re.fullmatch(f"call {form}\\.", text) and old not in text
    assert found[6:] == unchanged


def test_social_security_numbers_stay_valid_and_apart(spark):
    numbers = [f"{a:03}-{g:02}-{s:04}" for a in (1, 2, 665, 667, 668, 899) for g in (1, 50, 99) for s in range(1, 9999, 333)]
    rows = spark.createDataFrame(list(enumerate(numbers)), "doc_id int, text string")
    found = [r.text for r in pii.pseudonymised(rows, "key").collect()]
    assert len(set(found)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in found)


def test_any_number_of_secret_rules(spark):
    rules = tuple(secret_scan.Rule(f"kind{i}", rf"key{i:03}_[a-z]{{4}}") for i in range(70))
    texts = [f"a key{i:03}_abcd b key{(i + 31) % 70:03}_wxyz" for i in range(70)] + ["none", None]
    found = secret_scan.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), rules).collect()
    assert {r.doc_id: {s["kind"] for s in r.found} for r in found} == {
        i: {f"kind{i}", f"kind{(i + 31) % 70}"} if i < 70 else set() for i in range(72)
    }
