"""Personal data against the plain patterns, and disguises mapped back to the source.

All names, numbers and addresses here are made up for the tests.
"""

import hashlib
import random
import re
import time

from ledgerflow.llm import personal_data as pd_


def by_patterns(text):
    """The patterns as written, without any shortcut."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and pd_.passes_luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def test_plain_spans_equal_patterns():
    random.seed(4)
    for _ in range(20_000):
        text = "".join(random.choices(["a", "@", ".", "-", " ", "+", "1", "25", "4111111111111111", "(", "é", "x.y", "@b.c", "1.2.3.4"], k=random.randint(1, 25)))
        assert pd_.plain_spans(text) == by_patterns(text), text


def test_luhn():
    assert pd_.passes_luhn("4111111111111111") and not pd_.passes_luhn("4111111111111112")


def shown(text):
    return [(kind, text[a:b], plain) for kind, a, b, plain in pd_.find(text)]


def test_disguises_map_back():
    assert shown("é mail jane.doe [at] example [dot] com now") == [("email", "jane.doe [at] example [dot] com", False)]
    assert shown("write to jane at example dot co dot uk") == [("email", "jane at example dot co dot uk", False)]
    assert shown("jаne@exаmple.com") == [("email", "ne@ex", True)] or shown("jаne@exаmple.com")[-1][1] == "jаne@exаmple.com"
    assert shown("plus one five five five one two three four five six seven, call") == [
        ("phone", "plus one five five five one two three four five six seven", False)]
    assert shown("card ４１１１ 1111 1111 1111.") == [("card", "４１１１ 1111 1111 1111", False)]
    assert shown("ip 10.0.0.1 and ja​ne@example.com") == [
        ("email", "ja​ne@example.com", False), ("email", "ne@example.com", True), ("ip", "10.0.0.1", True)]


def test_disguised_parts_beside_plain_ones_are_found():
    assert shown("to jаne@example.com") == [("email", "jаne@example.com", False), ("email", "ne@example.com", True)]
    assert ("phone", "+49 151 2345 six seven eight", False) in shown("call +49 151 2345 six seven eight")
    assert pd_._redact("to jаne@example.com or +49 151 2345 six seven eight.") == "to [email] or [phone]."
    assert shown("Contact—jane@example.com") == [("email", "jane@example.com", True)]


def test_every_disguise_is_noticed_without_another_sign():
    assert shown("carte 4111\u00a01111\u00a01111\u00a01111") == [("card", "4111\u00a01111\u00a01111\u00a01111", False)]
    for number in ("+49\u00a030\u00a01234567", "plus 49 30 1234567", "+49 30 five five 12345"):
        assert ("phone", number, False) in shown(f"call {number}"), number


def test_spelled_at_and_dot():
    for ending in ("nl", "it", "ca", "be", "mx", "pl", "com"):
        assert shown(f"ask jane at example dot {ending}, please") == [("email", f"jane at example dot {ending}", False)]
    assert shown("mail jane.doe at example.com.") == [("email", "jane.doe at example.com", False)]
    assert shown("host 192 dot 168 dot 1 dot 20") == [("ip", "192 dot 168 dot 1 dot 20", False)]
    for text in ("It is available at example.com.", "Look at the dot in the middle", "Read more at example.com/jane", "version 3 dot 5"):
        assert pd_.find(text) == [], text


def test_clean_text_stays_clean():
    for text in ("We met at the dot on the map.", "one two three four", "Он был дома в 1999 году.", "(at) noon", "10 – 20 – 30", "", "at dot"):
        assert pd_.find(text) == [], text


def test_redaction_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.cd x", "c"), (2, None, None), (3, "", ""), (3, "1" * 100_000, "")], "doc_id long, text string, spans string")
    assert sorted((r.doc_id, (r.text or "")[:9]) for r in pd_.redacted(docs).collect()) == [(1, "[email] x"), (2, ""), (3, ""), (3, "111111111")]


def test_job(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for r in pd_.document_personal_data(spark, sf001).collect():
        base = by_patterns(texts[r.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in base) for kind in pd_.KINDS]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_extreme_texts():
    """Very long numbers and runs of white space, made up for the test."""
    begin = time.monotonic()
    assert [s[:3] for s in pd_.find("0" * 5000 + "1.2.3.4 9" + "9" * 5000 + ".1.1.1")] == [("ip", 0, 5007)]
    for run in (" ", "\u00a0", "\n", "x dot ", "at a.", "( ", "one ", "1 "):
        pd_.find("[at] " + run * 50_000 + "plus")
    assert time.monotonic() - begin < 60
    assert [s[:3] for s in pd_.find("jane" + " " * 30_000 + "[at] example [dot] com")] == [("email", 0, 30_026)]
