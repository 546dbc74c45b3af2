"""Personal data against plain regular expressions, and disguised identifiers. All identifiers are made up for the test."""

import hashlib
import random
import re

from holdfast.llm import personal_data as pd_

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plainly(text):
    spans = []
    for k, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            spans.append((m.start(), k, m.end()))
    return sorted(spans)


def test_plain_identifiers_match_the_patterns():
    rnd = random.Random(5)
    parts = ["@", ".", "a", "b-c", " ", "+", "-", "1", "22", "255", "256", "4242424242424242", "4242 4242 4242 4242", "(030)", "é",
             "x@y.z", "10.0.0.1", "+49 30 1234567", "0001", "%", "@@"]
    for _ in range(6000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25)))
        assert pd_.detect(text) == plainly(text), text


def found(text):
    known = pd_.detect(text)
    return [(pd_.KINDS[k], text[a:b]) for a, k, b in pd_.detect_disguised(text, known)]


def test_disguises_map_back_to_the_source():
    assert found("write to jane [at] mail [dot] org today") == [("email", "jane [at] mail [dot] org")]
    assert found("write to jane at mail dot org today") == [("email", "jane at mail dot org")]
    assert found("jаne@mail.org, with a Cyrillic letter") == [("email", "jаne@mail.org")]  # its plain part is found too
    assert found("jane@mail.org, with a Cyrillic а elsewhere") == []
    assert found("ｊane＠mail．org") == [("email", "ｊane＠mail．org")]
    spelled = "plus four nine three zero one two three four five six seven"
    assert found(f"call {spelled} now") == [("phone", spelled)]
    assert found("We met at noon. A dot at the end; one two three.") == []
    assert found("1 2 3 4 5 6 7 8 9 10 11 12 13 14") == []


def test_few_spelled_digits_are_enough():
    for number in ("plus one 415 555 2671", "+1 four one five 555 2671", "+one (415) 555 2671", "plus 1 415 555 2671"):
        assert found(f"call {number} now") == [("phone", number)]
    for address in ("one nine two dot one six eight dot zero dot one", "10.0.zero.1", "10 dot 0 dot 0 dot 1"):
        assert found(f"ping {address} now") == [("ip", address)]
    assert found("4242 4242 4242 424 two") == [("card", "4242 4242 4242 424 two")]
    for plain in ("Call +1 415 555 2671. One of us answers.", "Ping 10.0.0.1 one time, or one 10.0.0.1 host.", "Ask one two@mail.org now."):
        assert found(plain) == []


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, " " * 300_000 + "[at]", "1" * 300_000, "+" * 100_000, "1." * 100_000, "@" * 100_000, "one " * 50_000, "1 " * 100_000 + "one 1", "1" + " " * 300_000 + "one 1"):
        pd_.detect_disguised(text, pd_.detect(text))


def test_table(spark):
    text = "é jane@mail.org 10.0.0.1"
    rows = [(1, text, "k"), (1, text, "k"), (2, None, "k"), (None, "", "k")]
    out = pd_.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(out) == 4
    first = next(r for r in out if r.doc_id == 1)
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 0, 0)
    assert first.spans == "email:2:15,ip:16:24" and first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert {r.spans for r in out if r.doc_id != 1} == {""}
    assert pd_.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
