"""Personal data is found as plain patterns find it, and so are the terms that reveal it.

All names, addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re

from tidepool.llm import personal_data

SCHEMA = "doc_id bigint, text string, kind string, n_chars bigint"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_places(text):
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if fits[kind](m.group())]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)


def check(spark, texts):
    for r in personal_data.report(frame(spark, texts)).collect():
        places = plain_places(texts[r.doc_id])
        base = [p for p in r.spans.split(",") if p and not p.startswith("term:")]
        assert base == places, texts[r.doc_id][:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(p.startswith(k + ":") for p in places) for k in PLAIN]
        assert r.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()


def test_values_equal_plain_patterns(spark):
    rng = random.Random(11)
    bits = ["a", "b.c", "@", ".", "_", "+", "-", "%", " ", "\U0001f600", "é", "1", "42", "255", "256", "007", "(", ")", "\n", "x@y.z", "10.0.0.1", "+1 (234) 555-0142", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(600)]
    texts += [None, "", "a@b.c_d@e.f", "aa@bb@cc.dd", "+1 234 567 8901@x.com", "1.2.3.4.5.6.7.8"]
    check(spark, texts)


def test_very_long_texts(spark):
    check(spark, ["a" * 9_000, "1" * 9_000, "a@" + "b." * 50_000, "7.7 " * 30_000, "é 10.0.0.1 x@y.z " * 3_000, "1 " * 50_000])
    # Runs so long that the plain patterns would take minutes.
    found = personal_data.report(frame(spark, ["a" * 300_000, "1" * 300_000 + "@x.y"])).collect()
    assert sorted(r.spans for r in found) == ["", "email:0:300004"]


def known_texts():
    rng = random.Random(2)
    filler = ["the", "of", "river", "stone", "walks", "under", "green", "light", "often", "sings", "tall", "quiet"]
    some = lambda k: " ".join(rng.choices(filler, k=k))
    texts = [f"{some(12)} Quillon writes from q.m@example.com {some(12)}" for _ in range(9)]
    texts += [f"{some(20)} quillon {some(3)}"]  # an address left out, the name left in
    texts += [f"{some(12)} brook +1 (234) 555-0142 {some(12)}" for _ in range(6)] + [f"brook {some(9)}" for _ in range(4)]
    # A unique word beside a value in one text and its near copies says nothing about other texts.
    copied = f"{some(9)} zanzib 10.0.0.1 {some(9)}"
    return texts + [copied] * 20 + [copied + f" more{i}" for i in range(5)] + [some(30) for _ in range(40)]


def test_terms_that_reveal_a_value_are_found_everywhere(spark):
    texts = known_texts()
    found = {r.term: r for r in personal_data.revealing_terms(frame(spark, texts)).collect()}
    assert {"quillon", "brook"} <= set(found) and "zanzib" not in found and "river" not in found
    assert found["quillon"].replacement == "" and found["brook"].replacement == "[person]"
    rows = {r.doc_id: r.spans for r in personal_data.report(frame(spark, texts)).collect()}
    start = texts[9].index("quillon")
    assert rows[9] == f"term:{start}:{start + 7}"
    assert all(not rows[i] for i in range(len(texts) - 40, len(texts)))


def test_sanitised_texts(spark):
    texts = known_texts() + ["é+1 234 567 8901@x.com!", None, ""]
    out = {r.doc_id: r for r in personal_data.sanitised(frame(spark, texts)).collect()}
    assert len(out) == len(texts) and out[0].kind == "x"
    assert "uillon" not in out[0].text + out[9].text and "[email]" in out[0].text and out[0].n_chars == len(out[0].text)
    assert "[person] [phone]" in out[10].text and out[16].text.startswith("[person] ")
    last = len(texts) - 3
    assert out[last].text == "é[phone][email]!" and out[last + 1].text is None and out[last + 2].text == ""
    assert out[last - 1].text == texts[last - 1] and out[last - 1].n_chars == 7


def test_no_documents(spark):
    assert personal_data.report(frame(spark, [])).collect() == []
    assert personal_data.sanitised(frame(spark, [])).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "x@y.z", "x", 1), (None, None, "x", 1), (5, "+1 234 567 8901", "x", 1), (5, "+1 234 567 8901", "x", 1)]
    found = personal_data.report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.spans for r in found) == ["", "email:0:5", "phone:0:15", "phone:0:15"]
