"""Personal data against regular expressions, on made-up texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ticklake.llm import personal_data
from ticklake.llm.texts import parts

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def by_patterns(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(kind, m.group())]


def card(rng):
    """A made-up number with a right check digit."""
    head = "".join(map(str, rng.integers(0, 10, 15)))
    return next(head + d for d in "0123456789" if luhn(head + d))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones of the characters that matter, and prose with made-up personal data."""
    rng = np.random.default_rng(3)
    odd = ["".join(rng.choice(list("0123459.-+@ ()a_é\n"), rng.integers(0, 80))) for _ in range(3000)]
    digits = ["".join(rng.choice(list("0123456789 -"), rng.integers(10, 30))) for _ in range(500)]
    prose = []
    for i in range(600):
        words = ["".join(rng.choice(list("abcdeuot"), rng.integers(2, 8))) for _ in range(40)]
        words[9] = [f"{words[3]}.{i}@mail{i % 7}.example.com", f"+1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)}",
                    ".".join(map(str, rng.integers(1, 256, 4))), card(rng), str(rng.integers(10**15, 10**16)), "1999"][i % 6]
        prose.append(" ".join(words))
    return [None, "", "@", "+", "a@b.c@d.e", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9", "1" * 5000 + ".1.1.1", *odd, *digits, *prose]


def test_full_forms_equal_the_regular_expressions(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["pattern"]]
           for r in personal_data.find_personal_data(docs, personal_data.Field.empty()).collect()}
    assert got == {i: by_patterns(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 500


def test_short_mentions_count_where_the_full_form_stands(texts):
    field = personal_data.learn_field([t for t in texts[-600:]])
    phone, mail = "+1 (212) 555-0199", "jo.k7@mail.example.com"
    cases = [f"call {phone} or write , then 212-555-0199 again", "no full form here , 212-555-0199 again", f"write to {mail} , says @jo.k7 today",
             "says @jo.k7 today", "in 1999 there were 12 of 3.5 kg"]
    _, data, offsets = next(parts(pa.array(cases)))
    kind, start, end, pattern = personal_data.mentions(data, offsets, field)
    text = np.searchsorted(offsets, start, "right") - 1
    more = {(int(t), personal_data.KINDS[k], cases[t][a - offsets[t]:b - offsets[t]]) for t, k, a, b, p in zip(text, kind, start, end, pattern, strict=True) if not p}
    assert more == {(0, "phone", "212-555-0199"), (2, "email", "jo.k7")}


def test_a_sample_without_personal_data_finds_nothing_more(spark):
    docs = spark.createDataFrame([(1, "no 12 here"), (None, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.sampled_field(docs)).collect()
    assert [r["spans"] for r in found] == [[], []]
    assert personal_data.find_personal_data(docs.limit(0), personal_data.sampled_field(docs.limit(0))).count() == 0
