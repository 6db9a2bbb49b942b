"""Texts rearranged for filling in the middle, against a plain loop over characters."""

import hashlib
import re

import numpy as np
import pytest

from ticklake.llm.infilling import fill_in_middle, restored

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def plain_loop(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    lines = LINES.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (60, 20)])
def test_equals_a_plain_loop_and_is_restored(spark, rate, suffix_first):
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(["a", "é", "日本", "\n", "\r", " ", "<P", "S>", ">", "<"], rng.integers(0, 60))) for _ in range(500)]
    texts += [None, "", "\n", "one", "one\n", "with <M> inside\nand more", "line\n" * 300_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "a\nb\nc", "own"), (3, "a\nb\nc", "own")],
                                 "doc_id long, text string, output string")
    rows = restored(fill_in_middle(docs, rate=rate, suffix_first=suffix_first)).collect()
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(str, (tuple(r) for r in rows))) == sorted(
        str((i, *plain_loop(i, t, rate, suffix_first), t or "")) for i, t in given)
    assert restored(fill_in_middle(docs.limit(0))).count() == 0
