"""Corpus operators against plain loops, on small rows with odd ones among them."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ticklake.llm import languages, lines, mixing, near_documents, near_vectors, passages, pieces, quality, sharding, texts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(5)
# made-up words
VOCABULARY = ["".join(RNG.choice(list("abcdefghijklmnoprstuvwäé"), RNG.integers(2, 10))) for _ in range(3000)]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


LONG, SHARED = prose(300), prose(30)
WORDS = LONG.split(" ")
TEXTS = [LONG, LONG, " ".join([*WORDS[:150], "changed", *WORDS[151:]]), None, "", " \n\t", "one two", "one two", "one two",
         f"{prose(40)}\n{SHARED}\n{prose(40)}", f"{prose(60)} {SHARED}", "x y z " * 60, "#$ %& " * 50, prose(4000), "日本語 テキスト  \n..", "12 34"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", None if i % 4 == 3 else "xx", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs):
    got = by_id(sharding.shard_documents(docs, [1.0, 1.0, 2.0]))
    for shard in range(3):
        slots = sorted(r["slot"] for r in got.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in got.values())
    assert all(got[i]["size"] == len((t or "").encode()) + 8 and got[i]["text_crc32"] == zlib.crc32((t or "").encode())
               for i, t in enumerate(TEXTS))


def test_shard_weights(spark):
    share = sharding.assign_shards(spark.range(6000), "id", [1.0, 3.0]).where("shard = 1").count() / 6000
    assert abs(share - 0.75) < 0.03


def test_mix_meets_its_targets(docs):
    got = by_id(mixing.mix_sources(docs, shards=3))
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    taken = {i: sum(p["n_words"] for p in r["pieces"]) for i, r in got.items()}
    assert {i: r["size"] for i, r in got.items()} == sizes
    assert all(taken[i] <= 2 * sizes[i] for i in sizes)
    for source in {r["source"] for r in got.values()}:
        own = [i for i, r in got.items() if r["source"] == source]
        assert abs(sum(taken[i] for i in own) - got[own[0]]["target"]) <= 1
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert all(copies[i] <= 2 for i in sizes)


def test_targets_share_the_excess():
    assert mixing.capped_targets([10, 100, 100], [3, 1, 2], 200, 2) == pytest.approx([20, 60, 120])
    assert mixing.capped_targets([0, 0], [1, 1], 0, 2) == [0, 0]


def test_split_quotas_are_exact():
    dealt = mixing.split_quotas([7, 0, 1000, 13], 5, 1)
    assert dealt.sum(axis=0).tolist() == [7, 0, 1000, 13] and dealt.min() >= 0
    assert np.ptp(dealt.sum(axis=1)) <= 3


def test_quality_counts_and_verdict(docs):
    got = by_id(quality.judge_documents(docs))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        seen = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert tuple(got[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(seen) - len(set(seen)), len(covered))
    assert got[0]["kept"] and not got[11]["kept"] and not got[12]["kept"] and not got[3]["kept"]


def test_languages(spark):
    a, b = VOCABULARY[:300], VOCABULARY[300:600]
    rows = [(i, " ".join(RNG.choice((a, b)[i % 2], 80)), "ab"[i % 2]) for i in range(60)]
    rows += [(100, None, "a"), (101, "12 %", "b"), (102, " ".join([*a[:90], *b[:20]]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(languages.identify_languages(docs, languages.learn_languages(docs, F.col("doc_id") % 3 != 0)))
    assert all(got[i]["lang_pred"] == "ab"[i % 2] for i in range(60))
    assert [got[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "a"]


def test_a_short_sample_leaves_the_other_languages_alone():
    groups = {name: VOCABULARY[300 * i:300 * i + 300] for i, name in enumerate("abc")}
    samples = {name: [" ".join(RNG.choice(words, 3000))] for name, words in groups.items()}
    texts = [(name, " ".join(RNG.choice(words, 60))) for name, words in groups.items() for _ in range(50)]
    for letters in (5, 40):
        model = languages.fit(samples | {"rare": [" ".join(VOCABULARY[2000:2020])[:letters]]}, 20_000)
        assert model.predict([text for _, text in texts])[0] == [name for name, _ in texts]


def test_automaton_has_all_substrings():
    codes = np.array([0, 1, 1, 0, 1, 0, 0, 1])
    table = languages.suffix_automaton(codes)
    own = {tuple(codes[i:j]) for i in range(8) for j in range(i + 1, 9)}
    for n in range(1, 6):
        for x in np.ndindex(*(2,) * n):
            state = 0
            for c in x:
                state = table[state, c] if state >= 0 else -1
            assert (state >= 0) == (x in own)


def test_near_documents(docs):
    got = by_id(near_documents.near_duplicates(docs))
    groups = {i: r["group_id"] for i, r in got.items()}
    assert {i: g for i, g in groups.items() if g != i} == {1: 0, 2: 0, 7: 6, 8: 6}
    assert all(r["kept"] == (r["group_id"] == i) for i, r in got.items())


def test_near_documents_in_a_group_without_a_centre(spark):
    # made-up chains: each text replaces a few more words of the one before, so that its ends are unlike
    rng, rows = np.random.default_rng(6), []
    for chain in range(4):
        words = rng.choice(VOCABULARY, 240).tolist()
        for step in range(60):
            words[(step * 7) % 240] = f"new{chain}-{step}"
            rows.append((1000 * chain + int(rng.permutation(1000)[0]), " ".join(words)))
    rows = list(dict(rows).items())
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split(" ")) for i, t in rows)}
    root = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in shingles:
            if root[a] != root[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = by_id(near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["group_id"] for i, r in got.items()} == root


def test_lines(spark):
    near = LONG.replace(WORDS[5], WORDS[5] + "x", 1)
    rows = [(2, f"A b!\n{near}\n--\nnew"), (1, f"a  B\n--\n{LONG}"), (3, None), (4, ""), (None, "a b"), (5, "a b\na b\nlast")]
    got = by_id(lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in got.items()} == {1: f"a  B\n--\n{LONG}", 2: "--\nnew", 3: None, 4: "", None: "a b", 5: "last"}


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    b = np.array(list(b))
    for i, c in enumerate(a, 1):
        step = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (b != c))])
        row = np.minimum.accumulate(step - np.arange(len(step))) + np.arange(len(step))
    return int(row[-1])


def test_edits_within_a_limit():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = ("".join(rng.choice(list("abé"), rng.integers(0, 90))) for _ in range(2))
        b = b if rng.random() < 0.3 else a[:20] + b[:9] + a[25:]
        distance = edit_distance(a, b)
        assert lines.within(a, b, distance) and not (distance and lines.within(a, b, distance - 1))


@pytest.mark.parametrize("n_lines", [0, 100, 400_000, 20_000_000])
def test_a_line_is_sent_to_few_tasks(n_lines):
    sets = lines.tables(n_lines)
    assert len(sets) <= 12
    common, own = len(sets[0][0]), len(sets[0][1][0])
    near = 1 - lines.EDGE
    assert 1 - (1 - near**common * (1 - (1 - near**own) ** len(sets[0][1]))) ** len(sets) > 0.94


def test_lines_with_other_runs_are_no_candidates():
    # four lines with one fingerprint; the sample of the last two has other runs
    marks = np.full((4, len(lines.MARKS)), 0x0102030405060708)
    marks[2, 2:], marks[3, 2:] = 0x1112131415161718, 0x2122232425262728
    same, row = np.zeros(4, np.int64), np.arange(4)
    left, right = lines.close_pairs(same, row, same + 200, marks, False)
    assert (left.tolist(), right.tolist()) == ([0], [1])
    # too few runs to tell
    assert len(lines.close_pairs(same, row, same + 20, marks, False)[0]) == 6


def test_near_lines_of_all_lengths_are_found(spark):
    # made-up lines of 5 to 30 words, each with a copy in which one word in ten, but at least one, is another
    rng, rows, near = np.random.default_rng(8), [], []
    for i in range(1500):
        words = rng.choice(VOCABULARY, 5 + i % 26)
        copy = words.copy()
        copy[rng.choice(len(words), max(1, len(words) // 10), replace=False)] = rng.choice(VOCABULARY)
        a, b = " ".join(words), " ".join(copy)
        rows += [(i, a), (10_000 + i, b)]
        if a != b and edit_distance(a, b) <= int(0.2 * max(len(a), len(b))):
            near.append(i)
    rows += [(20_000, "春の海はひねもすのたりのたりかなと言う人がいる"), (20_001, "春の海はひねもすのたりのたりかなと言う人もいる")]
    got = by_id(lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(near) > 1000 and got[20_001]["lines_removed"] == 1
    assert np.mean([got[10_000 + i]["lines_removed"] for i in near]) > 0.95
    assert not any(got[i]["lines_removed"] for i in range(1500))


def test_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.01]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [0.0, 1.0]),
            (8, [1.0, None]), (9, [1.0]), (10, [0.0, 5.0]), (11, [1.0, 0.0, 0.0]), (12, [1.0, 0.0, 0.1]), (13, [2.0]), (14, [0.0, 1.0, 0.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (0, 8), 9: (1, 9), 10: (1, 7),
                   11: (1, 11), 12: (1, 11), 13: (1, 9), 14: (0, 14)}


def test_tight_clusters_that_are_near_each_other_are_linked(spark):
    # two clusters of 30 vectors with a cosine of about 0.965 between them
    rng = np.random.default_rng(3)
    centres = np.eye(16)[0], np.array([0.965, np.sqrt(1 - 0.965**2), *[0] * 14])
    x = np.concatenate([c + rng.normal(0, 0.002, (30, 16)) for c in centres])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (unit @ unit.T).min() > 0.95
    got = near_vectors.near_vectors(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>"))
    assert {(r["n_links"], r["component_id"]) for r in got.collect()} == {(59, 0)}


def test_missing_links_of_small_groups_count(spark):
    # one group of 40 with all its links, and 10 pairs without theirs
    rows = [(i, np.eye(12)[0].tobytes(), 1, 0) for i in range(40)]
    rows += [(100 + i, np.eye(12)[1 + i // 2].tobytes(), 1, 100 + i) for i in range(20)]
    units = spark.createDataFrame(rows, "node long, unit binary, copies long, root long")
    links = spark.createDataFrame([(i, 39) for i in range(40)], "node long, links long")
    assert near_vectors.missing_share(units, links) == pytest.approx(1 / 3)


def without_shared_passages(rows):
    """Bytes, removed bytes, their runs and the rest's digest of each text, by a plain loop in order of ids."""
    first, want = {}, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            gone[k:k + 50] |= first.setdefault(data[k:k + 50], i) < i
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        want.append((i, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(want)


def test_passages(spark, docs):
    # made-up texts: passages of 40 to 90 bytes at all offsets, copies with changed bytes, one id with two texts
    rng = np.random.default_rng(4)
    shared = ["".join(rng.choice(list("abc déf"), n)) for n in range(40, 90, 3)]
    rows = [(100 + i, "".join(x for _ in range(6) for x in (prose(3)[:rng.integers(1, 30)], rng.choice(shared)))) for i in range(60)]
    rows += [(200 + i, LONG[:k] + "#" + LONG[k + 1:]) for i, k in enumerate(rng.integers(0, 1500, 20).tolist())]
    rows += [(300, "z" * 200), (301, "z" * 70 + shared[9]), (302, rows[0][1] + "end"), (302, "short"), *enumerate(TEXTS)]
    got = passages.drop_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.drop("kept").collect()) == without_shared_passages(rows)


def test_only_shared_passages_become_rows(spark):
    # made-up texts: two have a passage in common, the others nothing
    rows = [(i, prose(200), i) for i in range(20)] + [(20, f"{prose(50)} {SHARED}", 20), (21, f"{SHARED} {prose(50)}", 21)]
    got = passages._anchored(spark.createDataFrame(rows, "doc_id long, text string, tag long")).collect()
    assert {r["doc_id"] for r in got} == {20, 21}
    assert all(sum(r["n"] for r in got if r["doc_id"] == i) in range(len(SHARED.encode()) - 49, len(SHARED.encode()) - 45) for i in (20, 21))


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    token_files.write_token_files(docs, model, 2, f"{tmp_path}/ids")
    got, start, tokenizer = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), 0, Tokenizer.from_str(model)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["ids"]) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_equal_the_sentencepiece_library(docs):
    import sentencepiece

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.encode_pieces(docs, model))
    assert all(got[i]["ids"] == own.encode(t or "") and got[i]["restored"] for i, t in enumerate(TEXTS))


@pytest.mark.parametrize("operator", [
    lambda d: sharding.shard_documents(d, [1.0]), mixing.mix_sources, quality.judge_documents, near_documents.near_duplicates,
    lines.drop_repeated_lines, passages.drop_shared_passages, lambda d: languages.identify_languages(d, languages.learn_languages(d, F.lit(True)))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_different_long_runs_have_different_hashes():
    # each half in the order in which hashes modulo a power of two would be equal
    first, second = "a", "b"
    for _ in range(11):
        first, second = first + second, second + first
    data = np.frombuffer((first + second + first).encode(), np.uint8)
    n = len(first)
    a, b, again = texts.span_hashes(data, np.array([0, n, 2 * n]), np.array([n, 2 * n, 3 * n]))
    assert a == again != b
