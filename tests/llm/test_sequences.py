"""Periodic runs, fill-in-the-middle texts and byte-pair ids against
brute-force versions and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken

from stallcast.llm import byte_pairs, fill_in_middle, periodic_runs
from stallcast.llm.recompression import Grammar
from stallcast.llm.token_ids import vocabulary

ODD = [None, "", " ", "\n\n", "word", "a\tb  c\n", "é 😀 ñandú", "x" * 5000, "the the the the the the",
       "holds <S> itself", "a b\x1cc", "it's 12 o'clock!!"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, one without id, and clashing column names."""
    names = ("ids", "runs", "n", "form", "output", "document", "number", "best", "last", "decoded", "begin")
    texts = [*enumerate(ODD), (3, ODD[3]), (None, "no id here"), (99, " ".join(map(str, range(3000))))]
    return spark.createDataFrame([(i, t, *[7] * len(names)) for i, t in texts],
                                 "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by extending each period in turn."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rnd: random.Random) -> list[int]:
    size, letters = rnd.choice([0, 3, 6, 10, 40, 120]), rnd.choice([1, 2, 3, 5])
    words = [rnd.randrange(letters) for _ in range(size)]
    if size and rnd.random() < 0.6:
        at = rnd.randrange(size)
        period = rnd.randint(1, max(1, (size - at) // 3))
        words[at:] = [words[at + i % period] for i in range(size - at)]
    return words


def test_extensions_match_a_plain_comparison():
    rnd = random.Random(2)
    for _ in range(100):
        words = [-1, *looping_words(rnd), *looping_words(rnd), -2]
        grammar = Grammar(np.array(words))
        pairs = np.array([(i, j) for i in range(1, len(words)) for j in range(i + 1, len(words))]).reshape(-1, 2)
        if not len(pairs):
            continue
        after, before = grammar.after(*pairs.T), grammar.before(*pairs.T)
        for (i, j), a, b in zip(pairs.tolist(), after.tolist(), before.tolist()):
            assert words[i:i + a] == words[j:j + a] and words[i + a:i + a + 1] != words[j + a:j + a + 1]
            assert words[i - b:i] == words[j - b:j] and words[i - b - 1] != words[j - b - 1]


def test_runs_match_a_plain_search():
    rnd = random.Random(1)
    for _ in range(300):
        texts = [looping_words(rnd) for _ in range(rnd.randint(1, 6))]
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts])
        assert [list(map(tuple, r.tolist())) for r in found] == list(map(plain_runs, texts))


def test_runs_of_documents(spark, odd, empty):
    looped = "so it goes " + "round and " * 5 + "round on"
    (row,) = periodic_runs.periodic_runs(spark.createDataFrame([(1, looped)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(3, 11, 2)] and row.collapsed == "so it goes round and on"
    for row in periodic_runs.periodic_runs(odd).where("doc_id is not null").collect():
        words = (ODD[row.doc_id] or "").encode().split() if row.doc_id < len(ODD) else []
        assert [tuple(r) for r in row.runs] == plain_runs(words)
        assert row.runs or row.doc_id == 99 or row.collapsed.encode() == b" ".join(words)
    assert periodic_runs.run_summary(odd).where("n_runs = 1 and period = 1 and length = 6").count() == 1
    assert periodic_runs.run_summary(empty).count() == 0


def rearranged(key: str, text: str) -> tuple:
    """(units, form, prefix length, middle length, output) by plain slicing."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(spark, odd, empty):
    rnd = random.Random(4)
    bits = ["ab", "C", " ", "é", "😀", "<P", "<S>", ">", "\n", "1", "\x00"]
    texts = {i: "".join(rnd.choice(bits) for _ in range(rnd.randint(0, 12))) for i in range(500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs).withColumn(
        "text", fill_in_middle.restored(fill_in_middle.F.col("output"), fill_in_middle.F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == rearranged(str(row.doc_id), texts[row.doc_id]) and row.text == texts[row.doc_id]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    found = fill_in_middle.fill_in_middle(odd).collect()
    assert len(found) == odd.count() and any(tuple(r)[1:] == rearranged("", "no id here") for r in found)
    assert fill_in_middle.fill_in_middle(empty).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (20, 12), (byte_pairs.CHUNK, byte_pairs.OVERLAP)])
def test_ids_match_the_library_and_decode_to_the_text(spark, odd, empty, chunk, overlap):
    path = vocabulary(byte_pairs.VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    # U+323E7 is a letter only in newer Unicode versions.
    bits = ["a", "'", "'s", "'re", " ", "  ", "\n", "\n\n", " b", "12", "!?", "é", "世界", "\U000323e7", "x" * 30,
            " " * 30, "𝒳", " ", "r", "e", "\x1c"]
    texts = ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 90))) for _ in range(500)] + ["y" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_pairs.decode(byte_pairs.encode(docs, path, chunk=chunk, overlap=overlap), path).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        assert row.ids == plain.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()
    assert byte_pairs.encode(odd, path, chunk=chunk, overlap=overlap).count() == odd.count()
    assert byte_pairs.encode(empty, path, chunk=chunk, overlap=overlap).count() == 0
