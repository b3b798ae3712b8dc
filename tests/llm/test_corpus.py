"""Corpus operators against brute-force versions and exact round trips.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import gzip
import io
import random
import re
import time

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stallcast.llm import (decontamination, html_text, licences, line_templates, packing, personal_data,
                           quality_rules, simhash, token_files, token_ids, warc)
from stallcast.llm.components import components
from stallcast.session import new_run_dir

ODD = [None, "", " ", "\n\n", "word", "one two three", "a\tb  c\n", "é 😀 ñandú", "x" * 5000, "the the the the the"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and extra columns with clashing names."""
    names = ("words", "fingerprint", "component_id", "spans", "terms", "lines", "leaf", "document", "n_words",
             "rejected_by", "_id", "_lines", "_spans", "start", "ids", "item_id", "html")
    rows = [(i, t, *[None if i % 2 else 1] * len(names))
            for i, t in enumerate([*ODD, " ".join(map(str, range(3000)))])]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_personal_data_places_match_plain_search(spark):
    bits = ["a@b.co", "@", ".", "_", "1", "255", "300", "4111111111111111", "4111 1111 1111 1111", "-", " ",
            "+1 (555) 010-4567", "+", "x", "é", "😀", "1.2.3.4", "%", "c.de", "\n", "0"]
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 14))) for _ in range(2000)]
    found = {r.doc_id: r.s for r in docs(spark, *texts).select(
        "doc_id", personal_data.base_spans(personal_data.F.col("text")).alias("s")).collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for i, text in enumerate(texts):
        spans = [(s.kind, s.start, s.end) for s in found[i] if s.kind in ("email", "ip")]
        assert spans == [("email", *m.span()) for m in email.finditer(text)] + [
            ("ip", *m.span()) for m in address.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]


def test_terms_that_disclose_an_address_are_removed_only_beside_it(spark, odd, empty):
    texts = [f"{w} filler call Zorblatt at joe@x.org about {w} today" for w in ("one", "two", "three")]
    clean = ["call at about today filler"] * 9
    masked = [r.text for r in personal_data.sanitise(docs(spark, *texts, *clean)).orderBy("doc_id").collect()]
    assert masked[0] == "one filler call  at [email] about one today" and masked[3:] == clean
    assert personal_data.find_personal_data(odd).count() == len(ODD) + 1
    assert sorted(map(str, personal_data.sanitise(odd).collect())) == sorted(map(str, odd.collect()))
    assert personal_data.find_personal_data(empty).count() == 0


def test_terms_far_from_an_address_are_marked_everywhere(spark):
    """Made-up pages with a name in the heading and its address in the footer."""
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(400)]
    body = [" ".join(rnd.sample(words, 120)) for _ in range(4)]
    pages = [f"By Zorblatt today\n{b}\nas Zorblatt said.\n{'=' * 90} write to joe@x.org" for b in body]
    others = [f"By nobody today\n{' '.join(words)}\nas nobody said.\n{'=' * 90} write to us"] * 20
    copies = [f"{body[0]} Quibblex writes from ann@x.org"] * 5  # one text is no evidence
    found = personal_data.find_personal_data(docs(spark, *pages, *others, *copies)).orderBy("doc_id").collect()
    for text, row in zip(pages + others + copies, found):
        got = [(s.start, s.end, s.action) for s in row.spans if s.kind == "term"]
        assert got == [(*m.span(), "remove") for m in re.finditer("Zorblatt", text)]


def test_quality_statistics_match_a_plain_count(odd, empty):
    names = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words"]
    for r in quality_rules.assess(odd, report=names).collect():
        ws = re.findall(r"[^\x20\x09-\x0D]+", r.document.text or "")
        windows = list(zip(ws, ws[1:], ws[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(ws), sum(map(len, ws)), len(covered))
    assert quality_rules.keep_good(empty).count() == 0
    kept = quality_rules.keep_good(odd)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [len(ODD)]


def test_order_of_the_rules_does_not_change_the_verdict(odd):
    def kept(rules):
        return {r.doc_id for r in quality_rules.keep_good(odd, rules).collect()}
    assert kept(quality_rules.RULES) == kept(quality_rules.RULES[::-1])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_parts_give_the_ids_of_the_whole_text(name):
    path = token_ids.vocabulary(name)
    ours, whole = token_ids.TextEncoder(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    rnd = random.Random(1)
    bits = ["a", "B", " ", "  ", "\n", ".", "'s", "é", "́", "1", "|", "ll", "\t", "<|endoftext|>"]
    texts = [t or "" for t in ODD] + ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 40)))
                                      for _ in range(3000)]
    for text in texts:
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ours.encode(text) == expected, text


def test_packing_keeps_every_id_once_and_windows_full(odd, empty):
    path = token_ids.vocabulary(packing.VOCABULARY)
    pieces = packing.pack(odd.coalesce(1), path, window=64, open_windows=4).collect()
    texts, parts, windows = {r.doc_id: r.text for r in odd.collect()}, {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(parts.get(p.doc_id, b"")) and p.length * 4 == len(p.ids)
        parts[p.doc_id] = parts.get(p.doc_id, b"") + p.ids
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    encode = token_ids.encoder(path).encode
    assert parts == {i: encode(t or "") + b"\1\0\0\0" for i, t in texts.items()}
    sizes = []
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) == 64 and sum(size < 64 - packing.SLACK for size in sizes) <= 1
    assert packing.pack(empty, path).count() == 0


def test_lines_shared_by_three_documents_stay_in_the_first(spark, odd, empty):
    texts = [f"own line number {w} of this text\nPage 1{i} of the daily market report\nsmall {w}"
             for i, w in enumerate(("red", "green", "blue"))]
    left = [r.text for r in line_templates.drop_recurring_lines(docs(spark, *texts)).orderBy("doc_id").collect()]
    assert left[0] == texts[0] and "Page" not in left[1] + left[2] and "own line number blue" in left[2]
    same = line_templates.drop_recurring_lines(odd)
    assert sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_recurring_lines_match_a_plain_count(spark):
    """Lines that begin differently share no template, numbers aside."""
    rnd = random.Random(7)
    lines = [f"{w} of all stalls on day {{}} of the market week" for w in ("open", "shut", "half")]
    lines += ["in {} born {} died {}", "{} {} {}", "{}", "short", "two words", "three plain words", "x" * 260]

    def template(line: str) -> str | None:
        ws = line.split()
        constant = [w for w in ws if not w.isdigit()]
        if not constant or len(ws) == 1 or len(ws) < 3 and len(line) < 9:
            return None
        return re.sub("[0-9]+", "#", line) if len(constant) >= 5 and len(constant) >= 0.8 * len(ws) else line

    for _ in range(3):
        texts = ["\n".join(line.format(*rnd.choices("123", k=3)) for line in rnd.choices(lines, k=rnd.randint(0, 6)))
                 for _ in range(12)]
        where = collections.defaultdict(set)
        for i, text in enumerate(texts):
            for line in text.split("\n"):
                where[template(line)].add(i)
        expected = ["\n".join(line for line in text.split("\n") if template(line) is None
                              or len(where[template(line)]) < 3 or i == min(where[template(line)]))
                    for i, text in enumerate(texts)]
        assert _left(spark, *texts) == expected


def test_numbers_that_are_the_content_stay(spark):
    tables = ["\n".join(f"{i * j} {i + j} {i}" for j in range(3)) for i in range(4)]
    births = [f"Born on {d} May {y}" for d, y in ((3, 1901), (9, 1977), (12, 1850), (13, 1851))]
    assert _left(spark, *tables) == tables and _left(spark, *births) == births
    pages = [f"Read page {i} of our daily market report" for i in range(4)]
    assert _left(spark, *pages) == [pages[0], "", "", ""]


def _left(spark, *texts):
    rows = line_templates.drop_recurring_lines(docs(spark, *texts)).orderBy("doc_id").collect()
    return [r.text for r in rows]


def test_several_templates_among_ordinary_lines_with_one_opening(spark):
    names = ["Ada", "Bo", "Cy", "Di"]
    first = [f"we would like to thank {n} for helping the market this week" for n in names]
    second = [f"we would like to remind {n} that stalls must close before noon" for n in names]
    rnd = random.Random(2)
    other = [f"we would like to {' '.join(''.join(rnd.choices('abcdefg', k=5)) for _ in range(8))}" for _ in range(20)]
    assert _left(spark, *first, *second, *other) == [first[0], "", "", "", second[0], "", "", "", *other]


def test_long_lines_of_two_documents_and_short_lines_of_three(spark):
    long = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(70))
    assert _left(spark, f"{long}\nred", f"{long}\nblue") == [f"{long}\nred", "blue"]
    for line in ("Read more", "阅读更多内容", "อ่านต่อ"):
        assert _left(spark, *[f"{line}\n{w}" for w in "abc"]) == [f"{line}\na", "b", "c"]
    kept = ["市场今天有3个摊位", "昨天下雨了5个小时", "第7页的内容不同", "Introduction", "Introduction", "Introduction"]
    assert _left(spark, *kept) == kept


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = b"The cat sat\non the mat and THE cat sat"
    ws = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(ws, ws[1:], ws[2:])]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected and simhash.fingerprint(b" \n") == 0


def test_near_links_match_all_pairs(spark):
    rnd = random.Random(5)
    prints = {rnd.getrandbits(63) for _ in range(40)}
    prints |= {p ^ sum({1 << rnd.randrange(63) for _ in range(rnd.randint(1, 5))}) for p in list(prints) * 4}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == expected


def test_components_of_a_long_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {100: 100, 101: 100, 102: 100}


def test_one_document_of_each_group_stays(odd, empty):
    kept = simhash.one_of_each(odd)
    # NULL, empty and blank texts have no words and are one group.
    assert {r.doc_id for r in kept.collect()} == set(range(len(ODD) + 1)) - {1, 2, 3}
    assert simhash.one_of_each(empty).count() == 0


def test_token_files_round_trip_and_random_access(spark, odd, empty):
    ids = [np.array([1, 300, 70000, 255, 256, 1 << 25] * 300, "<u4"), np.array([], "<u4")]
    read = token_files.TokenFile(token_files.encode_file([7, 9], [d.tobytes() for d in ids]))
    assert read.tokens().tolist() == ids[0].tolist() == [read.token(i) for i in range(1800)]
    path = token_ids.vocabulary(token_files.VOCABULARY)
    files = token_files.write_token_files(odd, path, new_run_dir(spark, "t"), file_tokens=500)
    at, texts = 0, {r.doc_id: r.text for r in odd.collect()}
    for r in token_files.read_token_files(files).orderBy("doc_id").collect():
        assert (r.start, r.ids) == (at, token_ids.encoder(path).encode(texts[r.doc_id] or "") + bytes(4))
        at += r.n_tokens
    assert token_files.write_token_files(empty, path, new_run_dir(spark, "t")).count() == 0


def test_benchmark_items_are_found_with_a_few_edits(spark, odd, empty):
    item = "which of these seven statements about the tides of northern seas is not true"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    near = item.replace("seven", "sevan").replace("not ", "NOT\n")
    found = decontamination.find_items(docs(spark, f"so {item} yes", f"x {near}", item[:40], None), items)
    assert {(r.doc_id, r.edits, r.start, r.end) for r in found.collect()} == {
        (0, 0, 3, 3 + len(item)), (1, 1, 2, 2 + len(item))}
    assert decontamination.without_items(odd, items).count() == odd.count()
    assert decontamination.find_items(empty, items).count() == 0


def test_short_items_are_found_as_whole_words():
    finder = decontamination.ItemFinder((decontamination.Item(1, "who won the cup"),))
    assert list(finder.find("so who won the cup?")) == [(0, 0, 3, 18)]
    assert not list(finder.find("who won the cupboard")) and not list(finder.find("who won a cup"))


def test_items_with_repeated_pieces_are_found_at_the_right_alignment():
    rnd = random.Random(4)
    pieces = ["".join(rnd.choices("abcdefghij", k=15 if i in (3, 6) else 14)) for i in range(7)]
    pieces[2] = pieces[0]
    item = "".join(pieces)
    text = "x" * 50 + "".join(f"{p[:5]}#{p[6:]}" if i < 2 else p for i, p in enumerate(pieces)) + "x" * 50
    found = list(decontamination.ItemFinder((decontamination.Item(1, item),)).find(text))
    assert found == [(0, 2, 50, 50 + len(item))]


def test_licences_need_their_sentences_in_order(spark, odd, empty):
    text = ("Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
            " more.\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or"
            " substantial portions of the Software.")
    found = licences.find_licences(docs(spark, text, "words\nReleased under the MIT License.\nmore", "a license"))
    assert {r.doc_id: r.licences for r in found.collect()} == {0: ["MIT"], 1: ["MIT"]}
    assert licences.find_licences(odd).count() == licences.find_licences(empty).count() == 0


@pytest.mark.parametrize("text, expected", [
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:"
     "\nNeither the name of Sample Inc. nor the names of its contributors may be used to endorse or promote products"
     "\nderived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as"
     " published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later"
     " version.", ["LGPL-2.1-or-later"]),
    ("Licensed under GPLv2+.", ["GPL-2.0-or-later"]), ("Released under the GNU AGPL, version 3", ["AGPL-3.0-only"]),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("Released under the ISC license or CC0.", ["ISC", "CC0-1.0"]), ("Released under the Unlicense", ["Unlicense"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Released under mitigation", []), ("It is not licensed under the MIT License", [])])
def test_licence_families_versions_and_owners(text, expected):
    assert re.search(licences.MARKS, text)
    assert licences.match_rules(list(licences.known_sentences(text))) == expected


MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
             ' documentation files (the "Software"), to deal in the Software without restriction, and to permit persons'
             " to whom the Software is furnished to do so")
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided"
             " that the conditions are met. ")
BSD_NAMES = "The names may not be used to endorse or promote products derived from this software without permission. "
ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
             " hereby granted")
AS_IS = ' THE SOFTWARE IS PROVIDED "AS IS". '


@pytest.mark.parametrize("text, expected", [
    (BSD_GRANT + BSD_GRANT + BSD_NAMES, ["BSD-2-Clause", "BSD-3-Clause"]),
    (BSD_GRANT + BSD_NAMES + BSD_GRANT, ["BSD-3-Clause", "BSD-2-Clause"]),
    (MIT_GRANT + ", subject to the following conditions:", ["MIT"]), (MIT_GRANT + "." + AS_IS, ["MIT-0"]),
    (MIT_GRANT + "." + AS_IS + MIT_GRANT + ", subject to", ["MIT-0", "MIT"]),
    (ISC_GRANT + "." + AS_IS, ["0BSD"]), (ISC_GRANT + ", provided that the", []),
    ("Released under the MIT License. " + BSD_GRANT + "Licensed under GPLv2.", ["MIT", "BSD-2-Clause", "GPL-2.0-only"]),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Licensed under LGPLv3.", ["GPL-3.0-only"]),
    ("All rights reserved.", ["proprietary"]), ("All rights reserved. Released under CC0.", ["CC0-1.0"])])
def test_several_and_cut_licence_texts(text, expected):
    assert licences.match_rules(list(licences.known_sentences(text))) == expected


def test_each_notice_has_its_rule():
    for family, _, versions in licences.FAMILIES:
        for version in versions.split():
            text = f"Licensed under {family.replace('-', ' ')} {version}"
            (name,) = licences.known_sentences(text)
            assert licences.match_rules([name]) == [name.removesuffix("-notice")]


def test_many_repeated_sentences_take_linear_time():
    begin = time.monotonic()
    assert licences.match_rules(["bsd-grant", "all-rights"] * 100_000 + ["bsd-names"]) == ["BSD-2-Clause", "BSD-3-Clause"]
    assert time.monotonic() - begin < 5


def test_page_text_without_site_template(spark):
    def page(i: int, body: str) -> tuple:
        return i, f"https://a.example/{i}", f"<body><div>Shop &amp; save<p>today</div>{body}</body>"
    rows = [page(i, f"<p>Story <b>{i}</b>\n  text<p>end {i}") for i in range(9)]
    rows += [(20, None, None), (21, "u", ""), (22, "https://b.example/", "<article><h1>A&lt;</h1><ul class=menu>"
              "<li>x</ul>b<br>c<script>'</p>'</script></article><div>no</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"Story {i} text\nend {i}" for i in range(9)} | {20: "", 21: "", 22: "A<\nb c"}


@pytest.mark.parametrize("html, text", [
    ('<div class="site no-sidebar"><p>story</div>', "story"), ('<div class="right-sidebar"><article>story', "story"),
    ('<article class="post comments-open">story</article><p>x', "story"),
    ('<article>story<div class="comment-list"><article class="comment">x</article></div></article>', "story"),
    ('<p>story<div class="main-menu">x</div>', "story")])
def test_classes_never_cost_a_page_its_article(html, text):
    assert html_text.read_page(html)[0] == [text]


def test_long_broken_pages_take_linear_time():
    for html in ("<a" * 500_000, "<div>" * 150_000 + "</p>" * 150_000, "</b" * 300_000 + ">x",
                 "<script></script" * 60_000):
        start = time.monotonic()
        html_text.read_page(html)
        assert time.monotonic() - start < 10
    assert html_text.read_page("<p>a < b<!-- hidden")[0] == ["a < b"]


def test_recurring_headings_stay_and_shared_boxes_go(spark):
    menu = "<ul><li>Home<li>Shop</ul><div><h3>Our stalls</h3><p>open daily</div>"
    rows = [(i, f"https://a.example/{i}", f"{menu}<h2>Ingredients</h2><p>{i} eggs") for i in range(9)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Ingredients\n{i} eggs" for i in range(9)}


def test_archives_survive_any_changed_byte():
    records = [warc.page_record(i, "http://x/", b"page", None, "2020-01-01T00:00:00Z") for i in range(2)]
    for data in (b"".join(records), b"".join(map(gzip.decompress, records))):
        for at in range(len(data)):
            for value in {0, 57, 255, data[at] ^ 1}:  # 57 is the digit nine, for lengths
                damaged = data[:at] + bytes([value]) + data[at + 1:]
                assert sum(r.length for r in warc.read_records(io.BytesIO(damaged))) == len(data)
    huge = gzip.decompress(records[0]).replace(b"Content-Length: ", b"Content-Length: 99999999999999", 1)
    assert [bool(r.problem) for r in warc.read_records(io.BytesIO(huge + records[1]))] == [True, False]


def test_archived_page_with_a_very_long_address():
    url = "data:text/html," + "a" * 3_000_000
    record = warc.page_record(1, url, b"page", None, "2020-01-01T00:00:00Z")
    for data in (record, gzip.decompress(record)):
        found, = warc.read_records(io.BytesIO(data))
        assert found.problem is None and found.fields["warc-target-uri"] == url


def test_archives_round_trip_and_salvage(spark):
    rows = [(3, "http://a/", "x"), (1, None, "x"), (2, "http://b/", None), (5, "http://c/", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "w"))).collect()
    kinds = {r.fields["warc-record-id"]: (r.fields["warc-type"], r.fields.get("warc-refers-to")) for r in read}
    assert kinds == {"<urn:page:1>": ("response", None), "<urn:page:2>": ("response", None),
                     "<urn:page:3>": ("revisit", "<urn:page:1>"), "<urn:page:5>": ("response", None)}
    records = [warc.page_record(i, "http://x/", b"page %d" % i * 50, None, "2020-01-01T00:00:00Z") for i in range(4)]
    damaged = bytearray(b"".join(records))
    damaged[len(records[0]) + 60] ^= 255
    for data in (bytes(damaged), gzip.decompress(records[0]) + b"junk" + b"".join(records[2:])):
        found = list(warc.read_records(io.BytesIO(data)))
        assert [bool(r.problem) for r in found] == [False, True, False, False]
        assert sum(r.length for r in found) == len(data)


def test_rows_without_an_id_and_repeated_rows_have_a_defined_result(spark):
    """Rows without doc_id, and one row twice."""
    text = "one line that three rows of this table have in common"
    rows = [(None, text), (None, text), (4, text), (4, text), (5, f"{text}\nand a line of its own here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert line_templates.drop_recurring_lines(table).count() == 5
    assert quality_rules.assess(table).count() == personal_data.find_personal_data(table).count() == 5
    groups = simhash.near_duplicates(table)
    assert groups.count() == 5 and groups.where("component_id IS NULL OR component_id < 4").count() == 0
    pieces = packing.pack(table, token_ids.vocabulary(packing.VOCABULARY))
    assert pieces.where("start = 0").count() == 5
    items = spark.createDataFrame([(1, text), (1, text), (None, text)], "item_id long, text string")
    found = decontamination.find_items(table, items).collect()
    assert len(found) == 10 and {r.item_id for r in found} == {1, None}
