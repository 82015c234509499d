"""Text-preparation operators against brute force, round trips and held-out accuracy.

All texts, credentials, pages and vectors are made up for these tests; documents carry an
extra column whose name clashes with one that operators add.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from nowcast.llm import embeddings, html_text, licenses, mixing, packing, quality, secrets, simhash, urls, warc
from nowcast.llm.license_texts import TEXTS

draw = random.Random(5)
WORDS = ["river", "stone", "Über", "light", "a", "of", "walks", "under", "old", "bridge", "token"]
TEXTS_IN = [
    None, "", " \n\t ", "one", "two words", "a b c", "A B C", "line of five small words\n" * 4,
    "### $$$ " * 12, 'my token = "abcdef0123456789abcdef" and AKIA' + "Q" * 16, "x" * 50_000,
    " ".join(draw.choices(WORDS, k=6000)), *[" ".join(draw.choices(WORDS, k=draw.randint(1, 80))) for _ in range(30)],
]
TEXTS_IN += [TEXTS_IN[-1], TEXTS_IN[-1]]
DOCS_SCHEMA = "doc_id long, text string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS_IN)], DOCS_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_quality_measurements_match_brute_force(docs, no_docs):
    found = by_id(quality.ledger(docs))
    for i, text in enumerate(TEXTS_IN):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    kept = quality.keep(docs, ["base", "v1"])
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, row in found.items() if row.failed_bits == 0}
    assert quality.ledger(no_docs).count() == 0


def test_ledgers_can_be_filtered_and_combined(docs):
    entries = quality.ledger(docs)
    failed = entries.where("failed_bits != 0 AND n_words > 0")
    assert failed.union(quality.ledger(docs.limit(1))).count() == failed.count() + 1
    assert entries.join(failed.select("doc_id"), "doc_id").count() == failed.count()


def test_rule_ablations_count_what_each_rule_alone_rejects(docs):
    entries = [row.failed_bits for row in quality.ledger(docs).collect()]
    for row in quality.ablations(quality.ledger(docs)).collect():
        mask, bit = quality.rule_mask(quality.POLICIES[row.policy]), quality.rule_mask([row.rule])
        assert row.n_only_this_rule == sum(bits & mask == bit for bits in entries)
        assert row.n_rejected == sum(bits & mask != 0 for bits in entries)


def test_simhash_groups_match_brute_force(docs, no_docs):
    prints = {}
    for i, text in enumerate(TEXTS_IN):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3):
            break
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (row.fingerprint % (1 << 64), row.component_id) for i, row in found.items()} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_are_all_found(spark):
    start = draw.getrandbits(63)
    values = {start} | {start ^ sum(1 << bit for bit in draw.sample(range(63), k)) for k in (1, 2, 3, 4) for _ in range(25)}
    rows = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = [tuple(sorted(pair)) for pair in simhash.close_pairs(rows).collect()]
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert len(found) == len(set(found)) and set(found) == expected


def test_learned_formats_find_held_out_credentials():
    formats = secrets.learn_formats(secrets.labelled_examples())
    held_out = secrets.labelled_examples(50, seed=11)
    hits = sum((name, 4, 4 + len(value)) in secrets.find_spans(f"see {value} there", formats) for name, value in held_out)
    assert hits >= 0.95 * len(held_out)
    assert secrets.find_spans("incomprehensibilities counterrevolutionaries internationalisation " * 20, formats) == []


def test_credentials_of_any_usual_length_are_found_whole():
    formats = secrets.learn_formats(secrets.labelled_examples())
    letters = "aZ3kQ9xW7bT1mR5vY8nC2pL6"
    made_up = {  # none is a real credential
        "slack": ["xoxb-" + "1234567890-" * 2 + letters, "xoxb-" + "1234567890123-" * 2 + letters],
        "stripe": ["sk_live_" + letters, "sk_live_" + letters * 4],
        "google": ["AIza" + (letters * 2)[:34] + "-"],
        "gitlab": ["glpat-" + letters[:19] + "-"],
    }
    for name, values in made_up.items():
        for value in values:
            for after in (" there", ".", ""):
                assert secrets.find_spans(f"see {value}{after}", formats) == [(name, 4, 4 + len(value))]


def test_credentials_inside_longer_runs_are_found_at_their_exact_place():
    formats = secrets.learn_formats(secrets.labelled_examples())
    token = "ghp_aZ3kQ9xW7bT1mR5vY8nC2pL6aZ3kQ9xW7bT1"  # made up, like all below
    for before, after in (("", ".Next sentence"), ("", "...and"), ("key_", ""), ("file-", "-old"), ("é", "é"), ("ghp_ghp_", "_x")):
        start = len(before)
        text = before + token + after
        expected = [] if after == "é" else [("github", start, start + len(token))]
        assert secrets.find_spans(text, formats) == expected, text
    url_safe = "".join(random.Random(2).choices(secrets.URL_SAFE, k=2000))
    for size in (60, 300, 1500):
        web_token = f"eyJ{url_safe[:30]}.eyJ{url_safe[:size]}.{url_safe[-43:-1]}a"
        assert secrets.find_spans(f"Bearer {web_token}, ok", formats) == [("web_token", 7, 7 + len(web_token))]
    block = "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/\n-x-\n-----END RSA PRIVATE KEY-----"
    assert secrets.find_spans(f"a {block} b -----BEGIN PRIVATE KEY----- open", formats) == [("private_key", 2, 2 + len(block))]


def test_fixed_patterns_match_a_plain_search(spark, tmp_path):
    """Counts and digest of made-up texts, worked out with independent patterns."""
    parts = ["password", "API_KEY", "apikey", "token", "Secret", '"', "'", " ", ":", "=", "AKIA", "QX7", "0123456789abcdef", "ab12", "ABCDEFGH", ".", "é", "\n", "zz"]
    texts = [None, "", *["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]]
    rows = [(i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in secrets.document_secrets(spark, str(tmp_path)).collect():
        text, expected = texts[row.doc_id] or "", []
        for match in re.finditer(r"""(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([\w+/.=-]+)""", text, re.A):
            expected += [(match.start(), 0, match.end())] if len(match[1]) >= 12 else []
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]*", text) if m.end() - m.start() >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 16]
        kinds = ["assign", "access", "hex"]
        listed = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(expected))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in expected) for kind in range(3)]


def test_secret_spans_and_redaction(docs, no_docs):
    found = by_id(docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("spans")))
    text = TEXTS_IN[9]
    assert [(s.kind, text[s.start : s.end]) for s in found[9].spans] == [
        ("assign", 'token = "abcdef0123456789abcdef'), ("hex", "abcdef0123456789abcdef"), ("access", "AKIA" + "Q" * 16),
    ]
    assert found[0].spans == []
    cleaned = by_id(secrets.redact(docs))
    assert cleaned[9].text == 'my [secret]" and [secret]' and cleaned[0].text is None and cleaned[11].text == TEXTS_IN[11]
    assert secrets.redact(no_docs).count() == 0


def test_packing_places_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, with_ids=True).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(TEXTS_IN[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= packing.CAPACITY
    assert packing.pack_documents(no_docs, path).count() == 0


def test_sequences_can_be_built_from_the_packed_pieces(docs):
    rows = packing.pack_documents(docs, packing.default_tokenizer()).toPandas()
    assert [len(ids) // 4 for ids in rows["ids"]] == rows["length"].tolist()
    assert [zlib.crc32(ids) for ids in rows["ids"]] == rows["ids_crc32"].tolist()


def test_added_tokens_in_a_text_are_single_tokens():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer, encoding = Tokenizer.from_file(path), packing.load_encoding(path)
    for text in ("<|endoftext|>", "one  <|endoftext|>  two\n\n<|endoftext|><|endoftext|>x", "<|endoftext|", "a <|ENDOFTEXT|> b"):
        ids = encoding.encode_to_numpy(text, allowed_special="all").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert (50256 in ids) == ("<|endoftext|>" in text)


def test_packed_ids_keep_added_tokens(spark):
    rows = spark.createDataFrame([(1, "one<|endoftext|>two")], "doc_id long, text string")
    piece = packing.pack_documents(rows, packing.default_tokenizer()).first()
    assert 50256 in np.frombuffer(piece.ids, "<u4")


def test_first_fit_takes_the_first_bin_with_room():
    lengths = sorted((draw.randint(1, 100) for _ in range(300)), reverse=True)
    free, expected = [], []
    for length in lengths:
        place = next((i for i, room in enumerate(free) if room >= length), len(free))
        if place == len(free):
            free.append(100)
        expected.append((place, 100 - free[place]))
        free[place] -= length
    assert packing.first_fit(lengths, 100) == expected


def test_archives_keep_each_payload_once_and_read_back(spark, tmp_path):
    big, tricky = "ü" * 600, "a\r\n\r\nWARC/1.1\r\n\r\n" * 80
    payloads = [None, "", "small", "small", big, big, big, tricky, tricky]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://x/{i}\n", p) for i, p in enumerate(payloads)], "page_id long, url string, payload string")
    warc.write_archives(pages, str(tmp_path / "archive"))
    found = by_id(warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "archive"))), "page_id")
    last = {4: 6, 5: 6, 7: 8}
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        row = found[i]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), last.get(i))
        assert row.record_type == ("revisit" if i in last else "response")

    files = sorted((tmp_path / "archive").rglob("*.warc.gz"))
    assert files and not list((tmp_path / "archive").glob("_*"))
    opened = 0
    for file in files:
        data = file.read_bytes()
        while data:  # every record unzips alone, from its own offset
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(data)
            head, _, block = record.partition(b"\r\n\r\n")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert member.eof and record.startswith(b"WARC/1.1\r\n") and block[length:] == b"\r\n\r\n"
            data, opened = member.unused_data, opened + 1
    assert opened == len(payloads)

    warc.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "empty"))).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path / "archive"))


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * 0.12).tolist() for i in range(240)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16]
    labels = [i % 2 if i % 17 else None for i in range(len(vectors))]
    rows = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int")
    found = by_id(embeddings.near_duplicates(rows, pivots=5, block_rows=16), "vec_id")
    usable = [i for i in range(242) if labels[i] is not None]
    unit = {i: np.float32(vectors[i]).astype(float) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    near = {i: [j for j in usable if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] for i in usable}
    group = {i: i for i in range(len(vectors))}
    for _ in usable:
        for i in usable:
            group[i] = min([group[i], *(group[j] for j in near[i])])
    assert sum(map(len, near.values())) > 100
    assert {i: (row.n_links, row.component_id) for i, row in found.items()} == {i: (len(near.get(i, [])), group[i]) for i in group}
    assert embeddings.near_duplicates(rows.limit(0)).count() == 0


def test_main_text_leaves_out_what_is_not_the_article():
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>Fish &amp; chips</h1><p>First\n  part<br>goes on."
        "<div class='ad'>Buy now!</div><p>Second <a href='x'>part</a>.</p></article><section id='comments'><p>Nice!</p></section>"
        "<footer>Imprint</footer></body></html>"
    )
    expected = "Fish & chips\n\nFirst part goes on.\n\nSecond part."
    assert html_text.main_text(page) == expected
    assert html_text.main_text(page.replace("article>", "div>")) == expected
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_articles_keep_lists_of_links():
    links = [f"Source {i}" for i in range(12)]
    page = "<article><p>Text.</p><ul>" + "".join(f"<li><a href='/'>{link}</a></li>" for link in links) + "</ul></article>"
    assert html_text.main_text(page) == "\n\n".join(["Text.", *links])


def test_text_after_an_advert_is_kept_on_long_pages_without_an_article():
    long, closing = ["word " * 160 + str(i) for i in range(10)], "The end. " * 30
    start = "<body><div>Call us</div><nav>Menu</nav><div id='page'>" + "".join(f"<p>{text}</p>" for text in long)
    for advert in ("<div class='ad'>Buy!</div>", "<div><div><div class='ad'>Buy!</div></div></div>", "<aside>a</aside><div class='ad'>b</div>"):
        page = f"{start}{advert}<p>{closing}</p></div><footer>Imprint</footer><div>All rights reserved</div></body>"
        assert html_text.main_text(page) == "\n\n".join([*long, closing.strip()])


def test_sections_are_not_taken_for_clutter_by_a_word_of_their_name():
    names = ["related-work", "search-methods", "social-history", "comments"]
    sections = "".join(f"<section id='{name}'><h2 id='{name}'>{name}</h2></section>" for name in names)
    clutter = "<div class='share-buttons'>Share</div><div id='related-articles'>More</div>"
    assert html_text.main_text(f"<article>{sections}<div class='social-history'>x</div>{clutter}</article>") == "\n\n".join([*names, "x"])
    assert html_text.main_text(f"<div>{sections}</div>") == "\n\n".join(names[:3])


def test_url_rules_match_a_plain_search(spark):
    addresses = [
        None, "", "no scheme.org/", "http://Sub.Example.org/es/1?q=/en/", "http://example.org/en/12", "https://example.org/en/2",
        "http://badorg/", "http://x.com/fr/", "http://x.com/de/a#b", "http://my.casino.net/", "http://a.net", "http://x.org",
    ]
    rows = spark.createDataFrame([(i, url) for i, url in enumerate([*addresses, addresses[3]])], "page_id long, url string")
    found = by_id(urls.judge(rows, [*urls.LISTED, *urls.HOST_WORDS]), "page_id")
    assert [found[i].rule for i in range(13)] == [
        None, None, None, "example.org/es/", "example.org/en/1", "org/", None, "com/fr/", "com/de/", None, None, None, "example.org/es/",
    ]
    assert (found[3].host, found[3].path) == ("sub.example.org", "/es/1")
    assert [i for i in range(13) if found[i].verdict == "block"] == [3, 4, 8, 9, 12]


def test_general_url_rules_judge_hosts_and_paths(spark):
    unwanted = ["http://www.poker-room.net/", "http://adserver.x.net/a", "http://x.net/Best-Online-Casino-2020.html", "http://adult-films.net/", "http://slots.net/Vegas/1"]
    wanted = [
        "http://adult-education.net/", "http://anti-spam.net/", "http://alphabet.net/", "http://x.net/downloads/essex", "http://vegas.net/x",
        "http://man7.net/man1/ssh-keygen.1.html", "http://covid-tracker.com/", "http://time-slots.com/", "http://alpha-bet.com/a",
    ]
    rows = spark.createDataFrame(list(enumerate(unwanted + wanted)), "page_id long, url string")
    found = by_id(urls.judge(rows, [*urls.HOST_WORDS, *urls.PATH_WORDS]), "page_id")
    assert [found[i].verdict for i in range(len(unwanted + wanted))] == ["block"] * len(unwanted) + ["allow"] * len(wanted)


def test_licences_are_found_in_other_spelling(spark):
    mit = TEXTS["MIT"].replace("<year> <copyright holders>", "2021 Some Person").replace("license", "licence").upper()
    rows = spark.createDataFrame([(1, mit), (2, "text\n * Released under the MIT License\nmore"), (3, None), (4, mit + " but")], "doc_id long, text string")
    found = by_id(licenses.find_licenses(rows, licenses.known_digests(spark)))
    assert [(found[i].license, found[i].notices) for i in (1, 2, 3, 4)] == [("MIT", ""), (None, "MIT"), (None, ""), (None, "")]


def test_whole_licences_are_found_without_title_or_appendix(spark):
    apache = TEXTS["Apache-2.0"]
    terms = apache[apache.index("TERMS AND CONDITIONS FOR USE"):apache.index("END OF TERMS")]
    texts = [*TEXTS.values(), terms, TEXTS["MIT"].split("\n\n", 1)[1], terms[:-40], ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(rows, licenses.known_digests(spark)))
    assert [found[i].license for i in range(len(texts))] == [*TEXTS, "Apache-2.0", "MIT", None, None]


def test_licence_notices_are_found_in_lines_and_paragraphs(spark):
    apache = """/*
     * Copyright 2020 Some Person
     *
     * Licensed under the Apache License, Version 2.0 (the "License");
     * you may not use this file except in compliance with the License.
     */"""
    gnu = """# This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version.
    #
    # This program is distributed in the hope that it will be useful."""
    texts = [
        apache, gnu, "// SPDX-License-Identifier: BSD-2-Clause\nint x;", "a\nThis work is licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.", "We talked about the MIT License.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(rows, licenses.known_digests(spark)))
    assert [found[i].notices for i in range(len(texts))] == ["Apache-2.0", "GPL-3.0", "BSD-2-Clause", "CC-BY-SA-4.0", "CC-BY-4.0", ""]


def test_mixing_meets_its_targets(spark, sf_dir):
    rates = mixing.document_rates(spark, sf_dir).toPandas()
    assert (rates.rate >= 0).all()
    used = rates.rate * rates.tokens
    for name, share in mixing.TARGETS.items():
        assert abs((used * rates[f"p_{name}"]).sum() / rates.tokens.sum() - share) < 0.01
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).select("doc_id", mixing.label_domain().alias("domain")).toPandas()
    known = rates.merge(labels, on="doc_id")
    guessed = known[[f"p_{name}" for name in mixing.TARGETS]].to_numpy().argmax(axis=1)
    assert (guessed == known.domain).mean() > 0.9


def test_rows_without_an_id_are_handled(spark, tmp_path):
    long_text, other = " ".join(draw.choices(WORDS, k=60)), " ".join(draw.choices(WORDS, k=60))
    rows = spark.createDataFrame(
        [(None, long_text), (None, other), (7, other), (7, other), (7, "an id that two texts share"), (None, None)], "doc_id long, text string"
    )
    kept = {tuple(row) for row in simhash.keep_one(rows).collect()}
    assert kept == {(None, long_text), (7, other), (7, "an id that two texts share"), (None, None)}
    assert simhash.keep_one(rows).count() == 4
    assert packing.pack_documents(rows, packing.default_tokenizer()).where("doc_id is null").count() == 3

    pages = spark.createDataFrame([(None, None, "a" * 2000), (1, None, "a" * 2000), (2, None, "a" * 2000)], "page_id long, url string, payload string")
    warc.write_archives(pages, str(tmp_path / "no-ids"))
    found = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "no-ids")))
    assert {(row.page_id, row.record_type, row.refers_to) for row in found.collect()} == {
        (None, "response", None), (1, "revisit", 2), (2, "response", None),
    }

    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.01], 1)], "vec_id long, embedding array<float>, label int")
    assert {tuple(row) for row in embeddings.near_duplicates(vectors).collect()} == {(None, 0, None, True), (3, 1, 3, True), (4, 1, 3, False)}


BODY = [f"Paragraph {i} tells a part of the story, in a sentence or two." for i in range(8)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)


@pytest.mark.parametrize("page", [
    "<form id='aspnetForm'>{}</form>", "<div class='layout with-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>",
    "<div class='sidebar'><nav>Menu</nav>{}</div><footer>Imprint</footer>", "<article><nav>{}</article>", "<article>{}",
    "<article><ul class='menu'><li>Home{}</article>".replace("Home", ""), "<div><article><a href='/'>Read more</a></article>{}</div>",
])
def test_no_element_or_name_around_an_article_costs_its_text(page):
    assert html_text.main_text(f"<body>{page.format(PARAGRAPHS)}</body>") in ("\n\n".join(BODY), "\n\n".join(["Read more", *BODY]), "\n\n".join(["Menu", *BODY]))


@pytest.mark.parametrize("name", ["post-comments", "user-comments", "ad-300x250", "ad", "share-buttons", "comments_list"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_clutter_is_told_by_the_telling_word_of_its_name(name, element):
    page = f"<{element}>{PARAGRAPHS}<div class='x {name}'><p>Great, thanks for sharing this!</p></div></{element}>"
    assert html_text.main_text(page) == "\n\n".join(BODY)


def test_short_lines_of_an_article_are_kept_wherever_clutter_stands():
    page = f"<article><div><h1>Title</h1></div><div class='ad'>Buy!</div><div>{PARAGRAPHS}</div><div><div class='ad'>x</div></div><b>End</b></article>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *BODY, "End"])


def test_a_long_footer_beside_a_tiny_article_is_left_out():
    clutter = f"<div class='cookie-notice'>{PARAGRAPHS}</div><footer>{PARAGRAPHS}</footer>"
    assert html_text.main_text(f"<nav>Menu</nav><article><p>Hi.</p></article>{clutter}") == "Hi."


def test_broken_markup_takes_time_in_proportion_to_its_length():
    for part in ("a <b c ", "a <! ", "<b '", '<b "x', "<script></", "<ul class=ad>", "</x", "<p class=ad><div>"):
        start = time.process_time()
        html_text.main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 10, part


def test_pages_with_odd_rows(spark):
    rows = [(1, None, None, 5), (1, "u", "", 5), (None, "u", "<p>One &amp; two", 5), (2, "u", "no markup", 5), (2, "u", "no markup", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted(map(tuple, html_text.extract(pages).collect()), key=str)
    assert found == sorted([(1, None, ""), (1, "u", ""), (None, "u", "One & two"), (2, "u", "no markup"), (2, "u", "no markup")], key=str)
    assert html_text.extract(pages.limit(0)).count() == 0
