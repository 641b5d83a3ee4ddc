"""Corpus operators against plain brute-force versions on the small corpus."""

from __future__ import annotations

import hashlib
import gzip
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from repolens.llm import (decontamination, exact_dedup, jobs, language, licenses, mixing, pii, sharding, simhash,
                          token_totals, warc)

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> dict[int, int]:
    label = {p: p for p in prints}
    moved = True
    while moved:
        moved = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


def test_near_duplicates_match_brute_force(corpus, corpus_rows, nothing):
    prints = [plain_fingerprint(r[1]) for r in corpus_rows]
    label = plain_components(prints)
    low = {}
    for r, p in zip(corpus_rows, prints):
        if r[0] is not None:
            low[label[p]] = min(low.get(label[p], r[0]), r[0])
    first = {c: min((p for p in prints if label[p] == c), key=lambda p: p - (p >> 63 << 64)) for c in label.values()}
    expected = [(r[0], f"{p:016x}", low.get(label[p]), f"{first[label[p]]:016x}") for r, p in zip(corpus_rows, prints)]
    assert bag(simhash.near_duplicates(corpus, ["doc_id"]).collect()) == bag(expected)
    assert simhash.near_duplicates(nothing, ["doc_id"]).count() == 0


@pytest.mark.parametrize("crowded", [0, 16])
def test_links_connect_what_is_within_two_bits(spark, crowded):
    """Chains and clusters of fingerprints, in small and crowded buckets."""
    base = 0x1234_5678_9ABC_DEF0
    prints = {base ^ (1 << i) ^ (1 << j) for i in range(9) for j in range(i, 9)} | {0, 3, 15, 63, 1 << 63, 7 << 61}
    prints |= {base ^ (1 << 40) * (2 ** k - 1) for k in range(0, 20, 2)} | {base ^ 0xFFFF_0000_0000_0000}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), crowded).collect()
    assert all((a % 2 ** 64 ^ b % 2 ** 64).bit_count() <= 2 for a, b in links)
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            label[a % 2 ** 64] = label[b % 2 ** 64] = min(label[a % 2 ** 64], label[b % 2 ** 64])
    assert label == plain_components(sorted(prints))


def test_every_pair_of_bits_is_outside_some_mask():
    masks = simhash.covering_masks()
    assert len(masks) == 7
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i))


def plain_contamination(text: str | None, items: list[tuple]) -> tuple:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII))
    doc, hit, found = words(text), set(), set()
    at = defaultdict(list)
    for n in range(1, 14):
        for i in range(len(doc) - n + 1):
            at[tuple(doc[i:i + n])].append(i)
    for item, body in items:
        w = words(body)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for start in at.get(tuple(w[i:i + n]), []):
                hit.update(range(start, start + n))
                found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def test_contamination_matches_brute_force(spark, corpus, corpus_rows, benchmark, benchmark_rows, nothing):
    rows = [r for r in corpus_rows if len(r[1] or "") < 100_000]
    expected = [(r[0], n, h, tuple(i)) for r in rows for n, h, i in [plain_contamination(r[1], benchmark_rows)]]
    found = decontamination.contamination(corpus.filter("text IS NULL OR length(text) < 100000"), benchmark, ["doc_id"])
    assert bag((*r[:3], tuple(r[3])) for r in found.collect()) == bag(expected)
    assert decontamination.contamination(nothing, benchmark, ["doc_id"]).count() == 0
    clean = decontamination.contamination(corpus, benchmark.limit(0), ["doc_id"])
    assert clean.filter("n_hit > 0 OR size(items) > 0").isEmpty() and clean.count() == len(corpus_rows)


def plain_personal_data(text: str) -> list[tuple]:
    found = [("email", m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append(("card", m.span()))
    found += [("phone", m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, *span) for kind, span in found]


# Made-up values in the shape of personal data, with near misses.
PERSONAL = [
    "mail ann@a.example.com, bob.x+1@mail-2.example.org.", "a@b c@d.e", "a@b.c-d%e@f.g@h.i", "@x.y @", "x@y.z..w",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 or 1.2.3 or 0001.2.3.04", "4111 1111 1111 1111", "4111-1111-1111-1112", "card 4111 1111 1111 1112 x",
    "+1 (555) 010-0199 +49 30 1234567. +1 22", "+1(((((((((", "😀 é 4111111111111111 😀 +33 1 23 45 67 89 😀", "12 " * 900 + "ann@a.example.com",
    "a" * 60_000 + "@", "x@" + "a." * 20_000 + "b", "+1" + " 2" * 3000, "9" * 50_000, "1.1.1.1 " * 2_000, "", "call tel 4111 1111 1111 1111 1",
]


def test_personal_data_matches_brute_force(spark, corpus, nothing):
    rows = [(i, text) for i, text in enumerate(PERSONAL)] + [(None, None), (3, PERSONAL[3])]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    base = bag((r.doc_id, tuple((s.kind, s["first"], s["last"]) for s in r.spans if s.valid)) for r in found)
    assert base == bag((i, tuple(plain_personal_data(text or ""))) for i, text in rows)
    assert pii.find_personal_data(corpus, ["doc_id"]).count() == corpus.count()
    assert pii.find_personal_data(nothing, ["doc_id"]).count() == 0


def test_labelers_add_announced_cards_with_a_wrong_digit(spark):
    """Made-up card numbers: flawed ones count only where a card is announced."""
    good, flawed = "4111 1111 1111 1111", "4111 1111 1111 1112"
    rows = [(i, f"my card {good} thanks") for i in range(30)] + [(50, f"credit card: {flawed} thanks")]
    rows += [(100 + i, f"part {flawed}.{i} of") for i in range(30)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    assert {r.doc_id for r in found.filter("exists(spans, s -> NOT s.valid)").collect()} == {50}


def test_labelers_add_announced_secrets_and_national_numbers(spark):
    """Made-up tokens, hashes and phone numbers: long strings and numbers
    without a country code count only where something announces them."""
    rng = random.Random(6)

    def run(n):
        return "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f'set token = "{run(40)}" here, call Tel. 030 12345{i:02}') for i in range(40)]
    rows += [(100 + i, f"at commit/{run(40)} of 12 {i} 1990 2000") for i in range(40)]
    rows += [(200 + i, f"write to ann{i}@a.example.com or +49 30 1234567, phone: 0171 2345678") for i in range(40)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    text = dict(rows)
    got = {r.doc_id: [(s.kind, text[r.doc_id][s["first"]:s["last"]], s.valid) for s in r.spans] for r in found}
    assert [k for k, _, _ in got[5]] == ["phone", "secret"] and got[5][0][1] == "030 1234505" and len(got[5][1][1]) == 40
    assert all(not got[100 + i] for i in range(40))
    assert got[205] == [("email", "ann5@a.example.com", True), ("phone", "+49 30 1234567", True), ("phone", "0171 2345678", False)]


@pytest.mark.parametrize("largest", [True, False])
def test_exact_duplicates_match_brute_force(corpus, corpus_rows, nothing, largest):
    groups = defaultdict(list)
    for r in corpus_rows:
        groups[(r[1] or "").translate(ASCII)].append(r[0])
    pick = max if largest else min
    expected = [(r[0], pick((i for i in groups[t] if i is not None), default=None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                for r in corpus_rows for t in [(r[1] or "").translate(ASCII)]]
    found = exact_dedup.exact_duplicates(corpus, ["doc_id"], largest=largest).collect()
    assert bag(r[:4] for r in found) == bag(expected)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_dedup.exact_duplicates(nothing, ["doc_id"]).count() == 0


@pytest.mark.parametrize("range_bytes", [1 << 30, 300])
def test_shards_are_gapless_balanced_and_keep_rows(spark, corpus, corpus_rows, nothing, range_bytes):
    placed = sharding.shard_by_bytes(corpus, shards=3, range_bytes=range_bytes).collect()
    assert bag((r.doc_id, r.text, r.source) for r in placed) == bag((r[0], r[1], r[3]) for r in corpus_rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(nothing).count() == 0

    hot = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('same text ', 9), repeat(id, 20)) AS text")
    sizes = [r.bytes for r in sharding.shard_by_bytes(hot).groupBy("shard").agg({"text": "count"}).withColumnRenamed("count(text)", "bytes").collect()]
    assert len(sizes) == 16
    by_bytes = [r.b for r in sharding.shard_by_bytes(hot).groupBy("shard").agg(
        jobs.F.sum(sharding.byte_size(jobs.F.col("text"))).alias("b")).collect()]
    assert max(by_bytes) - min(by_bytes) < 0.03 * sum(by_bytes) / 16


def test_apportion_gives_seats_to_highest_quotients():
    votes, caps = [53.0, 24.0, 0.0, 23.0, 7.5], [90, 4, 5, 90, 2]
    won = [0] * 5
    for seats in range(1, 120):
        i = max((i for i in range(5) if votes[i] and won[i] < caps[i]), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[i] += 1
        assert mixing.apportion(votes, caps, seats) == won


def test_shares_over_a_cap_go_to_the_others():
    assert mixing.share_out(60, [3, 1, 2], [10, 100, 100]) == pytest.approx([10, 50 / 3, 100 / 3])
    assert mixing.share_out(60, [3, 1, 2], [5, 6, 7]) == [5, 6, 7]


def test_mix_comes_near_its_targets(corpus, corpus_rows, nothing):
    mixed = mixing.mix(corpus, ["doc_id"], [3, 1, 2]).collect()
    words = Counter()
    for r in corpus_rows:
        words[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    taken, target = Counter(), {}
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    joined = mixing.mix(corpus, ["doc_id", "source"], [3, 1, 2]).collect()
    for r in joined:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.source_size == words[r.source]
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert bag(mixing.mix(corpus.repartition(3), ["doc_id"], [3, 1, 2]).collect()) == bag(mixed)
    assert mixing.mix(nothing, ["doc_id"], [3, 1, 2]).count() == 0


def test_language_models_tell_held_out_texts_apart(corpus, corpus_rows, nothing):
    model = language.train(corpus.filter("doc_id % 4 != 2"))
    found = corpus.select("doc_id", "text", "lang", language.identify(corpus, model).alias("f")).collect()
    for r in found:
        letters = sum(c.isalpha() for c in r.text or "")
        assert 0 <= r.f.score <= 1
        assert (r.f.lang == "und") == (letters == 0) and (letters or not r.f.accepted)
        if letters > 40 and r.lang:
            assert r.f.lang == r.lang and r.f.accepted
    empty = language.train(nothing)
    assert {r.f.lang for r in corpus.select(language.identify(corpus, empty).alias("f")).collect()} == {"und"}


def test_model_probabilities_add_up(corpus):
    model = language.train(corpus)
    seen = model.grams[-1][:50] & ~np.uint64(0xFFFF)
    letters = np.unique(model.grams[0])
    for context in np.unique(seen):
        unseen = np.exp(model.look_up(np.array([context | np.uint64(7)]))[0]) * (2 ** 16 - len(letters))
        total = np.exp(model.look_up(context | letters)).sum(axis=0) + unseen
        assert total == pytest.approx([1, 1], abs=1e-3)


@pytest.mark.parametrize("held_cells", [0, 600])
def test_models_larger_than_memory_answer_alike(corpus, held_cells):
    """A third language of one short text keeps its place, though all its
    sequences are rare."""
    greek = corpus.limit(1).selectExpr("'το σπίτι και ο ποταμός της πόλης' AS text", "'el' AS lang")
    labelled = corpus.select("text", "lang").unionByName(greek)
    docs = corpus.select("doc_id", "text").unionByName(greek.selectExpr("-1L AS doc_id", "text"))
    whole, split = language.train(labelled), language.train(labelled, held_cells=held_cells)
    assert whole.weights is None and split.weights is not None and len(split.grams[0]) * 3 <= held_cells
    assert whole.langs == split.langs == ["el", "en", "fr"]
    assert split.usual == pytest.approx(whole.usual, abs=1e-4) and split.spread == pytest.approx(whole.spread, abs=1e-3)
    expected, found = ({(r.doc_id, r.text): r.found for r in language.with_language(docs, m).collect()} for m in (whole, split))
    assert language.with_language(docs, split).count() == docs.count() and expected.keys() == found.keys()
    for key, e in expected.items():
        f = found[key]
        assert (f.lang, f.letters, f.accepted) == (e.lang, e.letters, e.accepted)
        assert f.entropy == pytest.approx(e.entropy, abs=1e-4) and f.score == pytest.approx(e.score, abs=1e-3)


def test_small_languages_are_calibrated_by_their_own_rows(spark):
    """Beside 6,000 English rows, 40 Greek ones still set some aside. A
    language of three rows has none and rejects nothing."""
    import random
    rng = random.Random(1)

    def texts(lang, words, n):
        return [(" ".join(rng.choices(words.split(), k=12)), lang) for _ in range(n)]
    rows = (texts("en", "the house and river under a green light of evening", 6000) + texts("el", "το σπίτι και ο ποταμός της πόλης", 40)
            + texts("ru", "дом река и зелёный свет вечером", 3))
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), calibration_rows=100)
    assert model.langs == ["el", "en", "ru"] and list(np.isfinite(model.usual)) == [True, True, False]
    new = spark.createDataFrame([("свет и дом, белый снег, мороз и долгая зима",)], "text string")
    found = language.with_language(new, model).first().found
    assert found.lang == "ru" and found.accepted


def test_unlike_text_is_rejected(corpus, spark):
    model = language.train(corpus)
    odd = spark.createDataFrame([(1, "Kxq zvwpt " * 40), (2, "the house and the river " * 9)], "doc_id long, text string")
    found = odd.select("doc_id", language.identify(odd, model)["accepted"].alias("ok")).collect()
    assert {r.doc_id: r.ok for r in found} == {1: False, 2: True}


def test_garbled_training_texts_do_not_stop_rejection(spark):
    """One English row in thirty is a key mash, made up for this test."""
    import random
    rng = random.Random(2)
    words = "the of and weather house river stone walking under green light evening table window quiet".split()
    rows = [(" ".join(rng.choices(words, k=40)) if i % 30 else "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=240)), "en")
            for i in range(1500)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(1, "Talo joen rannalla on vanha ja kaunis, mutta kukaan ei asu siellä enää. " * 4),
                                 (2, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))),
                                 (3, "the quiet river and the green house " * 6)], "doc_id long, text string")
    found = language.with_language(new, model).collect()
    assert {r.doc_id: r.found.accepted for r in found} == {1: False, 2: False, 3: True}


def test_token_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    table = str(tmp_path / "totals")
    schema = f"before {token_totals.COUNTED}, after {token_totals.COUNTED}"

    def one(source, tokens, lang="en"):
        return source, lang, "words-1", tokens
    load = spark.createDataFrame([(None, one("a", 10)), (None, one("a", 5)), (None, one(None, 7, None)), (None, None)], schema)
    change = spark.createDataFrame([(one("a", 10), one("b", 12)), (one(None, 7, None), None)], schema)
    assert token_totals.commit(load, table, "1") and not token_totals.commit(change, table, "1")
    assert token_totals.commit(change, table, "2") and not token_totals.commit(change, table, "2")
    assert bag(token_totals.totals(spark, table, ["1", "3"]).collect()) == bag([("a", "en", "words-1", 2, 15), (None, None, "words-1", 1, 7)])
    assert bag(token_totals.totals(spark, table, ["1", "2"]).collect()) == bag([("a", "en", "words-1", 1, 5), ("b", "en", "words-1", 1, 12)])
    assert bag(token_totals.totals(spark, table).collect()) == bag(token_totals.totals(spark, table, ["1", "2"]).collect())
    assert token_totals.totals(spark, table, []).count() == 0

    token_totals.signed_totals(load).write.parquet(f"{table}/batch=1/copy=raced")
    assert bag(token_totals.totals(spark, table).collect()) == bag([("a", "en", "words-1", 1, 5), ("b", "en", "words-1", 1, 12)])


def test_tokens_match_another_reader_of_the_vocabulary(spark, corpus, corpus_rows):
    """The same vocabulary, read by an independent library."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    other = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    text = jobs.F.col("text")
    found = corpus.select("text", token_totals.subword_tokens(text), token_totals.word_tokens(text)).collect()
    assert bag(found) == bag((t, len(other.encode(t or "", add_special_tokens=False)), len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))
                             for t in (r[1] for r in corpus_rows))


def test_licenses_are_found_and_inherited(spark, corpus, nothing):
    rows = [("x/LICENSE", "Released under the MIT License."), ("x/a.txt", "plain words"), ("x/y/b.txt", "more words"),
            ("x/y/z/NOTICE", "This work is licensed under the GNU General Public License, version 3.0."), ("x/y/z/c.txt", None),
            ("x/y/z/d.txt", "words " * 100 + ". Licensed under the Apache License, Version 2.0."), ("w/e.txt", ""), (None, "text"),
            ("x/f.txt", "He lost his driving licence on the way home from the river yesterday.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"), ["path"]).collect()
    assert {r.path: (r.license, r.license_from, r.directory) for r in found} == {
        "x/LICENSE": ("MIT", "file", None), "x/a.txt": ("MIT", "directory", "x"), "x/y/b.txt": ("MIT", "directory", "x"),
        "x/y/z/NOTICE": ("GPL-3.0-only", "file", None), "x/y/z/c.txt": ("GPL-3.0-only", "directory", "x/y/z"),
        "x/y/z/d.txt": ("Apache-2.0", "file", None), "w/e.txt": (None, None, None), None: (None, None, None),
        "x/f.txt": ("MIT", "directory", "x")}
    assert licenses.scan_licenses(corpus, ["doc_id"], path="source").count() == corpus.count()
    assert licenses.scan_licenses(nothing, ["doc_id"], path="source").count() == 0


def test_real_licence_files_and_headers(spark):
    """Customary licence texts, wrapped over lines and in comments. A long
    licence file in the root speaks for all files without a notice."""
    mit = ("MIT License\n\nCopyright (c) 2024 A. Writer\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, "
           "including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, subject to the following conditions:\n\nThe above copyright notice and this permission notice "
           "shall be included in all\ncopies or substantial portions of the Software.\n")
    gpl = "                    GNU GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n" + "More terms follow here. " * 40
    header = ("/*\n * Some program.\n *\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
              "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
              " * (at your option) any later version.\n */\n" + "int x; " * 90)
    rows = [("LICENSE", mit, "MIT"), ("src/deep/a.c", "int main;", "MIT"), ("third/COPYING", gpl.format("3, 29 June 2007"), "GPL-3.0-only"),
            ("third/b.c", "int b;", "GPL-3.0-only"), ("old/COPYING.txt", gpl.format("2, June 1991"), "GPL-2.0-only"), ("old/x/y/c.c", "", "GPL-2.0-only"),
            ("src/d.c", header, "GPL-3.0-or-later"), ("src/e.py", "# SPDX-License-Identifier: Apache-2.0\n" + "x = 1\n" * 90, "Apache-2.0"),
            ("src/f.py", "# SPDX-License-Identifier: ISC\n" + "x = 1\n" * 90, "ISC"),
            ("src/g.py", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file\n" + "x = 1\n" * 90, "Apache-2.0")]
    found = licenses.scan_licenses(spark.createDataFrame([r[:2] for r in rows], "path string, text string"), ["path"]).collect()
    assert {r.path: r.license for r in found} == {path: name for path, _, name in rows}


def test_source_files_do_not_speak_for_their_directory(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a.c", "// SPDX-License-Identifier: GPL-3.0-only\nint a;"), ("b.c", "int b;"),
            ("src/deep/c.c", "int c;"), ("src/d.c", "// Licensed under the Apache License, Version 2.0.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"), ["path"]).collect()
    assert {r.path: (r.license, r.license_from) for r in found} == {
        "LICENSE": ("MIT", "file"), "a.c": ("GPL-3.0-only", "file"), "b.c": ("MIT", "directory"), "src/deep/c.c": ("MIT", "directory"),
        "src/d.c": ("Apache-2.0", "file")}


def test_similar_licences_are_told_apart(spark):
    bsd = ("Copyright (c) 2024, A. Writer\n\nRedistribution and use in source and binary forms are permitted.\n\n1. Redistributions of source code "
           "must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived "
             "from\n   this software without specific prior written permission.\n")
    rows = [("a/LICENSE", bsd, "BSD-2-Clause"), ("a/x.c", "int x;", "BSD-2-Clause"), ("b/LICENSE", bsd + third, "BSD-3-Clause"),
            ("c.py", "# SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"), ("d/d.py", "# spdx-license-identifier: mit", "MIT"),
            ("e/e.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
            ("f/COPYING", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", "LGPL-2.1-only"),
            ("g/UNLICENSE", "This is free and unencumbered software released into the public domain.", "Unlicense"),
            ("h/NOTICE", "Licensed under the House License, version 7.", "House-7")]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(files, ["path"]).collect()}
    assert {path: found[path] for path, _, name in rows[:-1]} == {path: name for path, _, name in rows[:-1]}
    assert found["h/NOTICE"] != "House-7"
    own = spark.createDataFrame([("House-7", rows[-1][1], False)], "license string, notice string, shared boolean")
    assert {r.path: r.license for r in licenses.scan_licenses(files, ["path"], templates=own).collect()}["h/NOTICE"] == "House-7"


def test_archives_round_trip(spark, as_tables):
    """Made-up pages; payloads hold record separators and header lines."""
    odd = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(5, "http://a.example/x y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://a.example/\r\nX: 1", "<p>é</p>"), (1, "u", None),
            (2, "u", ""), (4, "u", odd), (6, "u", odd * 3), (7, "u", "x" * 300_000), (8, "u", odd), (8, "u", odd), (None, "u", odd)]
    found = jobs.archive_pages(spark, as_tables(pages=spark.createDataFrame(rows, "page_id long, url string, html string")))
    import base64
    expected = []
    for i, _, html in rows:
        payload = (html or "").encode()
        first = min(r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None)
        again = i is not None and i != first
        expected.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if again else "response", first if again else None))
    assert bag(r[:5] for r in found.collect()) == bag(expected)
    twice = [(7, "u", "one payload"), (7, "u", "another one, longer"), (9, "u", "one payload"), (9, "u", "another one, longer")]
    found = jobs.archive_pages(spark, as_tables(pages=spark.createDataFrame(twice, "page_id long, url string, html string"))).collect()
    assert bag((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == bag(
        [(7, 11, "response", None), (7, 19, "response", None), (9, 11, "revisit", 7), (9, 19, "revisit", 7)])
    none = as_tables(pages=spark.createDataFrame([], "page_id long, url string, html string"))
    assert jobs.archive_pages(spark, none).count() == 0


def test_every_record_is_a_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "short"), (2, "u", "é" * 9_000_000), (3, "u", "short")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"), "2026-07-01T00:00:00Z")
    kinds = []
    for file in (tmp_path / "a").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            record = member.decompress(rest)
            rest = member.unused_data
            assert not record or (record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and record.count(b"WARC/1.1") == 1)
            kinds += re.findall(rb"WARC-Type: (\w+)", record)
        assert gzip.decompress(file.read_bytes())
    assert sorted(kinds) == [b"response", b"response", b"revisit"]
    assert sorted(r.payload_bytes or 0 for r in warc.read_archives(spark, str(tmp_path / "a")).collect()) == [0, 5, 18_000_000]


def test_merged_archives_keep_each_payload_once(spark, tmp_path):
    schema = "page_id long, url string, html string"
    first = spark.createDataFrame([(2, "u", "same"), (3, "u", "same"), (4, "u", "own")], schema)
    later = spark.createDataFrame([(1, "v", "same"), (5, "v", "other é")], schema)
    folders = [str(tmp_path / name) for name in ("first", "later", "merged", "lone")]
    for pages, folder in zip((first, later), folders):
        warc.write_archives(pages, folder, "2026-07-01T00:00:00Z")
    warc.merge_archives(spark, folders[:2], folders[2], "2026-07-02T00:00:00Z")
    found = warc.read_archives(spark, folders[2], with_payload=True).collect()
    assert {r.record_id: (r.refers_to, r.payload and r.payload.decode()) for r in found} == {
        "1": (None, "same"), "2": ("1", None), "3": ("1", None), "4": (None, "own"), "5": (None, "other é")}


def test_jobs_return_every_document(spark, corpus, corpus_rows, benchmark, as_tables):
    folder = as_tables(documents=corpus, benchmark=benchmark)
    ids = Counter(r[0] for r in corpus_rows)
    for job in (jobs.mixed_sources, jobs.near_duplicate_groups, jobs.benchmark_contamination, jobs.balanced_shards,
                jobs.personal_data, jobs.exact_duplicate_groups, jobs.document_languages):
        assert Counter(r[0] for r in job(spark, folder).collect()) == ids, job.__name__
    crc = {r.doc_id: r.text_crc32 for r in jobs.balanced_shards(spark, folder).collect()}
    assert all(crc[r[0]] == zlib.crc32((r[1] or "").encode()) for r in corpus_rows if r[0] is not None)
