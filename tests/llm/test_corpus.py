"""The text corpus operators on small tables, against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import string
import uuid
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm import (exact_dedup, licenses, mixing, near_duplicates, packing, personal_data, quality, secrets, token_files,
                          token_ids, toxicity)
from basketry.llm.components import components

SCHEMA = "doc_id long, text string, lang string, ids string, length string"  # the last two clash with names the operators use
WORDS = ["river", "stone", "lamp", "green", "walks", "under", "seven", "bridges", "slowly", "the", "of", "and", "to", "in"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en" if k % 5 else None, None, "x") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (0, 50, 119)]
    return [None, "", " \t\n", "One.", "one.", base, base, base.upper(), *near, prose(2, 60), prose(3, 30_000), "a  b   c\n\n d \x85 é",
            "mail me@site.example or +1 (555) 010-9999, 10.0.0.1 and 4111 1111 1111 1111", prose(1, 60) + " " + prose(4, 60),
            "one <|endoftext|> two<|startoftext|>", "It's \u00c9t\u00e9 Stra\u00dfe  don't\u0130 \u03a3 na\u0131ve\u0301 e\u0301 X"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def plain_tokenizer(name):
    return Tokenizer.from_file(tokenizer(name))


def encoded(name, text, end):
    tool = plain_tokenizer(name)
    return np.array(tool.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_variable_length_code_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 5, 1000):
        numbers = rng.integers(0, 1 << 32, n, dtype=np.uint32) >> rng.integers(0, 32, n, dtype=np.uint32)
        assert (token_files.decompress(token_files.compress(numbers), n) == numbers).all()


def test_token_files_hold_every_text(docs, texts):
    got = {r["doc_id"]: r for r in token_files.token_digests(docs, tokenizer("word_bpe_49k.json"), end_id=1).collect()}
    start = 0
    for k, text in enumerate(texts):
        ids = encoded("word_bpe_49k.json", text, 1)
        assert (got[k]["start"], got[k]["n_tokens"], got[k]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_piece_once(docs, texts):
    rows = packing.packed_sequences(docs.unionAll(docs), tokenizer("byte_bpe_50k.json"), end_id=2, max_tokens=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        both = sorted(pieces[k])
        assert b"".join(ids for _, ids in both[::2]) == encoded("byte_bpe_50k.json", text, 2).tobytes()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_pieces_of_a_frequent_length_are_numbered_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 50)
    lengths = [64] * 700 + [30] * 301 + [1, 2, 3]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    sequences = defaultdict(list)
    for r in packing.pack(pieces, order=("doc_id",), max_tokens=64).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(n for places in sequences.values() for _, n in places) == sorted(lengths) and len(sequences) == 851
    for places in sequences.values():
        ends = [0, *(offset + n for offset, n in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    bits = ["a", "The", "don't", "I'LL", "\u0130", "\u03a3\u03b1\u03c2", "\u039f\u0394\u039f\u03a3", "e\u0301", "\xc9", "\u0301", " ", " ", "  ", "   ", "\n", " \n",
            "\t", "\r\n", "\xa0", "\x85", ".", ",", "...", "!?", "12", "3.5", "<|endoftext|>", "<|EndOfText|>", "<|", "_", "\xdf", "x\xb2", "\U0001f600",
            "\u201cq\u201d", "\u4e2d\u6587", "'s", "\u200b", "\x00", "\x7f"]
    rng = random.Random(4)
    made = [None, *("".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(5000))]
    with open(tokenizer(name), encoding="utf-8") as file:
        tool = token_ids.Encoder(file.read(), "<u4")
    for _ in range(2):  # the second time, all stretches are known
        got = tool.encode(pa.array(made), 7).to_pylist()
        assert got == [encoded(name, text, 7).tobytes() for text in made]


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_keeps_all_capacities(score):
    counts = {n: 1 + n % 7 for n in range(1, 77, 3)}
    runs = packing.best_fit(counts, (100, 3, 6000), (1.0, 0.5, 0.5), score)
    bins = defaultdict(list)
    for r in runs.itertuples():
        for k in range(r.n):
            bins[r.sequence + k // r.per_sequence].append(r.length)
    assert Counter(n for b in bins.values() for n in b) == counts
    assert all(sum(b) <= 100 and len(b) <= 3 and sum(n * n for n in b) <= 6000 for b in bins.values())


def test_exact_copies_and_a_second_batch(spark, docs, texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[(text or "").translate(lower)].append(k)
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    index = exact_dedup.open_index(spark, f"digests_{uuid.uuid4().hex}")
    assert {tuple(r) for r in exact_dedup.add_documents(docs, index).collect()} == want
    later = spark.createDataFrame([(100, "ONE."), (101, "new"), (102, "New")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.add_documents(later, index).collect()}
    assert got == {100: (4, False), 101: (102, False), 102: (102, True)}
    assert spark.table(index).count() == len(groups) + 1


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = list(map(shingles, texts))
    linked = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    own = list(range(len(sets)))
    for _ in own:
        own = [min([own[k], *(own[j] for j in near)]) for k, near in enumerate(linked)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (own[k], len(near)) for k, near in enumerate(linked)} and len(linked[5]) == 5


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_personal_data_and_revealing_words(spark, docs):
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(docs).collect()}
    assert got[14]["spans"] == "email:5:20,ip:43:51,card:56:75,phone:24:41" and got[0]["spans"] == got[1]["spans"] == ""
    told = [f"{prose(k, 30)} zanzibar write to boss@firm.example" for k in range(8)] + [prose(k, 30) for k in range(100, 2100)]
    found = personal_data.find_personal_data(table(spark, told + ["Only Zanzibar here"]))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(found).collect()}
    assert masked[0].endswith("[EMAIL]") and "zanzibar" not in masked[0] and masked[len(told)] == "Only  here"
    assert masked[20] == told[20]


def test_words_reveal_frequent_entities_and_in_small_corpora(spark):
    hot = [f"{prose(k, 30)} zanzibar write to boss@firm.example" if k % 3 == 0 else prose(k, 30) for k in range(300)]
    rare = [f"{prose(k, 30)} timbuktu write to aide@firm.example" for k in range(1000, 1006)]
    plain = [prose(k, 30) + " write to us" for k in range(2000, 2200)]
    found = personal_data.find_personal_data(table(spark, hot + rare + plain)).collect()
    assert Counter(w["value"] for r in found for w in r["words"]) == {"zanzibar": 100, "timbuktu": 6}


def test_license_notices(spark):
    made = ["Some words.\nLicensed under the Apache License, Version 2.0.", "licensed under the MIT license", "The license of the poet.", None, ""]
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(table(spark, made)).collect()}
    assert got == {0: "Apache-2.0", 1: "MIT", 2: None, 3: None, 4: None}


def test_license_texts(spark):
    mit = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
    third = """
3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    made = {mit: "MIT", " ".join(mit.split()[6:]): "MIT", "\n".join(" * " + line for line in mit.split("\n")): "MIT", bsd: "BSD-2-Clause",
            bsd + third: "BSD-3-Clause"}
    public = "By exercising the Licensed Rights (defined below), You accept and agree to be bound by\nthe terms and conditions of this " \
             "Creative Commons {} 4.0 International Public\nLicense (\"Public License\")."
    made |= {public.format("Attribution"): "CC-BY-4.0", public.format("Attribution-ShareAlike"): "CC-BY-SA-4.0",
             public.format("Attribution-NonCommercial"): "CC-BY-NC-4.0",
             "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": "GPL-3.0",
             "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": "MPL-2.0",
             "      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n   TERMS": "Apache-2.0"}
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(table(spark, list(made))).collect()}
    assert got == dict(enumerate(made.values()))


def test_secrets(spark):
    assert secrets.guess_cost("password1") < 3 < secrets.guess_cost("qwertyuiop2012aaaaaa") < 8 < secrets.guess_cost("vK8#zq!2Lw")
    made = ['Token = "abcdefgh12"', "pwd: vK8#zq!2Lw and pwd: password1", "AKIA" + "B" * 12 + " " + "a1" * 16, None]  # no real credentials
    got = {r["doc_id"]: r["spans"] for r in secrets.secret_report(table(spark, made)).collect()}
    assert {k: re.sub(r":\d+", "", v) for k, v in got.items()} == {0: "assign", 1: "guess", 2: "access,hex", 3: ""}


def test_secrets_after_any_announcing_word():
    # No real credentials: all values are made up for the test.
    for text, value in (("password: vK8#zq!2Lw", "vK8#zq!2Lw"), ("Authorization: Bearer q7Rk2mZx9TbV", "q7Rk2mZx9TbV"),
                        ("db_secret='x!9Qf$7mLp2'", "x!9Qf$7mLp2"), ("token=abcdefgh#K9!vQ2z", "abcdefgh#K9!vQ2z"),
                        ("token: password: vK8#zq!2Lw", "vK8#zq!2Lw"), ("auth: password=vK8#zq!2Lw", "password=vK8#zq!2Lw")):
        assert [text[start:end] for start, end, _ in secrets.find_secrets(text)[1]] == [value]
    assert secrets.find_secrets("api_key: q7Rk2mZx9TbV") == ([(0, 21, "assign")], [])
    assert secrets.find_secrets("password: password1, Authorization: Negotiate") == ([(0, 19, "assign")], [])


def test_quality_counts(docs, texts):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(got) == len(texts) and got[0]["n_words"] == 0 and got[0]["base_failed"]
    for k, text in enumerate(texts):
        words = re.findall("[^ \t-\r]+", text or "")
        places = defaultdict(list)
        for at in range(len(words) - 7):
            places[tuple(words[at:at + 8])].append(at)
        repeated = {j for found in places.values() if len(found) > 1 for at in found for j in range(at, at + 8)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_quality_rejects_texts_without_the_words_of_their_language(spark):
    rng = random.Random(5)

    def text(lang, n, share=0.4):
        common = quality.COMMON_WORDS.get(lang, [])
        return " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("aeinrst", k=6)) for _ in range(n))

    made = [(lang, text(lang, n)) for lang in ("en", "de", "fr", "es") for n in (60, 120, 400) for _ in range(20)]
    odd = [("en", text("de", 120)), ("es", text("fr", 120)), ("fr", text("es", 400)), ("de", text("none", 120, 0)), ("en", text("none", 400, 0))]
    rows = [(k, t, lang) for k, (lang, t) in enumerate(made + odd)]
    got = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [k for k, kept in sorted(got.items()) if not kept] == list(range(len(made), len(rows)))


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(3)
    made = [". ".join(prose(40 * k + s, 8) + (" vilewordish" + rng.choice("abc") if k % 4 == 0 and s == k % 3 else "") for s in range(3)) for k in range(240)]
    df = table(spark, made + [None, ""])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(df, toxicity.learn(df, labels)).collect()}
    assert all((got[k]["score"] >= 0.7) == (k % 4 == 0) for k in range(240)) and got[240]["score"] == got[241]["score"] == 0
    assert "vilewordish" in made[200][got[200]["sentence_start"]:got[200]["sentence_end"]]
    assert toxicity.drop_toxic(df, labels).count() == 182
    assert toxicity.learn(df, labels.where("toxic = 0")) == ({}, 0.0)


def test_mixing_reaches_the_targets(spark):
    made = [("the cat and the dog of " if k % 4 else "der hund und die katze von ") + prose(k, 20) for k in range(400)]
    df = spark.createDataFrame([(k, t, "en" if k % 4 else "de") for k, t in enumerate(made)] + [(400, None, None)], "doc_id long, text string, lang string")
    rows = mixing.mixing_rates(df, df, {"en": 0.5, "de": 0.5}, domain="lang").collect()
    tokens = {d: sum(r["rate"] * r["tokens"] * r["domains"][d] for r in rows) for d in ("en", "de")}
    assert len(rows) == 401 and abs(tokens["en"] / sum(tokens.values()) - 0.5) < 0.01 and min(r["rate"] for r in rows) >= 0
    mixed = mixing.mix(df, df, {"en": 0.5, "de": 0.5}, domain="lang", min_rate=1.0)
    assert mixed.columns == df.columns and {r["doc_id"] for r in mixed.collect()} == set(range(401))


def test_mixing_counts_words_and_tells_of_missed_targets(spark):
    df = spark.createDataFrame([(0, None, "en"), (1, "", "en"), (2, "\n one\t two ", "en"), (3, "eins zwei drei", "de")],
                               "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["tokens"] for r in mixing.mixing_rates(df, df, {"en": 1.0}, domain="lang").collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3}
    with pytest.warns(UserWarning, match="off its target"):  # fewer tokens than one use of each document has
        mixing.mixing_rates(df, df, {"en": 0.5, "de": 0.5}, domain="lang", min_rate=1.0, total_tokens=2.0)


def test_repeated_rows_and_rows_without_an_id(spark, texts):
    rows = [(k, t, "en") for k, t in enumerate(texts)] * 2 + [(None, t, None) for t in texts]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (None, 1)], "doc_id long, toxic int")
    for result in (exact_dedup.mark_copies(df), near_duplicates.near_duplicates(df), personal_data.personal_data_report(df),
                   licenses.scan_licenses(df), secrets.secret_report(df), quality.judge(df), toxicity.toxicity_report(df, labels),
                   mixing.mixing_rates(df, df, {"en": 1.0}, domain="lang"),
                   token_files.token_digests(df, tokenizer("word_bpe_49k.json"), end_id=1)):
        assert Counter(r["doc_id"] for r in result.collect()) == Counter(k for k, *_ in rows)
    spans = {(r["doc_id"], r["spans"]) for r in personal_data.personal_data_report(df).collect() if r["spans"]}
    assert spans == {(k, "email:5:20,ip:43:51,card:56:75,phone:24:41") for k in (14, None)}
    links = {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicates(df).collect()}
    assert links[5] == 11 and links[None] == 0


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (exact_dedup.mark_copies(none), near_duplicates.near_duplicates(none), personal_data.personal_data_report(none),
                   licenses.scan_licenses(none), secrets.secret_report(none), quality.judge(none), toxicity.toxicity_report(none, labels),
                   mixing.mixing_rates(none, none, {"en": 1.0}, domain="lang"),
                   packing.packing_plan(none, tokenizer("byte_bpe_50k.json"), end_id=2),
                   token_files.token_digests(none, tokenizer("word_bpe_49k.json"), end_id=1)):
        assert result.collect() == []


def test_a_batch_added_again_gets_the_same_answer(spark, docs):
    index = exact_dedup.open_index(spark, f"digests_{uuid.uuid4().hex}")
    first, again = (sorted(map(str, exact_dedup.add_documents(docs, index).collect())) for _ in range(2))
    assert first == again


def test_dropping_copies_keeps_every_distinct_text(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 1), (1, "b", 2), (None, "A", 3), (None, "c", 4)], "doc_id long, text string, _sha int")
    assert {tuple(r) for r in exact_dedup.drop_copies(df).collect()} == {(2, "a", 1), (1, "b", 2), (None, "c", 4)}


def test_personal_data_equals_brute_force(spark):
    rng = random.Random(12)
    parts = ["a.b+c@site.example", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+49 30 1", "\U0001f600", " ", " and ", ".", "7", "-", "@"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(300)] + ["me@site.example, " * 5000]

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
             ("card", "[0-9]([\\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    for r in personal_data.personal_data_report(table(spark, made)).collect():
        want = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, rule, fits in rules for m in re.finditer(rule, made[r["doc_id"]]) if fits(m))
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest(), made[r["doc_id"]][:200]


def test_licences_that_differ_in_a_word_or_a_version(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by " \
          "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons {} License."
    made = {gnu.format("General", "2"): "GPL-2.0", gnu.format("General", "3"): "GPL-3.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
            gnu.format("Affero General", "3"): "AGPL-3.0", gnu.format("General", "9"): None,
            work.format("Attribution-NoDerivatives 4.0 International"): "CC-BY-ND-4.0", work.format("Attribution 3.0 Unported"): "CC-BY-3.0",
            work.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0",
            "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
            "the above\ncopyright notice and this permission notice appear in all copies.": "ISC"}
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(table(spark, list(made))).collect()}
    assert got == dict(enumerate(made.values()))


def test_plain_words_are_no_secrets(spark):
    # No real credentials: all values are made up for the test.
    made = ["auth: disabled", "credentials: include", "pass: through the gate", "pwd: vK8#zq!2Lw", "They include a disabled gate.", "through and Through"]
    got = {r["doc_id"]: r["spans"] for r in secrets.secret_report(table(spark, made)).collect()}
    assert got == {k: "guess:5:15" if k == 3 else "" for k in range(len(made))}
