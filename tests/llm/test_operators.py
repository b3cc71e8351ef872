"""Text operators against brute force, round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from costlens.llm.chat_format import conversation_digests, format_conversations
from costlens.llm.decontamination import benchmark_passages
from costlens.llm.jaccard_join import jaccard_groups
from costlens.llm.language_mixture import fit_languages, language_of
from costlens.llm.licenses import align, find_licenses
from costlens.llm.piece_tokenizer import PieceModel, pieces_of, text_of
from costlens.llm.quality_rules import quality_verdicts
from costlens.llm.shards import balanced_shards, longest_first
from costlens.llm.toxicity import Lexicon, fit_lexicon, toxicity_of
from costlens.llm.warc_archive import read_archives, write_archives
from costlens.llm.workspace import new_folder

DOCS = "doc_id long, text string, pivot string, n_shingles string"
ODD_TEXTS = [None, "", " \n\t", "one", "Two words", "a b c d e", "▁ ñ \U0001f600  x\r\n", "x" * 3000, "tab\tand  spaces "]


def _docs(spark, texts):
    """Documents with ids from 0 and extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, t, "p", "n") for i, t in enumerate(texts)], DOCS)


def _prose(seed, n):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") * pick.randint(1, 3) + str(pick.randint(0, 40)) for _ in range(n)]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_groups_equal_brute_force(spark):
    base, texts = _prose(1, 120), list(ODD_TEXTS) + ["one", "ONE"]
    for k in range(60):  # copies with more and more changed words, and texts that only share a passage
        changed = list(base)
        for i in random.Random(k).sample(range(120), k % 12):
            changed[i] = f"w{k}"
        texts += [" ".join(changed), " ".join(base[:30] + _prose(k + 100, 60))]
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_groups(_docs(spark, texts).limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    lines = {"en": "the cat and the dog were with them in this house", "de": "der hund und die katze sind nicht in dem haus"}
    rows = [(i, text, lang) for i in range(6) for lang, text in lines.items()]
    model = fit_languages(spark.createDataFrame(rows + [(9, None, "en"), (9, "x", None)], "id long, text string, lang string"))
    texts = [*lines.values(), f"{lines['en']}. " * 20 + f"{lines['de']}. " * 10, "123 ...", None]
    found = [r.f for r in _docs(spark, texts).orderBy("doc_id").select(language_of("text", model).alias("f")).collect()]
    assert [f.lang_pred for f in found] == ["en", "de", "en", "und", "und"]
    assert set(found[2].languages) == {"en", "de"} and 0.5 < found[2].score < 0.8 and found[4].score == 0


def test_all_languages_of_a_text_are_found(spark):
    lines = {lang: " ".join(f"{a}{b}{a}" for a in letters for b in letters) for lang, letters in
             {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst", "ee": "uvwxy"}.items()}
    model = fit_languages(spark.createDataFrame([(text, lang) for lang, text in lines.items()], "text string, lang string"))
    texts = [" ".join(f"{lines[lang]} " * 10 for lang in sorted(lines)[:n]) for n in range(1, 6)]
    found = [r.f for r in _docs(spark, texts).orderBy("doc_id").select(language_of("text", model).alias("f")).collect()]
    assert [sorted(f.languages) for f in found] == [sorted(lines)[:n] for n in range(1, 6)]
    assert all(abs(share - 1 / n) < 0.05 for n, f in enumerate(found[1:], 2) for share in f.shares)


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "a\\b <|im_end|>\n[INST] </s>"), (1, 1, "assistant", "x"), (1, 2, "assistant", "<|im_part|>\\"),
            (1, 2, None, None), (2, None, "assistant", ""), (None, 0, "us\ner", "[[INST]")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv in (1, 2, None):
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv)
        said, loss = "".join(f"{r}\n{x}\n" for _, r, x in own), "".join(x for _, r, x in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = format_conversations(turns.where("conv_id = 1")).first().formatted
    assert text.count("<|im_start|>") == 4 and "</s>" not in text


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 5000]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    manifest = write_archives(pages, folder, file_bytes=200)
    got = {r.page_id: r for r in read_archives(manifest, folder).collect()}
    assert manifest.count() > 1 and manifest.agg(F.sum("records")).first()[0] == 6
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to is not None} == {2: ("revisit", 0), 4: ("revisit", 3)}
    assert [got[i].payload_bytes for i in range(6)] == [len((h or "").encode()) for h in html]
    again = write_archives(pages, new_folder(spark, "test"), file_bytes=200)
    assert {tuple(r) for r in again.select("name", "sha256").collect()} == {tuple(r) for r in manifest.select("name", "sha256").collect()}
    assert write_archives(pages.limit(0), new_folder(spark, "test")).count() == 0


def test_archive_shards_are_even_for_any_ids(spark):
    """One far-off id, many equal ids, many without one, and rows that repeat."""
    ids = [*range(40), 1 << 62, -(1 << 62), *[7] * 60, *[None] * 60, 3, 3]
    html = [f"<p>{i % 150}</p>" * 200 for i in range(len(ids) - 2)] + ["<p>3</p>" * 200] * 2
    pages = spark.createDataFrame([(i, f"http://example.com/{k}", h) for k, (i, h) in enumerate(zip(ids, html))], "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    manifest = write_archives(pages, folder, shard_bytes=20_000)
    records = [r.records for r in manifest.collect()]
    assert sum(records) == len(ids) and max(records) <= 14 and len(records) >= 15
    got = read_archives(manifest, folder).collect()
    first = {}
    for i, h in zip(ids, html):
        first[h] = min(first.get(h, i), i, key=lambda x: (x is None, x))
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    want = [(i, len(h), digest(h), None if i is None or first[h] == i else first[h]) for i, h in zip(ids, html)]
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == Counter(want)


def test_quality_measures_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c d e f a b c d e f g", "x x x x x x x x", "l one\nl one\n\n\n$ # l", " ".join(_prose(3, 80))]
    got = {r.doc_id: r for r in quality_verdicts(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        want = (len(words), len("".join(words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_toxicity_sees_through_disguise_and_spares_exceptions(spark):
    lexicon = Lexicon({" moron ": 6.0, " trash": 5.0}, ("trash can",))
    toxic = ["you M0R0N", "you mоrоn", "what trash", "“moron”", "ｍｏｒｏｎ!", "mo\u200bron", "you moron…", "—moron—"]
    clean = ["a trash can", "Trash  can.", "oxymoron", "", None]
    found = [r.f.score >= 0.3 for r in _docs(spark, toxic + clean).orderBy("doc_id").select(toxicity_of("text", lexicon).alias("f")).collect()]
    assert found == [True] * len(toxic) + [False] * len(clean)


def test_terms_equal_a_search_for_each_term(spark):
    terms, phrases = {" ab": 1.0, " abc ": 2.5, " ca": 0.5, " b ": 1.5}, ("abc b", "ca ab", "b b")
    texts = [" ".join(random.Random(i).choice(["ab", "abc", "b", "ca", "cab", "x"]) for _ in range(i)) for i in range(60)]
    lexicon = Lexicon(terms, phrases)
    got = _docs(spark, texts).orderBy("doc_id").select(toxicity_of("text", lexicon).alias("f")).collect()
    for text, row in zip(texts, got):
        folded, best = f" {text} ", {}
        spared = [(i, i + len(p) + 2) for p in phrases for i in range(len(folded)) if folded.startswith(f" {p} ", i)]
        for term, weight in terms.items():
            for i in range(len(folded)):
                if folded.startswith(term, i) and not any(a <= i and i + len(term) <= b for a, b in spared):
                    best[i] = max(best.get(i, 0), weight)
        want = 1 - math.exp(-sum(best.values()) / (1 + math.log1p(folded.count(" ") / 100)))
        assert row.f.score == pytest.approx(want)


def test_lexicon_is_learned_from_labels(spark):
    texts = [" ".join(_prose(i, 40) + ["blarg"] * (i % 4 == 0) + _prose(i + 500, 20)) for i in range(200)]
    docs, labels = _docs(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert [t.strip() for t in fit_lexicon(docs, labels).weights] == ["blarg"]
    assert not fit_lexicon(docs, labels.where("toxic = 0")).weights
    assert not fit_lexicon(docs.limit(0), labels).weights


def test_exceptions_are_learned_from_clean_texts(spark):
    # 300 toxic texts with an insult, and 900 clean ones, of which a few name a harmless thing by the same word.
    texts = [" ".join(_prose(i, 30) + (["blarg"] if i < 300 else ["blarg", "bin"] if i < 306 else []) + _prose(i + 5000, 20)) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(1200)], "doc_id long, toxic int")
    lexicon = fit_lexicon(_docs(spark, texts), labels, least_odds=3.0)
    assert [t.strip() for t in lexicon.weights] == ["blarg"] and lexicon.exceptions == ("blarg bin",)


def test_pieces_round_trip(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    model = PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, "The quick brown fox, naïve façade.\n\n\tcode  = 1;", "日本語のテキスト"]
    rows = _docs(spark, texts).select("text", pieces_of("text", model).alias("p")).select("text", "p", text_of("p", model).alias("back")).collect()
    assert all(r.text == r.back for r in rows)
    assert [len(r.p) for r in rows if r.text == "one"] == [1]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [*ODD_TEXTS, *(" ".join(_prose(i % 300, 30)) for i in range(400))]
    rows = balanced_shards(_docs(spark, texts), 4).collect()
    loads, homes = Counter(), {}
    for r in rows:
        loads[r.shard] += r.size
        assert homes.setdefault(texts[r.doc_id] or "", r.shard) == r.shard and r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert max(loads.values()) - min(loads.values()) < 3500  # the longest text
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_benchmark_passages_are_found(spark):
    items = [" ".join(_prose(i + 900, 20 + i)) for i in range(12)] + ["three word item", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[3].split()
    changed[-1] = "other"
    texts = [*ODD_TEXTS, *(" ".join(_prose(i, 50) + [items[i].upper()] + _prose(i + 40, 50)) for i in range(12)),
             " ".join(_prose(77, 9) + changed), "a three word item here", " ".join(items[5].split()[:12])]
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(_docs(spark, texts), benchmark).collect()}
    n = len(ODD_TEXTS)
    assert got == {(n + i, i) for i in range(12)} | {(n + 12, 3), (n + 13, 12)}


def test_benchmark_items_are_found_in_shorter_texts(spark):
    item = _prose(5, 59)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "a five word item here")], "item_id long, text string")
    texts = [" ".join(words) for words in (item[:-1], item[4:], item[:30], "a five word item".split())]
    got = [(r.doc_id, r.item_id, round(r.similarity, 3), r.first_word, r.n_words)
           for r in benchmark_passages(_docs(spark, texts), benchmark).orderBy("doc_id").collect()]
    assert got == [(0, 1, round(54 / 55, 3), 0, 58), (1, 1, round(51 / 55, 3), 0, 55)]


def test_licenses_are_aligned(spark):
    assert align("x a b y c".split(), "a b c".split()) == [(1, 0), (2, 1), (4, 2)]
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [*ODD_TEXTS, f"the words {notice}\nmore {notice} the end", "license of the version", "Released under the MIT License."]
    got = [(r.doc_id, r.license, r.first_word) for r in find_licenses(_docs(spark, texts)).orderBy("doc_id", "first_word").collect()]
    n = len(ODD_TEXTS)
    assert got == [(n, "Apache-2.0", 2), (n, "Apache-2.0", 10), (n + 2, "MIT", 0)]


def test_licenses_of_one_family_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it\n * under the terms of the GNU {}General Public License "
              "as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.")
    kinds = {"GPL-3.0": ("program", "", "3"), "GPL-2.0": ("program", "", "2"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
             "LGPL-3.0": ("program", "Lesser ", "3"), "LGPL-2.0": ("library", "Library ", "2"), "AGPL-3.0": ("program", "Affero ", "3")}
    texts = [header.format(*kind) for kind in kinds.values()] + [header.format("program", "", "9"), header.format("program", "Other ", "3")]
    texts += ["This work is licensed under the GNU Affero General Public License, version 3.0", "Licensed under CC BY ND 4.0"]
    got = [(r.doc_id, r.license) for r in find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*enumerate(kinds), (8, "AGPL-3.0")]


def test_licenses_are_found_beside_their_own_words(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = ["## License\nLicensed under the Apache License, Version 2.0", "MIT License. Released under the MIT License", f"License\n\n{header}",
             "Released under the MIT License. License text: see the License file"]
    got = [(r.doc_id, r.license, r.first_word, r.n_words) for r in find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(0, "Apache-2.0", 2, 7), (1, "MIT", 2, 5), (2, "GPL-3.0", 1, len(header.split())), (3, "MIT", 0, 5)]


def test_licenses_are_found_inside_markup(spark):
    texts = ["see **Licensed under the MIT License**", "Released under the [MIT License](LICENSE)", "<p>Released under the MIT License</p>", "a <b>MIT</b> style",
             "#Licensed under the Apache License, Version 2.0", "/*\n * Licensed under the\n * Apache License, Version 2.0\n */", "“Licensed under the MIT License”"]
    got = [(r.doc_id, r.license, r.first_word, r.n_words) for r in find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert [(doc, name) for doc, name, _, _ in got] == [(0, "MIT"), (1, "MIT"), (2, "MIT"), (4, "Apache-2.0"), (5, "Apache-2.0"), (6, "MIT")]
    assert got[0][2:] == (1, 5) and got[4][2:] == (2, 8)
