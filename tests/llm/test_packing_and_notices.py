"""Packing against its laws and the tokenizer library; notices against plain searches."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import best_fit, notices
from tidemark.llm.common import written
from tidemark.llm.texts import vocabulary_file

TEXTS = [
    None, "", " ", "Word", "don't STOP, it's 'ok'", "<|endoftext|> a<|endoftext|>", "<|ENDOFTEXT|>", "one\x1ctwo three", "ÄÖ näive café. ΣΑΣ İx",
    "a.b,c!! d... (e) [f] g-h i--", "12345 9,000.50 x2y", "漢字 \U0001f642\U0001f642", "the cat " * 9000, "x" * 3000, "²½ x́y",
]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, 3, "x") for k, t in enumerate(texts)], "doc_id long, text string, length int, block string")


def test_packed_pieces_are_the_documents(spark):
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = best_fit.pack_texts(frame(spark), path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        cut = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        want = [(i, 2048 * i, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for i, c in enumerate(cut)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[k]) == want, (k, t and t[:30])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_holds(spark, rule):
    draw = random.Random(1)
    pieces = written(spark.createDataFrame([(draw.randint(1, 100),) for _ in range(600)], "length long"), "lengths")
    rows = best_fit.pack(pieces, 100, 3, 6000, rule, 200).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append(r.length)
    assert sorted(x for b in bins.values() for x in b) == sorted(r.length for r in pieces.collect())
    assert all(len(b) == 1 or (sum(b) <= 100 and len(b) <= 3 and sum(x * x for x in b) <= 6000) for b in bins.values())


def test_few_sequences():
    draw = np.random.default_rng(2)
    length = np.clip(draw.lognormal(6, 1, 8000).astype(int), 1, 2048)
    bins, _ = best_fit.best_fit(np.stack([length, np.ones(len(length)), length.astype(float) ** 2], 1), np.array([2048, 2048, 2048.0**2]))
    assert bins.max() + 1 <= -(-length.sum() // 2048) * 1.01 + 1


NOTICES = [
    None, "", "cc by", "CC-BY, cc by cc by!", "The MIT\nLicense. mit licenses", "xcc by", "GNU general public\t license and Apache License, apache  license",
    "émit license", "Released undr the MIT Licence!", "licensed undeer the apoche license", "Redistribution and use in sorce and binary form", "rights reserved", "All right reserved 2020", "word " * 50_000 + "mit license",
]


def test_places_match_word_lists(spark):
    got = {r.doc_id: r for r in notices.scan_notices(frame(spark, NOTICES)).collect()}
    for k, t in enumerate(NOTICES):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        want = {(label, i) for p, label in notices.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
        assert got[k].n_words == len(words)
        assert {(p.label, p.word) for p in got[k].places} == want and len(got[k].places) == len(want), k
    labels = {k: {m.label for m in r.matches} for k, r in got.items()}
    assert labels[8] == {"mit"} and labels[9] == {"apache"} and labels[10] == {"bsd"} and labels[11] == set() and labels[12] == {"reserved"}
    assert (got[8].matches[0].first_word, got[8].matches[0].last_word, got[8].matches[0].edits) == (0, 4, 2)


def test_seeds_miss_no_match_within_the_edits():
    draw = random.Random(4)
    notice = notices.prepare("released under the mit license", "mit")
    for _ in range(300):
        text = list("released under the mit license")
        for _ in range(draw.randint(0, notice.edits)):
            at = draw.randrange(1, len(text) - 1)
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "q", "z"])
        line = b" before %s after " % re.sub(" +", " ", "".join(text)).encode()
        whole = notice.pattern.search(line)
        assert bool(notices.find_fuzzy(line, notice)) == bool(whole), line


def test_many_matches_in_one_text(spark):
    found = notices.scan_notices(frame(spark, ["cc by " * 80_000 + "mit licence"])).first()
    assert [p.word for p in found.places] == list(range(0, 160_000, 2))
    assert {(m.label, m.first_word, m.last_word) for m in found.matches} == {("mit", 160_000, 160_001)}


def test_short_names_with_errors(spark):
    texts = ["under the MIT Licence", "Apache Licence 2.0", "GNU Genral Public License", "a mint lice fence"]
    rows = sorted(notices.scan_notices(frame(spark, texts)).collect())
    assert [sorted({m.label for m in r.matches}) for r in rows] == [["mit"], ["apache"], ["gpl"], []]


def test_a_full_cache_keeps_words_in_use(monkeypatch):
    plain = best_fit.WordEncoder(vocabulary_file("word_bpe_49k.json"))
    monkeypatch.setattr(best_fit, "CACHED", 20)
    small = best_fit.WordEncoder(vocabulary_file("word_bpe_49k.json"))
    draw = random.Random(1)
    for _ in range(30):
        texts = [" ".join(draw.choices(["the", "of", "and.", "x9", "word", f"w{draw.random()}", "Über!"], k=12)) for _ in range(4)]
        assert small.encode(texts) == plain.encode(texts)
        assert len(small.cache) < 120


def test_long_words_do_not_pile_up_in_the_cache(monkeypatch):
    monkeypatch.setattr(best_fit, "CACHED_CHARS", 5000, raising=False)
    encoder = best_fit.WordEncoder(vocabulary_file("word_bpe_49k.json"))
    for k in range(100):
        encoder.encode([chr(0x4E00 + k) * 1000])  # made up: a text without any space
    assert sum(map(len, [*encoder.cache, *encoder.older])) <= 2 * 6000
