"""Exact copies, quality measurements and URL rules against plain Python over small and odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import exact_copies, quality_rules, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, length int, id string"  # the last two clash with working columns
TEXTS = [
    None, "", "  ", " ", "one", "one two", "a b c", "a b c a b c", "a  b\tc", "a b\nc", "x x x x x x", "ä ö\u00a0ü #$%",
    "line\nline\n\nline\n \n", "!! !! wow !!", "long " * 30_000, "a b c " * 40 + "tail", "a b c", "q\x0bw\x0ce\rr",
]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)


def repeats(words):
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    return len({i + d for i, g in enumerate(grams) if seen[g] > 1 for d in range(3)})


def test_copies_match_grouping_by_normalised_text(spark):
    groups = defaultdict(list)
    for k, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(k)
    want = {(k, g[0], len(g), k == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in exact_copies.mark_copies(frame(spark)).collect()} == want


@pytest.mark.parametrize("prefix", [1, 4])
def test_texts_with_equal_length_and_prefix_stay_apart(spark, prefix):
    rows = exact_copies.mark_copies(frame(spark, ["aaaaaab", "aaaaaac", "aaaaaab"]), prefix_chars=prefix).collect()
    assert {(r.doc_id, r.keep_id) for r in rows} == {(0, 0), (1, 1), (2, 0)}


def test_copies_beyond_the_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "small_side", lambda table: (table, False))
    rows = exact_copies.mark_copies(frame(spark, ["a", "b", "a", None, ""])).collect()
    assert {(r.doc_id, r.keep_id) for r in rows} == {(0, 0), (1, 1), (2, 0), (3, 3), (4, 3)}


def test_measurements_match_plain_counts(spark):
    rows = {r.doc_id: r for r in quality_rules.ledger(frame(spark)).collect()}
    assert len(rows) == len(TEXTS)
    for k, t in enumerate(TEXTS):
        t, r = t or "", rows[k]
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words)), k
        assert r.n_symbols == sum(t.count(c) for c in "#*$%&|<>"), k
        assert r.n_dup_lines == len(lines) - len(set(lines)), k
        assert r.n_repeat_words == repeats(words), k
        assert bool(r.failed_rules & 1) == (len(words) < 50), k
        assert bool(r.failed_rules & 2) == (100 * repeats(words) > 50 * len(words)), k


def test_policies_and_ablation_follow_the_bits(spark):
    rows = quality_rules.ledger(frame(spark)).cache()
    bits = [r.failed_rules for r in rows.collect()]
    got = {r.rule: (r.failed, r.only_by_this) for r in quality_rules.ablation(rows).collect()}
    for rule, bit in quality_rules.BIT.items():
        assert got[rule] == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits)), rule
    assert rows.where(quality_rules.fails(quality_rules.BASE)).count() == sum(bool(b & 3) for b in bits)


def test_clean_labelled_documents_pass_and_most_junk_fails(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    kept = quality_rules.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    share = {r.quality: r.kept for r in kept.where("NOT base_failed").selectExpr("quality", "int(kept) k").groupBy("quality").agg({"k": "avg"}).toDF("quality", "kept").collect()}
    assert share[1] > 0.98 and share.get(0, 0) < 0.35, share


URLS = [
    None, "", "no scheme", "http://a.org", "http://a.org/", "HTTP://WWW.Example.ORG/es/1?x=/en/", "https://example.org/en/12#a", "https://example.org/en/2",
    "http://badexample.org/es/", "http://x.com/fr/1", "http://com/de/", "http://com.net/de/", "http://a.com?/fr/", "x://y.com/de/://z.org/", "http://.org/", "http://ÄB.com/fr/",
] + ["http://b.com/fr/9"] * 3


def test_url_verdicts_match_a_scan_of_the_rules(spark):
    def judge(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {k: judge(u) for k, u in enumerate(URLS)}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(URLS)


def test_empty_tables(spark):
    none = frame(spark).limit(0)
    assert exact_copies.mark_copies(none).count() == 0
    assert quality_rules.ledger(none).count() == 0
