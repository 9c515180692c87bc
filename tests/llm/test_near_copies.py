"""Near duplicates against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import near_copies
from tidemark.llm.components import components
from tidemark.llm.near_copies import near_groups, without_near_copies

SCHEMA = "doc_id long, text string, id string, version string, node long"  # the last three clash with working columns


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def smallest_reachable(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if both and 100 * both >= percent * len(one | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (k, _), g in zip(rows, group):
        least[g] = min(least.get(g, k), k)
    return sorted((k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, group))


def corpus(seed, families=40, hot=150):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    texts = [None, "", " \n", "One", "one", "two words", "Two\tWORDS", "a b c", "a b c d"]
    for family in range(families + 1):
        base = draw.choices(words, k=draw.choice([5, 12, 30, 100, 400]) if family else 120)
        for _ in range(draw.randrange(1, 6) if family else hot):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = list(enumerate(draw.sample(texts, len(texts))))
    return rows + rows[:3] + [(4, "one text more under a used id"), (5, "one text more under a used id")]


@pytest.mark.parametrize("width, percent, blocks", [(3, 85, 2048), (5, 80, 2048), (3, 85, 40)])
def test_groups_equal_those_of_all_pairs(spark, width, percent, blocks):
    rows = corpus(width + blocks)
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)
    got = near_groups(docs, width, percent, block_docs=blocks).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == smallest_reachable(rows, width, percent)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_short_texts_meet_their_longer_copies(spark, width, percent):
    """Made-up texts of 7 to 100 shingles, each with a copy that has as many words more as still link."""
    draw = random.Random(percent)
    rows = []
    for size in [7, 10, 20, 35, 50, 70, 100] * 30:
        words = [f"w{draw.randrange(10**9)}" for _ in range(size + width - 1)]
        added = size * (100 - percent) // 100
        rows += [(len(rows), " ".join(words[: len(words) - added])), (len(rows) + 1, " ".join(words))]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    got = near_groups(docs, width, percent).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == smallest_reachable(rows, width, percent)


def test_pages_of_one_template_meet_in_bounded_blocks(spark, monkeypatch):
    """Made-up pages that share over half of their text without being copies, and a few that are."""
    draw = random.Random(11)
    template = [f"t{k}" for k in range(70)]
    pages = [template + [f"w{draw.randrange(10**9)}" for _ in range(40)] for _ in range(400)]
    pages += [[*page, "more"] for page in pages[::20]]
    rows = [(k, " ".join(page)) for k, page in enumerate(pages)]
    largest, links = [], near_copies._links

    def watched(body, members, *rest):
        largest.append(max(r["count"] for r in members.groupBy("place", "bin", "clump").count().collect()))
        return links(body, members, *rest)

    monkeypatch.setattr(near_copies, "_links", watched)
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    got = near_groups(docs, 3, 85, block_docs=40).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == smallest_reachable(rows, 3, 85)
    assert len(largest) == 3 and max(largest) < 80


def test_meetings_grow_with_pages_of_one_template(spark, monkeypatch):
    """Made-up pages, two thirds of each from one template: twice as many pages, about twice the meetings."""
    draw, write, met = random.Random(5), near_copies.written, []
    template = [f"t{k}" for k in range(100)]
    pages = [" ".join(template + [f"w{draw.randrange(10**9)}" for _ in range(draw.randrange(30, 60))]) for _ in range(1200)]
    pages[7::100] = [f"{page} more" for page in pages[8::100]]

    def watched(df, label):
        table = write(df, label)
        if label == "meetings":
            met.append(table.count())
        return table

    monkeypatch.setattr(near_copies, "written", watched)
    for count in (600, 1200):
        rows = list(enumerate(pages[:count]))
        docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
        got = near_groups(docs, 3, 85, block_docs=40).collect()
        assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == smallest_reachable(rows, 3, 85)
    assert met[1] < 2.5 * met[0] + 100


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = [(3, "the same few words stand here"), (1, "The same few words stand here"), (2, "others"), (5, None), (6, ""), (None, "others")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 5, 6]
    assert without_near_copies(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "a table loaded twice has this row"), (2, "and this other one"), (3, "And this other one")] * 2
    rows += [(None, "nobody gave this text an id"), (None, "Nobody gave this text an id"), (2, "a used id"), (7, ""), (7, "")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    left = [(r.doc_id, r.text.lower()) for r in without_near_copies(docs).collect()]
    want = [*{(k, t.lower()) for k, t in rows if k != 3}, (7, "")]  # texts without words are no copies
    assert sorted(left, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("task_links", [0, 1000])
def test_components_of_chains_and_stars(spark, task_links):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 260)]
    loose = [(1000, 1000), (5, 6), (6, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain + star + loose, "a long, b long"), task_links).collect()}
    assert got == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in range(200, 260)}, 6: 5}
