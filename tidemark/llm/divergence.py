"""How the sources of a language differ in their words.

The terms that enough documents of a language use are its vocabulary. Sorted, they become
minimal acyclic transducers, which map a term to its place in that order. All texts are
then streamed through them to count every term by source. Places stand for terms from then
on, in shuffles as well as in ties. Divergences are computed in whole numbers, so they don't
depend on how the work is split.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, small_side, text_of, written
from tidemark.llm.texts import slices
from tidemark.operators.lookup import number_rows

#: Bytes of terms in lower-cased UTF-8: ASCII letters and all that is not ASCII.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
IN_TERM = np.isin(np.arange(256), list(LETTERS))
TO_SPACES = bytes(b if inside else 32 for b, inside in enumerate(IN_TERM))
LEAST_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000  # shares are counted in these parts
HELD_TERMS = 1_000_000  # distinct terms that a task gathers before it passes them on
TRANSDUCER_TERMS = 250_000
FITTING_TRIES = 16
PASS_BYTES = 128_000_000  # transducers that one pass over the texts uses
SLICE_BYTES = 4_000_000
HELD_COUNTS = 8_000_000  # counts that a task gathers before it passes them on
CELLS = 1_000_000  # counts that are compared together, of so many terms at most
WIDTH = 2048
SPAN = 256  # places whose counts share a row; Parquet readers hold thousands of rows


class Transducer(NamedTuple):
    """A minimal acyclic automaton whose arcs carry parts of a term's place.

    The arc of a state for a byte lies in the slot ``base[state] + byte``, if ``owner`` says so
    there; it leads to ``targets`` and adds ``skips``. The last state is the start."""

    base: np.ndarray
    final: np.ndarray
    owner: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def build(cls, terms: list[bytes]) -> "Transducer":
        """From sorted, distinct terms. Equal suffixes share their states."""
        states: dict[tuple, int] = {}
        path, last = [[False, []]], b""  # open states of the last term: whether a term ends there, arcs

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], states.setdefault((final, *arcs), len(states))))

        for term in terms:
            shared = next((k for k, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(shared)
            path.extend([False, []] for _ in term[shared:])
            path[-1][0], last = True, term
        close(0)
        return cls._laid_out([*states, (path[0][0], *path[0][1])])

    @classmethod
    def _laid_out(cls, states: list[tuple]) -> "Transducer":
        base, below, arcs_of, taken = np.zeros(len(states), np.int32), [], [s[1:] for s in states], bytearray(1024)
        for (ends, *_), arcs in zip(states, arcs_of):  # targets come before the states that lead to them
            below.append(ends + sum(below[target] for _, target in arcs))
        slots, start, end = [], 256, 256
        for state in sorted(range(len(states)), key=lambda s: -len(arcs_of[s])):
            arcs = arcs_of[state]
            if not arcs:
                break
            at = start = taken.find(0, start)
            for _ in range(FITTING_TRIES):
                if not any(taken[at - arcs[0][0] + byte] for byte, _ in arcs):
                    break
                at = taken.find(0, at + 1)
            else:
                at = end
            base[state], n = at - arcs[0][0], int(states[state][0])
            for byte, target in arcs:
                slot = at - arcs[0][0] + byte
                taken[slot] = 1
                slots.append((slot, state, target, n))
                n += below[target]
            end = max(end, slot + 1)
            taken.extend(bytes(max(0, end + 1024 - len(taken))))
        owner, targets, skips = np.full((3, end + 512), -1, np.int32)
        if slots:
            slot, *columns = np.array(slots, np.int32).T
            owner[slot], targets[slot], skips[slot] = columns
        return cls(base, np.array([s[0] for s in states], bool), owner, targets, skips)

    def places(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words at ``starts`` are terms, and their places. ``text`` ends outside a word.
        All words take their next byte together; those without an arc drop out."""
        words, at, place = np.arange(len(starts)), starts, np.zeros(len(starts), np.int32)
        state, found = np.full(len(starts), len(self.final) - 1, np.int32), [(words[:0], place[:0])]
        while len(words):
            slot = self.base[state] + text[at]
            at = at + 1
            inside = IN_TERM[text[at]]
            led = self.owner[slot] == state
            state, place = self.targets[slot], place + self.skips[slot]
            whole = np.flatnonzero(led & ~inside)
            whole = whole[self.final[state[whole]]]
            found.append((words[whole], place[whole]))
            on = np.flatnonzero(led & inside)
            words, at, state, place = words[on], at[on], state[on], place[on]
        return np.concatenate([w for w, _ in found]), np.concatenate([p for _, p in found])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: defaultdict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])
        seen.clear()

    for batch in batches:
        for start, texts in slices(batch.column("body")):
            for lang, text in zip(batch.column("lang").slice(start, len(texts)).to_pylist(), texts):
                seen[lang].update(set(text.encode().lower().translate(TO_SPACES).split()))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield from flush()
    yield from flush()


def vocabulary(body: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, term, place`` of the terms in at least ``least_docs`` documents of their language,
    numbered from 0 within the language in the order of their bytes."""
    counts = body.select("lang", "body").mapInArrow(_document_counts, "lang string, term binary, docs long")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    numbered = written(number_rows(written(kept.select("lang", "term"), "terms"), [F.col("lang"), F.col("term")], "place"), "numbered")
    first, _ = small_side(written(numbered.groupBy("lang").agg(F.min("place").alias("first")), "first"))
    return numbered.join(first, "lang").select("lang", "term", (F.col("place") - F.col("first")).cast("long").alias("place"))


def transducers(terms: DataFrame) -> DataFrame:
    """One row for every language and range of places: ``lang, first`` and the arrays of its
    transducer as bytes."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        t = Transducer.build(rows["term"].tolist())
        return pd.DataFrame([(key[0], rows["place"].iloc[0], *[a.tobytes() for a in t])], columns=["lang", "first", *Transducer._fields])

    schema = "lang string, first long, " + ", ".join(f"{f} binary" for f in Transducer._fields)
    return terms.groupBy("lang", F.floor(F.col("place") / TRANSDUCER_TERMS).alias("part")).applyInPandas(build, schema)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells and their summed counts."""
    cells, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    sums = np.zeros(len(cells), np.int64)
    np.add.at(sums, of, np.concatenate([p[1] for p in parts]))
    return cells, sums


class _Tally:
    """Counts of (source, place) within one language, in blocks of ``width`` places."""

    def __init__(self, lang: str, width: int, terms: int):
        self.lang, self.width, self.terms = lang, width, terms
        self.sources: dict[str, int] = {}
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, sources: list[str], source: np.ndarray, places: np.ndarray) -> None:
        ids = np.array([self.sources.setdefault(s, len(self.sources)) for s in sources])
        self.parts.append(np.unique(ids[source] * self.terms + places, return_counts=True))

    def size(self) -> int:
        return sum(len(p[0]) for p in self.parts)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        cells, counts = self.parts[0] if len(self.parts) == 1 else _summed(self.parts)
        source, place = np.divmod(cells, self.terms)
        block = place // self.width
        cuts = np.flatnonzero(np.diff(source, prepend=-1) | np.diff(block, prepend=-1) | np.diff(place // SPAN, prepend=-1))
        names = pa.array(list(self.sources), pa.string())
        ends = pa.array(np.append(cuts, len(cells)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * len(cuts), pa.string()), pa.array(block[cuts]), names.take(pa.array(source[cuts])),
             pa.array(np.add.reduceat(counts, cuts)),
             pa.ListArray.from_arrays(ends, pa.array((place % self.width).astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(counts))],
            ["lang", "block", "source", "total", "places", "counts"],
        )
        self.sources, self.parts = {}, []


def _recount(machines):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies, of_lang = {}, defaultdict(list)
        for lang, first, width, terms, *arrays in machines.value:
            tallies[lang] = _Tally(lang, width, terms)
            of_lang[lang].append((first, Transducer(*[np.frombuffer(a, bool if f == "final" else np.int32) for a, f in zip(arrays, Transducer._fields)])))
        for batch in batches:
            for start, texts in slices(batch.column("body"), SLICE_BYTES):
                by_group = defaultdict(lambda: defaultdict(list))
                groups = batch.select(["lang", "source"]).slice(start, len(texts))
                for lang, source, text in zip(*[c.to_pylist() for c in groups.columns], texts):
                    if lang in tallies:
                        by_group[lang][source].append(text)
                for lang, sources in by_group.items():
                    parts = [("\n".join(t) + "\n").encode().lower() for t in sources.values()]
                    text = np.frombuffer(b"".join(parts), np.uint8)
                    inside = IN_TERM[text]
                    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
                    source = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, side="right")
                    for first, machine in of_lang[lang]:
                        words, places = machine.places(text, starts)
                        tallies[lang].add(list(sources), source[words], first + places)
            for tally in tallies.values():
                if tally.size() > HELD_COUNTS:
                    yield from tally.rows()
        for tally in tallies.values():
            yield from tally.rows()

    return run


def term_counts(body: DataFrame, machines: DataFrame) -> DataFrame:
    """``lang, block, source, total, places, counts``: occurrences of every term that a source
    uses, as partial counts to be added up. Transducers go out in bounded loads, with a pass over
    the texts for each."""
    spark, size = body.sparkSession, sum((F.octet_length(f).cast("long") for f in Transducer._fields), F.lit(0))
    loads: list[list[tuple]] = [[]]
    room = PASS_BYTES
    for lang, first, needs in machines.select("lang", "first", size).collect():
        if needs > room and loads[-1]:
            loads.append([])
            room = PASS_BYTES
        loads[-1].append((lang, first))
        room -= needs

    def one_pass(load: list[tuple]) -> DataFrame:
        chosen = F.struct("lang", "first").isin([F.struct(F.lit(lang), F.lit(first).cast("long")) for lang, first in load])
        rows = machines.where(chosen).select("lang", "first", "width", "terms", *Transducer._fields).collect() if load else []
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])
        return body.mapInArrow(_recount(sent), "lang string, block long, source string, total long, places array<int>, counts array<long>")

    return written(reduce(DataFrame.unionByName, map(one_pass, loads)), "term-counts")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of the total in whole parts of ``UNIT``, never 0."""
    if counts.max(initial=0) >= 2**63 // UNIT - 2:
        counts = counts.astype(object)
    return (1 + UNIT * (counts + 2) // max(total + 2 * terms, 1)).astype(np.int64)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergences over one block of a language's terms. Rows without places announce each source
    with the number of all terms it uses; the others add to the counts."""
    lang, block, terms, width = (k.as_py() for k in key)
    total_of: dict[int, int] = {}
    counts = np.zeros((0, max(0, min(width, terms - block * width))), np.int64)
    row_of: dict[str, int] = {}
    for batch in batches:
        for source, total, places, times in zip(*[batch.column(c) for c in ("source", "total", "places", "counts")]):
            row = row_of.setdefault(source.as_py(), len(row_of))
            if row >= len(counts):
                counts = np.concatenate([counts, np.zeros((len(counts) + 8, counts.shape[1]), np.int64)])
            if places.is_valid:
                counts[row, places.values.to_numpy()] += times.values.to_numpy()
            else:
                total_of[row] = total.as_py()
    sources = sorted(row_of)  # so that a pair has the same order in every block
    rows = [row_of[s] for s in sources]
    counts, totals = counts[rows], [total_of[r] for r in rows]
    p = np.stack([shares(c, n, terms) for c, n in zip(counts, totals)])
    q = shares(counts.sum(axis=0), sum(totals), terms)
    out = []
    for k, source in enumerate(sources):
        sums = _differences(p[k], p[k + 1:]).sum(axis=1)
        out += [(source, other, None, int(v)) for other, v in zip(sources[k + 1:], sums)]
        own = np.flatnonzero((counts[k] > 0) & (p[k] > q))
        value = _differences(p[k, own], q[own])
        out += [(source, None, int(block * width + own[i]), int(value[i])) for i in np.argsort(-value, kind="stable")[:TOP_TERMS]]
    columns = [pa.array([r[c] for r in out], kind) for c, kind in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))]
    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(out), pa.string()), *columns], ["lang", "source", "other", "place", "value"])


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = LEAST_DOCS) -> DataFrame:
    """Per language and source: how far every other source of the language lies, and the terms
    that set the source apart from the language as a whole.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is another source
    and the value the sum over all terms of ``(p - q)^2 / (p + q)``, rounded down, of the two
    sources' smoothed shares; in part ``term`` it is a term that the source uses more than its
    language does, with the same value against the language, for the ten first ranks. Equal
    values rank by item, in the order of its bytes.

    Null texts, languages and sources count as empty ones. Repeated rows count each time. A
    language without terms has pairs with the value 0, a language with one source has none,
    and an empty table gives no rows.
    """
    body = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))], text_of(f"`{text}`").alias("body"))
    terms = written(vocabulary(body, least_docs), "vocabulary")
    groups = written(body.select("lang", "source").distinct(), "groups")
    langs = groups.groupBy("lang").agg(F.least(F.lit(WIDTH), F.greatest(F.lit(1), F.floor(CELLS / F.count("*")))).cast("long").alias("width")).join(
        terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"
    ).fillna(0, "terms")
    langs, _ = small_side(written(langs, "languages"))
    counts = term_counts(body, written(transducers(terms).join(langs, "lang"), "transducers"))

    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / F.col("width")))
    heads = totals.join(langs, "lang").withColumn("block", F.explode(blocks))
    cells = counts.join(langs, "lang").unionByName(heads, allowMissingColumns=True)
    parts = written(
        cells.groupBy("lang", "block", "terms", "width").applyInArrow(_compare, "lang string, source string, other string, place long, value long"),
        "differences",
    )

    pairs = parts.where("place IS NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = pairs.unionByName(pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    of_group = Window.partitionBy("lang", "source")
    ranked = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                         F.row_number().over(of_group.orderBy(F.desc("value"), "other")).alias("rank"))
    top = parts.where("place IS NOT NULL").withColumn("rank", F.row_number().over(of_group.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= TOP_TERMS)
    named = top.join(terms.select("lang", "place", F.col("term").cast("string").alias("item")), ["lang", "place"])
    return ranked.unionByName(named.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return source_divergence(read_table(spark, folder, "documents"))


#: The rows of :func:`audit_sources`, in DuckDB's SQL over a table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
terms AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 10),
groups AS (SELECT DISTINCT lang, source FROM texts),
used AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, t.term, coalesce(u.n, 0)::HUGEINT AS n
  FROM groups g JOIN terms t USING (lang) LEFT JOIN used u USING (lang, source, term)),
source_shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000 * (n + 2) // (sum(n) OVER s + 2 * count(*) OVER s)::HUGEINT AS p
  FROM cells WINDOW s AS (PARTITION BY lang, source)),
lang_cells AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM cells GROUP BY lang, term),
lang_shares AS (
  SELECT lang, term, 1 + 1000000000 * (n + 2) // (sum(n) OVER l + 2 * count(*) OVER l)::HUGEINT AS q
  FROM lang_cells WINDOW l AS (PARTITION BY lang)),
pair_sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM source_shares a JOIN source_shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
  GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pair_sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
marks AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
  FROM source_shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM marks)
QUALIFY part = 'pair' OR rank <= 10
"""
