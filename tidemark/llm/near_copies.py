"""Near duplicates among documents by HyperMinHash sketches and full shingle sets.

Documents with equal shingle sets form a class. Bands of the compressed registers of every
class are hashed into buckets, and classes that share buckets, directly or through others,
form a clump. Each clump's texts meet once: the sketches' similarity, corrected for chance
collisions, picks the pairs whose full sets are compared. Clumps too large for a task are
cut into blocks, which ties their large groups; what is left meets by sketches, bucket by
bucket in blocks, and only texts with a likely partner are compared in full. Pages of one
template crowd buckets without being copies: members of crowded buckets meet by their
rarest common shingles instead, which linked texts always share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, small_side, text_of, written
from tidemark.llm.components import components
from tidemark.llm.shingles import REGISTERS, chance_match, mix, shingle_sets, sketches
from tidemark.llm.texts import slices

BLOCK_DOCS = 2048  # of a clump, compared with each other in one task
BLOCK_SHINGLES = 4_000_000
MISSED = 1e-3  # share of links exactly at the threshold that no band may show


def band_width(percent: int, registers: int = REGISTERS) -> int:
    """Registers in a band: as many as still show all but ``MISSED`` of the links."""
    fits = [r for r in range(1, registers) if registers % r == 0 and (1 - (percent / 100) ** r) ** (registers // r) <= MISSED]
    return max(fits, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """A hash of each band of each row of registers."""
    bands = registers.reshape(len(registers), registers.shape[1] // width, width).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(width):
        keys = mix(keys * np.uint64(31) + bands[:, :, k])
    return keys.view(np.int64)


def _outliner(shingle_words: int, band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("body")):
                sets = shingle_sets(part, shingle_words)
                held = sketches(sets)
                keys = band_keys(held, band)
                cut = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [cut.column("id"), cut.column("version"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()),
                     pa.array([row.tobytes() for row in held], pa.binary())],
                    ["id", "version", "n_shingles", "digest", "bands", "sketch"],
                )

    return run


class _Shared:
    """Counts the shingles that one set shares with each of many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, sizes = sets, [len(s) for s in sets]
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.every, self.owner = every[order], np.repeat(np.arange(len(sets)), sizes)[order]

    def counts(self, k: int) -> np.ndarray:
        low, high = (np.searchsorted(self.every, self.sets[k], side=s) for s in ("left", "right"))
        sizes = high - low
        places = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owner[places], minlength=len(self.sets))


class _Likely:
    """Picks the sets that one may be linked with: those whose sizes allow it and whose
    estimated similarity comes within four standard errors of the threshold."""

    def __init__(self, held: np.ndarray, size: np.ndarray, percent: int):
        self.held, self.size, self.percent = held, size, percent
        self.chance = chance_match(size, held.shape[1])
        bound = percent / 100
        self.floor = bound - 4 * np.sqrt(bound * (1 - bound) / np.minimum(size, held.shape[1]))

    def before(self, k: int, open_: np.ndarray) -> np.ndarray:
        """Places of the likely partners of set ``k`` among the ``open_`` ones before it."""
        size = self.size
        at = np.flatnonzero(open_ & (100 * np.minimum(size[:k], size[k]) >= self.percent * np.maximum(size[:k], size[k])))
        equal = (self.held[at] == self.held[k]).mean(axis=1)
        return at[(equal - self.chance[k]) / (1 - self.chance[k]) >= np.minimum(self.floor[at], self.floor[k])]


def merges(sets: list[np.ndarray], roots: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of ``roots`` that links join: none twice, none between groups joined before.

    Sets are linked if ``percent`` of their union is shared. Only pairs with an ``asked``
    set count. Likely pairs are compared in full.
    """
    size = np.array([len(s) for s in sets])
    likely = _Likely(sketches(sets), size, percent)
    group, shared, out = roots.copy(), None, []
    for k in range(1, len(sets)):
        at = likely.before(k, (group[:k] != group[k]) & (asked[:k] | asked[k]))
        if not len(at):
            continue
        shared = shared or _Shared(sets)
        both = shared.counts(k)[at]
        for j in at[100 * both >= percent * (size[at] + size[k] - both)]:
            if group[j] != group[k]:
                out.append((int(group[j]), int(group[k])))
                group[group == group[j]] = group[k]
    return out


def _edges(sorted_: np.ndarray) -> list[int]:
    """Where runs of equal values start, and the end."""
    return [*np.flatnonzero(np.r_[True, sorted_[1:] != sorted_[:-1]][: len(sorted_)]), len(sorted_)]


def _joiner(shingle_words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["clump", "node", "root", "asked"]).to_pandas().drop_duplicates(["clump", "node"]).sort_values("clump", kind="stable")
        texts = table.column("body").take(pa.array(rows.index)).chunks
        sets = [s for chunk in texts for _, part in slices(chunk) for s in shingle_sets(part, shingle_words)]
        roots, asked = rows["root"].to_numpy(), rows["asked"].to_numpy(dtype=bool)
        edges = _edges(rows["clump"].to_numpy())
        found = [m for a, b in zip(edges, edges[1:]) for m in merges(sets[a:b], roots[a:b], asked[a:b], percent)]
        return pa.table({"a": pa.array([m[0] for m in found], pa.int64()), "b": pa.array([m[1] for m in found], pa.int64())})

    return run


def _matcher(percent: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pandas().sort_values("clump", kind="stable")
        held = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), -1)
        size, roots, asked = rows["n_shingles"].to_numpy(), rows["root"].to_numpy(), rows["asked"].to_numpy(dtype=bool)
        edges, found = _edges(rows["clump"].to_numpy()), np.zeros(len(rows), bool)
        for a, b in zip(edges, edges[1:]):
            likely, group, sent = _Likely(held[a:b], size[a:b], percent), roots[a:b], asked[a:b]
            for k in range(1, b - a):
                at = likely.before(k, (group[:k] != group[k]) & (sent[:k] | sent[k]))
                found[a + at] = True
                found[a + k] |= len(at) > 0
        return pa.Table.from_pandas(rows.loc[found, ["clump", "node"]], preserve_index=False)

    return run


def _texts_of(body: DataFrame, members: DataFrame) -> DataFrame:
    """The columns of ``members`` but ``id`` and ``version``, with the text that these name."""
    members, _ = small_side(written(members.withColumnsRenamed({"id": "first_id", "version": "first_version"}), "members"))
    same = (F.col("version") == F.col("first_version")) & F.col("id").eqNullSafe(F.col("first_id"))
    return body.join(members, same).drop("id", "version", "first_id", "first_version")


def _shingler(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("body")):
                sets = shingle_sets(part, shingle_words)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(start, len(part)), pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["node", "shingles"]
                )

    return run


def _by_rare_shingles(body: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``key``, ``node`` and ``near``: members that may be linked share a key, a shingle of both.

    A text has at least ``percent`` of its shingles in common with a linked one. With its
    shingles in order, the commonest first, the last common one therefore stands at that
    place or later, in both texts. In the smaller text it stands later still: there it is
    ``near``, and a key without such a text joins nothing. Pages of one template have
    shingles of their own in these places.
    """
    sets = written(_texts_of(body, members.select("id", "version", "node")).mapInArrow(_shingler(shingle_words), "node long, shingles array<long>"), "crowded-sets")
    held = sets.select("node", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("key"))
    shared = held.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), "key")).cast("long")
    late = held.join(shared, "key").withColumn("place", place).where(f"100 * place >= {percent} * size")
    return late.groupBy("key", "node").agg(F.expr(f"bool_or({100 + percent} * place >= {2 * percent} * size)").alias("near"))


def _likely_partners(body: DataFrame, classes: DataFrame, members: DataFrame, shingle_words: int, percent: int, block_docs: int, block_shingles: int) -> DataFrame:
    """``clump`` and ``node`` of the members that may be linked with one of another root.

    Members meet if they share a bucket and one is ``asked``. The asked members of a bucket
    and its others are cut into half blocks, and each new clump has two of these. Where the
    asked ones alone fill several, members meet by their rarest common shingles instead.
    """
    def halves(which):
        return F.ceil(F.greatest(2 * F.count(F.when(which, 1)) / block_docs, 2 * F.sum(F.when(which, F.col("n_shingles"))) / block_shingles))

    def cut(rows):
        cuts = rows.groupBy("key").agg(
            halves(F.col("asked")).alias("asking"), halves(~F.col("asked")).alias("others"), (F.bool_or("near") & (F.min("root") < F.max("root"))).alias("open")
        )
        return written(cuts.where("open AND asking > 0").drop("open"), "bucket-blocks")

    known = members.select("node", "root", "asked", "n_shingles")
    rows = written(known.join(classes.select("node", F.explode("bands").alias("key")), "node").withColumn("near", F.lit(True)), "bucket-members")
    cuts = cut(rows)
    crowded = cuts.where("asking > 1").select("key")
    if not crowded.isEmpty():
        inside = written(rows.join(small_side(written(crowded, "crowded-buckets"))[0], "key").select("node").distinct(), "crowded-members")
        rare = _by_rare_shingles(body, members.join(inside, "node"), shingle_words, percent)
        rare = written(known.join(rare, "node").select(rows.columns), "rare-members")
        cuts = written(cuts.where("asking = 1").unionAll(cut(rare)), "bucket-blocks")
        rows = rows.unionAll(rare)
    cuts, _ = small_side(cuts)
    part = F.expr("IF(asked, pmod(xxhash64(node, 3), asking), asking + pmod(xxhash64(node, 3), others))")
    facing = F.expr("explode(sequence(0L, IF(asked, asking + others, asking) - 1))")
    met = rows.join(cuts, "key").withColumn("part", part).withColumn("facing", facing).where("part <> facing OR asking + others = 1")
    met = written(met.select(F.xxhash64("key", F.least("part", "facing"), F.greatest("part", "facing")).alias("clump"), "node", "root", "asked"), "meetings")
    bins = 1 + met.count() // (16 * BLOCK_DOCS)
    held = met.join(classes.select("node", "n_shingles", "sketch"), "node")
    return held.groupBy(F.pmod(F.xxhash64("clump"), F.lit(bins))).applyInArrow(_matcher(percent), "clump long, node long")


def _links(body: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Merges among ``members``, whose rows meet by ``place`` and ``bin``."""
    texts = _texts_of(body, members).select("place", "bin", "clump", "node", "root", "asked", "body")
    return written(texts.groupBy("place", "bin").applyInArrow(_joiner(shingle_words, percent), "a long, b long"), "merges")


def _clumps(classes: DataFrame) -> DataFrame:
    """``node`` and ``clump`` of the classes that share a bucket with others."""
    rows = classes.where("n_shingles > 0").select("node", F.explode("bands").alias("key"))
    heads = rows.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    heads, _ = small_side(written(heads, "buckets"))
    tied = components(rows.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b")))
    return tied.select("node", F.col("root").alias("clump")).unionAll(tied.select("root", "root").distinct())


def _linked_classes(body: DataFrame, classes: DataFrame, shingle_words: int, percent: int, block_docs: int, block_shingles: int) -> DataFrame:
    """``node`` and ``root`` of all classes that links tie to a smaller node."""
    clumps = written(_clumps(classes).join(classes.select("node", "id", "version", "n_shingles"), "node"), "clumps")
    sizes = clumps.groupBy("clump").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    sizes = written(sizes.withColumn("blocks", F.ceil(F.greatest(F.col("docs") / block_docs, F.col("shingles") / block_shingles))), "sizes")
    total, large = sizes.agg(F.coalesce(F.sum("shingles"), F.lit(0)), F.coalesce(F.max("blocks"), F.lit(0)) > 1).first()
    bins = 1 + 4 * total // block_shingles
    rows = clumps.join(small_side(sizes.select("clump", "blocks"))[0], "clump")

    def dealt(salt: int):
        """Small clumps share bins; large ones are cut into blocks at random."""
        block = F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks"))
        return {
            "place": F.when(F.col("blocks") > 1, F.col("clump")).otherwise(-1),
            "bin": F.when(F.col("blocks") > 1, block).otherwise(F.pmod(F.xxhash64("clump"), F.lit(bins))),
        }

    first = rows.withColumns({**dealt(0), "root": F.col("node"), "asked": F.lit(True)}).drop("blocks", "n_shingles")
    links = _links(body, first, shingle_words, percent)
    if not large:
        return components(links)

    def labelled():
        roots, _ = small_side(components(links))
        return rows.where("blocks > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    # dealt anew, each block has members of all former blocks, which ties their large groups
    again = labelled().withColumns({**dealt(1), "asked": F.lit(True)}).drop("blocks", "n_shingles")
    links = links.unionAll(_links(body, again, shingle_words, percent))
    # what is outside the largest group of its clump is compared with all that share a bucket
    now = written(labelled(), "groups")
    counts = now.groupBy("clump", "root").count().groupBy("clump").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    now = now.join(small_side(written(counts, "mains"))[0], "clump").withColumn("asked", F.col("root") != F.col("main")).drop("clump", "blocks", "main")
    met = written(_likely_partners(body, classes, now, shingle_words, percent, block_docs, block_shingles).join(now, "node"), "partners")
    bins = 1 + 4 * met.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // block_shingles
    rest = met.drop("n_shingles").withColumns({"place": F.lit(-1), "bin": F.pmod(F.xxhash64("clump"), F.lit(bins))})
    return components(links.unionAll(_links(body, rest, shingle_words, percent)))


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id_col: str, text: str, block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The columns of ``near_groups`` and ``group``, a number that rows linked with others share."""
    body = docs.select(F.col(id_col).alias("id"), text_of(text).alias("body")).withColumn("version", F.xxhash64("body"))
    kind = body.schema["id"].dataType.simpleString()
    outlines = written(
        body.mapInArrow(
            _outliner(shingle_words, band_width(percent)), f"id {kind}, version long, n_shingles long, digest binary, bands array<long>, sketch binary"
        ),
        "outlines",
    )
    of_class = outlines.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "version")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.count("*").alias("rows")
    )
    classes = written(
        of_class.select("digest", "first.id", "first.version", "n_shingles", "bands", "sketch", "rows", F.monotonically_increasing_id().alias("node")), "classes"
    )
    tied = written(_linked_classes(body, classes, shingle_words, percent, block_docs, block_shingles), "tied")
    tied, _ = small_side(tied)
    grouped = classes.select("node", "digest", "id", "rows").join(tied, "node", "left").withColumn("group", F.coalesce("root", "node"))
    least = grouped.groupBy("group").agg(F.min("id").alias("component_id"), F.sum("rows").alias("members")).where("members > 1").drop("members")
    found, _ = small_side(written(grouped.join(least, "group").select("digest", "component_id", "group"), "components"))
    return outlines.select("id", "version", "n_shingles", "digest").join(found, "digest", "left").select(
        "id", "version", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "group"
    )


def near_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text",
    block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document: ``id``, ``version`` (a hash of its text), ``n_shingles`` and
    ``component_id``, the smallest id that links reach from it.

    Two documents are linked if they share ``percent`` of the union of their sets of
    distinct shingles. Words are runs other than ASCII white space, with A-Z in lower case.
    A text with fewer than ``shingle_words`` words is one shingle. Null and empty texts have
    none and are linked with nothing. Rows that share an id are judged by their own texts.
    """
    return _grouped(docs, shingle_words, percent, id_col, text, block_docs, block_shingles).drop("group")


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, all columns: one with the smallest id, also if
    rows repeat or ids are null. Rows linked with nothing stay, and so do all without words."""
    rows = _grouped(docs, shingle_words, percent, id_col, text).where("group IS NOT NULL")
    texts = written(rows.groupBy("group", "id", "version").count(), "grouped-texts")
    first = texts.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "version")).alias("first"))
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    judged = texts.join(small_side(written(first, "first-texts"))[0], "group").withColumn("__stays", stays).where("NOT __stays OR count > 1")
    judged = written(judged.select(F.col("id").alias("__id"), F.col("version").alias("__version"), "__stays"), "copies")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_of(text)) == F.col("__version"))
    left = docs.join(small_side(judged)[0], same, "left_anti")
    repeated = judged.where("__stays")
    if repeated.isEmpty():
        return left
    return left.unionByName(docs.join(small_side(repeated)[0], same).dropDuplicates(["__id", "__version"]).drop("__id", "__version", "__stays"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to: 85 % of three-word shingles shared."""
    groups = near_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
