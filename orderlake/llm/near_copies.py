"""Documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets count once. The others meet in tiles: a tile holds the sets
that agree in a few of their smallest hashes, ordered by size, so that only
sizes within the similarity's reach are compared. There a hashed bitmap of each
set, as wide as the set is large, bounds the overlap from above: bits in which
two bitmaps differ stem from shingles that the sets don't share. What the bound
leaves is decided by the exact intersection of the sorted hashes.

Large groups of near copies would give a pair for every two members. A first
round therefore tests only the most similar pairs that could tie a tile's
members together; a second round tests every remaining pair between groups that
are still apart. The components are the same as if all pairs had been tested.

The tiles are chosen so that a pair just at the threshold misses all of them
with a chance under `MISS`; more similar pairs are safer by orders of magnitude.

Nulls and edge cases: without words a document has no shingles and no links;
with fewer words than a shingle its whole sequence is the only one; repeated
rows and equal texts are linked; a document without a doc_id ties others
together but names no component; extra columns pass through; an empty table
gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected
from orderlake.llm.stored import stored
from orderlake.llm.words import mix, shingle_hashes, utf8_blocks, word_hashes, word_spans
from orderlake.sources.tables import read_table

HASHES_PER_TILE = 3
MISS = 1e-6
#: Members of a tile that one task compares; a larger tile is split into blocks, each compared with each.
TILE_BLOCK = 1024


def tile_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** HASHES_PER_TILE))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, index) of consecutive texts: text k's distinct shingle hashes, sorted, are hashes[index[k]:index[k + 1]]."""
    for row, data, offsets in utf8_blocks(column):
        begins, ends, firsts = word_spans(data, offsets)
        hashes, index = shingle_hashes(word_hashes(data, begins, ends), firsts, size)
        for a, b in zip(index[:-1], index[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[index[:-1][index[:-1] < len(hashes)]] = True
        kept = np.concatenate([[0], np.cumsum(new)])
        yield row, hashes[new], kept[index]


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit per place, set if an odd number of hashes fall there; twice as many places as hashes, or a little more."""
    places = 1 << max(6, (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


FEATURES = "doc_id long, n_shingles long, set_id long, tiles array<long>, bits binary"


def _features(batches: Iterator[pa.RecordBatch], size: int, tiles: int) -> Iterator[pa.RecordBatch]:
    factors = (mix(np.arange(1, tiles * HASHES_PER_TILE + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    names = mix(np.arange(1, tiles + 1, dtype=np.uint64))
    for batch in batches:
        for row, hashes, index in shingle_sets(batch.column(1), size):
            counts = np.diff(index)
            filled = np.flatnonzero(counts)
            at = index[filled]
            keys = np.zeros((len(filled), tiles), np.uint64)
            ids = np.zeros(len(counts), np.uint64)
            if len(filled):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(short * factor, at).astype(np.uint64)
                    keys[:, k // HASHES_PER_TILE] = mix(keys[:, k // HASHES_PER_TILE] + least + names[k // HASHES_PER_TILE])
                ids[filled] = np.add.reduceat(mix(hashes + names[0]), at)
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, tiles, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(counts)),
                pa.array(counts, pa.int64()),
                pa.array(ids.view(np.int64)),
                pa.ListArray.from_arrays(ends, keys.reshape(-1).view(np.int64)),
                pa.array([bitmap(hashes[a:b]).tobytes() for a, b in zip(index[:-1], index[1:])], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_id", "tiles", "bits"])


def likeness_bounds(sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Upper bounds of all members' mutual Jaccard similarity, 0 where it can't reach the threshold; sizes ascend.

    Bitmaps of different widths are compared at the smaller width: folding a bitmap's halves onto each other keeps the bound.
    """
    n = len(sizes)
    words = np.array([len(b) // 8 for b in bits])
    bounds = np.zeros((n, n), np.float32)
    level = np.zeros((n, 0), np.uint64)
    width = 0
    for i in range(n - 1):
        stop = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if stop <= i + 1:
            continue
        if words[i] != width:
            width = int(words[i])
            level = np.zeros((n, width), np.uint64)
            for j in range(i, n):
                level[j] = np.bitwise_xor.reduce(np.frombuffer(bits[j], np.uint64).reshape(-1, width), axis=0)
        apart = np.bitwise_count(level[i + 1 : stop] ^ level[i]).sum(axis=1, dtype=np.int64)
        both = sizes[i] + sizes[i + 1 : stop]
        shared = np.minimum((both - apart) // 2, sizes[i])
        bounds[i, i + 1 : stop] = np.where(100 * shared >= percent * (both - shared), shared / (both - shared), 0)
    return np.maximum(bounds, bounds.T)


def strongest_forest(bounds: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that tie together all members that any bound connects, by the highest bounds."""
    n = len(bounds)
    best, parent, out = np.zeros(n, np.float32), np.full(n, -1), np.zeros(n, bool)
    pairs = []
    for _ in range(n):
        i = int(np.argmax(np.where(out, -1, best)))
        if best[i] > 0:
            pairs.append((int(parent[i]), i))
        out[i] = True
        closer = bounds[i] > best
        best[closer], parent[closer] = bounds[i][closer], i
    return pairs


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs to test from rows that come tile by tile, by size within a tile."""

    def pairs(tile: pa.Table) -> Iterator[tuple[int, int]]:
        parts = tile["part"].to_numpy()
        if len(parts) < 2 or every and (parts == parts[0]).all():
            return
        ids = tile["rep"].to_numpy()
        bounds = likeness_bounds(tile["n_shingles"].to_numpy(), tile["bits"].to_pylist(), percent)
        if every:
            left, right = np.nonzero(np.triu(bounds * (parts[:, None] != parts[None, :])))
            yield from zip(ids[left].tolist(), ids[right].tolist())
        else:
            yield from ((int(ids[a]), int(ids[b])) for a, b in strongest_forest(bounds))

    def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([min(p) for p in found], pa.int64()), pa.array([max(p) for p in found], pa.int64())], names=["a", "b"],
        )

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        tiles, blocks = table["tile"].to_numpy(), table["blocks"].to_numpy()
        cuts = [0, *(np.flatnonzero((tiles[1:] != tiles[:-1]) | (blocks[1:] != blocks[:-1])) + 1).tolist()]
        found: list[tuple[int, int]] = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                found.extend(pairs(table.slice(a, b - a)))
        held = table.slice(cuts[-1])
        yield out(found)
    if held:
        yield out(list(pairs(held)))


def _tested(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) pairs whose exact similarity reaches the threshold."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    first = sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("one"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("other"))
    rows = pairs.distinct().join(first, "a").join(second, "b").select("a", "b", "one", "other")
    return rows.mapInArrow(test, "a long, b long")


def _hashes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, index in shingle_sets(batch.column(1), size):
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(index[:-1], index[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), sets], names=["doc_id", "hashes"])


def _tiled(reps: DataFrame) -> DataFrame:
    """Members of tiles with at least two sets; a tile beyond `TILE_BLOCK` members stands once for every two of its blocks."""
    places = reps.select(F.explode("tiles").alias("tile"), "rep")
    shared = places.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1")
    split = F.ceil(F.col("members") / TILE_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), split).cast("int")
    members = places.join(shared, "tile").select("tile", "rep", split.alias("split"), own.alias("own"))
    return members.select(
        "tile", "rep",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("split") - 1), lambda o: F.least(o, "own") * F.col("split") + F.greatest(o, "own"))).alias("blocks"),
    )


def near_copy_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document (doc_id, n_shingles, component_id): the smallest document that links lead to."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tiles = tile_count(percent)
    features = stored(texts.mapInArrow(lambda b: _features(b, size, tiles), FEATURES), "shingle-features")
    reps = stored(
        features.where("n_shingles > 0").groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.first("tiles").alias("tiles"), F.first("bits").alias("bits")),
        "distinct-sets",
    )
    members = stored(_tiled(reps).join(reps.select("rep", "n_shingles", "bits"), "rep"), "tiles")

    def candidates(rows: DataFrame, every: bool) -> DataFrame:
        ordered = rows.repartition("tile", "blocks").sortWithinPartitions("tile", "blocks", "n_shingles", "rep")
        return ordered.select("tile", "blocks", "rep", "n_shingles", "bits", "part").mapInArrow(
            lambda b: _candidates(b, percent, every), "a long, b long",
        )

    pairs = stored(candidates(members.withColumn("part", F.lit(0).cast("long")), False).distinct(), "pairs")
    compared = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(texts.join(compared, "doc_id", "left_semi").mapInArrow(lambda b: _hashes(b, size), "doc_id long, hashes binary"), "sets")
    sets = sets.dropDuplicates(["doc_id"])
    links = stored(_tested(pairs, sets, percent), "links")
    groups = stored(connected(links), "groups").select(F.col("node").alias("rep"), F.col("component").alias("part"))
    apart = members.join(compared.withColumnRenamed("doc_id", "rep"), "rep", "left_semi").join(groups, "rep", "left")
    rest = candidates(apart.withColumn("part", F.coalesce("part", "rep")), True).distinct().join(pairs, ["a", "b"], "left_anti")
    links = links.union(_tested(stored(rest, "pairs"), sets, percent))
    groups = connected(links).select(F.col("node").alias("rep"), "component")
    named = features.select("doc_id", "n_shingles", "set_id").join(reps.select("set_id", "n_shingles", "rep"), ["set_id", "n_shingles"], "left")
    return named.join(groups, "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"),
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its own columns.

    Equal rows count as one; documents without a doc_id can't be told apart and all stay.
    """
    keep = near_copy_groups(docs, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.alias("d").join(keep.alias("k"), F.col("d.doc_id") == F.col("k.doc_id"), "left")
    return rows.where("k.doc_id is not null or d.doc_id is null").select("d.*").distinct()


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), 4, 85)
