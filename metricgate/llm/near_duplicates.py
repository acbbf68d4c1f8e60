"""Exact Jaccard similarity join of documents on word n-grams, in metric space.

The Jaccard distance of two sets obeys the triangle inequality. Sizes bound it
from below, so documents are first dealt into regions by size, and those near a
border go into the next region as well. Inside a region two linked sets differ
in at most D elements; if the hash space is cut into more than D parts, they are
equal in one of them (``least_elements`` states how surely). Unrelated documents
share parts as well, by common phrases. So each set has a sketch: two sketches
differ in no more bits than their sets differ in elements, which rules out nearly
all unrelated pairs and no link. The pairs that remain form clusters. In a cluster,
one document after another becomes a pivot: its distance to all others yields its
links, and documents that are reached become the next pivots, until no document is
left outside. Equal sets are joined once.

A large cluster is dealt over many tasks. All its documents are compared with a few
pivots first; then those outside the largest component found so far are compared
with all of the cluster, in blocks. Links inside that component change nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricgate.llm.words import mix, owners, shingles, text_chunks, text_hashes
from metricgate.session import work_dir
from metricgate.sources.tables import store_table, table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Largest set of each region; each is half as large again as the one before.
_REGION_GROWTH = 1.5
# Below this size an empty part is likely enough to be compared too.
_SMALL_SET = 32
# Equal parts that a link must be expected to have after small ones are left out.
_EXPECTED_PARTS = 12
# Documents and shingles that one task compares at a time, about; larger clusters are dealt over several.
_TASK_DOCUMENTS = 1_000
_TASK_SHINGLES = 2_000_000
# Sketches that one task compares, about; larger groups are dealt over several.
_TASK_SKETCHES = 10_000
# Pivots that all documents of a large cluster are compared with first.
_FIRST_PIVOTS = 32
# Links that one task connects by itself; more are connected in rounds over all tasks.
_TASK_LINKS = 1_000_000
# A list of ids up to this length is broadcast; a longer one is joined by shuffling.
_BROADCAST_ROWS = 500_000


def region_ends(percent: int) -> np.ndarray:
    """The largest set size of each region."""
    growth, ends = max(_REGION_GROWTH, 100 / percent), [1]
    while ends[-1] < 1 << 40:
        ends.append(int(ends[-1] * growth) + 1)
    return np.array(ends)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text starts."""
    hashes, starts = shingles(*text_hashes(texts, lower=True), words)
    text = owners(starts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(starts)))


def least_elements(size: int, most: int, parts: int, percent: int) -> int:
    """How many elements a part needs to be compared, for sets of ``size`` that differ in ``most``.

    A part with few elements is often equal by a common phrase alone. Large sets that are linked have many
    equal parts, so theirs may be left out while at least a dozen others can be expected: a link just at
    the limit is then missed with a chance below 1 in 100,000, and a closer one with far less.
    """
    common, equal = 2 * size * percent / (100 + percent) / parts, parts * math.exp(-most / parts)
    fewer, term, least = 0.0, math.exp(-common), 1
    for elements in range(1, 9):
        fewer, term = fewer + term, term * common / elements
        if equal * (1 - fewer) < _EXPECTED_PARTS:
            break
        least = elements
    return least


def part_keys(hashes: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for the parts of each set; sets that are linked have a key in common."""
    ends = region_ends(percent)
    sizes, text = np.diff(starts), owners(starts)
    home = np.searchsorted(ends, sizes)
    # A larger set with a link can lie in the next region.
    reach = np.searchsorted(ends, sizes * 100 // percent)
    found = []
    for region in np.unique(np.concatenate([home, reach])[np.tile(sizes > 0, 2)]):
        here = ((home == region) | (reach == region)) & (sizes > 0)
        most = int(2 * ends[region] * (100 - percent) / (100 + percent))
        parts = most + 2 if most else 1
        member = here[text]
        part = (hashes[member] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        group = text[member] * parts + part.astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        total, group = np.add.reduceat(mix(hashes[member]), first), group[first]
        if ends[region] <= _SMALL_SET:
            every = (np.flatnonzero(here)[:, None] * parts + np.arange(parts)).ravel()
            sums = np.zeros(len(every), np.uint64)
            sums[np.searchsorted(every, group)] = total
            total, group = sums, every
        else:
            size = int(ends[region - 1] * percent // 100)
            enough = np.diff(np.concatenate([first, [member.sum()]])) >= least_elements(size, most, parts, percent)
            total, group = total[enough], group[enough]
        salt = mix((group % parts + (int(region) << 40)).astype(np.uint64))
        found.append((group // parts, mix(total ^ salt)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner, key = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return owner[order], key[order]


def sketches(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """For each set, two bits or more an element: each tells whether an odd number of elements fell on it.

    Their number is a power of two, so that a longer sketch can be folded to the length of a shorter one.
    """
    sizes = np.diff(starts)
    bits = 64 << np.ceil(np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    at = np.repeat(ends[:-1], sizes) + (mix(hashes) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=ends[-1]).astype(np.uint8) & 1
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd))])


def set_digests(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the whole set, null if empty), the keys of its parts and its sketch."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                hashes, starts = shingle_sets(part.column("text"), words)
                sizes = np.diff(starts)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                node = mix(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                owner, key = part_keys(hashes, starts, percent)
                bounds = np.searchsorted(owner, np.arange(len(starts))).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes),
                    "node": pa.array(node, mask=sizes == 0),
                    "keys": pa.ListArray.from_arrays(pa.array(bounds), pa.array(key.view(np.int64))),
                    "sketch": sketches(hashes, starts)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {id_type}, n_shingles long, node long, keys array<bigint>, sketch binary")


def least_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links between ``a`` and ``b``, and the smallest node that links lead to from each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        one, other = least[left], least[right]
        if (one == other).all():
            return nodes, nodes[least]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(least, least[least]):
            least = least[least]


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``cluster``, its smallest connected node, for links ``a`` > ``b``; without the smallest nodes.

    Links that fit one task are connected there. More of them take rounds: each round hangs all neighbours
    of a node on the smallest of them, first the larger ones, then the smaller ones, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    folder, turn, before = work_dir(edges.sparkSession, "clusters"), 0, None
    edges = store_table(edges.distinct(), f"{folder}/{turn}")
    if edges.count() <= _TASK_LINKS:
        return edges.coalesce(1).mapInArrow(_connect, "node long, cluster long")
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        turn += 1
        edges = store_table(smaller.select("e.a", "e.b").where("a <> b").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
        before = now


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(np.asarray(batch.column("a")), np.asarray(batch.column("b"))) for batch in batches]
    if links:
        node, cluster = least_connected(*map(np.concatenate, zip(*links)))
        yield pa.record_batch({"node": node[node != cluster], "cluster": cluster[node != cluster]})


def folded(sketch: pa.Array, rows: np.ndarray, width: int) -> np.ndarray:
    """The sketches of ``rows``, each folded to ``width`` bytes, as 64-bit words."""
    _, ends, data = sketch.buffers()
    ends = np.frombuffer(ends, np.int32, len(sketch) + 1, 4 * sketch.offset).astype(np.int64)
    data, widths, out = np.frombuffer(data, np.uint8), np.diff(ends)[rows], np.empty((len(rows), width), np.uint8)
    for own in np.unique(widths):
        some = np.flatnonzero(widths == own)
        parts = data[ends[rows[some], None] + np.arange(own)].reshape(len(some), -1, width)
        out[some] = np.bitwise_xor.reduce(parts, axis=1)
    return out.view(np.uint64)


def sketch_components(group: np.ndarray, sizes: np.ndarray, sketch: pa.Array, percent: int) -> np.ndarray:
    """For each row, the first row of its group that pairs which may be linked lead to; ``group`` is sorted."""
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    members, component = np.diff(edges), np.arange(len(group))
    widths = np.minimum.reduceat(np.asarray(pc.binary_length(sketch)), edges[:-1])
    for width in np.unique(widths):
        rows = np.flatnonzero(np.repeat(widths == width, members))
        bits, size, of = folded(sketch, rows, int(width)), sizes[rows], group[rows]
        end = np.searchsorted(of, of, side="right")
        root, left, step = np.arange(len(rows)), np.arange(len(rows)), 0
        # Each row with the next of its group, then with the one after that, and so on.
        while True:
            step += 1
            left = left[left + step < end[left]]
            if not len(left):
                break
            one = left[root[left] != root[left + step]]
            other = one + step
            differ = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (size[one] + size[other])
            if near.any():
                ends, least = least_connected(root[one[near]], root[other[near]])
                lower = np.arange(len(rows))
                lower[ends] = least
                root = lower[root]
        component[rows] = rows[root]
    return component


def possible_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` > ``b`` that connect all ``nodes`` which have a key in common and may be linked by their sketches."""
    same = Window.partitionBy("key")
    # Nodes that have many keys in common make one group, named by a hash of its members.
    groups = store_table(nodes.select("node", F.explode("keys").alias("key")).select(
        "node", F.bit_xor(F.xxhash64("node")).over(same).alias("group"), F.count(F.lit(1)).over(same).alias("members"))
        .where("members > 1").distinct(), work_dir(nodes.sparkSession, "groups"))
    # A large group is cut into parts, and each two parts of it meet in a task.
    last = (F.col("members") / _TASK_SKETCHES).cast("int")
    tasks = (groups.agg(F.sum(last + 1)).first()[0] or 0) // _TASK_SKETCHES + 1
    own = F.pmod(F.xxhash64("node", F.lit(1)), last + 1).cast("int")
    dealt = groups.select("node", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "node", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        node = np.asarray(table.column("node"))
        first = node[sketch_components(np.asarray(table.column("group")), np.asarray(table.column("size")),
                                       table.column("sketch").combine_chunks(), percent)]
        differ = first != node
        return pa.table({"a": np.maximum(node, first)[differ], "b": np.minimum(node, first)[differ]})

    return (dealt.join(nodes.select("node", "size", "sketch"), "node").withColumn("task", F.pmod("group", F.lit(tasks)))
            .groupBy("task").applyInArrow(compare, "a long, b long"))


def pivot_components(hashes: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set of its component, by links of at least ``percent``."""
    count = len(starts) - 1
    component = np.full(count, -1)
    element = np.unique(hashes, return_inverse=True)[1]
    sizes, marked = np.diff(starts), np.zeros(element.max(initial=-1) + 1, np.int64)
    # Only sets that no pivot has reached are compared; the arrays shrink with them.
    left, flat, edges = np.arange(count), element, starts[:-1]
    while len(left):
        seed = left[0]
        component[seed], queue = seed, [seed]
        while queue and len(left):
            pivot = queue.pop()
            outside = component[left] < 0
            if 2 * outside.sum() <= len(left):
                keep = np.repeat(outside, sizes[left])
                flat, left = flat[keep], left[outside]
                edges = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
                if not len(left):
                    break
            own = element[starts[pivot]:starts[pivot + 1]]
            marked[own] = 1
            both = np.add.reduceat(marked[flat], edges)
            marked[own] = 0
            either = sizes[left] + sizes[pivot] - both
            reached = left[(100 * both >= percent * either) & (component[left] < 0)]
            component[reached] = seed
            queue.extend(reached.tolist())
        left_out = component[left] < 0
        keep = np.repeat(left_out, sizes[left])
        flat, left = flat[keep], left[left_out]
        edges = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
    return component


def block_links(members: DataFrame, pivots: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a`` > ``b`` of nodes that connect each of ``pivots`` with all ``members`` of its cluster it is linked to.

    Both have ``node``, ``cluster``, ``slices`` and ``text``. Each task compares one slice of a cluster with
    one block of its pivots, and returns no more pairs than it has documents.
    """
    blocks = pivots.groupBy("cluster").agg((F.count(F.lit(1)) / _TASK_DOCUMENTS).cast("int").alias("last"))
    dealt = members.join(blocks, "cluster").select(
        "cluster", F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice"),
        F.explode(F.sequence(F.lit(0), "last")).alias("block"), "node", "text")
    # New names for the columns, as both sides come from the same table.
    asked = pivots.join(blocks, "cluster").select(
        F.col("cluster").alias("cluster"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("last") + 1).cast("int").alias("block"),
        F.col("node").alias("node"), F.col("text").alias("text"))

    def compare(slice_: pa.Table, block: pa.Table) -> pa.Table:
        count, found = block.num_rows, []
        both = pa.concat_tables([block, slice_])
        node = np.asarray(both.column("node"))
        if 0 < count < len(node):
            hashes, starts = shingle_sets(both.column("text").combine_chunks(), words)
            element, sizes = np.unique(hashes, return_inverse=True)[1], np.diff(starts)
            flat, edges = element[starts[count]:], starts[count:-1] - starts[count]
            marked = np.zeros(element.max() + 1, np.int64)
            # The latest pivot that stands for all documents connected so far.
            stands = np.full(len(edges), -1)
            for pivot in range(count):
                own = element[starts[pivot]:starts[pivot + 1]]
                marked[own] = 1
                common = np.add.reduceat(marked[flat], edges)
                marked[own] = 0
                linked = 100 * common >= percent * (sizes[count:] + sizes[pivot] - common)
                earlier = np.unique(stands[linked])
                earlier = earlier[earlier >= 0]
                found.append((node[earlier], np.full(len(earlier), node[pivot])))
                stands[linked | np.isin(stands, earlier)] = pivot
            there = stands >= 0
            found.append((node[count:][there], node[stands[there]]))
        left, right = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
        differ = left != right
        return pa.table({"a": np.maximum(left, right)[differ], "b": np.minimum(left, right)[differ]})

    keys = ["cluster", "slice", "block"]
    return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "a long, b long")


def large_components(members: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``root``, the same for all nodes of a component, for clusters too large for one task."""
    def rooted(links: DataFrame) -> DataFrame:
        found = connected(links).select("node", F.col("cluster").alias("root"))
        return members.select("node", "cluster", "doc_id").join(found, "node", "left").withColumn(
            "root", F.coalesce("root", "node"))

    chosen = members.groupBy("cluster", F.pmod(F.xxhash64("node"), F.lit(_FIRST_PIVOTS))).agg(F.min("node").alias("node"))
    first = store_table(block_links(members, members.join(chosen.select("node"), "node"), words, percent),
                        work_dir(members.sparkSession, "pivot_links"))
    found = rooted(first)
    largest = (found.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("cluster").agg(F.max_by("root", F.struct("size", "root")).alias("root")))
    outside = found.join(largest, ["cluster", "root"], "left_anti").select("node")
    return rooted(first.union(block_links(members, members.join(outside, "node"), words, percent)))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of shingles of ``words`` words (A-Z in lower case) have at
    least ``percent`` per cent of their union in common. ``component_id`` is the smallest id that links
    lead to. A document without words is linked with nothing; rows with one id are one document each.
    """
    spark = documents.sparkSession
    digests = store_table(set_digests(documents, words, percent), work_dir(spark, "shingles"))
    # Copies are one node from here on.
    nodes = store_table(digests.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.first("keys").alias("keys"),
        F.first("sketch").alias("sketch")), work_dir(spark, "nodes"))
    clusters = connected(possible_links(nodes, percent))
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())
    chosen = store_table(clusters.join(nodes.drop("keys", "sketch"), "node"), work_dir(spark, "clustered"))
    count = chosen.count()
    slices = F.greatest(F.count(F.lit(1)) / _TASK_DOCUMENTS, F.sum("size") / _TASK_SHINGLES).cast("int") + 1
    large = chosen.groupBy("cluster").agg(slices.alias("slices")).where("slices > 1")

    def with_text(rows: DataFrame) -> DataFrame:
        return documents.select("doc_id", "text").join(F.broadcast(rows) if count <= _BROADCAST_ROWS else rows, "doc_id")

    texts = with_text(chosen.join(large, "cluster", "left_anti")).withColumn(
        "task", F.pmod(F.xxhash64("cluster"), F.lit(count // _TASK_DOCUMENTS + 1)))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        hashes, starts = shingle_sets(table.column("text").combine_chunks(), words)
        cluster = np.asarray(table.column("cluster"))
        edges = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        first = np.concatenate([a + pivot_components(
            hashes[starts[a]:starts[b]], starts[a:b + 1] - starts[a], percent) for a, b in zip(edges[:-1], edges[1:])])
        return pa.table({"node": table.column("node"), "component_id": table.column("doc_id").take(pa.array(first))})

    linked = texts.groupBy("task").applyInArrow(compare, f"node long, component_id {id_type}")
    if not large.isEmpty():
        members = store_table(with_text(chosen.join(large, "cluster")), work_dir(spark, "large_clusters"))
        found = large_components(members, words, percent)
        least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        linked = linked.union(found.join(least, "root").select("node", "component_id"))
    linked = linked.groupBy("node").agg(F.min("component_id").alias("component_id"))
    found = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return digests.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 90 per cent of their three-word shingles."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(documents, words=3, percent=90)
