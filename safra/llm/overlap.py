"""Groups of documents whose sets of word shingles overlap, by an exact Jaccard join.

Each set is cut into parts by ranges of hashes, more parts than similar sets can have differences, so similar sets have
an equal part. Texts that only use the same words or phrases hardly ever do. Sets with equal parts are first compared with
one leader for each common part, so that a large group of near-copies joins up in one pass. Where sets with an equal part
are still not linked, their groups are opened. The overlap of a set with the union of a group's shingles is an upper
bound of its overlap with every member; only where that is high enough the members are compared exactly.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from safra.llm.components import components
from safra.llm.tasks import kept, map_batches, stored

SHINGLE = 4
# Similar sets share at least this percentage of their union.
LEAST = 85
# Sets and shingles in a group, on average at most. Larger groups are split.
GROUP = 256
GROUP_SHINGLES = 1 << 20
# Similar sets are cut into the same parts: as many as the next of these sizes needs.
TOPS = np.ceil(6 * 1.3 ** np.arange(100)).astype(np.int64)
DEALS = 8
# Sets that are sent to every task to pick their texts. Beyond this number, texts are shuffled to them.
SETS_TO_SEND = 1_000_000
REMEMBERED = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer than `size` words is one shingle,
    one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    known = kept("word hashes", _Hashes)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        found = (found ^ (found >> np.uint64(31))) * MIX + hashes[place : place + len(found)]
    return np.unique((found ^ (found >> np.uint64(29))).view(np.int64))


def most_different(n: int) -> int:
    """How many shingles may be in only one of two similar sets, if the smaller has `n`."""
    return (n + 100 * n // LEAST) * (100 - LEAST) // (100 + LEAST)


def _alike(n: int) -> int:
    """How many of the parts that a set of `n` shows are equal in every similar set that isn't smaller."""
    return 1 + n // 22


@cache
def _part_ends(top: int) -> np.ndarray:
    """The last hash of each part into which sets of at most `top` shingles are cut."""
    count = most_different(top) + _alike(top)
    return np.array([((n + 1) << 64) // count - 1 - (1 << 63) for n in range(count)], np.int64)


def part_marks(found: np.ndarray) -> np.ndarray:
    """Hashes of parts of a set. Any two similar sets that aren't equal have one in common, others hardly ever.

    Hashes are cut into ranges, more of them than similar sets can have differences. Parts of less than two shingles say
    little. They are left out if there are fewer of them than equal parts; else the shingles are dealt to parts once more.
    """
    n, marks = len(found), []
    least = -(-LEAST * n // 100)
    if not most_different(n):
        return np.zeros(0, np.int64)
    for top in TOPS[np.searchsorted(TOPS, least) : np.searchsorted(TOPS, n) + 1].tolist():
        shown = min(n, top)
        ends = _part_ends(top)[: most_different(shown) + _alike(shown)]
        dealt = found
        for deal in range(DEALS):
            bounds = np.concatenate([[0], np.searchsorted(dealt, ends, "right")])
            sums = np.concatenate([[0], np.cumsum(dealt)])[bounds]
            salt = np.arange(len(ends)) + (top * DEALS + deal << 24)
            mixed = (np.diff(sums) ^ salt).view(np.uint64) * MIX
            enough = np.diff(bounds) > 1
            last = np.count_nonzero(~enough) < _alike(least)
            marks.append(mixed[enough] if last or deal < DEALS - 1 else mixed)
            if last:
                break
            dealt = np.sort(((dealt.view(np.uint64) ^ (dealt.view(np.uint64) >> np.uint64(31))) * MIX).view(np.int64))
    mixed = np.concatenate(marks)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def _number(found: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _mark(documents: DataFrame, size: int) -> DataFrame:
    """Each row's `doc_id`, `key`, number of shingles `n`, and the number and part `marks` of their `set`."""

    def step(batches):
        sent: set[int] = set()  # a task marks copies once, or seldom
        for batch in batches:
            sizes, sets, marks = [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, size)
                sizes.append(len(found))
                sets.append(_number(found) if len(found) else None)
                marks.append(None if sets[-1] in sent else part_marks(found))
                sent.add(sets[-1])
            if len(sent) > REMEMBERED:
                sent = set()
            columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(marks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], *columns], names=["doc_id", "key", "n", "set", "marks"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(_keyed(documents), step, f"doc_id {kind}, key long, n long, set long, marks array<long>")


def _sent(table: DataFrame) -> DataFrame:
    """A stored table, sent to every task if it is small enough."""
    return F.broadcast(table) if table.count() <= SETS_TO_SEND else table


def _contents(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """`wanted` sets (`key, set, n, hub, leader`) with all their shingles as `tokens`."""

    def step(batches):
        sent: set[int] = set()
        for batch in batches:
            tokens = []
            for number, text in zip(batch["set"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = None if number in sent else shingles(text, size)
                tokens.append(found.tobytes() if found is not None and _number(found) == number else None)
                sent.add(number)
            if len(sent) > REMEMBERED:
                sent = set()
            columns = [batch[c] for c in ("set", "n", "hub", "leader")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.binary())], names=["set", "n", "hub", "leader", "tokens"])

    texts = _keyed(documents).join(_sent(wanted), "key").select("set", "n", "hub", "leader", "text")
    return map_batches(texts, step, "set long, n long, hub long, leader long, tokens binary").where("tokens IS NOT NULL")


def _similar(overlap, n, m):
    return 100 * overlap >= LEAST * (n + m - overlap)


def _leader_links(contents: DataFrame) -> DataFrame:
    """Links between the sets of a group and its leader."""
    leaders = contents.where("set = leader").select("hub", F.col("tokens").alias("other"))
    pairs = contents.where("set != leader").join(leaders, "hub")

    def step(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch["tokens"], batch["other"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.int64) for x in (one, other))
                keep.append(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs.select(F.col("set").alias("a"), F.col("leader").alias("b"), "tokens", "other"), step, "a long, b long")


def links_between(queries: list, members: list):
    """Pairs of similar sets in two groups. Both are lists of `(set, root, tokens)`; sets of one root are linked already.

    Pairs that other pairs connect are left out, so there are fewer of them than sets.
    """
    leads: dict[int, int] = {}

    def top(root: int) -> int:
        while root in leads:
            root = leads[root]
        return root

    sizes = np.array([len(tokens) for *_, tokens in members])
    roots = np.array([root for _, root, _ in members])
    tokens, owners = np.concatenate([t for *_, t in members]), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    for one, root, query in queries:
        low, high = np.searchsorted(tokens, query, "left"), np.searchsorted(tokens, query, "right")
        held = high > low
        if 100 * held.sum() < LEAST * len(query):  # too little of it is in the union of the group
            continue
        low, counts = low[held], (high - low)[held]
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        overlap = np.bincount(owners[places], minlength=len(members))
        found = np.flatnonzero(_similar(overlap, len(query), sizes) & (roots != root))
        for at in found[np.unique(roots[found], return_index=True)[1]]:
            a, b = top(root), top(members[at][1])
            if a != b:
                leads[max(a, b)] = min(a, b)
                yield one, members[at][0]


def _group_links(contents: DataFrame, met: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between sets that have different `roots`, from all pairs of groups that have a mark in common."""
    rooted = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct().withColumnRenamed("node", "set")
    of = F.coalesce("root", "set")
    apart = met.join(rooted, "set", "left").select("set", "mark", "n", "hub", "root", of.alias("top"))
    open_marks = apart.groupBy("mark").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low != high").select("mark")
    shared = stored(apart.join(open_marks, "mark"))
    # Sets that are linked already form groups of their own, which need no comparison among themselves.
    label = F.when(F.col("root").isNull(), F.xxhash64("hub")).otherwise(F.xxhash64("root", F.lit("linked")))
    placed = shared.select("set", "n", F.col("top").alias("root"), label.alias("label")).distinct()
    sizes = placed.groupBy("label").agg(F.count("*").alias("sets"), F.sum("n").alias("size"))
    parts = F.ceil(F.greatest(F.col("sets") / GROUP, F.col("size") / GROUP_SHINGLES))
    grouped = stored(placed.join(sizes, "label").select("set", "root", F.xxhash64("label", F.pmod(F.hash("set"), parts)).alias("group")))
    only = grouped.groupBy("group").agg(F.when(F.min("root") == F.max("root"), F.min("root")).alias("only"))
    matrix = shared.select("set", "mark").join(grouped.select("set", "group"), "set").select("mark", "group").distinct().join(only, "group")
    left, right = (matrix.select("mark", *[F.col(c).alias(f"{c}_{x}") for c in ("group", "only")]) for x in "ab")
    differ = ~F.coalesce(F.col("only_a") == F.col("only_b"), F.lit(False))
    pairs = stored(left.join(right, "mark").where((F.col("group_a") <= F.col("group_b")) & differ).select("group_a", "group_b").distinct())
    opened = pairs.select(F.explode(F.array("group_a", "group_b")).alias("group")).distinct()
    members = contents.select("set", "tokens").join(_sent(stored(grouped.join(opened, "group"))), "set")
    packed = stored(members.groupBy("group").agg(F.collect_list(F.struct("set", "root", "tokens")).alias("members")))
    side = lambda x: packed.select(F.col("group").alias(f"group_{x}"), *[F.col(f"members.{c}").alias(f"{c}_{x}") for c in ("set", "root", "tokens")])

    def step(batches):
        for batch in batches:
            found = []
            for n in range(batch.num_rows):
                groups = []
                for x in "ab":
                    sets, roots, tokens = (batch[f"{c}_{x}"][n].values for c in ("set", "root", "tokens"))
                    groups.append([(s, r, np.frombuffer(t.as_buffer(), np.int64)) for s, r, t in zip(sets.to_pylist(), roots.to_pylist(), tokens, strict=True)])
                found += links_between(*groups)
            yield pa.RecordBatch.from_arrays([pa.array([f[x] for f in found], pa.int64()) for x in (0, 1)], names=["a", "b"])

    met = pairs.join(side("a"), "group_a").join(side("b"), "group_b").drop("group_a", "group_b")
    return map_batches(met, step, "a long, b long")


def find_similar(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Each document's number of distinct shingles and its group: `doc_id, n_shingles, component_id`.

    Documents are linked if they share at least 85 % of the shingles that either has. `component_id` is the smallest
    id reachable over links. Null texts and those without words have no shingles and are linked with nothing. Rows that
    repeat an id keep a row each. Documents without an id get the smallest id of their group, or null if it has none.
    Other columns are ignored.
    """
    marked = stored(_mark(documents, size))
    sets = marked.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.min("key").alias("key"))
    same = W.partitionBy("mark")
    marks = marked.select("set", F.explode("marks").alias("mark")).select(
        "set", "mark", F.min("set").over(same).alias("low"), F.max("set").over(same).alias("high"), F.count("*").over(same).alias("uses")
    )
    shared = stored(marks.where("low != high").select("mark", "set", "uses").distinct())
    # Of the sets that have the same most common mark, the one with the most company leads.
    hubs = shared.groupBy("set").agg(F.sum("uses").alias("company"), F.max(F.struct("uses", "mark")).getField("mark").alias("hub"))
    leaders = hubs.groupBy("hub").agg(F.max(F.struct("company", "set")).getField("set").alias("leader"))
    wanted = stored(hubs.join(leaders, "hub").join(sets, "set").select("key", "set", "n", "hub", "leader"))
    contents = stored(_contents(documents, wanted, size))
    near = _leader_links(contents).checkpoint()
    met = shared.select("set", "mark").join(wanted.select("set", "n", "hub"), "set")
    links = near.unionByName(_group_links(contents, met, components(near)))
    rooted = sets.join(components(links).withColumnRenamed("node", "set"), "set", "left").select("set", "first", F.coalesce("root", "set").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of = rooted.join(groups, "root").select("set", "component_id")
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.select("doc_id", "n", "set").join(of, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def query_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all `documents` whose 4-word shingles overlap by at least 85 %."""
    return find_similar(spark.read.parquet(f"{folder}/documents.parquet"))
