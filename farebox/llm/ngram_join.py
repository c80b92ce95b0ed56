"""Documents that share most of their word n-grams, by a prefix-filtered similarity join.

The Jaccard similarity of two documents' sets of n-grams decides whether they
are linked.  All n-grams stand in one order, rare ones first, so two linked
documents share an n-gram in the short beginnings (prefixes) of their sets
(Chaudhuri et al. 2006, Xiao et al. 2008).  Documents are joined on these.

A passage copied many times would give a pair for any two copies.  So equal
sets are taken together first, and documents that share prefix n-grams with
the same leading document are compared in one place, where a document that
has been linked isn't compared again.  Pairs that meet nowhere else pass the
length, positional and suffix filters and are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import smallest_reachable
from farebox.llm.shared_files import new_folder
from farebox.llm.text_batches import LOWER, as_texts, hashes, mixed, slices, split_words
from farebox.session import ensure_checkpoint_dir

#: How often n-grams occur is counted in so many buckets of their hashes.
BUCKETS = 1 << 20
#: Buckets that are added up and sent together.
CHUNK = 1 << 14
#: The suffix filter compares how many n-grams two sets have in each of so many classes.
CLASSES = 64
#: A document is compared with all that share one of so many leading documents with it.
LEADERS = 3
#: A group with more n-grams is split over several tasks.
GROUP_NGRAMS = 1 << 22
#: Up to so many rows are sent to every machine instead of shuffling the texts that they are joined with.
BROADCAST_ROWS = 200_000


def _ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, and where those of each text begin; a shorter text is one n-gram."""
    words = split_words(as_texts(texts), LOWER)
    size = np.diff(words.starts)
    word = np.append(hashes(words.vocabulary)[words.codes], np.zeros(n, np.uint64))
    last = np.repeat(words.starts[1:], size)
    at = np.arange(len(last))
    grams = np.zeros(len(last), np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, word[k : len(last) + k], np.uint64(0))
    whole = (at + n <= last) | (at == np.repeat(words.starts[:-1], size))
    return mixed(grams[whole]), np.append(0, np.cumsum(np.where(size, np.maximum(size - n + 1, 1), 0)))


def ngram_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found += np.bincount((_ngrams(part, n)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        chunks = [c.astype("<i8").tobytes() for c in found.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks)], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    total = np.zeros(BUCKETS, np.int64).reshape(-1, CHUNK)
    for chunk, counts in docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        total[chunk] += np.frombuffer(counts, "<i8")
    return total.ravel()


class OrderedSets:
    """Turns texts into sorted sets of 64-bit n-gram codes; codes of rarer n-grams are smaller."""

    def __init__(self, counts: np.ndarray, n: int):
        self.n = n
        self.rank = np.minimum(np.log2(counts + 1) * 6, 255).astype(np.uint64) << np.uint64(56)

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        grams, starts = _ngrams(texts, self.n)
        codes = self.rank[(grams % np.uint64(BUCKETS)).astype(np.int64)] | grams >> np.uint64(8)
        return [np.unique(codes[a:b]) for a, b in zip(starts.tolist(), starts[1:].tolist())]


def _node(codes: np.ndarray) -> int | None:
    """A number for the set; None if it is empty."""
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - (1 << 63) if len(codes) else None


def _lists(arrays: list[np.ndarray], kind: str) -> pa.Array:
    cuts = np.append(0, np.cumsum([len(a) for a in arrays]))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *arrays]).view(kind)))


def _described(docs: DataFrame, sets: OrderedSets, percent: int) -> DataFrame:
    """A row per document: doc_id, size and node of its set, and once per slice and set its prefix and class sizes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                found = sets.of(part)
                nodes, seen, prefixes, classes = [_node(s) for s in found], {None}, [], []
                for node, own in zip(nodes, found):
                    new = node not in seen
                    seen.add(node)
                    prefixes.append(own[: len(own) - -(-len(own) * percent // 100) + 1] if new else own[:0])
                    classes.append(np.bincount((own & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES) if new else np.zeros(0, np.int64))
                columns = [batch.column(0).slice(done, len(part)), pa.array([len(s) for s in found], pa.int64()), pa.array(nodes, pa.int64())]
                done += len(part)
                yield pa.RecordBatch.from_arrays([*columns, _lists(prefixes, "i8"), _lists(classes, "i8")], ["doc_id", "size", "node", "prefix", "classes"])

    schema = "doc_id long, size long, node long, prefix array<long>, classes array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _linked(codes: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect what is connected among the sets; each two are compared once at most."""
    sizes, a, b = np.array([len(c) for c in codes]), [], []
    together, owner, left = np.concatenate(codes), np.repeat(np.arange(len(codes)), sizes), np.ones(len(codes), bool)
    for first in range(len(codes)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            near = left & (sizes * 100 >= percent * sizes[at]) & (sizes * percent <= 100 * sizes[at])
            if near.any():
                beside = near[owner]
                place = np.minimum(np.searchsorted(codes[at], together[beside]), sizes[at] - 1)
                common = np.bincount(owner[beside][codes[at][place] == together[beside]], minlength=len(codes))
                found = np.flatnonzero(near & (100 * common >= percent * (sizes + sizes[at] - common)))
                left[found] = False
                a += [at] * len(found)
                b += found.tolist()
                queue += found.tolist()
    return a, b


def _links_within(groups: DataFrame, described: DataFrame, docs: DataFrame, sets: OrderedSets, percent: int) -> DataFrame:
    """Links (a, b) between the sets of a group; ``groups`` has the columns group and node.

    The sets are made again from the texts of one document each.
    """
    wanted = described.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    wanted = groups.groupBy("node").agg(F.collect_set("group").alias("groups")).join(wanted, "node").checkpoint()
    blocks = (F.sum("size") / GROUP_NGRAMS).cast("int") + 2
    crowded = wanted.select(F.explode("groups").alias("group"), "size").groupBy("group").agg(F.sum("size").alias("ngrams"), blocks.alias("blocks"))
    crowded = crowded.where(F.col("ngrams") > GROUP_NGRAMS).drop("ngrams")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(2)):
                found = sets.of(part)
                own = batch.slice(done, len(part))
                done += len(part)
                # Rows that share an id may hold several texts.
                meant = pa.array([_node(c) == node for c, node in zip(found, own.column(0).to_pylist())])
                codes = pa.array([c.tobytes() for c in found], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), codes], ["node", "groups", "codes"]).filter(meant)

    few = wanted.count() <= BROADCAST_ROWS
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(wanted) if few else wanted, "doc_id")
    found = texts.select("node", "groups", "text").mapInArrow(describe, "node long, groups array<long>, codes binary")
    found = found.select(F.explode("groups").alias("group"), "node", "codes").join(crowded, "group", "left")
    own = F.pmod("node", F.col("blocks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(j, own) * F.col("blocks") + F.greatest(j, own))
    found = found.withColumn("part", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(parts)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _consecutive(batches):
            nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
            codes = [np.frombuffer(c, np.uint64) for c in group["codes"].take(pa.array(first)).to_pylist()]
            a, b = _linked(codes, percent)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[np.array(x, np.int64)]) for x in (a, b)], ["a", "b"])

    met = found.select("group", "part", "node", "codes").repartition("group", "part").sortWithinPartitions("group", "part")
    return met.mapInArrow(compare, "a long, b long")


def _consecutive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group and part, from rows sorted by them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        key = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
        if not len(key):
            continue
        if rest and (key[0] != [rest[0].column(i)[0].as_py() for i in (0, 1)]).any():
            yield pa.Table.from_batches(rest)
            rest = []
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(cuts[-1]))
    if rest:
        yield pa.Table.from_batches(rest)


def _least_common(size: Column, other: Column, percent: int) -> Column:
    """How many n-grams two linked sets of these sizes have in common at least."""
    return F.ceil(F.lit(percent) * (size + other) / (100 + percent))


def _may_link(size: Column, position: Column, other: Column, place: Column, percent: int) -> Column:
    """The length and the positional filter for two sets that hold an n-gram at these positions."""
    most = F.least(position, place) + F.least(size - position, other - place)
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (most >= _least_common(size, other, percent))


def _shared_prefixes(described: DataFrame, percent: int) -> DataFrame:
    """Prefix n-grams found in several sets, with the first of these sets; pairs must pass the filters."""
    entries = described.select("node", "size", F.posexplode("prefix").alias("position", "ngram"))
    same = Window.partitionBy("ngram")
    totals = {"rows": F.count(F.lit(1)), "sizes": F.sum("size"), "positions": F.sum("position"), "first": F.min("node"), "last": F.max("node")}
    met = entries.withColumns({name: total.over(same) for name, total in totals.items()}).where("first <> last")
    other, place = F.col("sizes") - F.col("size"), F.col("positions") - F.col("position")
    likely = (F.col("rows") > 2) | _may_link(F.col("size"), F.col("position"), other, place, percent)
    return met.where(likely).select("node", "size", "position", "ngram", "first")


def _leaders(shared: DataFrame, percent: int) -> DataFrame:
    """For each node the nodes that come first at most of its prefix n-grams."""
    each = shared.groupBy("node", "size", F.col("first").alias("leader")).agg(F.count(F.lit(1)).alias("n"))
    each = each.where(F.col("n") * 800 >= F.col("size") * (100 - percent))
    return each.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "leader"))), 1, LEADERS)["leader"].alias("leaders"))


def _other_pairs(shared: DataFrame, leaders: DataFrame, components: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that no leader has brought together and that may be linked by all filters."""
    known = shared.drop("first").join(leaders, "node", "left").join(components, "node", "left")
    known = known.withColumns({"component": F.coalesce("component", "node"), "leaders": F.coalesce("leaders", F.array().cast("array<long>"))})
    most = F.mode(F.try_element_at("leaders", F.lit(1))).over(Window.partitionBy("ngram"))
    known = known.withColumn("most", most).withColumn("led", F.coalesce(F.array_contains("leaders", F.col("most")), F.lit(False))).drop("most").checkpoint()
    # All nodes with an n-gram's most frequent leader have met, so only the others are paired.
    x, y = known.where("NOT led").alias("x"), known.alias("y")
    least = _least_common(F.col("x.size"), F.col("y.size"), percent)
    rest = F.least(F.col("x.size") - F.col("x.position"), F.col("y.size") - F.col("y.position"))
    pairs = x.join(
        y,
        (F.col("x.ngram") == F.col("y.ngram"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("y.led") | (F.col("x.node") < F.col("y.node")))
        & _may_link(*(F.col(c) for c in ("x.size", "x.position", "y.size", "y.position")), percent)
        & ~F.arrays_overlap("x.leaders", "y.leaders"),
    )
    pairs = pairs.groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).agg(
        F.count(F.lit(1)).alias("common"), F.min(rest).alias("rest"), F.first(least).alias("least")
    )
    pairs = pairs.where(F.col("common") - 1 + F.col("rest") >= F.col("least")).select("a", "b", "least").checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    classes = described.where(F.size("classes") > 0).join(nodes, "node").groupBy("node").agg(F.first("classes").alias("classes"))
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(end), F.col("classes").alias(f"{end}_classes")), end)
    common = F.aggregate(F.zip_with("a_classes", "b_classes", lambda p, q: F.least(p, q)), F.lit(0).cast("long"), lambda n, k: n + k)
    return pairs.where(common >= F.col("least")).select("a", "b")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (distinct word n-grams) and component_id (smallest id reachable over links).

    Documents are linked if their n-grams have a Jaccard similarity of
    ``percent`` / 100 or more.  Words are runs of anything but ASCII white
    space, with A-Z in lower case.  A text with fewer than ``n`` words is one
    n-gram; one without words (or NULL) has none and is linked with nothing.
    Repeated rows are linked like other equal texts.  Rows without an id get
    the component of an equal text with an id, else NULL.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sets, folder = OrderedSets(ngram_counts(docs, n), n), new_folder(spark, "ngram-sets")
    _described(docs, sets, percent).write.parquet(folder)
    table = spark.read.parquet(folder)
    described = table.where("node IS NOT NULL AND doc_id IS NOT NULL")
    shared = _shared_prefixes(described, percent).checkpoint()
    leaders = _leaders(shared, percent).checkpoint()
    links = _links_within(leaders.select(F.explode("leaders").alias("group"), "node"), described, docs, sets, percent).checkpoint()
    pairs = _other_pairs(shared, leaders, smallest_reachable(links), described, percent)
    pairs = pairs.select(F.xxhash64("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    components = smallest_reachable(links.unionByName(_links_within(pairs, described, docs, sets, percent)))
    names = described.groupBy("node").agg(F.min("doc_id").alias("own_id")).join(components, "node", "left")
    names = names.withColumn("component", F.coalesce("component", "node"))
    smallest = names.groupBy("component").agg(F.min("own_id").alias("component_id"))
    names = names.join(smallest, "component").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return table.join(names, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
