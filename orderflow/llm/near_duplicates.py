"""Near-duplicate documents: a similarity join over trees of minwise tokens, completed by one over rare shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.hashing import mix, run_hashes, word_hashes
from orderflow.llm.repeats import columns
from orderflow.session import stage

#: Independent trees, and tokens on each path.  Two sets of similarity 0.75 miss each other in the first node of
#: all trees once in 16 million times.
TREES, DEPTH = 12, 3

#: A document that finds all of its first node in so many trees has met any partner, but for once in 65,000 times.
CLEAR = 8

#: Documents of one block.  A node of one or two blocks is compared exhaustively; larger ones branch.
BLOCK = 500

#: Of crowded documents, one text in so many is read to tell common shingles from rare ones, and so many common ones are told apart.
SAMPLED, COMMON = 16, 2**18

#: Bits that tell which documents' texts are needed.  They are broadcast, 64 a row, so this bounds their size.
BITS = 2**24

#: Numbers in one matrix of documents by shingles.
_CELLS = 4_000_000

_SEEDS = np.random.default_rng(99).integers(1, 2**63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, width: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, A-Z in lower case; a shorter text is one run."""
    words = word_hashes(text, lower=True)
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


def paths(items: np.ndarray) -> np.ndarray:
    """The nodes that a set passes in each tree: one number for the items with the smallest hashes, up to each depth."""
    node, out = np.arange(TREES, dtype=np.uint64), np.zeros((TREES, DEPTH), dtype=np.uint64)
    for depth in range(DEPTH):
        node = out[:, depth] = mix(node * np.uint64(3) + np.array([mix(items * seed).min() for seed in _SEEDS[:, depth]]))
    return out


def join_within(component: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets with each other: pairs of components to join, at most one for each set.

    Sizes of intersections come from a product of the matrix of sets by shared items with itself, taken in slices.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), size), times[item] > 1
    item = (np.cumsum(times > 1) - 1)[item[shared]]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[shared][order]
    both, width = np.zeros((n, n), dtype=np.int64), max(1, _CELLS // n)
    for a in range(0, item[-1] + 1 if len(item) else 0, width):
        begin, end = np.searchsorted(item, (a, a + width))
        part = np.zeros((n, min(width, item[end - 1] - a + 1)), dtype=np.float32)
        part[owner[begin:end], item[begin:end] - a] = 1
        both += (part @ part.T).astype(np.int64)
    linked = (100 * both >= percent * (size[:, None] + size - both)) | (component[:, None] == component)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label, n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    joined = component != component[label]
    return component[joined], component[label][joined]


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _texts_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the documents in ``rows``, and of few others.

    Each document has one of ``BITS`` bits.  Those of ``rows`` are broadcast, so that only texts that may be needed
    are shuffled by the join that follows.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    word, place = F.floor(bit / 64).alias("word"), (bit % 64).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    needed = rows.select(word, flag.alias("flag")).groupBy("word").agg(F.bit_or("flag").alias("flags"))
    return texts.select("*", word).join(F.broadcast(needed), "word").where(F.getbit("flags", place) == 1).select(*texts.columns)


def _joined(nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, from the documents of each node (node, doc_id, component), compared as whole sets."""

    def joins(rows: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        component = np.array([c for c, _ in rows])
        if len(np.unique(component)) > 1:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, join_within(component, [shingles(t) for _, t in rows], percent))), names=["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, rows = None, []
        for batch in batches:
            for key, component, text in columns(batch, "node", "component", "text"):
                if key != node:
                    yield from joins(rows)
                    node, rows = key, []
                rows.append((component, text))
        yield from joins(rows)

    met = nodes.join(texts, "doc_id").repartition(_partitions(nodes), "node").sortWithinPartitions("node")
    return met.select("node", "component", "text").mapInArrow(compare, "a long, b long")


def _nodes(rows: DataFrame, most: int | None = None) -> DataFrame:
    """``rows`` with the size n of their node.  Nodes of one document go, and of nodes with the same documents all but one.

    With ``most``, nodes with more documents all stay.
    """
    alone = F.when(F.col("n") > most, F.col("node")) if most else F.lit(None)
    sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("other"))
    kept = sizes.where("n > 1").groupBy("n", "one", "other", alone.alias("alone")).agg(F.min("node").alias("node"))
    return rows.join(kept.select("node", "n"), "node")


def _block(name: str | Column, blocks: Column) -> Column:
    """The block of a document, one of ``blocks``."""
    return F.pmod(F.xxhash64(name, F.lit(7)), blocks).cast("int")


def _blocks(n: str) -> Column:
    return F.ceil(F.col(n) / BLOCK).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _branched(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all trees that are small enough to compare, and the larger first nodes: both (node, doc_id).

    A large node branches by the next token.  What no token splits is dealt into blocks.
    """
    path = lambda tree: F.slice("paths", tree * DEPTH + 1, F.lit(DEPTH))
    rest = classes.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), path)).alias("path"))
    small, crowded = [], None
    for depth in range(DEPTH):
        met = stage(_nodes(rest.withColumn("node", F.col("path")[depth]), BLOCK), "nodes")
        small.append(met.where(F.col("n") <= BLOCK).select("node", "doc_id"))
        rest = met.where(F.col("n") > BLOCK)
        crowded = crowded or rest.select("node", "doc_id")
        rest = rest.select("doc_id", "path", "n") if depth == DEPTH - 1 else rest.select("doc_id", "path")
    small.append(rest.select(F.xxhash64(F.col("path")[DEPTH - 1], _block("doc_id", _blocks("n"))).alias("node"), "doc_id"))
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    return nodes, crowded


def _common(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample share, sorted, and by how many.  They only serve to order shingles."""

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (text,) in columns(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text).view(np.int64))], names=["token"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(tokens, "token long").groupBy("token").count().where("count > 1")
    found = counts.orderBy(F.desc("count"), "token").limit(COMMON).toArrow()
    token, count = (np.append(found.column(c).to_numpy(), 0) for c in ("token", "count"))
    order = np.argsort(token := token.view(np.uint64), kind="stable")
    return token[order], count[order]


def rarest(items: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles of a set, rare ones first: so many that any set of ``percent`` similarity has one of them among its own."""
    token, count = common
    at = np.minimum(np.searchsorted(token, items), len(token) - 1)
    order = np.lexsort((items, np.where(token[at] == items, count[at], 0)))
    return items[order[: len(items) + 1 + (-percent * len(items) // 100)]]


def _sharing(crowded: DataFrame, percent: int) -> DataFrame:
    """Nodes in which all documents of different components meet that share a rare shingle, from (doc_id, component, text).

    Two sets so similar have one of their rarest shingles in common.  Of the components with a shingle, the
    largest is its hub.  The documents of the others meet in a node for each shingle, or one for every two blocks
    of them; and they meet those of the hub, block by block, in nodes of the hub's own, however many shingles they share.
    """
    common = _common(crowded)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [rarest(shingles(text), common, percent).view(np.int64) for (text,) in columns(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), pa.array(rare, pa.list_(pa.int64()))], names=["doc_id", "component", "rare"])

    marked = stage(crowded.mapInArrow(mark, "doc_id long, component long, rare array<long>"), "marked")
    marks = marked.select(F.explode("rare").alias("token"), "doc_id", "component")
    held = marks.groupBy("token", "component").count()
    hubs = held.groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("hub"), (F.sum("count") - F.max("count")).alias("others")).where("others > 0")
    others = stage(marks.join(hubs, "token").where("component <> hub"), "others")

    spread = others.where("others > 1").withColumns({"own": _block("doc_id", _blocks("others")), "other": _every(_blocks("others"))})
    among = spread.select(F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id", "component")

    guests = stage(others.select("hub", "doc_id", "component").distinct(), "guests")
    hosts = marked.select(F.col("component").alias("hub"), "doc_id", "component")
    sizes = guests.groupBy("hub").agg(F.count("*").alias("guests")).join(hosts.groupBy("hub").agg(F.count("*").alias("hosts")), "hub")
    side = lambda rows, own, other: rows.join(sizes, "hub").select("hub", "doc_id", "component", _block("doc_id", _blocks(own)).alias(own), _every(_blocks(other)).alias(other))
    visits = side(guests, "guests", "hosts").unionByName(side(hosts, "hosts", "guests"))
    return _nodes(among).select("node", "doc_id", "component").unionByName(visits.select(F.xxhash64("hub", "guests", "hosts", F.lit(1)).alias("node"), "doc_id", "component"))


def _moved(rows: DataFrame, labels: DataFrame, *names: str) -> DataFrame:
    """``rows`` with the components in the named columns replaced by those that they have become part of."""
    for name in names:
        now = labels.select(F.col("node").alias(name), F.col("component").alias("_now"))
        rows = rows.join(now, name, "left").withColumn(name, F.coalesce("_now", name)).drop("_now")
    return rows


def _components(classes: DataFrame, texts: DataFrame, percent: int) -> list[DataFrame]:
    """Labels (node, component) to apply one after the other, from documents to their groups.

    The trees join most groups.  Where a first node was large and is still of several components, its documents may
    have missed each other further down.  Those with few other trees are compared once more, by their rare shingles.
    """
    nodes, crowded = _branched(classes)
    labels = [connected_components(_joined(nodes.withColumn("component", F.col("doc_id")), _texts_of(nodes, texts), percent))]
    crowded = stage(_moved(crowded.withColumn("component", F.col("doc_id")), labels[0], "component"), "crowded")
    mixed = crowded.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("node")
    hidden = crowded.join(mixed, "node").groupBy("doc_id", "component").count().where(F.col("count") > TREES - CLEAR)
    # Stored before the texts are joined: Spark then knows how few there are, and needn't shuffle all texts.
    hidden = stage(hidden.select("doc_id", "component"), "hidden")
    if not hidden.isEmpty():
        told = stage(hidden.join(_texts_of(hidden, texts), "doc_id"), "told")
        labels.append(connected_components(_joined(_sharing(told, percent), told.select("doc_id", "text"), percent)))
    return labels


def _looked_up(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` with the component of each digest, NULL for a digest without one.

    Copies of one text may make up much of the table.  Digests of more than a thousandth of all rows,
    of which there are fewer than 1,000, are therefore broadcast, and only the others are shuffled.
    """
    common = F.broadcast(groups.where(F.col("copies") * 1000 > sets.count()).select("digest", "component"))
    others = sets.where("digest is not null").join(common, "digest", "left_anti")
    found = sets.join(common, "digest").unionByName(others.join(groups.select("digest", "component"), "digest", "left"))
    return found.unionByName(sets.where("digest is null").withColumn("component", F.lit(None).cast("long")))


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, size of the shingle set, its digest (NULL if empty) and its paths in all trees."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in columns(batch, "doc_id", "text"):
                items = shingles(text)
                if len(items):
                    digest = mix(items).sum(keepdims=True).tobytes() + (items * items).sum(keepdims=True).tobytes()
                    rows.append((doc, len(items), digest, paths(items).ravel().view(np.int64)))
                else:
                    rows.append((doc, 0, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names, kinds = ["doc_id", "n_shingles", "digest", "paths"], [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, paths array<long>")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than white space, A-Z in lower case.  Returns doc_id, n_shingles
    (size of the set), component_id (the smallest doc_id reachable over links) and kept (whether it is
    the document's own).

    Documents with equal sets form one class, of which the smallest doc_id takes part in the join.  In each tree,
    documents branch by the shingles with the smallest hashes until a node is small; all sets of a node are then
    compared in full, and only links that join two groups leave it.

    Texts without words (NULL or empty) are linked with nothing, and so are rows without a doc_id,
    whose component_id stays NULL.  Rows that share a doc_id count as one document in links.  A very long text
    takes up one task's memory as often as it is compared.  Other columns are ignored; an empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stage(_sets(texts), "sets")
    linked = sets.where("doc_id is not null and digest is not null")
    classes = linked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("paths").alias("paths")).select("doc_id", "paths")
    grouped = linked.groupBy("digest").agg(F.min("doc_id").alias("component"), F.count("*").alias("copies"))
    for labels in _components(stage(classes, "classes"), texts.where("text is not null"), percent):
        grouped = _moved(grouped, labels, "component")
    found = _looked_up(sets.select("doc_id", "n_shingles", "digest"), stage(grouped, "groups"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near-duplicates, and whether it is the one kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
