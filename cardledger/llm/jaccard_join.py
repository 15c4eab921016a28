"""Exact similarity join of documents on their word shingles, and the groups that its links form.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a percentage. Candidates come from
partition keys that every similar pair shares (see ``segments``), where sizes and a parity sketch, which bounds the
difference of two sets from below, allow a link. Every candidate pair of different sets is verified on the whole sets. Equal
sets are one node throughout, so exact copies cost no pairs.

For the verification the nodes are dealt into cells, those of a crowd together, and the sets of two cells meet once for all
pairs between them. So a set travels once for each cell that it has candidates in, and not once for each pair, and no table
holds a row for each pair of a crowd: a task counts the links of its nodes and names a partner for each. Before the sets
travel, wider sketches do, which tell large sets apart too; only nodes that still have a possible partner send their set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import segments
from cardledger.llm.graph import components
from cardledger.llm.tables import light
from cardledger.llm.words import mix, pieces, shingle_sets
from cardledger.session import materialize

SKETCH = ("p0", "p1", "p2", "p3")
# Longs of the wider sketch.
WIDE = 32
CELL = 400
# Nodes at a key up to which their pairs are listed.
FEW = 16
LEAST_KEYS = 16
PAIRS = 1000
_SKETCH_SALT = np.uint64(0x5851F42D4C957F2D)


def _sketch(elements: np.ndarray) -> list[int]:
    """For each of 256 hash buckets, whether it holds an odd number of elements, as four longs."""
    odd = np.bincount((mix(elements ^ _SKETCH_SALT) >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _wide_sketch(elements: np.ndarray) -> np.ndarray:
    """As ``_sketch``, with 64 * WIDE buckets."""
    buckets = 64 * WIDE
    odd = np.bincount((mix(elements ^ _SKETCH_SALT) % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _node(elements: np.ndarray) -> int:
    """One number for a set, the same for equal sets and zero for none."""
    return int(np.sum(mix(elements + np.uint64(1))).view(np.int64)) if len(elements) else 0


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.column(1)):
                ids, texts = (c.slice(rows.start, rows.stop - rows.start) for c in batch.columns)
                found = [(len(s), _node(s), *_sketch(s)) for s in shingle_sets(texts, words)]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "size", "node", *SKETCH])

    return run


def _keys(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = {0}
        for batch in batches:
            for rows in pieces(batch.column(1)):
                ids, texts = (c.slice(rows.start, rows.stop - rows.start) for c in batch.columns)
                fresh, keys = [], [np.zeros(0, np.uint64)]
                for i, s in enumerate(shingle_sets(texts, words)):
                    if (node := _node(s)) not in seen:  # equal sets have equal keys: once in a task is enough
                        seen.add(node)
                        fresh.append(i)
                        keys.append(segments.keys(s, percent))
                owners = np.repeat(np.array(fresh, np.int64), [len(k) for k in keys[1:]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), ids.take(pa.array(owners))], ["key", "doc_id"])

    return run


def _wide_sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.column(0)):
                found = [(_node(s), len(s), _wide_sketch(s)) for s in shingle_sets(batch.column(0).slice(rows.start, rows.stop - rows.start), words)]
                nodes, sizes, sketches = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))], ["node", "size", "sketch"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.column(0)):
                found = list(shingle_sets(batch.column(0).slice(rows.start, rows.stop - rows.start), words))
                nodes = [_node(s) for s in found]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in found])))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), lists], ["node", "elements"])

    return run


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of nodes x and y leave room for enough common elements; never false for a link."""
    total = F.col("x.size") + F.col("y.size")
    apart = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in SKETCH), F.lit(0))
    sizes = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    return sizes & ((100 + percent) * apart <= (100 - percent) * total)


def _candidates(members: pd.DataFrame, tasks: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that sizes and sketches allow, as positions in ``members``: of those listed, and of all between crowded cells."""
    sizes, cells = members["size"].to_numpy(np.int64), members["cell"].to_numpy()
    sketches = np.array(members["sketch"].tolist(), np.int64).reshape(len(members), WIDE)

    def allowed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count((sketches[x] ^ sketches[y]).view(np.uint64)).sum(1, dtype=np.int64)
        near = 100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y])
        return near & ((100 + percent) * apart <= (100 - percent) * (sizes[x] + sizes[y]))

    listed, place = tasks[tasks["x_node"].notna()], pd.Index(members["node"])
    x, y = (place.get_indexer(listed[c].astype(np.int64)) for c in ("x_node", "y_node"))
    here = (x >= 0) & (y >= 0)
    x, y = x[here], y[here]
    fit = allowed(x, y)
    left, right = [x[fit]], [y[fit]]
    for a, b in tasks.loc[tasks["x_node"].isna(), ["a", "b"]].itertuples(index=False):
        x, y = np.flatnonzero(cells == a), np.flatnonzero(cells == b)
        for one in x:
            others = y[y > one] if a == b else y
            others = others[allowed(np.full(len(others), one), others)]
            left.append(np.full(len(others), one))
            right.append(others)
    return np.concatenate(left), np.concatenate(right)


def _with_partners(percent: int):
    """The members of a unit of work that may have a link there."""

    def run(members: pd.DataFrame, tasks: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("node", ignore_index=True)
        return members.loc[np.unique(np.concatenate(_candidates(members, tasks, percent))), ["unit", "node"]]

    return run


def _verify(percent: int):
    def run(members: pd.DataFrame, tasks: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("node", ignore_index=True)
        lengths = members["elements"].map(len).to_numpy(np.int64)
        ends = np.cumsum(lengths)
        _, codes = np.unique(np.concatenate([*members["elements"], np.zeros(0, np.int64)]), return_inverse=True)
        own = [codes[end - length : end] for end, length in zip(ends, lengths, strict=True)]
        copies, near = members["copies"].to_numpy(np.int64), np.zeros(len(members), np.int64)
        inside, group = np.zeros(len(codes), bool), np.arange(len(members))
        left, right = _candidates(members, tasks, percent)
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(left)) + 1) if len(left) else []:
            x, others = left[part[0]], right[part]
            inside[own[x]] = True
            starts = np.cumsum(lengths[others]) - lengths[others]
            common = np.add.reduceat(inside[np.concatenate([own[y] for y in others])], starts, dtype=np.int64)
            inside[own[x]] = False
            linked = others[100 * common >= percent * (lengths[x] + lengths[others] - common)]
            if len(linked):
                near[x] += copies[linked].sum()
                near[linked] += copies[x]
                joined = np.unique(group[np.append(linked, x)])
                group[np.isin(group, joined)] = joined[0]
        found = near > 0
        nodes = members["node"].to_numpy()
        return pd.DataFrame({"node": nodes[found], "partner": nodes[group[found]], "near": near[found]})

    return run


def _cells(crowded: DataFrame, lone: DataFrame) -> DataFrame:
    """The cell of each node, and the first of its keys that few nodes have: node, cell, least_keys.

    Edited copies differ in which of their keys is the most crowded. So each key takes the most crowded one that any of its
    nodes has, and each node the best of these: that gathers a crowd, which is then dealt into cells of about CELL nodes.
    """
    own = crowded.groupBy("node").agg(F.max(F.struct("crowd", "key")).alias("home"))
    lead = light(crowded.join(own, "node").groupBy("key").agg(F.max("home").alias("home")))
    gathered = materialize(crowded.join(lead, "key").groupBy("node").agg(F.max("home")["key"].alias("home")))
    blocks = light(gathered.groupBy("home").agg(F.ceil(F.count("*") / CELL).alias("blocks")))
    cells = gathered.join(blocks, "home").select("node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("crowd_cell"))
    keys = lone.groupBy("node").agg(F.max(F.struct("crowd", "key"))["key"].alias("home"), F.sort_array(F.collect_set("key")).alias("keys"))
    cell = F.coalesce("crowd_cell", F.xxhash64("home")).alias("cell")
    return keys.join(cells, "node", "full").select("node", cell, F.slice(F.coalesce("keys", F.array().cast("array<long>")), 1, LEAST_KEYS).alias("least_keys"))


def _links(shared: DataFrame, nodes: DataFrame, source: DataFrame, percent: int, words: int) -> DataFrame:
    """What verification finds, by node and the unit of work that saw it: node, partner (of the same group), near.

    Each pair of nodes belongs to one pair of cells. Cells that meet at a crowded key are compared whole, so a crowd costs
    a row for each two cells and not for each two nodes. Pairs that meet only at keys of few nodes are listed.
    """
    crowds = shared.groupBy("key").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    shared = materialize(shared.join(crowds, "key"))
    few = F.col("crowd") <= FEW
    homes = _cells(shared.filter(~few), shared.filter(few))
    homes = materialize(homes.join(nodes.select("node", "size", "copies", "first_doc", *SKETCH), "node"))

    crowded = shared.filter(~few).join(homes.select("node", "cell"), "node").groupBy("key", "cell").count()
    meet = (F.col("x.key") == F.col("y.key")) & ((F.col("x.cell") < F.col("y.cell")) | ((F.col("x.cell") == F.col("y.cell")) & (F.col("x.count") > 1)))
    whole = crowded.alias("x").join(crowded.alias("y"), meet).select(F.col("x.cell").alias("a"), F.col("y.cell").alias("b"))
    whole = materialize(whole.distinct())

    placed = shared.filter(few).select("key", "node").join(homes, "node")
    # A pair with several keys in common is taken at the least of them where that is known.
    once = F.coalesce(F.array_min(F.array_intersect("x.least_keys", "y.least_keys")), F.col("x.key")) == F.col("x.key")
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & _may_link(percent) & once
    pairs = placed.alias("x").join(placed.alias("y"), met)
    cells = [F.least("x.cell", "y.cell").alias("a"), F.greatest("x.cell", "y.cell").alias("b")]
    pairs = pairs.select(F.col("x.node").alias("x_node"), F.col("y.node").alias("y_node"), *cells).distinct()
    pairs = materialize(pairs.join(light(whole), ["a", "b"], "left_anti").select("x_node", "y_node", "a", "b"))

    # Listed pairs share units of about PAIRS; two crowded cells are a unit of their own.
    listed = pairs.withColumn("unit", F.pmod(F.xxhash64("a", "b"), F.lit(pairs.count() // PAIRS + 1)))
    none = F.lit(None).cast("long")
    tasks = listed.unionByName(whole.select(none.alias("x_node"), none.alias("y_node"), "a", "b", F.xxhash64("a", "b").alias("unit")))
    of_pairs = listed.select("unit", F.explode(F.array("x_node", "y_node")).alias("node"))
    sides = whole.select(F.xxhash64("a", "b").alias("unit"), F.explode(F.array("a", "b")).alias("cell"))
    members = materialize(of_pairs.unionByName(sides.join(homes.select("cell", "node"), "cell").select("unit", "node")).distinct())

    def texts(wanted: DataFrame) -> DataFrame:
        firsts = wanted.select("node").distinct().join(homes, "node").select(F.col("first_doc").alias("doc_id")).distinct()
        return source.join(light(firsts), "doc_id", "left_semi").select("text")

    sketches = texts(members).mapInArrow(_wide_sketches(words), "node long, size long, sketch array<long>")
    sketches = materialize(sketches.join(homes.select("node", "cell", "copies"), "node"))
    near = members.join(sketches, "node").groupBy("unit").cogroup(tasks.groupBy("unit"))
    members = materialize(near.applyInPandas(_with_partners(percent), "unit long, node long"))

    sets = texts(members).mapInArrow(_sets(words), "node long, elements array<long>")
    both = members.join(sets.join(sketches, "node"), "node").groupBy("unit").cogroup(tasks.groupBy("unit"))
    return materialize(both.applyInPandas(_verify(percent), "node long, partner long, near long"))


def linked_texts(documents: DataFrame, percent: int = 80, words: int = 5) -> tuple[DataFrame, DataFrame]:
    """The members of classes of ``documents`` (doc_id long, text string), and how the classes are linked.

    Documents with equal shingle sets are a class. Members: doc_id, n_shingles, node (the class, null without shingles),
    first_doc (its least doc_id), copies (its rows with a doc_id). Links: node, partner, near, one or more rows for each
    class with a link of at least ``percent`` Jaccard similarity; near adds up to the copies of the classes it is linked to,
    and the pairs of node and partner connect just the groups that all links form.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = f"doc_id long, size long, node long, {', '.join(f'{p} long' for p in SKETCH)}"
    features = materialize(source.mapInArrow(_features(words), schema))
    described = features.filter("size > 0").groupBy("node")
    firsts = [F.min("doc_id").alias("first_doc"), F.count("doc_id").alias("copies")]
    nodes = light(described.agg(*firsts, *[F.min(c).alias(c) for c in ("size", *SKETCH)]))
    # Keys outnumber the documents by far and most occur once. So they are derived and shuffled once, and counted where they arrive.
    keyed = source.filter("doc_id IS NOT NULL").mapInArrow(_keys(percent, words), "key long, doc_id long")
    met = keyed.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).filter("rows > 1").drop("rows")
    shared = met.join(features.filter("size > 0").select("doc_id", "node"), "doc_id")
    links = _links(materialize(shared.select("key", "node").distinct()), nodes, source, percent, words)
    rows = features.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("node")).alias("node"))
    return rows.join(nodes.select("node", "first_doc", "copies"), "node", "left"), links


def link_documents(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Per row of ``documents`` (doc_id long, text string): doc_id, n_shingles, component_id, n_links.

    n_shingles is the number of distinct ``words``-word shingles; a text with fewer words is one shingle. component_id is
    the least doc_id reachable by links of at least ``percent`` Jaccard similarity, the document's own included. n_links
    is the number of other documents with a link to this one, exact copies included. Null and blank texts have no shingles
    and no links. Rows with a null doc_id keep it, get the component of their equals if any have an id, else null, and
    neither have nor count as links. Rows that share a doc_id count as one document in the groups.
    """
    members, links = linked_texts(documents, percent, words)
    classes = light(members.filter("node IS NOT NULL").select("node", "first_doc").distinct())
    x, y = (classes.select(F.col("node").alias(n), F.col("first_doc").alias(e)) for n, e in (("node", "a"), ("partner", "b")))
    roots = components(links.select("node", "partner").distinct().join(x, "node").join(y, "partner").select("a", "b"))
    near = links.groupBy(F.col("node").alias("linked")).agg(F.sum("near").alias("near"))
    rows = members.join(near, F.col("node") == F.col("linked"), "left").join(roots.withColumnRenamed("node", "member"), F.col("first_doc") == F.col("member"), "left")
    count = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)))
    return rows.select("doc_id", "n_shingles", F.coalesce("root", "first_doc", "doc_id").alias("component_id"), count.alias("n_links"))


def keep_one_per_group(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``documents`` without those that a similar document with a smaller doc_id, or a chain of such, stands for."""
    groups = link_documents(documents, percent, words)
    gone = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["gone_id"], "left_anti")
