"""Exact cosine-similarity links between vectors by dual traversal of cover trees.

Vectors are dealt to blocks of bounded size around pivots, and each block gets
a cover tree: nested levels of nodes whose radii halve.  Two nodes too far apart
for their covering radii are dropped whole; two so close that all their members
must link are counted whole.  Only the rest is compared vector by vector.

Each tree is one file of the shared folder, which the tasks that compare it read.
So what is written grows with the vectors, not with the pairs of blocks.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import file_system, staged
from fanline.llm.components import components
from fanline.session import run_dir

#: Distances within this of a bound are settled by comparing the vectors.
MARGIN = 1e-6
MAX_PIVOTS = 4096
#: Node pairs that are compared at once.
BATCH = 1 << 17


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Tree:
    """A cover tree as arrays over its nodes; node 0 is the root.

    ``order`` lists the vectors so that a node's members are those from ``low``
    to ``high``.  ``at`` is a node's centre, ``radius`` covers its members, and
    its children are the ``n_children`` nodes from ``first``.  A leaf is one
    vector or several equal ones.
    """

    def __init__(self, x: np.ndarray, ids: np.ndarray):
        self.x, self.ids = x, ids
        self.order = np.arange(len(x))
        nodes = [[0, 0, len(x), 2.0]]
        radius, first, n_children = [], [], []
        for at, low, high, level in nodes:
            rows = self.order[low:high]
            apart = distance(x[rows] @ x[at])
            radius.append(float(apart.max()))
            first.append(len(nodes))
            n_children.append(0)
            if len(rows) == 1 or (x[rows] == x[at]).all():
                radius[-1] = 0.0
                continue
            while level / 2 >= radius[-1] > MARGIN:
                level /= 2
            # The centres of a level lie further apart than its radius; the parent's centre comes first.
            level, left, centre, parts = level / 2, rows, at, []
            while len(left):
                near = distance(x[left] @ x[centre]) <= level if radius[-1] > MARGIN else (x[left] == x[centre]).all(axis=1)
                near |= left == centre
                parts.append(left[near])
                nodes.append([centre, low, low + len(parts[-1]), level])
                low += len(parts[-1])
                left = left[~near]
                centre = left[0] if len(left) else -1
            n_children[-1] = len(parts)
            self.order[high - len(rows):high] = np.concatenate(parts)
        self.at, self.low, self.high = (np.array([n[i] for n in nodes]) for i in range(3))
        self.radius, self.first, self.n_children = np.array(radius), np.array(first), np.array(n_children)
        self.leaf = self.n_children == 0


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a and b; equal entries of the result are one group."""
    while True:
        x, y = parent[a], parent[b]
        differ = x != y
        if not differ.any():
            return parent
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != (up := parent[parent])).any():
            parent = up


class Traversal:
    """Counts the links between two trees' vectors, and groups the vectors that links connect."""

    def __init__(self, a: Tree, b: Tree, cosine: float):
        self.a, self.b, self.cosine, self.reach = a, b, cosine, float(np.sqrt(2 - 2 * cosine))
        self.a_sum, self.b_sum = np.zeros(len(a.x) + 1), np.zeros(len(b.x) + 1)
        self.parent = np.arange(len(a.x) + len(b.x))
        self.open = [(np.array([0]), np.array([0]))]
        while self.open:
            self._expand(*self.open.pop())
        self.a_links, self.b_links = np.zeros(len(a.x), np.int64), np.zeros(len(b.x), np.int64)
        self.a_links[a.order] = np.cumsum(self.a_sum)[:-1].round()
        self.b_links[b.order] = np.cumsum(self.b_sum)[:-1].round()

    def edges(self) -> np.ndarray:
        ids = np.concatenate([self.a.ids, self.b.ids])
        joined = np.flatnonzero(self.parent != np.arange(len(ids)))
        return np.stack([ids[joined], ids[self.parent[joined]]], axis=1)

    def _expand(self, i: np.ndarray, j: np.ndarray) -> None:
        """Compare the children of each node pair; a leaf stands for itself."""
        a, b = self.a, self.b
        i0, n_i = np.where(a.leaf[i], i, a.first[i]), np.maximum(a.n_children[i], 1)
        j0, n_j = np.where(b.leaf[j], j, b.first[j]), np.maximum(b.n_children[j], 1)
        large = n_i * n_j > 4096
        for k in np.flatnonzero(large):
            right = np.arange(j0[k], j0[k] + n_j[k])
            step = max(1, BATCH // len(right))
            for at in range(i0[k], i0[k] + n_i[k], step):
                left = np.arange(at, min(at + step, i0[k] + n_i[k]))
                cosine = a.x[a.at[left]] @ b.x[b.at[right]].T
                near = distance(cosine) - a.radius[left][:, None] - b.radius[right] <= self.reach + MARGIN
                p, q = np.nonzero(near)
                self._settle(left[p], right[q], cosine[p, q])
        i0, n_i, j0, n_j = i0[~large], n_i[~large], j0[~large], n_j[~large]
        ends = np.cumsum(n_i * n_j)
        for at in range(0, int(ends[-1]) if len(ends) else 0, BATCH):
            place = np.arange(at, min(at + BATCH, ends[-1]))
            k = np.searchsorted(ends, place, side="right")
            place -= ends[k] - n_i[k] * n_j[k]
            left, right = i0[k] + place // n_j[k], j0[k] + place % n_j[k]
            self._settle(left, right, np.einsum("ij,ij->i", a.x[a.at[left]], b.x[b.at[right]]))

    def _settle(self, i: np.ndarray, j: np.ndarray, cosine: np.ndarray) -> None:
        """Drop far pairs, count close ones whole, and keep the others open."""
        a, b = self.a, self.b
        apart, radii, leaves = distance(cosine), a.radius[i] + b.radius[j], a.leaf[i] & b.leaf[j]
        linked = np.where(leaves, cosine >= self.cosine, apart + radii < self.reach - MARGIN)
        more = ~leaves & ~linked & (apart - radii <= self.reach + MARGIN)
        if more.any():
            self.open.append((i[more], j[more]))
        i, j = i[linked], j[linked]
        if not len(i):
            return
        for total, tree, node, size in ((self.a_sum, a, i, b.high[j] - b.low[j]), (self.b_sum, b, j, a.high[i] - a.low[i])):
            total += np.bincount(tree.low[node], size, len(total)) - np.bincount(tree.high[node], size, len(total))
        shift = len(a.x)
        self.parent = unite(self.parent, a.at[i], b.at[j] + shift)
        for tree, node, plus in ((a, np.unique(i), 0), (b, np.unique(j), shift)):
            node = node[tree.high[node] - tree.low[node] > 1]
            size = tree.high[node] - tree.low[node]
            place = np.arange(size.sum()) + np.repeat(tree.low[node] - np.cumsum(size) + size, size)
            self.parent = unite(self.parent, tree.order[place] + plus, np.repeat(tree.at[node], size) + plus)


def unit(x: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def save_tree(tree: Tree, given: np.ndarray, folder: str) -> str:
    """Write a tree with its vectors as ``given``, before scaling; the file's name, new in each run of a task."""
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    name, tree.x = uuid.uuid4().hex, given
    with store.open_output_stream(f"{root}/{name}", compression="zstd") as out:
        out.write(pickle.dumps(tree, protocol=5))
    return name


def load_tree(folder: str, name: str) -> Tree:
    store, root = file_system(folder)
    with store.open_input_stream(f"{root}/{name}", compression="zstd") as file:
        tree = pickle.loads(file.read())
    tree.x = unit(tree.x)
    return tree


def link_vectors(embeddings: DataFrame, cosine: float = 0.95, block: int = 8192) -> DataFrame:
    """Per vector (vec_id, embedding): n_links, component_id and kept.

    Vectors link if their cosine is ``cosine`` (above 0) or more.  Null, empty
    and zero vectors and those with null or non-finite components link with
    nothing.  A vector shorter than the longest counts as padded with zeros.
    Rows that repeat a vec_id are vectors of their own, but share their counts'
    sum and component.  ``component_id`` is the smallest vec_id that links reach.
    """
    single = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    kind, folder = "<f4" if single else "<f8", run_dir(embeddings.sparkSession, "cover-trees")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
    sound = rows.filter("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x <> 0)")
    n, width = sound.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    every = rows.select("vec_id")
    if not n:
        return every.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    block = max(block, -(-n // MAX_PIVOTS))

    def padded(column: pa.Array) -> np.ndarray:
        x = np.zeros((len(column), width), kind)
        for row, v in zip(x, column.to_pylist()):
            row[:len(v)] = v
        return x

    # At most MAX_PIVOTS vectors, chosen by hash.
    first = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-n // block)).select("v").toArrow()["v"].combine_chunks()
    pivots = unit(padded(first))
    reach = float(np.sqrt(2 - 2 * cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = padded(batch["v"])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([r.tobytes() for r in x], pa.binary()), pa.array((unit(x) @ pivots.T).argmax(axis=1))], ["vec_id", "v", "cell"])

    dealt = staged(sound.mapInArrow(assign, "vec_id bigint, v binary, cell bigint"), "vectors")
    sizes = dict(dealt.groupBy("cell").count().collect())
    # A cell with too many vectors is dealt to several blocks.
    parts = F.element_at(F.create_map(*(F.lit(x) for cell, size in sizes.items() for x in (cell, -(-size // block)))), F.col("cell"))

    def grow(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("vec_id")
        given = np.frombuffer(b"".join(members["v"]), kind).reshape(-1, width)
        x, own = unit(given), pivots[key[0]]
        tree = Tree(x, members["vec_id"].to_numpy())
        # A vector links into another pivot's cell only if it is within reach of the plane between both pivots.
        excess = np.full(len(pivots), np.inf)
        for at in range(0, len(x), 1024):
            cosines = x[at:at + 1024] @ pivots.T
            excess = np.minimum(excess, (cosines[:, key[0], None] - cosines).min(axis=0))
        near = excess <= reach * np.linalg.norm(pivots - own, axis=1) + MARGIN
        return pd.DataFrame({"cell": [key[0]], "centre": [x[0].tolist()], "radius": [float(tree.radius[0])],
                             "near": [np.packbits(near).tobytes()], "tree": [save_tree(tree, given, folder)]})

    trees = staged(dealt.groupBy("cell", F.pmod(F.xxhash64("vec_id", F.lit(1)), parts).alias("part"))
                   .applyInPandas(grow, "cell bigint, centre array<double>, radius double, near binary, tree string"), "trees")
    roots = trees.orderBy("tree").collect()
    names, cells = [r.tree for r in roots], np.array([r.cell for r in roots])
    centres, radii = np.array([r.centre for r in roots]), np.array([r.radius for r in roots])
    near_cells = np.array([np.frombuffer(r.near, np.uint8) for r in roots])

    def partners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {name: i for i, name in enumerate(names)}
        for frame in frames:
            for name in frame["a"]:
                i = place[name]
                near = distance(centres[i:] @ centres[i]) - radii[i:] - radii[i] <= reach + MARGIN
                near &= np.unpackbits(near_cells[i])[cells[i:]].astype(bool)
                near &= (near_cells[i:, cells[i] // 8] >> (7 - cells[i] % 8) & 1).astype(bool)
                yield pd.DataFrame({"a": name, "b": [names[j] for j in np.flatnonzero(near) + i]})

    def traverse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        load = lru_cache(maxsize=2)(lambda name: load_tree(folder, name))
        for frame in frames:
            for row in frame.itertuples():
                a, b = load(row.a), load(row.b)
                found = Traversal(a, b, cosine)
                # Within a block each ordered pair is met once, and each vector meets itself.
                counts = [(a.ids, found.a_links - (row.a == row.b))] + ([(b.ids, found.b_links)] if row.a != row.b else [])
                for ids, links in counts:
                    yield pd.DataFrame({"a": ids[links > 0], "b": None, "n": links[links > 0]})
                edges = found.edges()
                yield pd.DataFrame({"a": edges[:, 0], "b": edges[:, 1], "n": None})

    pairs = trees.select(F.col("tree").alias("a")).mapInPandas(partners, "a string, b string")
    found = staged(pairs.repartition(len(names) * 2, "a", "b").sortWithinPartitions("a", "b").mapInPandas(traverse, "a bigint, b bigint, n bigint"), "links")
    counts = found.filter("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    reached = components(found.filter("b is not null").select("a", "b")).withColumnRenamed("id", "vec_id")
    return (every.join(counts, "vec_id", "left").join(reached, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
