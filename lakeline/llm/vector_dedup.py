"""Near-duplicate vectors by cosine similarity, found with a neighbour graph that is refined by NN-descent.

Several random orders of all vectors, each sorted by the sides of random planes that a vector lies on, put
similar ones near each other; blocks of such an order give every vector its first neighbours. Then
neighbours of neighbours are tried until nothing new is linked. Only neighbours within twice the
wanted angle are kept, as no farther one can lead from a link to a link. A row whose list is full of links
goes on looking for neighbours outside its group, so that dense groups joined by few links are joined.
At the end lists are enlarged to all vectors that the links reach, compared in blocks, so that every link
of a group counts. Copies planted at the largest linked angle from sample rows tell how many links the
random orders find, and whether more are needed; they are taken out before the graph is refined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.components import connected_components
from lakeline.llm.groups import smallest_linked, whole_groups

PLANES = 48
BLOCK = 1_024


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _neighbours(key: np.ndarray, units: np.ndarray, least: float, link: float, most: int) -> dict[str, np.ndarray]:
    """For each row its ``most`` nearest rows of cosine ``least`` or more, and as many outside its group.

    Groups are those that links within the block connect. Each row also has a link to the first row of its
    group, listed with cosine ``link`` even if only other rows connect them.
    """
    cosine = units @ units.T
    np.fill_diagonal(cosine, -1)
    group = smallest_linked(len(key), *np.nonzero(cosine >= link))
    a, b = np.nonzero(cosine >= least)
    near = cosine[a, b]
    order = np.lexsort((-near, a))
    a, b, near = a[order], b[order], near[order]

    def nearest(of: np.ndarray) -> np.ndarray:
        rows = a[of]
        return of[np.arange(len(of)) - np.searchsorted(rows, np.arange(len(key)))[rows] < most]

    kept = np.union1d(nearest(np.arange(len(a))), nearest(np.flatnonzero(group[a] != group[b])))
    member = np.flatnonzero(group != np.arange(len(key)))
    return {"a": key[np.concatenate([a[kept], member])], "b": key[np.concatenate([b[kept], group[member]])],
            "cosine": np.concatenate([near[kept], np.full(len(member), link)])}


def _first_neighbours(classes: DataFrame, seed: int, least: float, link: float, most: int) -> DataFrame:
    """Neighbours within the blocks of one random order."""
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("size").to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                units = _units(batch.column("vector"))
                planes = np.random.default_rng([seed, units.shape[1]]).normal(size=(units.shape[1], PLANES))
                side = (units @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side)], names=["key", "size", "vector", "side"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            while table.num_rows >= 2 * BLOCK:  # the last blocks overlap, so that every row has a full one
                yield from _compared(table.slice(0, BLOCK))
                table = table.slice(BLOCK // 2)
            held = table.to_batches()
        if held:
            yield from _compared(pa.Table.from_batches(held))

    def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = table.column("size").to_numpy()
        for size in np.unique(sizes):
            same = table.filter(pa.array(sizes == size))
            yield pa.RecordBatch.from_pydict(_neighbours(same.column("key").to_numpy(), _units(same.column("vector")), least, link, most))

    shuffled = F.xxhash64("key", F.lit(seed))
    return (classes.select("key", "size", "vector").mapInArrow(sides, "key long, size int, vector array<double>, side long")
            .repartitionByRange("size", "side", shuffled).sortWithinPartitions("size", "side", shuffled)
            .mapInArrow(compare, "a long, b long, cosine double"))


def _further(graph: DataFrame, grouped: DataFrame, least: float, link: float, most: int) -> DataFrame:
    """For each row the ``most`` nearest new ones among neighbours of neighbours.

    Rows that have ``most`` links look outside their group only.
    """
    group = grouped.select("key", "component")
    full = graph.groupBy("a").agg((F.count_if(F.col("cosine") >= link) >= most).alias("full"))
    steps = (graph.select("a", "b").join(full, "a").join(group.toDF("a", "ga"), "a").join(group.toDF("b", "gb"), "b")
             .withColumn("across", F.col("ga") != F.col("gb")).checkpoint())
    second = steps.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("gb").alias("gc"), F.col("across").alias("leaves"))
    tried = (steps.filter("not full or across").join(second, "b")
             .unionByName(steps.filter("full and not across").join(second.filter("leaves"), "b"))
             .filter("a <> c and (not full or ga <> gc)").select("a", F.col("c").alias("b")).distinct()
             .join(graph.select("a", "b"), ["a", "b"], "left_anti"))
    ends = grouped.select("key", "vector", "size")
    pairs = tried.join(ends.toDF("a", "va", "sa"), "a").join(ends.toDF("b", "vb", "sb"), "b").filter("sa = sb")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (pa.Table.from_batches([b]) for b in batches if b.num_rows):
            sizes = table.column("sa").to_numpy()
            for size in np.unique(sizes):
                same = table.filter(pa.array(sizes == size))
                cosine = np.einsum("ij,ij->i", _units(same.column("va")), _units(same.column("vb")))
                near = pa.array(cosine >= least)
                yield pa.RecordBatch.from_pydict({"a": same.column("a").filter(near).combine_chunks(), "b": same.column("b").filter(near).combine_chunks(), "cosine": cosine[cosine >= least]})

    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return (pairs.select("a", "b", "va", "vb", "sa").mapInArrow(work, "a long, b long, cosine double")
            .withColumn("rank", rank).filter(F.col("rank") <= most).drop("rank"))


def _grouped(classes: DataFrame, graph: DataFrame, link: float) -> DataFrame:
    """``classes`` with ``component``, the smallest key that links reach."""
    groups = connected_components(graph.filter(F.col("cosine") >= link).select("a", "b"))
    return (classes.join(groups.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.coalesce("component", "key")).checkpoint())


def _planted(classes: DataFrame, link: float, rows: int) -> DataFrame:
    """Copies of ``rows`` vectors, turned in random directions until they are barely linked; ``of`` is the key of the original."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                units = _units(same.column("vector"))
                turn = np.random.default_rng(len(units)).normal(size=units.shape)
                turn -= (turn * units).sum(axis=1, keepdims=True) * units
                angle = math.acos(link) * 0.999 if size > 1 else 0.0
                copies = math.cos(angle) * units + math.sin(angle) * turn / np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-300)
                yield pa.RecordBatch.from_pydict({"key": same.column("copy"), "size": same.column("size"), "vector": pa.array(list(copies)), "of": same.column("key")})

    drawn = classes.select("key", "size", "vector", F.xxhash64("key", F.lit("copy")).alias("copy")).orderBy("copy").limit(rows)
    return drawn.mapInArrow(work, "key long, size int, vector array<double>, of long")


def _recall(graph: DataFrame, planted: DataFrame, link: float, most: int) -> float:
    """Share of the planted copies that have their original among their neighbours.

    Copies with ``most`` links or more don't count: large groups are easy to find, and would hide what small ones miss.
    """
    near = graph.filter(F.col("cosine") >= link).select(F.col("a").alias("key"), "b")
    found = (planted.select("key", "of").join(near, "key", "left").groupBy("key")
             .agg(F.count("b").alias("links"), F.coalesce(F.max((F.col("b") == F.col("of")).cast("int")), F.lit(0)).alias("found")))
    share = found.filter(F.col("links") < most).agg(F.avg("found")).first()[0]
    return 1.0 if share is None else share


def _refined(classes: DataFrame, graph: DataFrame, least: float, link: float, most: int) -> DataFrame:
    """``classes`` with their groups, after neighbours of neighbours were added to ``graph`` until they brought no new link."""
    while True:
        grouped = _grouped(classes, graph, link)
        more = _further(graph, grouped, least, link, most).checkpoint()
        if more.filter(F.col("cosine") >= link).isEmpty():
            return grouped
        graph = graph.unionByName(more).checkpoint()


def _link_counts(grouped: DataFrame, link: float) -> DataFrame:
    """``key`` and ``links``: copies linked to a row within its group, itself included. Groups are compared in blocks."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).filter("members > 1")
    cells = (grouped.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("component", "size", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "component", "own", "other", "key", "copies", "vector"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", rows=4 * BLOCK):
            cell, own, other = (table.column(c).to_numpy() for c in ("cell", "own", "other"))
            starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
            links = np.zeros(len(cell), dtype=np.int64)
            copies = table.column("copies").to_numpy()
            for a, b in zip(starts, np.append(starts[1:], len(cell))):
                units = _units(table.column("vector").slice(a, b - a))
                across = other[a:b, None] == own[None, a:b]  # each two blocks meet in one cell, each block itself in another
                links[a:b] = ((units @ units.T >= link) & across) @ copies[a:b]
            yield pa.RecordBatch.from_pydict({"key": table.column("key").combine_chunks(), "links": links})

    return (cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "key long, links long")
            .groupBy("key").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95, neighbours: int = 16, orders: int = 5,
                    recall: float = 0.98, audit_rows: int = 1_000) -> DataFrame:
    """Group the vectors that links of cosine ``least_cosine`` or more connect.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns for every row ``vec_id``, ``n_links`` (other rows
    linked to it directly), ``component_id`` (the smallest ``vec_id`` reached) and ``kept`` (whether that is
    its own). Equal vectors are compared once and counted each. Vectors that are null, empty or zero, or
    hold null or non-finite numbers, link with nothing, as do vectors of different lengths. Repeated ids
    are rows of their own. Other columns are ignored.

    While less than the share ``recall`` of copies planted beside ``audit_rows`` rows is found, ``orders`` more
    random orders are added.
    """
    good = F.size("embedding").cast("int") > 0
    good &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(good, F.lit(False)), F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = (rows.filter("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("low"))
               .withColumn("size", F.size("vector")).checkpoint())
    least = math.cos(min(math.pi, 2 * math.acos(least_cosine)))
    planted = _planted(classes, least_cosine, audit_rows).checkpoint()
    searched = classes.select("key", "size", "vector").unionByName(planted.drop("of"))
    graph, done = None, 0
    while graph is None or _recall(graph, planted, least_cosine, neighbours) < recall:
        for seed in range(done, done + orders):
            more = _first_neighbours(searched, seed, least, least_cosine, neighbours)
            graph = more if graph is None else graph.unionByName(more)
        done += orders
        graph = graph.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).checkpoint()
    for end in ("a", "b"):
        graph = graph.join(planted.select(F.col("key").alias(end)), end, "left_anti").select("a", "b", "cosine")
    grouped = _refined(classes, graph.checkpoint(), least, least_cosine, neighbours)
    names = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    found = (grouped.select("key", "copies", "component").join(names, "component").join(_link_counts(grouped, least_cosine), "key", "left")
             .select("key", "component_id", (F.coalesce("links", "copies") - 1).alias("n_links")))
    named = rows.select("vec_id", "key").join(found, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))
