"""Group similar rows without ever listing all pairs of a group.

Rows that may be similar share a signature. Two rows can only be linked if
their parity sketches are close, which is cheap to test; what is left is
compared in full.

Most signatures are shared by a few rows, often by chance. All pairs of these
are listed, and those with close sketches are compared in full.

Groups of near copies can be huge, so there each row is only paired with the
first row of each of its signatures. Once those links are joined into
components, only large groups that still span several components matter. A
task that holds such a group finds the rows with a close row in
another component, and one that then gets their contents compares them and
joins components as it goes. So a group of n rows never returns more than n
links, however similar its rows are. Each row first takes part in one group
only, which joins most of what belongs together; the second time it takes part
in all that are left. No link between different components is missed, and
pairs inside one component never matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.repeats import SCHEMA, add_frequent, bucket_bits, compact, is_known, new_filter, packed

#: Most rows of a key list that is sent to every executor (about 32 MB of long keys).
BROADCAST_ROWS = 1_000_000

#: Most rows of a signature for which all pairs are listed.
PAIRED_ROWS = 8

#: Most rows of a signature for which the close pairs between components are listed.
LISTED_ROWS = 64

#: Rows of one signature that are compared in one piece; more are split into blocks.
BLOCK_ROWS = 512

#: Bits of the filter for signatures that occur twice (16 MB).
FILTER_BITS = 27

#: Bits of the sketch of a small set.
LEAST_BITS = 512

#: Rows of a small stored table that one task reads.
TASK_ROWS = 20_000


def _tasks(rows: int) -> int:
    return 4 + rows // TASK_ROWS


def written(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared checkpoint folder: a third of a checkpoint's size, and read by column."""
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = f"{shared}/rows-{uuid.uuid4()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint that is read by few tasks if it is small, so that short steps don't write thousands of tiny files."""
    rows = rows.checkpoint()
    return rows.coalesce(_tasks(rows.count()))


def matching(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is listed. ``keys`` must be stored (checkpointed), as it is counted.

    A short list goes to every executor, so large rows need not move; a
    longer one is joined by a shuffle.
    """
    small = keys.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if small else keys, on, how)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): columns id and component, its smallest id.

    Alternates the large-star and small-star steps until every row points
    straight at the smallest id it can reach. Links stay distributed.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.where("u != v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct()
            )
        before, tasks = state, _tasks(state[0])
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.coalesce(tasks).union(lowest.coalesce(tasks)).distinct().coalesce(tasks).checkpoint()


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit per bucket, in 64-bit words: whether an odd number of the hashes fall into it.

    Two sketches differ in at most as many bits as the sets differ in elements.
    A larger set has more buckets; half a sketch xor the other half is the
    sketch with half as many.
    """
    buckets = max(LEAST_BITS, 1 << len(hashes).bit_length())
    counts = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def parity_sketches(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """The sketches of many sets, whose hashes stand one after the other; ``counts`` has their numbers."""
    buckets = np.maximum(LEAST_BITS, 1 << np.frexp(counts)[1].astype(np.int64))
    starts = np.concatenate(([0], np.cumsum(buckets)))
    slots = (hashes & np.repeat(buckets - 1, counts).astype(np.uint64)).astype(np.int64) + np.repeat(starts[:-1], counts)
    odd = np.bincount(slots, minlength=starts[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(starts // 64, pa.int32()), pa.array(np.packbits(odd.astype(bool)).view(np.int64)))


def _apart(one: Column, two: Column) -> Column:
    """In how many bits two sketches differ."""

    def folded(own: Column, other: Column) -> Column:
        half = F.floor(F.size(own) / 2).cast("int")
        halves = F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(own) > F.size(other), halves).otherwise(own)

    differ = F.zip_with(folded(one, two), folded(two, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


_MEMBER = "struct<id: long, reach: long, sketch: array<long>, component: long, block: int, unit: int>"


def _close_pairs(members: pa.StructArray, crossed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of rows in different components with close sketches; if ``crossed``, from different blocks only."""
    reach, comps, side = (members.field(n).to_numpy() for n in ("reach", "component", "block"))
    sketches = [np.asarray(own).view(np.uint64) for own in members.field("sketch").to_numpy(zero_copy_only=False)]
    words = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(own.reshape(-1, words)) for own in sketches])
    unit, own = members.field("unit")[0].as_py(), np.arange(len(bits))
    found = [np.empty((2, 0), dtype=np.int64)]
    step = max(1, (1 << 18) // bits.size)
    for a in range(0, len(bits), step):
        part = slice(a, a + step)
        x, y = np.nonzero((own[part, None] < own[a:]) & (comps[part, None] != comps[a:]) & (side[part, None] != side[a:] if crossed else True))
        x, y = x + a, y + a
        near = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64) * unit <= reach[x] + reach[y]
        found.append(np.stack([x[near], y[near]]))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The close rows of different components in each group, as pairs of ids."""
    for batch in batches:
        found = [np.empty((2, 0), dtype=np.int64)]
        for members in batch.column("members"):
            ids = members.values.field("id").to_numpy()
            found.append(np.sort([ids[x] for x in _close_pairs(members.values, False)], axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["a", "b"])


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each group that have a close row in another component."""
    for batch in batches:
        groups, crossed = batch.column("members"), batch.column("crossed").to_pylist()
        for n, cell in enumerate(batch.column("cell").to_pylist()):
            members = groups[n].values
            near = members.take(pa.array(np.unique(np.concatenate(_close_pairs(members, crossed[n])))))
            columns = [pa.array([cell] * len(near), pa.int64()), pa.array([crossed[n]] * len(near), pa.bool_()), near]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "crossed", "member"])


def _join_rows(similar: Callable) -> Callable:
    """Links that join all components of one group that belong together: less than one for each row.

    Rows that meet in several groups are compared in the first of them only; ``cells`` lists a row's groups.
    Pairs from different blocks of a split group have no such list, and are compared if no other group has them.
    """

    def links(table: pa.Table) -> pa.Table:
        members = table["member"].combine_chunks()
        ids, contents = members.field("id").to_pylist(), table["content"].to_numpy()
        above: dict[int, int] = {}

        def top(component: int) -> int:
            while component in above:
                component = above[component]
            return component

        comps, found = members.field("component").to_pylist(), []
        crossed, listed = table["crossed"][0].as_py(), "cells" in table.column_names
        own = table["cell"][0].as_py() if listed and not crossed else None
        cells = [frozenset(x.tolist()) for x in table["cells"].to_numpy()] if listed else [frozenset()] * len(ids)
        for a, b in zip(*_close_pairs(members, crossed), strict=True):
            one, two = top(comps[a]), top(comps[b])
            if one != two and min(cells[a] & cells[b], default=None) == own and similar(contents[a], contents[b]):
                above[two] = one
                found.append((ids[a], ids[b]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _listed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The signatures that a batch lists, each with its row's id."""
    held = batch.column("signatures")
    yield np.repeat(batch.column("id").to_numpy(), np.diff(held.offsets.to_numpy())), held.flatten().to_numpy().view(np.uint64)


def repeated(keyed: DataFrame, sign: Callable, more: Sequence[str] = ()) -> DataFrame:
    """signature and id of all rows, without most signatures that only one row has.

    ``sign`` makes arrays of ids and signatures from a batch, and of the numbers named in ``more``.
    """
    bits = bucket_bits(keyed.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed((keys for batch in batches for _, keys, *_ in sign(batch)), bits)

    known = compact(add_frequent(new_filter(FILTER_BITS), keyed.mapInArrow(send, SCHEMA), 2), 128)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, keys, *others in sign(batch):
                hit = is_known(known, keys)
                columns = [pa.array(x[hit]) for x in (keys.view(np.int64), ids, *others)]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "id", *more])

    return keyed.mapInArrow(pick, ", ".join(f"{name} long" for name in ("signature", "id", *more)))


def link_groups(
    keyed: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    contents: Callable[[DataFrame], DataFrame],
    similar: Callable[[Sequence, Sequence], Sequence[bool]],
    unit: int = 1,
) -> DataFrame:
    """``link_members`` for rows with id and a list of signatures; ``keyed`` is read twice, and may repeat rows."""
    return link_members(repeated(keyed, _listed).distinct(), describe, contents, similar, unit)


def link_members(
    members: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    contents: Callable[[DataFrame], DataFrame],
    similar: Callable[[Sequence, Sequence], Sequence[bool]],
    unit: int = 1,
) -> DataFrame:
    """Components of similar rows, as id and component. Rows without a link are not in the result.

    ``members`` has a row for each signature and id that has it.
    ``describe`` gets a stored table of ids and returns id, sketch and reach for
    them: two rows can only be linked if ``unit`` times the differing bits are
    no more than both reaches together. ``contents`` returns id and content, by
    which ``similar`` decides for many pairs at once.
    """
    members = written(members)
    # Near copies share many signatures; groups of the very same rows are needed once.
    marks = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"mark{seed}") for seed in (0, 1)]
    kinds = members.groupBy("signature").agg(F.count("*").alias("n"), F.min("id").alias("low"), *marks).where("n > 1")
    kinds = kinds.groupBy("n", "low", "mark0", "mark1").agg(F.min("signature").alias("signature"))
    members = written(matching(members, stored(kinds.select("signature", "low", "n")), "signature", "inner"))
    items = written(describe(stored(members.select("id").distinct())))

    few = members.where(F.col("n") <= PAIRED_ROWS).groupBy("signature").agg(F.collect_list("id").alias("ids"))
    pairs = few.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")).where("a < b")
    members = members.where(F.col("n") > PAIRED_ROWS)
    pairs = pairs.union(members.where("low < id").select(F.col("low").alias("a"), F.col("id").alias("b"))).distinct()
    one, two = (items.select(F.col("id").alias(n), F.col("sketch").alias(f"s{n}"), F.col("reach").alias(f"r{n}")) for n in "ab")
    pairs = pairs.join(one, "a").join(two, "b").withColumn("apart", _apart(F.col("sa"), F.col("sb")))
    pairs = stored(pairs.where(F.col("apart") * unit <= F.col("ra") + F.col("rb")).select("a", "b", "apart"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = similar(batch.column("one").to_numpy(False), batch.column("two").to_numpy(False))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    held = written(contents(stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())))

    def linked(pairs: DataFrame, held: DataFrame = held) -> DataFrame:
        both = pairs.join(held.select(F.col("id").alias("a"), F.col("content").alias("one")), "a")
        both = both.join(held.select(F.col("id").alias("b"), F.col("content").alias("two")), "b")
        return both.select("a", "b", "one", "two").mapInArrow(check, "a long, b long")

    # The closest pairs join most of what belongs together; of the others only those between components matter.
    closest = pairs.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    links = stored(linked(closest))
    joined = components(links)
    for n in "ab":
        pairs = pairs.join(joined.select(F.col("id").alias(n), F.col("component").alias(f"c{n}")), n, "left")
    pairs = pairs.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
    links = stored(links.union(linked(pairs)))

    members = members.select("signature", "id")
    for last in (False, True):
        labelled = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        spread = labelled.groupBy("signature").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
        )
        spread = stored(spread.where("low < high").select("signature", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
        if spread.isEmpty():
            break
        rest = matching(labelled, spread, "signature", "inner").join(items, "id")
        rest = rest.withColumn("block", F.pmod(F.xxhash64("id", F.lit(last)), "blocks").cast("int"))
        member = F.struct("id", "reach", "sketch", "component", "block", F.lit(unit).alias("unit"))
        groups = rest.groupBy("signature", "block").agg(F.collect_list(member).alias("members"), F.first("blocks").alias("blocks"))
        groups = written(groups)
        cells = groups.where("size(members) > 1").select("signature", F.xxhash64("signature", "block").alias("cell"), F.lit(False).alias("crossed"), "members")
        split = groups.where("blocks > 1")
        if last:
            other = split.select("signature", F.col("block").alias("other"), F.col("members").alias("more"))
            across = split.join(other, "signature").where("block < other")
            cell = F.xxhash64("signature", "block", "other")
            cells = cells.union(across.select("signature", cell, F.lit(True), F.concat("members", "more")))
        # All pairs of a group of moderate size are listed, so those that meet in many groups are compared once.
        moderate = ~F.col("crossed") & (F.size("members") <= LISTED_ROWS)
        pairs = stored(cells.where(moderate).select("members").mapInArrow(_near_pairs, "a long, b long").distinct())
        ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        links = links.union(linked(pairs, written(contents(ids))))
        cells = cells.where(~moderate)
        near = stored(cells.select("cell", "crossed", "members").mapInArrow(_near_rows, f"cell long, crossed boolean, member {_MEMBER}"))
        left = cells.select("signature", "cell").join(near.select("cell").distinct(), "cell", "left_semi").select("signature")
        left = stored(left.union(split.select("signature")).distinct())
        if not last:  # each row takes part in one group, the same one for most of its near copies
            near = near.withColumn("turn", F.min("cell").over(Window.partitionBy("member.id"))).where("cell = turn").drop("turn")
        # Near copies share many groups; the very same rows are compared once.
        marks = [F.bit_xor(F.xxhash64("member.id", F.lit(seed))).alias(f"mark{seed}") for seed in (0, 1)]
        kinds = near.groupBy("cell", "crossed").agg(F.count("*").alias("n"), *marks)
        kinds = kinds.groupBy("crossed", "n", "mark0", "mark1").agg(F.min("cell").alias("cell")).select("cell")
        near = stored(near.join(kinds, "cell", "left_semi"))
        ids = near.groupBy("member.id").agg(F.collect_set(F.when(~F.col("crossed"), F.col("cell"))).alias("cells"))
        ids = stored(ids)
        full = contents(ids.select("id")).join(ids, "id")
        found = near.join(full, F.col("member.id") == full.id).select("cell", "crossed", "member", "content", "cells")
        links = stored(links.union(found.groupBy("cell").applyInArrow(_join_rows(lambda one, two: similar([one], [two])[0]), "a long, b long")))
        if left.isEmpty():
            break
        members = matching(members, left, "signature")
    return components(links)
