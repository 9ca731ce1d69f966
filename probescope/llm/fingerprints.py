"""Near-duplicate documents by 64-bit fingerprints.

Texts that share most of their word shingles get fingerprints that differ in a
few bits.  Fingerprints are cut into one segment more than bits may differ and
read as a ring.  If two of them are close, then some chain of consecutive
segments stays within its share of the differences at every length: its first
segment is equal, the first two differ in one bit at most, and so on.  The
first two segments are therefore looked up as a key, the longer chains prune
what the key brings together, and the full distance is checked last.

Equal fingerprints are one node throughout, and a bucket of many close
fingerprints yields one link for each, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from probescope.llm.arrow import per_text
from probescope.operators.components import connected_components
from probescope.session import stored

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of one bucket that are compared in one task; larger buckets are split into pairs of such blocks.
BLOCK = 65_536
_BATCH = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Bit-wise majority of the XXH64 hashes of all word shingles, as a signed 64-bit number.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = stops[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(stops[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(last), _BATCH):
        part = slice(at, at + _BATCH)
        hashes = np.array([digest(joined[i:j], seed) for i, j in zip(first[part], last[part])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.int64)[0])


def _segments(max_distance: int) -> list[int]:
    """One bit mask for each segment of the ring."""
    edges = np.linspace(0, BITS, max_distance + 2).round().astype(int)
    return [(1 << int(stop)) - (1 << int(start)) for start, stop in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint under the keys of its chains.

    The second segment may differ in one bit, so a fingerprint also visits the
    keys that have one more bit set there; the other of a pair is at home there.
    """
    masks = _segments(max_distance)
    budget = 2 * max_distance // len(masks)
    visits = []
    for chain, mask in enumerate(masks):
        second = masks[(chain + 1) % len(masks)] if budget else 0
        flips = [0] + [1 << bit for bit in range(BITS) if second >> bit & 1]
        visits += [F.struct(F.lit(chain).alias("chain"), F.lit(_signed(mask | second)).cast("bigint").alias("mask"),
                            F.lit(_signed(flip)).cast("bigint").alias("flip")) for flip in flips]
    return (prints.select("fingerprint", F.inline(F.array(*visits))).where("fingerprint & flip = 0")
            .select("chain", F.expr("fingerprint & mask | flip").alias("key"), "fingerprint"))


def _in_blocks(keys: DataFrame, block: int) -> DataFrame:
    """``keys`` with a ``block`` pair for each row; every two rows of a key meet in some pair."""
    large = stored(keys.groupBy("chain", "key").count().where(F.col("count") > block), "large-buckets")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    return (keys.join(large, ["chain", "key"], "left").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("chain", "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint"))


def _close(differing: np.ndarray, chain: int, masks: list[int], max_distance: int) -> np.ndarray:
    """Positions of ``differing`` (XORs of two fingerprints) whose chain stays within every budget."""
    at = np.arange(len(differing))
    mask = masks[chain]
    for length in range(2, len(masks) + 1):
        mask |= masks[(chain + length - 1) % len(masks)]
        at = at[np.bitwise_count(differing[at] & np.uint64(mask)) <= length * max_distance // len(masks)]
    return at


def _links(bucket: np.ndarray, chain: int, masks: list[int], max_distance: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """For each connected part of a bucket, its members and the one that stands for it.

    Members leave the bucket as soon as they are reached, so a bucket of close
    fingerprints takes a few passes, however large.
    """
    rest = bucket
    while len(rest) > 1:
        start, rest, reached = rest[0], rest[1:], rest[:1]
        while len(reached) and len(rest):
            step = max(1, 2_000_000 // len(rest))
            now, reached = reached[:step], reached[step:]
            near = np.zeros(len(rest), bool)
            near[_close((now[:, None] ^ rest).ravel(), chain, masks, max_distance) % len(rest)] = True
            if near.any():
                yield rest[near], start
                reached, rest = np.concatenate([reached, rest[near]]), rest[~near]


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of sorted batches, one column for each, cut only where a bucket ends."""
    rest = np.empty((5, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(5, -1)], 1)
        ends = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0))
        cut = int(ends[-1]) + 1 if len(ends) else 0
        yield rows[:, :cut]
        rest = rows[:, cut:]
    yield rest


def _bucket_links(rows: np.ndarray, masks: list[int], max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    prints, chains = rows[4].view(np.uint64), rows[0]
    starts = np.flatnonzero(np.r_[rows.shape[1] > 0, (rows[:4, 1:] != rows[:4, :-1]).any(0)])
    sizes = np.diff(np.r_[starts, rows.shape[1]])
    for chain in range(len(masks)):  # buckets of two, by far the most frequent, all at once
        first = starts[(sizes == 2) & (chains[starts] == chain)]
        near = first[_close(prints[first] ^ prints[first + 1], chain, masks, max_distance)]
        yield prints[near], prints[near + 1]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        for members, hub in _links(prints[start:start + size], int(chains[start]), masks, max_distance):
            yield members, np.full(len(members), hub)


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all that differ in ``max_distance`` bits or fewer."""
    masks = _segments(max_distance)
    bucket = ["chain", "key", "one", "two"]
    dealt = _in_blocks(_keys(prints, max_distance), block).repartition(*bucket).sortWithinPartitions(*bucket)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            for a, b in _bucket_links(rows, masks, max_distance):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return dealt.mapInArrow(run, StructType([StructField("a", LongType()), StructField("b", LongType())]))


def _with_smallest_id(rooted: DataFrame) -> DataFrame:
    """``rooted`` with the smallest id of its component; stored first, so that Spark can split a large component's join."""
    smallest = stored(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-ids")
    return rooted.join(smallest, "component")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    block: int = BLOCK) -> DataFrame:
    """One row per document: its ``fingerprint`` in hexadecimal and its ``component_id``.

    The component is the smallest id that a chain of fingerprints, each within
    ``max_distance`` bits of the next, reaches.  Null and empty texts have
    fingerprint zero and link like any other; rows without an id take part in
    chains but never name a component; repeated rows stay; an empty table
    gives an empty result.
    """
    schema = StructType([StructField("fingerprint", LongType())])
    prints = stored(per_text(docs.select(F.col(id_column).alias("_id"), text_column), ["_id"], text_column, schema,
                             lambda texts: [(fingerprint(t, shingle_words),) for t in texts]), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("_id").alias("first")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(distinct, max_distance, block), "a", "b")
    rooted = stored(distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")), "components")
    named = stored(_with_smallest_id(rooted).select("fingerprint", "component_id"), "named-components")
    return (prints.join(named, "fingerprint")
            .select(F.col("_id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_first_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Ids may repeat or be missing: of several rows with the smallest id, one
    stays, and a row without an id stays only if its whole group has none.
    """
    # Rows are numbered to tell them apart, and stored so that each keeps its number whenever it is read.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    own_id = F.col("doc").getField(id_column)
    order = F.struct(own_id.isNull().alias("without_id"), own_id.alias("id"), "row")
    groups = near_duplicates(rows.select(order.alias("order"), F.col("doc").getField(text_column).alias("text")), "order", "text")
    copies = stored(groups.where("order.row <> component_id.row").select("order.row"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")
