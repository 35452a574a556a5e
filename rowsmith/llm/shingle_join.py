"""Near-duplicate texts: all pairs whose sets of five-word shingles overlap by 75 percent or more.

Two linked sets of sizes s <= t differ in at most (s + t) / 7 shingles.  Texts are put into
size bands, each a third wider than the one before, so linked texts lie in the same or in
neighbouring bands.  A band cuts the universe of shingles into more segments than its
texts may differ in; by the pigeonhole principle linked texts then agree on whole
segments.  The contents of a segment are hashed to a token.  Each text spends its budget on
the cheapest tokens, those that fewest texts of a sample share, and just enough of them
that linked texts still have one in common.  Texts that share a token are candidates, and
candidates are compared exactly.

Texts that share a token form a group with the first of them.  Groups are not expanded into
all pairs.  Each text is compared with the first member of each of its groups; after that only members that are not connected
yet are compared with each other.  This finds every component.  Before texts are read for a
comparison, short bit strings show which pairs differ too much.

Texts without words have an empty set and link with nothing.  Texts of fewer than five
words have one shingle, the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.byte_bpe import groups_of_texts
from rowsmith.llm.components import connected_components, release_shuffles
from rowsmith.operators.custom import ship_package
from rowsmith.session import fresh_dir
from rowsmith.sinks.tables import store_and_read
from rowsmith.sources.tables import read_table

SHINGLE_WORDS = 5
# Linked texts: NUMERATOR / DENOMINATOR of the union in common, or more.
NUMERATOR, DENOMINATOR = 3, 4
# Groups up to this size are compared by a join, larger ones block by block.
ALL_PAIRS_UP_TO = 12
BLOCK_MEMBERS = 2000
# Documents whose tokens show which are common.
SAMPLE_DOCUMENTS = 4000
GROUP_CHARS = 2_000_000

_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES[_SPACES] = 0
_BASE, _STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFF51AFD7ED558CCD)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    widths = np.diff(np.append(starts, len(data)))
    offset = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
    powers = np.cumprod(np.full(int(widths.max()), _BASE, dtype=np.uint64))
    words = _mix(np.add.reduceat(_BYTE_VALUES[data[starts[0]:]] * powers[offset], starts - starts[0]))
    ends = np.cumsum([len(r) + 1 for r in raw])
    stops = np.searchsorted(starts, ends)
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    rows = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rows = rows * _STEP + words[k:k + n]
    rows = _mix(rows)
    sets = []
    for a, b in zip([0, *stops.tolist()], stops.tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rows[a:b - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = np.full(min(b - a, 1), b - a, dtype=np.uint64)
            for word in words[a:b]:
                whole = whole * _STEP + word
            sets.append(_mix(whole))
    return sets


@lru_cache(maxsize=1)
def band_limits() -> np.ndarray:
    """Least size of each band: the powers of 4/3, rounded up; equal ones once."""
    return np.array(sorted({-(-DENOMINATOR ** j // NUMERATOR ** j) for j in range(100)}), dtype=np.int64)


def _band(size: int) -> int:
    return int(np.searchsorted(band_limits(), size, side="right")) - 1


def segments_of_band(band: int) -> tuple[int, int]:
    """How many shingles linked texts may differ in if the larger one is in ``band``, and the
    segments that the universe is cut into for them."""
    largest = int(band_limits()[band + 1]) - 1
    apart = 2 * largest * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
    return apart, apart + 1 + -(-(apart + 1) // 4)


def tokens_of_set(found: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The tokens by which a set meets all that it may link with, in its own band and the next.

    ``common`` lists common tokens with the number of sampled texts that have each.
    """
    chosen = []
    for band in (_band(len(found)), _band(len(found)) + 1):
        apart, n = segments_of_band(band)
        segment = (found >> np.uint64(11)) % np.uint64(n)
        contents = np.zeros(n, dtype=np.uint64)
        np.add.at(contents, segment.astype(np.int64), _mix(found * _STEP))
        filled = contents != 0
        tokens = _mix(contents + _mix(np.arange(n, dtype=np.uint64) * _BASE + np.uint64(band + 1)))
        # All texts rank tokens alike, so the cheapest of two linked texts overlap.
        cost = np.zeros(n, dtype=np.int64)
        if len(common[0]):
            at = np.minimum(np.searchsorted(common[0], tokens), len(common[0]) - 1)
            cost = np.where(common[0][at] == tokens, common[1][at], 0)
        cost[~filled] = np.iinfo(np.int64).max
        chosen.append(tokens[np.lexsort((tokens, cost))[:apart + 1]])
    return np.concatenate(chosen)


def parity_bits(found: np.ndarray) -> bytes:
    """For each of two to four times as many buckets as the set has shingles, whether it holds an
    odd number of them.  Two sets differ in at least as many shingles as their bits differ."""
    n = 1 << max(int(2 * len(found) - 1).bit_length(), 6)
    return np.packbits(np.bincount((found & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1).tobytes()


def _bits_apart(a: bytes, b: bytes) -> int:
    """In how many buckets two sets differ; the longer one's buckets are joined to fit the other's."""
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def with_set_keys(documents: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """``id_column``, n_shingles, set_key (equal for equal sets) and parity; the last two are null
    for empty sets."""
    documents = documents.select(id_column, column)
    ship_package(documents)

    def run(batches):
        for part in groups_of_texts(batches, column, GROUP_CHARS):
            sets = shingle_sets(part[column].tolist())
            keys = [int(_signed(_mix(np.array([_mix(s * _STEP).sum(dtype=np.uint64) + np.uint64(len(s))])))[0])
                    if len(s) else None for s in sets]
            yield pd.DataFrame({id_column: part[id_column], "n_shingles": [len(s) for s in sets],
                                "set_key": pd.array(keys, dtype="Int64"),
                                "parity": [parity_bits(s) if len(s) else None for s in sets]})

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.mapInPandas(run, f"`{id_column}` {kind}, n_shingles long, set_key long, parity binary")


def _tokens(texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """token and member (the set's key) of every text; equal texts in one batch count once."""
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        for part in groups_of_texts(batches, "text", GROUP_CHARS):
            keys, tokens, seen = [], [], set()
            for found in shingle_sets(part["text"].tolist()):
                if not len(found):
                    continue
                key = _signed(_mix(np.array([_mix(found * _STEP).sum(dtype=np.uint64) + np.uint64(len(found))])))[0]
                if key not in seen:
                    seen.add(key)
                    tokens.append(_signed(tokens_of_set(found, sent.value)))
                    keys.append(np.full(len(tokens[-1]), key))
            if keys:
                yield pd.DataFrame({"token": np.concatenate(tokens), "member": np.concatenate(keys)})

    return texts.select("text").mapInPandas(run, "token long, member long")


def common_tokens(documents: DataFrame, id_column: str, column: str,
                  sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that several texts of a bounded sample share, with their number, by token."""
    ids = documents.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = documents.join(F.broadcast(ids), id_column, "left_semi").select(F.col(column).alias("text"))
    nothing = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    counts = _tokens(texts, nothing).groupBy("token").agg(F.countDistinct("member").alias("n")).where("n >= 3")
    found = counts.toPandas()
    tokens = found["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(dtype=np.int64)[order]


def _sizes_fit():
    """Whether sets of these sizes can overlap enough at all."""
    return F.least("size", "size_b") * DENOMINATOR >= F.greatest("size", "size_b") * NUMERATOR


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair (id, b) once, as (a, b) with the smaller id first."""
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be linked by their sizes and parity bits; no linked pair is lost."""
    left = nodes.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("parity").alias("parity_a"))
    right = nodes.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("parity").alias("parity_b"))

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        apart = np.fromiter(map(_bits_apart, a, b), dtype=np.int64, count=len(a))
        return pd.Series(apart * (DENOMINATOR + NUMERATOR) <= sizes.to_numpy() * (DENOMINATOR - NUMERATOR))

    both = pairs.join(left, "a").join(right, "b")
    return both.where(near("parity_a", "parity_b", F.col("size_a") + F.col("size_b"))).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs (a, b) of ids, those whose texts are similar enough, compared exactly."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                own = shingle_sets(part["text_a"].tolist())
                other = shingle_sets(part["text_b"].tolist())
                keep = []
                for x, y in zip(own, other):
                    both = np.sort(np.concatenate((x, y)))
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(shared > 0 and DENOMINATOR * shared >= NUMERATOR * (len(x) + len(y) - shared))
                yield part.loc[keep, ["a", "b"]]

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def _possible_in_large_groups(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of one group and different components that may be linked.

    Groups are cut into blocks, and each pair of blocks is compared in one task, so that
    neither a task nor the result holds all pairs of a group.
    """
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = members.withColumn("n_blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")).join(nodes.select("id", "parity"), "id")
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "first", "id", "size", "component", "parity", "block",
        F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    return sent.groupBy("first", "x", "y").applyInPandas(_compare_blocks, "a long, b long")


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    widths = rows["parity"].map(len)
    own_block, other_block = rows["block"] == rows["x"], rows["block"] == rows["y"]
    for width in sorted(set(widths)):
        # Sets that can be linked have bit strings of one length, or one twice as long as the other.
        for other_width in (width, 2 * width, width // 2):
            left, right = rows[own_block & (widths == width)], rows[other_block & (widths == other_width)]
            if not len(left) or not len(right):
                continue
            a, b = (np.frombuffer(b"".join(part["parity"]), dtype=np.uint64).reshape(len(part), -1) for part in (left, right))
            shared_width = min(a.shape[1], b.shape[1])
            a, b = (x if x.shape[1] == shared_width else x[:, :shared_width] ^ x[:, shared_width:] for x in (a, b))
            ids, sizes, components = (right[c].to_numpy() for c in ("id", "size", "component"))
            for bits, one, size, component in zip(a, left["id"], left["size"], left["component"]):
                apart = np.bitwise_count(bits ^ b).sum(axis=1, dtype=np.int64)
                near = (apart * (DENOMINATOR + NUMERATOR) <= (size + sizes) * (DENOMINATOR - NUMERATOR)) & (components != component)
                found += [(min(one, i), max(one, i)) for i in ids[near].tolist()]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()


def near_duplicate_components(documents: DataFrame, id_column: str = "doc_id", column: str = "text",
                              all_pairs_up_to: int = ALL_PAIRS_UP_TO) -> DataFrame:
    """``id_column``, n_shingles and component_id, the smallest id that links lead to.

    ``documents`` is a stored table with unique whole-number ids.
    """
    spark = documents.sparkSession
    keyed = store_and_read(spark, with_set_keys(documents, id_column, column), fresh_dir(spark, "sets"))
    # Equal sets are one node, named by its smallest id.
    nodes = keyed.where(F.col("set_key").isNotNull()).groupBy(F.col("set_key").alias("member")).agg(
        F.min(id_column).alias("id"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity"))
    common = common_tokens(documents, id_column, column)
    tokens = _tokens(documents.select(F.col(column).alias("text")), common)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ship_package(documents)
    shared = tokens.repartition(parts, "token").sortWithinPartitions("token", "member").mapInPandas(
        _shared_only, "member long, first long")
    members = store_and_read(spark, shared.distinct().join(nodes.select("member", "id", "size"), "member").select(
        "first", "id", "size"), fresh_dir(spark, "groups"))
    del tokens, shared
    release_shuffles(spark)

    # Each text is first compared with the first member of each group that it is in.
    texts = documents.select(F.col(id_column).alias("id"), F.col(column).alias("text"))
    met = members.join(nodes.select(F.col("member").alias("first"), F.col("id").alias("b"), F.col("size").alias("size_b")),
                       "first").where((F.col("id") != F.col("b")) & _sizes_fit())
    pairs = store_and_read(spark, _possible(_ordered(met), nodes), fresh_dir(spark, "pairs"))
    links = store_and_read(spark, _linked(pairs, texts), fresh_dir(spark, "linked"))
    found = connected_components(links)

    # Then all members of a group that are not connected yet are compared with each other.
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    unsettled = placed.groupBy("first").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"))
    placed = placed.join(unsettled.where(F.col("least") != F.col("most")).select("first", "n"), "first")
    small = placed.where(F.col("n") <= all_pairs_up_to)
    others = small.select("first", F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("component").alias("component_b"))
    more = small.join(others, "first").where(
        (F.col("id") < F.col("b")) & (F.col("component") != F.col("component_b")) & _sizes_fit())
    more = _possible(_ordered(more), nodes).unionByName(
        _possible_in_large_groups(placed.where(F.col("n") > all_pairs_up_to), nodes))
    more = store_and_read(spark, more.distinct().join(pairs, ["a", "b"], "left_anti"), fresh_dir(spark, "pairs"))
    more_links = store_and_read(spark, _linked(more, texts), fresh_dir(spark, "linked"))
    if not more_links.isEmpty():
        found = connected_components(links.unionByName(more_links))

    named = keyed.join(nodes.select(F.col("member").alias("set_key"), "id"), "set_key", "left").join(
        found.withColumnRenamed("node", "id"), "id", "left")
    return named.select(id_column, "n_shingles", F.coalesce("component", "id", id_column).alias("component_id"))


def _shared_only(batches):
    """Of rows sorted by token, those whose token has several members, once each, with the
    first member.  A token's rows may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        cut = int(np.searchsorted(batch["token"].to_numpy(), batch["token"].iat[-1])) if len(batch) else 0
        if cut:
            yield _mark_shared(pd.concat([*held, batch.iloc[:cut]], ignore_index=True))
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield _mark_shared(pd.concat(held, ignore_index=True))


def _mark_shared(rows: pd.DataFrame) -> pd.DataFrame:
    token, member = rows["token"].to_numpy(), rows["member"].to_numpy()
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (token[1:] != token[:-1]) | (member[1:] != member[:-1])
    token, member = token[new], member[new]
    starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else np.empty(0, dtype=int)
    sizes = np.diff(np.append(starts, len(token)))
    first, keep = np.repeat(member[starts], sizes), np.repeat(sizes, sizes) > 1
    return pd.DataFrame({"member": member[keep], "first": first[keep]}).drop_duplicates()


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents", ["doc_id", "text"]))
