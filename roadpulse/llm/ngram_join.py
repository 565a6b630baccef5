"""Near duplicates by the Jaccard similarity of word n-gram sets, without comparing all pairs.

Two sets can only be similar enough if they share an n-gram among the first few
of each, in an order that puts rare n-grams first. Only those prefixes are
joined. Lengths, places in the prefix and a profile of each set (its n-grams
counted per hash range, the suffix filter) rule out most candidates; each
remaining pair is verified once on whole sets.

Where links are counted, every candidate pair of different sets is verified.
Where only components are wanted, large groups of near copies need fewer pairs:
first every document is compared with the one to which most of its prefix n-grams
point, then with a few partners at a time, and all pairs are only made between
documents that are still in different components. Components come out the same as from all pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.storage import checkpointed
from roadpulse.llm.words import document_chunks, mix, shingle_hashes, text_bytes, word_hashes
from roadpulse.sources.tables import read_table

FREQUENCY_BITS = 18
RANGE_BITS = 7
GROUP_ROWS = 1024
#: Each order makes documents choose other partners, so that most are linked before all pairs are made.
PARTNER_ORDERS = [0x5DEECE66D1234567]
PARTNERS = 1
PAIRS_AT_ONCE = 1 << 18
PROFILES_AT_ONCE = 1 << 14
CANDIDATE_BITS = 24
ID_SPREAD = 7_529_536_543


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; an empty array for a text without words."""
    data, offsets = text_bytes(column)
    for first, last in document_chunks(offsets):
        own = offsets[first : last + 1]
        words, rows = word_hashes(data[own[0] : own[-1]], own - own[0])
        for i in range(last - first):
            yield np.unique(shingle_hashes(words[rows[i] : rows[i + 1]], width))


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set, as a signed number; among 10**9 different sets two agree with a chance of 3 %."""
    return int((np.add.reduce(mix(shingles ^ np.uint64(0xA5A5_5A5A_1234_8765))) + np.uint64(len(shingles))).view(np.int64))


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """All columns but text, n_shingles, set_key (null without words) and profile: n-grams per hash range, up to 255 in each."""
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept).schema.add("n_shingles", "long").add("set_key", "long").add("profile", "binary")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, profiles = [], [], []
            for s in _shingle_sets(batch["text"], width):
                sizes.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
                counts = np.bincount((s >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS)
                profiles.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.record_batch(
                {
                    **{c: batch[c] for c in kept},
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.int64()),
                    "profile": pa.array(profiles, pa.binary()),
                }
            )

    return docs.select(*kept, "text").mapInArrow(describe, schema)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the n-grams of each of a fixed number of hash buckets occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for s in _shingle_sets(batch["text"], width):
                np.add.at(counts, (s >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(filled, pa.int32()), "n": pa.array(counts[filled], pa.int64())})

    found = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << FREQUENCY_BITS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def prefix_postings(docs: DataFrame, width: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """One row per n-gram of each set's prefix: token, set_key, set size and place in the prefix.

    Each task posts equal sets once, so a text with very many copies makes few rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, posted = shared.value, set()
        for batch in batches:
            tokens, keys, sizes = [], [], []
            for s in _shingle_sets(batch["text"], width):
                key = _set_key(s) if len(s) else None
                if key is not None and key not in posted:
                    posted.add(key)
                    kept = len(s) + (-percent * len(s)) // 100 + 1
                    order = np.argsort(table[(s >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], kind="stable")
                    tokens.append(s[order[:kept]].view(np.int64))
                    keys.append(key)
                    sizes.append(len(s))
            lengths = np.array([len(t) for t in tokens], np.int64)
            yield pa.record_batch(
                {
                    "token": pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int64)),
                    "set_key": pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                    "size": pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    "place": pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]) if tokens else np.zeros(0, np.int32)),
                }
            )

    return docs.select("text").mapInArrow(post, "token long, set_key long, size int, place int")


def _least_overlap(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection at which two sets of these sizes are similar enough."""
    return -(-percent * (size_a.astype(np.int64) + size_b) // (100 + percent))


def _profiles(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, 1 << RANGE_BITS)


def _within_reach(size: np.ndarray, profile: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of rows not ruled out by length, nor by the n-grams that differing profiles show not to be shared."""
    least = _least_overlap(size[a], size[b], percent)
    near = np.minimum(size[a], size[b]) >= least
    for first in range(0, len(a), PROFILES_AT_ONCE):
        some = slice(first, first + PROFILES_AT_ONCE)
        apart = np.abs(profile[a[some]].astype(np.int16) - profile[b[some]]).sum(1)
        near[some] &= apart <= size[a[some]] + size[b[some]] - 2 * least[some]
    return near


def _candidate_bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of the hashed (set_key, doc_id) pairs, to leave out other documents early."""
    spread = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(1 << 30)) * F.lit(ID_SPREAD)
    place = F.shiftrightunsigned(F.col("set_key").bitwiseXOR(spread), 64 - CANDIDATE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    word = nodes.select(F.shiftright(place, 6).cast("int").alias("word"), bit.alias("bit"))
    found = word.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (CANDIDATE_BITS - 6), np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def candidate_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """set_key and whole n-gram set of one document for each of ``nodes`` (and of a few others)."""
    shared = docs.sparkSession.sparkContext.broadcast(_candidate_bitmap(nodes))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            keys, sets = [], []
            for doc_id, s in zip(batch["doc_id"].fill_null(0).to_pylist(), _shingle_sets(batch["text"], width), strict=True):
                if len(s):
                    key = _set_key(s)
                    place = ((key ^ (doc_id % 2**30 * ID_SPREAD)) % 2**64) >> (64 - CANDIDATE_BITS)
                    if int(bitmap[place >> 6]) >> (place & 63) & 1:
                        keys.append(key)
                        sets.append(s.view(np.int64))
            yield pa.record_batch({"set_key": pa.array(keys, pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pick, "set_key long, shingles array<long>")


def in_components(sets: DataFrame, found: DataFrame | None) -> DataFrame:
    """``sets`` with the component of each set_key: its own key where no link is known."""
    if found is None:
        return sets.withColumn("component", F.col("set_key"))
    return sets.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )


def hub_pairs(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """One pair (a, b) for each document: itself and the hub that most of its n-grams point to.

    The hub of an n-gram is one of its documents. Hubs in the document's own
    component or of too unlike size do not count. So there are never more pairs
    than documents, however large a group of copies is.
    """
    turned = F.col("set_key").bitwiseXOR(F.col("token"))
    hubs = shared.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min_by(F.struct("set_key", "size", "component"), turned).alias("hub")
    )
    pointed = (
        shared.join(hubs.where("low < high").select("token", "hub"), "token")
        .where("component <> hub.component")
        .where(100 * F.least("size", "hub.size").cast("long") >= percent * F.greatest("size", "hub.size").cast("long"))
    )
    chosen = pointed.groupBy("set_key").agg(F.mode("hub.set_key", deterministic=True).alias("hub"))
    return chosen.select(F.least("hub", "set_key").alias("a"), F.greatest("hub", "set_key").alias("b"))


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) across components that sizes and profiles do not rule out.

    Each has the least intersection it needs and the number of copies of both sets.
    """

    def side(name: str) -> DataFrame:
        return nodes.select(*(F.col(c).alias(f"{c}_{name}") for c in ("n_shingles", "profile", "component", "copies")), F.col("set_key").alias(name))

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[f"n_shingles_{x}"].to_numpy() for x in "ab"]
            profiles = np.concatenate([_profiles(batch[f"profile_{x}"]) for x in "ab"])
            rows = np.arange(len(batch))
            near = _within_reach(np.concatenate(sizes), profiles, rows, rows + len(batch), percent)
            least = pa.array(_least_overlap(*sizes, percent))
            kept = {c: batch[c] for c in ("a", "b", "copies_a", "copies_b")}
            yield pa.record_batch({**kept, "least": least}).filter(pa.array(near))

    described = pairs.join(side("a"), "a").join(side("b"), "b").where("component_a <> component_b")
    return described.drop("component_a", "component_b").mapInArrow(
        reachable, "a long, b long, copies_a long, copies_b long, least long"
    )


def verified_links(docs: DataFrame, possible: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Those of the distinct pairs (a, b) of set_keys that have at least ``least`` n-grams in common."""
    wanted = possible.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = candidate_sets(docs, nodes.join(wanted, "set_key", "left_semi"), width).dropDuplicates(["set_key"])
    first = possible.join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = first.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a")), "a")
    return both.where(F.size(F.array_intersect("of_a", "of_b")) >= F.col("least")).select("a", "b", "copies_a", "copies_b")


def _group_pairs(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of both members of all pairs inside consecutive groups, some pairs at a time."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    following = ends - np.arange(len(ends)) - 1
    done = np.concatenate([[0], np.cumsum(following)])
    first = 0
    while first < len(following):
        last = max(int(np.searchsorted(done, done[first] + PAIRS_AT_ONCE, "right")) - 1, first + 1)
        count = following[first:last]
        left = np.repeat(np.arange(first, last), count)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(done[first:last] - done[first], count)
        first = last


def _few_partners(key: np.ndarray, a: np.ndarray, b: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of each document with those of its partners that come first in an order common to all n-grams."""
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    found = np.lexsort((mix(key[other].view(np.uint64) ^ np.uint64(order)), one))
    nth = np.arange(len(found)) - np.searchsorted(one[found], one[found])
    found = found[nth < PARTNERS]
    return one[found], other[found]


def pairs_across(shared: DataFrame, nodes: DataFrame, percent: int, order: int | None = None) -> DataFrame:
    """Pairs (a, b), some of them repeated, that share a prefix n-gram, lie in different components and pass all filters.

    Two documents with many common n-grams meet at each of them. Every row carries
    the two n-grams before it in its document, so a pair is left out where it has just met.
    With an ``order`` each document only takes the few partners that come first in it, wherever they meet.
    The documents of one n-gram are compared inside a task. A group of more than
    ``GROUP_ROWS`` is dealt into parts, and each two parts meet in a task of
    their own, so no task holds a large group.
    """
    groups = shared.groupBy("token").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    parts = F.floor((F.col("n") - 1) / GROUP_ROWS).cast("int") + 1
    placed, leading = shared.join(groups.where("low < high").select("token", parts.alias("parts")), "token"), []
    if order is None:
        by_place, leading = Window.partitionBy("set_key").orderBy("place"), ["previous", "earlier"]
        before = [F.coalesce(F.lag("token", i).over(by_place), "token").alias(name) for i, name in enumerate(leading, 1)]
        placed = placed.select("*", *before)
    open_ = (
        placed
        .join(nodes.select("set_key", "profile"), "set_key")
        .withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "token", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "part", "set_key", "component", "size", "place", *leading, "profile",
        )
    )

    def compare(table: pa.Table) -> pa.RecordBatch:
        token, low, high, part, key, component, size, place, *before = (table[i].to_numpy() for i in range(8 + len(leading)))
        profile = _profiles(table["profile"])
        changes = np.flatnonzero((np.diff(token) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        found = []
        for a, b in _group_pairs(np.diff(np.concatenate([[0], changes, [len(token)]]))):
            least = _least_overlap(size[a], size[b], percent)
            # Before the common n-gram at most the shorter part is shared, from it on at most the shorter rest.
            most = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
            near = (component[a] != component[b]) & (most >= least) & ((low[a] == high[a]) | (part[a] != part[b]))
            a, b = a[near], b[near]
            if leading:
                # N-grams have one order in all documents, so a common one other than this was before it.
                met = np.zeros(len(a), bool)
                for one, other in itertools.product(before, before):
                    met |= (one[a] == other[b]) & (one[a] != token[a])
                a, b = a[~met], b[~met]
            near = _within_reach(size, profile, a, b, percent)
            a, b = a[near], b[near]
            if order is not None:
                a, b = _few_partners(key, a, b, order)
            found.append(np.stack([np.minimum(key[a], key[b]), np.maximum(key[a], key[b])], 1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            # The last group may go on in the next batch.
            same = np.ones(len(table), bool)
            for name in ("token", "low", "high"):
                values = table[name].to_numpy()
                same &= values == values[-1]
            cut = len(table) - int(same.sum())
            if cut:
                yield compare(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield compare(rest)

    keys = ["token", "low", "high"]
    return open_.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def set_components(
    docs: DataFrame, nodes: DataFrame, width: int, percent: int, every_link: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """``nodes`` (one row for each distinct n-gram set) with the component of each, and the links (a, b) found.

    The links are enough for the components; with ``every_link`` they are all there are.
    """
    # Most n-grams occur in one set only. They are shuffled once and dropped where they arrive.
    postings, of_token = prefix_postings(docs, width, percent, shingle_frequencies(docs, width)), Window.partitionBy("token")
    ends = postings.select("*", F.min("set_key").over(of_token).alias("low"), F.max("set_key").over(of_token).alias("high"))
    shared = checkpointed(ends.where("low < high").drop("low", "high").distinct())

    links = tested = found = None
    few = [functools.partial(pairs_across, order=order) for order in PARTNER_ORDERS]
    for make_pairs in [pairs_across] if every_link else [hub_pairs, *few, pairs_across]:
        labelled, described_nodes = in_components(shared, found), in_components(nodes, found)
        pairs = make_pairs(labelled, described_nodes, percent).distinct()
        possible = possible_pairs(pairs, described_nodes, percent)
        possible = checkpointed(possible if tested is None else possible.join(tested, ["a", "b"], "left_anti"))
        if not possible.isEmpty():
            more = checkpointed(verified_links(docs, possible, nodes, width))
            tested = possible.select("a", "b") if tested is None else tested.unionByName(possible.select("a", "b"))
            links = more if links is None else links.unionByName(more)
            found = connected_components(links.select("a", "b"))
    return in_components(nodes, found), links


def links_of_sets(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """set_key and n_links: the other documents with the same set or a linked one."""
    own = nodes.select("set_key", (F.col("copies") - 1).alias("n_links"))
    if links is None:
        return own
    for one, other in ("ab", "ba"):
        own = own.unionByName(links.groupBy(F.col(one).alias("set_key")).agg(F.sum(f"copies_{other}").alias("n_links")))
    return own.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, n_links and component_id of every document.

    Documents link when 100 * common n-grams >= percent * n-grams of either,
    A-Z folded to lower case. n_links counts the documents that one links with,
    equal texts among them. component_id is the smallest doc_id reachable over
    links. A text with fewer than ``width`` words has its whole word sequence as
    one n-gram; one without words (or null) links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = checkpointed(document_sets(docs, width))
    nodes = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile"),
        F.count("*").alias("copies"),
    )
    roots, links = set_components(docs, nodes, width, percent, every_link=True)
    roots = roots.select("set_key", "doc_id", "component")
    least_ids = roots.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = roots.join(least_ids, "component").join(links_of_sets(nodes, links), "set_key").select("set_key", "n_links", "component_id")
    return described.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without their near duplicates: one row of each component stays, and every row without words.

    The row has the component's smallest doc_id, or none if no row of it has one.
    Rows are told apart by 128 bits of id and text; equal ones become one before
    they are shuffled, so a text or id that very many rows repeat is no heavier.
    """
    doc_id = F.col("doc_id").cast("long")
    keys = [F.xxhash64(doc_id, "text").alias("key_a"), F.xxhash64(F.lit(1), "text", doc_id).alias("key_b")]
    described = checkpointed(document_sets(docs.select(doc_id.alias("doc_id"), *keys, "text"), width))
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_a", "key_b")).alias("row")
    nodes = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        first_row, F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile"), F.count("*").alias("copies"),
    )
    roots, _ = set_components(docs, nodes, width, percent)
    chosen = checkpointed(roots.groupBy("component").agg(F.min("row").alias("row")).select("row.key_a", "row.key_b"))
    # Rows to drop, and repeated ones. A bitmap of fixed size lets all others pass without a shuffle.
    rows = described.where("set_key IS NOT NULL").groupBy("key_a", "key_b").agg(F.count("*").alias("n"))
    doubtful = rows.where("n = 1").join(chosen, ["key_a", "key_b"], "left_anti").unionByName(rows.where("n > 1"))
    place = F.shiftrightunsigned("key_a", 64 - CANDIDATE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    word = F.shiftright(place, 6).cast("int").alias("word")
    bitmap = F.broadcast(checkpointed(doubtful.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))))
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)).alias("has_words")
    marked = docs.select(*keys, has_words, F.struct("*").alias("row")).withColumn("word", word).join(bitmap, "word", "left")
    in_doubt = F.col("has_words") & (F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0)
    tested = marked.where(in_doubt).groupBy("key_a", "key_b").agg(F.first("row").alias("row")).join(chosen, ["key_a", "key_b"], "left_semi")
    return marked.where(~in_doubt).select("row.*").unionByName(tested.select("row.*"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component and number of links of every document: three-word n-grams, at least 90 % in common."""
    return near_duplicate_components(read_table(spark, folder, "documents").select("doc_id", "text"), 3, 90)
