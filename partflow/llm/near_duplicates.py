"""Near duplicates with ProbMinHash signatures, banding and exact verification.

A text is the multiset of its five-word shingles.  For each shingle, events of
a Poisson process whose rate is the shingle's count arrive and fall on random
signature slots; a slot keeps the shingle that came first.  A process stops once
it can no longer win a slot.  Two texts then agree on a slot with a probability
equal to their probability Jaccard similarity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.components import connected_components
from partflow.llm.texts import map_batches, read_table, stored, texts_of

SHINGLE_WORDS = 5
#: 25 bands of 5 slots: texts with a similarity of 0.8 share a band with a probability of 0.99995.
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
#: Pairs go to the exact check unless they agree on fewer slots than expected by this many standard
#: deviations, which happens to about one in 100,000 pairs that are similar enough.
SPREAD = 4.6
#: Members of a band group that one row holds when all pairs are compared.
BLOCK = 256
_WORD = re.compile(r"\w+")
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a shingle hash that are kept beside the document's place in its batch.
_HASH_BITS = np.uint64(48)


class WordHashes(dict):
    """64-bit hashes of words, computed once for each distinct word."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A well-scrambled 64-bit value of each input value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document place, hash and count of every distinct shingle, sorted by place and hash.

    Words are runs of letters and digits in lower case.  A text of fewer than five
    words is one shingle; a text without words counts as one word if it is not blank.
    """
    hashes, starts, places, size = [], [], [], 0
    for place, text in enumerate(texts):
        words = _WORD.findall(text.lower()) or text.split()
        if words:
            row = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
            row = np.pad(row, (0, max(0, SHINGLE_WORDS - len(row))))
            n = len(row) - SHINGLE_WORDS + 1
            hashes.append(row)
            starts.append(np.arange(size, size + n))
            places.append(np.full(n, place, np.uint64))
            size += len(row)
    if not hashes:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0))
    words, start, place = map(np.concatenate, (hashes, starts, places))
    shingle = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = mix(shingle + _STEP + words[start + k])
    keys = np.sort((place << _HASH_BITS) | (shingle >> (np.uint64(64) - _HASH_BITS)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), counts


def signatures(place: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash: for ``n`` texts, the shingle that arrives first on each slot."""
    first, winner = np.full(n * SLOTS, np.inf), np.zeros(n * SLOTS, np.uint64)
    state, time = mix(shingle + _STEP), np.zeros(len(shingle))
    while len(state):
        state = mix(state + _STEP)
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / weight
        slot = place * SLOTS + (mix(state) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = shingle[won]
        running = time < first.reshape(n, SLOTS).max(1)[place]
        state, time, place, shingle, weight = (x[running] for x in (state, time, place, shingle, weight))
    return winner.reshape(n, SLOTS)


def similarity(a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets given as sorted values and counts.

    For each common value d it adds 1 / sum over all values x of
    max(a(x) / a(d), b(x) / b(d)); for sets this is the usual Jaccard similarity.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = count_a[in_a].astype(float), count_b[in_b].astype(float)
    only_a, only_b = count_a.sum() - x.sum(), count_b.sum() - y.sum()
    ratio = y / x
    order = np.argsort(ratio)
    x, y, ratio = x[order], y[order], ratio[order]
    # for value d, the x with a smaller ratio b(x) / a(x) are larger in a, the others in b
    below = np.cumsum(x)
    above = y.sum() - np.cumsum(y)
    return float(np.sum(1.0 / ((only_a + below) / x + (only_b + above) / y)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        place, shingle, count = shingles(texts_of(batch.column(1)))
        slots = signatures(place, shingle, count.astype(float), n)
        bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_SLOTS):
            bands = mix(bands + _STEP + slots[:, k::BAND_SLOTS])
        ends = np.searchsorted(place, np.arange(n + 1))
        rows = [shingle[i:j].astype("<u8") for i, j in zip(ends, ends[1:], strict=False)]
        counts = [count[i:j].astype("<u4") for i, j in zip(ends, ends[1:], strict=False)]
        some = [len(row) > 0 for row in rows]
        arrays = [
            batch.column(0),
            pa.array([xxhash.xxh64_intdigest(r.tobytes() + c.tobytes()) - (1 << 63) if k else None
                      for r, c, k in zip(rows, counts, some, strict=True)], pa.int64()),
            pa.array([b if k else None for b, k in zip(bands.view(np.int64), some, strict=True)], pa.list_(pa.int64())),
            # four bytes are enough to compare two texts
            pa.array([(r & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes() for r in rows], pa.binary()),
            pa.array([c.tobytes() if (c > 1).any() else b"" for c in counts], pa.binary()),
            # one byte a slot is enough to see how many slots agree
            pa.array([row.tobytes() for row in (mix(slots) >> np.uint64(56)).astype(np.uint8)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "content", "bands", "shingles", "counts", "slots"])


def _multiset(shingle: bytes, count: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(shingle, "<u4")
    counts = np.frombuffer(count, "<u4") if count else np.ones(len(values), np.uint32)
    values, place = np.unique(values, return_inverse=True)
    return values, np.bincount(place, counts)


def _least_slots(threshold: float) -> float:
    """Slots on which two texts agree that may be similar enough."""
    return SLOTS * threshold - SPREAD * (SLOTS * threshold * (1 - threshold)) ** 0.5


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact similarity of pairs whose signatures agree on about as many slots as similar texts do."""
    least = _least_slots(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[f"slots_{s}"].to_pylist()), np.uint8).reshape(-1, SLOTS) for s in "ab")
            batch = batch.filter(pa.array((a == b).sum(1) >= least))
            found = []
            for row in zip(*(batch[c] for c in ("shingles_a", "counts_a", "shingles_b", "counts_b")), strict=True):
                sa, ca, sb, cb = (value.as_py() for value in row)
                (a, x), (b, y) = _multiset(sa, ca), _multiset(sb, cb)
                found.append(similarity(a, b, x, y))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "similarity"])

    return compare


def _open_groups(members: DataFrame) -> DataFrame:
    """The members of band groups that still span several classes."""
    span = members.groupBy("band").agg(F.min("text.class").alias("low"), F.max("text.class").alias("high"))
    return members.join(span.where("low <> high").select("band"), "band")


def _with_reach(members: DataFrame) -> DataFrame:
    """``members`` with the total size of each text's band groups.

    Edited copies of one text resemble that text more than each other, so the text
    at the centre of a family meets the most others.
    """
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    reach = members.join(sizes, "band").groupBy(F.col("text.id").alias("id")).agg(F.sum("size").alias("reach"))
    return members.join(reach, F.col("text.id") == F.col("id")).select("band", "text", "reach")


def _hubs(members: DataFrame) -> DataFrame:
    """The text of each band group that has the widest reach: ``band, hub``."""
    return members.groupBy("band").agg(F.max_by("text", F.struct("reach", F.xxhash64("text.id"))).alias("hub"))


class Block:
    """Texts of one band group, laid out so that one of them is compared with many others at once."""

    def __init__(self, texts: pa.StructArray) -> None:
        self.slots = np.frombuffer(b"".join(texts.field("slots").to_pylist()), np.uint8).reshape(-1, SLOTS)
        self.bands = texts.field("bands").flatten().to_numpy().reshape(-1, BANDS)
        self.blocks = texts.field("block").to_numpy()
        self.classes = texts.field("class")
        self.root = self.classes.dictionary_encode().indices.to_numpy().copy()
        self.sets = list(zip(texts.field("shingles").to_pylist(), texts.field("counts").to_pylist(), strict=True))
        values = [np.frombuffer(shingle, "<u4") for shingle, _ in self.sets]
        counts = [np.frombuffer(count, "<u4") if count else np.ones(len(value)) for value, (_, count) in zip(values, self.sets, strict=True)]
        self.size = np.array([len(value) for value in values])
        self.start = np.cumsum(self.size) - self.size
        self.total = np.array([count.sum() for count in counts], float)
        self.code = np.unique(np.concatenate(values), return_inverse=True)[1]
        self.count = np.concatenate(counts).astype(float)
        self.other = np.zeros(self.code.max() + 1)

    def most_similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Upper bounds of the similarity of ``one`` with the ``others``; exact if no shingle repeats.

        With a shingle d of both texts, every ratio max(a(x) / a(d), b(x) / b(d)) is at least
        max(a(x), b(x)) / max(a(d), b(d)).
        """
        own = slice(self.start[one], self.start[one] + self.size[one])
        self.other[self.code[own]] = self.count[own]
        size = self.size[others]
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.start[others] - first, size)
        mine, theirs = self.other[self.code[at]], self.count[at]
        self.other[self.code[own]] = 0
        common = mine > 0
        shared = np.add.reduceat(np.where(common, np.maximum(mine, theirs), 0), first)
        only = np.add.reduceat(np.where(common, 0, theirs), first) + self.total[one] - np.add.reduceat(mine, first)
        return shared / (shared + only)

    def links(self, band: int, mixed: bool, threshold: float) -> Iterator[tuple[int, int]]:
        """Places of similar texts of different classes; classes that have met are not linked again.

        Two texts that share several bands are compared in the first of them only, and two
        of the same block only where the block is alone.
        """
        least = _least_slots(threshold)
        for one in range(len(self.root) - 1):
            open_ = self.root[one + 1 :] != self.root[one]
            if mixed:
                open_ &= self.blocks[one + 1 :] != self.blocks[one]
            others = np.flatnonzero(open_) + one + 1
            if len(others):
                others = others[self.bands[one][(self.bands[others] == self.bands[one]).argmax(1)] == band]
                others = others[np.count_nonzero(self.slots[others] == self.slots[one], axis=1) >= least]
            if len(others):
                # shingles were cut to four bytes, so two of them may have met
                others = others[self.most_similar(one, others) >= threshold - 1e-3]
            for other in others.tolist():
                if self.root[one] != self.root[other]:
                    (a, x), (b, y) = _multiset(*self.sets[one]), _multiset(*self.sets[other])
                    if similarity(a, b, x, y) >= threshold:
                        self.root[self.root == self.root[other]] = self.root[one]
                        yield one, other


def _link(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between classes, from rows that hold the members of one or two blocks of a band group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, mixed, texts in zip(*batch.columns, strict=True):
                block = Block(texts.values)
                found = np.array([*block.links(band.as_py(), mixed.as_py(), threshold)], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([block.classes.take(pa.array(side)) for side in found.T], ["a", "b"])

    return link


def _all_links(members: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: classes to be merged, after all texts of different classes that share a band were compared.

    Large groups are dealt into blocks, and each two blocks are compared by themselves, so
    no task holds a whole group.  Pairs never become rows, only the links that merge classes do.
    """
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    dealt = members.join(members.groupBy("band").agg(blocks), "band").select(
        "band", "text.id", "text.class", "blocks", F.pmod(F.xxhash64("text.id"), F.col("blocks")).cast("int").alias("block")
    )
    met = dealt.join(compared.withColumnRenamed("doc_id", "id"), "id").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = met.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("id", "class", "block", "slots", "bands", "shingles", "counts")).alias("members")
    )
    kind = members.schema["text"].dataType["class"].dataType.simpleString()
    return map_batches(
        rows.select("band", (F.col("low") != F.col("high")).alias("mixed"), "members"), _link(threshold), f"a {kind}, b {kind}"
    )


def _similar(pairs: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs (a, b)`` whose exact similarity reaches the threshold, as pairs of classes."""
    columns = ("slots", "shingles", "counts")
    side = [compared.select(F.col("doc_id").alias(f"id_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in columns)) for s in "ab"]
    sets = (
        pairs.hint("shuffle_hash").join(side[0], F.col("a.id") == F.col("id_a"))
        .hint("merge").join(side[1], F.col("b.id") == F.col("id_b"))
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"), *(f"{c}_{s}" for s in "ab" for c in columns))
    )
    kind = sets.schema["a"].dataType.simpleString()
    return map_batches(sets, _compare(threshold), f"a {kind}, b {kind}, similarity double").where(f"similarity >= {threshold}")


def _merged(classes: DataFrame, members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``classes`` and ``members`` with the classes that the ``links`` connect made one."""
    merged = connected_components(links)
    return (
        classes.join(merged, F.col("class_id") == F.col("node"), "left").select("content", F.coalesce("label", "class_id").alias("class_id")),
        members.join(merged, F.col("class") == F.col("node"), "left").select("band", "id", F.coalesce("label", "class").alias("class")),
    )


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, class_id, class_size`` of every document.

    Documents are linked when their five-word shingles have a probability
    Jaccard similarity of ``threshold`` or more; a class is a connected group
    and ``class_id`` its smallest document id.  Texts with the same shingles are
    merged first, so copies are never compared with each other.

    First the members of a band group are compared with one of them, its hub, which is the
    member that shares groups with the most texts: n - 1 pairs for n texts, however large the
    group is.  Found links merge classes.  In groups that still span several classes, all texts
    of different classes are then compared.  So every two texts that share a band are compared
    unless they are in one class already.

    Null, empty and blank texts are alone in their class; other input columns are
    ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    signed = stored(
        map_batches(
            docs.select(id_col, text_col),
            _sign,
            f"doc_id {kind}, content bigint, bands array<bigint>, shingles binary, counts binary, slots binary",
        ),
        "signatures",
    )
    contents = stored(
        signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id")), "contents"
    )
    texts = signed.select("doc_id", "bands").join(contents.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    members = texts.select(
        F.struct(F.col("doc_id").alias("id"), F.col("doc_id").alias("class")).alias("text"), F.explode("bands").alias("band")
    )
    classes = contents.withColumnRenamed("id", "class_id")
    members = _with_reach(stored(_open_groups(members), "band-groups"))
    members = stored(members, "band-groups")
    # texts alone in all their groups are never compared; hashing the ids spares sorting the texts
    grouped = members.select("text.id").distinct().hint("shuffle_hash")
    compared = stored(signed.drop("content").join(grouped, F.col("doc_id") == F.col("id"), "left_semi"), "compared-texts")

    hubs = stored(_hubs(members), "band-hubs")
    met = members.join(hubs, "band").where("text.class <> hub.class").select(
        F.least("text", "hub").alias("a"), F.greatest("text", "hub").alias("b")
    ).distinct()
    near = _similar(stored(met, "pairs"), compared, threshold).select("a", "b").distinct()
    classes, members = _merged(classes, members.select("band", "text.*"), stored(near, "links"))
    members = members.join(hubs.withColumnRenamed("hub", "text").select("band", "text.id"), ["band", "id"], "left_anti")
    members = stored(_open_groups(members.select("band", F.struct("id", "class").alias("text"))), "band-groups")
    classes, _ = _merged(classes, members.select("band", "text.*"), stored(_all_links(members, compared, threshold).distinct(), "links"))
    classes = stored(classes, "classes")
    labelled = stored(
        signed.select("doc_id", "content").join(classes, "content", "left").select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        ),
        "document-classes",
    )
    sizes = stored(labelled.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")), "class-sizes")
    return labelled.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns; the smallest id stays."""
    dropped = near_duplicates(docs, id_col=id_col, text_col=text_col).where("doc_id <> class_id")
    dropped = dropped.select(F.col("doc_id").alias("_dropped"))
    # hashing the few dropped ids spares sorting whole texts
    return docs.join(dropped.hint("shuffle_hash"), F.col(id_col) == F.col("_dropped"), "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
