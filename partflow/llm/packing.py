"""Harmonic packing of tokenised documents into training sequences.

A piece of a document belongs to class k when k pieces of its length fill a
sequence.  Every bin of class k takes exactly k pieces, so each worker fills its
bins alone, without a shuffle.  Documents are cut where that saves padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partflow.llm.texts import map_batches, read_table

#: Distinct words whose ids a worker keeps.
CACHED_WORDS = 1_000_000
#: Only letters that the tokenizer keeps as they are: others may end in a mark of their own, which joins the next.
MARK_AFTER_LETTER = "([a-zß-öø-ÿ])([.,;:!?|])"
#: Share of a class's slot that may stay empty before a document is cut.
SLACK = 0.02


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of words, filled in from the tokenizer.

    White space never becomes part of a token, so a text's ids are those of its
    words in a row, and each distinct word needs to be tokenised only once.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; Python sees each distinct word of the batch once."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        # neither capitals nor a space between a letter and a mark change the ids, but they spare many distinct words
        plain = pc.ascii_lower(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))
        rows = pc.split_pattern(pc.replace_substring_regex(plain, MARK_AFTER_LETTER, r"\1 \2"), " ")
        coded = rows.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn([word for word in words if word not in self])
        known = [self[word] for word in words]
        ids, size = np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), np.int64, len(known)) // 4
        place = coded.indices.to_numpy()
        counts = size[place]
        ends = np.cumsum(counts)
        first = (np.cumsum(size) - size)[place]
        tokens = ids[np.repeat(first - ends + counts, counts) + np.arange(counts.sum())]
        bounds = np.append(0, ends)[rows.offsets.to_numpy() - rows.offsets[0].as_py()]
        return np.split(tokens, bounds[1:-1]) if len(texts) else []

    def learn(self, words: list[str]) -> None:
        """Tokenise new words, those of letters only many at a time."""
        plain = sorted(word for word in words if word.isalpha())
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        alone = [word for word in words if not word.isalpha()]
        for group, ids in zip(groups, self.encode([" ".join(group) for group in groups]), strict=True):
            ends = np.flatnonzero(self.closes_word[ids]) + 1
            if len(ends) != len(group):  # a letter that the tokenizer takes apart
                alone += group
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist(), strict=True):
                self[word], start = raw[start:end], end
        for word, ids in zip(alone, self.encode(alone), strict=True):
            self[word] = ids.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def cut_lengths(tokens: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces of a document: whole sequences first, then slots of few, nearly full classes."""
    while tokens >= capacity:
        yield capacity
        tokens -= capacity
    while tokens:
        per_bin = capacity // tokens
        slot = capacity // per_bin
        if slot - tokens > SLACK * slot:
            slot = capacity // (per_bin + 1)
        piece = min(slot, tokens)
        yield piece
        tokens -= piece


class HarmonicBins:
    """The open bins of one worker, one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for length in cut_lengths(total, self.capacity):
            held = self.open[self.capacity // length]
            held.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(held) == self.capacity // length:
                self.close(held)
                held.clear()

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> None:
        """Join the pieces of unfilled bins and cut them into full sequences; the last few are powers of two long."""
        left = [piece for held in self.open.values() for piece in held]
        remaining = sum(len(piece[2]) for piece in left) // 4
        sequence: list[tuple] = []
        room = 0
        for doc_id, start, ids, total in left:
            while ids:
                room = room or min(self.capacity, 1 << (remaining.bit_length() - 1))
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, part, total))
                length = len(part) // 4
                start, room, remaining = start + length, room - length, remaining - length
                if not room:
                    self.close(sequence)
                    sequence = []
        self.open.clear()


SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Pieces of documents with their sequence and their place in it.

    Each text is tokenised whole and closed by ``end_id``; null counts as empty,
    so such a document has that one token.  Returns one row per piece: ``doc_id,
    start, length, ids`` (little-endian, 4 bytes each), ``doc_tokens,
    sequence_id, offset``.  Other input columns are ignored, repeated rows are
    packed each time.  Full bins lose at most 2% to padding; the sequences that
    a worker has left at its end are full or a power of two long.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = word_ids(definition.value), np.array([end_id], dtype="<u4").tobytes()
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        id_type = pa.null()

        def packed() -> pa.RecordBatch:
            columns = zip(*bins.rows, strict=True)
            arrays = [pa.array(c, t) for c, t in zip(columns, [id_type, *_TYPES], strict=True)]
            bins.rows = []
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.texts(batch.column(1)), strict=True):
                bins.add(doc_id, ids.tobytes() + end)
            if bins.rows:
                yield packed()
        bins.finish()
        if bins.rows:
            yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"doc_id {kind}, {SCHEMA}")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
