"""Byte-level BPE: texts to token ids and back with the tiktoken library.

The ranks come from a local file that is read once and broadcast (under 1 MB).
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.texts import map_batches, read_table, texts_of

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this many characters are encoded in pieces of about this length.
PIECE_CHARS = 1 << 16
#: A match of the split pattern always ends between a visible character and white space.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
_SPACES = re.compile(r"[\t-\r \x85\xa0  -     　]{%d,}" % PIECE_CHARS)


@lru_cache(maxsize=2)
def encoding(rank_file: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of one text, as ``encode_ordinary`` gives them, for texts of any length.

    Long texts are cut where a pattern match must end.  A very long run of white
    space is one match by itself, except for its last character if text follows.
    """
    if len(text) <= PIECE_CHARS:
        return encoder.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in [*_SPACES.finditer(text), None]:
        end = run.start() if run else len(text)
        while end - start > PIECE_CHARS and (cut := _BOUNDARY.search(text, start + PIECE_CHARS, end)):
            ids += encoder.encode_ordinary(text[start : cut.start()])
            start = cut.start()
        ids += encoder.encode_ordinary(text[start:end])
        if run:
            start = run.end() - (run.end() < len(text))
            ids += encoder._encode_single_piece(text[end:start])
    return ids


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids array<int>`` of every whole text; null counts as empty, other columns are ignored."""
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            ids = [np.array(encode_text(encoder, text), dtype=np.int32) for text in texts_of(batch.column(1))]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``bytes``, the raw bytes that the ids of each row stand for; they need not be valid UTF-8."""
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            raw = [encoder.decode_bytes(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(raw, pa.binary())], ["doc_id", "ids", "bytes"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), run, f"doc_id {kind}, ids array<int>, bytes binary")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode(encode(read_table(spark, tables_dir, "documents"), rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
