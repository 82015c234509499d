"""Pack token sequences: first-fit decreasing in randomised groups of document pieces.

Documents are tokenised and cut into pieces of at most ``capacity`` tokens. Pieces are dealt
at random into groups of bounded size, and each group is packed on its own: pieces in
descending length, each into the first sequence with room, found in a tournament tree of
the sequences' free capacities.

Defined results: a null text counts as an empty one and is one piece holding only the end
token; repeated rows are packed once each; an empty table gives an empty result; other
columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.session import scratch_path

CAPACITY = 2048
END_ID = 1
#: Pieces that one group holds on average; a group is packed in one task's memory.
GROUP_PIECES = 20_000

#: How byte-level BPE cuts a text before merging bytes; possessive, so nothing is tried twice.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=4)
def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary file as an encoder, kept for later tasks of the process.

    Such files write printable Latin-1 bytes as themselves and the others from U+0100 on, and
    number tokens in the order of their merges. An added token in a text, such as an end mark,
    is one token and parts the text around it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    ranks = {
        bytes(to_byte[char] for char in token): rank
        for token, rank in vocabulary["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, with_ids: bool = True,
) -> DataFrame:
    """Every document's tokens, its end token last, cut into pieces of at most ``capacity``.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, unless
    switched off, ``ids`` (little-endian 32-bit token ids).
    """
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)[: 5 + with_ids])
            yield pd.DataFrame(rows, columns=columns)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {source.schema[0].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids binary" if with_ids else ""
    columns = [part.split()[0] for part in schema.split(", ")]
    return source.mapInPandas(cut, schema)


def first_fit(lengths: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length, in the order given, by first fit.

    ``free`` is a tournament tree: leaves hold the bins' free room, each parent the larger of
    its two children, so the first bin with room is found by walking down from the root.
    """
    lengths = list(lengths)
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    placed = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        placed.append((node - leaves, capacity - free[node]))
        free[node] -= length
        while node > 1:
            node //= 2
            room = max(free[2 * node], free[2 * node + 1])
            if free[node] == room:
                break
            free[node] = room
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    A piece's group comes from a hash of its document and start, so one very long document
    is spread over all groups, and the same input always gives the same sequences.

    Only lengths are grouped; token ids join their places afterwards, by a number that is
    stored with each piece, so a group's memory does not grow with its tokens.
    """
    spark, path = pieces.sparkSession, scratch_path(pieces.sparkSession, "pieces")
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    groups = max(1, -(-stored.count() // group_pieces))
    dealt = stored.select(
        "piece", "doc_id", "start", "length",
        F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("piece_group"),
    )

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        placed = first_fit(group["length"].tolist(), capacity)
        base = int(group["piece_group"].iloc[0]) << 32
        group["sequence_id"] = [base + bin_ for bin_, _ in placed]
        group["offset"] = [offset for _, offset in placed]
        return group[["piece", "sequence_id", "offset"]]

    places = dealt.groupBy("piece_group").applyInPandas(fill, "piece long, sequence_id long, offset long")
    return stored.join(places, "piece").drop("piece")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece, with its token ids."""
    return pack(token_pieces(docs, tokenizer_file, capacity=capacity, with_ids=with_ids), capacity)


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; a checksum stands for each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
