"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting. Texts are coded once into shards, which are then
scanned in a cycle. A phrase joins in at the first shard after both its parts (all words but the
last, all but the first) have been counted often enough, so several lengths are counted in the
same scan, and it leaves after one full cycle.

Scans count short hash keys, which are far smaller than texts. Which phrases are often enough is told
to the tasks through a table of fixed size, with a place for each key's leading bits. Phrases that
share a key or a place only cause needless counting: a place, once set, never changes, so all shards
agree on the cycle of each phrase, and none is missed. A last scan counts the phrases found by their
texts, which makes the result exact.

Defined results: a null text counts as an empty one; a null language is ``und``; repeated rows count
as often as they occur; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.session import reliable_checkpoint, scratch_path, shuffles_freed

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Parts of the texts that one cycle scans one after another.
SHARDS = 2
#: Words that one block of coded text holds; a single longer text makes a longer block.
BLOCK_WORDS = 1 << 18
#: Bits of a phrase's hash key, and places in the table of phrases counted often enough (a power of
#: two; one byte each). More places save needless counting in very large corpora.
KEY_BITS = 40
PLACES = 1 << 22
NEVER = 255

#: Letters A-Z become small, marks that end a piece become line feeds, and tabs become blanks.
FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "
)
BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("codes", pa.binary()), ("n", pa.int64())])
#: Codes of the empty string between two blanks and of the end of a piece.
EMPTY, END = 0, 1


def _coder() -> defaultdict[bytes, int]:
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    for mark in (b"", b"\n"):
        codes[mark]
    return codes


def coded_blocks(docs: DataFrame, text_col: str, lang_col: str, shards: int) -> DataFrame:
    """Texts of one language as blocks: ``words`` by code, and the ``codes`` of the text in order."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held = TaskContext.get().partitionId(), 0, 0
        open_blocks: dict[str, tuple] = {}

        def blocks() -> pa.RecordBatch:
            rows = []
            for lang, (words, parts) in open_blocks.items():
                codes = np.concatenate(parts)
                # No word holds a line feed, except for the mark of a piece's end, which comes second.
                rows.append(((task + made + len(rows)) % shards, lang, b"\n".join(list(words)[END + 1 :]), codes.tobytes(), int((codes != END).sum())))
            open_blocks.clear()
            columns = list(zip(*rows)) or [()] * len(BLOCK_SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                lang, text = lang.as_py(), text.as_py()  # one text at a time: a batch is never copied
                if not text:
                    continue
                words, parts = open_blocks.setdefault(lang, (_coder(), []))
                tokens = text.encode("utf-8", "surrogatepass").translate(FOLDED).replace(b"\n", b" \n ").split(b" ")
                codes = np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens))
                parts.append(np.append(codes[codes != EMPTY], np.int32(END)))
                held += len(parts[-1])
                if held >= BLOCK_WORDS:
                    full = blocks()
                    yield full
                    made, held = made + full.num_rows, 0
        yield blocks()

    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return texts.mapInArrow(code, "shard int, lang string, words binary, codes binary, n long")


def _distinct(codes: np.ndarray, at: np.ndarray, length: int, different: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of each distinct run of ``length`` codes among those that start at ``at``."""
    key, size = codes[at].astype(np.int64), different
    for k in range(1, length):
        if size * different >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key)
        key, size = key * different + codes[at + k], size * different
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return at[first], counts


def _words(joined: bytes) -> list[bytes]:
    """A block's words by their code."""
    return [b"", b"\n", *joined.split(b"\n")]


def _keys(lang: str, words: list[bytes], codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the key of the phrase at each place of a text, and whether it lies inside a piece."""
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) ^ np.uint64(xxhash.xxh64_intdigest(lang))
    inside = is_word = codes != END
    hashes = one_word = own[codes]
    for length in range(1, min(longest, len(codes)) + 1):
        if length > 1:
            inside = inside[:-1] & is_word[length - 1 :]
            hashes = hashes[:-1] * np.uint64(0x100000001B3) + one_word[length - 1 :]
        yield ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - KEY_BITS)).astype(np.int64), inside


def _place_bits(places: int) -> int:
    return KEY_BITS + 1 - places.bit_length()


def _scan(blocks: DataFrame, table: Broadcast, step: int, shards: int, longest: int) -> DataFrame:
    """Keys of the phrases that are in their cycle at this step, with the step of their start and count.

    The table holds the step after which some phrase of a place had been counted often enough.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            for lang, words, codes in zip(*(batch[name] for name in ("lang", "words", "codes"))):
                known, codes = None, np.frombuffer(codes.as_buffer(), np.int32)
                for keys, inside in _keys(lang.as_py(), _words(words.as_py()), codes, longest):
                    starts = np.zeros(len(keys), np.int16) if known is None else np.maximum(known[:-1], known[1:]) + 1
                    at = np.flatnonzero(inside & (starts <= step) & (step < starts + shards))
                    found, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                    length = 1 if known is None else length + 1
                    lengths = np.full(len(found), length, np.int8)
                    columns = [found, lengths, starts[at[first]].astype(np.int16), counts.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "length", "start", "n"])
                    known = np.where(inside, reached[keys >> _place_bits(len(reached))], NEVER).astype(np.int16)

    shard = blocks.where(F.col("shard") == step % shards).select("lang", "words", "codes")
    return shard.mapInArrow(count, "key long, length byte, start short, n long")


def _named(blocks: DataFrame, table: Broadcast, longest: int) -> DataFrame:
    """Texts and counts of all phrases that, like their parts, have a place in the table."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = np.frombuffer(table.value, np.uint8) != NEVER
        for batch in batches:
            for lang, words, codes in zip(batch["lang"], batch["words"], batch["codes"]):
                words, codes, often = _words(words), np.frombuffer(codes, np.int32), None
                texts = np.array([word.decode("utf-8", "surrogatepass") for word in words], dtype=object)
                for length, (keys, inside) in enumerate(_keys(lang, words, codes, longest), start=1):
                    inside = inside & reached[keys >> _place_bits(len(reached))]
                    often = inside if often is None else inside & often[:-1] & often[1:]
                    if not often.any():
                        break
                    first, counts = _distinct(codes, np.flatnonzero(often), length, len(words))
                    parts = [texts[codes[first + k]].tolist() for k in range(length)]
                    yield pd.DataFrame({"lang": lang, "phrase": list(map(" ".join, zip(*parts))), "length": length, "f": counts})

    return blocks.select("lang", "words", "codes").mapInPandas(count, "lang string, phrase string, length int, f long")


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
    least_count: int = LEAST_COUNT, longest: int = LONGEST, shards: int = SHARDS, places: int = PLACES,
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases (``lang``, ``phrase``, ``length``, ``f``) of up to ``longest`` words that
    occur ``least_count`` times or more, and the words of each language (``lang``, ``n``)."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    coded_blocks(docs, text_col, lang_col, shards).write.partitionBy("shard").parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.schema("lang string, words binary, codes binary, n long, shard int").parquet(f"{folder}/blocks")

    reached = np.full(places, NEVER, np.uint8)
    step, last_news, unfinished = 0, 0, None
    while step <= last_news + shards:
        table = spark.sparkContext.broadcast(reached.tobytes())
        counted = _scan(blocks, table, step, shards, longest)
        counted = counted if unfinished is None else unfinished.union(counted)
        totals = counted.groupBy("key", "length", "start").agg(F.sum("n").alias("n"))
        goes_on = F.col("start") + shards - 1 > step
        with shuffles_freed(spark):
            totals.where(goes_on | (F.col("n") >= least_count)).write.parquet(f"{folder}/step-{step}", compression="zstd")
        totals = spark.read.schema(totals.schema).parquet(f"{folder}/step-{step}")
        unfinished = totals.where(goes_on)

        place = F.shiftright("key", _place_bits(places)).alias("place")
        often = totals.where(F.col("n") >= least_count).groupBy(place).agg(F.min("length").alias("length"))
        found = often.toPandas()  # a row for each place at most
        news = found[reached[found["place"]] == NEVER]
        reached[news["place"]] = step
        if (news["length"] < longest).any():
            last_news = step
        table.unpersist()
        step += 1

    named = _named(blocks, spark.sparkContext.broadcast(reached.tobytes()), longest)
    counts = named.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).where(F.col("f") >= least_count)
    return reliable_checkpoint(counts), blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(frequent: DataFrame, sizes: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases by how much oftener they occur than their parts would by chance.

    A phrase is judged at the cut where its parts explain it best, and dropped if a longer phrase
    that holds it occurs as often. Of longer phrases, those with one word more suffice: one of them
    lies inside any longer phrase and is at least as frequent.
    """
    counts = frequent.select("lang", "phrase", "f")
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    phrases = frequent.where("length > 1")
    holders = phrases.where("length > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"), "f"
    ).groupBy("lang", "phrase").agg(F.max("f").alias("held"))
    kept = phrases.join(holders, ["lang", "phrase"], "left").where("held IS NULL OR held < f").select(
        "lang", "phrase", "length", F.col("f").alias("a")
    )
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("tail")
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang").withColumn("score", score)
    judged = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = judged.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(*frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")))
