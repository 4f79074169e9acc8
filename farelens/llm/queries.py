"""Jobs that apply the corpus operators to whole tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import chat_windows, decontamination, exact_dedup, language, line_dedup, mixing, near_dedup, sharding, token_count, toxicity
from farelens.llm.chat_repair import chat_audits, repaired_chats
from farelens.llm.storage import stored
from farelens.llm.vector_codes import product_codes
from farelens.llm.vector_search import nearest
from farelens.llm.vectors import whole_vectors

SHARDS = 24
TOXIC_FROM = 0.3
TOKEN_LIMIT = 512


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, by their ids, from which nothing is learned."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 4 == 2


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"), width=3, percent=85)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, tables, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of them."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    model = toxicity.learn(docs.where(~_held_out()), labels.where(~_held_out()))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables, "documents")
    profiles = language.learn_profiles(docs.where(~_held_out()))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 in turn takes from every document."""
    _, docs = mixing.mix(_table(spark, tables, "documents"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every document, with the lines it resembles and whether it stays."""
    return line_dedup.duplicate_lines(_table(spark, tables, "documents"))


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary of ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document in the byte-level BPE vocabulary of ``$TOKENIZER_DIR``."""
    counts = token_count.token_counts(_table(spark, tables, "documents"), byte_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, by the inner product in steps of 1/64."""
    vectors = whole_vectors(_table(spark, tables, "embeddings"), scale=64)
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A code of eight bytes for every vector, with its error, that of its label and a digest of the codebooks."""
    vectors = whole_vectors(_table(spark, tables, "embeddings"), scale=4096)
    codes, books = product_codes(vectors, keep=("label",))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back and summarise each conversation.

    A digest reads a conversation's windows in order, one at a time, so one
    conversation is read by one task, whatever its length, in constant memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        key, state = None, None
        for batch in batches:
            done = []
            for conv, _, text, repeated, mask in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if state is None or conv != key:
                    done += [finish(key, state)] if state else []
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in chat_windows.parse(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for start, end in zip(mask[::2], mask[1::2], strict=True):
                    learned = chat_windows.unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done])
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finish(key, state), strict=True))])

    def finish(conv: int | None, state: list) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    formatted = chat_windows.chat_windows(turns, byte_vocabulary())
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(read, schema)


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the mended text of every conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, state = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if place == 0:
                    done += [(open_id, state.hexdigest())] if state else []
                    open_id, state = conv, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_pylist([{"of": x, "repaired_sha256": y} for x, y in done])
        if state:
            yield pa.RecordBatch.from_pylist([{"of": open_id, "repaired_sha256": state.hexdigest()}])

    audits = stored(chat_audits(turns))
    digests = repaired_chats(turns, audits).mapInArrow(digest, "of long, repaired_sha256 string")
    found = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
