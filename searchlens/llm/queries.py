"""Queries that run each operator on its full input table in a corpus folder and return metrics for auditing."""

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchlens.llm import (
    chat,
    decontamination,
    embeddings,
    jaccard,
    packing,
    secrets,
    sharding,
    toxicity,
    warc,
)
from searchlens.llm.tasks import Batches, rows_to_batches, iter_rows, map_batches
from searchlens.llm.token_store import write_token_store
from searchlens.llm.tokens import Vocabulary, ids_crc32
from searchlens.sources.landing import landed_path
from searchlens.sources.scratch import create_scratch_folder, new_scratch_table_path

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_CHAT_TEXT_SCHEMA = pa.schema(
    {
        "is_long": pa.bool_(),
        "section": pa.int64(),
        "window": pa.int64(),
        "turns": pa.string(),
        "loss_text": pa.string(),
    }
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a corpus folder."""
    return spark.read.parquet(landed_path(folder, table))


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    scanned = secrets.find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        secrets.AUDIT_RULES,
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC. Size and digest come from a response's payload or a revisit's headers."""
    warc_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(
            read_table(spark, folder, "pages"), datetime.now(timezone.utc)
        ),
        warc_dir,
    )
    is_response = F.col("record_type") == "response"
    return (
        warc.read_archives(spark, warc_dir)
        .filter("is_last")
        .select(
            warc.extract_page_id("record_id").alias("page_id"),
            F.when(is_response, F.col("bytes_so_far"))
            .otherwise(F.col("stated_bytes"))
            .alias("payload_bytes"),
            F.when(is_response, F.col("digest_so_far"))
            .otherwise(F.col("stated_digest"))
            .alias("payload_digest"),
            "record_type",
            warc.extract_page_id("refers_to").alias("refers_to"),
            (F.col("chunk_no") + 1).alias("n_chunks"),
        )
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking at 0.85 Jaccard similarity on four-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch each via the index, and return its offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    vocabulary = Vocabulary.load("word_bpe_49k.json", tokenizer_folder)
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens"), vocabulary, end_id=1
    )
    n_tokens = (F.length("ids") / store.dtype.itemsize).cast("long").alias("n_tokens")
    return store.fetch(docs).select(
        "doc_id", "start", n_tokens, ids_crc32("ids", store.dtype).alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards balanced by row count, and return a manifest of the written rows."""
    stored = sharding.write_shards(
        read_table(spark, folder, "documents"),
        new_scratch_table_path(spark, "shards"),
        shards=8,
    )
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and the fraction of it that matches."""
    return decontamination.find_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def _digest_conversation(windows: Iterator[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        turns_hash.update(window["turns"].encode())
        loss_hash.update(window["loss_text"].encode())
        totals = {name: total + window[name] for name, total in totals.items()}
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_windows(df: DataFrame, *, of_long: bool) -> DataFrame:
    """Reduce each conversation whose ``is_long`` equals ``of_long`` to one digest row. Other rows pass through."""
    schema = pa.unify_schemas([_CHAT_DIGEST_SCHEMA, _CHAT_TEXT_SCHEMA])

    def iter_output_rows(batches: Batches) -> Iterator[dict]:
        for (conv_id, is_long), group in groupby(
            iter_rows(batches), itemgetter("conv_id", "is_long")
        ):
            if is_long == of_long:
                yield _digest_conversation(group) | {
                    "conv_id": conv_id,
                    "is_long": is_long,
                }
            else:
                yield from group

    def digest_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            iter_output_rows(batches), schema, lambda row: len(row.get("turns") or "")
        )

    return map_batches(df, digest_partition, from_arrow_schema(schema).toDDL())


def chat_digests(
    conversations: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and loss targets.

    Short conversations are hashed in the task that formats them. SHA-256 is sequential, so the windows of a long
    conversation are shuffled to a single task and streamed through it one at a time.
    """
    windows = chat.format_conversations(
        conversations, Vocabulary.load("byte_bpe_50k.json", tokenizer_folder)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = chat.parse_windows(windows).select(
        "conv_id",
        "is_long",
        "section",
        "window",
        F.array_join(lines, "").alias("turns"),
        "loss_text",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        F.lit(1).alias("n_windows"),
    )
    partially_digested = _digest_windows(parsed, of_long=False)
    ordered = partially_digested.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return _digest_windows(ordered, of_long=True).select(*_CHAT_DIGEST_SCHEMA.names)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and connected component, linking same-label vectors at cosine similarity >= 0.98."""
    return embeddings.embedding_components(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def checksummed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, and add the checksum of each piece."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", tokenizer_folder)
    pieces = packing.pack_documents(docs, vocabulary, end_id=0, capacity=1_024)
    checksum = ids_crc32("ids", vocabulary.dtype).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return checksummed_pieces(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")
