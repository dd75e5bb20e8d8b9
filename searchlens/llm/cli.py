"""Command-line interface with one subcommand per operator: ``python -m searchlens.llm JOB INPUT OUTPUT [options]``.

Inputs are Parquet tables unless a job says otherwise, and the output must be a new directory. A job's keyword-only
arguments become its command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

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
from searchlens.llm.token_store import write_token_store
from searchlens.llm.tokens import Vocabulary
from searchlens.llm.trigrams import write_trigram_index
from searchlens.session import get_session


def _load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary.load(Path(path).name, str(Path(path).parent))


def index_trigrams(spark: SparkSession, source: str, target: str) -> None:
    """Write a trigram index of the documents for reuse across secret scans."""
    write_trigram_index(spark.read.parquet(source), target)


def find_secrets(
    spark: SparkSession, source: str, target: str, *, index: str = ""
) -> None:
    """List the kind and offsets of each secret, omitting its value. --index is the path to a saved trigram index."""
    matches = secrets.find_secrets(
        spark.read.parquet(source), index=spark.read.parquet(index) if index else None
    )
    matches.selectExpr("doc_id", "inline(secrets)").select(
        "doc_id", "kind", "start", "end"
    ).write.parquet(target)


def redact_secrets(
    spark: SparkSession, source: str, target: str, *, mark: str = "<SECRET>"
) -> None:
    """Replace each secret in the documents with a placeholder."""
    secrets.redact_secrets(spark.read.parquet(source), mark=mark).write.parquet(target)


def archive_pages(
    spark: SparkSession, source: str, target: str, *, min_revisit_bytes: int = 0
) -> None:
    """Write pages as WARC files, with revisit records for duplicate payloads."""
    pages = spark.read.parquet(source)
    now = datetime.now(timezone.utc)
    warc.write_archives(
        warc.build_page_chunks(pages, now, min_revisit_bytes=min_revisit_bytes), target
    )


def read_archives(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    chunk_bytes: int = warc.CHUNK_BYTES,
) -> None:
    """Convert a directory of *.warc.gz files into a table of record chunks."""
    warc.read_archives(spark, source, chunk_bytes).write.parquet(target)


def train_toxicity(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    labels: str,
    max_examples: int = 10_000,
) -> None:
    """Train a toxicity model on labeled documents and save it."""
    config = toxicity.Training(max_examples=max_examples)
    toxicity.fit_toxicity(
        spark.read.parquet(source), spark.read.parquet(labels), config
    ).save(spark, target)


def drop_toxic(
    spark: SparkSession, source: str, target: str, *, model: str, threshold: float = 0.5
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    toxicity_model = toxicity.ToxicityModel.load(spark, model)
    toxicity.drop_toxic(
        spark.read.parquet(source), toxicity_model, threshold
    ).write.parquet(target)


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    jaccard.drop_near_duplicates(
        spark.read.parquet(source), shingle_words, threshold
    ).write.parquet(target)


def drop_contaminated(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    benchmark: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Drop the documents that contain a benchmark item."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(
        docs, items, shingle_words, threshold
    ).write.parquet(target)


def group_embeddings(
    spark: SparkSession, source: str, target: str, *, threshold: float = 0.98
) -> None:
    """Cluster near-duplicate vectors by cosine similarity and flag one per cluster as kept."""
    embeddings.embedding_components(
        spark.read.parquet(source), threshold
    ).write.parquet(target)


def store_tokens(
    spark: SparkSession, source: str, target: str, *, tokenizer: str, end_id: int
) -> None:
    """Encode documents with a tokenizer file into binary shards indexed by id."""
    write_token_store(
        spark.read.parquet(source), target, _load_vocabulary(tokenizer), end_id
    )


def shard(
    spark: SparkSession, source: str, target: str, *, shards: int, seed: int = 0
) -> None:
    """Shuffle documents reproducibly into shards of equal row counts."""
    sharding.write_shards(spark.read.parquet(source), target, shards, seed)


def format_chats(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: str,
    tokens: int = 2_048,
) -> None:
    """Split conversations into windows that fit a token budget, with token ids and loss masks."""
    turns = spark.read.parquet(source)
    chat.format_conversations(
        turns, _load_vocabulary(tokenizer), chat.Budget(tokens)
    ).write.parquet(target)


def pack(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tokenizer: str,
    end_id: int,
    capacity: int = 1_024,
) -> None:
    """Pack documents into training sequences, padded with the end token id."""
    vocabulary = _load_vocabulary(tokenizer)
    segments = packing.pack_documents(
        spark.read.parquet(source), vocabulary, end_id, capacity
    )
    packing.build_sequences(segments, vocabulary, end_id, capacity).write.parquet(
        target
    )


_JOBS = (
    index_trigrams,
    find_secrets,
    redact_secrets,
    archive_pages,
    read_archives,
    train_toxicity,
    drop_toxic,
    drop_near_duplicates,
    drop_contaminated,
    group_embeddings,
    store_tokens,
    shard,
    format_chats,
    pack,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searchlens.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", metavar="INPUT")
        subparser.add_argument("target", metavar="OUTPUT", help="a new folder")
        for name, param in inspect.signature(job).parameters.items():
            if param.kind is param.KEYWORD_ONLY:
                optional_kwargs = {
                    "default": param.default,
                    "help": "default: %(default)r",
                }
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", type=param.annotation, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args.pop("job")(get_session("searchlens-llm"), **args)
