"""Clean and pack raw documents into training sequences: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

The stages run in order: toxicity filtering, near-duplicate removal, benchmark decontamination, secret redaction, and
tokenisation with packing. Each stage is checkpointed to shared storage, so losing an executor recomputes at most the
current stage. The command keeps these checkpoints, resumes from the latest one when rerun, and finally writes the
padded ``sequences``.

All stages but the last preserve the input schema. A null or empty text passes through them and is packed as just the
end token. The second stage deduplicates by id and drops rows with a null id. An empty corpus gives an empty result.
"""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import decontamination, jaccard, packing, secrets, toxicity
from searchlens.llm.ids import unused_column_name
from searchlens.llm.queries import checksummed_pieces, is_held_out, read_table
from searchlens.llm.tokens import Vocabulary
from searchlens.reporting import log
from searchlens.session import get_session
from searchlens.sources import files
from searchlens.sources.scratch import create_scratch_folder

_CORPUS_MARKER = "_corpus"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. 20% of the labels are held out for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id in each cluster."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust ``n_chars``, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return secrets.redact_secrets(docs)
    original_length_col = unused_column_name(docs, "length_before")
    redacted = secrets.redact_secrets(
        docs.withColumn(original_length_col, F.length("text"))
    )
    length_delta = F.zeroifnull(F.length("text") - F.col(original_length_col))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its assigned sequence and its offset in that sequence."""
    return checksummed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def _register_corpus_folder(spark: SparkSession, folder: str, corpus: str) -> None:
    """Write a corpus marker file to an empty folder. Raise if a non-empty folder has no matching marker."""
    corpus_path = files.qualify_path(spark, corpus).encode()
    existing_names = files.list_names(spark, folder)
    if not existing_names:
        files.create_file(spark, folder, _CORPUS_MARKER, corpus_path)
    elif (
        _CORPUS_MARKER not in existing_names
        or files.read_file(spark, files.join(folder, _CORPUS_MARKER)) != corpus_path
    ):
        raise FileExistsError(
            f"{folder} holds something other than the stages of {corpus}."
        )


def _read_or_compute_table(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, computing it first if it is missing. Writes go to a staging path that is renamed on success."""
    path = files.join(folder, name)
    if not files.exists(spark, path):
        staging_path = files.join(folder, f"draft-{name}-{uuid.uuid4().hex}")
        compute().write.parquet(staging_path)
        files.move(spark, staging_path, path)
    df = spark.read.parquet(path)
    log.info("%s: %d rows in %s", name, df.count(), path)
    return df


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``.

    Each stage is checkpointed under its name in ``output``, by default a scratch folder. Completed stages are
    skipped, so use a new ``output`` if the corpus has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or create_scratch_folder(spark, "pipeline")
    _register_corpus_folder(spark, output, sf_dir)
    for name, stage in STAGES:
        docs = _read_or_compute_table(
            spark, output, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then assemble the packed pieces into sequences."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder, or that of an interrupted run")
    args = parser.parse_args(argv)
    spark = get_session("corpus-pipeline")
    pieces = run(spark, args.corpus, args.output)
    compute_sequences = partial(
        packing.build_sequences, pieces, Vocabulary.load("byte_bpe_50k.json"), pad_id=0
    )
    _read_or_compute_table(spark, args.output, "sequences", compute_sequences)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    main()
