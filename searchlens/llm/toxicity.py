"""A toxicity classifier based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

A word's subwords are its character n-grams plus the word itself. Subword embeddings are summed per word, averaged
over the text and passed to a linear softmax layer. The embeddings and the layer are trained jointly in NumPy. An
unseen misspelling shares most of its n-grams with the intended word, so it gets a similar embedding.

Toxic words make up only a small fraction of a toxic text. To learn them from few labels, only subwords whose frequency
differs significantly between the classes get an embedding, and their updates are scaled by that feature score. All
other subwords contribute zero. The average is smoothed with zero vectors so that a single spurious n-gram cannot
cause a very short text to be classified as toxic.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.hashing import GOLDEN_GAMMA, mix64
from searchlens.llm.ids import unused_column_name
from searchlens.llm.ragged import Ragged, lengths_to_offsets, find_run_offsets
from searchlens.llm.tasks import map_text_blocks, ship_library, split_text_blocks
from searchlens.llm.words import extract_alphanumeric_words
from searchlens.operators.joins import force_repartition
from searchlens.operators.ranking import top_n_rows
from searchlens.sources import files
from searchlens.sources.scratch import materialize

_GRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 22
_STANDARD_ERRORS = 2.5
_NEUTRAL_WORDS = 32
_MODEL_FILE = "toxicity.npz"


@dataclass(frozen=True)
class Training:
    """Training hyperparameters and sampling limits.

    ``max_examples`` caps the number of labelled documents used for training, with at most half that number per class.
    Documents are sampled by ID hash and are not truncated. Only their bag-of-subwords features, limited to
    ``max_subwords`` subwords, are collected to the Spark driver.
    """

    max_examples: int = 10_000
    max_subwords: int = 4_000
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class _Subwords:
    """Texts as lists of word IDs, plus the word ID (``words``) and hash bucket (``buckets``) of each subword."""

    texts: Ragged
    words: np.ndarray
    buckets: np.ndarray
    word_count: int


def _extract_subwords(texts: pa.Array) -> _Subwords:
    words = extract_alphanumeric_words(texts)
    word_hashes = pa.array(words.hashes().values).dictionary_encode()
    word_ids = word_hashes.indices.to_numpy()
    vocab_size = len(word_hashes.dictionary)
    occurrence_index = np.zeros(vocab_size, np.int64)
    occurrence_index[word_ids] = np.arange(len(word_ids))

    word_bytes = Ragged.ranges(
        words.starts[occurrence_index], words.lengths[occurrence_index]
    ).look_up(words.data)
    joined_words = (
        np.insert(word_bytes.values, word_bytes.offsets, ord(" ")).tobytes().decode()
    )
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1

    parent_word_ids = [np.arange(vocab_size, dtype=np.int32)]
    subword_hashes = [word_hashes.dictionary.to_numpy()]
    rolling_hashes = mix64(code_points)
    for length in range(2, _GRAM_LENGTHS.stop):
        rolling_hashes = (
            rolling_hashes[:-1] ^ code_points[length - 1 :]
        ) * GOLDEN_GAMMA
        if length in _GRAM_LENGTHS:
            start_word_ids = char_word_ids[: len(rolling_hashes)]
            within_word = (
                start_word_ids
                == char_word_ids[length - 2 : length - 2 + len(rolling_hashes)]
            )
            parent_word_ids.append(start_word_ids[within_word])
            subword_hashes.append(rolling_hashes[within_word])
    buckets = np.concatenate(
        [(hashes >> (64 - _BUCKET_BITS)).astype(np.int32) for hashes in subword_hashes]
    )
    return _Subwords(
        Ragged(word_ids, words.offsets),
        np.concatenate(parent_word_ids),
        buckets,
        vocab_size,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    ``vectors`` holds one embedding per subword bucket in ``buckets``. ``weights`` and ``bias`` form the softmax layer.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(
            **np.load(
                io.BytesIO(files.read_file(spark, files.join(directory, _MODEL_FILE)))
            )
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model for scoring unlabelled corpora. An existing model is not overwritten."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        files.create_file(spark, directory, _MODEL_FILE, buffer.getvalue())

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The output layer is linear, so it is applied before averaging."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        subwords = _extract_subwords(texts)
        word_margins = np.bincount(
            subwords.words, margins[subwords.buckets], subwords.word_count
        )
        mean_margins = subwords.texts.look_up(word_margins).sums() / (
            subwords.texts.lengths + _NEUTRAL_WORDS
        )
        return _softmax(
            np.stack([np.zeros_like(mean_margins), mean_margins], axis=1) + self.bias
        )[:, 1]


def _count_subwords(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count subwords per class over the distinct words of each text. Bucket -1 holds the total word count."""
    subwords = _extract_subwords(block["text"])
    distinct_words = subwords.texts.distinct()
    is_toxic = block["toxic"].to_numpy()[distinct_words.owners] == 1
    totals = []
    for word_ids in (distinct_words.values[~is_toxic], distinct_words.values[is_toxic]):
        doc_frequencies = np.bincount(word_ids, minlength=subwords.word_count)
        totals.append(
            np.append(
                len(word_ids),
                np.bincount(subwords.buckets, doc_frequencies[subwords.words]),
            )
        )
    nonzero = np.flatnonzero(totals[0] + totals[1])
    return pa.record_batch(
        {
            "bucket": nonzero - 1,
            "clean": totals[0][nonzero] * 1.0,
            "toxic": totals[1][nonzero] * 1.0,
        }
    )


def _select_discriminative_subwords(
    examples_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets and their feature scores: the absolute log ratio between classes minus an error margin."""
    counts_df = map_text_blocks(
        examples_df, _count_subwords, "bucket long, clean double, toxic double"
    )
    counts_df = materialize(
        counts_df.groupBy("bucket")
        .sum("clean", "toxic")
        .toDF("bucket", "clean", "toxic"),
        "subwords",
    )
    word_totals = counts_df.filter("bucket = -1").first()
    if not (word_totals and word_totals.clean and word_totals.toxic):
        return np.zeros(0, np.int64), np.zeros(0)
    expected_ratio = word_totals.toxic / word_totals.clean
    clean = F.col("clean") + max(1, 1 / expected_ratio)
    toxic = F.col("toxic") + max(1, expected_ratio)
    feature_score = F.abs(
        F.log(toxic / clean / expected_ratio)
    ) - _STANDARD_ERRORS * F.sqrt(1 / clean + 1 / toxic)
    significant_df = counts_df.select("bucket", feature_score.alias("evidence")).filter(
        "evidence > 0"
    )
    top_features = (
        significant_df.orderBy(F.desc("evidence"), "bucket").limit(limit).toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["evidence"].to_numpy()


def _build_subword_bags(block: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Build sparse features for each text: subword indices into ``buckets`` and length-normalized frequencies."""
    subwords = _extract_subwords(block["text"])
    bucket_to_feature = np.zeros(1 << _BUCKET_BITS, np.int32)
    bucket_to_feature[buckets] = np.arange(1, len(buckets) + 1)
    selected = np.flatnonzero(bucket_to_feature[subwords.buckets])
    selected = selected[np.argsort(subwords.words[selected], kind="stable")]
    word_offsets = lengths_to_offsets(
        np.bincount(subwords.words[selected], minlength=subwords.word_count)
    )
    occurrences = subwords.texts.expand(
        Ragged(bucket_to_feature[subwords.buckets[selected]] - 1, word_offsets)
    )
    packed_keys = np.sort(occurrences.owners << 32 | occurrences.values)
    run_offsets = find_run_offsets(packed_keys)
    row_indices = packed_keys[run_offsets[:-1]] >> 32
    feature_indices = packed_keys[run_offsets[:-1]].astype(np.int32)
    offsets = np.searchsorted(row_indices, np.arange(block.num_rows + 1))
    frequencies = (
        np.diff(run_offsets) / (subwords.texts.lengths[row_indices] + _NEUTRAL_WORDS)
    ).astype(np.float32)
    bags = {
        "subwords": Ragged(feature_indices, offsets).to_lists(),
        "shares": Ragged(frequencies, offsets).to_lists(),
    }
    return pa.record_batch({"doc_id": block["doc_id"], "toxic": block["toxic"]} | bags)


def _optimize_with_adam(
    bags: pa.Table,
    class_weights: np.ndarray,
    feature_scores: np.ndarray,
    config: Training,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit the embeddings, weights and bias by minimizing cross-entropy with full-batch Adam."""
    subwords = Ragged.from_lists(bags["subwords"].combine_chunks())
    row_indices = subwords.owners
    labels = bags["toxic"].to_numpy()
    inputs = (
        Ragged.from_lists(bags["shares"].combine_chunks()).values
        * feature_scores[subwords.values]
    )
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(feature_scores), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.zeros(2)
    moments = [
        np.zeros((2, *parameter.shape)) for parameter in (embeddings, weights, bias)
    ]
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, config.steps + 1):
        margins = Ragged(
            inputs * (embeddings @ weights @ class_signs)[subwords.values],
            subwords.offsets,
        ).sums()
        probabilities = _softmax(
            np.stack([np.zeros_like(margins), margins], axis=1) + bias
        )[:, 1]
        errors = (probabilities - labels) * class_weights[labels]
        subword_logit_grads = np.outer(
            np.bincount(
                subwords.values, inputs * errors[row_indices], len(feature_scores)
            ),
            class_signs,
        )
        gradients = (
            subword_logit_grads @ weights.T + config.decay * embeddings,
            embeddings.T @ subword_logit_grads + config.decay * weights,
            errors.sum() * class_signs,
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            (embeddings, weights, bias), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                config.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
    return embeddings * feature_scores[:, None], weights, bias


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Other labels and null IDs are ignored. Conflicting labels resolve to toxic, and duplicate IDs use the
    lexicographically greatest text. With no training examples, the model classifies everything as non-toxic.
    """
    valid_labels_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    valid_labels_df = materialize(
        valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = dict(valid_labels_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        bias = np.array([0.0, 20.0 if 1 in class_counts else -20.0])
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2)), bias
        )

    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    max_per_class = max(config.max_examples // 2, 1)
    clean_df, toxic_df = (
        valid_labels_df.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_per_class)
        for label in (0, 1)
    )
    examples_df = docs_df.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    examples_df = top_n_rows(
        force_repartition(examples_df, "doc_id"), [F.desc("text")], 1, ["doc_id"]
    )
    examples_df = materialize(
        examples_df.select(F.col("doc_id").cast("long"), "toxic", "text"), "examples"
    )
    buckets, feature_scores = _select_discriminative_subwords(
        examples_df, config.max_subwords
    )
    schema = "doc_id long, toxic int, subwords array<int>, shares array<float>"
    bags = (
        map_text_blocks(
            examples_df, lambda block: _build_subword_bags(block, buckets), schema
        )
        .toArrow()
        .sort_by("doc_id")
    )
    class_priors = np.array([class_counts[0], class_counts[1]]) / sum(
        class_counts.values()
    )
    class_weights = class_priors / np.bincount(bags["toxic"].to_numpy())
    return ToxicityModel(
        buckets, *_optimize_with_adam(bags, class_weights, feature_scores, config)
    )


def _build_score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            model.predict(block["text"])
            for block in split_text_blocks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every reference to its result.
    return toxicity.asNondeterministic()("text")


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each row's toxicity probability as ``output_col``, replacing any existing column with that name.

    The score depends only on the text. Null text and text without words are scored using the bias alone.
    """
    ship_library(docs_df.sparkSession)
    return docs_df.withColumn(output_col, _build_score_column(model))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all input columns."""
    score_col = unused_column_name(docs_df, "score")
    return (
        score_toxicity(docs_df, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
