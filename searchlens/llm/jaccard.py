"""An exact self-join on the Jaccard similarity of word shingles, based on Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Documents are
joined on prefix shingles. Length, positional and suffix filters prune most pairs inside the join, and each remaining
pair is verified once. Most documents are pruned before the join because their prefix shingles occur nowhere else.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle counts as a single
shingle. A null or blank text has no shingles and matches nothing, not even its exact duplicates. Shingles are
compared by 64-bit hashes. Null and duplicate ids are resolved by ``deduplicate_by_id``.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import find_component_roots, with_component
from searchlens.llm.ids import (
    drop_ids,
    keep_ids,
    find_exact_duplicates,
    deduplicate_by_id,
)
from searchlens.llm.ragged import Ragged
from searchlens.llm.rarity import count_unique_shingles
from searchlens.llm.tasks import Batches, map_batches, map_text_blocks
from searchlens.llm.words import split_on_whitespace
from searchlens.operators.joins import look_up
from searchlens.sources.scratch import (
    materialize,
    new_scratch_table_path,
    write_with_metrics,
)

_SUFFIX_COLUMNS = [f"suffix_{word}" for word in range(8)]
_POSTING_COLUMNS = ["doc_id", "size", "place", *_SUFFIX_COLUMNS]
_LANE_POSTINGS = 1_024
_DOCS_PER_STEP = 256


@dataclass(frozen=True)
class _Index:
    """Prefix index. ``sizes`` covers all distinct texts, ``sets`` and ``postings`` those sharing a prefix shingle."""

    copies: DataFrame
    sizes: DataFrame
    sets: DataFrame
    postings: DataFrame


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``size`` and its ``shared`` shingles sorted by ascending document frequency.

    Shingles unique to a document are omitted, but implicitly come first in this order.
    """

    def build_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = split_on_whitespace(batch["text"]).shingles(shingle_words).distinct()
        signed_hashes = Ragged(sets.values.view(np.int64), sets.offsets).to_lists()
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sets.lengths, "shingles": signed_hashes}
        )

    sets = map_text_blocks(
        texts, build_shingle_sets, "doc_id long, size long, shingles array<long>"
    )
    occurrences = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    return (
        look_up(occurrences, frequencies, "shingle")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .filter(
            _meets_threshold(
                F.size("shared").cast("long"),
                F.col("size") + F.size("shared"),
                threshold,
            )
        )
    )


def _build_prefix_postings(sets: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Build one posting per shared prefix shingle, with its position (``place``) and a sketch of the suffix from there.

    The sketch hashes shingles into 512 buckets and stores one bit per bucket: the parity of its count in the suffix.
    """
    shared = Ragged.from_lists(sets["shared"])
    sizes = sets["size"].to_numpy()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefixes = Ragged.ranges(shared.offsets[:-1], shared.lengths - min_overlap + 1)
    docs, starts = prefixes.owners, prefixes.values
    ends = shared.offsets[docs + 1]
    columns = {
        "shingle": shared.values[starts],
        "doc_id": sets["doc_id"].to_numpy()[docs],
        "size": sizes[docs],
        "place": sizes[docs] - (ends - starts),
    }
    word_indices = (shared.values >> 6) % len(_SUFFIX_COLUMNS)
    bits = np.int64(1) << (shared.values & 63)
    for word_index, name in enumerate(_SUFFIX_COLUMNS):
        parity = np.append(
            0, np.bitwise_xor.accumulate(np.where(word_indices == word_index, bits, 0))
        )
        columns[name] = parity[starts] ^ parity[ends]
    return pa.record_batch(columns)


def _build_index(docs: DataFrame, shingle_words: int, threshold: Fraction) -> _Index:
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    digest = F.when(
        F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.sha2("text", 256))
    )
    digests, metrics = write_with_metrics(
        texts.select(
            "doc_id", digest.alias("digest"), F.octet_length("text").alias("bytes")
        ),
        new_scratch_table_path(docs.sparkSession, "digests"),
        text_bytes=F.sum("bytes"),
    )
    duplicates = materialize(find_exact_duplicates(digests, "doc_id"), "copies")
    counts = count_unique_shingles(
        drop_ids(texts, duplicates), shingle_words, metrics["text_bytes"] or 0
    )
    counts = materialize(counts, "rarity")
    size = F.col("n_shingles")
    num_shared = F.col("n_shingles") - F.col("n_unique")
    candidates = keep_ids(
        texts,
        counts.filter(
            (size > 0) & _meets_threshold(num_shared, size + num_shared, threshold)
        ),
    )
    sets = materialize(
        _sort_shingles_by_frequency(candidates, shingle_words, threshold), "sets"
    )

    def generate_postings(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCS_PER_STEP):
                yield _build_prefix_postings(
                    batch.slice(start, _DOCS_PER_STEP), threshold
                )

    postings = map_batches(
        sets,
        generate_postings,
        ", ".join(f"{name} long" for name in ["shingle", *_POSTING_COLUMNS]),
    )
    return _Index(
        duplicates, counts.drop("n_unique"), sets, materialize(postings, "postings")
    )


def _is_candidate_pair(left: Column, right: Column, threshold: Fraction) -> Column:
    """Apply the length, positional and suffix filters, assuming this is the first shingle the documents share."""
    total_size = left["size"] + right["size"]
    length_bound = F.least(left["size"], right["size"])
    position_bound = F.least(
        left["size"] - left["place"], right["size"] - right["place"]
    )
    # Each differing sketch bit implies a shingle that is in only one of the two suffixes.
    unmatched = (
        left["place"]
        + right["place"]
        + sum(
            F.bit_count(left[name].bitwiseXOR(right[name])) for name in _SUFFIX_COLUMNS
        )
    )
    suffix_bound = F.shiftright(total_size - unmatched, 1)
    length_ok, position_ok, suffix_ok = (
        _meets_threshold(bound, total_size, threshold)
        for bound in (length_bound, position_bound, suffix_bound)
    )
    return length_ok & position_ok & suffix_ok


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ids = F.col("one.doc_id"), F.col("other.doc_id")
    return (
        pairs.select(F.least(*ids).alias("low"), F.greatest(*ids).alias("high"))
        .filter("low < high")
        .distinct()
    )


def _find_hub_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs between each posting and up to two hub postings for its shingle.

    One hub has the shingle at the lowest relative position. The other is chosen arbitrarily by hash.
    """
    posting = F.struct(*_POSTING_COLUMNS)
    earliest = F.min_by(posting, F.struct(F.col("place") / F.col("size"), "doc_id"))
    hubs = postings.groupBy("shingle").agg(
        F.array_distinct(F.array(earliest, F.min_by(posting, F.xxhash64("doc_id"))))
    )
    pairs = look_up(
        postings.select("shingle", posting.alias("one")),
        hubs.toDF("shingle", "hubs"),
        "shingle",
    )
    pairs = pairs.select("one", F.explode("hubs").alias("other"))
    return _distinct_pairs(
        pairs.filter(_is_candidate_pair(F.col("one"), F.col("other"), threshold))
    )


def _find_cross_component_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all candidate pairs of documents with different ``component_id``.

    Postings in a shingle's largest component are never joined with each other. Frequent shingles are salted (``lane``)
    to reduce skew.
    """
    shingle_stats = (
        postings.groupBy("shingle", "component_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component_id")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter(F.col("largest.count") < F.col("total"))
        .select(
            "shingle",
            F.col("largest.component_id"),
            F.ceil(F.col("total") / _LANE_POSTINGS),
        )
        .toDF("shingle", "largest", "lanes")
    )
    candidates = materialize(look_up(postings, shingle_stats, "shingle"), "contested")
    is_minor = F.col("component_id") != F.col("largest")
    posting = F.struct(*_POSTING_COLUMNS, "component_id", is_minor.alias("is_minor"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated = candidates.filter(is_minor).select(
        "shingle", all_salts.alias("lane"), posting.alias("one")
    )
    salted = candidates.select(
        "shingle",
        F.pmod(F.xxhash64("doc_id"), "lanes").alias("lane"),
        posting.alias("other"),
    )
    left, right = F.col("one"), F.col("other")
    is_canonical = ~right["is_minor"] | (left["component_id"] < right["component_id"])
    return _distinct_pairs(
        replicated.join(salted, ["shingle", "lane"]).filter(
            is_canonical & _is_candidate_pair(left, right, threshold)
        )
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("low", "high"):
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_shared"), side)
    overlap = F.size(F.array_intersect("low_shared", "high_shared")).cast("long")
    total_size = F.col("low_size") + F.col("high_size")
    similar_pairs = pairs.filter(_meets_threshold(overlap, total_size, threshold))
    return similar_pairs.select(
        "low", "high", (overlap / (total_size - overlap)).alias("jaccard")
    )


def jaccard_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``low``, ``high`` and ``jaccard``, using each text's smallest id.

    Exact duplicates of a text are paired with that id only. The output is quadratic in the size of a near-duplicate
    cluster, so prefer ``jaccard_components`` when only the clusters are needed.
    """
    ratio = _to_fraction(threshold)
    index = _build_index(docs, shingle_words, ratio)
    pairs = _find_cross_component_pairs(
        index.postings.withColumn("component_id", F.col("doc_id")), ratio
    )
    return _verify(pairs, index.sets, ratio).union(
        index.copies.select("original", "doc_id", F.lit(1.0))
    )


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The first pass compares each document with a few hubs, which connects large near-duplicate clusters in linear time.
    The second pass verifies all candidate pairs that are not yet connected, so the components are exact.
    """
    ratio = _to_fraction(threshold)
    index = _build_index(docs, shingle_words, ratio)
    hub_pairs = materialize(_find_hub_pairs(index.postings, ratio), "pairs")
    roots = find_component_roots(
        _verify(hub_pairs, index.sets, ratio).select("low", "high"), "doc_id"
    )

    remaining_pairs = _find_cross_component_pairs(
        with_component(index.postings, roots, "doc_id"), ratio
    )
    remaining_pairs = materialize(
        remaining_pairs.join(hub_pairs, ["low", "high"], "left_anti"), "pairs"
    )
    if not remaining_pairs.isEmpty():
        sets = keep_ids(
            index.sets,
            remaining_pairs.select(F.explode(F.array("low", "high")).alias("doc_id")),
        )
        roots = find_component_roots(
            _verify(remaining_pairs, sets, ratio).select("low", "high").union(roots),
            "doc_id",
        )

    originals = with_component(index.sizes, roots, "doc_id")
    duplicates = look_up(
        index.copies, originals.withColumnRenamed("doc_id", "original"), "original"
    )
    return originals.unionByName(duplicates.drop("original"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, shingle_words, threshold)
    return drop_ids(docs, components.filter(F.col("doc_id") != F.col("component_id")))
