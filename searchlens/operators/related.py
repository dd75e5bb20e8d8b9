"""Related queries: each keyword's top and rising lists, and the product research built on them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_term, words
from searchlens.operators.joins import join_null_safe, keep_latest_request
from searchlens.operators.signals import DEFAULT_THRESHOLDS, Thresholds, build_scorecard
from searchlens.schemas import SERIES_KEY

BREAKOUT_GROWTH_PCT = 5000

# Regular expressions for phrases that describe a product, keyed by attribute type.
ATTRIBUTE_PATTERNS = {
    "size": (
        r"(?:extra )?(?:small|large|long|wide)|mini|compact|medium|big|oversized|tall|slim|x+[sl]"
        r"|(?:plus|king|queen|travel|family) size|(?:set|pack) of \d+"
        r'|\d+(?:\.\d+)? ?(?:"|inch|cm|mm|ft|ml|l|oz|kg|lb|gb|tb|pack|piece|person)'
    ),
    "material": (
        r"(?:stainless )?steel|cast iron|alumini?um|copper|titanium|bamboo|wood(?:en)?|oak|rattan|glass|ceramic"
        r"|marble|cotton|wool|linen|silk|cashmere|denim|canvas|fleece|nylon|leather|suede|rubber|silicone|plastic"
    ),
    "use_case": r"for (?!sale\b|free\b|rent\b)(?:the |a |an )?\w+|indoor|outdoor|gift set",
    "colour": r"black|white|gr[ae]y|red|pink|orange|yellow|green|blue|navy|purple|brown|beige",
    "feature": (
        r"waterproof|cordless|wireless|rechargeable|foldable|portable|adjustable|insulated|lightweight|washable"
        r"|reusable|organic|electric"
    ),
}


def related_queries(related_lists: DataFrame) -> DataFrame:
    """Explode the top and rising lists into one row per entry, with its ``kind`` and 1-based position."""
    request_cols = ("request_id", "fetched_at", "geo", "keyword")
    lists_by_kind = F.create_map(
        F.lit("top"), "top_queries", F.lit("rising"), "rising_queries"
    )
    return (
        related_lists.select(
            *request_cols, F.explode(lists_by_kind).alias("kind", "entries")
        )
        .select(*request_cols, "kind", F.posexplode("entries").alias("index", "entry"))
        .select(
            *request_cols,
            "kind",
            (F.col("index") + 1).alias("pos"),
            "entry.query",
            "entry.value",
        )
    )


def _max_value_per_query(related_lists: DataFrame) -> DataFrame:
    """Return the maximum value per geo, kind, normalised keyword and normalised query."""
    return (
        related_queries(related_lists)
        .filter(F.col("query").isNotNull())
        .groupBy(
            normalize_term("keyword").alias("keyword"),
            "geo",
            "kind",
            normalize_term("query").alias("query"),
        )
        .agg(F.max("value").alias("value"))
    )


def get_latest_queries(related_lists: DataFrame) -> DataFrame:
    """Return the distinct related queries from the latest request for each keyword and geo."""
    return _max_value_per_query(
        keep_latest_request(
            related_lists.withColumn("keyword", normalize_term("keyword")), SERIES_KEY
        )
    )


def breakout_queries(
    related_lists: DataFrame, breakout_pct: int = BREAKOUT_GROWTH_PCT
) -> DataFrame:
    """Rank each keyword's latest queries, labelling rising ones with growth above ``breakout_pct`` as breakouts."""
    is_breakout = (F.col("kind") == "rising") & (F.col("value") > breakout_pct)
    return get_latest_queries(related_lists).withColumns(
        {
            "label": F.when(is_breakout, "breakout").otherwise(F.col("kind")),
            "rank": F.rank().over(
                Window.partitionBy(*SERIES_KEY, "kind").orderBy(F.desc("value"))
            ),
        }
    )


def validated_opportunities(
    related_lists: DataFrame,
    points: DataFrame,
    as_of: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    breakout_pct: int = BREAKOUT_GROWTH_PCT,
) -> DataFrame:
    """Validate each rising query against its own series, and shortlist those with steady or seasonal demand.

    Fast growth alone may be driven by news or a fad. A query whose series was never fetched stays ``unverified``.
    """
    candidates = _max_value_per_query(related_lists).filter(F.col("kind") == "rising")
    candidate_keys = candidates.select(
        F.col("query").alias("keyword"), "geo"
    ).distinct()
    scorecard = build_scorecard(
        join_null_safe(points, candidate_keys, SERIES_KEY, "left_semi"),
        as_of,
        thresholds,
    ).select(F.col("keyword").alias("query"), "geo", "verdict", "momentum")
    verdict = F.coalesce("verdict", F.lit("unverified"))
    return join_null_safe(candidates, scorecard, ["query", "geo"], "left").select(
        "geo",
        "keyword",
        "query",
        F.col("value").alias("growth_pct"),
        F.coalesce(F.col("value") > breakout_pct, F.lit(False)).alias("is_breakout"),
        verdict.alias("verdict"),
        verdict.isin("seasonal", "steady").alias("shortlisted"),
        "momentum",
    )


def _extract_modifiers(related_lists: DataFrame) -> DataFrame:
    """Return the latest top queries that mention the keyword's product, with non-keyword words as ``modifier``."""
    keyword_words = F.col("own_words")
    query_words = F.col("query_words")
    modifier_words = F.filter(
        query_words, lambda word: ~F.array_contains(keyword_words, word)
    )
    return (
        get_latest_queries(related_lists)
        .filter(F.col("kind") == "top")
        .withColumns({"own_words": words("keyword"), "query_words": words("query")})
        .filter(
            F.array_contains(query_words, F.try_element_at(keyword_words, F.lit(-1)))
        )
        .select(
            *SERIES_KEY,
            "query",
            "value",
            F.array_join(modifier_words, " ").alias("modifier"),
        )
    )


def _rank_attributes(mentions: DataFrame) -> DataFrame:
    scored = mentions.groupBy("keyword", "attribute_type", "attribute").agg(
        F.count("*").alias("mentions"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("score"),
    )
    type_window = Window.partitionBy("keyword", "attribute_type")
    return scored.withColumns(
        {
            "share": F.try_divide("score", F.sum("score").over(type_window)),
            "rank": F.rank().over(type_window.orderBy(F.desc("score"))),
        }
    )


def product_attributes(
    related_lists: DataFrame, patterns: Mapping[str, str] = ATTRIBUTE_PATTERNS
) -> DataFrame:
    """Extract product attributes such as size, material and use case from each keyword's latest top queries.

    A query counts if it mentions the product, assumed to be the keyword's last word. The keyword's own words are
    excluded, so "wool socks large" yields only "large". ``score`` sums the query values across all geos, and
    ``share`` and ``rank`` compare it with the keyword's other attributes of the same type.
    """
    match_structs = [
        F.struct(
            F.lit(attribute_type).alias("attribute_type"),
            F.regexp_extract_all(
                "modifier", F.lit(rf"(?U)(?<!\w)(?:{pattern})(?!\w)"), 0
            ).alias("phrases"),
        )
        for attribute_type, pattern in patterns.items()
    ]
    matches_by_type = _extract_modifiers(related_lists).select(
        "keyword", "value", F.inline(F.array(*match_structs))
    )
    return _rank_attributes(
        matches_by_type.withColumn("attribute", F.explode(F.array_distinct("phrases")))
    )


def _normalize_phrase(text_col: str) -> Column:
    """Split text into lower-case tokens without punctuation. Numbers keep their decimals and inch or percent sign."""
    return F.regexp_extract_all(
        F.lower(text_col), F.lit(r'(?U)\d+(?:[.,]\d+)*(?:["%]|\w*)|\w+'), 0
    )


def listed_attributes(related_lists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Like ``product_attributes``, but match phrases from a curated vocabulary (``attribute_type``, ``phrase``).

    Phrases match as whole words, ignoring case and punctuation, and phrases with no words match nothing. A match
    nested in a longer one is ignored, such as "steel" in "stainless steel". A phrase listed under two types counts
    for both. The phrase is the join key, so the vocabulary can be of any size.
    """
    attribute = F.array_join(_normalize_phrase("phrase"), " ").alias("attribute")
    phrases = vocabulary.select(
        normalize_term("attribute_type").alias("attribute_type"), attribute
    ).distinct()
    max_phrase_words = (
        vocabulary.agg(F.max(F.array_size(_normalize_phrase("phrase")))).first()[0] or 1
    )

    start = F.col("start")
    end = F.col("end")
    query_key = [*SERIES_KEY, "query"]
    query_window = Window.partitionBy(*query_key).orderBy("start")
    max_end, prev_max_end = (
        F.max(end).over(query_window.rangeBetween(Window.unboundedPreceding, bound))
        for bound in (0, -1)
    )
    return _rank_attributes(
        _extract_modifiers(related_lists)
        .withColumn("words", _normalize_phrase("modifier"))
        .select(
            *query_key, "value", "words", F.posexplode("words").alias("start", "word")
        )
        .withColumn(
            "end",
            F.explode(
                F.sequence(
                    start + 1, F.least(start + max_phrase_words, F.size("words"))
                )
            ),
        )
        .withColumn(
            "attribute", F.array_join(F.slice("words", start + 1, end - start), " ")
        )
        .join(phrases, "attribute")
        .withColumn(
            "is_outermost", (end == max_end) & (end > F.zeroifnull(prev_max_end))
        )
        .filter("is_outermost")
        .select(*query_key, "value", "attribute_type", "attribute")
        .distinct()
    )
