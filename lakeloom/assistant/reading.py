"""Parse questions into structured requests by joining their tokens to a glossary.

No language model or grammar is used. A question is accepted only if every token is recognized and is
otherwise refused with a reason, so an answer never reports something that was not asked for.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    exists,
    get,
    lag,
    lead,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakeloom.assistant import vocabulary
from lakeloom.assistant.vocabulary import (
    CUSTOMER_GRAIN_MEASURES,
    TABLE_DIMENSIONS,
    PhraseKind,
    get_queryable_measures,
)
from lakeloom.medallion.gold import CUSTOMER_360, CUSTOMER_DIMENSIONS, SALES_SUMMARY
from lakeloom.metrics.measures import MEASURES
from lakeloom.operators.combine import union_all
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.sources import TableSource
from lakeloom.sources.scratch import materialize

# The dimensions used for grand-total questions and customer-level questions.
OVERALL = "all"
CUSTOMER = "customer_id"


def normalize_text(text: Column) -> Column:
    """Normalize text for matching against questions: lowercase tokens joined by single spaces."""
    return array_join(_tokenize(text), " ")


def format_filter(column: Column, value: Column) -> Column:
    """One filter as answers name it, such as ``country = kestria``."""
    return concat(column, lit(" = "), value)


def build_glossary(gold: TableSource) -> DataFrame:
    """Build a lookup table of every supported ``phrase`` from the static vocabulary and Gold dimension values.

    Values such as countries and segments are shared by all users. Names, ids, owners and tiers are excluded.
    """
    summary = gold.read(SALES_SUMMARY)
    combined_df = union_all(
        [summary, gold.read(CUSTOMER_360).select(*CUSTOMER_DIMENSIONS)]
    )
    labels = (
        combined_df.unpivot([], list(vocabulary.VALUE_COLUMNS), "meaning", "label")
        .dropna()
        .distinct()
    )
    text = normalize_text(col("label"))
    dynamic_df = labels.select(
        text.alias("phrase"),
        lit(PhraseKind.FILTER).alias("kind"),
        "meaning",
        text.alias("value"),
    )

    filters = vocabulary.filters(
        latest_year=summary.agg(F.max("sales_year")).first()[0]
    )
    rows = [
        (phrase, kind.value, meaning, None)
        for phrase, kind, meaning in vocabulary.iter_vocabulary_entries()
    ]
    rows += [
        (phrase, PhraseKind.FILTER.value, column, value)
        for phrase, column, value in filters
    ]
    static_df = summary.sparkSession.createDataFrame(
        rows, "phrase string, kind string, meaning string, value string"
    )
    return materialize(static_df.coalesce(1).unionByName(dynamic_df))


def parse_questions(questions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Parse each distinct ``question`` into a request, using the output of :func:`build_glossary`.

    A request has ``measures``, one ``dimension``, ``filters`` on ``filter_columns``, and a ``refusal`` that is
    null if it can be answered. A ranking keyword sets the sort measure (``rank_by``), the sort direction
    (``descending``), and an optional row limit (``top``), where null means no limit.
    """
    distinct_df = questions.select("question").distinct()
    requests = _collect_parts(
        _disambiguate_numbers(_find_longest_matches(distinct_df, glossary))
    )
    implicit_limit = when((size("orders") > 0) & col("singular"), 1)
    top_n = when(size("counts") > 0, get("counts", 0).try_cast("bigint")).otherwise(
        implicit_limit
    )
    return _resolve_measures(requests).select(
        "question",
        "measures",
        coalesce(get("dimensions", 0), lit(OVERALL)).alias("dimension"),
        "filter_columns",
        array_join("filter_terms", ", ").alias("filters"),
        "rank_by",
        (~array_contains("orders", "ascending")).alias("descending"),
        top_n.alias("top"),
        _refusal_reason().alias("refusal"),
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens. Math symbols are kept as they affect meaning, and "1,000" is one token."""
    cleaned_text = regexp_replace(lower(text), r"(?<=\d),(?=\d{3}\b)", "")
    return regexp_extract_all(cleaned_text, lit(r"[\p{L}\p{M}\p{N}]+|[%/\p{Sm}]"), 0)


def _find_longest_matches(questions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Match glossary phrases in each question, dropping matches contained in a longer one."""
    phrases = glossary.withColumn("phrase", split("phrase", " "))
    tokenized_df = questions.withColumn("words", _tokenize(col("question")))
    tokens = tokenized_df.select("*", posexplode_outer("words").alias("start", "word"))
    phrase, word = col("phrase"), col("word")
    join_condition = (word == phrase[0]) & (
        F.slice("words", col("start") + 1, size(phrase)) == phrase
    )
    is_year = word.rlike(r"\A(19|20)\d\d\z")
    is_count = word.rlike(r"\A[1-9]\d*\z")
    fallback_kind = (
        when(is_year, PhraseKind.FILTER)
        .when(is_count, PhraseKind.COUNT)
        .otherwise(PhraseKind.UNKNOWN)
    )
    matches = tokens.join(broadcast_if_small(phrases), join_condition, "left").select(
        "question",
        "start",
        "word",
        (col("start") + when(phrase.isNull(), 1).otherwise(size(phrase))).alias("stop"),
        coalesce("kind", fallback_kind).alias("kind"),
        coalesce("meaning", when(is_year, "sales_year").otherwise(word)).alias(
            "meaning"
        ),
        coalesce("value", word).alias("value"),
    )
    # Sort filters last so that a vocabulary term takes precedence over a dimension value with the same spelling.
    is_filter = col("kind") == PhraseKind.FILTER
    window = Window.partitionBy("question").orderBy(
        "start", desc("stop"), is_filter, "meaning"
    )
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return matches.withColumn("covered", prev_max_stop).filter(
        "covered IS NULL OR stop > covered"
    )


def _disambiguate_numbers(matches: DataFrame) -> DataFrame:
    """Classify numbers as counts or years based on the adjacent phrases.

    A number is a count if it is next to a ranking keyword or precedes a dimension, except in cases like
    "in 2025, top ...". Any other non-year number is marked ``STRAY_NUMBER``, as is the number in
    "customers with 2000 orders".
    """
    window = Window.partitionBy("question").orderBy("start")
    kind = col("kind")
    prev_word = lag("word", default="").over(window)
    prev_kind, next_kind = (offset_fn("kind").over(window) for offset_fn in (lag, lead))
    is_year = (
        (kind == PhraseKind.FILTER)
        & (col("meaning") == "sales_year")
        & (col("value") == col("word"))
    )
    is_explicit_year = is_year & prev_word.isin("in", "for", "of")
    is_count = (prev_kind == PhraseKind.ORDER) | next_kind.isin(
        PhraseKind.ORDER, PhraseKind.PLURAL, PhraseKind.SINGULAR
    ) & ~is_explicit_year
    resolved_kind = (
        when((kind != PhraseKind.COUNT) & ~is_year, kind)
        .when(prev_word.isin(*vocabulary.POSSESSION_WORDS), PhraseKind.STRAY_NUMBER)
        .when(is_count, PhraseKind.COUNT)
        .when(is_year, kind)
    )
    return matches.withColumn("kind", resolved_kind.otherwise(PhraseKind.STRAY_NUMBER))


def _collect_parts(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one row per question. Array sizes are bounded by the question's token count."""

    def collect_distinct(*kinds: PhraseKind, value: Column | None = None) -> Column:
        matched_value = when(
            col("kind").isin(*kinds), col("meaning") if value is None else value
        )
        return sort_array(collect_set(matched_value))

    def contains_any(*words: str) -> Column:
        return coalesce(bool_or(col("word").isin(*words)), lit(False))

    dimensions = collect_distinct(PhraseKind.SINGULAR, PhraseKind.PLURAL)
    is_listing = contains_any(*vocabulary.LISTING_WORDS) | bool_or(
        col("kind") == PhraseKind.ORDER
    )
    count_value = when(
        col("word").isin(*vocabulary.COUNT_WORDS), col("meaning")
    ).otherwise(col("word"))
    return matches.groupBy("question").agg(
        collect_distinct(PhraseKind.MEASURE, value=struct("start", "meaning")).alias(
            "mentions"
        ),
        collect_distinct(
            *set(PhraseKind) - {PhraseKind.MEASURE, PhraseKind.JOINER},
            value=col("start")
        ).alias("other_starts"),
        F.min(when(col("kind") == PhraseKind.ORDER, col("start"))).alias("order_start"),
        F.min(
            when(col("meaning").isin(*vocabulary.CONDITION_PHRASES), col("start"))
        ).alias("condition_start"),
        when(is_listing, dimensions)
        .otherwise(array_remove(dimensions, CUSTOMER))
        .alias("dimensions"),
        collect_distinct(PhraseKind.FILTER).alias("filter_columns"),
        collect_distinct(
            PhraseKind.FILTER, value=format_filter(col("meaning"), col("value"))
        ).alias("filter_terms"),
        collect_distinct(PhraseKind.ORDER).alias("orders"),
        collect_distinct(PhraseKind.COUNT, value=count_value).alias("counts"),
        collect_distinct(PhraseKind.UNKNOWN).alias("unknown_words"),
        bool_or(col("kind") == PhraseKind.SINGULAR).alias("singular"),
        bool_or(col("kind") == PhraseKind.SUMMARY).alias("summary"),
        bool_or(col("kind") == PhraseKind.STRAY_NUMBER).alias("stray_number"),
        contains_any(*vocabulary.POLARITY_WORDS).alias("judging"),
        contains_any(*vocabulary.GROUPING_WORDS).alias("distributing"),
    )


def _resolve_measures(requests: DataFrame) -> DataFrame:
    """Add ``measures``, ``rank_by`` and ``possible`` (the measures whose table has all requested columns)."""
    requested_cols = concat("dimensions", "filter_columns")
    table_supported = {
        table: size(array_except(requested_cols, lit(list(dims)))) == 0
        for table, dims in TABLE_DIMENSIONS.items()
    }
    available_measures = concat(
        *[
            when(is_supported, lit(get_queryable_measures(table))).otherwise(array())
            for table, is_supported in table_supported.items()
        ]
    )

    def resolve_for_grain(mention: Column) -> Column:
        name = mention["meaning"]
        is_customer_grain = ~table_supported[SALES_SUMMARY]
        return coalesce(
            *[
                when(is_customer_grain & (name == old), new)
                for old, new in CUSTOMER_GRAIN_MEASURES.items()
            ],
            name
        )

    explicit_measures = array_distinct(transform("mentions", resolve_for_grain))
    certified_measures = array_intersect(available_measures, lit(list(MEASURES)))
    measures = when(
        col("summary") & (size("mentions") == 0), certified_measures
    ).otherwise(explicit_measures)
    # Rank by the only measure or, if there are several, by the one that follows the ranking keyword.
    rank_candidates = F.filter(
        "mentions", lambda mention: mention["start"] > col("order_start")
    )
    rank_candidates = when(size(measures) == 1, measures).otherwise(
        array_distinct(transform(rank_candidates, resolve_for_grain))
    )
    rank_by = when(
        col("order_start").isNotNull() & (size(rank_candidates) == 1),
        rank_candidates[0],
    )
    return requests.withColumns(
        {"possible": available_measures, "measures": measures, "rank_by": rank_by}
    )


def _refusal_reason() -> Column:
    unknown_message = concat(
        lit("The certified model has nothing on: "),
        array_join("unknown_words", ", "),
        lit("."),
    )
    is_ambiguous_ranking = (size("orders") > size("dimensions")) | (
        size("counts") > size("orders")
    )
    first_pos = array_min("mentions.start")
    last_pos = array_max("mentions.start")
    combines_measures = (size("measures") > 1) & exists(
        "other_starts", lambda start: start.between(first_pos, last_pos)
    )
    is_ranked = size("orders") > 0
    # In "customers with orders and tickets", the second measure is also part of the condition.
    condition_end = when(
        col("order_start") > col("condition_start"), col("order_start")
    ).otherwise(last_pos)
    in_condition = exists(
        "mentions.start",
        lambda start: start.between(col("condition_start"), condition_end),
    )
    in_condition &= ~is_ranked | (size("measures") > 1)
    return (
        when(size("unknown_words") > 0, unknown_message)
        .when(size("measures") == 0, "The question names no certified measure.")
        .when(size("dimensions") > 1, "Ask for one breakdown at a time.")
        .when(
            size("filter_terms") > size("filter_columns"),
            "Name one value per column, or ask for a breakdown.",
        )
        .when(
            col("stray_number"),
            "A number can only be a year, or say what to rank, as in 'top 3 regions'.",
        )
        .when(
            is_ambiguous_ranking,
            "Say what to rank and from which end, as in 'top 3 regions'.",
        )
        .when(
            is_ranked & col("distributing"),
            "Groups can be ranked, but not what lies within each of them.",
        )
        .when(
            is_ranked & col("rank_by").isNull(),
            "Name the one measure to rank by after the ranking word.",
        )
        .when(
            col("judging") & col("rank_by").isin(*vocabulary.LOWER_IS_BETTER_MEASURES),
            "Say 'highest' or 'lowest'.",
        )
        .when(
            combines_measures & ~is_ranked | in_condition,
            "Measures cannot be combined or made conditions. List them with 'and'.",
        )
        .when(
            size(array_except("measures", "possible")) > 0,
            "That measure cannot be broken down that way.",
        )
    )
