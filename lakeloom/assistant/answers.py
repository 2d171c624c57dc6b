"""Answer a table of questions in one batch, enforcing each user's permissions.

Gold is not queried per question or per user. It is pre-aggregated once for every requested breakdown and
every audience defined by the security rules, and questions are joined to those small aggregates. Customers
are likewise ranked once per audience.

An answer consists of *result sets*, each sorted by one measure. A question with a ranking keyword has one
result set containing all its measures; any other question has one per measure. A result set may include
every customer, so ranking it never runs in a single task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeloom.assistant import audiences
from lakeloom.assistant.audiences import (
    AUDIENCE_COLUMNS,
    VISIBILITY_COLUMNS,
    explode_by_audience,
)
from lakeloom.assistant.reading import (
    CUSTOMER,
    OVERALL,
    format_filter,
    build_glossary,
    normalize_text,
    parse_questions,
)
from lakeloom.assistant.vocabulary import (
    QUERYABLE_MEASURES,
    DERIVED_COLUMNS,
    get_queryable_measures,
)
from lakeloom.functions.text import partial_mask
from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.metrics.measures import subtotal_columns, get_base_aggregates
from lakeloom.operators.combine import union_all
from lakeloom.operators.joins import dimension_join, null_safe_join
from lakeloom.operators.ranking import RANK, rank_per_group, top_n_per_group
from lakeloom.security.owners import USER
from lakeloom.security.policy import MASKED_COLUMN
from lakeloom.sources import TableSource
from lakeloom.sources.scratch import materialize

_BREAKDOWN = ["dimension", "filters"]
_RANKING = [*_BREAKDOWN, "rank_by", "descending"]
# Result set metadata carried on each entry.
_RESULT_SET_COLUMNS = ["list_no", "rank_by", "measures", "descending", "top"]
_PAGE_SIZE = 100


def answer_questions(
    questions: DataFrame,
    gold: TableSource,
    role_members: DataFrame,
    owner_map: DataFrame,
) -> DataFrame:
    """Answer each distinct combination of ``user_principal_name``, ``question`` and optional ``question_id``.

    An answer has one row per ``measure`` and ``dimension_value``, numbered by ``rank_no``, and reports the
    ``filters`` applied. Rows are limited only if the question specifies a count. If no visible data matches,
    the answer has one row with a null ``dimension_value``. A refused question produces one row with the
    reason in ``refusal``.
    """
    key_cols = [
        column
        for column in ("question_id", USER, "question")
        if column in questions.columns
    ]
    distinct_df = (
        questions.select(*key_cols)
        .fillna("", "question")
        .distinct()
        .withColumn("asking_hash", xxhash64(*key_cols))
    )
    parsed_df = materialize(parse_questions(distinct_df, build_glossary(gold)))
    requests = dimension_join(
        distinct_df, parsed_df, "question", "inner", row_id="asking_hash"
    )
    requests = audiences.authorize_requests(requests, role_members, owner_map)

    result_sets = materialize(_build_result_sets(requests.filter("refusal IS NULL")))
    ranked_df = rank_per_group(
        _build_candidate_entries(result_sets, gold, owner_map),
        "list_no",
        _ranking_order(),
    )
    answered_df = _join_ranked_entries(
        result_sets,
        ranked_df.filter(_is_within_top_n()).drop(
            *_RESULT_SET_COLUMNS[1:], "rank_value"
        ),
    )
    measure_values = inline(arrays_zip("measures", "figures")).alias(
        "measure", "measure_value"
    )
    refused_df = requests.select(*key_cols, "refusal").dropna(subset="refusal")
    return union_all([answered_df.select("*", measure_values), refused_df]).select(
        *key_cols,
        "measure",
        *_BREAKDOWN,
        RANK,
        "dimension_value",
        MASKED_COLUMN,
        "measure_value",
        "refusal",
    )


def _build_result_sets(requests: DataFrame) -> DataFrame:
    ranking_requests = requests.filter("rank_by IS NOT NULL")
    per_measure_df = requests.filter("rank_by IS NULL").withColumn(
        "rank_by", explode("measures")
    )
    result_sets = ranking_requests.unionByName(
        per_measure_df.withColumn("measures", array("rank_by"))
    )
    return result_sets.withColumn("list_no", monotonically_increasing_id())


def _join_ranked_entries(result_sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Join result sets to their ranked entries by page to avoid skew. An empty result set produces one row."""
    paged_df = entries.withColumn("page", expr(f"({RANK} - 1) DIV {_PAGE_SIZE}"))
    pages = paged_df.filter(col(RANK) % _PAGE_SIZE == 1).select("list_no", "page")
    joined_df = result_sets.join(pages, "list_no", "left").join(
        paged_df, ["list_no", "page"], "left"
    )
    default_values = transform(
        "measures", lambda name: when(name == "customer_count", 0.0)
    )
    return joined_df.fillna(1, RANK).withColumn(
        "figures", coalesce("figures", default_values)
    )


def _build_candidate_entries(
    result_sets: DataFrame, gold: TableSource, owner_map: DataFrame
) -> DataFrame:
    """Return the candidate rows for each result set, with their ``rank_value`` and measure values (``figures``)."""
    # Safe to collect: query shapes hold column names, not data values, so the vocabulary bounds their number.
    by_shape = result_sets.groupBy(
        "dimension", "filter_columns", "rank_by", "descending"
    )
    shapes = by_shape.agg(_max_top_n()).collect()
    summary, profiles = (
        gold.read(table).withColumns(_derived_columns(table))
        for table in (SALES_SUMMARY, CUSTOMER_360)
    )
    profiles = audiences.with_visibility(profiles)
    is_grouped = col("dimension") != CUSTOMER
    per_audience_df = audiences.resolve_user_audiences(result_sets, owner_map)
    totals = [
        _aggregate_group_totals(
            result_sets.filter(is_grouped), summary, SALES_SUMMARY, shapes
        ),
        _aggregate_group_totals(
            per_audience_df.filter(is_grouped), profiles, CUSTOMER_360, shapes
        ),
    ]
    # Include a group only if it has data for the measure that sorts the result set.
    groups = (
        union_all(totals)
        .groupBy(*_RESULT_SET_COLUMNS, "dimension_value")
        .agg(
            bool_or("orders_list").alias("listed"),
            *[m.of_subtotals().alias(m.name) for m in QUERYABLE_MEASURES.values()],
        )
    )
    entries = [
        _to_entries(
            groups.filter("listed"), QUERYABLE_MEASURES, lit(None).cast("string")
        )
    ]
    if customer_shapes := [shape for shape in shapes if shape.dimension == CUSTOMER]:
        entries.append(
            _build_customer_entries(
                per_audience_df.filter(~is_grouped), profiles, customer_shapes
            )
        )
    return union_all(entries)


def _aggregate_group_totals(
    result_sets: DataFrame, rows: DataFrame, table: str, shapes: Sequence[Row]
) -> DataFrame:
    """Compute group subtotals for the result sets that use a measure from ``table``.

    Subtotals are computed per audience if the table has row-level security.
    """
    measure_names = get_queryable_measures(table)
    measures = [QUERYABLE_MEASURES[name] for name in measure_names]
    supported = {OVERALL, *rows.columns} - {CUSTOMER}
    requested = {
        (s.dimension, tuple(s.filter_columns))
        for s in shapes
        if {s.dimension, *s.filter_columns} <= supported
    }
    breakdowns = sorted({(OVERALL, ()), *requested})
    grain = {
        column
        for dimension, filter_cols in breakdowns
        for column in (dimension, *filter_cols)
    } - {OVERALL}
    if table == CUSTOMER_360:
        per_owner_df = rows.groupBy(*sorted(grain.union(VISIBILITY_COLUMNS))).agg(
            *subtotal_columns(measures)
        )
        subtotals = explode_by_audience(per_owner_df)
        join_key = _composite_join_key(_BREAKDOWN + AUDIENCE_COLUMNS)
    else:
        subtotals = rows.groupBy(*sorted(grain)).agg(*subtotal_columns(measures))
        join_key = _composite_join_key(_BREAKDOWN)

    exploded_df = subtotals.select(
        "*", inline(array([struct(_breakdown_columns(*pair)) for pair in breakdowns]))
    )
    agg_exprs = [
        agg.of_subtotals().alias(agg.name) for agg in get_base_aggregates(measures)
    ]
    group_totals = materialize(
        exploded_df.groupBy(join_key, "dimension_value").agg(*agg_exprs)
    )
    requests = result_sets.filter(arrays_overlap("measures", lit(measure_names)))
    requests = requests.select(
        *_RESULT_SET_COLUMNS,
        join_key,
        col("rank_by").isin(measure_names).alias("orders_list"),
    )
    return dimension_join(requests, group_totals, "match", "inner", row_id="list_no")


def _build_customer_entries(
    result_sets: DataFrame, profiles: DataFrame, shapes: Sequence[Row]
) -> DataFrame:
    """Return the candidate customers for each result set.

    A user's top N customers are a subset of the combined top N of each of their audiences. Customers are
    therefore ranked once per audience, and only those within a result set's limit are enriched with names
    and measure values and joined to it.
    """
    measure_exprs = {
        name: QUERYABLE_MEASURES[name].of_one_row().cast("double")
        for name in get_queryable_measures(CUSTOMER_360)
    }
    customers = profiles.withColumns(measure_exprs)

    def build_candidates(selected_shapes: Sequence[Row]) -> DataFrame:
        ranking_structs = [
            struct(
                *_breakdown_columns(CUSTOMER, shape.filter_columns),
                lit(shape.rank_by).alias("rank_by"),
                lit(shape.descending).alias("descending"),
                col(shape.rank_by).alias("rank_value"),
            )
            for shape in selected_shapes
        ]
        return customers.select(*VISIBILITY_COLUMNS, inline(array(ranking_structs)))

    # Spark can apply small top-N limits before the shuffle. Larger or unlimited result sets are ranked in full.
    threshold = int(
        result_sets.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    )
    small_shapes = [
        shape for shape in shapes if shape.top is not None and shape.top <= threshold
    ]
    candidate_dfs = (
        [build_candidates(large_shapes)]
        if (large_shapes := [shape for shape in shapes if shape not in small_shapes])
        else []
    )
    if small_shapes:
        candidate_dfs.append(
            top_n_per_group(
                build_candidates(small_shapes),
                _RANKING + VISIBILITY_COLUMNS,
                _ranking_order(),
                max(s.top for s in small_shapes),
            )
        )

    join_key = _composite_join_key(_RANKING + AUDIENCE_COLUMNS)
    requests = materialize(
        result_sets.select(*_RESULT_SET_COLUMNS, "names_masked", join_key)
    )
    candidates = explode_by_audience(union_all(candidate_dfs)).select(
        join_key, "descending", "rank_value", "dimension_value"
    )
    limits = requests.groupBy("match").agg(_max_top_n())
    matched_df = dimension_join(
        candidates, limits, "match", "inner", row_id="dimension_value"
    )
    top_n_df = (
        rank_per_group(matched_df, "match", _ranking_order())
        .filter(_is_within_top_n())
        .drop("descending", "top", "rank_value")
    )
    details = customers.select(
        col(CUSTOMER).cast("string").alias("dimension_value"),
        MASKED_COLUMN,
        *measure_exprs,
    )
    enriched_df = null_safe_join(top_n_df, details, ["dimension_value"])
    entries = dimension_join(
        enriched_df, requests, "match", "inner", row_id=RANK, probe=top_n_df
    ).filter(_is_within_top_n())
    display_name = when(col("names_masked"), partial_mask(MASKED_COLUMN)).otherwise(
        col(MASKED_COLUMN)
    )
    return _to_entries(entries, measure_exprs, display_name)


def _to_entries(
    rows: DataFrame, measures: Collection[str], customer_name: Column
) -> DataFrame:
    """Select the measure values each result set needs from rows with one column per measure."""

    def get_measure_value(measure_name: Column) -> Column:
        return coalesce(
            *[when(measure_name == name, col(name).cast("double")) for name in measures]
        )

    return rows.select(
        *_RESULT_SET_COLUMNS,
        "dimension_value",
        customer_name.alias(MASKED_COLUMN),
        get_measure_value(col("rank_by")).alias("rank_value"),
        transform("measures", get_measure_value).alias("figures"),
    )


def _derived_columns(table: str) -> dict[str, Column]:
    return {name: expr(sql_expr) for name, sql_expr in DERIVED_COLUMNS[table].items()}


def _breakdown_columns(dimension: str, filter_columns: Sequence[str]) -> list[Column]:
    """Return a Gold row's ``dimension``, ``filters`` and ``dimension_value`` columns for one query shape."""
    terms = [
        format_filter(lit(column), normalize_text(col(column).cast("string")))
        for column in filter_columns
    ]
    return [
        lit(dimension).alias("dimension"),
        # Render nulls as "null" instead of skipping them, so the row cannot match any filter.
        array_join(array(*terms), ", ", "null").alias("filters"),
        (lit(None) if dimension == OVERALL else col(dimension))
        .cast("string")
        .alias("dimension_value"),
    ]


def _composite_join_key(columns: Sequence[str]) -> Column:
    """Concatenate columns into the single key a salted join requires. The key is null if any column is null."""
    return concat(
        *[concat(col(column).cast("string"), lit("|")) for column in columns]
    ).alias("match")


def _max_top_n() -> Column:
    """Aggregate the largest ``top`` across result sets. Null means no limit, so it takes precedence."""
    return when(count("top") == count("*"), F.max("top")).alias("top")


def _is_within_top_n() -> Column:
    return col(RANK) <= coalesce("top", RANK)


def _ranking_order() -> list[Column]:
    sort_key = F.round("rank_value", 6) * when(col("descending"), -1).otherwise(1)
    return [sort_key.asc_nulls_last(), asc_nulls_last("dimension_value")]
