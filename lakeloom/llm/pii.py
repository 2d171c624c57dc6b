"""Detect and redact PII, including correlated terms that could re-identify it after redaction.

Regex patterns detect e-mail addresses, IPv4 addresses, card numbers and phone numbers. These matches and any
caller-supplied terms are the protected entities. Following C-sanitisation (Sánchez and Batet, 2016), a term ``t``
discloses an entity ``c`` if their pointwise mutual information (PMI) approaches the entity's information content:

    log(p(c, t) / (p(c) p(t))) >= -log p(c) / strictness

Probabilities are relative document frequencies. In a document containing the entity, a disclosing term is replaced
by its generalisation if that discloses none of the document's entities, and is redacted otherwise. Documents
without entities are unchanged. All logic is implemented as DataFrame expressions.

Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get the same result, null
``doc_id`` values are preserved, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    ln,
    lower,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import (
    document_id,
    skew_join,
    store,
    text_digest,
    row_struct,
    text_or_empty,
)
from lakeloom.llm.expressions import bind, regex_match_spans, matches, replace_spans
from lakeloom.llm.identifiers import (
    IDENTIFIERS,
    TERM_PATTERN,
    find_entity_spans,
    build_term_identifier,
)
from lakeloom.operators.joins import dimension_join, find_hot_keys, salted_join

REMOVED = "[REMOVED]"


def word_stem(term: Column) -> Column:
    """Generalise a term to its first two characters plus an asterisk. Requires no taxonomy."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configuration for protected entities and disclosure thresholds.

    With a ``strictness`` of 1, a term discloses an entity only if it never occurs without it; with 2, half of the
    entity's information content is enough. Raw counts are used if both co-occur in at least ``min_support`` distinct
    texts, or if the entity contains the term, such as a surname in an e-mail address. Otherwise counts are smoothed,
    as if the term occurred in ``min_support`` more documents independently of the entity. A word seen once is
    therefore not flagged in a small corpus, where most words are rare, but is in a large one. ``generalise`` maps a
    lower-case term to a broader one, or to null if there is none. ``protected_terms`` are matched as whole words,
    case-insensitively.
    """

    strictness: float = 1.25
    min_support: int = 2
    generalise: Callable[[Column], Column] = word_stem
    protected_terms: Sequence[str] = ()

    def entities(self, text: Column) -> Column:
        """Return the spans of the protected entities in a text."""
        custom_identifiers = (
            [build_term_identifier(self.protected_terms)]
            if self.protected_terms
            else []
        )
        return find_entity_spans(text, [*IDENTIFIERS, *custom_identifiers])


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``sanitised`` text for each input row.

    Each span has ``start`` and ``end`` code point offsets, a ``kind`` and a ``replacement``. Spans are sorted
    by kind (email, ip, card, phone, protected, term) and then by start. Spans of different kinds may overlap.
    """
    return _with_spans(docs, policy).select(
        "doc_id", "spans", _sanitised_text().alias("sanitised")
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace every detected span in ``text`` and, if ``length_column`` is given, update it with the new length.

    All rows and columns are preserved. Rows without spans are unchanged, including those with null text.
    """
    sanitised_row = col("row").withField("text", _sanitised_text())
    if length_column:
        length_type = docs.schema[length_column].dataType
        sanitised_row = bind(
            sanitised_row,
            lambda row: row.withField(
                length_column, F.length(row["text"]).cast(length_type)
            ),
        )
    rows = _with_spans(docs.withColumn("text", col("text").cast("string")), policy)
    return rows.select(
        inline(array(when(size("spans") > 0, sanitised_row).otherwise(col("row"))))
    )


def _sanitised_text() -> Column:
    return replace_spans(
        text_or_empty("row.text"), col("spans"), lambda span, _: span["replacement"]
    )


def _with_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``row``, ``doc_id`` and ``spans`` for each document. Only texts containing an entity are shuffled."""
    rows = docs.select(
        row_struct(),
        document_id(),
        text_digest(),
        policy.entities(text_or_empty()).alias("entities"),
    )
    has_entities = size("entities") > 0
    entity_rows = store(rows.filter(has_entities))
    term_spans = store(_find_disclosing_spans(rows, entity_rows, policy))

    entity_spans = transform("entities", lambda span: span.dropFields("entity"))
    spans = when(col("terms").isNull(), entity_spans).otherwise(
        concat(entity_spans, "terms")
    )
    joined = dimension_join(entity_rows, term_spans, "digest", "left", row_id="doc_id")
    clean_rows = rows.filter(~has_entities).select(
        "row", "doc_id", array().alias("spans")
    )
    return joined.select("row", "doc_id", spans.alias("spans")).union(clean_rows)


def _find_disclosing_spans(
    rows: DataFrame, entity_rows: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``digest`` and ``terms`` (the spans of disclosing terms) for each text that has any.

    Texts with the same set of entities share a ``context`` key. Pre-aggregating by context avoids repeating
    the entity-term cross product for every text in a large group of near-duplicates.
    """
    entities = sort_array(
        array_distinct(transform("entities", lambda span: span["entity"]))
    )
    texts = store(
        entity_rows.select(
            "digest", _mask_entities().alias("prose"), entities.alias("entities")
        )
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            first("prose").alias("prose"),
            first("entities").alias("entities"),
        )
        .withColumn("context", xxhash64("entities"))
    )
    mentions = store(_aggregate_entity_mentions(texts))
    term_hashes = _term_hashes(col("prose"), policy)
    context_terms = texts.select(
        "context", "copies", explode(term_hashes).alias("term")
    ).groupBy("context", "term")
    context_terms = store(
        context_terms.agg(count("*").alias("texts"), F.sum("copies").alias("docs"))
    )
    disclosing_terms = store(
        _find_disclosing_uses(rows, context_terms, mentions, policy)
    )
    affected_texts = skew_join(
        texts, disclosing_terms.select("context").distinct(), "context", row_id="digest"
    )
    return _choose_replacements(
        store(affected_texts.select("digest", "context", "prose")),
        disclosing_terms.select("use"),
        policy,
    )


def _choose_replacements(
    texts: DataFrame, disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Build a replacement span for each disclosing term: its generalisation if safe, otherwise ``REMOVED``."""
    term_matches = texts.select(
        "digest", "context", inline(regex_match_spans(col("prose"), TERM_PATTERN))
    )
    term = lower("value")
    occurrences = term_matches.select(
        "digest",
        "context",
        "start",
        "end",
        _context_term_key(xxhash64(term)),
        policy.generalise(term).alias("general"),
    ).withColumn("place", xxhash64("digest", "start"))
    hot_keys = find_hot_keys(occurrences, "use")
    disclosing_occurrences = salted_join(
        occurrences, disclosing_terms, "use", "left_semi", row_id="place", hot=hot_keys
    )
    generalised = store(
        disclosing_occurrences.withColumn("use", _context_term_key(xxhash64("general")))
    )
    flagged = skew_join(
        generalised,
        disclosing_terms.withColumn("unsafe", lit(True)),
        "use",
        "left",
        row_id="place",
    )
    replacement = coalesce(when(col("unsafe").isNull(), col("general")), lit(REMOVED))
    span = struct(
        "start", "end", lit("term").alias("kind"), replacement.alias("replacement")
    )
    return flagged.groupBy("digest").agg(sort_array(collect_list(span)).alias("terms"))


def _aggregate_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return ``subject``, ``support`` (distinct text count) and ``subject_docs`` per ``context`` and ``entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they share a subject key.
    """
    contexts = texts.groupBy("context").agg(
        first("entities").alias("entities"),
        count("*").alias("texts"),
        F.sum("copies").alias("docs"),
        bit_xor(xxhash64("digest")).alias("signature"),
    )
    mentions = contexts.select(
        "context", "texts", "docs", "signature", explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("texts").alias("support"),
        F.sum("docs").alias("subject_docs"),
        bit_xor("signature").alias("subject"),
    )
    return skew_join(
        mentions.select("context", "entity"), entity_stats, "entity", row_id="context"
    )


def _find_disclosing_uses(
    rows: DataFrame,
    context_terms: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``context`` and the ``use`` join key for each term that discloses a subject in its context."""
    corpus_size = lit(float(rows.count()))
    threshold = ln(corpus_size / col("subject_docs")) / policy.strictness - 1e-9

    corpus_terms = rows.select(
        explode(_term_hashes(_mask_entities(), policy)).alias("term")
    ).groupBy("term")
    term_counts = skew_join(
        context_terms,
        corpus_terms.agg(count("*").alias("term_docs")),
        "term",
        row_id="context",
    )
    # PMI is bounded by the term's own information content, so common words can be pruned early.
    is_informative = ln(corpus_size / col("term_docs")) >= threshold
    subjects = mentions.select("context", "subject", "subject_docs").distinct()
    pairs = skew_join(
        term_counts, subjects, "context", row_id="term", probe=context_terms
    ).filter(is_informative)
    pair_key = xxhash64("subject", "term").alias("pair")
    pairs = store(pairs.select("*", pair_key))

    entity_terms = mentions.select(
        "subject", explode(_term_hashes(col("entity"), policy)).alias("term")
    )
    joint_counts = (
        pairs.groupBy("pair", "subject_docs", "term_docs")
        .agg(F.sum("texts").alias("support"), F.sum("docs").alias("joint_docs"))
        .join(
            entity_terms.select(pair_key, lit(True).alias("spelled")).distinct(),
            "pair",
            "left",
        )
    )
    skip_smoothing = (col("support") >= policy.min_support) | col("spelled")
    pseudocount = when(skip_smoothing, 0).otherwise(policy.min_support)
    scaled_joint = corpus_size * col("joint_docs") / col("subject_docs")
    pmi = ln((scaled_joint + pseudocount) / (col("term_docs") + pseudocount))
    disclosing_keys = joint_counts.filter((pmi > 1e-9) & (pmi >= threshold)).select(
        "pair"
    )
    disclosing_pairs = skew_join(pairs, disclosing_keys, "pair", row_id="context")
    return disclosing_pairs.select("context", _context_term_key(col("term"))).distinct()


def _mask_entities() -> Column:
    """Mask entities with spaces so that their substrings are not matched as terms and offsets are preserved."""
    return replace_spans(
        text_or_empty("row.text"),
        col("entities"),
        lambda _, length: repeat(lit(" "), length),
    )


def _term_hashes(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct hashes of a text's terms and their generalisations."""

    def hash_with_generalisations(terms: Column) -> Column:
        return array_union(
            transform(terms, lambda term: xxhash64(term)),
            transform(terms, lambda term: xxhash64(policy.generalise(term))),
        )

    lowercase_terms = transform(
        array_distinct(matches(text, TERM_PATTERN)), lambda term: lower(term)
    )
    return bind(lowercase_terms, hash_with_generalisations)


def _context_term_key(term_hash: Column) -> Column:
    return xxhash64("context", term_hash).alias("use")
