"""Information-theoretic sanitisation of personal data (PII), using only built-in functions.

Masking an identifier is not enough if a nearby name or account label still discloses it. Such terms
are detected from corpus statistics. The pointwise mutual information of an entity and a term,

    PMI = log( P(entity | term) / P(entity) ),

is how much of the entity's information content, IC = -log P(entity), the term discloses. A term is
risky if PMI >= IC / alpha (Sánchez and Batet, "C-sanitized", 2016). It is generalised to its
prefix if that is safe, and removed otherwise. All probabilities are fractions of all documents, and
an entity co-occurs with a term in every document that contains both, regardless of distance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    prefilter_by_key,
    expand_struct,
    join_sparse_findings,
)
from bureaumill.llm.identifiers import find_identifiers, may_have_identifier
from bureaumill.llm.spans import find_all, let, rewrite, with_max_previous_end
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import ScratchSpace, checkpoint, scratch_space

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings that determine when a term discloses an entity."""

    # At 1, only terms that always co-occur with the entity are risky; larger values are stricter.
    alpha: float = 1.1
    # Minimum number of distinct texts a pair must co-occur in, so duplicates add no evidence.
    min_support: int = 3
    # Number of leading characters kept when a term is generalised.
    stem_chars: int = 3

    def __post_init__(self):
        if min(self.alpha, self.min_support, self.stem_chars) < 1:
            raise ValueError("every disclosure setting must be at least 1")


def sanitise(
    documents: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact PII, adding ``spans`` (start, end, kind, replacement) and ``sanitised_text``.

    The protected entities are the corpus's direct identifiers. Each is masked as ``[EMAIL]``,
    ``[IP]``, ``[CARD]`` or ``[PHONE]``. A term that discloses one is replaced by a stem such as
    ``Ros*``, or by ``[REMOVED]``, in every document, including those without the identifier.
    Documents with neither identifiers nor risky terms are unchanged.

    A null text has no spans and stays null, and texts of any length are searched in full. Duplicate
    rows count as documents but add no support, and get identical results. A null id is treated like
    any other id. Spans with the same start are ordered by kind. Empty input gives empty output.
    """
    texts = select_keyed_texts(documents)
    with scratch_space(documents.sparkSession) as scratch:
        risky_forms = checkpoint(_find_risky_forms(texts, config, scratch))
    # Store the risky forms in the column that the result overwrites, to avoid a name collision.
    joined = join_sparse_findings(
        documents, risky_forms.withColumnRenamed("forms", "spans"), "spans"
    )
    text = F.col("text").cast("string")

    def make_result(spans: Column, sanitised_text: Column) -> Column:
        return F.struct(spans.alias("spans"), sanitised_text.alias("sanitised_text"))

    redaction_spans = _find_redaction_spans(text, F.col("spans"), config.stem_chars)
    redacted = let(
        redaction_spans, lambda spans: make_result(spans, rewrite(text, spans))
    )
    may_have_pii = F.isnotnull("spans") | may_have_identifier(text)
    return expand_struct(
        joined, F.when(may_have_pii, redacted).otherwise(make_result(F.array(), text))
    )


def _find_risky_forms(
    texts: DataFrame, config: DisclosureConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the forms (terms and stems) that disclose an entity, for each document with any."""
    num_docs = max(texts.count(), 1)
    entity_texts = scratch.stage(_find_texts_with_entities(texts))
    mentions = scratch.stage(_get_entity_mentions(entity_texts, config))
    entity_texts = prefilter_by_key(entity_texts, mentions, "version")
    forms = _count_form_frequencies(entity_texts, texts, config, scratch)

    # Prune pairs that are safe even at the upper bound of their co-occurrence count.
    may_disclose = _is_disclosure_risk(
        F.least("entity_docs", "holder_docs"), num_docs, config.alpha
    )
    cooccurrences = mentions.join(forms, ["version", "row"]).filter(may_disclose)
    pair_keys = ["entity", "form", "entity_docs", "form_docs", "holder_docs"]
    risky_forms = scratch.stage(
        _filter_by_min_support(cooccurrences, pair_keys, "joint_docs", config)
        .filter(_is_disclosure_risk(F.col("joint_docs"), num_docs, config.alpha))
        .select(
            "form", (F.col("form_docs") > F.col("holder_docs")).alias("is_elsewhere")
        )
        .distinct()
    )
    # Rescan the full corpus only if the counts show a risky form outside the texts with entities.
    texts_to_scan = (
        entity_texts if risky_forms.filter("is_elsewhere").isEmpty() else texts
    )
    return (
        _find_form_occurrences(texts_to_scan, risky_forms, config, DOCUMENT_KEY)
        .join(risky_forms, "form", "left_semi")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("form").alias("forms"))
    )


def _find_form_occurrences(
    texts: DataFrame,
    target_forms: DataFrame,
    config: DisclosureConfig,
    keep_cols: list[str],
) -> DataFrame:
    """Return one row per text and form it contains, prefiltered by the staged ``target_forms``.

    The result may include a few false positives.
    """
    if target_forms.isEmpty():
        texts = texts.limit(0)
    form_hash = F.xxhash64("form").alias("form_hash")
    form = F.explode(_extract_forms(F.col("text"), config.stem_chars)).alias("form")
    forms = texts.select(*keep_cols, form).select("*", form_hash)
    return prefilter_by_key(forms, target_forms.select(form_hash), "form_hash")


def _is_disclosure_risk(joint_docs: Column, num_docs: int, alpha: float) -> Column:
    """Return whether a pair that co-occurs in ``joint_docs`` documents is risky.

    The check is monotonic: a pair that is risky at one count is risky at any higher count.
    """
    information_content = F.log(num_docs / F.col("entity_docs"))
    pmi = information_content + F.log(joint_docs / F.col("form_docs"))
    # Rare terms co-occur with very common entities by chance; keep that chance below 1 / num_docs.
    is_significant = joint_docs * pmi >= F.log(F.lit(num_docs))
    return (pmi * alpha >= information_content) & (pmi > 0) & is_significant


def _find_texts_with_entities(texts: DataFrame) -> DataFrame:
    """Return texts with identifiers, adding ``entities`` and a ``row`` id to separate duplicates."""
    entities = F.array_distinct(find_identifiers(F.col("text"))["entity"])
    annotated = texts.withColumns(
        {"row": F.monotonically_increasing_id(), "entities": entities}
    )
    return annotated.filter(F.size("entities") > 0)


def _get_entity_mentions(
    entity_texts: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return each document's entities that meet the minimum support, with their ``entity_docs``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one
    representative is kept. This keeps the number of pairs linear for a recurring address list.
    """
    mentions = entity_texts.select(
        *DOCUMENT_KEY, "row", F.explode("entities").alias("entity")
    )
    digest = F.struct(F.bit_xor("version"), F.bit_xor(F.xxhash64("version"))).alias(
        "texts_digest"
    )
    entities = (
        _filter_by_min_support(mentions, ["entity"], "entity_docs", config, digest)
        .groupBy("texts_digest", "entity_docs")
        .agg(F.min("entity").alias("entity"))
    )
    return join_summary(mentions, entities.drop("texts_digest"), ["entity"])


def _count_form_frequencies(
    entity_texts: DataFrame,
    texts: DataFrame,
    config: DisclosureConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the forms in each of ``entity_texts`` that meet the minimum support.

    Adds document frequencies: ``holder_docs`` over ``entity_texts``, ``form_docs`` over all texts.
    """
    form = F.explode(_extract_forms(F.col("text"), config.stem_chars)).alias("form")
    candidate_forms = entity_texts.select("version", "row", form)
    frequent_forms = scratch.stage(
        _filter_by_min_support(candidate_forms, ["form"], "holder_docs", config)
    )
    corpus_occurrences = _find_form_occurrences(texts, frequent_forms, config, [])
    counts = corpus_occurrences.groupBy("form").agg(F.count("*").alias("form_docs"))
    return join_summary(candidate_forms, counts.join(frequent_forms, "form"), ["form"])


def _filter_by_min_support(
    df: DataFrame,
    keys: list[str],
    count_col: str,
    config: DisclosureConfig,
    *extra_aggs: Column
) -> DataFrame:
    """Return the keys found in at least ``min_support`` distinct texts, with their document counts.

    Expects one row per key and document. ``extra_aggs`` are computed over the distinct texts.
    """
    per_text = df.groupBy(*keys, "version").count()
    return (
        per_text.groupBy(keys)
        .agg(
            F.sum("count").alias(count_col), F.count("*").alias("support"), *extra_aggs
        )
        .filter(F.col("support") >= config.min_support)
        .drop("support")
    )


def _stem(term: Column, stem_chars: int) -> Column:
    return F.concat(F.substring(term, 1, stem_chars), F.lit("*"))


def _extract_forms(text: Column, stem_chars: int) -> Column:
    """Return the distinct lower-cased terms of a text and their distinct stems."""
    return let(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)),
        lambda terms: F.concat(
            terms,
            F.array_distinct(F.transform(terms, lambda term: _stem(term, stem_chars))),
        ),
    )


def _make_span(match: Column, kind: Column, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _find_redaction_spans(text: Column, risky_forms: Column, stem_chars: int) -> Column:
    """Return spans for all identifiers and for risky terms not contained in an identifier."""

    def mask_identifier(identifier: Column) -> Column:
        return _make_span(
            identifier, identifier["kind"], F.format_string("[%S]", identifier["kind"])
        )

    def generalise_term(term: Column) -> Column:
        stem_is_safe = ~F.array_contains(
            risky_forms, _stem(F.lower(term["value"]), stem_chars)
        )
        replacement = F.when(
            stem_is_safe & (F.length(term["value"]) > stem_chars),
            _stem(term["value"], stem_chars),
        ).otherwise("[REMOVED]")
        return _make_span(term, F.lit(TERM_KIND), replacement)

    identifier_spans = F.transform(find_identifiers(text), mask_identifier)
    risky_terms = F.filter(
        find_all(text, _TERM_PATTERN),
        lambda term: F.array_contains(risky_forms, F.lower(term["value"])),
    )
    # The sort is stable, so identifiers keep their order and precede a term with the same start.
    sorted_spans = F.array_sort(
        F.concat(identifier_spans, F.transform(risky_terms, generalise_term)),
        lambda left, right: left["start"] - right["start"],
    )
    redaction_spans = F.filter(
        with_max_previous_end(sorted_spans),
        lambda span: (span["kind"] != TERM_KIND) | (span["end"] > span["reach"]),
    )
    return F.when(risky_forms.isNull(), identifier_spans).otherwise(
        F.transform(redaction_spans, lambda span: span.dropFields("reach"))
    )
