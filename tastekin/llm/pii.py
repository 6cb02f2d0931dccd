"""Detects and redacts PII and the quasi-identifiers that could reveal it (Sánchez and Batet, 2016).

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers.
Masking an entity is not enough if a nearby term occurs almost exclusively with it. A term's
disclosure risk for an entity is their pointwise mutual information over all documents, divided by
the entity's information content: 0 if the term is uninformative, and 1 if it identifies the entity.
A term above the threshold is generalised to a prefix, or removed if the prefix is also above it.

Most entities occur in a single text, where every rare word would appear to identify them. Terms
near an entity are therefore scored in two more ways: with a smoothed estimate from that text alone,
and against all entities of the same kind combined. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.llm.staging import stage
from tastekin.operators.joins import salted_join


@dataclass(frozen=True)
class IdentifierRule:
    pattern: str
    #: SQL expressions over the matched ``value``: a validity check and its normalised form.
    valid: str
    canonical: str


_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_SQL = (
    f"aggregate(transform(regexp_extract_all(reverse({_DIGITS_SQL}), '.', 0),"
    " (digit, i) -> int(IF(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),"
    " 0, (total, term) -> total + term)"
)
# Possessive quantifiers and anchored starts keep matching linear and stack-safe on long inputs.
IDENTIFIER_RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid="true",
        canonical="lower(value)",
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
        canonical="value",
    ),
    "card": IdentifierRule(
        r"[0-9](?:[\x20-]?[0-9])++",
        valid=f"IF(length({_DIGITS_SQL}) IN (16, 17, 18, 19), {_LUHN_SUM_SQL} % 10 = 0, false)",
        canonical=_DIGITS_SQL,
    ),
    "phone": IdentifierRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=f"length({_DIGITS_SQL}) >= 8 AND length({_DIGITS_SQL}) <= 15",
        canonical=_DIGITS_SQL,
    ),
}
#: Span kinds: the direct identifiers, followed by quasi-identifier terms.
PII_KINDS = (*IDENTIFIER_RULES, "term")
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint,kind:string,replacement:string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and generalising quasi-identifiers."""

    max_disclosure: float = 0.9
    #: Minimum number of distinct texts containing both term and entity to use unsmoothed counts.
    min_support: int = 2
    #: Length of the prefix retained when a term is generalised.
    kept_letters: int = 3
    #: Maximum distance, in code points, between an entity and a context term.
    nearby: int = 40


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and the ``sanitised`` text.

    A span has ``start`` and exclusive ``end`` in code points, a ``kind`` and a ``replacement``;
    spans are sorted by position. Matches are leftmost and non-overlapping within each identifier
    kind, and invalid matches are dropped without a retry. Terms are redacted only in documents that
    contain the entity they reveal, so documents without identifiers are unchanged.

    Results are keyed by text alone, so ids may be null or duplicated. A null text has no spans and
    stays null.
    """
    text = F.col("text").cast("string")
    keyed_texts = docs.select(
        text.alias("text"), F.md5(F.coalesce(text, F.lit(""))).alias("text_key")
    )
    pii_texts = keyed_texts.filter(_contains_identifier()).groupBy("text_key", "text")
    pii_texts = stage(pii_texts.agg(F.count("*").alias("copies")))
    identifiers = stage(_find_identifier_spans(pii_texts))
    terms = _find_term_spans(
        pii_texts,
        _find_quasi_identifiers(keyed_texts, pii_texts, identifiers, policy),
        policy,
    )
    redactions = _build_redactions(identifiers.select(terms.columns).union(terms))

    passthrough_columns = docs.drop("spans", "sanitised").columns
    rows = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in passthrough_columns)).alias("row"),
        F.md5(F.coalesce(text, F.lit(""))).alias("text_key"),
    )
    redacted_sql = (
        "concat(array_join(transform(edits, e -> IF(e.span.end <= e.covered, '', concat("
        "substr(row.text, e.covered + 1, e.span.start - e.covered), e.span.replacement))), ''),"
        " substr(row.text, array_max(edits.span.end) + 1))"
    )
    return salted_join(
        rows, redactions, ["text_key"], ["row.doc_id"], "left"
    ).selectExpr(
        "row.*",
        f"coalesce(edits.span, CAST(array() AS {_SPANS_SCHEMA})) AS spans",
        f"nvl2(edits, {redacted_sql}, row.text) AS sanitised",
    )


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _contains_identifier() -> Column:
    predicates = (
        f"exists(regexp_extract_all(text, r'{rule.pattern}', 0), value -> {rule.valid})"
        for rule in IDENTIFIER_RULES.values()
    )
    return F.expr(f"IF(text RLIKE '[0-9@]', {' OR '.join(predicates)}, false)")


def _locate_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Explode ``text`` into one row per match of each pattern: ``kind, value, start, end``.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """
    segments_by_kind = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.zip_with(
                F.split("text", pattern),
                _extract_matches(pattern),
                lambda gap, value: F.struct(
                    F.length(gap).alias("gap"), value.alias("value")
                ),
            ).alias("pieces"),
        )
        for kind, pattern in patterns.items()
    )
    passthrough_columns = texts.drop("text").columns
    matches = texts.select(
        *passthrough_columns, F.inline(F.array(*segments_by_kind))
    ).selectExpr(*passthrough_columns, "kind", "posexplode(pieces) AS (number, piece)")
    match_window = Window.partitionBy("text_key", "kind").orderBy("number")
    end = F.sum(F.expr("piece.gap + length(piece.value)")).over(match_window)
    span_columns = {
        "end": end,
        "start": end - F.length("piece.value"),
        "value": F.col("piece.value"),
    }
    return (
        matches.filter("piece.value IS NOT NULL")
        .withColumns(span_columns)
        .drop("number", "piece")
    )


def _find_identifier_spans(pii_texts: DataFrame) -> DataFrame:
    def build_case_sql(field: str) -> str:
        cases = (
            f"WHEN '{kind}' THEN {getattr(rule, field)}"
            for kind, rule in IDENTIFIER_RULES.items()
        )
        return f"CASE kind {' '.join(cases)} END"

    matches = _locate_matches(
        pii_texts, {kind: rule.pattern for kind, rule in IDENTIFIER_RULES.items()}
    )
    return matches.filter(build_case_sql("valid")).selectExpr(
        *("text_key", "copies", "start", "end", "kind"),
        "concat('[', upper(kind), ']') AS replacement",
        f"xxhash64(kind, {build_case_sql('canonical')}) AS entity",
    )


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    """Truncate a term to its prefix plus ``*``. Terms no longer than the prefix are unchanged."""
    truncated = F.concat(F.substring(term, 1, policy.kept_letters), F.lit("*"))
    return F.when(F.length(term) > policy.kept_letters, truncated).otherwise(term)


def _explode_term_hashes(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Explode ``text`` into one row per distinct hash (``clue``) of a term or generalised term."""
    terms = F.transform(
        F.array_distinct(_extract_matches(_TERM_PATTERN)), lambda term: F.lower(term)
    )
    term_hashes = F.array_union(
        F.transform("terms", lambda term: F.xxhash64(term)),
        F.transform("terms", lambda term: F.xxhash64(_generalise_term(term, policy))),
    )
    tokenised = texts.withColumn("terms", terms).drop("text")
    return tokenised.withColumn("clue", F.explode(term_hashes)).drop("terms")


def _find_quasi_identifiers(
    texts: DataFrame,
    pii_texts: DataFrame,
    identifiers: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return ``text_key, clue`` for terms above the disclosure limit for an entity in that text."""
    mentions = identifiers.select("entity", "text_key", "copies").distinct()
    # Entities that occur in the same texts, such as entries in a directory, share all statistics.
    entities = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("text_key")).alias("subject"),
        F.sum("copies").alias("with_subject"),
        F.count("*").alias("texts"),
    )
    has_min_support = f"texts >= {policy.min_support}"
    subjects = salted_join(
        mentions, entities.filter(has_min_support), ["entity"], ["text_key"]
    )
    subjects = subjects.select("text_key", "subject", "with_subject").distinct()
    num_docs = texts.count()
    context_terms = _find_context_terms(pii_texts, identifiers, policy)
    kind_counts = (
        identifiers.select("kind", "text_key", "copies").distinct().groupBy("kind")
    )
    kind_counts = kind_counts.agg(
        F.xxhash64("kind").alias("subject"), F.sum("copies").alias("with_subject")
    )
    entity_terms = _explode_term_hashes(pii_texts.join(subjects, "text_key"), policy)
    kind_terms = (
        context_terms.join(F.broadcast(kind_counts), "kind")
        .select(entity_terms.columns)
        .distinct()
    )
    cooccurrences = stage(entity_terms.union(kind_terms))

    pair_counts = cooccurrences.groupBy("subject", "with_subject", "clue").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    )
    unsmoothed = pair_counts.filter(has_min_support).selectExpr(
        "subject",
        "clue",
        "with_both",
        f"ln({num_docs} / with_subject) AS content",
        "0L AS added",
    )
    # Count duplicates of a text once, and add one pseudo-document that contains only the term.
    smoothed = stage(
        salted_join(
            context_terms, entities.drop("subject"), ["entity"], ["text_key"]
        ).selectExpr(
            *("text_key", "xxhash64(text_key) AS subject", "clue", "1L AS with_both"),
            f"ln(({num_docs} - with_subject + texts) / texts) AS content",
            "2 - copies AS added",
        )
    )
    doc_frequencies = (
        _explode_term_hashes(texts.select("text"), policy).groupBy("clue").count()
    )
    estimates = unsmoothed.unionByName(smoothed.drop("text_key"))
    pair_stats = salted_join(estimates, doc_frequencies, ["clue"], ["subject"])
    disclosure = F.expr(
        "try_divide(content + ln(with_both / (count + added)), content)"
    )
    risky_pairs = (
        pair_stats.filter(disclosure > policy.max_disclosure)
        .select("subject", "clue")
        .distinct()
    )
    occurrences = (
        df.select("text_key", "subject", "clue") for df in (cooccurrences, smoothed)
    )
    quasi_identifiers = salted_join(
        DataFrame.union(*occurrences), risky_pairs, ["subject", "clue"], ["text_key"]
    )
    return stage(quasi_identifiers.select("text_key", "clue").distinct())


def _find_context_terms(
    pii_texts: DataFrame, identifiers: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``text_key, copies, kind, entity, clue`` for terms near but outside identifiers."""

    def build_bins_sql(margin: int) -> str:
        bin_size = 2 * policy.nearby + 1
        bounds_sql = f"greatest(start - {margin}, 0) div {bin_size}, (end + {margin}) div {bin_size}"
        return f"explode(sequence({bounds_sql})) AS cell"

    terms = (
        _locate_matches(pii_texts, {"term": _TERM_PATTERN})
        .drop("kind")
        .selectExpr("*", build_bins_sql(0))
    )
    binned_identifiers = identifiers.selectExpr(
        "text_key",
        "kind",
        "entity",
        "start AS low",
        "end AS high",
        build_bins_sql(policy.nearby),
    )
    in_identifier = F.expr(
        "bool_or(start >= low AND end <= high) OVER (PARTITION BY text_key, start)"
    )
    term_hashes = F.array(
        F.xxhash64(F.lower("value")),
        F.xxhash64(_generalise_term(F.lower("value"), policy)),
    )
    return stage(
        terms.join(binned_identifiers, ["text_key", "cell"])
        .filter(f"greatest(start - high, low - end) <= {policy.nearby}")
        .withColumn("inside", in_identifier)
        .filter("NOT inside")
        .select(
            "text_key", "copies", "kind", "entity", F.explode(term_hashes).alias("clue")
        )
        .distinct()
    )


def _find_term_spans(
    pii_texts: DataFrame, quasi_identifiers: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    terms = _locate_matches(
        pii_texts.join(quasi_identifiers, "text_key", "left_semi"),
        {"term": _TERM_PATTERN},
    )
    for flag_column, term_form in ("own", F.lower("value")), (
        "general",
        _generalise_term(F.lower("value"), policy),
    ):
        flags = quasi_identifiers.withColumn(flag_column, F.lit(True))
        terms = terms.withColumn("clue", F.xxhash64(term_form)).join(
            flags, ["text_key", "clue"], "left"
        )
    replacement = F.when(F.col("general"), REDACTION_PLACEHOLDER).otherwise(
        _generalise_term(F.col("value"), policy)
    )
    return terms.filter("own OR general").select(
        "text_key", "start", "end", "kind", replacement.alias("replacement")
    )


def _build_redactions(spans: DataFrame) -> DataFrame:
    """Collect each text's spans in order, with the maximum end of earlier spans as ``covered``.

    Term spans contained in an identifier are dropped, since redacting the identifier removes them.
    """
    span_window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    redactions = spans.select(
        "text_key",
        F.row_number().over(span_window).alias("number"),
        F.coalesce(F.max("end").over(preceding_window), F.lit(0)).alias("covered"),
        F.struct("start", "end", "kind", "replacement").alias("span"),
    )
    by_text = redactions.filter("span.kind != 'term' OR span.end > covered").groupBy(
        "text_key"
    )
    return by_text.agg(
        F.expr("sort_array(collect_list(struct(number, covered, span))) AS edits")
    )
