"""Detect benchmark items in documents, even with substituted numbers, names and units.

Both sides are normalised to templates in which those values are typed placeholders. Sliding windows
of the templates are joined by hash. A match must cover enough of its item, or quote a passage of
it, and fill the slots consistently: a value that repeats in the item must map to a single value in
the document. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.llm.staging import stage, stage_with_count, stage_with_metrics
from tastekin.operators.joins import broadcast_if_small, salted_join, sized_join
from tastekin.operators.ranking import first_per_group

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time and money (also matched with a plural "s"), and their symbols.
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet yard mile
    milligram gram kilogram ton ounce pound milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree percent
""".split()
UNIT_SYMBOLS = "mm cm m km ft mg g kg oz lb ml l mph $ € £ ¥ % °".split()

_TOKEN = r"\p{IsIdeographic}|[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|\p{N}++|[$€£¥%°]"
_NAME = r"^\p{Lu}\p{Ll}"
# A window in more distinct items than this is common: part of an instruction or a shared passage.
_COMMON_ABOVE = 16
_SIZES = ["item_words", "refillable_words"]
_PAIR = ["row_key", "doc_id", "item_id", "variant", *_SIZES]
# A copy with substituted values misses the verbatim windows, so also compute coverage without them.
_COVERAGE = "greatest(covered / item_words, try_divide(refillable, refillable_words))"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item."""

    #: Tokens per window. A shorter item is a single window.
    window: int = 8
    #: A window with fewer non-placeholder tokens must match verbatim, because its template would
    #: match any table of numbers.
    min_literals: int = 3
    #: The fraction that one occurrence must cover, of the item or of its non-verbatim windows.
    min_coverage: float = 0.5
    #: This many unchanged, non-instruction tokens in one occurrence suffice regardless of coverage.
    min_quoted: int = 13
    #: The fraction of the item's slot values that must each map to a single document value.
    min_consistency: float = 0.8
    #: A run of common text with fewer tokens is an instruction, unless common text covers the item.
    min_passage: int = 50


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) found in it.

    Each row has ``doc_id, item_id`` and describes the best match: its token range from ``start`` to
    ``end`` (exclusive), its ``coverage`` and ``consistency``, the number of ``changed_slots`` whose
    value differs from the item's, and the number of ``quoted`` (unchanged, non-instruction) tokens.
    Punctuation and spacing are ignored, and all-lowercase or all-uppercase copies also match.
    Capitalised words are treated as names.

    Null and empty texts, and items of fewer than ``min_literals`` tokens, match nothing. Null ids
    are preserved, and duplicate rows in either table are reported once.
    """
    return _find_best_matches(docs, benchmark, config).drop("row_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated, count = stage_with_count(
        _find_best_matches(docs, benchmark, config).select("row_key").distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key())
    return rows.join(
        broadcast_if_small(contaminated, count), "row_key", "left_anti"
    ).select("row.*")


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items, metrics = stage_with_metrics(
        _build_item_windows(benchmark, config),
        windows="count(*)",
        widths="collect_set(width)",
        following="count_if(NOT leads)",
        shared="count(passage)",
    )
    item_hashes = broadcast_if_small(items.select("window"), metrics["windows"])
    windows = _build_doc_windows(
        docs, sorted(metrics["widths"]) or [config.window], config
    )
    windows = stage(windows.join(item_hashes, "window", "left_semi"))
    hits = salted_join(windows, items.filter("leads"), ["window"], ["row_key"])
    if metrics["following"]:
        candidates = hits.select("row_key", "variant")
        if metrics["shared"]:
            candidates = candidates.union(
                _find_quote_candidates(windows, items, config.min_quoted)
            )
        candidates = stage(candidates.distinct())
        candidate_windows = salted_join(
            candidates, items.filter("NOT leads"), ["variant"], ["row_key"]
        )
        hits = hits.unionByName(windows.join(candidate_windows, ["row_key", "window"]))
    matches = _matches(hits, config.window).filter(
        (
            (F.col("coverage") >= config.min_coverage)
            | (F.col("quoted") >= config.min_quoted)
        )
        & (F.col("consistency") >= config.min_consistency)
    )
    best_first = [
        F.desc("coverage"),
        F.desc("consistency"),
        "changed_slots",
        "start",
        "end",
    ]
    return first_per_group(matches, ["row_key", "item_id"], best_first)


def _find_quote_candidates(
    windows: DataFrame, items: DataFrame, min_quoted: int
) -> DataFrame:
    """Return ``row_key, variant`` pairs that may reach ``min_quoted`` through shared passages.

    Documents are joined to each passage once, however many items share it, and only then expanded
    to those items.
    """
    shared = items.filter("passage IS NOT NULL")
    passages = shared.select("window", "width", "passage").distinct()
    by_doc = Window.partitionBy("row_key")
    new_tokens = F.least("width", F.col("at") - F.lag("at").over(by_doc.orderBy("at")))
    quoted = stage(
        salted_join(windows, passages, ["window"], ["row_key"])
        .withColumn("gain", new_tokens)
        .withColumn("tokens", F.sum("gain").over(by_doc))
        .filter(F.col("tokens") >= min_quoted)
        .select("row_key", "passage")
        .distinct()
    )
    passage_variants = shared.select("passage", "variant").distinct()
    return salted_join(quoted, passage_variants, ["passage"], ["row_key"]).select(
        "row_key", "variant"
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _add_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``words``, their ``template`` and ``is_slot`` flags."""
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_SYMBOLS]

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(units), "<unit>")
            .when((token != word) & token.rlike(_NAME), "<name>")
            .otherwise(word)
        )

    return (
        texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .withColumn(
            "is_slot", F.transform("template", lambda token: token.startswith("<"))
        )
        .drop("text", "tokens")
    )


def _is_verbatim_sql(at: str, width: str, config: MatchConfig) -> str:
    return f"size(array_remove(slice(is_slot, {at} + 1, {width}), true)) < {config.min_literals}"


def _window_hash_sql(at: str, width: str, config: MatchConfig) -> str:
    """Return SQL that hashes a window's template, or its words if it must match verbatim."""
    hashes = (
        f"xxhash64(slice({column}, {at} + 1, {width}))"
        for column in ("words", "template")
    )
    return f"IF({_is_verbatim_sql(at, width, config)}, {', '.join(hashes)}) AS window"


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the hashed windows of each item, with a hash of the value in each of their ``slots``.

    A hit on a window flagged ``leads`` makes its item a candidate. Common text is flagged only in
    items where it could reach the coverage threshold alone, so a common phrase does not join every
    document to every item. Elsewhere it is an ``instruction`` if it is short, and otherwise belongs
    to a ``passage``, whose id is derived from the items that share it.
    """
    # Names cannot be detected in a lowercased copy, so add a lowercase variant to match it.
    variants = benchmark.selectExpr(
        "item_id",
        "xxhash64(lower(text)) AS wording",
        "explode(array(text, lower(text))) AS text",
    )
    windows = stage(
        _add_templates(variants.distinct().withColumn("variant", F.xxhash64("text")))
        .withColumn("width", F.least(F.size("words"), F.lit(config.window)))
        .selectExpr("*", "posexplode_outer(template) AS (item_at, token)")
        .filter(f"item_at + width <= size(words) AND width >= {config.min_literals}")
        .selectExpr(
            *("item_id", "wording", "variant", "item_at", "width"),
            _window_hash_sql("item_at", "width", config),
            f"{_is_verbatim_sql('item_at', 'width', config)} AS verbatim",
            "transform(sequence(item_at, item_at + width - 1),"
            " i -> IF(startswith(template[i], '<'), xxhash64(words[i]), NULL)) AS slots",
        )
    )
    by_hash = windows.select("window", "wording").distinct().groupBy("window")
    frequencies = by_hash.agg(
        F.count("*").alias("count"), F.bit_xor("wording").alias("passage")
    )
    common, count = stage_with_count(frequencies.filter(f"count > {_COMMON_ABOVE}"))
    variant_keys = ["item_id", "variant"]

    def count_new_tokens(*extra_keys: str) -> Column:
        previous = F.lag("item_at").over(
            Window.partitionBy(*variant_keys, *extra_keys).orderBy("item_at")
        )
        return F.least("width", F.col("item_at") - previous)

    by_variant = Window.partitionBy(*variant_keys)
    by_common = Window.partitionBy(*variant_keys, "common")
    step = F.col("item_at") - F.lag("item_at").over(by_common.orderBy("item_at"))
    run_tokens = F.sum("common_gain").over(
        Window.partitionBy(*variant_keys, "common", "run")
    )
    totals = {
        "item_words": "sum(gain)",
        "covered": "sum(IF(common, common_gain, 0))",
        "refillable_words": "sum(IF(verbatim, 0, refill_gain))",
        "refillable": "sum(IF(common AND NOT verbatim, common_refill_gain, 0))",
    }
    return (
        sized_join(
            windows, common, count, ["window"], [*variant_keys, "item_at"], "left"
        )
        .withColumn("common", F.col("count").isNotNull())
        .withColumns(
            {"gain": count_new_tokens(), "common_gain": count_new_tokens("common")}
        )
        .withColumn("refill_gain", count_new_tokens("verbatim"))
        .withColumn("common_refill_gain", count_new_tokens("common", "verbatim"))
        .withColumns(
            {name: F.expr(total).over(by_variant) for name, total in totals.items()}
        )
        .selectExpr(
            "*", f"NOT common OR {_COVERAGE} >= {config.min_coverage}D AS leads"
        )
        .withColumn("apart", step > F.col("width"))
        .withColumn("run", F.count_if("apart").over(by_common.orderBy("item_at")))
        .withColumn("instruction", ~F.col("leads") & (run_tokens < config.min_passage))
        .withColumn("passage", F.expr("IF(leads OR instruction, NULL, passage)"))
        .select(
            *windows.drop("wording").columns, *_SIZES, "leads", "instruction", "passage"
        )
    )


def _build_doc_windows(
    docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Build all document windows. With a broadcast join, ``values`` is only computed for hits."""
    return (
        _add_templates(docs.select(_row_key(), "doc_id", "text"))
        .selectExpr("*", "posexplode_outer(template) AS (at, token)")
        .withColumn(
            "length", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
        )
        .filter("at + length <= size(template)")
        .selectExpr(
            *("row_key", "doc_id", "at"),
            _window_hash_sql("at", "length", config),
            "slice(words, at + 1, length) AS values",
        )
    )


def _matches(hits: DataFrame, max_drift: int) -> DataFrame:
    """Cluster window hits into occurrences of an item, and compute match metrics for each.

    Hits form one cluster while the offset between document and item changes by at most
    ``max_drift``. Where an item repeats itself, each token is aligned at the offset with most hits.
    """
    by_shift = Window.partitionBy(*_PAIR).orderBy("shift")
    clustered_hits = (
        hits.repartition("row_key")
        .withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("support", F.count("*").over(by_shift.rangeBetween(0, 0)))
        .withColumn("apart", F.col("shift") - F.lag("shift").over(by_shift) > max_drift)
        .withColumn("place", F.count_if("apart").over(by_shift))
    )
    aligned_tokens = (
        clustered_hits.selectExpr("*", "posexplode(slots) AS (i, slot)")
        .groupBy(*_PAIR, "place", F.expr("item_at + i AS token"), "slot")
        .agg(
            F.expr(
                "max(struct(support, at + i AS at, xxhash64(values[i]) AS value)) AS best"
            ),
            F.bool_or("instruction").alias("instruction"),
            F.expr("bool_or(NOT verbatim) AS refillable"),
        )
    )
    slot_metrics = aligned_tokens.groupBy(*_PAIR, "place", "slot").agg(
        F.count("*").alias("tokens"),
        F.count_if("refillable").alias("refillable"),
        F.min("best.at").alias("first"),
        F.max("best.at").alias("last"),
        F.expr(
            "IF(slot IS NULL, NULL, min(best.value) = max(best.value)) AS consistent"
        ),
        F.expr("bool_or(best.value != slot) AS changed"),
        F.expr(
            "count_if(NOT instruction AND (slot IS NULL OR best.value = slot)) AS quoted"
        ),
    )
    match_metrics = slot_metrics.groupBy(*_PAIR, "place").agg(
        F.expr("min(first) AS start"),
        F.expr("max(last) + 1 AS end"),
        F.expr("sum(tokens) AS covered"),
        F.expr("sum(refillable) AS refillable"),
        F.expr("coalesce(avg(int(consistent)), 1D) AS consistency"),
        F.expr("count_if(changed) AS changed_slots"),
        F.expr("sum(quoted) AS quoted"),
    )
    return match_metrics.selectExpr(
        *("row_key", "doc_id", "item_id", "start", "end", f"{_COVERAGE} AS coverage"),
        *("consistency", "changed_slots", "quoted"),
    )
