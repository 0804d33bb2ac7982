"""Detect and redact personal data (PII) by bootstrapping from well-formed identifiers.

Strict rules find the seeds: email addresses, IP addresses, card numbers and international phone
numbers. Secrets, national ids and account numbers have no distinctive format, so they are seeded
from field labels such as "password: _". The words around each candidate identifier form its context
patterns, such as "call me _", and patterns and values form a bipartite graph. Scores propagate over
it iteratively: patterns are scored by the values they match, and high-confidence patterns label
their unknown values, which may in turn promote more patterns (based on Agichtein and Gravano's
Snowball, 2000).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from shelfscope.llm.documents import (
    wrap_documents,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from shelfscope.scaling.groups import lookup, broadcast_or_salted_join
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.scratch import Stage, materialize_to_scratch, work_tables


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan, which scales to long arrays."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    levels = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(levels, numbers.cast("array<int>"), scan_step)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        doubled = translate(reversed_digits, "0123456789", "0246813579")

        def add_digit(acc: Column, position: Column) -> Column:
            digits = when(position % 2 == 0, doubled).otherwise(reversed_digits)
            return acc + substring(digits, position, 1).cast("int")

        length = F.length(reversed_digits)
        checksum = aggregate(sequence(lit(1), length), lit(0), add_digit)
        return when(length.between(12, 19), checksum % 10 == 0).otherwise(False)

    return _let(reverse(_extract_digits(value)), passes_luhn)


@dataclass(frozen=True)
class _SeedRule:
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_SEED_RULES = (
    _SeedRule(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    _SeedRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
    ),
    _SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _SeedRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = tuple(rule.kind for rule in _SEED_RULES)

# Candidate identifiers: a token containing an @, six or more digits with optional separators,
# or a code of six or more characters that includes a digit.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@-])(?:[\w.%+-]*+@[\w-]++(?:\.[\w-]++)*+"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){5,}+\w*+"
    r"|(?=[A-Za-z_-]*+[0-9])[\w-]{6,}+)"
)
_CONTEXT_CHARACTERS = 64

# Field labels that determine the kind of the identifier following a colon or an equals sign.
_FIELD_LABEL_PATTERNS = {
    "secret": "password|passwd|secret|token|(?:api|access|private|secret)[ _-]?key",
    "national_id": "ssn|social security|passport|cpf|tax id",
    "account": "iban|bank account",
}
# Seeds are matched across all documents, so shorter values could cause false positives.
_MIN_LABELLED_CHARACTERS = 9
# Lower than the strict-rule score, so strict rules take precedence when both apply.
_LABEL_SCORE = 0.95


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control label propagation from the seeds.

    A pattern's confidence for a kind is the total score of its distinct values of that kind,
    divided by the sum of all its known values' scores, its weighted unknown count and ``doubt``.

    Attributes:
        steps: maximum number of propagation iterations. Each one adds semantic drift.
        min_confidence: minimum confidence a pattern needs to label its unknown values.
        unknown_weight: weight of each unknown value as evidence against a pattern.
        doubt: smoothing pseudocount of negative examples, so a few seeds cannot promote a pattern.
    """

    steps: int = 3
    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    doubt: float = 2.0


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end``, ``value`` and surrounding context of each leftmost match."""

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split(text, pattern))
        return _let(gaps_expr, lambda gaps: build_matches(values, gaps))

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _build_span(match: Column, kind: Column, score: Column) -> Column:
    return struct(
        kind.alias("kind"),
        *(match[name].alias(name) for name in ("start", "end", "value")),
        score.alias("score"),
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start and then by kind, with the kinds that have no strict rule last."""

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(PII_KINDS)), span["kind"])
        return struct(span["start"], rank == 0, rank, span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]


def _find_seed_spans(text: Column, rule: _SeedRule) -> Column:
    valid = F.filter(
        _find_matches(text, rule.pattern), lambda match: rule.is_valid(match["value"])
    )
    return transform(valid, lambda match: _build_span(match, lit(rule.kind), lit(1.0)))


def _scan_documents(documents: DataFrame) -> DataFrame:
    """Extract each row's strict-rule ``base_spans`` and candidate identifier ``mentions``."""
    # Cheap prefilter: every identifier contains a digit or an @.
    text_to_scan = when(text_or_empty().rlike("[0-9@]"), col("text")).otherwise("")
    texts = with_columns_once(
        documents.select("doc_id", row_key(), "text"), {"text": text_to_scan}
    )
    base_spans = concat(*(_find_seed_spans(col("text"), rule) for rule in _SEED_RULES))
    return texts.select(
        "doc_id",
        "row_key",
        _sort_spans(base_spans).alias("base_spans"),
        _find_matches(col("text"), _IDENTIFIER_PATTERN).alias("mentions"),
    )


def _find_labelled_mentions(mentions: DataFrame) -> DataFrame:
    """Return the ``value``, ``kind`` and ``score`` of mentions that follow a known field label."""
    template = (
        r"""(?i)(?<!\pL)(?:{})(?:[ _]number| no\.?)?["']?[ \t]*[:=][ \t]*["']?\z"""
    )
    kinds = (
        when(col("before").rlike(template.format(labels)), kind)
        for kind, labels in _FIELD_LABEL_PATTERNS.items()
    )
    candidates = mentions.filter(F.length("value") >= _MIN_LABELLED_CHARACTERS)
    labelled = candidates.select("value", coalesce(*kinds).alias("kind")).dropna()
    return labelled.withColumn("score", lit(_LABEL_SCORE))


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Build (``pattern``, ``value``) edges, deduplicated so repeated mentions add no weight."""
    value = col("value")
    placeholder = when(value.contains("@"), "<address>").when(
        value.rlike("[A-Za-z]"), "<code>"
    )
    line_indices = {"before": -1, "after": 1}
    context_words = {
        side: regexp_extract_all(
            lower(substring_index(side, "\n", index)), lit(r"\pL+"), 0
        )
        for side, index in line_indices.items()
    }
    contexts = mentions.withColumns(
        {"form": placeholder.otherwise("<number>"), **context_words}
    )
    left, second_left = (try_element_at("before", lit(i)) for i in (-1, -2))
    right, second_right = (try_element_at("after", lit(i)) for i in (1, 2))
    space = lit(" ")
    patterns = array(
        concat(left, space, "form"),
        concat(second_left, space, left, space, "form"),
        concat(left, space, "form", space, right),
        concat("form", space, right, space, second_right),
    )
    return contexts.select(
        explode(array_compact(patterns)).alias("pattern"), value
    ).distinct()


def _select_best_kind(scored: DataFrame) -> DataFrame:
    best = scored.groupBy("value").agg(F.max(struct("score", "kind")).alias("best"))
    return best.select("value", "best.kind", "best.score")


def _select_reliable_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet ``min_confidence``, each with its ``kind`` and ``score``."""
    weight = F.sum(coalesce("score", lit(settings.unknown_weight))).alias("weight")
    votes = (
        broadcast_or_salted_join(edges, known_values, ["value"], "left")
        .groupBy("pattern", "kind")
        .agg(weight)
    )
    top_vote = F.max(when(col("kind").isNotNull(), struct("weight", "kind")))
    confidence = top_vote["weight"] / (F.sum("weight") + settings.doubt)
    scored = votes.groupBy("pattern").agg(
        top_vote["kind"].alias("kind"), F.round(confidence, 9).alias("score")
    )
    return scored.filter(col("score") >= settings.min_confidence)


def _propagate_labels(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapConfig, stage: Stage
) -> DataFrame:
    """Return ``known_values`` plus the values discovered by label propagation."""
    for _ in range(settings.steps):
        patterns = stage(_select_reliable_patterns(edges, known_values, settings))
        inferred = _select_best_kind(
            broadcast_or_salted_join(edges, patterns, ["pattern"])
        )
        new_values = stage(inferred.join(known_values, "value", "left_anti"))
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def _detect_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    with work_tables(documents.sparkSession) as stage:
        scanned = stage(_scan_documents(documents))
        mentions = scanned.select("row_key", inline("mentions"))
        all_seeds = scanned.select(inline("base_spans")).select(
            "value", "kind", "score"
        )
        all_seeds = all_seeds.union(_find_labelled_mentions(mentions))
        if seeds is not None:
            all_seeds = all_seeds.union(
                seeds.select("value", "kind", lit(1.0).alias("one")).dropna()
            )
        known_values = _propagate_labels(
            stage(_build_edges(mentions)),
            stage(_select_best_kind(all_seeds)),
            settings,
            stage,
        )

        span = _build_span(struct("start", "end", "value"), col("kind"), col("score"))
        matched_mentions = broadcast_or_salted_join(
            mentions.drop("before", "after"), known_values, ["value"]
        )
        spans_by_row = matched_mentions.groupBy("row_key").agg(
            collect_set(span).alias("recognised")
        )
        spans = concat("base_spans", coalesce("recognised", array()))
        distinct_spans = _let(
            _sort_spans(spans),
            lambda arr: F.filter(arr, lambda x, i: ~x.eqNullSafe(get(arr, i - 1))),
        )
        joined = lookup(scanned.drop("mentions"), spans_by_row, ["row_key"], "left")
        return materialize_to_scratch(
            joined.select(
                "row_key", "doc_id", "base_spans", distinct_spans.alias("spans")
            )
        )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Detect PII spans in each document's full text. Null or empty texts have no spans.

    Patterns are scored on distinct values, so duplicate rows do not affect scores. If two kinds tie
    for a value, the last in alphabetical order is chosen. Spans may overlap.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        seeds: additional known identifiers, with ``value`` and ``kind`` columns. Custom kinds, such
            as customer numbers, are allowed. Rows with a null in either column are ignored.
        settings: label propagation settings.

    Returns:
        ``doc_id``; ``base_spans``, found by the strict rules; and ``spans``, which adds the
        labelled and inferred spans, whose kind may also be ``secret``, ``national_id`` or
        ``account``. Each span has ``kind``, ``start``, ``end`` (exclusive, in code points),
        ``value`` and ``score``. Both arrays are sorted by start, then in ``PII_KINDS`` order.
    """
    return _detect_spans(documents, seeds, settings).drop("row_key")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with a placeholder for the first span's kind."""

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def mask_with_prefix(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        tail = slice_text(array_max(max_ends), size(characters))
        return concat(array_join(transform(spans, mask_with_prefix), ""), tail)

    max_ends_expr = _prefix_scan(spans["end"], greatest)
    return _let(
        split(text, ""),
        lambda chars: _let(max_ends_expr, lambda ends: build_masked_text(chars, ends)),
    )


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and columns.

    Null texts and texts without PII are left unchanged.
    """
    detections = _detect_spans(documents, seeds, settings).filter(size("spans") > 0)
    spans = detections.select("row_key", "spans").dropDuplicates(["row_key"])
    joined = lookup(wrap_documents(documents), spans, ["row_key"], "left")
    text = col("document.text")
    return unwrap_documents(
        joined, when(isnull("spans"), text).otherwise(_mask_spans(text, col("spans")))
    )
