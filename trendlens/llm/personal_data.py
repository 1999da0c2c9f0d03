"""Finding and redacting personal data, with SQL functions alone.

Four fixed rules give the base findings, which always stand. Besides, loose generators propose spans that may
overlap each other, boosted trees judge each by its format and the words around it, and a threshold that is
calibrated on held-out texts selects the spans to add. All of it is one projection, so nothing is shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    forall,
    format_string,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from trendlens.llm.boosted_trees import (
    MAX_FEATURE_VALUE,
    Tree,
    fit_trees,
    predict_margin,
)
from trendlens.llm.calibration import (
    Calibration,
    calibrate,
    is_calibration_holdout,
    compute_span_margins,
)
from trendlens.llm.rows import bounded_sample, pack_rows, text_or_empty, unpack_rows
from trendlens.llm.spans import let, matches, drop_nested_spans, replace_spans
from trendlens.scratch import materialize

MIN_RECALL = 0.95
MAX_EXAMPLES = 50_000
CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(12, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


# Each kind's pattern, and the test that a match must pass. The look-behinds and possessive repeats change no match.
# They keep a long run of letters or digits from taking quadratic time or overflowing the stack.
_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_DOT_PATTERN = r"(?:\.| dot | ?[\[({]dot[\])}] ?)"
_CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)*+",
    ),
    ("ip", r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+"),
    ("card", r"[0-9]{4}(?<![0-9]{5})(?:[ ./-]?[0-9]{4}){3}"),
    ("phone", r"[+(0-9][ ()./0-9-]{5,18}[0-9](?![0-9])"),
    ("national_id", r"[0-9]{3}(?<![0-9]{4})[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    ("iban", r"[A-Z]{2}(?<!\w..)[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"),
    ("birth_date", r"[0-9](?<![0-9]{2})[0-9]{0,3}+[./-][0-9]{1,2}[./-][0-9]{2,4}"),
]
# No rule or generator matches a text without one of these.
_TRIGGER_CHAR_PATTERN = r"[0-9@:\[({]"

# Words that tell what a nearby number is: first the personal ones, kind by kind, then the harmless ones.
_CONTEXT_KEYWORD_PATTERNS = [
    "mail|contact|write|reach|correo",
    "ip|host|client|address|login",
    "card|visa|credit|karte|carte|tarjeta",
    "phone|tel|tél|call|mobile|cell|fax|dial|handy|móvil",
    "ssn|social|security|passport|taxpayer",
    "iban|account|transfer|konto|compte|cuenta",
    "born|birth|dob|geboren|naissance|nacido",
    "order|invoice|ticket|serial|isbn|sku|part|ref|tracking|item",
    "version|release|build|published|updated|page|total|price|amount|time",
]

BASE_KINDS = tuple(_RULES)
KINDS = tuple(kind for kind, _ in _CANDIDATE_PATTERNS)


class PersonalDataModel(NamedTuple):
    """Fitted trees with their calibration."""

    trees: list[Tree]
    calibration: Calibration


def fit_personal_data(
    annotated: DataFrame,
    min_recall: float = MIN_RECALL,
    max_examples: int = MAX_EXAMPLES,
) -> PersonalDataModel:
    """Fit a model on texts whose personal data is marked: ``text``, and ``spans`` of ``kind``, ``start`` and ``end``.

    A candidate is true if exactly it is marked. The trees learn from at most ``max_examples`` candidates, and all
    candidates of the held-out texts set the threshold. If none of these is true, the model adds nothing.
    Recall counts every marked span of these texts, so one that no rule or generator finds is a miss.
    """
    held_out = is_calibration_holdout(col("text")).alias("held_out")
    is_marked = exists(
        "spans", lambda span: _make_span(span["kind"], span) == col("span")
    )
    examples = materialize(
        annotated.select(
            "spans",
            held_out,
            xxhash64("text").alias("text"),
            inline(_find_candidates(text_or_empty())),
        )
        .withColumn("label", coalesce(is_marked, lit(False)))
        .drop("spans")
    )
    sample = bounded_sample(
        examples.filter(~col("held_out")), max_examples, "text", "span"
    )
    rows = sample.select("features", "label").collect()
    trees = fit_trees(
        np.array([row.features for row in rows]), np.array([row.label for row in rows])
    )
    margins = predict_margin(trees, col("features")).alias("margin")
    scored = materialize(
        examples.filter("held_out").select("text", "span", margins, "label")
    )
    judged = col("span").withField("margin", col("margin"))
    proposed = (
        scored.filter("label")
        .groupBy("text")
        .agg(collect_set(judged).alias("candidates"))
    )
    marked = annotated.filter(
        is_calibration_holdout(col("text")) & (size("spans") > 0)
    ).select(
        "spans",
        _find_base_spans(text_or_empty()).alias("base"),
        xxhash64("text").alias("text"),
    )
    return PersonalDataModel(
        trees,
        calibrate(
            scored,
            min_recall,
            compute_span_margins(marked.join(proposed, "text", "left")),
        ),
    )


def with_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add or replace ``base_spans``, found by the rules, and ``spans``, which also holds those that the trees select.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the whole text. A selected span
    that lies within another is left out. A null or empty text has none. Repeated rows and other columns stay.
    """

    def is_selected(candidate: Column) -> Column:
        probability = model.calibration.probability(
            predict_margin(model.trees, candidate["features"])
        )
        return probability >= model.calibration.threshold

    def flagged(spans: Column, is_base: bool) -> Column:
        return transform(spans, lambda span: span.withField("base", lit(is_base)))

    text = text_or_empty()
    selected = F.filter(_find_candidates(text), is_selected)["span"]
    found = drop_nested_spans(
        concat(flagged(_find_base_spans(text), True), flagged(selected, False)),
        lambda span: span["base"],
    )
    # Exploding one value makes it a real column, which the optimizer cannot inline into each of its uses.
    rows = pack_rows(
        docs,
        explode(
            array(when(text.rlike(_TRIGGER_CHAR_PATTERN), found).otherwise(array()))
        ).alias("found"),
    )
    base = F.filter("found", lambda span: span["base"])
    base_spans, spans = (
        transform(each, lambda span: span.dropFields("base"))
        for each in (base, col("found"))
    )
    return unpack_rows(rows, base_spans=base_spans, spans=spans)


def redact(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Like :func:`with_personal_data`, and add or replace ``redacted``: the text with ``[KIND]`` for each finding.

    Findings that overlap or touch become one mark. A null text stays null.
    """
    marked = replace_spans(
        col("text"),
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return with_personal_data(docs, model).withColumn("redacted", marked)


def _make_span(kind: Column, place: Column) -> Column:
    return struct(
        kind.alias("kind"),
        *(place[edge].cast("int").alias(edge) for edge in ("start", "end")),
    )


def _find_base_spans(text: Column) -> Column:
    def of_rule(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid = F.filter(matches(text, pattern), lambda match: is_valid(match["value"]))
        return transform(valid, lambda match: _make_span(lit(kind), match))

    return concat(*(of_rule(kind, *rule) for kind, rule in _RULES.items()))


def _find_candidates(text: Column) -> Column:
    """Return the ``span`` and ``features`` of everything that a generator proposes."""

    def proposed(kind: str, pattern: str) -> Column:
        return transform(
            matches(text, pattern, CONTEXT_CHARS),
            lambda match: match.withField("kind", lit(kind)),
        )

    return transform(
        concat(*(proposed(*generator) for generator in _CANDIDATE_PATTERNS)),
        lambda match: struct(
            _make_span(match["kind"], match).alias("span"),
            _extract_features(match).alias("features"),
        ),
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    groups = transform(regexp_extract_all(value, lit("[0-9]+"), 0), length)
    group_lengths = let(
        groups, lambda sizes: array(get(sizes, 0), array_min(sizes), array_max(sizes))
    )
    counts = [
        regexp_count(value, lit(part))
        for part in (".", "[0-9]", "[0-9]+", "[A-Za-z]", " ", r"\.", "-", ":")
    ]
    flags = [
        *(match["kind"] == kind for kind in KINDS),
        *(
            value.rlike(shape)
            for shape in (
                r"^\+",
                "^0",
                r"\([0-9]+\)",
                "/",
                rf"{_DOT_PATTERN}[a-z]{{2,6}}$",
            )
        ),
        _is_card(value),
        _is_ip(value),
        before.rlike(r"(?:\w|[0-9][ ./:-])\z"),
        after.rlike(r"^(?:\w|[ ./:-][0-9])"),
        *(lower(before).rlike(rf"\b(?:{cues})") for cues in _CONTEXT_KEYWORD_PATTERNS),
    ]
    features = concat(group_lengths, array(*counts), array(*flags).cast("array<int>"))
    return transform(
        features,
        lambda feature: least(coalesce(feature, lit(0)), lit(MAX_FEATURE_VALUE)),
    )
