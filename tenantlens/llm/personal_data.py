"""PII detection using regex matching, checksum validation and context-based scoring.

All logic is row-level and uses built-in expressions, so there is no shuffle. The patterns use
possessive quantifiers and match only from the start of a run of their characters, which keeps
matching linear and avoids stack overflows on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.expressions import let, prefix_scan

SPANS_SCHEMA = (
    "array<struct<start: int, precedence: int, end: int, kind: string, score: double>>"
)

# Context window size (characters on each side of a span) and score adjustments for keyword matches.
CONTEXT_WIDTH = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    `pattern` matches candidate spans, and those that pass `check` get the base `score`. A nearby
    `support` keyword raises the score and a `doubt` keyword lowers it; both are regex alternations.
    Texts that do not contain `needle` are skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    support: str
    doubt: str = "example|sample|dummy|test"
    needle: str = ""


def passes_luhn(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = _sum(F.transform(F.reverse(_digits(value)), luhn_term))
    return F.when(_digit_count(value).between(12, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Return whether the value, ignoring spaces, is an IBAN with valid ISO 13616 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        remainder = F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        return F.length(iban).between(15, 34) & (remainder == 1)

    return let(F.replace(value, F.lit(" ")), is_valid)


def passes_routing_check(value: Column) -> Column:
    """Return whether a bank routing number's 3-7-1 weighted digit sum is a multiple of 10."""
    terms = F.transform(
        _digits(value), lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
    )
    return _sum(terms) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


# An IPv4 octet: a number up to 255, with optional leading zeros.
OCTET_PATTERN = r"(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?"
PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        score=0.85,
        support="e-?mail|mailto|contact|write|courriel|correo",
        needle="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
        score=0.75,
        support="ip|host|server|client|address|login",
        doubt="version|release|build|section|chapter",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        passes_luhn,
        score=0.8,
        support="card|visa|mastercard|amex|credit|debit|cvv|karte|carte|tarjeta",
        doubt="order|invoice|tracking|serial|isbn|imei",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
        score=0.75,
        support=PHONE_WORDS,
        needle="+",
    ),
    Recogniser(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        passes_mod_97,
        score=0.8,
        support="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        score=0.4,
        support="ssn|social security|taxpayer",
    ),
    Recogniser(
        "routing",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        passes_routing_check,
        score=0.3,
        support="routing|aba|transit",
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        score=0.4,
        support=PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column with the (kind, start, end, score) of each PII match in the full `text`.

    Offsets are in code points, end exclusive. Each recogniser takes its leftmost non-overlapping
    matches; a match that fails validation is dropped without trying a shorter one. Spans are sorted
    by start, then by `recognisers` order, and different kinds may overlap. At the default
    `min_score`, a `doubt` keyword alone removes no span, while ssn, routing and local_phone matches
    require a `support` keyword.

    Null text yields no spans. Duplicate rows are kept, and an existing `spans` column is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = F.concat(
        *(_find_spans(text, recogniser, i) for i, recogniser in enumerate(recognisers))
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        accepted, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return docs.withColumn("spans", spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as [EMAIL], skipping spans inside earlier ones."""

    def build_redacted_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            cursor = max_ends[index]
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = F.substr(
                text, cursor + 1, F.greatest(span["start"] - cursor, F.lit(0))
            )
            return F.when(span["end"] > cursor, F.concat(gap, placeholder))

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    return let(prefix_scan(spans["end"], F.greatest), build_redacted_text)


def _find_spans(text: Column, recogniser: Recogniser, precedence: int) -> Column:
    """Return the validated, scored spans for one recogniser.

    Gaps and matches alternate, so offsets are the cumulative sum of their lengths.
    """

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, index: Column) -> Column:
            end = ends[index + 1]
            score = _score_with_context(recogniser, gaps[index], gaps[index + 1])
            fields = (
                end - F.length(match),
                F.lit(precedence),
                end,
                F.lit(recogniser.kind),
                score,
            )
            return F.when(recogniser.check(match), F.struct(*fields))

        deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            let(deltas, lambda lengths: prefix_scan(lengths, add)),
            lambda ends: F.transform(
                matches, lambda match, index: build_span(ends, match, index)
            ),
        )

    def get_valid_spans(matches: Column) -> Column:
        located = let(
            F.split(text, recogniser.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, F.array_compact(located).cast(SPANS_SCHEMA))

    candidates = F.regexp_extract_all(text, F.lit(recogniser.pattern), 0)
    spans = F.when(text.contains(recogniser.needle), let(candidates, get_valid_spans))
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    width = F.lit(CONTEXT_WIDTH)
    context = F.lower(F.concat_ws(" ", F.right(before, width), F.left(after, width)))

    def score_keywords(keywords: str, weight: float) -> Column:
        return F.when(
            context.rlike(rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"), weight
        ).otherwise(0.0)

    score = (
        recogniser.score
        + score_keywords(recogniser.support, CONTEXT_BOOST)
        - score_keywords(recogniser.doubt, CONTEXT_PENALTY)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)
