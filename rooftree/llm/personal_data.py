"""PII detection and masking using only built-in Spark expressions, with no shuffle.

Each recognizer's regex yields its leftmost non-overlapping matches as candidates. A validator, such
as the Luhn or mod-97 checksum, drops invalid ones. Context keywords then raise or lower the score:
15 digits that pass Luhn are detected as a card number after "amex", but not on their own.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.columns import let, prefix_scan, text_or_empty
from rooftree.llm.tables import select_texts
from rooftree.session import with_pushdown_barrier

SCORE_THRESHOLD = 50

# Context window size on each side of a match, and the score adjustment for a keyword inside it.
_CONTEXT_CHARS = 40
_CUE_POINTS = 30

_CARD_CUES = "card|visa|mastercard|amex|diners|credit|debit"
_PHONE_CUES = "phone|tel|mobile|call|fax"

# Keywords suggesting that a number identifies an object rather than a person.
_NEGATIVE_CUES = "order|invoice|serial|version|isbn|sku|tracking"

# These patterns use possessive quantifiers and anchor to the start of a run. This does not affect
# the matches, but keeps matching linear-time and avoids stack overflows on long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_SSN = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"

# Card or phone numbers adjacent to another number, which the patterns above would match as one.
_LISTED_CARD = r"(?<=[0-9] )[0-9]{16}\b|\b[0-9]{16}(?= [0-9])"
_LISTED_PHONE = r"\+[0-9]{1,3} \([0-9]{2,4}\) [0-9]{3}-[0-9]{4}(?=\.? [0-9])"

# Every built-in pattern requires one of these characters, and most texts contain none.
_PREFILTER_PATTERN = "[0-9@]"

_SPANS_TYPE = "array<struct<kind string, start int, end int, score int, start_byte int, end_byte int>>"


class Recognizer(NamedTuple):
    """A PII detection rule. ``score`` (0-100) is a valid match's score before context keywords."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    cues: str


def passes_luhn(digits: Column) -> Column:
    def add_digit(total: Column, position: Column) -> Column:
        digit = F.ascii(F.substring(digits, -position, 1)) - ord("0")
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return total + F.when(position % 2 == 0, doubled).otherwise(digit)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 checksum: move the first four characters last and expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda match: let(_extract_digits(match), is_valid)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


# These meet the default threshold regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer("email", _EMAIL, lambda _: F.lit(True), 90, "e-?mail|contact|write"),
    Recognizer("ip", _IP, _is_ip, 80, "ip|address|host|client|login"),
    Recognizer("card", _DIGIT_RUN, _make_card_validator(16, 19), 80, _CARD_CUES),
    Recognizer("phone", _PHONE, _is_phone, 80, _PHONE_CUES),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer("iban", _IBAN, _is_iban, 70, "iban|account|bank|transfer"),
    Recognizer("short_card", _DIGIT_RUN, _make_card_validator(13, 15), 30, _CARD_CUES),
    Recognizer(
        "listed_card", _LISTED_CARD, _make_card_validator(16, 16), 60, _CARD_CUES
    ),
    Recognizer("listed_phone", _LISTED_PHONE, _is_phone, 60, _PHONE_CUES),
    Recognizer("ssn", _SSN, _is_ssn, 40, "ssn|social security|taxpayer"),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` scoring at least ``threshold``.

    Each span has ``kind``, ``score``, and zero-based, end-exclusive offsets in both code points and
    UTF-8 bytes. Spans are ordered by recognizer, then start; spans of different kinds may overlap.
    Texts are never truncated, and null or empty texts have no spans. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    spans = let(F.col("text"), lambda text: _detect_spans(text, recognizers, threshold))
    return with_pushdown_barrier(
        select_texts(docs).select("doc_id", spans.alias("spans")), "spans"
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share the first span's tag. Null texts and texts without PII are unchanged.
    """

    def mask(text: Column) -> Column:
        detected = _detect_spans(text, recognizers, threshold)
        return let(
            detected, lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans))
        )

    return docs.withColumn("text", F.coalesce(let(text_or_empty(), mask), "text"))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: int
) -> Column:
    candidates = F.flatten(
        F.array_compact(F.array(*(_candidate_spans(text, r) for r in recognizers)))
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= threshold)
    may_match = (
        text.rlike(_PREFILTER_PATTERN)
        if set(recognizers) <= set(RECOGNIZERS)
        else F.lit(True)
    )
    return F.when(may_match, accepted).otherwise(F.array().cast(_SPANS_TYPE))


def _candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return an array with one span per match (null if invalid), or null if nothing matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            deltas = F.transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return prefix_scan(deltas, operator.add)

        def build_span(end: Column, i: Column) -> Column:
            match = matches[i]
            fields = {
                "kind": F.lit(recognizer.name),
                "start": end[0] - F.length(match),
                "end": end[0],
                "score": _score(recognizer, gaps[i], gaps[i + 1]),
                "start_byte": end[1] - F.octet_length(match),
                "end_byte": end[1],
            }
            aliased = [field.alias(name) for name, field in fields.items()]
            return F.when(recognizer.is_valid(match), F.struct(*aliased))

        ends = F.zip_with(
            compute_ends(F.length),
            compute_ends(F.octet_length),
            lambda a, b: F.array(a, b),
        )
        return F.transform(ends, build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def score_cues(cues: str) -> Column:
        return F.when(context.rlike(rf"(?i)\b(?:{cues})\b"), _CUE_POINTS).otherwise(0)

    return F.least(
        recognizer.score + score_cues(recognizer.cues) - score_cues(_NEGATIVE_CUES),
        F.lit(100),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing by byte offset because character indexing needs a scan."""

    def rebuild_text(raw: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            unmasked = F.substring(
                raw, prev_end + 1, span["start_byte"] - prev_end
            ).cast("string")
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start_byte"] >= prev_end, F.concat(unmasked, tag))

        suffix = F.substr(raw, F.array_max(max_ends) + 1).cast("string")
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end_byte"], F.greatest),
            lambda max_ends: let(
                text.cast("binary"),
                lambda raw: rebuild_text(raw, sorted_spans, max_ends),
            ),
        )

    return let(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]), mask_sorted_spans
    )
