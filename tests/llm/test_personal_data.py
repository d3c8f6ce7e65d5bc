"""Test PII spans against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from rooftree.llm.personal_data import find_personal_data, mask_personal_data
from rooftree.llm.queries import personal_data_spans
from tests.llm.corpus import make_documents

CARD = "4111 1111-1111 1111"
SHORT_CARD = "378282246310005"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def test_context_keywords_raise_or_lower_score(spark):
    spans_df = find_personal_data(
        make_documents(spark, ["1.2.3.4", "host 1.2.3.4", "version 1.2.3.4"])
    )
    assert [row.spans[0].score for row in sorted(spans_df.collect())] == [80, 100, 50]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_personal_data(empty_df).isEmpty()
        and mask_personal_data(empty_df).isEmpty()
    )
