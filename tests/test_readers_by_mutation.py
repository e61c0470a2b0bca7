"""Fuzz tests comparing parsers with Python references on thousands of mutated synthetic values."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.functions import dates, numbers
from tests.support import apply_column_function

MUTATION_CHARS = (
    "0123456789" * 3 + " \t\n.,-+/:TZeR$APMapm\N{FULLWIDTH DIGIT ONE}\N{NO-BREAK SPACE}"
)
SAMPLE_TIMESTAMPS = ["02/29/2024 12:05 AM", "1/3/2099 1:59 pm", "06/15/1911 07:30 PM"]


def mutate_samples(samples, count=20000):
    rng, mutated_samples = random.Random(7), set()
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(text) + 1)
            inserted = rng.choice(
                ["", rng.choice(MUTATION_CHARS), rng.choice(MUTATION_CHARS)]
            )
            text = text[:start] + inserted + text[start + rng.randrange(2) :]
        mutated_samples.add(text)
    return mutated_samples


def fields(pattern, text):
    match = re.fullmatch(pattern, text.strip(" "), re.ASCII | re.DOTALL)
    if not match:
        raise ValueError(text)
    return match.groups()


def require_in_range(low, value, high):
    if not low <= value <= high:
        raise ValueError(value)
    return value


def read_integer(text):
    return require_in_range(-(2**31), int(*fields(r"([+-]?\d+)", text)), 2**31 - 1)


def read_money(text):
    text = text.replace("R$", "").replace(" ", "")
    if "," in text:
        text = text.replace(".", "").replace(",", ".")
    amount = Decimal(*fields(r"([+-]?(?:\d+\.?\d*|\.\d+))", text))
    limit = Decimal("9999999999999.99")
    return require_in_range(-limit, amount.quantize(limit, ROUND_HALF_UP), limit)


def read_date(text):
    year, month, day = map(int, fields(r"(\d{4})-(\d\d)-(\d\d)(?:[ T].*)?", text))
    return date(require_in_range(1900, year, 2099), month, day)


def read_day_first_date(text):
    day, month, year = map(int, fields(r"(\d\d?)/(\d\d?)/(\d{4})", text))
    return date(require_in_range(1900, year, 2099), month, day)


def read_time(text):
    *parts, am_pm = fields(r"(?i)(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d) ([AP])M", text)
    month, day, year, hour, minute = map(int, parts)
    hour = require_in_range(1, hour, 12) % 12 + (12 if am_pm in "Pp" else 0)
    return datetime(require_in_range(1900, year, 2099), month, day, hour, minute)


@pytest.mark.parametrize(
    ("function", "plain", "samples"),
    [
        (numbers.parse_integer, read_integer, ["7", "-12", "2147483647"]),
        (
            numbers.parse_money,
            read_money,
            ["R$ 2.340,75", "-0.995", "5", "9999999999999.99"],
        ),
        (
            dates.parse_date,
            read_date,
            ["2024-02-29", "1900-01-31 10:00", "2099-12-01T"],
        ),
        (
            dates.parse_day_first_date,
            read_day_first_date,
            ["31/03/2024", "1/2/1900", "15/6/2011"],
        ),
        (dates.parse_time, read_time, SAMPLE_TIMESTAMPS),
    ],
    ids=["integer", "money", "date", "day_first_date", "time"],
)
def test_parser_matches_python_reference(spark, function, plain, samples):
    def get_expected(text):
        try:
            return plain(text)
        except ValueError:
            return None

    actual = apply_column_function(spark, function, mutate_samples(samples))
    assert {
        text: value for text, value in actual.items() if value != get_expected(text)
    } == {}
    assert 200 < sum(value is not None for value in actual.values()) < len(actual) - 200
