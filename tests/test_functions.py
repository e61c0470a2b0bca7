"""Edge-case tests for column functions with ANSI mode on and off. Malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, labels, numbers, text
from starmart.functions.figures import (
    METRIC_TYPE,
    PRECISE_METRIC_TYPE,
    precise_ratio,
    ratio,
)
from starmart.rules import DEFAULT_RULES
from tests.support import apply_column_function, collect_sorted_rows

UNKNOWN = "Nao Informado"


def make_unparseable_cases(*values):
    return dict.fromkeys([None, "", " ", "-", *values])


CASES = {
    "fold": (
        text.fold,
        {
            None: "",
            " Ração ": " RACAO ",
            "Rac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o": "RACAO",
            "pingüim ñ": "PINGUIM N",
            "øre": "ØRE",
        },
    ),
    "norm": (text.norm, {None: "", "  é ": "E", "\té": "\tE"}),
    "clean_name": (
        partial(text.clean_name, noise=DEFAULT_RULES.name_noise),
        {
            " Loja  Içara/SC ": "LOJA ICARA",
            "Içara/sc": "ICARA/SC",
            "a   b": "A  B",
            "/SC": "",
        },
    ),
    "repair_charset": (
        text.repair_charset,
        {
            None: "",
            "RaÃ§Ã£o": "Ração",
            "RAÇÃO": "RAÇÃO",
            "ÃÃ©x": "Ãéx",
            "Ã\x83Â©": "Ã©",
        },
    ),
    "integer": (
        numbers.parse_integer,
        {" 7 ": 7, "0": 0, "+3": 3, "-2147483648": -(2**31), "0" * 30 + "1": 1}
        | make_unparseable_cases(
            "2147483648", "2.500", "7.", "7\t", "7\n", "1 2", "\N{DEVANAGARI DIGIT ONE}"
        ),
    ),
    "grouped_integer": (
        numbers.parse_grouped_integer,
        {"52.000": 52000, "1.234.567": 1234567, " 980": 980}
        | make_unparseable_cases(".", "1,000"),
    ),
    "weight": (
        partial(numbers.parse_decimal, result=numbers.WEIGHT),
        {
            " 0.85": Decimal("0.85"),
            ".33335": Decimal("0.3334"),
            "-.00005": Decimal("-0.0001"),
        }
        | make_unparseable_cases(
            "0,85", "60%", "100", "99.99995", "1e-1", "1.2.3", "+-1", ".", "0 .5"
        ),
    ),
    "money": (
        numbers.parse_money,
        {
            "R$ 2.340,75": Decimal("2340.75"),
            "2340.75": Decimal("2340.75"),
            "9,9": Decimal("9.90"),
            "-R$5,005": Decimal("-5.01"),
            "2.500": Decimal("2.50"),
            "2,340.75": Decimal("2.34"),
            "1 000R$": Decimal("1000"),
            "9999999999999.99": Decimal("9999999999999.99"),
            "0." + "0" * 2 + "4" + "9" * 50: Decimal("0.00"),
        }
        | make_unparseable_cases(
            "R$ -",
            "r$ 5",
            "5R",
            "$5",
            "R $5",
            "1,2,3",
            "1e3",
            "5-",
            "9999999999999.995",
        ),
    ),
    "money_with_dot_groups": (
        partial(numbers.parse_money, dot_groups=True),
        {
            "R$ 2.500": 2500,
            "1.234.567": 1234567,
            "-2.500": -2.5,
            "1234.500": 1234.5,
            "2.50": 2.5,
        },
    ),
    "time": (
        dates.parse_time,
        {
            "07/04/2021 12:05 AM": datetime(2021, 7, 4, 0, 5),
            "07/04/2021 12:05 PM": datetime(2021, 7, 4, 12, 5),
            " 7/4/2021 2:05 pm ": datetime(2021, 7, 4, 14, 5),
            "03/10/2024 02:30 AM": datetime(2024, 3, 10, 2, 30),
            "1/1/1900 12:00 am": datetime(1900, 1, 1),
        }
        | make_unparseable_cases(
            *(
                "24/07/2021 02:05 PM",
                "02/29/2023 1:00 AM",
                "1/1/2100 1:00 AM",
                "1/1/2024 0:30 AM",
            ),
            *(
                "1/1/2024 1:5 AM",
                "1/1/2024  1:05 AM",
                "1/1/2024 1:05 AM\n",
                "2024-01-01 10:00",
            ),
        ),
    ),
    "day_first_time": (
        partial(dates.parse_time_day, day_first=True),
        {"24/07/2021 02:05 PM": date(2021, 7, 24)}
        | make_unparseable_cases("07/24/2021 02:05 PM"),
    ),
    "date": (
        dates.parse_date,
        dict.fromkeys(
            ["2024-02-29", " 2024-02-29 junk", "2024-02-29T"], date(2024, 2, 29)
        )
        | make_unparseable_cases(
            "2023-02-29", "2024-2-29", "2024-02-29x", "\t2024-02-29"
        )
        | make_unparseable_cases("1899-12-31", "2024"),
    ),
    "day_first_date": (
        dates.parse_day_first_date,
        {" 1/2/2024": date(2024, 2, 1)}
        | make_unparseable_cases("02/13/2024", "1/2/24", "1/2/2024 10:00"),
    ),
    "date_key": (
        lambda column: dates.date_key(dates.parse_date(column)),
        {"2024-02-29": 20240229, "": -1, None: -1},
    ),
    "category": (
        partial(labels.classify, rules=DEFAULT_RULES.categories),
        {
            "ração medicamentosa": "Medicamento",
            "petisco para cão": "Petisco",
            "brinquedo para gato": "Racao",
            "Serviços": "Servico",
            "outros": UNKNOWN,
            None: UNKNOWN,
        },
    ),
    "category_with_ra_last": (
        partial(
            labels.classify, rules=DEFAULT_RULES.with_category_last("RA").categories
        ),
        {"brinquedo para gato": "Brinquedo", "RAÇÃO seca": "Racao"},
    ),
    "channel": (
        partial(labels.classify, rules=DEFAULT_RULES.channels),
        {
            "app do whats": "WhatsApp",
            " app ": "App",
            "Loja Física": "Loja Fisica",
            "": UNKNOWN,
        },
    ),
    "flag": (
        partial(
            labels.yes_no_flag, yes=DEFAULT_RULES.yes_tokens, no=DEFAULT_RULES.no_tokens
        ),
        {
            " sim ": "Sim",
            "x": "Sim",
            "Não": "Nao",
            "0": "Nao",
            "yes": UNKNOWN,
            None: UNKNOWN,
        },
    ),
    "size_band": (
        lambda c: labels.size_band(
            numbers.parse_integer(c), DEFAULT_RULES.medium_floor_m2
        ),
        {
            "149": "Pequena",
            "150": "Media",
            "400": "Media",
            "401": "Grande",
            "": UNKNOWN,
        },
    ),
    "tier": (labels.tier_label, {" Topázio": "TOPAZIO", " ": "NAO INFORMADO"}),
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.mark.parametrize("case", CASES)
def test_column_function_handles_edge_cases(session, case):
    function, expected = CASES[case]
    assert apply_column_function(session, function, expected) == expected


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def make_decimal_df(session, rows, columns):
    values = ", ".join(str(tuple(map(str, row))) for row in rows)
    string_df = session.sql(f"VALUES {values}").toDF(*columns)
    return string_df.select(*(F.col(name).cast("decimal(38,6)") for name in columns))


def test_ratio_is_rounded_once_from_exact_quotient(session):
    rng = random.Random(1)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (10**13, "0.000001"),
        (10**25, 3 * 10**24),
    ]
    pairs += [(5 * 10**17 - 1, 10**20), (1 - 5 * 10**17, 10**20)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 400)) for _ in range(200)]
    df = make_decimal_df(session, pairs, "ab")
    for a, b, actual in collect_sorted_rows(df.withColumn("figure", ratio("a", "b"))):
        assert Fraction(actual) == round_half_up(Fraction(a) / Fraction(b), 2)


def test_ratio_returns_null_for_zero_or_null_divisor(session):
    df = make_decimal_df(session, [(1, 0)], "ab").withColumn(
        "c", F.lit(None).cast("int")
    )
    ratios_df = df.select(
        ratio("a", "b"), ratio("a", "c"), precise_ratio("a", "b")
    ).toDF(*"xyz")
    assert collect_sorted_rows(ratios_df) == [(None, None, None)]


@pytest.mark.parametrize(
    "result", [METRIC_TYPE, PRECISE_METRIC_TYPE], ids=["two", "six"]
)
def test_precise_ratio_difference_is_rounded_once(session, result):
    rng = random.Random(2)
    # In the first two rows, the quotients are repeating decimals that differ by exactly 0.005.
    rows = [
        ("1.015", 3, 1, 3),
        (1, 600, -1, 300),
        (3 * 10**15, 10**14 + 1, 10**15, 7 * 10**13),
    ]
    rows += [tuple(rng.randint(1, 600) for _ in range(4)) for _ in range(200)]
    diff = (precise_ratio("a", "b") - precise_ratio("c", "d")).cast(result)
    for *operands, actual in collect_sorted_rows(
        make_decimal_df(session, rows, "abcd").withColumn("gap", diff)
    ):
        a, b, c, d = map(Fraction, operands)
        assert Fraction(actual) == round_half_up(a / b - c / d, result.scale)


def test_fold_uppercases_before_stripping_diacritics(spark):
    expected = {
        "pe\u1e97isco": "PETISCO",
        "\u01f0": "J",
        "\u0345": "\N{GREEK CAPITAL LETTER IOTA}",
    }
    assert apply_column_function(spark, text.fold, expected) == expected
