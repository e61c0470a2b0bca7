"""Business rules: labels, classification rules, size bands and reporting dates."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import date

# Placeholders for values that are missing or match no rule.
UNKNOWN_KEY = -1
UNKNOWN_CODE = "N/I"
UNKNOWN_LABEL = "Nao Informado"
UNKNOWN_TIER = "NAO INFORMADO"

# Labels for flags and report summary rows.
YES = "Sim"
NO = "Nao"
NETWORK = "REDE"
TOTAL = "Total"

# Store size bands, smallest first.
SMALL = "Pequena"
MEDIUM = "Media"
LARGE = "Grande"

# Month and weekday names, starting from January and Monday.
MONTH_NAMES = (
    "Janeiro Fevereiro Marco Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
).split()
DAY_NAMES = "Segunda Terca Quarta Quinta Sexta Sabado Domingo".split()


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date


@dataclass(frozen=True)
class TokenRule:
    """A rule mapping normalised text containing ``token`` to ``label`` and its parent ``group``."""

    token: str
    label: str
    group: str


@dataclass(frozen=True)
class Rules:
    """Configuration for label standardisation, number parsing and reporting dates.

    Order matters in ``categories`` and ``channels`` because the first matching rule applies.
    For example, medicated feed contains both MED and RA, and WHATSAPP contains APP.
    """

    categories: tuple[TokenRule, ...] = (
        TokenRule("MED", "Medicamento", "Saude e Higiene"),
        TokenRule("PETISC", "Petisco", "Alimentacao"),
        TokenRule("RA", "Racao", "Alimentacao"),
        TokenRule("HIG", "Higiene", "Saude e Higiene"),
        TokenRule("BRINQ", "Brinquedo", "Bem-estar"),
        TokenRule("ACESS", "Acessorio", "Bem-estar"),
        TokenRule("SERV", "Servico", "Bem-estar"),
    )
    channels: tuple[TokenRule, ...] = (
        TokenRule("WHATS", "WhatsApp", "WhatsApp"),
        TokenRule("APP", "App", "Digital"),
        TokenRule("SITE", "Site", "Digital"),
        TokenRule("LOJA", "Loja Fisica", "Loja Fisica"),
        TokenRule("TEL", "Telefone", "Telefone"),
    )
    # Discount flag values that mean yes and no, matched against the whole value.
    yes_tokens: tuple[str, ...] = ("S", "SIM", "1", "X", "TRUE", "V")
    no_tokens: tuple[str, ...] = ("N", "NAO", "0", "FALSE", "F")
    # Noise substrings added to store names during order entry.
    name_noise: tuple[str, ...] = ("/SC",)
    # Minimum and maximum sales floor area of a medium store, in square metres.
    medium_floor_m2: tuple[int, int] = (150, 400)
    # Whether the dot in an amount such as 2.500 is a thousands separator, not a decimal point.
    dot_groups: bool = False
    # Date range of the staged orders, and their extraction date.
    order_period: Period = Period(date(2023, 9, 1), date(2024, 3, 31))
    cut_off: date = date(2024, 4, 22)
    # Models are trained on orders placed before this date and evaluated on the rest.
    holdout_from: date = date(2024, 2, 1)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object whose fields override the defaults.

        A rule is ``[token, label, group]``, a period ``[first, last]`` and a date ``yyyy-mm-dd``.
        """
        parsers = {
            "categories": lambda rules: tuple(TokenRule(*rule) for rule in rules),
            "channels": lambda rules: tuple(TokenRule(*rule) for rule in rules),
            "order_period": lambda dates: Period(*map(date.fromisoformat, dates)),
            "cut_off": date.fromisoformat,
            "holdout_from": date.fromisoformat,
            "dot_groups": bool,
        }
        return cls(
            **{
                key: parsers.get(key, tuple)(raw)
                for key, raw in json.loads(text).items()
            }
        )

    @property
    def base_calendar(self) -> Period:
        """The date range the calendar always covers, including dates with no orders."""
        return Period(self.order_period.first, self.cut_off)

    def with_category_last(self, token: str) -> Rules:
        """Return a copy in which the category rule for ``token`` is evaluated last."""
        reordered = sorted(self.categories, key=lambda rule: rule.token == token)
        return replace(self, categories=tuple(reordered))


DEFAULT_RULES = Rules()
