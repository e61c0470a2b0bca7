"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"doc rest fingerprint component label score kept line spans count _salt _place".split(),
    "a.b c",
)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "one"),
    (9005, "delivered twice"),
    (9005, "delivered twice"),
    (9006, "an id with one text"),
    (9006, "and with quite another"),
    (None, "a text without any id"),
    (None, None),
    (-7, "Ünïcode \N{DOG FACE} and\N{NO-BREAK SPACE}more\x0bwords\x00here"),
    (9007, "x" * 50_000),
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate synthetic text in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def mutate_text(text, seed, num_changes=1):
    """Replace ``num_changes`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with three partitions from ``rows``."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_documents(spark, rows):
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns filled with their own names."""
    schema = pa.schema(
        [*DOCUMENT_SCHEMA, *((name, pa.string()) for name in CONFLICTING_COLUMNS)]
    )
    return make_dataframe(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def with_extra_columns(rows):
    """Extend each row with the extra column values that :func:`make_documents` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
