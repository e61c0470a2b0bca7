"""Column functions built entirely from native Spark expressions.

Each takes a ``Column`` or a column name. Parsers return null for invalid input instead of raising
or defaulting to zero, regardless of the session's ANSI mode and time zone.
"""

from pyspark.sql import Column

ColumnOrName = Column | str
