"""Parsing CSV records held as text lines.

Fields follow the usual quoting rules: a field in double quotes may hold commas,
and inside it a doubled quote stands for one quote. The field count is checked
with one regular expression over the line, and the fields are split with Spark's
CSV parser, so no Python runs per row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or an unquoted field
# that does not start with a quote and holds no comma.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"][^,]*+|)'


def has_fields(line: Column, n: int) -> Column:
    """True where the line is a well-formed CSV record of exactly ``n`` fields."""
    return line.rlike("^" + "(?:" + _FIELD + ",){" + str(n - 1) + "}" + _FIELD + "$")


CSV_READ = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def split_fields(line: Column, names: Sequence[str]) -> Column:
    """A struct of the line's fields as text, named ``names``; '' becomes null."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(line, schema, CSV_READ)
