"""CSV field splitting as JVM-side column expressions.

A feed file is kept line by line. These expressions split one line into its
fields without leaving the JVM: a field starting with a double quote runs to
its closing quote (a doubled quote inside stands for one quote); any other
field runs to the next comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismart.schemas import NULL_TOKENS

# Every field is matched together with the comma before it; the line gets a
# leading comma so that the first field has one too.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Text of one field: a quoted field loses its outer quotes and inner quotes are undoubled."""
    return F.when(
        field.startswith('"'),
        F.replace(F.regexp_replace(field, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_line(line: Column) -> Column:
    """array<string> of the field texts of a CSV line."""
    return F.transform(split_fields(line), unquote)


def null_if_token(value: Column) -> Column:
    """NULL for an empty field or one of the feed reader's missing-value tokens."""
    return F.when((value == "") | value.isin(*NULL_TOKENS), F.lit(None)).otherwise(value)
