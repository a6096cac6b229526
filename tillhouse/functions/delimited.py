"""Parse the shop's CSV dialect.

The exports escape a quote by doubling it *or* with a backslash, often mixing both in one file, while Spark's CSV
reader supports only one style at a time. These expressions support both. All regex quantifiers for repetition are
possessive, which avoids backtracking and stack growth on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from tillhouse.functions.missing import token_to_null

_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\\\r\n]++|\\.?|\r(?!\n))*+"
# An unclosed quote consumes the rest of the input.
_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"{_UNQUOTED_PATTERN}|".*+|{_UNQUOTED_PATTERN})'
)
_RECORD_PATTERN = rf"(?s)(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'(?s)\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\\?\z'
_QUOTED_PARTS_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_BYTE_ORDER_MARK = "\ufeff"


def split_records(content: Column) -> Column:
    """Split file content into an array of records, including the header. Drop line terminators and empty lines."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field."""
    return record.contains('"') & record.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into an array of decoded fields, replacing missing values with null and line feeds with spaces."""
    single_line = replace(record, lit("\n"), lit(" "))
    fields = regexp_extract_all(
        concat(lit(","), single_line), lit(rf"(?s),({_FIELD_PATTERN})"), 1
    )
    values = when(_has_no_quotes_or_escapes(record), split(record, ",")).otherwise(
        transform(fields, _decode_field)
    )
    return transform(values, token_to_null)


def _has_no_quotes_or_escapes(text: Column) -> Column:
    return ~text.contains('"') & ~text.contains("\\")


def _decode_field(field: Column) -> Column:
    """Unquote and unescape a field. The last branch handles any quoted field; common cases take earlier fast paths."""
    inner_text = substr(field, lit(2), length(field) - 2)
    quoted, suffix = (
        regexp_extract(field, _QUOTED_PARTS_PATTERN, group) for group in (1, 2)
    )
    return (
        when(_has_no_quotes_or_escapes(field), field)
        .when(~field.startswith('"'), _unescape(field))
        .when(field.endswith('"') & _has_no_quotes_or_escapes(inner_text), inner_text)
        .when(
            field.rlike(rf'(?s)\A"{_QUOTED_CONTENT_PATTERN}"\z'),
            _unescape_quoted(inner_text),
        )
        .otherwise(concat(_unescape_quoted(quoted), _unescape(suffix)))
    )


def _unescape_quoted(text: Column) -> Column:
    return regexp_replace(text, r'(?s)[\\"](.)', "$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")
