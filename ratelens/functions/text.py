"""Text normalisation for names, industry descriptions and ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_SEPARATOR = " - "
ZIP_DIGITS = 5

# Leading and trailing characters with the Unicode White_Space property.
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def trim_whitespace(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in trim strips only U+0020.

    Nearly all values start and end with visible ASCII, so a fast path skips the regex for them.
    """
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return F.expr(
        f"if({is_trimmed}, {text}, regexp_replace({text}, r'{OUTER_WHITESPACE_PATTERN}', ''))"
    )


def normalize_key(text: str) -> Column:
    """Trim and uppercase a name for use as a comparison or join key."""
    return F.upper(trim_whitespace(text))


def extract_code(description: str) -> Column:
    """Extract the trimmed text before the first separator in `code - label`; all of it if absent."""
    return trim_whitespace(f"substring_index({description}, '{CODE_SEPARATOR}', 1)")


def extract_label(description: str) -> Column:
    """Extract the trimmed text after the first separator in `code - label`; null if absent."""
    label_sql = (
        rf"regexp_extract({description}, r'(?Us){CODE_SEPARATOR}\s*+(.*\S|)', 1)"
    )
    return F.expr(f"if(contains({description}, '{CODE_SEPARATOR}'), {label_sql}, NULL)")


def extract_zip_code(text: str) -> Column:
    """Extract the first digit sequence, zero-padded to five digits. Longer codes are not truncated.

    The lambda also affects codegen: Spark splits a projection containing one into many small
    methods. Otherwise, cleaning a full row would generate one method too large for the JVM to
    compile.
    """
    return F.expr(f"""
        transform(array(regexp_extract({text}, '[0-9]+', 0)),
                  digits -> if(digits = '', NULL,
                               lpad(digits, greatest(length(digits), {ZIP_DIGITS}), '0')))[0]
    """)


def short_label(label: str, length: int) -> Column:
    """Truncate a label to fit a chart axis."""
    return F.expr(f"left({label}, {length})")
