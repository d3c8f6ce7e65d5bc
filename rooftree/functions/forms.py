"""Field extraction from URL-encoded form bodies. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNESCAPED_PERCENT = r"%(?!\p{XDigit}{2})"

# The JVM decodes an encoded surrogate to a single U+FFFD, whereas browsers and web servers emit
# one per byte. Replacing its first byte with an invalid one makes the JVM match them.
_SURROGATE_START = r"(?i)%ED(?=%[AB]\p{XDigit})"


def extract_form_field(body: Column, name: str) -> Column:
    """Return the decoded value of the first field called ``name``, or null if it is absent.

    ``name`` must be ASCII letters, digits and underscores. The body may percent-encode any of them.
    """
    name_pattern = "".join(f"(?:{char}|(?i:%{ord(char):x}))" for char in name)
    field_pattern = rf"&{name_pattern}(?:=|(?![^&]))([^&]*+)"
    values = F.regexp_extract_all(F.concat(F.lit("&"), body), F.lit(field_pattern))
    return url_decode_lenient(F.get(values, 0))


def url_decode_lenient(text: Column) -> Column:
    """URL-decode ``text``, preserving percent signs that do not start a valid escape sequence."""
    escaped = F.regexp_replace(text, _UNESCAPED_PERCENT, "%25")
    repaired = F.regexp_replace(escaped, _SURROGATE_START, "%FF")
    return F.url_decode(F.when(text.contains("%"), repaired).otherwise(text))
