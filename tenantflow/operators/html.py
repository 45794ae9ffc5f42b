"""HTML to plain text with regular expressions, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns applied in order: comments, script and style elements with their
# content, any remaining tag, then runs of white space.
COMMENT = r"(?s)<!--.*?-->"
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
STYLE = r"(?is)<style\b[^>]*>.*?</style\s*>"
TAG = r"(?s)<[^>]*>"
SPACE = r"\s+"


def html_to_text(html: Column) -> Column:
    """Visible text of an HTML fragment; entities such as ``&amp;`` stay encoded."""
    out = html
    for pattern in (COMMENT, SCRIPT, STYLE, TAG):
        out = F.regexp_replace(out, pattern, "")
    return F.trim(F.regexp_replace(out, SPACE, " "))
