"""Text normalisation used for grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# Unicode White_Space characters, as a regex class: tab to carriage return,
# space, next line, no-break space, ogham space, the en quad to hair space
# block, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces.
UNICODE_WHITE_SPACE = (
    "[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 at both ends; case is kept."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def folded_key(c: Column | str) -> Column:
    """Trimmed of U+0000..U+0020 and upper-cased: case and padding do not matter."""
    return F.upper(trim_control(c))


def normalize_description(c: Column | str) -> Column:
    """Lower case, every run of white space made one space, outer spaces removed."""
    squeezed = F.regexp_replace(F.lower(_col(c)), UNICODE_WHITE_SPACE + "+", " ")
    return F.regexp_replace(squeezed, "^ | $", "")
