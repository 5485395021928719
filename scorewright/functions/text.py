"""Text cleaning as column expressions.

Survey exports are typed by hand and pass through spreadsheet tools, so text
cells carry Unicode white space at the ends, doubled inner spaces and the
placeholder tokens that spreadsheet and dataframe tools write for "no value".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space: ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP, Ogham
# space, the U+2000..U+200A spaces, line and paragraph separators, narrow
# NBSP, medium math space and ideographic space.
WS_CODEPOINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# The same set as a string (for btrim / translate).
WS_CHARS = "".join(map(chr, WS_CODEPOINTS))

# White-space runs other than a single space. Ranges and the look-ahead, which passes over
# plain ASCII characters, let the regex engine decide most characters by one comparison.
_NOT_SPACE = r"\x09-\x0D\x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNEVEN_RUN = rf"(?![!-~])(?: [ {_NOT_SPACE}]+|[{_NOT_SPACE}][ {_NOT_SPACE}]*)"

# The default missing-value tokens of pandas.read_csv (pandas 2.x), matched
# against the whole stripped cell, case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (like Python's str.strip()).

    A character-set trim, not a regex: it runs on every cell of the largest
    table.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def lstrip_ws(c) -> Column:
    return F.ltrim(_col(c), F.lit(WS_CHARS))


def rstrip_ws(c) -> Column:
    return F.rtrim(_col(c), F.lit(WS_CHARS))


def has_ws(c) -> Column:
    """True when the text holds any white-space character."""
    return F.translate(_col(c), WS_CHARS, "") != _col(c)


def collapse_runs(c) -> Column:
    """Replace every white-space run with one space (ends included)."""
    return F.regexp_replace(_col(c), UNEVEN_RUN, " ")


def collapse_ws(c) -> Column:
    """Strip both ends and collapse every inner white-space run to one space."""
    return collapse_runs(strip_ws(c))


def is_blank_or_missing(stripped: Column) -> Column:
    """True when an already stripped value is null, empty or a missing token."""
    return stripped.isNull() | stripped.isin(*MISSING_TOKENS)


def clean_text(c) -> Column:
    """Stripped text, or null when it is empty or a missing-value token."""
    s = strip_ws(c)
    return F.when(~is_blank_or_missing(s), s)


def person_key(c) -> Column:
    """A name for matching people: lower case, white space collapsed, "Last, First" read as "First Last"."""
    name = F.lower(collapse_ws(c))
    comma = F.instr(name, ",")
    first, last = F.substr(name, comma + F.lit(1)), F.substring_index(name, ",", 1)
    return F.when(comma > 0, strip_ws(F.concat_ws(" ", strip_ws(first), strip_ws(last)))).otherwise(name)
