"""Text cleaning and parsing expressions for the raw exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when cleaning: space, tab, newline,
# carriage return and form feed. Java's \s would also take vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f]+"

# One JSON string token: unescaped characters other than quote, backslash and
# control characters, or a valid escape. Written as an unrolled loop with
# possessive quantifiers so long cells never recurse deeply in the regex engine.
_JSON_STRING = (r'"[^"\\\x00-\x1F]*+'
                r'(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"')
_JSON_WS = r"[ \t\n\r]*+"
# A whole JSON array whose elements are all strings (RFC 8259 white space).
JSON_STRING_ARRAY = (rf"^{_JSON_WS}\[{_JSON_WS}(?:{_JSON_STRING}{_JSON_WS}"
                     rf"(?:,{_JSON_WS}{_JSON_STRING}{_JSON_WS})*+)?\]{_JSON_WS}\z")

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# First number in free text, e.g. "1.5 shared baths" -> 1.5.
FIRST_NUMBER = r"[0-9]+[.]?[0-9]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: Column | str) -> Column:
    """Trim spaces at both ends, collapse white-space runs to one space, '' -> NULL.

    Trimming comes first and removes only spaces, so a tab at an edge
    survives as a single space.
    """
    collapsed = F.regexp_replace(F.trim(_col(c)), WHITESPACE_RUN, " ")
    return F.nullif(collapsed, F.lit(""))


def decode_flag(c: Column | str, true_code: str = "t", false_code: str = "f") -> Column:
    """Exact code to boolean: 't' -> true, 'f' -> false, anything else NULL."""
    c = _col(c)
    return F.when(c == true_code, F.lit(True)).when(c == false_code, F.lit(False))


def sentinel_to_int(c: Column | str, sentinel: str = "NULL") -> Column:
    """Clean the text, map the sentinel word to NULL, read the integer it spells.

    Text that spells no integer gives NULL instead of failing the job.
    """
    cleaned = F.nullif(clean_string(c), F.lit(sentinel))
    return cleaned.try_cast("int")


def parse_currency(c: Column | str) -> Column:
    """Currency text such as '$1,250.00' -> 1250.0; not a number after removing
    every '$' and ',' gives NULL."""
    stripped = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.cast("double"))


def currency_parse_fails(c: Column | str) -> Column:
    """True when non-NULL currency text is not a decimal number once '$' and ',' go."""
    stripped = F.regexp_replace(_col(c), r"[$,]", "")
    return _col(c).isNotNull() & ~stripped.rlike(DECIMAL_NUMBER)


def extract_number(c: Column | str) -> Column:
    """First number in free text as a double; NULL when the text holds none."""
    found = F.regexp_extract(_col(c), FIRST_NUMBER, 0)
    return F.nullif(found, F.lit("")).cast("double")


def keyword_flag(c: Column | str, word: str) -> Column:
    """Case-insensitive substring test; a NULL input gives false."""
    return F.coalesce(F.upper(_col(c)).contains(word.upper()), F.lit(False))


# Fallbacks for host locations that do not split into city, state and country.
# Keys are upper-cased whole locations; values are (state, country).
LOCATION_FALLBACKS: dict[str, tuple[str | None, str | None]] = {
    "MASSACHUSETTS": ("Massachusetts", "United States"),
    "US": (None, "United States"),
    "UNITED STATES": (None, "United States"),
}


def split_location(c: Column | str,
                   fallbacks: Mapping[str, tuple[str | None, str | None]] | None = None
                   ) -> tuple[Column, Column, Column]:
    """City, state and country from 'City, State, Country' free text.

    The text is cleaned and split on ', '. Exactly three parts are used as
    they are; otherwise the whole upper-cased text is looked up in
    ``fallbacks`` and anything else gives NULLs.
    """
    fallbacks = LOCATION_FALLBACKS if fallbacks is None else fallbacks
    loc = clean_string(c)
    parts = F.split(loc, ", ")
    three = F.size(parts) == 3
    upper = F.upper(loc)

    def lookup(index: int) -> Column:
        expr = None
        for key, values in fallbacks.items():
            if values[index] is None:
                continue
            expr = (F.when(upper == key, F.lit(values[index])) if expr is None
                    else expr.when(upper == key, F.lit(values[index])))
        return expr if expr is not None else F.lit(None).cast("string")

    city = F.when(three, parts.getItem(0))
    state = F.when(three, parts.getItem(1)).otherwise(lookup(0))
    country = F.when(three, parts.getItem(2)).otherwise(lookup(1))
    return city, state, country


def is_json_string_array(c: Column | str) -> Column:
    """True when the text is a JSON array whose elements are all strings."""
    return F.coalesce(_col(c).rlike(JSON_STRING_ARRAY), F.lit(False))


def parse_json_list(c: Column | str) -> Column:
    """JSON array-of-strings text -> array<string>; invalid or NULL text -> NULL.

    The text is validated strictly first, because Spark's JSON reader would
    coerce numbers, accept single quotes and keep null elements.
    """
    c = _col(c)
    return F.when(is_json_string_array(c), F.from_json(c, "array<string>"))


def surrogate_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``sep``; NULL if any is NULL.

    A timestamp_ntz renders as 'yyyy-MM-dd HH:mm:ss' with a fraction only
    when it is non-zero.
    """
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(c).cast("string"))
    return F.md5(F.concat(*pieces))


# Flag column naming for pivoted values: these characters become '_' ...
FLAG_UNDERSCORE_CHARS = " -/\\"
# ... '&' becomes 'and', and these characters are deleted.
FLAG_DELETED_CHARS = ",.:;’'\"()[]{}"


def flag_name(value: str) -> str:
    """Python twin of :func:`flag_column_name`, used to name pivot columns."""
    out = value.lower()
    for ch in FLAG_UNDERSCORE_CHARS:
        out = out.replace(ch, "_")
    out = out.replace("&", "and")
    for ch in FLAG_DELETED_CHARS:
        out = out.replace(ch, "")
    return out


def flag_column_name(c: Column | str) -> Column:
    """Column name a pivoted value becomes: lower-cased, separators to '_',
    '&' to 'and', punctuation deleted; repeated underscores stay."""
    lowered = F.lower(_col(c))
    underscored = F.translate(lowered, FLAG_UNDERSCORE_CHARS, "_" * len(FLAG_UNDERSCORE_CHARS))
    anded = F.replace(underscored, F.lit("&"), F.lit("and"))
    return F.translate(anded, FLAG_DELETED_CHARS, "")
