"""Column expressions for URL paths and other log strings."""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    translate,
    when,
)

DEFAULT_SECTION = "default"

# More bytes than this could overflow a signed 64-bit integer.
_MAX_CODE_BYTES = 7


def path_section(path: Column) -> Column:
    """Extract the site section: the text between a path's first slash and the next slash or the end.

    Returns ``default`` if the path is null or none of its slashes is followed by a non-slash. Case and query
    strings are preserved, so ``/a?x=1`` gives ``a?x=1``, ``/`` gives ``default`` and ``//x`` gives an empty string.
    """
    section = substring_index(substring_index(path, "/", 2), "/", -1)
    # The first condition short-circuits the regex for nearly every path.
    has_section = (path.startswith("/") & (section != "")) | path.rlike("/[^/]")
    return when(has_section, section).otherwise(DEFAULT_SECTION)


def page_of(path: Column) -> Column:
    """Strip the query string from a path."""
    return substring_index(path, "?", 1)


def referer_host(referer: Column) -> Column:
    """Extract the referer's ASCII-lowercased host, without scheme or port; empty for null and ``-``."""
    authority = regexp_extract(referer, r"\A(?:[A-Za-z]++://)?+([^/?#]*+)", 1)
    host = translate(
        regexp_replace(authority, r":[0-9]++\z", ""), ascii_uppercase, ascii_lowercase
    )
    return when(referer != "-", host).otherwise("")


def squeeze_spaces(text: Column) -> Column:
    """Trim leading spaces and collapse consecutive spaces into one."""
    return regexp_replace(ltrim(text), " {2,}", " ")


def prefix_code(
    text: Column, width: int = 3, unit: Literal["byte", "char"] = "byte"
) -> Column:
    """Encode the first ``width`` bytes or characters of a UTF-8 string as an unsigned big-endian integer.

    Shorter strings are encoded without padding, and an empty string gives 0. A prefix over seven bytes gives null.
    """
    if not 1 <= width <= _MAX_CODE_BYTES:
        raise ValueError(f"width must be from 1 to {_MAX_CODE_BYTES}, not {width}")
    if unit not in ("byte", "char"):
        raise ValueError(f"unit must be 'byte' or 'char', not {unit!r}")
    prefix = substring(text.cast("binary") if unit == "byte" else text, 1, width).cast(
        "binary"
    )
    code = conv(concat(lit("0"), F.hex(prefix)), 16, 10).cast("bigint")
    return code if unit == "byte" else when(length(prefix) <= _MAX_CODE_BYTES, code)


def strict_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, or null if invalid. A plain cast would accept whitespace."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def without(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def extract_leading_groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Extract ``num_groups`` capture groups from the start of the text; the array is shorter if there is no match.

    ``regexp_extract`` would run the regex once per group. Instead, one match rewrites the text as newline-delimited
    groups, and only text that already contains a newline falls back to per-group extraction.
    """
    anchored = rf"(?s)\A{pattern}.*"
    group_indices = range(1, num_groups + 1)
    single_pass = split(
        regexp_replace(text, anchored, "\n".join(f"${n}" for n in group_indices)), "\n"
    )
    per_group = array(*(regexp_extract(text, anchored, n) for n in group_indices))
    return (
        when(~text.contains("\n"), single_pass)
        .when(text.rlike(anchored), per_group)
        .otherwise(array())
    )
