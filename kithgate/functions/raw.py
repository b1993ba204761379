"""Parse and serialize values in the raw format used by forms and text exports.

Each function takes a column name and returns a Spark SQL expression.
"""

# YYYY-MM-DD, YYYYMMDD, or YYYYMMDD followed by a six-digit time that is ignored. Year 0 is rejected.
_DATE_PATTERN = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}([0-9]{6})?)\z"

# Delimiter between the items of a packed list. Leading and trailing delimiters are allowed.
_LIST_SEPARATOR = "char(1)"

# Escape sequence letters for line feed, carriage return and NUL, which cannot be written to CSV unescaped.
_ESCAPE_LETTERS = ("n", "r", "0")


def parse_date(text: str) -> str:
    """Parse the text as a date, returning null if it is invalid."""
    iso_date = (
        f"regexp_replace(replace({text}, '-', ''), '^(....)(..)(..).*', '$1-$2-$3')"
    )
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"


def is_bad_date(text: str) -> str:
    """Test whether the text is neither a valid date nor a missing value (null, '' or 'null')."""
    return f"(coalesce({text}, '') NOT IN ('', 'null') AND {parse_date(text)} IS NULL)"


def format_date(date_col: str) -> str:
    """Format a date as YYYYMMDD, or as the string 'null' if it is null."""
    return f"coalesce(date_format({date_col}, 'yyyyMMdd'), 'null')"


def is_bad_flag(text: str) -> str:
    """Test whether the text is anything other than '1', '0', empty or null."""
    return f"(coalesce({text}, '') NOT IN ('1', '0', ''))"


def unpack_list(text: str) -> str:
    """Split a packed list into an array of its non-empty items."""
    return f"array_remove(split({text}, {_LIST_SEPARATOR}), '')"


def escape(text: str) -> str:
    """Backslash-escape the text so that it fits on one line of CSV."""
    escaped = rf"replace({text}, '\\', '\\\\')"
    for letter in _ESCAPE_LETTERS:
        escaped = rf"replace({escaped}, '\{letter}', '\\{letter}')"
    return escaped


def unescape(text: str) -> str:
    """Reverse `escape`. Splitting on escaped backslashes prevents them from starting an escape sequence."""
    unescaped = "piece"
    for letter in _ESCAPE_LETTERS:
        unescaped = rf"replace({unescaped}, '\\{letter}', '\{letter}')"
    return rf"array_join(transform(split({text}, r'\\\\'), piece -> {unescaped}), '\\')"


def entries_to_map(entries: str) -> str:
    """Convert key-value entries to a map, returning null if any key is null or duplicated."""
    has_valid_keys = (
        f"size(array_distinct(array_compact({entries}.key))) = size({entries})"
    )
    return f"map_from_entries(if({has_valid_keys}, {entries}, NULL))"
