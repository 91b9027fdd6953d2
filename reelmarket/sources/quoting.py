"""Find record boundaries in CSV bytes, using the same quoting rules as `functions.csv_text`.

A quote opens a quoted section only at the start of a field or immediately after a closing quote,
which handles escaped (doubled) quotes. Anywhere else it is a literal, as in ``The 12" Single``.
An unclosed quote is also a literal, so callers must exit ``QUOTED`` after a file's last quote.
"""

import re

MAY_OPEN, UNQUOTED, QUOTED = STATES = range(3)

# Byte prefixes that put the parser in each state.
_STATE_PREFIXES = (b"", b"x", b'"')

_QUOTES = rb'(?<![^,\n])(?:"[^"]*+")++|(?<=[^,\n"])"++'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTES)
_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTES)


def advance_state(state: int, data: bytes) -> int:
    """Return the parser state after consuming ``data``, starting from ``state``."""
    data = _STATE_PREFIXES[state] + data
    if not _UP_TO_OPEN_QUOTE.fullmatch(data):
        return QUOTED
    if data.endswith(b'"'):
        return UNQUOTED if _UP_TO_OPEN_QUOTE.fullmatch(data + b'"') else MAY_OPEN
    return MAY_OPEN if data[-1:] in b",\n" else UNQUOTED


def find_first_record_end(state: int, data: bytes) -> int | None:
    """Return the offset just past the first unquoted newline, or ``None`` if there is none."""
    match = _RECORD.match(_STATE_PREFIXES[state] + data)
    return match and match.end() - len(_STATE_PREFIXES[state])
