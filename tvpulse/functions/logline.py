"""Column expressions that take a beacon access-log line apart.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so parsing stays in the JVM, inside whole-stage code generation where the
expression supports it, and runs the same way in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed line has no line breaks: the client IPv4 at the very start, then
# anything, then ``logger<any char>php?``, the query up to the first `` HTTP`` after
# it, then anything. ``.`` never matches a line break, so multi-line records fail.
# The second alternative swallows every other line (DOTALL) so that one regex
# evaluation yields both the verdict and the two captured parts.
_QUERY = "[^ ]*(?: (?!HTTP)[^ ]*)*+"
_LINE_SPLIT = (
    rf"\A(?:(?=.*\z)(\d+\.\d+\.\d+\.\d+).*?logger.php\?({_QUERY}) HTTP.*|(?s:.*))\z"
)
_SEP = "\u0001"

# Characters swapped by the beacon cipher, position by position: '"' with
# '_', code points 47-62 ('/' to '>') with 65-80 ('A' to 'P'), and 'a'-'m'
# with 'n'-'z'. The swap is its own inverse.
_SWAP_LEFT = '"' + "/0123456789:;<=>" + "abcdefghijklm"
_SWAP_RIGHT = "_" + "ABCDEFGHIJKLMNOP" + "nopqrstuvwxyz"
CIPHER_FROM = _SWAP_LEFT + _SWAP_RIGHT
CIPHER_TO = _SWAP_RIGHT + _SWAP_LEFT

# Query parameters the beacon jobs read.
QUERY_KEYS = ("appkey", "ltype", "enc", "log", "country", "province", "city", "isp")

# A query is valid when, after trailing '&' are dropped, every '&'-separated
# token still holds '=' once its own trailing '=' are removed. The pattern reads the
# query from its start and never returns to a finished token, so no query is too long.
_TOKEN = r"[^&=]*=+[^&=][^&]*"
_VALID_QUERY = rf"\A{_TOKEN}(?:&{_TOKEN})*+&*+\z"
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def line_text(value: Column) -> Column:
    """Bus record bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_line(line: Column) -> Column:
    """``<ip>\\u0001<query>`` for a well-formed line, a lone separator otherwise.

    NULL lines stay NULL. Callers read the parts with :func:`line_ip` and
    :func:`line_query`.
    """
    return F.regexp_replace(line, _LINE_SPLIT, f"$1{_SEP}$2")


def line_ip(split: Column) -> Column:
    """Client IP text of a split line, NULL when the line is malformed."""
    ip = F.substring_index(split, _SEP, 1)
    return F.when(ip != "", ip)


def line_query(split: Column) -> Column:
    """Undecoded query string of a split line, NULL when the line is malformed."""
    ip = F.substring_index(split, _SEP, 1)
    return F.when(ip != "", F.substr(split, F.instr(split, _SEP) + 1))


def ip_to_long(ip: Column) -> Column:
    """Fold four dotted digit groups into one 64-bit number.

    Each group is ORed into the accumulator shifted left by eight bits, so a
    group above 255 spills into its neighbour. A group too long for a signed
    64-bit integer makes the result NULL.
    """
    parts = F.split(ip, r"\.")
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        group = F.get(parts, i).try_cast("bigint")
        acc = F.shiftleft(acc, 8).bitwiseOR(group)
    return acc


def query_valid(query: Column) -> Column:
    """True when every parameter token carries a '=' with text after it."""
    return query.rlike(_VALID_QUERY)


def query_tokens(query: Column) -> Column:
    """The query with a '&' before every token, as :func:`query_param` reads it."""
    return F.concat(F.lit("&"), query)


def without_param(tokens: Column, key: str) -> Column:
    """``tokens`` without those of ``key``."""
    return F.regexp_replace(tokens, f"&{key}=[^&]*", "")


def query_param(tokens: Column, key: str) -> Column:
    """Value of the last ``key`` token, up to its next '=' or '&'; NULL if absent."""
    value = F.substring_index(tokens, f"&{key}=", -1)
    for end in "&=":
        value = F.substring_index(value, end, 1)
    return F.when(F.contains(tokens, F.lit(f"&{key}=")), value)


def form_decode(text: Column, decoded: Column | None = None) -> Column:
    """Form-decode: '+' is a space, ``%XX`` a byte, the bytes read as UTF-8.

    NULL when the text is NULL, an escape is malformed or the escaped bytes
    are not valid UTF-8. Spark's decoder accepts signs and foreign digits inside
    escapes, so texts that may hold such escapes are checked first; it replaces
    undecodable bytes, so runs of escapes are checked only when the result holds
    a replacement character. ``decoded`` is ``try_url_decode(text)`` where that is a
    column already: it is used several times here, and decoded each time otherwise.
    """
    decoded = F.try_url_decode(text) if decoded is None else decoded
    signed = F.contains(text, F.lit("%+")) | F.contains(text, F.lit("%-"))
    lenient = signed | (F.octet_length(text) != F.length(text))
    runs = F.regexp_extract_all(text, F.lit(r"(?:%[0-9A-Fa-f]{2})++"), 0)
    # A NUL byte between runs ends any unfinished sequence, so the joined
    # bytes are valid exactly when every run is.
    joined = F.replace(F.array_join(runs, "%00"), F.lit("%"), F.lit(""))
    runs_ok = F.is_valid_utf8(F.unhex(joined).cast("string"))
    return F.when(~(lenient & text.rlike(_BAD_ESCAPE)) & (~F.contains(decoded, F.lit("\ufffd")) | runs_ok), decoded)


def swap_chars(text: Column) -> Column:
    """Apply the self-inverse beacon cipher to every character."""
    return F.translate(text, CIPHER_FROM, CIPHER_TO)


def is_enciphered(enc: Column) -> Column:
    """``enc`` present and not exactly '0' marks an enciphered payload."""
    return enc.isNotNull() & (enc != "0")
