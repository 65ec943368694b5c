"""Scalar rules for the individual fields of a log record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the raw layer deletes from the requested path.
SCRUBBED_REQUEST_CHARS = "@+#$%^!-,?="


def trim_to_null(c: Column) -> Column:
    """Trim spaces and turn an empty result into NULL, as a CSV hand-off reads back."""
    return F.nullif(F.trim(c), F.lit(""))


def clean_time_token(token: Column) -> Column:
    """The time token with every square bracket deleted."""
    return F.translate(token, "[]", "")


def scrub_request(request: Column, chars: str = SCRUBBED_REQUEST_CHARS) -> Column:
    """Delete every occurrence of the given characters from the request path."""
    return F.translate(request, chars, "")


def mark_missing_referrer(referrer: Column, whole_value: bool = False) -> Column:
    """Mark a missing referrer with the text 'Null'.

    By default every hyphen is replaced, also inside real referrer URLs.  With
    ``whole_value`` only a referrer that is exactly '-' becomes 'Null'.
    """
    if whole_value:
        return F.when(referrer == F.lit("-"), F.lit("Null")).otherwise(referrer)
    return F.replace(referrer, F.lit("-"), F.lit("Null"))


def referrer_present(referrer: Column) -> Column:
    """'N' when the referrer is exactly the text 'Null', otherwise 'Y' (also for NULL)."""
    return F.when(referrer == F.lit("Null"), F.lit("N")).otherwise(F.lit("Y"))


def parse_int32(text: Column) -> Column:
    """The value of a whole decimal integer within 32-bit range, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def bytes_to_kb(size: Column) -> Column:
    """Bytes to kilobytes of 1000 bytes, rounded half up to two decimals.

    The division is done in decimal arithmetic so that rounding is exact.
    """
    return F.round(size.cast("decimal(12,0)") / F.lit(1000), 2).cast("double")


def remap_method(method: Column, old: str = "GET", new: str = "PUT") -> Column:
    """Replace every occurrence of ``old`` in the method, case-sensitively."""
    return F.replace(method, F.lit(old), F.lit(new))


def status_class(status_code: Column) -> Column:
    """'1xx' to '5xx' from an integer status code's hundreds digit, else 'other'."""
    return (
        F.when((status_code >= 100) & (status_code <= 599), F.concat((status_code / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def status_class_of_token(status_token: Column) -> Column:
    """'Nxx' for a three-digit status token, else 'other'."""
    return F.when(status_token.rlike(r"^[0-9]{3}$"), F.concat(F.substring(status_token, 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def is_error_status_token(status_token: Column) -> Column:
    """True when the status token is a number from 400 to 599."""
    code = parse_int32(status_token)
    return F.coalesce((code >= 400) & (code <= 599), F.lit(False))


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host of a referrer URL: the text after the first '://' up to '/', '?', '#' or the end.

    NULL when the referrer is NULL, '-' or has no '://'.
    """
    return F.when(
        referrer.contains("://"),
        F.lower(F.regexp_extract(referrer, r"://([^/?#]*)", 1)),
    )


def referrer_path_after_host(referrer: Column) -> Column:
    """The referrer's text after its host, up to the first '?' or '#'; '/' when empty."""
    rest = F.regexp_extract(referrer, r"://[^/?#]*([^?#]*)", 1)
    return F.when(referrer.contains("://"), F.when(rest == "", F.lit("/")).otherwise(rest))


_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
# A full IPv6 address: eight groups, or fewer around one '::', optionally ending in dotted IPv4.
_H = "[0-9A-Fa-f]{1,4}"
_IPV6 = (
    "^(?:"
    f"(?:{_H}:){{7}}{_H}"
    f"|(?:{_H}:){{1,7}}:"
    f"|(?:{_H}:){{1,6}}:{_H}"
    f"|(?:{_H}:){{1,5}}(?::{_H}){{1,2}}"
    f"|(?:{_H}:){{1,4}}(?::{_H}){{1,3}}"
    f"|(?:{_H}:){{1,3}}(?::{_H}){{1,4}}"
    f"|(?:{_H}:){{1,2}}(?::{_H}){{1,5}}"
    f"|{_H}:(?::{_H}){{1,6}}"
    f"|:(?:(?::{_H}){{1,7}}|:)"
    ")$"
)


def ip_subnet(ip: Column) -> Column:
    """Network block of a client address.

    IPv4 'a.b.c.d' gives 'a.b.c.0/24'.  A valid IPv6 address (a '%zone'
    suffix and a dotted IPv4 tail allowed) gives its first three 16-bit groups
    in lower-case hex without leading zeros, expanded where '::' shortens
    them, plus '::/48'.  Anything else gives NULL.
    """
    v4 = F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    unzoned = F.regexp_replace(F.lower(ip), "%[^%]+$", "")
    tail = F.regexp_extract(unzoned, ":([0-9.]+)$", 1)
    # A dotted IPv4 tail stands for the last two groups.
    lowered = F.when(
        unzoned.contains("."),
        F.when(tail.rlike(_IPV4), F.regexp_replace(unzoned, "[0-9.]+$", "0:0")),
    ).otherwise(unzoned)
    head = F.substring_index(lowered, "::", 1)
    has_gap = lowered.contains("::")
    head_groups = F.when(head == "", F.array().cast("array<string>")).otherwise(F.split(head, ":"))
    after = F.substring_index(lowered, "::", -1)
    after_groups = F.when(after == "", F.array().cast("array<string>")).otherwise(F.split(after, ":"))
    # '::' stands for as many zero groups as the written ones leave of eight.
    missing = F.greatest(F.lit(8) - F.size(head_groups) - F.size(after_groups), F.lit(0))
    groups = F.when(has_gap, F.concat(head_groups, F.array_repeat(F.lit("0"), missing), after_groups)).otherwise(F.split(lowered, ":"))
    first3 = F.transform(
        F.slice(groups, 1, 3),
        lambda g: F.coalesce(F.nullif(F.regexp_replace(g, "^0+", ""), F.lit("")), F.lit("0")),
    )
    v6 = F.concat(F.array_join(first3, ":"), F.lit("::/48"))
    return F.when(ip.rlike(_IPV4), v4).when(ip.contains(":") & F.coalesce(lowered.rlike(_IPV6), F.lit(False)), v6)
