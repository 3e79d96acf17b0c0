"""Code-to-label lookups and code derivations, as native column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# Trip record codes and their published labels.
PAYMENT_LABELS = {1: "credit card", 2: "cash", 3: "no charge", 4: "dispute", 5: "unknown", 6: "voided trip"}
RATECODE_LABELS = {
    1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester",
    5: "Negotiated fare", 6: "Group ride",
}
VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_of(code: Column | str, mapping: dict) -> Column:
    """Label for a code; an unknown or null code gives null."""
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(F.create_map(*pairs), _col(code))


def base_code(base: Column | str, prefixes: tuple[str, str, str] = ("s", "a", "e")) -> Column:
    """Short code of a dispatching base number such as ``B02510``.

    Drops the first character and reads the rest as a decimal integer n. The
    prefix is the first of ``prefixes`` when n is divisible by 7, else the
    second when divisible by 3, else the third; the code is the prefix, '/'
    and n in lower-case hex padded to at least three digits. Text that is not
    a plain decimal integer gives null.
    """
    rest = F.substring(_col(base), 2, 1 << 30)
    n = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))
    prefix = (
        F.when(n % 7 == 0, F.lit(prefixes[0]))
        .when(n % 3 == 0, F.lit(prefixes[1]))
        .otherwise(F.lit(prefixes[2]))
    )
    return F.when(n.isNotNull(), F.concat(prefix, F.lit("/"), F.format_string("%03x", n)))
