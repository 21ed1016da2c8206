"""Canonical text of source addresses.

IPv6 text forms are too irregular for regular expressions, so the standard
library's ``ipaddress`` parser does the work inside an Arrow-batched UDF.
Callers apply it to distinct raw values only.
"""

from __future__ import annotations

import ipaddress
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dotted IPv4: four decimal parts 0-255 without leading zeros.
_PART = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = re.compile(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
_WHITESPACE = " \t\n\r\f\v"
MAX_TEXT = 45

# Ship this module's functions to Python workers by value, so workers need
# no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANONICAL = T.StructType([T.StructField("canonical", T.StringType()),
                          T.StructField("version", T.IntegerType())])


def canonical_address(raw: str | None) -> tuple[str | None, int | None]:
    """(canonical text, version) of one address, or (None, None)."""
    if raw is None:
        return None, None
    s = raw.strip(_WHITESPACE)
    if len(s) > MAX_TEXT or "%" in s:
        return None, None
    if _IPV4.match(s):
        return s, 4
    if ":" not in s or not re.fullmatch(r"[0-9A-Fa-f:.]+", s):
        return None, None
    try:
        addr = ipaddress.IPv6Address(s)
    except ValueError:
        return None, None
    if addr.ipv4_mapped is not None:
        return str(addr.ipv4_mapped), 4
    return addr.compressed, 6


@F.pandas_udf(CANONICAL)
def _canonical_batch(raw: pd.Series) -> pd.DataFrame:
    pairs = [canonical_address(None if pd.isna(r) else r) for r in raw]
    return pd.DataFrame({"canonical": [p[0] for p in pairs],
                         "version": pd.array([p[1] for p in pairs], dtype="Int32")})


def address_bits_text(raw: str | None) -> str | None:
    """IP version and all bits of one address, like ``4`` and 32 times 0 or 1; None if it is invalid."""
    canonical, version = canonical_address(raw)
    if canonical is None:
        return None
    address = ipaddress.ip_address(canonical)
    return f"{version}{int(address):0{address.max_prefixlen}b}"


@F.pandas_udf(T.StringType())
def _bits_batch(raw: pd.Series) -> pd.Series:
    return pd.Series([address_bits_text(None if pd.isna(r) else r) for r in raw], dtype=object)


def address_bits(c: Column | str) -> Column:
    """Version and bits of a raw address column; addresses of one range start alike."""
    return _bits_batch(F.col(c) if isinstance(c, str) else c)


def network_text(bits: str) -> str:
    """The range whose addresses start with ``bits``, as first address and length."""
    network, size = (ipaddress.IPv4Network, 32) if bits[0] == "4" else (ipaddress.IPv6Network, 128)
    return str(network((int(bits[1:].ljust(size, "0"), 2), len(bits) - 1)))


def canonical_ip(c: Column | str) -> Column:
    """Struct (canonical, version) for a raw address column."""
    return _canonical_batch(F.col(c) if isinstance(c, str) else c)
