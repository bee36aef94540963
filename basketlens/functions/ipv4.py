"""IPv4 address and CIDR block arithmetic as native column expressions.

Everything here is built from Spark's own functions, so it runs inside whole-stage
code generation with no Python worker.  Addresses are unsigned 32-bit numbers held
in a ``bigint``; the signed form (the address read as a two's-complement ``int``) is
available for compatibility with tables that store it that way.

A dotted quad is valid only as four decimal octets 0-255 without leading zeros,
signs or blanks.  A CIDR block is a valid dotted quad followed by ``/len`` with len
0-32.  Invalid text gives NULL; ``strict=True`` raises instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# ``\z`` anchors at the very end: ``$`` would also accept a trailing newline.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(3[0-2]|[12]?[0-9])\z"

ADDRESS_SPACE = 1 << 32
FULL_MASK = ADDRESS_SPACE - 1
SIGN_BIT = 1 << 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quad_number(text: Column) -> Column:
    parts = F.split(text, r"\.")
    return (parts.getItem(0).try_cast("long") * 16777216
            + parts.getItem(1).try_cast("long") * 65536
            + parts.getItem(2).try_cast("long") * 256
            + parts.getItem(3).try_cast("long"))


def is_ipv4(address: Column | str) -> Column:
    """True for a valid dotted quad, false otherwise (NULL input gives false)."""
    return F.coalesce(_col(address).rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_number(address: Column | str, strict: bool = False) -> Column:
    """Unsigned value of a dotted quad (``a*2^24 + b*2^16 + c*2^8 + d``)."""
    a = _col(address)
    valid = a.rlike(IPV4_PATTERN)
    if strict:
        return (F.when(a.isNull() | (a == ""), F.lit(None).cast("long"))
                .when(valid, _quad_number(a))
                .otherwise(F.raise_error(F.concat(F.lit("not an IPv4 address: "), a)).cast("long")))
    return F.when(valid, _quad_number(a))


def to_signed32(number: Column | str) -> Column:
    """Reinterpret an unsigned 32-bit value as a signed one."""
    n = _col(number)
    return F.when(n >= SIGN_BIT, n - ADDRESS_SPACE).otherwise(n)


def number_to_ipv4(number: Column | str) -> Column:
    """Render an unsigned address as a dotted quad."""
    n = _col(number)
    return F.when(n.between(0, FULL_MASK), F.concat_ws(
        ".",
        F.shiftright(n, 24).bitwiseAND(255).cast("string"),
        F.shiftright(n, 16).bitwiseAND(255).cast("string"),
        F.shiftright(n, 8).bitwiseAND(255).cast("string"),
        n.bitwiseAND(255).cast("string")))


def is_cidr(network: Column | str) -> Column:
    return F.coalesce(_col(network).rlike(CIDR_PATTERN), F.lit(False))


def cidr_prefix_length(network: Column | str) -> Column:
    """The ``len`` of ``a.b.c.d/len``, NULL when the block is malformed."""
    n = _col(network)
    return F.when(n.rlike(CIDR_PATTERN), F.substring_index(n, "/", -1).try_cast("int"))


def shift_left(value: Column, bits: Column | int) -> Column:
    """``value << bits`` where the shift may itself be a column."""
    return F.call_function("shiftleft", value, bits if isinstance(bits, Column) else F.lit(bits))


def prefix_mask(prefix_length: Column) -> Column:
    """Netmask of a prefix length as an unsigned number (``/0`` gives 0)."""
    # Shift a long, not an int: an int shift by 32 wraps around to itself.
    return shift_left(F.lit(FULL_MASK).cast("long"), 32 - prefix_length).bitwiseAND(FULL_MASK)


def block_size(prefix_length: Column) -> Column:
    """Number of addresses in a block, ``2^(32-len)``."""
    return shift_left(F.lit(1).cast("long"), 32 - prefix_length)


def cidr_network_number(network: Column | str) -> Column:
    """Network address of a block with host bits cleared, NULL when malformed."""
    n = _col(network)
    plen = cidr_prefix_length(n)
    address = _quad_number(F.substring_index(n, "/", 1))
    return F.when(plen.isNotNull(), address.bitwiseAND(prefix_mask(plen)))


def cidr_address_number(network: Column | str) -> Column:
    """The address written before the slash, host bits included."""
    n = _col(network)
    return F.when(n.rlike(CIDR_PATTERN), _quad_number(F.substring_index(n, "/", 1)))


def cidr_broadcast_number(network: Column | str) -> Column:
    n = _col(network)
    return cidr_network_number(n) + block_size(cidr_prefix_length(n)) - 1


def cidr_first_host(network: Column | str) -> Column:
    """First usable host: network address + 1; 0 for /31 and /32; NULL if malformed."""
    n = _col(network)
    plen = cidr_prefix_length(n)
    return F.when(plen <= 30, cidr_network_number(n) + 1).when(plen.isNotNull(), F.lit(0).cast("long"))


def cidr_last_host(network: Column | str) -> Column:
    """Last usable host: broadcast address - 1; 0 for /31 and /32; NULL if malformed."""
    n = _col(network)
    plen = cidr_prefix_length(n)
    return F.when(plen <= 30, cidr_broadcast_number(n) - 1).when(plen.isNotNull(), F.lit(0).cast("long"))


def cidr_has_host_bits(network: Column | str) -> Column:
    """True when a valid block has bits set beyond its prefix."""
    n = _col(network)
    return cidr_address_number(n) != cidr_network_number(n)


def ip_in_cidr(address: Column | str, network: Column | str) -> Column:
    """True when the address is one of the block's usable hosts; false on any parse error."""
    ip = ipv4_to_number(address)
    n = _col(network)
    plen = cidr_prefix_length(n)
    inside = (plen <= 30) & ip.between(cidr_network_number(n) + 1, cidr_broadcast_number(n) - 1)
    return F.coalesce(inside, F.lit(False))


# SQL bodies of the functions registered by ``register_sql_functions``.  Raw string
# literals (r'...') keep the backslashes of the patterns intact.
def _sql_quad(expr: str) -> str:
    return (f"(try_cast(split({expr}, r'\\.')[0] AS BIGINT) * 16777216"
            f" + try_cast(split({expr}, r'\\.')[1] AS BIGINT) * 65536"
            f" + try_cast(split({expr}, r'\\.')[2] AS BIGINT) * 256"
            f" + try_cast(split({expr}, r'\\.')[3] AS BIGINT))")


def _sql_functions() -> dict[str, str]:
    number = f"CASE WHEN ip RLIKE r'{IPV4_PATTERN}' THEN {_sql_quad('ip')} END"
    plen = f"CASE WHEN cidr RLIKE r'{CIDR_PATTERN}' THEN try_cast(substring_index(cidr, '/', -1) AS INT) END"
    address = _sql_quad("substring_index(cidr, '/', 1)")
    net = f"({address} & (shiftleft(CAST({FULL_MASK} AS BIGINT), 32 - ({plen})) & {FULL_MASK}))"
    bcast = f"({net} + shiftleft(CAST(1 AS BIGINT), 32 - ({plen})) - 1)"
    first = f"CASE WHEN ({plen}) <= 30 THEN {net} + 1 WHEN ({plen}) IS NOT NULL THEN CAST(0 AS BIGINT) END"
    last = f"CASE WHEN ({plen}) <= 30 THEN {bcast} - 1 WHEN ({plen}) IS NOT NULL THEN CAST(0 AS BIGINT) END"

    def signed_of(expr: str) -> str:
        return f"CASE WHEN ({expr}) >= {SIGN_BIT} THEN ({expr}) - {ADDRESS_SPACE} ELSE ({expr}) END"

    quad = ("CASE WHEN n BETWEEN 0 AND 4294967295 THEN concat_ws('.', "
            "CAST(shiftright(n, 24) & 255 AS STRING), CAST(shiftright(n, 16) & 255 AS STRING), "
            "CAST(shiftright(n, 8) & 255 AS STRING), CAST(n & 255 AS STRING)) END")
    return {
        "ipv4_to_number(ip STRING) RETURNS BIGINT": number,
        "ipv4_to_signed(ip STRING) RETURNS BIGINT": signed_of(number),
        "convert_ip(ip STRING) RETURNS BIGINT": signed_of(number),
        "number_to_ipv4(n BIGINT) RETURNS STRING": quad,
        "cidr_first_host(cidr STRING) RETURNS BIGINT": first,
        "cidr_last_host(cidr STRING) RETURNS BIGINT": last,
        "subnet_range_start(cidr STRING) RETURNS BIGINT": signed_of(first),
        "subnet_range_end(cidr STRING) RETURNS BIGINT": signed_of(last),
        "ip_in_cidr(ip STRING, cidr STRING) RETURNS BOOLEAN":
            f"coalesce(({plen}) <= 30 AND ({number}) BETWEEN {net} + 1 AND {bcast} - 1, false)",
    }


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the address functions callable by name in SQL, as temporary SQL functions.

    ``ipv4_to_number`` and ``cidr_first_host``/``cidr_last_host`` give unsigned
    values; ``convert_ip`` (alias ``ipv4_to_signed``) and ``subnet_range_start``/
    ``subnet_range_end`` give the signed 32-bit form.  The bodies are plain SQL
    expressions, so queries using them stay on the JVM.
    """
    names = []
    for signature, body in _sql_functions().items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
        names.append(signature.split("(")[0])
    return names
