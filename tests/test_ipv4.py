"""Address and CIDR arithmetic against hand-computed vectors and Python's ipaddress."""

import ipaddress

from pyspark.sql import functions as F

from basketlens.functions.ipv4 import (cidr_first_host, cidr_last_host, ip_in_cidr, ipv4_to_number,
                                       number_to_ipv4, register_sql_functions, to_signed32)

ADDRESSES = [
    ("0.0.0.0", 0, 0),
    ("1.2.3.4", 16909060, 16909060),
    ("127.255.255.255", 2147483647, 2147483647),
    ("128.0.0.0", 2147483648, -2147483648),
    ("192.168.1.1", 3232235777, -1062731519),
    ("255.255.255.255", 4294967295, -1),
]
# Malformed on purpose: out-of-range octets, short forms, leading zeros, IPv6, blanks.
INVALID = [None, "", "256.1.1.1", "1.2.3", "01.2.3.4", "::1", " 1.2.3.4", "1.2.3.4 ", "1.2.3.4\n", "a.b.c.d",
           "1.2.3.4.5", "-1.2.3.4", "+1.2.3.4"]


def test_address_numbers(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES] + [(a,) for a in INVALID], "ip string")
    rows = df.select("ip", ipv4_to_number("ip").alias("u"), to_signed32(ipv4_to_number("ip")).alias("s")).collect()
    got = {r.ip: (r.u, r.s) for r in rows}
    for text, unsigned, signed in ADDRESSES:
        assert got[text] == (unsigned, signed)
    for text in INVALID:
        assert got[text] == (None, None)


def test_round_trip_to_dotted_quad(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "ip string")
    assert all(r[0] == r[1] for r in df.select("ip", number_to_ipv4(ipv4_to_number("ip"))).collect())


BLOCKS = [
    ("1.0.0.0/24", 16777217, 16777470),
    ("10.1.2.77/24", 167838209, 167838462),
    ("192.168.1.0/30", 3232235777, 3232235778),
    ("10.0.0.0/31", 0, 0),
    ("10.0.0.1/32", 0, 0),
    ("0.0.0.0/0", 1, 4294967294),
]


def test_cidr_host_bounds(spark):
    bad = [None, "", "10.0.0.0/33", "10.0.0.0", "10.0.0.0/08", "network"]
    df = spark.createDataFrame([(b,) for b, _, _ in BLOCKS] + [(b,) for b in bad], "n string")
    got = {r.n: (r.a, r.b) for r in df.select("n", cidr_first_host("n").alias("a"), cidr_last_host("n").alias("b")).collect()}
    for text, first, last in BLOCKS:
        assert got[text] == (first, last)
    for text in bad:
        assert got[text] == (None, None)


def test_cidr_bounds_match_python_ipaddress(spark):
    nets = [f"{a}.{b}.{c}.0/{n}" for a, b, c, n in [(1, 0, 0, 8), (23, 45, 0, 16), (200, 10, 99, 24), (5, 6, 7, 29),
                                                    (172, 16, 0, 12), (9, 9, 9, 30)]]
    df = spark.createDataFrame([(n,) for n in nets], "n string")
    for r in df.select("n", cidr_first_host("n").alias("a"), cidr_last_host("n").alias("b")).collect():
        net = ipaddress.ip_network(r.n, strict=False)
        assert (r.a, r.b) == (int(net.network_address) + 1, int(net.broadcast_address) - 1)


def test_ip_in_cidr_is_false_on_bad_input(spark):
    df = spark.createDataFrame([("1.0.0.5", "1.0.0.0/24"), ("1.0.0.0", "1.0.0.0/24"), ("1.0.0.255", "1.0.0.0/24"),
                                ("7.0.0.1", "7.0.0.1/32"), ("x", "1.0.0.0/24"), ("1.0.0.5", "bad")], "ip string, n string")
    assert [r[0] for r in df.select(ip_in_cidr("ip", "n")).collect()] == [True, False, False, False, False, False]


def test_sql_functions_by_name(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT ipv4_to_number('192.168.1.1') a, convert_ip('192.168.1.1') b, "
                    "cidr_first_host('1.0.0.0/24') c, cidr_last_host('1.0.0.0/24') d, "
                    "subnet_range_start('192.168.1.0/30') e, subnet_range_end('0.0.0.0/0') f, "
                    "number_to_ipv4(16777217) g, ip_in_cidr('1.0.0.5', '1.0.0.0/24') h").first()
    assert tuple(row) == (3232235777, -1062731519, 16777217, 16777470, -1062731519, -2, "1.0.0.1", True)
    assert spark.sql("SELECT ipv4_to_number('01.2.3.4')").first()[0] is None

