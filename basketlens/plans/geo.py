"""Buyer geography: CIDR blocks, locations and purchases by country.

Two matching rules exist, both on the usable hosts of a block (network address + 1
to broadcast address - 1; nothing for /31, /32 or malformed blocks):

* **best block**: each purchase takes the one narrowest block holding its address
  (with a stated tie-break), so a purchase counts once;
* **every block**: each (purchase, block) pair counts, as a cross-product-free
  range join would produce it.

Both are served by :mod:`basketlens.operators.ranges`: the block dimension is
resolved into disjoint intervals once, and purchases meet them through a bucketed,
size-checked broadcast join that never shuffles the purchase table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.ipv4 import (block_size, cidr_first_host, cidr_has_host_bits,
                                       cidr_last_host, cidr_network_number, cidr_prefix_length,
                                       ipv4_to_number, is_cidr, prefix_mask)
from basketlens.functions.money import cents, money_from_cents
from basketlens.operators.ranges import (BUCKET, DEFAULT_SHIFT, best_block_intervals,
                                         covering_block_intervals, fits_broadcast, lookup_interval,
                                         moved_ranges, usable_blocks, versioned)
from basketlens.operators.ranking import rank_per_group, top_k
from basketlens.session import materialize

IP_NUMBER = "_ip_number"


def small_dimension(df: DataFrame) -> DataFrame:
    """Broadcast a dimension when its row count is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def named_countries(countries: DataFrame) -> DataFrame:
    """Locations with a non-NULL, non-empty country name."""
    return (countries.where(F.col("country_name").isNotNull() & (F.col("country_name") != ""))
            .select("geoname_id", "country_name"))


def country_ranges(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Every block joined to its location, with usable-host bounds; repeats stay repeated."""
    locs = small_dimension(countries.select("geoname_id", "country_name"))
    joined = networks.select("network", "geoname_id").join(locs, "geoname_id")
    return joined.select("network", "geoname_id", "country_name",
                         cidr_first_host("network").alias("range_start"),
                         cidr_last_host("network").alias("range_end"))


def country_ranges_distinct(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Each (block, named country) pair once, with its usable-host bounds."""
    joined = networks.select("network", "geoname_id").join(small_dimension(named_countries(countries)),
                                                          "geoname_id")
    return (joined.select("network", "country_name").distinct()
            .select("network", "country_name", cidr_first_host("network").alias("range_start"),
                    cidr_last_host("network").alias("range_end")))


def country_intervals(networks: DataFrame, countries: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Disjoint intervals carrying the country of the narrowest named block (ties: smaller name)."""
    blocks = (networks.select("network", "geoname_id")
              .join(small_dimension(named_countries(countries)), "geoname_id")
              .select("network", F.col("country_name").alias("country")))
    return best_block_intervals(blocks, ["country"], [F.col("country")], shift=shift)


def release_in_force(days: DataFrame, releases: DataFrame) -> DataFrame:
    """``on_day`` and ``release_date``: the newest delivery of the block table up to each day.

    Both inputs shrink to calendar days first, so the window stays small.
    """
    marks = (days.select(F.col("on_day"), F.lit(None).cast("date").alias("_release")).distinct()
             .union(releases.select("release_date", "release_date").distinct()))
    newest = F.max("_release").over(Window.orderBy("on_day").rangeBetween(Window.unboundedPreceding, 0))
    return marks.withColumn("release_date", newest).where(F.col("_release").isNull()).drop("_release")


def purchases_with_country_at_time(purchases: DataFrame, releases: DataFrame, countries: DataFrame) -> DataFrame:
    """Every purchase row plus the delivery of the block table in force at its time and the country there.

    All deliveries become one table of disjoint intervals whose numbers hold the delivery's
    day above the address, so a purchase is looked up once however many deliveries there are,
    and a later delivery changes nothing for it. Purchases without a time, or from before
    the first delivery, have neither.
    """
    blocks = (releases.select("network", "geoname_id", "release_date")
              .join(small_dimension(named_countries(countries)), "geoname_id")
              .select("network", F.unix_date("release_date").alias("_version"), F.col("country_name").alias("country")))
    intervals = best_block_intervals(blocks, ["country"], [F.col("country")], version="_version")
    day = F.to_date("purchase_date")
    in_force = release_in_force(purchases.where(day.isNotNull()).select(day.alias("on_day")), releases)
    dated = purchases.join(small_dimension(in_force), day == F.col("on_day"), "left").drop("on_day")
    point = versioned(ipv4_to_number("ip_address"), F.unix_date("release_date"))
    return lookup_interval(dated.withColumn(IP_NUMBER, point), intervals, IP_NUMBER).drop(IP_NUMBER)


def network_release_changes(releases: DataFrame) -> DataFrame:
    """Addresses that change location from each delivery of the block table to the next, by old and new location.

    NULL stands for no location, so new and vanished addresses show up too. Each delivery is
    compared with the one before it; all comparisons run side by side.
    """
    dates = releases.select("release_date").where(F.col("release_date").isNotNull()).distinct()
    in_order = Window.orderBy("release_date")  # one row per delivery
    steps = dates.select(F.lag("release_date").over(in_order).alias("before"), F.col("release_date").alias("version"))
    # A delivery is the new table in its own step and the old one in the next delivery's.
    roles = (steps.where(F.col("before").isNotNull())
             .select(F.unix_date("version").alias("version"), F.explode(F.create_map(
                 F.lit(False), F.col("before"), F.lit(True), F.col("version"))).alias("is_new", "release_date")))
    compared = releases.select("network", "geoname_id", "release_date").join(small_dimension(roles), "release_date")
    return (moved_ranges(compared, "geoname_id")
            .groupBy(F.date_from_unix_date(F.col("version").cast("int")).alias("release_date"),
                     F.col("old").alias("old_geoname_id"), F.col("new").alias("new_geoname_id"))
            .agg(F.sum("addresses").alias("addresses")))


BLOCK_PAYLOAD = ["geoname_id", "registered_country_geoname_id", "is_anonymous_proxy",
                 "is_satellite_provider"]


def block_intervals(networks: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Disjoint intervals carrying the narrowest block's ids and flags (ties: smaller id, NULL last)."""
    order = [F.col("geoname_id").isNull(), F.col("geoname_id")]
    return best_block_intervals(networks.select("network", *BLOCK_PAYLOAD), BLOCK_PAYLOAD, order,
                                shift=shift)


def with_ip_number(purchases: DataFrame, address: str = "ip_address", name: str = IP_NUMBER) -> DataFrame:
    return purchases.withColumn(name, ipv4_to_number(address))


def purchases_with_country(purchases: DataFrame, networks: DataFrame, countries: DataFrame,
                           broadcast: bool | None = None) -> DataFrame:
    """Every purchase row, repeats kept, plus ``country`` of the narrowest named block."""
    cols = purchases.columns
    intervals = country_intervals(networks, countries)
    looked = lookup_interval(with_ip_number(purchases), intervals, IP_NUMBER, broadcast=broadcast)
    return looked.select(*cols, "country")


def located_totals(purchases: DataFrame, intervals: DataFrame, keys: Sequence[str] = (),
                   keep_bounds: bool = False) -> DataFrame:
    """Partial sums ``purchases`` and ``_cents`` with ``keys`` and the payload of their interval.

    Small interval tables are broadcast to the purchases.  Beyond that, purchases are first
    summed per address, so that a busy address is looked up and shuffled once.
    """
    rows = with_ip_number(purchases).select(IP_NUMBER, *keys, F.lit(1).cast("long").alias("purchases"),
                                            cents("price").alias("_cents"))
    small = fits_broadcast(intervals)
    if not small:
        rows = (rows.groupBy(IP_NUMBER, *keys)
                .agg(F.sum("purchases").alias("purchases"), F.sum("_cents").alias("_cents")))
    return lookup_interval(rows, intervals, IP_NUMBER, broadcast=small, keep_bounds=keep_bounds)


def _summed(totals: DataFrame, *by) -> DataFrame:
    return totals.groupBy(*by).agg(F.sum("purchases").alias("purchases"),
                                   money_from_cents(F.sum("_cents")).alias("spending"))


# The reports below take ``intervals``, the table of ``country_intervals`` or ``block_intervals``,
# so that several reports of one run can share it; without it each builds its own.

def _in_countries(purchases, networks, countries, intervals, keys=()) -> DataFrame:
    intervals = country_intervals(networks, countries) if intervals is None else intervals
    return located_totals(purchases, intervals, keys).where(F.col("country").isNotNull())


def spending_by_country(purchases: DataFrame, networks: DataFrame, countries: DataFrame,
                        intervals: DataFrame | None = None) -> DataFrame:
    """Purchases and exact spending per country (best named block); purchases without one dropped."""
    return _summed(_in_countries(purchases, networks, countries, intervals), "country")


def top_countries_by_spending(purchases: DataFrame, networks: DataFrame, countries: DataFrame,
                              k: int = 10, intervals: DataFrame | None = None) -> DataFrame:
    """The k countries with the highest spending, each purchase counted for one country at most."""
    sums = (_in_countries(purchases, networks, countries, intervals)
            .groupBy("country").agg(F.sum("_cents").alias("_cents")))
    best = top_k(sums, [F.col("_cents").desc_nulls_last()], k, tie_break=["country"])
    return best.select("country", money_from_cents(F.col("_cents")).alias("total_spending"))


def approx_distinct_buyers_per_country(purchases: DataFrame, networks: DataFrame, countries: DataFrame,
                                       rsd: float = 0.01, intervals: DataFrame | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer addresses per country (relative SD ``rsd``)."""
    return (_in_countries(purchases, networks, countries, intervals, ["ip_address"]).groupBy("country")
            .agg(F.approx_count_distinct("ip_address", rsd).cast("double").alias("buyers_estimate")))


def _in_blocks(purchases, networks, intervals, keys=()) -> DataFrame:
    return located_totals(purchases, block_intervals(networks) if intervals is None else intervals, keys)


def country_category_spending(purchases, networks, countries, intervals=None) -> DataFrame:
    located = _in_blocks(purchases, networks, intervals, ["product_category"]).join(small_dimension(countries), "geoname_id")
    return _summed(located, "country_name", "product_category")


def continent_spending(purchases, networks, countries, intervals=None) -> DataFrame:
    located = _in_blocks(purchases, networks, intervals).join(small_dimension(countries), "geoname_id")
    return (located.groupBy("continent_code")
            .agg(F.min("continent_name").alias("continent_name"), F.sum("purchases").alias("purchases"),
                 money_from_cents(F.sum("_cents")).alias("spending")))


def union_member_spending(purchases, networks, countries, intervals=None) -> DataFrame:
    """Spending split into member, other and unknown locations, with each group's share of purchases."""
    flags = small_dimension(countries.select("geoname_id", "is_in_european_union"))
    located = _in_blocks(purchases, networks, intervals).join(flags, "geoname_id", "left")
    group = (F.when(F.col("is_in_european_union") == 1, "member")
             .when(F.col("is_in_european_union") == 0, "other").otherwise("unknown"))
    per_group = _summed(located, group.alias("buyer_group"))
    # At most three rows: the share's window is over the groups, not the purchases.
    return per_group.withColumn("share", F.col("purchases") / F.sum("purchases").over(Window.partitionBy()))


def proxy_satellite_purchases(purchases, networks, intervals=None) -> DataFrame:
    kind = (F.when(F.col("is_anonymous_proxy") == 1, "proxy")
            .when(F.col("is_satellite_provider") == 1, "satellite"))
    return _summed(_in_blocks(purchases, networks, intervals).withColumn("kind", kind)
                   .where(F.col("kind").isNotNull()), "kind")


def registered_country_spending(purchases, networks, countries, intervals=None) -> DataFrame:
    """Spending per country of the block's location, or of its registered country when missing."""
    names = small_dimension(countries.select(F.col("geoname_id").alias("_loc"), "country_name"))
    located = (_in_blocks(purchases, networks, intervals)
               .withColumn("_loc", F.coalesce("geoname_id", "registered_country_geoname_id")).join(names, "_loc"))
    return _summed(located, "country_name")


def top_products_per_country(purchases, networks, countries, n: int = 3, intervals=None) -> DataFrame:
    named = countries.where(F.col("country_name").isNotNull() & (F.col("country_name") != ""))
    located = (_in_blocks(purchases.where(F.col("product_name").isNotNull()), networks, intervals, ["product_name"])
               .join(small_dimension(named), "geoname_id"))
    counts = (located.groupBy(F.col("country_name").alias("country"), "product_name")
              .agg(F.sum("purchases").alias("purchases_count")))
    return rank_per_group(counts, ["country"], [F.col("purchases_count").desc()], n)


def purchase_block_matches(purchases: DataFrame, networks: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """One row per (purchase row, block row) whose usable hosts hold the purchase's address."""
    intervals, covers = covering_block_intervals(networks.select("network", "geoname_id"),
                                                 ["network", "geoname_id"])
    facts = with_ip_number(purchases.select("ip_address", "price"), name="ip_number")
    located = lookup_interval(facts.where(F.col("ip_number").isNotNull()), intervals, "ip_number",
                              broadcast=broadcast, keep_bounds=True)
    matched = located.where(F.col("range_start").isNotNull())
    # Each interval has few covering blocks (a chain of nested blocks, at most 31).
    pairs = matched.join(small_dimension(covers), "range_start")
    return pairs.select("ip_address", "price", "ip_number", "network", "geoname_id")


def _interval_totals(purchases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Purchases and cents per disjoint interval: the fact table meets the intervals once."""
    located = located_totals(purchases, intervals, keep_bounds=True)
    return (located.where(F.col("range_start").isNotNull()).groupBy("range_start")
            .agg(F.sum("purchases").alias("purchases"), F.sum("_cents").alias("_cents")))


def network_purchase_totals(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Purchases and spending inside each distinct valid block; a purchase counts in every block."""
    blocks = networks.select("network").distinct()
    intervals, covers = covering_block_intervals(blocks, ["network"])
    totals = _interval_totals(purchases, intervals)
    return (totals.join(covers, "range_start").groupBy("network")
            .agg(F.sum("purchases").alias("purchases"),
                 money_from_cents(F.sum("_cents")).alias("spending")))


def network_purchase_density(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Purchases per usable address of every distinct block, and how many times the average that is.

    Blocks without purchases are listed too; blocks far above the average carry abnormal traffic.
    """
    blocks = (usable_blocks(networks.select("network").distinct())
              .select("network", (F.col("_hi") - F.col("_lo") + 1).alias("addresses")))
    totals = network_purchase_totals(purchases, networks).select("network", "purchases")
    counted = materialize(blocks.join(totals, "network", "left")
                          .select("network", "addresses", F.coalesce("purchases", F.lit(0)).alias("purchases")))
    bought, held = counted.agg(F.sum("purchases"), F.sum(F.col("addresses").cast("double"))).first()
    average = F.lit(bought / held if bought else None).cast("double")
    density = F.col("purchases") / F.col("addresses")
    return counted.select("*", density.alias("purchases_per_address"), (density / average).alias("times_average"))


def spending_per_matching_block(purchases: DataFrame, networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact cents per country name where every (purchase, block, location) triple counts."""
    intervals, covers = covering_block_intervals(networks.select("network", "geoname_id"),
                                                 ["network", "geoname_id"])
    totals = _interval_totals(purchases, intervals)
    located = covers.join(small_dimension(countries.select("geoname_id", "country_name")), "geoname_id")
    return (totals.join(located, "range_start").groupBy("country_name")
            .agg(F.sum("_cents").alias("_cents")))


def top_countries_every_block(purchases, networks, countries, k: int = 10,
                              name: str = "country", value: str = "spending") -> DataFrame:
    """The k country names with the highest spending counting every matching block.

    NULL and empty names are groups of their own.
    """
    sums = spending_per_matching_block(purchases, networks, countries)
    best = top_k(sums, [F.col("_cents").desc_nulls_last()], k, tie_break=["country_name"])
    return best.select(F.col("country_name").alias(name), money_from_cents(F.col("_cents")).alias(value))


def country_address_coverage(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct blocks and their total address count per location."""
    pairs = (networks.where(is_cidr("network") & F.col("geoname_id").isNotNull())
             .select("network", "geoname_id").distinct())
    sized = pairs.withColumn("_size", block_size(cidr_prefix_length("network")))
    located = sized.join(small_dimension(countries.select("geoname_id", "country_name")), "geoname_id")
    return (located.groupBy("geoname_id")
            .agg(F.first("country_name").alias("country_name"), F.count(F.lit(1)).alias("blocks"),
                 F.sum("_size").alias("addresses")))


def network_overlaps(networks: DataFrame) -> DataFrame:
    """Pairs of distinct block strings whose whole spans share addresses, with the shared count.

    Blocks are nested or disjoint, so a block overlaps exactly the blocks at
    ``(net & mask(len), len)`` for the lengths up to its own: an equi-join on those
    probes finds every pair without comparing all blocks with each other.
    """
    blocks = (networks.where(is_cidr("network")).select("network").distinct()
              .withColumn("_plen", cidr_prefix_length("network"))
              .withColumn("_net", cidr_network_number("network")))
    probes = (blocks.select(F.col("network").alias("inner_net"), F.col("_plen").alias("inner_len"),
                            F.col("_net").alias("inner_addr"),
                            F.explode(F.sequence(F.lit(0), F.col("_plen"))).alias("_probe_len"))
              .withColumn("_probe_net", F.col("inner_addr").bitwiseAND(prefix_mask(F.col("_probe_len")))))
    outer = blocks.select(F.col("network").alias("outer_net"), F.col("_plen").alias("_probe_len"),
                          F.col("_net").alias("_probe_net"))
    pairs = (probes.join(outer, ["_probe_len", "_probe_net"])
             .where(F.col("inner_net") != F.col("outer_net")))
    shared = block_size(F.col("inner_len"))
    return (pairs.select(F.least("inner_net", "outer_net").alias("network_a"),
                         F.greatest("inner_net", "outer_net").alias("network_b"), shared.alias("shared"))
            .dropDuplicates(["network_a", "network_b"]))


def network_table_issues(networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Block rows that would mislead lookups, with their issues in a fixed order."""
    six = networks.columns
    known = small_dimension(countries.select(F.col("geoname_id").alias("_known")).distinct())
    w = Window.partitionBy(*[F.col(c) for c in six])
    rows = (networks.withColumn("_copies", F.count(F.lit(1)).over(w))
            .join(known, F.col("geoname_id") == F.col("_known"), "left"))
    valid = is_cidr("network")
    issues = F.concat_ws(",", F.array(
        F.when(~valid, F.lit("malformed")),
        F.when(valid & cidr_has_host_bits("network"), F.lit("host_bits")),
        F.when(F.col("_copies") > 1, F.lit("repeated")),
        F.when(F.col("geoname_id").isNull(), F.lit("no_location")),
        F.when(F.col("geoname_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_location")),
    ))
    return (rows.select("network", "geoname_id", issues.alias("issues"))
            .where(F.col("issues") != ""))


def merged_location_ranges(networks: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """The fewest maximal address ranges that each map to one location id.

    Whole blocks count (network through broadcast address); where blocks overlap the
    narrowest wins, then the smaller id.  Pieces are merged first inside each bucket
    and then across bucket borders; only pieces touching a border take part in the
    second step, at most two per bucket (2^17 rows for /16 buckets).
    """
    blocks = (networks.where(is_cidr("network") & F.col("geoname_id").isNotNull())
              .select("network", "geoname_id")
              .withColumn("_plen", cidr_prefix_length("network"))
              .withColumn("_net", cidr_network_number("network")))
    starts_lo = blocks.select(F.col("_net").alias("range_start"))
    starts_hi = blocks.select((F.col("_net") + block_size(F.col("_plen"))).alias("range_start"))
    bucket_starts = (blocks.select(F.explode(F.sequence(
        F.shiftright("_net", shift),
        F.shiftright(F.col("_net") + block_size(F.col("_plen")) - 1, shift))).alias("b"))
        .select(F.shiftleft("b", shift).alias("range_start")))
    starts = (starts_lo.unionByName(starts_hi).unionByName(bucket_starts)
              .where(F.col("range_start") <= 4294967295).distinct()
              .withColumn(BUCKET, F.shiftright("range_start", shift)))
    w = Window.partitionBy(BUCKET).orderBy("range_start")
    pieces = starts.withColumn("range_end", F.coalesce(F.lead("range_start").over(w) - 1,
                                                       F.shiftleft(F.col(BUCKET) + 1, shift) - 1))
    probes = (starts.select("range_start", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("_pl"))
              .withColumn("_pn", F.col("range_start").bitwiseAND(prefix_mask(F.col("_pl")))))
    covers = probes.join(blocks, (F.col("_pl") == F.col("_plen")) & (F.col("_pn") == F.col("_net")))
    best = (covers.groupBy("range_start")
            .agg(F.min_by("geoname_id", F.struct((-F.col("_plen")).alias("w"), F.col("geoname_id"))).alias("geoname_id")))
    owned = pieces.join(best, "range_start")
    # Islands inside each bucket: a piece starts a new island unless the previous
    # piece of the bucket ends right before it with the same id.
    prev_end = F.lag("range_end").over(w)
    prev_id = F.lag("geoname_id").over(w)
    new_island = (prev_end.isNull() | (prev_end + 1 != F.col("range_start")) | (prev_id != F.col("geoname_id")))
    flagged = owned.withColumn("_new", new_island.cast("int"))
    local = (flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(BUCKET, "_island")
             .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"),
                  F.first("geoname_id").alias("geoname_id")))
    # Across buckets: an island that starts at its bucket's first address joins the
    # island of the previous bucket ending right before it with the same id.
    bucket_first = F.shiftleft(F.col(BUCKET), shift)
    bucket_last = F.shiftleft(F.col(BUCKET) + 1, shift) - 1
    border = local.where((F.col("range_start") == bucket_first) | (F.col("range_end") == bucket_last))
    gw = Window.orderBy("range_start")
    b_prev_end = F.lag("range_end").over(gw)
    b_prev_id = F.lag("geoname_id").over(gw)
    continues = ((F.col("range_start") == bucket_first) & (b_prev_end + 1 == F.col("range_start"))
                 & (b_prev_id == F.col("geoname_id")))
    head = F.max(F.when(~F.col("_continues"), F.col("range_start"))).over(
        gw.rowsBetween(Window.unboundedPreceding, 0))
    heads = border.withColumn("_continues", F.coalesce(continues, F.lit(False))).withColumn("_head", head)
    chained = heads.select("range_start", "_head")
    labelled = (local.join(chained, "range_start", "left")
                .withColumn("_head", F.coalesce("_head", "range_start")))
    return (labelled.groupBy("_head")
            .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"),
                 F.first("geoname_id").alias("geoname_id"))
            .select("range_start", "range_end", "geoname_id"))
