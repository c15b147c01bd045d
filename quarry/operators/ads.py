"""Ads operators: nested ad-auction requests to stage-grain fact rows.

The steps follow the order the reporting rules need:

1. ``request_defaults``: request-level values with reporting defaults.
2. ``unnest_request``: outer lateral product of ad units, unit sizes, bid
   requests, impressions and events (offsets kept for the last two).
3. ``size_label`` / ``split_site_mode``: derived request and slot values.
4. ``match_bids``: correlated left matches of bid units and bid sizes, written
   as ``explode_outer(filter(array, predicate))`` so no join is planned. For the reports,
   ``claimable_bids`` runs next and impressions and events are unnested after it.
5. ``resolve_bidder``: keep rows whose bidder matched, delivered or is ``N/A``.
6. ``attribute_revenue`` / ``activity_flags``: give delivery to the owning row.
7. ``winning_unit`` / ``auction_flag`` / ``size_bid_totals``: values over all rows of a
   request. For most requests they are windows, all partitioned by ``(hour, reqId, ...)``, so
   one shuffle and one sort serve them all. Requests with very many rows (``crowded_requests``) get
   them from aggregates instead, joined back over a salted key.
8. ``distinct_facts``: collapse fan-out copies on a fixed column list.

Fan-out is deliberate: offsets survive the de-duplication, so n events
multiply impression revenue by n and windowed bid totals by n squared.
Downstream totals depend on it, so arrays cannot be aggregated separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import hour_start
from quarry.session import stored

HOUSE_BIDDER = "N/A"
MODE_WORDS = ("auto", "man")
REQUEST_TEXT = (
    "ctry", "state", "dma", "domain", "device", "browser", "os",
    "utmCampaign", "utmMedium", "utmSource", "utmTerm", "utmContent", "subId",
)

#: Values of a whole request that only its facts show. They travel as one struct, ``request``: a row repeated for each bid
#: and delivery then copies one block, not each text. No doubles, as Spark rebuilds a struct key that holds some.
REQUEST_VALUES = (
    "reqType", "prodType", "prebidSiteId", "prebidSiteName", "juiceType", "sid", "refReqCode", "refNotifyCode",
    *REQUEST_TEXT, "clientVers", "style",
)


def scan_range(detail: DataFrame, start=None, end=None, time_col: str = "reqTime") -> DataFrame:
    """Rows with ``start <= reqTime < end`` (either bound may be None).

    When the detail is stored partitioned by ``hour`` the same bounds are
    applied to that column too, so whole partitions are pruned at the scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(end).cast("timestamp"))
    if "hour" in detail.columns:
        if start is not None:
            cond = cond & (F.col("hour") >= hour_start(F.lit(start).cast("timestamp")))
        if end is not None:
            cond = cond & (F.col("hour") < F.lit(end).cast("timestamp"))
    return detail.where(cond)


def hour_buckets(detail: DataFrame, time_col: str = "reqTime") -> DataFrame:
    """Attach ``hour``, the UTC hour start of the event time."""
    return detail.withColumn("hour", hour_start(F.col(time_col)))


#: Nested requests that one task compares when repeats are dropped.
COMPARED_ROWS = 50_000


def distinct_requests(detail: DataFrame) -> DataFrame:
    """``detail`` without exact repeats, which are redeliveries.

    Whole nested rows are compared. They are dealt to as many tasks as there are rows for, so that
    the rows a task holds do not grow with the table.
    """
    tasks = max(detail.count() // COMPARED_ROWS + 1, detail.sparkSession.sparkContext.defaultParallelism)
    return detail.repartition(tasks, "reqId", "reqTime").distinct()


def request_defaults(detail: DataFrame) -> DataFrame:
    """Request-level values with reporting defaults.

    Text becomes '' when NULL; site, sid and referral codes 0; ``radPercent``
    100; ``sessionStart`` false; ``defaultMidCount`` is the length of
    ``defaultMids`` (0 when NULL). Nested arrays pass through untouched.
    """
    m = F.col("meta")
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("reqType", "prebidSiteName", *REQUEST_TEXT)}
    return detail.withColumns(
        {
            **text,
            "prebidSiteId": F.coalesce(F.col("prebidSiteId"), F.lit(0).cast("bigint")),
            "prodType": F.coalesce(m["prodType"], F.lit("")),
            "clientVers": F.coalesce(m["clientVers"], F.lit("")),
            "style": F.coalesce(m["style"], F.lit("")),
            "sid": F.coalesce(m["sid"], F.lit(0).cast("bigint")),
            "refReqCode": F.coalesce(m["refReqCode"], F.lit(0).cast("bigint")),
            "refNotifyCode": F.coalesce(m["refNotifyCode"], F.lit(0).cast("bigint")),
            "radPercent": F.coalesce(m["radPercent"], F.lit(100.0)),
            "sessionStart": F.coalesce(F.col("sessionStart"), F.lit(False)),
            "defaultMidCount": F.coalesce(F.array_size(m["defaultMids"]), F.lit(0)).cast("bigint"),
        }
    )


def split_site_mode(df: DataFrame) -> DataFrame:
    """The mode words ``auto``/``man`` move from the site name to ``juiceType``."""
    name = F.coalesce(F.col("prebidSiteName"), F.lit(""))
    is_mode = name.isin(*MODE_WORDS)
    return df.withColumns(
        {
            "juiceType": F.when(is_mode, name).otherwise(F.lit("")),
            "prebidSiteName": F.when(is_mode, F.lit("")).otherwise(name),
        }
    )


def size_label_expr(size: Column) -> Column:
    """``'<w>x<h> <mt>'``; NULL when any part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(
        size["w"].cast("string"), F.lit("x"), size["h"].cast("string"), F.lit(" "), size["mt"]
    )


def unnest_slots(req: DataFrame) -> DataFrame:
    """Outer product of ad units and their sizes: ``auId``, ``szId``, ``auSz``."""
    return (
        req.withColumn("au", F.explode_outer("adUnits"))
        .withColumns({"auId": F.col("au")["id"], "auSizes": F.col("au")["sizes"]})
        .drop("adUnits", "au")
        .withColumn("aus", F.explode_outer("auSizes"))
        .withColumns({"szId": F.col("aus")["id"], "auSz": size_label_expr(F.col("aus"))})
        .drop("auSizes", "aus")
    )


def unnest_bid_requests(rows: DataFrame) -> DataFrame:
    """Outer product with the bid requests: ``bidder``, ``took``, ``timedOut``, ``bidUnits``."""
    return (
        rows.withColumn("br", F.explode_outer("bidRequests"))
        .withColumns(
            {
                "bidder": F.col("br")["bidder"],
                "took": F.coalesce(F.col("br")["took"], F.lit(0).cast("bigint")),
                "timedOut": F.when(F.col("br")["timedOut"].isNull(), 0).otherwise(1),
                "bidUnits": F.col("br")["bidUnits"],
            }
        )
        .drop("bidRequests", "br")
    )


def unnest_deliveries(rows: DataFrame) -> DataFrame:
    """Outer product with impressions and events, keeping 0-based offsets."""
    return (
        rows.select("*", F.posexplode_outer("imps").alias("impNum", "imp"))
        .withColumns(
            {
                "impNum": F.col("impNum").cast("bigint"),
                "impBidder": F.col("imp")["bidder"],
                "impMid": F.col("imp")["mid"],
                "impRev": F.col("imp")["rev"],
                "impPubRev": F.col("imp")["pubRev"],
            }
        )
        .drop("imps", "imp")
        .select("*", F.posexplode_outer("events").alias("evNum", "ev"))
        .withColumns(
            {
                "evNum": F.col("evNum").cast("bigint"),
                "evBidder": F.col("ev")["bidder"],
                "evMid": F.col("ev")["mid"],
                "evRev": F.col("ev")["rev"],
                "evPubRev": F.col("ev")["pubRev"],
            }
        )
        .drop("events", "ev")
    )


def unnest_request(req: DataFrame) -> DataFrame:
    """Outer lateral product of units x unit sizes x bid requests x impressions x events.

    A NULL or empty array contributes one row of NULLs. ``impNum`` and
    ``evNum`` are 0-based offsets (NULL for the padding row). Each nested
    array is replaced by the fields the later steps read as soon as it is
    exploded, so wide structs are not carried through the fan-out.
    """
    return req.transform(unnest_slots).transform(unnest_bid_requests).transform(unnest_deliveries)


def match_bids(flat: DataFrame) -> DataFrame:
    """Correlated left matches: bid units on the ad unit id, then bid sizes on the size id.

    Filtering inside the array before exploding keeps unmatched rows as one
    NULL row, which a filter after the explode would lose.
    """
    bu = F.explode_outer(F.filter("bidUnits", lambda u: u["adUnitId"] == F.col("auId")))
    matched = (
        flat.withColumn("bu", bu)
        .withColumns({"buAuId": F.col("bu")["adUnitId"], "buSizes": F.col("bu")["sizes"]})
        .drop("bidUnits", "bu")
    )
    bus = F.explode_outer(F.filter("buSizes", lambda s: s["id"] == F.col("szId")))
    return (
        matched.withColumn("bus", bus)
        .withColumns(
            {
                "busId": F.col("bus")["id"],
                "busMid": F.col("bus")["mid"],
                "cpm": F.col("bus")["cpm"],
                "won": F.col("bus")["won"],
            }
        )
        .drop("buSizes", "bus")
    )


def flatten(detail: DataFrame) -> DataFrame:
    """Nested requests to one row per unit, size, bid request, impression,
    event, matched bid unit and matched bid size, with request defaults."""
    return (
        detail.transform(hour_buckets)
        .transform(request_defaults)
        .transform(split_site_mode)
        .transform(unnest_request)
        .transform(match_bids)
    )


def _delivery_terms():
    unmatched = F.col("buAuId").isNull() & F.col("busId").isNull()
    by_imp = F.col("bidder") == F.col("impBidder")
    by_ev = F.col("bidder") == F.col("evBidder")
    house = F.col("bidder") == F.lit(HOUSE_BIDDER)
    return unmatched, by_imp, by_ev, house


def resolve_bidder(flat: DataFrame) -> DataFrame:
    """Keep rows whose bidder matched a bid unit and size, is the house line,
    or delivered the row's impression or event; empty bidders are dropped."""
    unmatched, by_imp, by_ev, house = _delivery_terms()
    matched = F.col("buAuId").isNotNull() & F.col("busId").isNotNull()
    keep = (
        F.when(matched, F.col("bidder"))
        .when(house, F.col("bidder"))
        .when(by_imp, F.col("impBidder"))
        .when(by_ev, F.col("evBidder"))
    )
    return flat.withColumn("advName", keep).where(F.coalesce(F.col("advName"), F.lit("")) != "")


def attribute_revenue(flat: DataFrame) -> DataFrame:
    """Impression and event media ids and revenue go to the owning bidder's
    rows that matched no bid unit; such rows lose their size label (delivery
    rows). ``adUnitId`` is the bid unit's id or '', ``bidMid`` the bid size's mid or 0."""
    unmatched, by_imp, by_ev, house = _delivery_terms()
    imp_own = by_imp & unmatched
    ev_own = by_ev & unmatched
    zero = F.lit(0.0)
    return flat.withColumns(
        {
            "impMid": F.when(imp_own, F.col("impMid")),
            "evMid": F.when(ev_own, F.col("evMid")),
            "impNum": F.coalesce(F.col("impNum"), F.lit(-1).cast("bigint")),
            "evNum": F.coalesce(F.col("evNum"), F.lit(-1).cast("bigint")),
            "bidMid": F.coalesce(F.col("busMid"), F.lit(0).cast("bigint")),
            "adUnitId": F.coalesce(F.col("buAuId"), F.lit("")),
            "auSz": F.when((by_imp | by_ev | house) & unmatched, F.lit(None).cast("string")).otherwise(
                F.col("auSz")
            ),
            "rev": F.when(imp_own, F.col("impRev")).otherwise(zero),
            "pubRev": F.when(imp_own, F.col("impPubRev")).otherwise(zero),
            "eRev": F.when(ev_own, F.col("evRev")).otherwise(zero),
            "ePubRev": F.when(ev_own, F.col("evPubRev")).otherwise(zero),
        }
    )


def activity_flags(flat: DataFrame) -> DataFrame:
    """Default impressions, sessions, and the delivery/auction split of
    latency, timeouts, paid impressions, clicks and revenue.

    Expects the bidder to be resolved and revenue attributed. A NULL size
    label marks a delivery row; any other label an auction row.
    """
    unmatched, by_imp, _, house = _delivery_terms()
    delivery = F.col("auSz").isNull()
    def_imps = F.when(house, F.col("defaultMidCount")).otherwise(F.lit(0).cast("bigint"))
    zero = F.lit(0.0)
    return flat.withColumn("defImps", def_imps).withColumns(
        {
            "sessions": F.when(((by_imp & unmatched) | (F.col("defImps") > 0)) & F.col("sessionStart"), 1)
            .otherwise(0),
            "paidImps": F.when(delivery & (F.col("rev") > 0), 1).otherwise(0),
            "clicks": F.when(
                delivery & (F.col("evMid") > 0) & F.col("advName").contains("Clk"), 1
            ).otherwise(0),
            "took": F.when(~delivery, F.col("took")).otherwise(F.lit(0).cast("bigint")),
            "timedOut": F.when(~delivery, F.col("timedOut")).otherwise(0),
            "dRev": F.when(delivery, F.col("rev")).otherwise(zero),
            "dPubRev": F.when(delivery, F.col("pubRev")).otherwise(zero),
            "dERev": F.when(delivery, F.col("eRev")).otherwise(zero),
            "dEPubRev": F.when(delivery, F.col("ePubRev")).otherwise(zero),
        }
    )


REQUEST = ("hour", "reqId")
#: Rows sorted by these are sorted for all values over the rows of a request, whose keys are the first ones here.
BID_KEYS = (*REQUEST, "advName", "adUnitId", "auSz", "impNum")
#: Rows of one request that one task may hold, and parts that rows of larger requests are dealt to.
CROWDED_ROWS, SALTS = 100_000, 64


def by_window(df: DataFrame, keys: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """Attach aggregates over the rows with equal ``keys`` as windows."""
    same = Window.partitionBy(*keys)
    return df.withColumns({name: value.over(same) for name, value in values.items()})


def by_salted_join(df: DataFrame, keys: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """Attach the same aggregates through a join, so that equal ``keys`` may fill many tasks.

    Sums are combined before they are shuffled. ``df`` needs a column ``salt`` from 0 to
    ``SALTS`` - 1; each aggregate is repeated for every salt.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    found = df.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(*(v.alias(n) for n, v in values.items())).withColumn("_salt", salts)
    same = F.col("salt") == F.col("_salt")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return df.join(found, same).drop("_salt", *(f"_{k}" for k in keys))


def winning_unit(df: DataFrame, attach=by_window) -> DataFrame:
    """Rows with impression revenue take the request's winning ad unit: the
    first ``adUnitId`` with winning auction rows sorted first, ties broken by
    unit id. Other rows keep their own unit."""
    lose = F.when(F.col("auSz").isNotNull() & F.col("won"), 0).otherwise(1)
    df = attach(df, REQUEST, {"_best": F.min(F.struct(lose.alias("lose"), F.col("adUnitId").alias("u")))})
    return df.withColumn("adUnit", F.when(F.col("rev") > 0, F.col("_best")["u"]).otherwise(F.col("adUnitId"))).drop("_best")


def auction_flag(df: DataFrame, attach=by_window) -> DataFrame:
    """1 on rows whose size label equals the smallest label of the request and
    bidder, NULL sorting first: a bidder with any delivery row gets none."""
    values = {"_delivered": F.max(F.col("auSz").isNull().cast("int")), "_first": F.min("auSz")}
    df = attach(df, (*REQUEST, "advName"), values)
    counts = F.col("auSz").isNotNull() & (F.col("_delivered") == 0) & (F.col("auSz") == F.col("_first"))
    return df.withColumn("auctions", F.when(counts, 1).otherwise(0)).drop(*values)


def size_bid_totals(df: DataFrame, attach=by_window) -> DataFrame:
    """Whole-partition totals per request, bidder, bid unit and size label on
    auction rows with ``impNum <= 0``: bid rows, bids, bid amount, wins and
    won amount (the last also per ``impNum``). Other rows get 0. A row that stands
    for several equal ones (``copies``) counts as often."""
    first_imp = F.col("impNum") <= 0
    auction = first_imp & F.col("auSz").isNotNull()
    won = auction & F.col("won")
    times = F.col("copies") if "copies" in df.columns else F.lit(1)
    count = lambda which: F.sum(F.when(which, times).otherwise(0))
    amount = lambda which: F.sum(F.when(which, F.col("cpm") * times).otherwise(0.0))
    keys = BID_KEYS[:-1]
    totals = {"auSzReqs": count(auction), "auSzBids": count(auction & (F.col("cpm") > 0)), "auSzBidAmt": amount(auction), "auSzWins": count(won)}
    df = attach(attach(df, keys, totals), BID_KEYS, {"auSzWonAmt": amount(won)})
    zero = {name: F.lit(0.0) if name.endswith("Amt") else F.lit(0).cast("bigint") for name in (*totals, "auSzWonAmt")}
    return df.withColumns({name: F.when(first_imp, F.col(name)).otherwise(z) for name, z in zero.items()})


def fact_projection(df: DataFrame) -> DataFrame:
    """Project windowed rows onto the columns that de-duplication compares.

    Offsets are among them, so fan-out copies from different impressions or events
    survive; cpm, won, the size id and the request's own unit id are not.
    """
    return df.select(
        "reqId", "hour", "request", "advName",
        F.coalesce(F.col("impMid"), F.lit(0).cast("bigint")).alias("impMid"),
        "impNum",
        F.coalesce(F.col("evMid"), F.lit(0).cast("bigint")).alias("evMid"),
        "evNum", "bidMid", "adUnit",
        F.coalesce(F.col("auSz"), F.lit("")).alias("adType"),
        "radPercent", "auctions", "took", "timedOut",
        "auSzReqs", "auSzBids", "auSzBidAmt", "auSzWins", "auSzWonAmt", "paidImps", "clicks",
        "defImps", "sessions",
        F.col("dRev").alias("rev"), F.col("dPubRev").alias("pubRev"),
        F.col("dERev").alias("eRev"), F.col("dEPubRev").alias("ePubRev"),
    )


def unpack_request(facts: DataFrame) -> DataFrame:
    """Fact rows with each value of ``request`` as a column of its own."""
    names = {"clientVers": "clientVersion", "style": "edgeStyle"}
    value = lambda *columns: [F.col("request")[c].alias(names.get(c, c)) for c in columns]
    return facts.select(
        "reqId", "hour", *value("reqType", "prodType", "prebidSiteId", "prebidSiteName", "juiceType", "sid"),
        "advName", "impMid", "impNum", "evMid", "evNum", "bidMid", "adUnit", "adType",
        *value("refReqCode", "refNotifyCode", *REQUEST_TEXT[:7], "clientVers", *REQUEST_TEXT[7:], "style"),
        "radPercent", "auctions", "took", "timedOut",
        "auSzReqs", "auSzBids", "auSzBidAmt", "auSzWins", "auSzWonAmt", "paidImps", "clicks",
        "defImps", "sessions", "rev", "pubRev", "eRev", "ePubRev",
    )


def distinct_facts(windowed: DataFrame) -> DataFrame:
    """Collapse fan-out copies on the fixed column list.

    Input that is partitioned by ``(hour, reqId)``, both in the list, needs no further exchange.
    """
    return unpack_request(fact_projection(windowed).distinct())


def co_locate_requests(detail: DataFrame, partitions: int | None = None) -> DataFrame:
    """Shuffle requests by ``(hour, reqId)`` before exploding them, so every
    window and the de-duplication run without another exchange."""
    if partitions:
        return detail.repartition(partitions, *REQUEST)
    return detail.repartition(*REQUEST)


REQUEST_COLUMNS = (
    "reqId", "reqTime", "reqType", "prebidSiteId", "prebidSiteName", "sessionStart",
    *REQUEST_TEXT, "meta", "adUnits", "bidRequests", "imps", "events",
)


def crowded_requests(detail: DataFrame) -> DataFrame:
    """``(hour, reqId)`` of requests with more than ``CROWDED_ROWS`` rows, which are few by this bound."""
    rows = detail.transform(hour_buckets).groupBy(*REQUEST).agg(F.count("*").alias("rows"))
    return stored(rows.where(F.col("rows") > CROWDED_ROWS).select(*REQUEST), "crowded-requests")


def claimable_bids(rows: DataFrame) -> DataFrame:
    """Matched bids with at least one impression or event for which ``resolve_bidder`` keeps them.

    Most bids have none, so they are dropped before impressions and events multiply them.
    """
    delivered = [F.coalesce(F.array_contains(F.col(items)["bidder"], F.col("bidder")), F.lit(False)) for items in ("imps", "events")]
    matched = F.col("buAuId").isNotNull() & F.col("busId").isNotNull()
    return rows.where((F.col("bidder") != "") & (matched | (F.col("bidder") == HOUSE_BIDDER) | delivered[0] | delivered[1]))


def pack_request(requests: DataFrame) -> DataFrame:
    """Add the struct ``request`` of ``REQUEST_VALUES``; where nothing reads the columns themselves, they are pruned."""
    return requests.withColumn("request", F.struct(*REQUEST_VALUES))


def attributed_rows(requests: DataFrame) -> DataFrame:
    """Nested requests with their ``hour`` to flat rows with delivery given to its owner."""
    return (
        requests.transform(request_defaults)
        .transform(split_site_mode)
        .transform(pack_request)
        .transform(unnest_slots)
        .transform(unnest_bid_requests)
        .transform(match_bids)
        .transform(claimable_bids)
        .transform(unnest_deliveries)
        .transform(resolve_bidder)
        .transform(attribute_revenue)
        .transform(activity_flags)
    )


def sorted_rows(requests: DataFrame) -> DataFrame:
    """Attributed rows of co-located requests, sorted once for all windows over them."""
    return attributed_rows(requests).sortWithinPartitions(*BID_KEYS)


def request_values(rows: DataFrame, attach=by_window) -> DataFrame:
    """The three steps that look at all rows of a request."""
    for step in (winning_unit, auction_flag, size_bid_totals):
        rows = step(rows, attach)
    return rows


def crowded_rows(requests: DataFrame) -> DataFrame:
    """Rows with request values for requests that fill many tasks. Equal rows are one, with their number in ``copies``."""
    columns = requests.columns
    rows = requests.groupBy(*columns).agg(F.count("*").alias("copies"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int"))
    return request_values(attributed_rows(rows), by_salted_join)


def _parts(detail: DataFrame, partitions: int | None) -> list[DataFrame]:
    """Rows with request values: of most requests, and of crowded ones if there are any."""
    requests = detail.select(*REQUEST_COLUMNS).transform(hour_buckets)
    crowded = crowded_requests(detail)
    if crowded.isEmpty():
        return [request_values(sorted_rows(co_locate_requests(requests, partitions)))]
    same = requests["hour"].eqNullSafe(crowded["hour"]) & requests["reqId"].eqNullSafe(crowded["reqId"])
    others, many = (requests.join(crowded, same, how) for how in ("left_anti", "left_semi"))
    return [request_values(sorted_rows(co_locate_requests(others, partitions))), crowded_rows(many)]


def windowed_rows(detail: DataFrame, partitions: int | None = None) -> DataFrame:
    """Detail to attributed rows with request values (before de-duplication)."""
    first, *rest = _parts(detail, partitions)
    for rows in rest:
        each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        first = first.unionByName(each.select(first.columns))
    return first


def facts(detail: DataFrame, partitions: int | None = None) -> DataFrame:
    """Detail to de-duplicated stage-grain fact rows."""
    first, *rest = (distinct_facts(rows) for rows in _parts(detail, partitions))
    for rows in rest:
        first = first.unionByName(rows)
    return first
