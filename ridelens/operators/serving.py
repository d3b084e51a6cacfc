"""Serving: answer report requests from the batch and speed summaries.

A request names a carrier, two zone names and an hour as typed on the form.
Requests match summary routes exactly (case, blanks and Unicode form matter;
the hour must be unpadded decimal), so the match is an equi-join on the four
key columns.  Popular routes make the request side skewed; the join is left
to adaptive execution, which splits oversized request partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import cents, round_ratio_2dp
from ..rules import NULL_TEXT, REPORT_LABELS
from ..schemas import COUNTER_COLUMNS, MONEY_MEASURES, ROUTE_KEYS

REQUEST_COLUMNS = ["request_id", "carrier", "pickup_location", "dropoff_location", "hour"]
REPORT_MEASURES = [
    ("congestion_surcharge", "avg_congestion_surcharge"),
    ("tolls", "avg_tolls"),
    ("revenue", "avg_price"),
    ("trip_time", "avg_trip_time_min"),
    ("wait_time", "avg_wait_time_min"),
]


_DECIMAL_HOUR = r"\A(0|[1-9][0-9]{0,17})\z"


def request_hour(hour) -> F.Column:
    """The request's hour as bigint when it is written as an unpadded decimal
    (so it equals a route hour's decimal text exactly), else NULL."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h.rlike(_DECIMAL_HOUR), h.try_cast("bigint"))


def request_match(requests: DataFrame, routes: DataFrame):
    """Join condition of requests against a table keyed by the route columns.

    The hour is compared as bigint, so the summary side keeps the hash
    partitioning of its aggregation and only the requests are shuffled.
    """
    return ((requests["carrier"] == routes["carrier"])
            & (requests["pickup_location"] == routes["pickup_zone"])
            & (requests["dropoff_location"] == routes["dropoff_zone"])
            & (request_hour(requests["hour"]) == routes["hour_in_day"]))


HOT_SHARE = 0.01


def split_hot_left_join(left: DataFrame, right: DataFrame, left_keys: list, right_keys: list,
                        hot_share: float = HOT_SHARE) -> DataFrame:
    """Left join of many requests against a table with one row per key,
    safe when one key holds a large share of the requests.

    * Rows with a NULL key can match nothing: they skip the join (a shuffle
      would send them all to one partition).
    * Keys holding at least ``hot_share`` of the rows (so at most
      ``1 / hot_share`` keys) join through a broadcast of just their rows of
      ``right``: a proven size bound.
    * All other rows use an ordinary shuffle join.

    ``left_keys`` and ``right_keys`` are matching lists of Columns.  The
    result has ``left``'s columns then ``right``'s."""
    n = len(left_keys)
    lk = [f"_lk{i}" for i in range(n)]
    rk = [f"_rk{i}" for i in range(n)]
    L = left.select("*", *[k.alias(a) for k, a in zip(left_keys, lk)])
    R = right.select(*[k.alias(a) for k, a in zip(right_keys, rk)], *right.columns)
    any_null = F.lit(False)
    for a in lk:
        any_null = any_null | F.col(a).isNull()
    valid = L.where(~any_null)
    total = valid.count()
    threshold = max(1, int(hot_share * total + 0.999999))
    hot = (valid.groupBy(*lk).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") >= threshold).select(*lk))
    hot_b = F.broadcast(hot)
    hot_right = R.join(F.broadcast(hot.toDF(*rk)), rk, "left_semi")
    cond = None
    for a, b in zip(lk, rk):
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    out_hot = valid.join(hot_b, lk, "left_semi").join(F.broadcast(hot_right), cond, "left")
    out_cold = valid.join(hot_b, lk, "left_anti").join(R, cond, "left")
    nulls = L.where(any_null).select(*L.columns, *[F.lit(None).cast(f.dataType).alias(f.name)
                                                   for f in R.schema.fields])
    cols = left.columns + right.columns
    return (out_hot.select(*cols).unionByName(out_cold.select(*cols))
            .unionByName(nulls.select(*cols)))


def _request_keys(requests: DataFrame) -> list:
    return [requests["carrier"], requests["pickup_location"], requests["dropoff_location"],
            request_hour(requests["hour"])]


def _route_keys(routes: DataFrame) -> list:
    return [routes["carrier"], routes["pickup_zone"], routes["dropoff_zone"], routes["hour_in_day"]]


def rounded_averages(merged: DataFrame) -> list:
    """The five merged averages, rounded half away from zero to 2 decimals
    from exact totals; money in dollars, durations in minutes."""
    out = []
    for m, name in REPORT_MEASURES:
        n = F.col(f"{m}_count")
        t = F.col(f"total_{m}")
        if m in MONEY_MEASURES:
            v = round_ratio_2dp(cents(t), n)
        else:
            # hundredths of a minute: 100 t / 60 n = 5 t / 3 n
            v = round_ratio_2dp(t.cast("bigint") * 5, n * 3)
        out.append(v.alias(name))
    return out


def route_report(requests: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per request with the five merged averages of its route;
    NULL averages when the route is in neither layer or a count is 0."""
    r = requests.select(*REQUEST_COLUMNS)
    m = merged.select(*[F.col(c).alias(f"m_{c}") for c in merged.columns])
    j = split_hot_left_join(r, m, _request_keys(r), [m[f"m_{c}"] for c in ROUTE_KEYS])
    j = j.select(*REQUEST_COLUMNS, *[F.col(f"m_{c}").alias(c) for c in merged.columns if c not in ROUTE_KEYS])
    return j.select(*REQUEST_COLUMNS, *rounded_averages(j))


def all_routes_report(merged: DataFrame) -> DataFrame:
    """The merged five-measure report for every route of either layer."""
    return merged.select(*ROUTE_KEYS, *rounded_averages(merged))


def report_rows(report: DataFrame) -> DataFrame:
    """Five labelled rows per request, in the order the result page lists them."""
    pairs = [F.struct(F.lit(i).alias("_order"), F.lit(label).alias("label"), F.col(col).alias("value"))
             for i, (label, col) in enumerate(REPORT_LABELS)]
    return (report.select("request_id", F.explode(F.array(*pairs)).alias("_r"))
            .select("request_id", "_r.label", "_r.value"))


def lookup_routes(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Summary rows that at least one request names, each once."""
    s = summary.alias("s")
    # Distinct requested routes first: partial aggregation collapses popular
    # routes map-side, so the semi-join sees each route once.
    r = requests.select("carrier", "pickup_location", "dropoff_location", "hour").distinct().alias("r")
    return s.join(r, request_match(r, s), "left_semi")


def layer_overlap(merged: DataFrame) -> DataFrame:
    b, s = F.col("in_batch"), F.col("in_speed")
    return merged.groupBy("carrier").agg(
        F.count(F.when(b & ~s, 1)).alias("batch_only"),
        F.count(F.when(s & ~b, 1)).alias("speed_only"),
        F.count(F.when(b & s, 1)).alias("both"))


_UNPADDED_HOUR = r"\A([0-9]|1[0-9]|2[0-3])\z"


def request_hit_rate(requests: DataFrame, merged: DataFrame) -> DataFrame:
    """Per UTC request date: requests, and how many find their route in the
    batch layer, the speed layer, either, and how many typed a bad hour."""
    r = requests.select("requested_at", "carrier", "pickup_location", "dropoff_location", "hour")
    m = merged.select(*[F.col(c).alias(f"m_{c}") for c in ROUTE_KEYS], "in_batch", "in_speed")
    j = split_hot_left_join(r, m, _request_keys(r), [m[f"m_{c}"] for c in ROUTE_KEYS])
    hb = F.coalesce(F.col("in_batch"), F.lit(False))
    hs = F.coalesce(F.col("in_speed"), F.lit(False))
    bad_hour = ~F.coalesce(F.col("hour").rlike(_UNPADDED_HOUR), F.lit(False))
    return j.groupBy(F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(hb, 1)).alias("found_batch"),
        F.count(F.when(hs, 1)).alias("found_speed"),
        F.count(F.when(hb | hs, 1)).alias("found_either"),
        F.count(F.when(bad_hour, 1)).alias("malformed_hour"))


def _mean_of_means(m: str, divisor: int):
    """SQL for the mean of both layers' averages by ``divisor``, rounded half away from zero to two decimals.

    With layers (t, n) and (u, k) the mean is (t k + u n) / 2 n k: one exact
    fraction of whole numbers, rounded once.  A missing layer counts as 0 / 1 and
    isn't one of the layers averaged over.
    """
    t, n, u, k = (f"_{m}_{x}" for x in ("t", "n", "u", "k"))
    top = f"(coalesce({t}, 0) * {k} + coalesce({u}, 0) * {n})"
    layers = f"(int({t} IS NOT NULL) + int({u} IS NOT NULL))"
    bottom = f"({n} * {k} * {layers} * {divisor})"
    return F.expr(f"CASE WHEN {layers} > 0 THEN sign({top}) * ((abs({top}) * 200 + {bottom}) div (2 * {bottom})) / 100D END")


def route_report_compat(requests: DataFrame, batch_compat: DataFrame, speed_compat: DataFrame) -> DataFrame:
    """Report averages as the legacy serving layer merged them.

    The request's key joins its four fields by '|' (a NULL part is the text
    'null') and is matched against each layer's string route key.  Per layer
    and measure the average is total / count (0 when the count is 0); the
    merged value is the plain mean over layers holding the key whose total is
    not NULL; durations are divided by 60.  Rounded half away from zero.
    """
    layers = []
    for in_batch, df in ((True, batch_compat), (False, speed_compat)):
        cols = [F.col("hourly_route"), F.lit(in_batch).alias("_in_batch")]
        for m, _ in REPORT_MEASURES:
            n, t = F.col(f"{m}_count"), F.col(f"total_{m}")
            cols += [F.when(n > 0, t).otherwise(t * 0).cast("decimal(19,0)").alias(f"_{m}_total"), n.alias(f"_{m}_rows")]
        layers.append(df.select(*cols))
    aggs = []
    for m, _ in REPORT_MEASURES:
        for own, total, rows in ((F.col("_in_batch"), "t", "n"), (~F.col("_in_batch"), "u", "k")):
            n_rows = F.greatest(F.coalesce(F.max(F.when(own, F.col(f"_{m}_rows"))), F.lit(1)), F.lit(1))
            aggs += [F.max(F.when(own, F.col(f"_{m}_total"))).alias(f"_{m}_{total}"),
                     n_rows.cast("decimal(12,0)").alias(f"_{m}_{rows}")]
    per_key = layers[0].unionByName(layers[1]).groupBy("hourly_route").agg(*aggs)
    text = [F.coalesce(F.col(c), F.lit(NULL_TEXT)) for c in ["carrier", "pickup_location",
                                                             "dropoff_location", "hour"]]
    r = requests.select(*REQUEST_COLUMNS, F.concat_ws("|", *text).alias("_key"))
    j = split_hot_left_join(r, per_key, [r["_key"]], [per_key["hourly_route"]])
    outs = [_mean_of_means(m, 60 if m in ("trip_time", "wait_time") else 1).alias(name) for m, name in REPORT_MEASURES]
    return j.select(*REQUEST_COLUMNS, *outs)


def summary_to_cells(summary: DataFrame, family: str = "stats") -> DataFrame:
    """Reshape a bigint summary into (row_key, 'family:counter', 8-byte cell)
    rows, leaving out NULL counters."""
    from ..functions.measures import long_to_be_bytes
    cells = summary.unpivot("hourly_route", COUNTER_COLUMNS, "counter", "value")
    return (cells.where(F.col("value").isNotNull())
            .select(F.col("hourly_route").alias("row_key"),
                    F.concat(F.lit(f"{family}:"), F.col("counter")).alias("column_name"),
                    long_to_be_bytes("value").alias("cell")))


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every (key, counter) where stored and recomputed counters differ.

    Both sides are unpivoted to (key, counter, value) without NULLs and
    grouped once: no join, and a key on one side only lists its non-NULL
    counters."""
    def long_form(df, side):
        return (df.unpivot("hourly_route", COUNTER_COLUMNS, "counter", "value")
                .where(F.col("value").isNotNull())
                .select("hourly_route", "counter",
                        F.when(F.lit(side == "stored"), F.col("value")).alias("stored"),
                        F.when(F.lit(side == "recomputed"), F.col("value")).alias("recomputed")))
    u = long_form(stored, "stored").unionByName(long_form(recomputed, "recomputed"))
    g = u.groupBy("hourly_route", "counter").agg(F.max("stored").alias("stored"),
                                                 F.max("recomputed").alias("recomputed"))
    return g.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


def lookup_route(summary: DataFrame, carrier: str, pickup_zone: str, dropoff_zone: str,
                 hour: str) -> DataFrame:
    """The summary row of one route, as a point lookup: equality filters that
    reach the Parquet scan, where row-group statistics of a key-sorted summary
    skip everything but the route's row group."""
    h = int(hour) if hour is not None and hour.isdigit() and str(int(hour)) == hour else None
    if h is None:
        return summary.limit(0)
    return summary.where((F.col("carrier") == carrier) & (F.col("pickup_zone") == pickup_zone)
                         & (F.col("dropoff_zone") == dropoff_zone) & (F.col("hour_in_day") == h))
