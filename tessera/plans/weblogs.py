"""Web server log jobs: ingest, traffic reports, visitor trails and visits, page graphs,
crawler detection, referrers, geolocation and partitioned storage.

Requests are parsed lazily from the raw lines by every job (a narrow, code-generated map), so a
report reads only the line column it needs.  One crawler address can hold a large share of all
lines; per-visitor work therefore either aggregates partially (counts, sketches), limits per task
(top-k), salts the hot visitor (visits, co-visit pairs), or states that the visitor's own output
row is inherently as large as its history (full trails).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import eventlog, graph, ordering, pairs
from tessera.operators.grouping import symmetrize
from tessera.sources.accesslog import REQUEST_COLUMNS, parse_access_log, path_of
from tessera.sources.tables import read_table, stored

SESSION_GAP_SECONDS = 1800
FUNNEL_STEPS = ["/", "/search", "/cart", "/checkout"]
BOT_MARKERS = ["bot", "crawler", "spider", "curl", "python-requests"]

# file extensions per page type, compared case-sensitively; no extension is a page
PAGE_TYPES = {
    "page": [".html", ".shtml", ".pl", ".asp", ".jsp", ".cgi"],
    "video": [".wmv"],
    "asset": [".css", ".js"],
    "image": [".png", ".gif", ".ico"],
}


# --------------------------------------------------------------------------- parsing

def parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_access_log(read_table(spark, data_dir, "weblog_lines"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir)[0]


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed requests and rejected lines, verify that every line landed exactly once, and
    return the stored requests."""
    lines = read_table(spark, data_dir, "weblog_lines")
    good, bad = parse_access_log(lines)
    root = session.work_path(spark, "access_log")
    good.select(*REQUEST_COLUMNS).write.parquet(os.path.join(root, "requests"))
    bad.write.parquet(os.path.join(root, "rejects"))
    stored_good = spark.read.parquet(os.path.join(root, "requests"))
    n_lines = lines.count()
    n_good = stored_good.count()
    n_bad = spark.read.parquet(os.path.join(root, "rejects")).count()
    if n_good + n_bad != n_lines:
        raise RuntimeError(f"parsed {n_good} + rejected {n_bad} != {n_lines} lines read")
    return stored_good


def page_type(uri: F.Column) -> F.Column:
    segment = F.regexp_extract(path_of(uri), r"[^/]*$", 0)
    ext = F.regexp_extract(segment, r"\.[^.]*$", 0)
    expr = F.when(ext == "", F.lit("page"))
    for kind, exts in PAGE_TYPES.items():
        expr = expr.when(ext.isin(*exts), F.lit(kind))
    return expr.otherwise(F.lit("other"))


def traffic_by_page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
    return r.groupBy(page_type(F.col("uri_str")).alias("page_type")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("bytesize"), F.lit(0)).cast("bigint").alias("total_bytes"))


def pageview_histogram_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
    return r.groupBy(path_of(F.col("uri_str")).alias("path"),
                     F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("ip_address").alias("n_visitors"))


def status_code_pivot_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).select(F.to_date("requested_at").alias("day"),
                                         F.floor(F.col("response_code") / 100).cast("int").alias("cls"))
    r = r.withColumn("cls", F.when(F.col("cls").between(2, 5), F.col("cls")).otherwise(F.lit(0)))
    piv = r.groupBy("day").pivot("cls", [2, 3, 4, 5, 0]).agg(F.count(F.lit(1)))
    names = {"2": "s2xx", "3": "s3xx", "4": "s4xx", "5": "s5xx", "0": "s_other"}
    counts = [F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(v) for k, v in names.items()]
    out = piv.select("day", *counts)
    return out.select("day", (F.col("s2xx") + F.col("s3xx") + F.col("s4xx") + F.col("s5xx") + F.col("s_other"))
                      .alias("n_requests"), "s2xx", "s3xx", "s4xx", "s5xx", "s_other")


# --------------------------------------------------------------------------- visitors and visits

def visitor_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's whole time-ordered request list (the output row is the visitor's history)."""
    r = requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
    item = F.struct("requested_at", path_of(F.col("uri_str")).alias("path"), "log_file", "line_no")
    agg = r.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n_requests"),
                                      F.min("requested_at").alias("first_at"),
                                      F.max("requested_at").alias("last_at"),
                                      F.array_sort(F.collect_list(item)).alias("_t"))
    return agg.select("ip_address", "n_requests", "first_at", "last_at",
                      F.transform("_t", lambda s: F.struct(s["requested_at"].alias("requested_at"),
                                                           s["path"].alias("path"))).alias("trail"))


def visit_rows(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS, keep: Sequence[F.Column] = ()) -> DataFrame:
    """Requests with a non-null URI, each tagged with its visit's start time; ``keep`` adds columns."""
    r = (requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
         .select("ip_address", "requested_at", path_of(F.col("uri_str")).alias("path"), "log_file", "line_no", *keep))
    return eventlog.sessionize(r, "ip_address", "requested_at", gap_seconds,
                               order=["path", "log_file", "line_no"])


def visits(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    v = visit_rows(spark, data_dir, gap_seconds)
    item = F.struct("requested_at", "path", "log_file", "line_no")
    agg = v.groupBy("ip_address", "visit_start").agg(
        F.max("requested_at").alias("end_at"), F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("path").alias("n_distinct_paths"), F.array_sort(F.collect_list(item)).alias("_t"))
    seq = F.row_number().over(Window.partitionBy("ip_address").orderBy("visit_start")).cast("int")
    return agg.select(
        "ip_address", seq.alias("visit_seq"), F.col("visit_start").alias("start_at"), "end_at",
        (F.unix_micros(F.col("end_at").cast("timestamp")) - F.unix_micros(F.col("visit_start").cast("timestamp")))
        .cast("bigint").alias("_us"),
        "n_pages", "n_distinct_paths", F.transform("_t", lambda s: s["path"]).alias("trail")
    ).withColumn("duration_s", F.floor(F.col("_us") / 1_000_000).cast("bigint")).select(
        "ip_address", "visit_seq", "start_at", "end_at", "duration_s", "n_pages", "n_distinct_paths", "trail")


def sessionize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(spark, data_dir)


def trails_through_page(spark: SparkSession, data_dir: str) -> DataFrame:
    v = visits(spark, data_dir)
    return (v.select("ip_address", "visit_seq", F.col("n_pages").alias("visit_pages"),
                     F.posexplode("trail").alias("_pos", "path"))
            .groupBy("path", "ip_address", "visit_seq")
            .agg((F.min("_pos") + 1).cast("int").alias("position"), F.first("visit_pages").alias("visit_pages")))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = visits(spark, data_dir).select(F.inline(eventlog.transition_steps(F.col("trail"))))
    counts = steps.groupBy("from_path", "into_path").agg(F.count(F.lit(1)).alias("n_steps"))
    out_total = F.sum("n_steps").over(Window.partitionBy("from_path"))
    return counts.withColumn("probability", F.col("n_steps") / out_total)


def visit_funnel(spark: SparkSession, data_dir: str, steps: list[str] | None = None) -> DataFrame:
    steps = steps or FUNNEL_STEPS
    depth = visits(spark, data_dir).select(eventlog.funnel_depth(F.col("trail"), steps).alias("d"))
    reached = depth.agg(*[F.count_if(F.col("d") >= k + 1).alias(f"r{k + 1}") for k in range(len(steps))])
    rows = F.array(*[F.struct(F.lit(k + 1).alias("step_no"), F.lit(s).alias("step"),
                              F.col(f"r{k + 1}").alias("n_visits")) for k, s in enumerate(steps)])
    return reached.select(F.inline(rows)).select(
        "step_no", "step", "n_visits",
        F.try_divide(F.col("n_visits"), F.first("n_visits").over(Window.orderBy("step_no"))).alias("share_of_first"))


def recent_requests_per_visitor(spark: SparkSession, data_dir: str, as_of: str = "2026-03-29 00:00:00",
                                retention_days: int = 7, keep: int = 3) -> DataFrame:
    end = F.lit(as_of).cast("timestamp_ntz")
    r = requests(spark, data_dir).filter(
        (F.col("requested_at") >= end - F.make_dt_interval(days=F.lit(retention_days))) & (F.col("requested_at") < end))
    top = ordering.top_k_per_group(r, ["ip_address"], [F.col("requested_at").desc(), F.col("log_file").desc(),
                                                        F.col("line_no").desc()], keep, "recency")
    return top.select("ip_address", F.col("recency").cast("int"), "requested_at",
                      path_of(F.col("uri_str")).alias("path"), "log_file", "line_no")


# --------------------------------------------------------------------------- crawlers and tops

def flag_crawlers(spark: SparkSession, data_dir: str, heavy_share: float = 0.01) -> DataFrame:
    r = requests(spark, data_dir)
    agent = F.lower(F.col("user_agent"))
    is_bot = F.lit(False)
    for marker in BOT_MARKERS:
        is_bot = is_bot | F.coalesce(agent.contains(marker), F.lit(False))
    per = r.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n_requests"),
                                      F.count_distinct("user_agent").alias("n_agents"),
                                      F.bool_or(is_bot).alias("is_bot_agent"))
    total = r.select(F.count(F.lit(1))).scalar()
    out = per.withColumn("share", F.col("n_requests") / total).withColumn("is_heavy", F.col("share") >= heavy_share)
    return out.filter(F.col("is_bot_agent") | F.col("is_heavy")).select(
        "ip_address", "n_requests", "n_agents", "share", "is_bot_agent", "is_heavy")


def daily_top_pages_humans(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    flagged = flag_crawlers(spark, data_dir).select("ip_address")
    r = (requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
         .filter(page_type(F.col("uri_str")) == "page")
         .join(flagged, "ip_address", "left_anti"))
    counts = r.groupBy(F.to_date("requested_at").alias("day"), path_of(F.col("uri_str")).alias("path")).agg(
        F.count(F.lit(1)).alias("n_requests"))
    top = ordering.top_k_per_group(counts, ["day"], [F.col("n_requests").desc(), F.col("path")], k)
    return top.select("day", F.col("rank").cast("int"), "path", "n_requests")


def daily_unique_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct visitors per day from mergeable HLL sketches (exact list mode for small days)."""
    r = requests(spark, data_dir)
    return r.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_address", lg_k)).alias("approx_visitors"))


# --------------------------------------------------------------------------- referrers

def _referer_host() -> F.Column:
    host = F.regexp_extract(F.col("referer"), r"(?i)^https?://([^/?:]*)", 1)
    return F.when(F.col("referer").rlike(r"(?i)^https?://") & (host != ""), F.lower(host))


def referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).withColumn("referer_host", _referer_host()).filter(F.col("referer_host").isNotNull())
    return r.groupBy("referer_host").agg(F.count(F.lit(1)).alias("n_requests"),
                                         F.count_distinct("ip_address").alias("n_visitors")).select(
        "referer_host", F.array_join(F.reverse(F.split("referer_host", r"\.")), ".").alias("reversed_host"),
        "n_requests", "n_visitors")


def _param(query: F.Column, name: str) -> F.Column:
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def search_phrase(referer: F.Column) -> F.Column:
    """What was searched for at the page that a referer names, or null."""
    query = F.when(referer.rlike(r"(?i)^https?://[^?]*\?"), F.regexp_extract(referer, r"\?(.*)$", 1))
    spaced = F.regexp_replace(F.coalesce(_param(query, "q"), _param(query, "query"), _param(query, "p")), r"\+", " ")
    decoded = F.coalesce(F.try_url_decode(F.regexp_replace(spaced, "%(?![0-9A-Fa-f]{2})", "%25")), spaced)
    return F.nullif(F.trim(F.regexp_replace(F.lower(decoded), r"\s+", " ")), F.lit(""))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = requests(spark, data_dir).select(search_phrase(F.col("referer")).alias("phrase"), "ip_address").filter("phrase is not null")
    return p.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_requests"),
                                   F.count_distinct("ip_address").alias("n_visitors"))


def search_phrase_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per search phrase, and how many of them go on to the checkout from the request that brought the phrase."""
    v = visit_rows(spark, data_dir, keep=[search_phrase(F.col("referer")).alias("phrase")])
    place, visit = F.struct("requested_at", "path", "log_file", "line_no"), ["ip_address", "visit_start"]
    steps = v.filter("phrase is not null or path = '/checkout'").withColumn("place", place)
    steps = stored(steps.select(*visit, "phrase", "path", "place"), spark, "phrase-steps")
    carried = steps.filter("phrase is not null").groupBy(*visit, "phrase").agg(F.min("place").alias("first"))
    checkouts = steps.filter("path = '/checkout'").groupBy(*visit).agg(F.max("place").alias("last"))
    n, bought = F.count(F.lit(1)), F.count_if(F.col("last") >= F.col("first"))
    return carried.join(checkouts, visit, "left").groupBy("phrase").agg(
        n.alias("n_visits"), bought.alias("n_conversions"), (bought / n).alias("conversion_rate"))


# --------------------------------------------------------------------------- address ranges

def ip_number(ip: F.Column) -> F.Column:
    """Dotted IPv4 text to its unsigned 32-bit value; anything else is null."""
    octet = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"^{octet}\.{octet}\.{octet}\.{octet}$"
    parts = [F.regexp_extract(ip, pattern, i).cast("bigint") for i in range(1, 5)]
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(pattern), value)


def cut_at_prefixes(ranges: DataFrame, prefix_len: int) -> DataFrame:
    """Cut inclusive [beg_ip, end_ip] ranges where they cross a multiple of 2**(32 - prefix_len);
    every piece lies inside one prefix = address >> (32 - prefix_len)."""
    shift = 32 - prefix_len
    width = 1 << shift
    pieces = ranges.select("beg_ip", "end_ip", "location_id",
                           F.explode(F.sequence(F.shiftright("beg_ip", shift), F.shiftright("end_ip", shift)))
                           .alias("prefix"))
    return pieces.select("prefix",
                         F.greatest(F.col("beg_ip"), F.col("prefix") * width).alias("beg_ip"),
                         F.least(F.col("end_ip"), F.col("prefix") * width + (width - 1)).alias("end_ip"),
                         "location_id")


def block_prefixes(blocks: DataFrame, prefix_len: int = 24) -> DataFrame:
    """Fill holes between consecutive ranges and cut every range at prefix boundaries.

    Consecutive ranges are paired by a global row number (range partitioning and per-partition
    offsets, not a single-task window) and an equality join on ``row_no + 1``.
    """
    numbered = ordering.number_rows(blocks.select("beg_ip", "end_ip", "location_id"), [F.col("beg_ip")])
    nxt = numbered.select((F.col("row_no") - 1).alias("row_no"), F.col("beg_ip").alias("_next_beg"))
    holes = (numbered.join(nxt, "row_no")
             .filter(F.col("end_ip") + 1 < F.col("_next_beg"))
             .select((F.col("end_ip") + 1).alias("beg_ip"), (F.col("_next_beg") - 1).alias("end_ip"),
                     F.lit(None).cast("int").alias("location_id")))
    return cut_at_prefixes(numbered.select("beg_ip", "end_ip", "location_id").unionByName(holes), prefix_len)


def ip_block_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_prefixes(read_table(spark, data_dir, "ip_blocks"))


LOOKUP_PREFIX_LEN = 16


def locate(df: DataFrame, ip_col: str, blocks: DataFrame, prefix_len: int = LOOKUP_PREFIX_LEN) -> DataFrame:
    """Left range join of addresses to address ranges: ranges are cut at /``prefix_len``
    boundaries, then joined on equality of the prefix plus a ``between`` test, so an address is
    compared only with the few ranges inside its own prefix.  Holes simply find no range."""
    shift = 32 - prefix_len
    pieces = cut_at_prefixes(blocks.select("beg_ip", "end_ip", "location_id"), prefix_len)
    d = df.withColumn("ip_num", ip_number(F.col(ip_col))).withColumn("_prefix", F.shiftright("ip_num", shift))
    p = pieces.select(F.col("prefix").alias("_prefix"), F.col("beg_ip").alias("_b"), F.col("end_ip").alias("_e"),
                      "location_id")
    cond = (d["_prefix"] == p["_prefix"]) & (d["ip_num"] >= p["_b"]) & (d["ip_num"] <= p["_e"])
    return d.join(p, cond, "left").drop("_b", "_e").drop(p["_prefix"]).drop("_prefix")


def geolocate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = read_table(spark, data_dir, "ip_blocks")
    r = requests(spark, data_dir).select("log_file", "line_no", "ip_address")
    return locate(r, "ip_address", blocks).select("log_file", "line_no", "ip_address", "ip_num", "location_id")


def visits_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    v = visits(spark, data_dir).select("ip_address", "n_pages", "duration_s")
    # locate each distinct address once rather than every visit
    ips = locate(v.select("ip_address").distinct(), "ip_address", read_table(spark, data_dir, "ip_blocks"))
    j = v.join(ips.select("ip_address", "location_id"), "ip_address", "left")
    return j.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_visits"),
                                        F.count_distinct("ip_address").alias("n_visitors"),
                                        F.sum("n_pages").alias("n_pages"),
                                        F.avg("duration_s").alias("mean_duration_s"))


# --------------------------------------------------------------------------- page graphs

def visitor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir).filter(F.col("uri_str").isNotNull())
    return r.select("ip_address", path_of(F.col("uri_str")).alias("path")).distinct()


def covisit_edges(paths: DataFrame) -> DataFrame:
    """Visitors of every two pages, counted once for both directions."""
    counts = pairs.shared_groups(paths, "ip_address", "path").withColumnRenamed("n", "n_visitors")
    return symmetrize(counts, [{"from_path": a, "into_path": b, "n_visitors": "n_visitors"}
                               for a, b in (("path_a", "path_b"), ("path_b", "path_a"))])


def covisit_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return covisit_edges(visitor_paths(spark, data_dir))


def page_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    edges = covisit_page_edges(spark, data_dir).select(F.col("from_path").alias("src"), F.col("into_path").alias("dst"))
    edges = graph._cut(edges)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    ranks = graph.pagerank(nodes, edges, rounds)
    outd = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (ranks.join(ind, "node", "left").join(outd, "node", "left")
            .select(F.col("node").alias("path"), "rank", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def recommend_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    paths = graph._cut(visitor_paths(spark, data_dir))
    edges = graph._cut(covisit_edges(paths).toDF("source", "target", "weight"))
    return pairs.strongest_links(paths, edges, "ip_address", "path", k)


# --------------------------------------------------------------------------- storage

def write_requests_by_day(spark: SparkSession, data_dir: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Write typed requests to one folder per UTC day, in files of about ``rows_per_file`` rows.

    A day is dealt over as many tasks as it needs files, so none of them grows with the day.  A later
    run replaces the folders of its own days, and the result describes only those.
    """
    out = os.path.join(session.checkpoint_root(spark), "tables", "requests_by_day")
    r = requests(spark, data_dir).select(*REQUEST_COLUMNS).withColumn("day", F.to_date("requested_at"))
    files = r.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    dealt = r.join(files, "day").withColumn("_file", F.pmod(F.xxhash64("log_file", "line_no"), F.col("_files")))
    (dealt.repartition("day", "_file").drop("_files", "_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    back = spark.read.parquet(out).join(files, "day", "left_semi")
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"),
                                   F.count_distinct("ip_address").alias("n_visitors"))


def compact_log_files(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the raw lines into files of about ``target_bytes``.

    The scan packs input files into splits of up to ``target_bytes`` (with no per-file open cost),
    so writing one file per split yields about one file per target size without a shuffle.  The
    row count is verified before the new location is returned.
    """
    wanted = {"spark.sql.files.maxPartitionBytes": str(target_bytes), "spark.sql.files.openCostInBytes": "0",
              "spark.sql.files.minPartitionNum": "1"}
    prev = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        src = read_table(spark, data_dir, "weblog_lines")
        out = session.work_path(spark, "weblog_lines_compacted")
        src.write.parquet(out)
    finally:
        for k, v in prev.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    back = spark.read.parquet(out)
    if back.count() != read_table(spark, data_dir, "weblog_lines").count():
        raise RuntimeError("compacted table lost or gained rows")
    return back


def visitors_without_checkout(spark: SparkSession, data_dir: str, least_views: int = 3) -> DataFrame:
    """Visitors who viewed three or more pages and never asked for the checkout.

    Requests are summed per visitor and path first, which spreads a visitor with very many of them.
    """
    uri = F.col("uri_str")
    viewed = page_type(uri) == "page"
    paths = requests(spark, data_dir).filter(uri.isNotNull()).groupBy("ip_address", path_of(uri).alias("path")).agg(
        F.count_if(viewed).alias("views"), F.max(F.when(viewed, F.col("requested_at"))).alias("last_at"))
    visitors = paths.groupBy("ip_address").agg(
        F.sum("views").alias("n_page_views"), F.count_if(F.col("views") > 0).alias("n_pages"), F.max("last_at").alias("last_at"),
        F.max(F.col("path") == "/checkout").alias("_checkout"))
    return visitors.filter((F.col("n_page_views") >= least_views) & ~F.col("_checkout")).drop("_checkout")
