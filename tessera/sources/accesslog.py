"""Combined-format web server access logs: raw lines to typed requests plus a reject table.

Each line is tested once against the whole-line pattern and, when it matches, rewritten once by
the same pattern into its fields joined by a control character; a split then yields all fields.
That is two regex evaluations per line in generated code, instead of one per extracted field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# address, ident, user, [dd/Mon/yyyy:HH:MM:SS +hhmm], "METHOD URI HTTP/x.y" or "-", status,
# bytes or "-", "referer", "user agent"
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"(?:(\S+) (\S+) (HTTP/\d\.\d)|-)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$'
)
_FIELDS = ["ip_address", "ident", "user", "day", "mon", "year", "hh", "mi", "ss", "sign", "off_h", "off_m",
           "http_method", "uri_str", "protocol", "status", "bytes", "referer", "user_agent"]
_SEP = "\u0001"

# English month abbreviations, compared case-insensitively
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

REQUEST_COLUMNS = ["log_file", "line_no", "ip_address", "requested_at", "http_method", "uri_str", "protocol",
                   "response_code", "bytesize", "referer", "user_agent"]


def _month_number(mon: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(mon))


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_access_log(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (requests, rejects).

    ``requested_at`` is the logged local time shifted by the logged offset to UTC, as a
    timestamp without zone.  Every input row lands in exactly one of the two outputs; rejects
    keep all input columns plus a ``reason``.
    """
    line = F.col(line_col)
    joined = F.regexp_replace(line, COMBINED_LOG_PATTERN, _SEP.join(f"${i + 1}" for i in range(len(_FIELDS))))
    # Filters and projections are not merged across an explode, so the pattern runs once per line.
    staged = (lines.withColumn("_parts", F.explode(F.array(F.split(joined, _SEP))))
              .withColumn("_ok", F.coalesce(F.size("_parts") == len(_FIELDS), F.lit(False))))
    parts = F.col("_parts")
    fields = {name: F.get(parts, i) for i, name in enumerate(_FIELDS)}
    local = F.try_make_timestamp_ntz(
        years=fields["year"].cast("int"), months=_month_number(fields["mon"]), days=fields["day"].cast("int"),
        hours=fields["hh"].cast("int"), mins=fields["mi"].cast("int"), secs=fields["ss"].cast("int"))
    offset_min = (fields["off_h"].cast("int") * 60 + fields["off_m"].cast("int")) * F.when(
        fields["sign"] == "-", F.lit(-1)).otherwise(F.lit(1))
    utc = F.timestamp_add("MINUTE", -offset_min, local)
    typed = staged.withColumn("_f", F.when(F.col("_ok"), F.struct(
        fields["ip_address"].alias("ip_address"),
        utc.alias("requested_at"),
        _empty_to_null(fields["http_method"]).alias("http_method"),
        _empty_to_null(fields["uri_str"]).alias("uri_str"),
        _empty_to_null(fields["protocol"]).alias("protocol"),
        fields["status"].cast("int").alias("response_code"),
        F.when(fields["bytes"] != "-", fields["bytes"].try_cast("int")).alias("bytesize"),
        fields["referer"].alias("referer"),
        fields["user_agent"].alias("user_agent"))))
    reason = (F.when(line.isNull() | (F.trim(line) == ""), F.lit("empty line"))
              .when(~F.col("_ok"), F.lit("does not match the combined log format"))
              .when(F.col("_f.requested_at").isNull(), F.lit("invalid timestamp")))
    typed = typed.withColumn("reason", reason)
    requests = typed.filter(F.col("reason").isNull()).select(
        *[c for c in lines.columns if c != line_col], "_f.*")
    rejects = typed.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    return requests, rejects


def path_of(uri: Column) -> Column:
    """The request path: the URI before the first '?', exactly as logged."""
    return F.substring_index(uri, "?", 1)
