"""Jobs that turn text feeds into typed tables: fixed-width station readings and XML page dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.registry import trimmed
from tessera.sources.tables import read_table, stored

# name, first position, width, divisor of the stored whole number, type; all but the wind speed carry a sign
READINGS = [("lat", 19, 6, 1000, "double"), ("lng", 25, 7, 1000, "double"), ("elevation_m", 32, 5, 1, "int"),
            ("wind_ms", 37, 4, 10, "double"), ("temp_c", 41, 5, 10, "double")]
VALID_READING = r"^\d{18}[+-]\d{5}[+-]\d{6}[+-]\d{4}\d{4}[+-]\d{4}"


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, line_no, line) with typed fields; ``observed_at`` is null where a line is invalid."""
    line = F.col("line")
    when = F.regexp_replace(F.substring(line, 7, 12), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:00")
    fields = {"station_id": F.substring(line, 1, 6),
              "observed_at": F.when(line.rlike(VALID_READING), when.try_cast("timestamp_ntz"))}
    for name, start, width, divisor, kind in READINGS:
        digits = F.substring(line, start, width)
        number = F.when(~digits.rlike(r"^[+-]?9+$"), digits.try_cast("int"))
        fields[name] = (number if divisor == 1 else number / F.lit(float(divisor))).cast(kind)
    fields["station_name"] = trimmed(F.substring(line, 46, 20))
    return lines.withColumns(fields)


def station_line(name_width: int = 20) -> Column:
    """A reading in its fixed-width layout, nulls as nines."""
    parts = [F.col("station_id"), F.date_format("observed_at", "yyyyMMddHHmm")]
    for name, _start, width, divisor, _kind in READINGS:
        signed = "" if name == "wind_ms" else "+"
        number = F.format_string(f"%{signed}0{width}d", F.round(F.col(name) * divisor).cast("int"))
        parts.append(F.when(F.col(name).isNull(), signed + "9" * (width - len(signed))).otherwise(number))
    return F.concat(*parts, F.rpad(F.coalesce("station_name", F.lit("")), name_width, " "))


def fixed_width_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed station readings and, beside them, the invalid lines; write the readings back in their layout.

    Fails if the lines written do not give the same readings when read again.
    """
    lines = read_table(spark, data_dir, "station_lines", "file_name", "line_no", "line")
    parsed = parse_station_lines(lines)
    readings = stored(parsed.filter("observed_at is not null").drop("line"), spark, "station_readings")
    stored(parsed.filter("observed_at is null").select(*lines.columns), spark, "station_lines_invalid")
    written = stored(readings.select("file_name", "line_no", station_line().alias("line")), spark, "station_lines_written")
    again = parse_station_lines(written).select(*readings.columns)
    if not readings.exceptAll(again).isEmpty() or not again.exceptAll(readings).isEmpty():
        raise RuntimeError("station readings differ from those read back from their written lines")
    return readings


PAGE_SCHEMA = "id long, title string, revision struct<id: long, timestamp: string, text: string>"


def page_elements(lines: DataFrame, block: int = 10_000) -> DataFrame:
    """The text of each page element, whole or broken off, of XML files given as lines (file_name, line_no, line).

    Pages are numbered by the start tags before them, counted in blocks of lines, so that no task
    handles a whole file; only the lines of one page come together.
    """
    pieces = lines.select("file_name", "line_no", F.floor(F.col("line_no") / block).alias("_block"),
                          F.posexplode(F.split(F.coalesce("line", F.lit("")), r"(?=<page[\s>])")).alias("_pos", "_piece"))
    starts = F.col("_piece").rlike(r"^<page[\s>]").cast("long")
    blocks = pieces.groupBy("file_name", "_block").agg(F.sum(starts).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file_name", "_block").orderBy("line_no", "_pos").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (pieces.withColumn("_within", F.sum(starts).over(within)).join(before, ["file_name", "_block"])
                .withColumn("page_no", F.col("_before") + F.col("_within")).filter("page_no > 0"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "_pos", "_piece")))
    return numbered.groupBy("file_name", "page_no").agg(F.array_join(parts["_piece"], "\n").alias("xml"))


def xml_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per complete page element of an XML dump, and the names of files that break off inside a page."""
    pages = stored(page_elements(read_table(spark, data_dir, "dump_lines")), spark, "page_elements")
    whole = F.col("xml").contains("</page>")
    stored(pages.filter(~whole).select("file_name", "page_no"), spark, "pages_broken_off")
    element = F.concat(F.substring_index("xml", "</page>", 1), F.lit("</page>"))
    page = F.from_xml(element, PAGE_SCHEMA, {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"})
    return stored(pages.filter(whole).withColumn("_p", page).select(
        "file_name", F.col("_p.id").alias("page_id"), "_p.title", F.col("_p.revision.id").alias("revision_id"),
        F.regexp_replace("_p.revision.timestamp", "Z$", "").try_cast("timestamp_ntz").alias("revised_at"),
        F.col("_p.revision.text").alias("text")), spark, "dump_pages")
