"""Text feeds against the XML parser of Python's standard library and against readings parsed by hand."""

import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime

import pytest

from tessera.plans import feeds


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_equal_those_of_an_xml_parser(spark, root, folder):
    files = {}
    for r in spark.read.parquet(f"{root}/{folder}/dump_lines.parquet").collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line or ""))
    expected = Counter()
    for name, lines in files.items():
        parser = ET.XMLPullParser(["end"])
        parser.feed("\n".join(line for _, line in sorted(lines)))
        for _, e in parser.read_events():
            if e.tag == "page":
                text = e.find("revision/text")
                expected[name, int(e.findtext("id")), e.findtext("title"), int(e.findtext("revision/id")),
                         datetime.fromisoformat(e.findtext("revision/timestamp")).replace(tzinfo=None),
                         None if text is None else text.text or ""] += 1
    got = Counter(map(tuple, feeds.xml_corpus_ingest(spark, f"{root}/{folder}").collect()))
    assert got == expected


def test_station_lines(spark):
    # made up for the test: a full reading, one of fillers without its name, a bad hour, a letter, a short line
    lines = ["123456202402291305+12345-0012340999" "0057-0123" "North Hill          ", "123456202402290000+99999-999999+9999" "9999-9999",
             "123456202402292505+12345-001234+0999" "0057-0123", "12345620240229130x+12345-001234+0999" "0057-0123", "1234", None]
    lines[0] = lines[0].replace("-0012340999", "-001234+0999")
    rows = feeds.parse_station_lines(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string"))
    good = rows.filter("observed_at is not null").drop("line").orderBy("line_no")
    assert [tuple(r) for r in good.collect()] == [
        ("f", 0, "123456", datetime(2024, 2, 29, 13, 5), 12.345, -1.234, 999, 5.7, -12.3, "North Hill"),
        ("f", 1, "123456", datetime(2024, 2, 29), None, None, None, None, None, None)]
    assert good.select(feeds.station_line()).first()[0] == lines[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_readings_are_read_back(spark, root, folder):
    assert feeds.fixed_width_ingest(spark, f"{root}/{folder}").count() > 0
