"""Landed deliveries read the same from Parquet, CSV and JSON files."""

import os
import tempfile

from barlytics.sources.feed import read_bar_feed, valid_feed_bars


def test_csv_and_json_deliveries(spark, sf0001):
    parquet = read_bar_feed(spark, os.path.join(sf0001, "price_feed.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-formats-")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    csv_writer = parquet.write.option("header", "true").option("timestampNTZFormat", micros)
    csv_writer = csv_writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    csv_writer.csv(os.path.join(folder, "csv"))
    parquet.write.option("timestampNTZFormat", micros).json(os.path.join(folder, "json"))
    want = sorted(tuple(r) for r in valid_feed_bars(parquet).collect())
    for fmt in ("csv", "json"):
        got = read_bar_feed(spark, os.path.join(folder, fmt), fmt)
        assert sorted(tuple(r) for r in valid_feed_bars(got).collect()) == want, fmt
