"""Page text, address verdicts and archive audits on small pages made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.archive_fixity import audit_replicas, record_hashes
from sluice.llm.queries import URL_RULES
from sluice.llm.url_filter import judge_urls, made_up_addresses

ARTICLE = """<!DOCTYPE html><title>No</title><script>var a="</p><article>";</script><nav><a href="/x">Menu</a></nav>
<div class="ad">Buy</div><article><h1>Head &amp; <b>sh</b>oulders</h1><p>One<br>two \n three<p>&lt;b&gt; &eacute;
<div class="comments"><p>Nice!</div><form>Name <input></form><aside>More</aside><p>End</article><footer>&copy; me"""


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("HTTP://WWW.Example.ORG/en/12?q#f", "www.example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/fr/1", "example.org", "/fr/1", "org/", "allow"),
    ("http://myexample.com/de/", "myexample.com", "/de/", "com/de/", "block"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://www.casino-spins.example.net/en/4", "www.casino-spins.example.net", "/en/4", None, "block"),
    ("http://garden-notes.example.net/en/4", "garden-notes.example.net", "/en/4", None, "allow"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_address_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, rule string")
    assert judge_urls(pages, URL_RULES).select("host", "path", "rule", "verdict").collect() == [(host, path, rule, verdict)]


def test_model_knows_addresses_it_was_not_fitted_to(spark):
    held_out = made_up_addresses(1000, seed=1)
    harmless = """en.wikipedia.org/wiki/Poke github.com/apache/spark www.bbc.co.uk/news videos.nasa.gov/x www.python.org
        docs.oracle.com/en www.lemonde.fr/ www.spiegel.de/politik stackoverflow.com/questions/1 www.essex.ac.uk""".split()
    rows = held_out + [(f"https://{u}", "allow") for u in harmless] + [("http://www.royal-casino77.net/", "block")]
    table = spark.createDataFrame(rows, "url string, Host string")
    got = judge_urls(table, []).select("url", "verdict").collect()
    expected = dict(rows)
    right = [r.verdict == expected[r.url] for r in got]
    assert sum(right[:1000]) >= 970 and all(right[1000:]), (sum(right[:1000]), got[1000:])


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = spark.range(3000).select(F.concat(F.lit("f"), F.col("id") % 7).alias("file"), (F.col("id") * 9_000).alias("offset"),
                                    F.concat(F.lit("record "), "id").cast("binary").alias("record"))
    left = record_hashes(rows.union(rows.where("offset = 18000")))
    changed = F.when(F.col("offset") == 9_000_000, F.lit("damaged").cast("binary")).otherwise(F.col("record"))
    right = record_hashes(rows.withColumn("record", changed).where("offset <> 450000"))
    got = {(r.offset, r.status) for r in audit_replicas(left, right).collect()}
    assert got == {(9_000_000, "altered"), (450_000, "missing_right"), (18_000, "altered")}
    assert audit_replicas(left, left).count() == 0
    assert audit_replicas(left.limit(0), left.limit(0)).count() == 0
    assert audit_replicas(left.limit(0), left).where("status = 'missing_left'").count() == 3000
