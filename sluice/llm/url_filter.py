"""Allowing or blocking web addresses by rules, and by a small linear model where no rule fits."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
GRAMS = (3, 4, 5)
ALLOW, BLOCK = "allow", "block"
TRAINING_ADDRESSES = 1500


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# What labelled addresses are made of: words that mark an address as unwanted or harmless, and parts that both have.
BLOCKED_WORDS = """casino poker roulette jackpot slots betting bets bookmaker lottery gambling pills pharmacy meds
    viagra cheapmeds steroids adult xxx porn sex nude cams escort hookup torrent warez crack keygen spam seo
    backlinks adserver clickbait popunder tracker payday loans replica linkfarm contentfarm""".split()
ALLOWED_WORDS = """news library garden weather physics museum recipes university software travel history football science
    railway school music theatre film mountain river harbour station kitchen bakery hospital council parliament
    journal archive encyclopedia atlas chemistry biology language grammar poetry painting architecture bicycle camera
    astronomy ocean forest wildlife dentist plumber carpenter orchestra festival marathon chess parish village market
    castle bridge airport ferry radio gazette herald tribune engineering database compiler research institute academy
    nursery bookshop crossword knitting pottery telescope volcano glacier harvest orthography tradition thursday""".split()
SHARED_WORDS = ["", "", "", "my", "the", "best", "online", "free", "top", "world", "city", "club", "daily", "super",
                "new", "24"]
SUBDOMAINS = ["", "", "www.", "www.", "m.", "blog.", "en.", "shop."]
ENDINGS = [".com", ".com", ".org", ".net", ".co.uk", ".de", ".fr", ".es", ".io", ".info", ".edu", ".gov", ".example.com",
           ".example.org", ".example.net"]
PATHS = ["", "/", "/en/12", "/de/331", "/fr/catalogue", "/es/5.html", "/today", "/watch", "/order", "/a/b/c",
         "/index.html", "/2024/03/04/", "/item?id=7", "/about"]


def made_up_addresses(count: int, seed: int) -> list[tuple[str, str]]:
    """Labelled addresses drawn from the parts above, a quarter of them blocked: most unknown names are harmless."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        verdict, words = (BLOCK, BLOCKED_WORDS) if i % 4 == 0 else (ALLOW, ALLOWED_WORDS)
        name = [str(rng.choice(words)), str(rng.choice(SHARED_WORDS if i % 3 else words))]
        rng.shuffle(name)
        host = str(rng.choice(["", "-"])).join(name).strip("-")
        parts = rng.choice(SUBDOMAINS), host, rng.choice(ENDINGS), rng.choice(PATHS)
        rows.append((f"https://{''.join(map(str, parts))}", verdict))
    return rows


@cache
def standard_model() -> np.ndarray:
    return fit_url_model(made_up_addresses(TRAINING_ADDRESSES, seed=0))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or an address without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits, or nulls; the first wins a tie."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = (((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}")))
                & F.startswith(path, F.lit(rule.path)))
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def gram_buckets(host: str, path: str) -> np.ndarray:
    """Distinct hash buckets of the character n-grams of host and path, which are kept apart."""
    return np.unique(np.array([
        zlib.crc32(f"{part}{text[i:i + n]}".encode("utf-8", "surrogatepass")) % BUCKETS
        for part, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in GRAMS
        for i in range(len(text) - n + 1)], dtype=np.int64))


def fit_url_model(labelled: list[tuple[str, str]], steps: int = 400, penalty: float = 3e-5) -> np.ndarray:
    """Logistic regression on n-grams: a weight for each bucket, then the bias; positive means block."""
    found = [re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url) for url, _ in labelled]
    rows = np.zeros((len(labelled), BUCKETS + 1))
    for row, parts in zip(rows, found):
        buckets = gram_buckets(parts[1].lower(), parts[2]) if parts else np.array([], dtype=np.int64)
        row[buckets] = 1 / np.sqrt(max(1, len(buckets)))
    rows[:, -1] = 1
    used = np.flatnonzero(rows.any(axis=0))
    x, y = rows[:, used], np.array([verdict == BLOCK for _, verdict in labelled], dtype=np.float64)
    weights = pace = np.zeros(len(used))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(x @ weights)))
        pace = 0.95 * pace - 2 * (x.T @ (chance - y) / max(1, len(y)) + penalty * weights)
        weights = weights + pace
    model = np.zeros(BUCKETS + 1)
    model[used] = weights
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: list[tuple[str, str]] | None = None,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (0 to 1) to every row.

    The verdict is that of the longest rule that fits, else the model's: block from a score of 0.5. The
    other input columns stay in front; columns of the added names, in any case, are replaced. An address without
    a host, a null one included, scores 0. Repeated rows each get their verdict. Without ``labelled`` addresses
    the model is fitted to made-up ones.
    """
    model = standard_model() if labelled is None else fit_url_model(labelled)
    host, path = url_parts(F.col(f"`{url_col}`"))
    added = ("host", "path", "rule", "verdict", "block_score")
    parted = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in added),
                          host.alias("host"), path.alias("path"))
    scored = parted.mapInArrow(lambda batches: _scores(batches, model),
                               parted.select("*", F.lit(0.0).alias("block_score")).schema)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("*", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"))


def _scores(batches: Iterable[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odds = np.zeros(batch.num_rows)
        for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
            buckets = gram_buckets(host, path)
            odds[i] = model[buckets].sum() / np.sqrt(len(buckets)) + model[-1] if host else -np.inf
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                         [*batch.schema.names, "block_score"])
