"""Find secrets in texts, linking the parts of a credential that stand together.

Some patterns give a secret away by themselves. Others, such as a login name,
a random-looking string or a service address, are common and harmless alone:
they are reported only where an identifier and a secret stand within one
scope, found by joining their intervals.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import read, whole_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"(?:https?|jdbc|postgres(?:ql)?|mysql|mongodb|redis|s3|ssh|ftp)(?::[a-z]+)?://[^\s\"'<>]+", re.A)
FOLDER = re.compile(r"(?:^|/)[A-Z]?[a-z]{3,}/")
SWITCH = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")
KINDS = ("assign", "access", "hex", "login", "random", "endpoint")
SCOPE = 200  # characters between the parts of one credential

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """Secrets that one pattern proves."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    return sorted(spans + [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)])


def looks_random(word: str) -> bool:
    """Whether a string seems drawn at random: no file path, many different
    characters, and a change between small, capital and digit at every sixth
    place or more. Names and slugs change far more rarely."""
    entropy = sum(n / len(word) * math.log2(len(word) / n) for n in Counter(word).values())
    return entropy >= 3 and 6 * len(SWITCH.findall(word)) >= len(word) and not FOLDER.search(word)


def weak_spans(text: str) -> list[Span]:
    """Logins, random strings and endpoints, by start.

    What stands in the path of a web address without a login names a page, so
    it isn't taken for a random string; what follows its ``?`` is.
    """
    logins = [(m.start(), 3, m.end()) for m in LOGIN.finditer(text)]
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    pages = [(s, s + len(text[s:e].partition("?")[0])) for s, _, e in endpoints if text.startswith("http", s) and "@" not in text[s:e]]
    starts = [s for s, _ in pages]
    in_page = lambda at: (i := bisect_left(starts, at + 1)) > 0 and at < pages[i - 1][1]
    random = [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if not in_page(m.start()) and looks_random(m[0])]
    return sorted(logins + random + endpoints)


def linked_spans(text: str, base: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates whose complement stands within ``scope`` characters.

    A login needs a secret, a random string an identifier, and an endpoint both.
    """
    weak = weak_spans(text)
    if not weak:
        return []
    parts = {"identifier": sorted((s, e) for s, k, e in base + weak if k in (1, 3)), "secret": sorted((s, e) for s, k, e in base + weak if k in (0, 2, 4))}
    needs = {3: ["secret"], 4: ["identifier"], 5: ["identifier", "secret"]}
    near: dict[tuple[int, str], bool] = {}
    for name, others in parts.items():  # both sides by start: each moves on once
        at, reach = 0, -1 - scope
        for i, (start, _, end) in enumerate(weak):
            while at < len(others) and others[at][0] <= start:
                reach = max(reach, others[at][1])
                at += 1
            near[i, name] = start - reach <= scope or at < len(others) and others[at][0] - end <= scope
    starts, reached = [s for s, _, _ in base], list(accumulate((e for _, _, e in base), max))
    free = lambda start, end: not (at := bisect_left(starts, end)) or reached[at - 1] <= start
    return [span for i, span in enumerate(weak) if all(near[i, n] for n in needs[span[1]]) and free(span[0], span[2])]


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id, base, linked`` with the spans of every document.

    Both are arrays of ``kind, start, end`` in code points, end exclusive, by
    start and then kind. ``base`` holds what one pattern proves, ``linked`` the
    weak parts that complete each other. Texts are read whole; a missing text
    has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for batch in batches:
            found = [(base := base_spans(t := text.as_py()), linked_spans(t, base)) for text in batch["text"]]
            columns = [pa.array([named(f[i]) for f in found], pa.list_(span)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "base", "linked"])

    spans = "array<struct<kind string, start long, end long>>"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, base {spans}, linked {spans}")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_credentials(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.concat("base", "linked")).alias("spans"))
