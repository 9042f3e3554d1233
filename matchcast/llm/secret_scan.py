"""Scan every historical version of every file for secrets, each distinct content once.

A ledger records, per content (its SHA-256) and version of the rules, what a
scan found.  Only contents the ledger does not know are scanned; findings are
then joined back to every path and version with that content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

RULES_VERSION = "2"
# Kinds in the order in which spans that start together are listed.
BASE_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MORE_RULES = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?",
    "hosting_token": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "chat_token": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
}
LEAST_ASSIGNED = 8
LEDGER_SCHEMA = (
    "blob string, rules string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
)


def find_spans(text: str, rules: dict[str, re.Pattern]) -> list[tuple[int, int, str, int]]:
    """Spans (start, order of the rule, kind, end) of all secrets, in code points, sorted."""
    spans = []
    for order, (kind, rule) in enumerate(rules.items()):
        for match in rule.finditer(text):
            if kind != "assign" or len(match[1]) >= LEAST_ASSIGNED:
                spans.append((match.start(), order, kind, match.end()))
    return sorted(spans)


def listed(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Ledger entries for rows of ``blob`` and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = {kind: re.compile(rule, re.ASCII) for kind, rule in (BASE_RULES | MORE_RULES).items()}
        for batch in batches:
            rows = []
            for blob, text in zip(batch["blob"], batch["text"]):
                spans = find_spans(text, rules)
                base = [span for span in spans if span[2] in BASE_RULES]
                counts = [sum(span[2] == kind for span in base) for kind in BASE_RULES]
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                rows.append((blob, RULES_VERSION, *counts, digest, listed(spans)))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in LEDGER_SCHEMA.split(", ")])

    return blobs.mapInPandas(run, LEDGER_SCHEMA)


def scan_history(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings for every row of ``versions`` and the ledger entries this run added.

    ``versions`` has ``text`` and any columns that name path and version; the
    findings keep those and add the ledger's columns.  A NULL text is the
    empty text.  Pass the ledger of earlier runs to skip what it knows;
    entries of other rule versions do not count.
    """
    named = versions.withColumn("text", whole_text()).withColumn("blob", F.sha2("text", 256))
    unseen = named.select("blob", "text")
    known = None
    if ledger is not None:
        known = ledger.where(F.col("rules") == RULES_VERSION)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    added = saved(scan_blobs(unseen.groupBy("blob").agg(F.first("text").alias("text"))), "secret-ledger")
    entries = added if known is None else known.unionByName(added)
    paths = named.drop("text", *[c for c in entries.columns if c != "blob"])
    return paths.join(entries, "blob", "left"), added
