"""Judge web addresses by a list of host and path rules.

The rules become one file: the sorted 64-bit xxhash digests of all rule texts, followed by
the texts. It lies in the cluster's shared folder; each machine fetches it once and maps it
into memory, so the list may be larger than a worker's memory. For every address, all hosts
above its own are tried with all path beginnings as long as some rule's path; the probes of
a whole batch are found by one binary search, and a hit counts only if the stored text is
equal, so two texts with one digest are told apart.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pnlbook.session import shared_dir

ALLOW, BLOCK = "allow", "block"
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """``verdict`` for all addresses on ``host`` or below it whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def write_rules(spark: SparkSession, rules: Iterable[Rule]) -> tuple[str, list[int]]:
    """Write the digest file into the shared folder and send it to the executors.

    Returns the file's name and the distinct lengths of rule paths. Hosts are lower-cased;
    of two rules with the same host and path, one that blocks wins.
    """
    texts: dict[str, tuple[str, int]] = {}
    for rule in rules:
        host = rule.host.translate(_UPPER)
        if texts.get(host + rule.path, ("", 0))[0] != BLOCK:
            texts[host + rule.path] = (rule.verdict, len(rule.path))
    stored = sorted((xxhash.xxh64_intdigest(text), f"{verdict} {text}".encode()) for text, (verdict, _) in texts.items())
    ends = np.cumsum([0, *(len(text) for _, text in stored)])
    head = np.array([len(stored), *(digest for digest, _ in stored), *ends.tolist()], np.uint64)
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(head.tobytes() + b"".join(text for _, text in stored)))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name, sorted({size for _, size in texts.values()})


class _Digests:
    """The mapped file."""

    def __init__(self, name: str):
        whole = np.memmap(SparkFiles.get(name), np.uint8, "r")
        n = int(whole[:8].view(np.uint64)[0])
        self.digests = whole[8:8 + 8 * n].view(np.uint64)
        self.ends = whole[8 + 8 * n:16 + 16 * n].view(np.uint64)
        self.texts = whole[16 + 16 * n:]

    def find(self, texts: list[str]) -> list[str | None]:
        """The verdict stored for each text, None for a text that isn't there."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.digests, digests)
        out: list[str | None] = [None] * len(texts)
        for i in np.flatnonzero(at < len(self.digests)).tolist():
            place = at[i]
            while place < len(self.digests) and self.digests[place] == digests[i]:
                verdict, text = self.texts[self.ends[place]:self.ends[place + 1]].tobytes().decode().split(" ", 1)
                if text == texts[i]:
                    out[i] = verdict
                    break
                place += 1
        return out


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host and the path; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def _probes(host: str, path: str, sizes: list[int]) -> list[str]:
    """All rule texts that would fit, the longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))] if host else []
    return sorted({h + path[:size] for h in hosts for size in sizes if size <= len(path)}, key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    The longest fitting rule decides; ``rule`` is its host and path. Without one, ``rule`` is
    null and the verdict is ``default``.
    """
    name, sizes = write_rules(pages.sparkSession, rules)
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*(c for c in added if c != url_column))
    schema = T.StructType([*pages.schema.fields, *(T.StructField(c, T.StringType()) for c in added)])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _Digests(name)
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column(url_column).to_pylist()]
            probes = [_probes(host, path, sizes) for host, path in parts]
            known = sorted({text for own in probes for text in own})
            verdicts = {text: verdict for text, verdict in zip(known, digests.find(known)) if verdict}
            hits = [next((text for text in own if text in verdicts), None) for own in probes]
            columns = [[host for host, _ in parts], [path for _, path in parts], hits,
                       [verdicts[hit] if hit else default for hit in hits]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in columns)],
                                             [*batch.schema.names, *added])

    return pages.mapInArrow(rows, schema)
