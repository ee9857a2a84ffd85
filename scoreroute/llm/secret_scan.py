"""Find credentials and tell copied examples from live ones by who holds them.

Tasks scan each text for assignments, access keys, long hexadecimal strings, tokens and private
keys. The values are then counted over the whole corpus by distinct repositories and owners: a
value that many owners hold, or many repositories of few owners, is a widely copied example. One that
only a few repositories of one or two owners hold looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.personal_data import spelled
from scoreroute.llm.texts import slices
from scoreroute.storage import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "token", "private_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
HAS_LONG_HEX = re.compile(r"[0-9a-f]{16}")
#: Signed web tokens, from the start of a run of their characters, and tokens with a provider's prefix.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|gh[opsu]_[A-Za-z0-9]{36,}|xox[abpr]-[A-Za-z0-9-]{20,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,sha256:string>>"


def credentials(text: str | None) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of every credential, by start and then kind."""
    text, found = text or "", []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m.group(1)) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m.group()) for m in ACCESS.finditer(text) if len(m.group()) >= 18]
    if HAS_LONG_HEX.search(text):
        found += [("hex", *m.span(), m.group()) for m in HEX.finditer(text)]
    if "eyJ" in text or "_" in text or "xox" in text:
        found += [("token", *m.span(), m.group()) for m in TOKEN.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [("private_key", *m.span(), m.group()) for m in PRIVATE_KEY.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source", shared_by: int = 3, copied_to: int = 10
) -> DataFrame:
    """``id_col, secrets, n_live, n_shared``: one row for each row of ``docs``.

    ``secrets`` holds the spans (code points, end exclusive) with the SHA-256 of their values; the values themselves are not stored anywhere. ``n_live`` counts the document's distinct values that
    fewer than ``shared_by`` owners and fewer than ``copied_to`` repositories hold, ``n_shared`` the others. A null owner counts as one
    owner. Texts that are null or empty have no secrets; repeated rows are counted once as holders.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sha256", pa.string())]))
        for batch in batches:
            for a, b, _, _ in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                found = map(credentials, part.column("text").to_pylist())
                spans = [[{"kind": k, "start": i, "end": j, "sha256": hashlib.sha256(v.encode()).hexdigest()} for k, i, j, v in s] for s in found]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("repo"), part.column("owner"), pa.array(spans, kind)], ["id", "repo", "owner", "secrets"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(scan, f"{texts.drop('text').schema.toDDL()}, secrets {SPAN_TYPE}").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    values = found.select("row", "repo", "owner", F.explode(F.array_distinct(F.transform("secrets", lambda s: s["sha256"]))).alias("value"))
    owned = values.groupBy("value", "owner").agg(F.count_distinct("repo").alias("repos"))
    held = owned.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repos"))
    shared = (F.col("owners") >= shared_by) | (F.col("repos") >= copied_to)
    verdict = values.join(held, "value").groupBy("row").agg(F.count_if(~shared).alias("n_live"), F.count_if(shared).alias("n_shared"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_shared")]
    return found.join(verdict, "row", "left").select(F.col("id").alias(id_col), "secrets", *counts)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: credentials by kind, their digest, every span, and how many values look live or copied."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digests = (F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))
    return scan_secrets(docs).select("doc_id", *map(count, KINDS[:3]), *digests, "n_live", "n_shared")
