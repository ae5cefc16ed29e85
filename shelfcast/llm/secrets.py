"""Secrets in whole texts: patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed. The first three are patterns; the
#: others are reported only if they decode to what they seem to be.
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_secret")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
_HEX_OF_EITHER_CASE = re.compile("(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}")
_TOKEN = re.compile(r"(?<![\w-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_PEM = re.compile(r"-----BEGIN ((?:[A-Z]+ )*)PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END \1PRIVATE KEY-----")
#: Line breaks that a JSON or settings file spells out.
_ESCAPED_BREAK = re.compile(r"\\+[nr]")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{28,}={0,2}")


def _from_base64(text: str) -> bytes | None:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _is_signed_token(header: str, claims: str) -> bool:
    """A signed token's header and claims are JSON objects, and the header names an algorithm."""
    try:
        first, second = (json.loads(_from_base64(part) or b"") for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at a position, if its length fits the data."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[at + 2 : start], "big")
    elif length == 0x80:
        return None
    return (data[at], start, start + length) if start + length <= len(data) else None


#: How the object identifiers of password-based ciphers begin (PKCS #5 and PKCS #12), with their tag;
#: their lengths are 9 and 10 bytes.
_PASSWORD_CIPHERS = tuple(bytes.fromhex(c) for c in ("06092a864886f70d0105", "060a2a864886f70d010c01"))


def is_private_key(data: bytes) -> bool:
    """DER private keys and OpenSSH keys, by their nested lengths.

    A DER key is a sequence that fills the data and opens with a small version number, followed by
    elements whose lengths add up to the sequence. An encrypted key has the name of a password-based
    cipher there, and then its encrypted bytes.
    """
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")
        return 0 < size <= len(data) - 19 and data[19 : 19 + size].isascii()
    whole = _element(data, 0)
    if not whole or whole[0] != 0x30 or whole[2] != len(data):
        return False
    parts, at = [], whole[1]
    while at < whole[2]:
        part = _element(data, at)
        if not part:
            return False
        parts.append(part)
        at = part[2]
    if [tag for tag, *_ in parts] == [0x30, 0x04]:
        return data.startswith(_PASSWORD_CIPHERS, parts[0][1])
    return len(parts) >= 3 and parts[0][0] == 2 and parts[0][2] - parts[0][1] == 1 and data[parts[0][1]] <= 3


def _pem_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in PEM form, with real or escaped line breaks."""
    if "PRIVATE KEY-----" in text:
        for m in _PEM.finditer(text):
            if is_private_key(_from_base64(_ESCAPED_BREAK.sub("", m[2])) or b""):
                yield m.span()


def _decoded_kind(data: bytes | None) -> str | None:
    """What decoded bytes are: a private key, or plain text with a key or another secret in it."""
    if not data:
        return None
    if is_private_key(data):
        return "private_key"
    if not data.isascii() or any(b < 9 for b in data):
        return None
    text = data.decode("ascii")
    if any(_pem_keys(text)):
        return "private_key"
    return "encoded_secret" if _ACCESS.search(text) or any(len(m[2]) >= 6 for m in _ASSIGN.finditer(text)) else None


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, in order of start."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    encoded = [(m.span(), bytes.fromhex(m[0][: len(m[0]) // 2 * 2])) for form in (_HEX, _HEX_OF_EITHER_CASE) for m in form.finditer(text)]
    encoded += [(m.span(), _from_base64(m[0])) for m in _BASE64.finditer(text)]
    found += [(kind, *span) for span, data in encoded if (kind := _decoded_kind(data))]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    found += [("private_key", *span) for span in _pem_keys(text)]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Each document's doc_id and spans, an array of kind, start and end in order of start.

    Null and empty texts have an empty array. Needs doc_id and text; ignores other columns.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def mask(text: str) -> str:
    """The text with every secret replaced; overlapping ones become one mask."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def masked_secrets(docs: DataFrame) -> DataFrame:
    """All documents and columns, with the secrets in text masked and n_chars brought up to date."""
    place = docs.columns.index("text")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t is None else mask(t) for t in (t.as_py() for t in batch.column(place))], pa.string())
            yield batch.set_column(place, "text", texts)

    out = docs.mapInArrow(masked, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, a digest of the pattern spans and all spans of each document."""
    spans = secret_spans(spark.read.parquet(f"{source_dir}/documents.parquet"))
    listed = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
