"""Find secrets in texts by known forms and by compression novelty.

Known forms are assignments to sensitive names, access key ids and long
hexadecimal strings. Beyond them, a long token near a sensitive word is measured
with zstandard: a compressor primed with the surrounding text and common
identifiers spends many bytes on a random string and few on a name or a word
that its surroundings explain. Incompressible tokens are reported as ``novel``.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import map_texts, unused_name
from wattlake.session import read_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"(?i)passw|secret|token|key|auth|credential|bearer|private|signature|login|pwd")
# What may stand between the lines of one string: breaks, also escaped ones, quotes and comment marks.
BETWEEN = r"(?:\\[rnt]|[\W_])*+"
JOINED = re.compile(BETWEEN)
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{BETWEEN}[A-Za-z-]+: (?:(?!\\[rn])[^\r\n])*+)*+"
    rf"{BETWEEN}((?:{BETWEEN}[A-Za-z0-9+/=]{{20,}}+)++"
    rf"(?:(?:{BETWEEN}[A-Za-z0-9+/=]{{1,19}}+){{1,2}}(?={BETWEEN}(?:END [A-Z0-9 ]*PRIVATE KEY|\Z)))?)")

# Names common in code and configuration; they prime the compressor.
IDENTIFIERS = """
access_key access_token account_id api_key application authorization background bearer
certificate client_id client_secret configuration connection_string content-type context
controller credentials database_password database_url description development encryption_key
environment expires_in function generate_token get_access_token identifier implementation
instance_id initialize password_hash password_reset_token private_key production public_key
refresh_token request_headers response_type secret_access_key secret_key session_token
set_password signature signing_key timestamp token_endpoint token_type transaction username
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx changeme
"""
PRIMED = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def novelty(text: str, start: int, end: int, around: int = 400) -> float:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, for each character.

    Copies of the token, or of a long value or path part in it, are no surroundings:
    they would explain any string, random ones too."""
    compressor = zstandard.ZstdCompressor(level=9, dict_data=PRIMED, write_checksum=False)
    token = text[start:end]
    before, after = text[max(0, start - around - len(token)):start], text[end:end + around + len(token)]
    for part in sorted({token, *token.split("="), *token.split("/")}, key=len, reverse=True):
        if len(part) >= 20:
            before, after = (side.replace(part, " " * len(part)) for side in (before, after))
    context = (before[-around:] + " " + after[:around]).encode("utf-8", "replace")
    token = token.encode()
    return (len(compressor.compress(context + b" " + token)) - len(compressor.compress(context))) / len(token)


def find_secrets(text: str | None, least_novelty: float = 0.7, near: int = 60) -> list[tuple]:
    """``(kind, start, end, value_start)`` of each secret, by start and then kind.

    Offsets count code points, ends exclusive; ``value_start`` is where the
    secret itself begins. Matches of one known kind never overlap. A ``novel``
    token overlaps no known secret, has letters and digits, and stands within
    ``near`` characters after a sensitive word, or directly after another long
    token that does. All lines of a private key block are one ``novel`` secret,
    whatever they hold. Null and empty texts have none.
    """
    if not text:
        return []
    found = [(0, *m.span(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(1, *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), m.start()) for m in HEX.finditer(text)]
    found += [(3, *m.span(1), m.start(1)) for m in KEY_BLOCK.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    at, told = 0, -1  # told: where the last token in a sensitive context ends
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not (SENSITIVE.search(text, max(0, start - near), start)
                or told >= 0 and JOINED.match(text, told, start).end() >= start):
            told = -1
            continue
        told = end
        while at < len(known) and known[at][1] <= start:
            at += 1
        token = m[0]
        if (any(a < end and b > start for a, b in known[at:at + 3])
                or not re.search("[0-9]", token) or not re.search("[A-Za-z]", token)):
            continue
        if novelty(text, start, end) >= least_novelty:
            found.append((3, start, end, start))
    return [(KINDS[kind], *rest) for kind, *rest in sorted(found, key=lambda x: (x[1], x[0]))]


def redact(text: str | None, placeholder: str = "[secret]") -> str | None:
    """The text with every secret's value replaced; null stays null."""
    found = find_secrets(text)
    if not found:
        return text
    kept, at = [], 0
    for _, _, end, start in sorted(found, key=lambda x: x[3]):
        if start >= at:
            kept += [text[at:start], placeholder]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of ``kind, start, end, value_start``.

    Whole texts are scanned; see :func:`find_secrets`. Texts without a secret,
    null ones included, get an empty array. A column named ``secrets`` is replaced.
    """
    kind = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("value_start", pa.int32())]))
    names = ("kind", "start", "end", "value_start")
    return map_texts(docs, text, f"secrets {kind}", lambda: lambda texts: [
        pa.array([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], fields)])


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the values of all secrets in ``text`` replaced by a placeholder,
    and ``n_chars``, where there is one, brought up to date."""
    clean = unused_name("clean", docs)
    cleaned = map_texts(docs, "text", f"`{clean}` string",
                        lambda: lambda texts: [pa.array([redact(t) for t in texts], pa.string())])
    length = {"n_chars": F.when(F.col("text").eqNullSafe(F.col(clean)), F.col("n_chars"))
              .otherwise(F.length(clean)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cleaned.withColumns({"text": F.col(clean), **length}).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans,
    and all spans, as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = lambda those: F.array_join(F.transform(those, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"))
