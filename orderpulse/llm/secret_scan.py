"""Secret detection based on BPE tokenization efficiency.

A BPE vocabulary encodes words and identifiers with tokens of three to five characters, but random strings with
tokens of only one or two. A long string with few characters per BPE token is therefore likely to be a key, even if
no rule matches its format. Digests and generated identifiers also look random, so they are filtered out first.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.batches import iter_texts
from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Formats that are always reported, as (pattern, capture group to measure, minimum length of that group).
BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
RANDOM_KIND = "random"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken run, so long candidates are tokenized in chunks of this size.
_CHUNK_CHARS = 512

# Random-looking strings that are not credentials.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?: (?:[a-z][a-z0-9]*[-_=/])* (?:
            [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}  # MD5, SHA
          | [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}                                             # UUID
          | (?-i: [0-7][0-9A-HJKMNP-TV-Z]{25} )                                                       # ULID
          | (?-i: Qm[1-9A-HJ-NP-Za-km-z]{44} )                                                        # IPFS
          | [0-9][0-9tz+/_-]*                                                                         # number, time
        ) | (?:md5|sha[0-9]+)[-=].* )                                                                 # named digest
    """,
    re.IGNORECASE | re.VERBOSE,
)
_ALLOWLIST_LABEL_PATTERN = re.compile(
    r"(?:\b|_)(?:base64|checksum|commit|digest|etag|fingerprint|hash|id|integrity|md5|sha-?[0-9]*|uuid)\W{1,4}$",
    re.I,
)
_LABEL_CHARS = 24
# A typical segment of a name or path: three or more consistently cased letters including a vowel, or a number.
_NAME_PART_PATTERN = re.compile(
    r"(?=.*[aeiouyAEIOUY])(?:[A-Z]?[a-z]{2,}|[A-Z]{3,})[0-9]{0,4}|[0-9]+"
)
_MIXED_CHARS_PATTERN = re.compile("[0-9][A-Za-z]|[a-z][A-Z]")
_MIN_PLAIN_CHARS = 32


def find_secrets(
    docs: DataFrame,
    vocabulary: str | Path,
    *,
    min_chars: int = 16,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Scan each input row (``doc_id``, ``text``) for secrets and return its ``doc_id`` and ``spans``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``base`` and
    ``chars_per_token``. Spans are sorted by start, then by kind.

    Base spans are full matches of ``BASE_RULES``. Spans of kind ``random`` are runs of at least ``min_chars`` base64
    or base64url characters, not fully covered by base spans, that ``vocabulary`` (a tiktoken rank file) encodes at
    no more than ``max_chars_per_token``. Null and empty texts have no spans. Rows are scanned independently, without
    a shuffle.
    """
    vocab_entries = map(bytes.split, Path(vocabulary).read_bytes().splitlines())
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in vocab_entries}
    )

    @F.arrow_udf(
        "array<struct<kind string, start long, end long, base boolean, chars_per_token double>>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tiktoken.Encoding(
            "secret-scan",
            pat_str=_BPE_SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        match_fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        span_type = pa.struct(
            {**match_fields, "base": pa.bool_(), "chars_per_token": pa.float64()}
        )
        for batch in batches:
            spans_per_doc = [
                _find_secret_spans(text, tokenizer, min_chars, max_chars_per_token)
                for text in iter_texts(batch)
            ]
            yield pa.array(spans_per_doc, pa.list_(span_type))

    return docs.select("doc_id", scan("text").alias("spans"))


def _find_secret_spans(
    text: str, tokenizer: tiktoken.Encoding, min_chars: int, max_chars_per_token: float
) -> list[tuple]:
    spans = [
        (kind, *match.span(), True, _chars_per_token(match[group], tokenizer))
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, *_ in spans:
        covered[start:end] = b"\1" * (end - start)
    for match in re.finditer(f"[A-Za-z0-9+/_-]{{{min_chars},}}=*", text):
        start, end = match.span()
        if 0 in covered[start:end] and not _is_allowlisted(
            match[0], text[max(0, start - _LABEL_CHARS) : start]
        ):
            ratio = _chars_per_token(match[0], tokenizer)
            if ratio <= max_chars_per_token:
                spans.append((RANDOM_KIND, start, end, False, ratio))
    return sorted(spans, key=lambda span: span[1])


def _is_allowlisted(candidate: str, preceding_text: str) -> bool:
    """Return whether a candidate is a digest, identifier or word, based on its format or the preceding label."""
    if candidate.isalpha() and not _MIXED_CHARS_PATTERN.search(candidate):
        # Words in languages with poor vocabulary coverage also tokenize inefficiently, but are shorter than this.
        return len(candidate) < _MIN_PLAIN_CHARS
    parts = re.split("[+/_=-]", candidate)
    is_name = sum(
        len(part) for part in parts if _NAME_PART_PATTERN.fullmatch(part)
    ) > 0.6 * sum(map(len, parts))
    return is_name or bool(
        _ALLOWLIST_PATTERN.fullmatch(candidate)
        or _ALLOWLIST_LABEL_PATTERN.search(preceding_text)
    )


def _chars_per_token(candidate: str, tokenizer: tiktoken.Encoding) -> float:
    chunks = (
        candidate[offset : offset + _CHUNK_CHARS]
        for offset in range(0, len(candidate), _CHUNK_CHARS)
    )
    return len(candidate) / sum(
        len(tokenizer.encode_ordinary(chunk)) for chunk in chunks
    )
