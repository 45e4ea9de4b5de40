"""Secret detection and redaction using regex patterns and a zstandard compressibility test in sensitive contexts.

Names, words and paths mostly consist of substrings found in the surrounding text or an identifier dictionary, so
they add few bytes when compressed against them. Keys and generated passwords are nearly incompressible.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import make_text_udf
from nightledger.llm.words import collect_top_terms, count_terms, split_words
from nightledger.runtime import materialize

# (kind, regex, capture group of the secret, minimum secret length)
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "novel")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

CREDENTIAL_PATTERN = (
    "auth|bearer|cookie|credential|key|pass|pwd|secret|session|signature|token"
)
# Triggers that mark what follows on a line as sensitive: credential keywords, URL usernames and token prefixes.
SENSITIVE_PATTERN = (
    rf"(?i){CREDENTIAL_PATTERN}" r"|://[^\s/:@]*:" r"|\b(?:gh[opsu]_|sk[-_]|xox[abp]-)"
)
# Common words in source code identifiers, paths and placeholders.
CODE_WORDS = (
    "access account address admin api application authentication authorization bucket buffer cache callback "
    "certificate change client config configuration connection content context controller create credentials current "
    "data database default delete development directory encryption endpoint environment error example factory file "
    "format from function generate get handler header here https index insert instance key length load local manager "
    "message method name number object options parameter password path placeholder private production provider public "
    "read refresh replace request response result sample secret server service session set settings signature storage "
    "store string system test timeout token type update user validate value variable version with your"
).split()

DICTIONARY_BYTES = 1 << 16
COMPRESSION_LEVEL = 15
MIN_VALUE_CHARS = 8
MIN_RUN_CHARS = 16
# Approximate cost in bytes of encoding even a known word. This overhead matters more for short values.
MATCH_BYTES = 2

# zstandard stores input raw unless compression saves space, so prepend this to every measured text.
_COMPRESSION_PREFIX = " ".join(CODE_WORDS[:8]) * 2
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.~!$%^*-]{{{MIN_RUN_CHARS},}}={{0,2}}")
_ASSIGNMENT = rf"""(?!authors?\b)(?:{CREDENTIAL_PATTERN})[\w-]{{0,40}}+["']?\]?[ \t]*+(?::=|=>|<-|[:=])[ \t]*+"""
# Quoted values, unquoted values up to whitespace or the next parameter, and passwords in URLs.
_VALUES = tuple(
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""{_ASSIGNMENT}(["'`])(?P<value>(?:\\.|(?!\1).)*+)""",
        rf"""{_ASSIGNMENT}(?![=>]?["'`])(?P<bare>(?:(?![&;,](?-i:[a-z_]{{3,}})=)\S)++)""",
        r"://[^\s/:@]*+:(?!\d{1,5}[/?])(?P<value>(?:(?!://)[^\s@])*+(?:@[^\s/@]*+)*)@",
    )
)
_EXPRESSION = re.compile(
    r"""[a-z_]{2,}+(?:\.[a-z_]{2,}+|[(\[]["']?[a-z_]*+["']?[)\]]?)++[,;:)\]}]*"""
)
_HEXADECIMAL = re.compile(r"[0-9A-Fa-f-]+")
_KEY_BLOCK = re.compile(r"PRIVATE KEY-----([A-Za-z0-9+/=\s]+)")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def identifier_dictionary(identifiers: Sequence[str] = ()) -> bytes:
    """Train a zstandard dictionary on synthetic names built from ``CODE_WORDS`` and ``identifiers``.

    The dictionary stores character frequencies as well as words, so even unseen words compress fairly well.
    """
    rng = random.Random(0)

    def generate_identifier(vocabulary: Sequence[str]) -> str:
        first, *rest = words = rng.choices(vocabulary, k=3)
        camel_case = first + "".join(map(str.title, rest))
        constant_case = "_".join(words).upper()
        return rng.choice(
            [
                camel_case,
                constant_case,
                *(separator.join(words) for separator in "_./-"),
            ]
        )

    vocabularies = (CODE_WORDS, CODE_WORDS, identifiers or CODE_WORDS)
    samples = [
        " ".join(map(generate_identifier, vocabularies)).encode() for _ in range(4096)
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


@dataclass(frozen=True)
class SecretScanner:
    """Reports secrets as half-open (kind, start, end) code point spans, sorted by start, then by ``KINDS`` order.

    A candidate is a run of 16 or more key characters that starts within ``reach`` characters after a trigger on the
    same line, or lies in a private key block. Values assigned to credentials and passwords in URLs are also
    candidates if they have 8 or more characters of any kind. A candidate is reported as 'novel' if it isn't already
    covered and costs at least ``min_novelty`` compressed bytes per character. Short values have a higher threshold.

    An 'assign' span covers the assigned value. With ``whole_matches`` it starts at the credential's name instead.
    """

    dictionary: bytes = field(default_factory=identifier_dictionary, repr=False)
    min_novelty: float = 0.75
    reach: int = 40
    context_chars: int = 400
    whole_matches: bool = False

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, max_identifiers: int = 4096, **settings
    ) -> "SecretScanner":
        """Create a scanner whose dictionary is also trained on the most frequent words and identifiers in ``docs``.

        Only word-like terms are used, so a secret repeated throughout the corpus is still detected as novel.
        """
        is_wordlike = F.col("term").rlike(
            r"^_?[A-Z]?[a-z]{3,16}(?:(?:_|[A-Z])[a-z]{2,16}){0,4}$"
        )
        term_counts_df = materialize(
            count_terms(docs, split_words).filter(is_wordlike & (F.col("count") > 1))
        )
        return cls(
            identifier_dictionary(
                collect_top_terms(term_counts_df, max_identifiers)[0].to_pylist()
            ),
            **settings,
        )

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column locating each text's secrets. Null text yields an empty array."""
        return docs.withColumn(
            "spans",
            make_text_udf(
                lambda texts: pa.array(self._scan(texts), _SPANS_ARROW_TYPE), SPANS_TYPE
            )("text"),
        )

    def redact(self, docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
        """Replace each secret in ``text`` with ``mask``, merging overlapping spans. Nulls are preserved."""

        def redact_texts(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts.to_pylist(), self._scan(texts), strict=True)
            return pa.array(
                (
                    mask.join(_iter_text_outside_spans(text, spans))
                    for text, spans in texts_with_spans
                ),
                pa.string(),
            )

        return docs.withColumn(
            "text",
            F.when(F.isnotnull("text"), make_text_udf(redact_texts, "string")("text")),
        )

    def spans(self, text: str) -> list[Span]:
        findings = [
            (kind, *match.span(0 if self.whole_matches else group))
            for kind, pattern, group, min_length in PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        covered_mask = bytearray(len(text))
        for _, start, end in findings:
            covered_mask[start:end] = b"\1" * (end - start)
        threshold_by_span = dict.fromkeys(
            self._candidates(text), self.min_novelty
        ) | dict(self._values(text))
        for start, end in sorted(
            threshold_by_span, key=lambda span: (span[0], -span[1])
        ):
            if (
                covered_mask.find(0, start, end) >= 0
                and self.novelty(text, start, end) >= threshold_by_span[start, end]
            ):
                findings.append(("novel", start, end))
                covered_mask[start:end] = b"\1" * (end - start)
        return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compression cost of ``text[start:end]``, with or without context, whichever is lower.

        The cost is in compressed bytes per input byte. Hex digits count as two thirds of a byte, since they encode
        four bits rather than six. Repeats of the value are removed from the context so they can't hide a secret.
        """
        value = text[start:end]
        compress = _create_compressor(self.dictionary).compress
        surrounding_text = f"{text[end : end + self.context_chars]} {text[max(start - self.context_chars, 0) : start]}"
        context = _COMPRESSION_PREFIX + surrounding_text.replace(value, " ")

        def marginal_cost(prefix: str) -> int:
            return len(compress((prefix + value).encode())) - len(
                compress(prefix.encode())
            )

        # zstandard starts no match in an input's last bytes, so appending anything may save a byte or two. That could
        # hide a short value, so its context savings only count if they also hold after a fixed suffix.
        suffixes = ("", _COMPRESSION_PREFIX) if len(value) < MIN_RUN_CHARS else ("",)
        added_bytes = min(
            marginal_cost(_COMPRESSION_PREFIX),
            max(marginal_cost(context + suffix) for suffix in suffixes),
        )
        return added_bytes / (
            len(value.encode()) * (2 / 3 if _HEXADECIMAL.fullmatch(value) else 1)
        )

    def _scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans for each text. A vectorised regex prefilter skips the many texts that can't have any."""
        prefilter_pattern = "|".join(
            f"(?:{pattern})"
            for pattern in (
                SENSITIVE_PATTERN,
                *(pattern for _, pattern, *_ in PATTERNS),
            )
        )
        prefilter_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        return [
            self.spans(text.as_py()) if needs_scan else []
            for text, needs_scan in zip(texts, prefilter_mask, strict=True)
        ]

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        sensitive_mask = bytearray(len(text))
        for trigger in re.finditer(SENSITIVE_PATTERN, text, re.ASCII):
            window = (
                trigger[0]
                + text[trigger.end() : trigger.end() + self.reach].partition("\n")[0]
            )
            sensitive_mask[trigger.start() : trigger.start() + len(window)] = (
                b"\1" * len(window)
            )
        for block in _KEY_BLOCK.finditer(text):
            sensitive_mask[block.start(1) : block.end(1)] = b"\1" * len(block[1])
        for match in _CANDIDATE.finditer(text):
            value = match[0].rstrip(".")
            if sensitive_mask[match.start()] and not _is_plain_word(value):
                yield match.start(), match.start() + len(value)

    def _values(self, text: str) -> Iterator[tuple[tuple[int, int], float]]:
        """Yield the full span of each credential value with its length-adjusted novelty threshold."""
        for match in (match for pattern in _VALUES for match in pattern.finditer(text)):
            start = match.start(match.lastgroup)
            value = match[match.lastgroup]
            if match.lastgroup == "bare":
                if _EXPRESSION.fullmatch(value):
                    continue
                if len(trimmed := value.rstrip(".,;:)]}\"'`")) >= MIN_VALUE_CHARS:
                    value = trimmed
            if len(value) >= MIN_VALUE_CHARS and not _is_prose(value):
                length_adjustment = MATCH_BYTES * max(
                    1 / len(value) - 1 / MIN_RUN_CHARS, 0
                )
                yield (start, start + len(value)), self.min_novelty + length_adjustment


@lru_cache(maxsize=2)
def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
    )


def _is_plain_word(value: str) -> bool:
    """Return whether ``value`` is one word, single-case after its first letter, with optional trailing punctuation."""
    return re.fullmatch(r"[A-Za-z]?(?:[a-z]*|[A-Z]*)[^A-Za-z0-9]*", value) is not None


def _is_prose(value: str) -> bool:
    """Return whether ``value`` has only alphabetic words in any script, each single-case after its first letter."""
    words = (word.rstrip(".,;:!?") for word in value.split())
    return all(
        word.isalpha() and word[1:] in (word[1:].lower(), word[1:].upper())
        for word in words
    )


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the segments of ``text`` before, between and after the sorted, possibly overlapping ``spans``."""
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]
