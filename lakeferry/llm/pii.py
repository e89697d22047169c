"""Detect and mask PII, first by format and then by context patterns bootstrapped from those matches.

Based on Brin's DIPRE (1998) and Agichtein and Gravano's Snowball (2000). Well-formed e-mail addresses, IP addresses,
card numbers and phone numbers are the seeds. Anything else that looks like an identifier is a candidate. Both are
linked to their surrounding lexical patterns, such as "phone : _", and confidence propagates over this bipartite
graph, from identifiers to patterns and back. A local number or an obfuscated address is therefore detected only
when the corpus provides evidence that its context indicates PII.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    product,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakeferry.llm.batches import map_texts
from lakeferry.llm.documents import document_key, unique_column_name
from lakeferry.operators.joins import anti_join, lookup_join
from lakeferry.workspace import materialize_as_parquet

PII_TYPES = ("email", "ip", "card", "phone")

# The optional domain and the look-behind do not affect results. They keep matching linear on long character runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?P<domain>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Colon-separated hex groups, digit groups, or words joined by punctuation or by a spelled-out "at" or "dot".
_CANDIDATE = re.compile(
    r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b"
    r"|(?:\([0-9]++\) ?)?[0-9]++(?:[ ./-][0-9]++)++\w*+"
    r"|\w++(?:(?:[.%+@/-]++| ?[\[(](?:at|dot)[\])] ?)\w++)*+"
)
_IDENTIFIER_HINT = re.compile(r"[0-9@]|\[at\]|\(at\)")
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS = 48
_DIGITS = re.compile("[0-9]+")
_MENTIONS_TYPE = "array<struct<kind:string, start:bigint, end:bigint, identifier:binary, patterns:array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for propagating confidence from the seeds."""

    iterations: int = 3
    # Minimum number of known identifiers of a PII type, and minimum confidence, to trust a pattern for that type.
    min_support: int = 4
    pattern_confidence: float = 0.7
    identifier_confidence: float = 0.7


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return doc_id, the document `key`, and the PII `spans` found in each row's full text.

    Each span has a kind, start and end (in code points, end exclusive), a confidence, and a `learned` flag for
    spans detected from context. Spans are sorted in `PII_TYPES` order, then by start. Format-based spans are
    leftmost, non-overlapping matches within each type, and learned spans never overlap them. A null or empty text
    has no spans. Identifier-pattern edges are deduplicated, so duplicate documents add no evidence.
    """
    mentions = map_texts(_scan_texts, _MENTIONS_TYPE, "text")
    scanned = materialize_as_parquet(
        docs.select(document_key().alias("key"), mentions.alias("mentions")), "mentions"
    )
    mentions = scanned.select("key", inline("mentions"))

    candidates = mentions.filter(col("kind").isNull()).drop("kind")
    learned = lookup_join(
        candidates, discover_identifiers(mentions, config), ["identifier"], "inner"
    )
    learned = learned.groupBy("key").agg(
        collect_set(_build_span(learned, col("confidence"), True)).alias("learned")
    )
    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    spans = concat(
        transform(seeds, lambda seed: _build_span(seed, lit(1.0), False)),
        coalesce("learned", array()),
    )
    spans = transform(sort_array(spans), lambda span: span.dropFields("order"))
    return lookup_join(scanned, learned, ["key"]).select(
        "key.doc_id", "key", spans.alias("spans")
    )


def mask_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return all rows with each PII span replaced by a placeholder such as "[EMAIL]". Overlapping spans are merged.

    Texts without spans, including null texts, are left unchanged.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    detections = (
        detect_pii(docs, config).filter(size("spans") > 0).dropDuplicates(["key"])
    )
    detections = materialize_as_parquet(
        detections.select(col("key").alias(key_col), col("spans").alias(spans_col)),
        "spans",
    )
    has_pii = col(spans_col).isNotNull()

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> list[str]:
        return [
            _mask_spans(text, spans or [])
            for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]

    masked = map_texts(mask_batch, "string", when(has_pii, col("text")), col(spans_col))
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), detections, [key_col]
    )
    return joined.withColumn("text", when(has_pii, masked).otherwise(col("text"))).drop(
        key_col, spans_col
    )


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the `identifier`, `kind` and `confidence` of candidates supported by trusted patterns.

    Each row of `mentions` has an identifier, its patterns and, for seeds, a kind. A pattern's confidence for a kind
    is the summed confidence of its identifiers of that kind, divided by its total identifier count plus one. A
    candidate's confidence is the noisy-OR of its trusted patterns; ties go to the kind that sorts last by name.
    Discovered identifiers count as evidence in the next iteration.
    """
    edges = materialize_as_parquet(
        mentions.select("identifier", explode("patterns").alias("pattern")).distinct(),
        "patterns",
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("degree"))
    degrees = degrees.filter(col("degree") >= config.min_support)
    edges = materialize_as_parquet(
        lookup_join(edges, degrees, ["pattern"], "inner"), "patterns"
    )
    seeds = mentions.filter(col("kind").isNotNull()).select(
        "identifier", "kind", lit(1.0).alias("confidence")
    )
    seeds = materialize_as_parquet(seeds.distinct(), "identifiers")

    discovered = seeds.filter(lit(False))
    current_count = 0
    for _ in range(config.iterations):
        trusted_patterns = _select_trusted_patterns(
            edges, seeds.unionByName(discovered), config
        )
        accepted = _score_identifiers(edges, trusted_patterns, config)
        discovered = materialize_as_parquet(
            anti_join(accepted, seeds, ["identifier"]), "identifiers"
        )
        current_count, previous_count = discovered.count(), current_count
        if current_count == previous_count:
            break
    return discovered


def _select_trusted_patterns(
    edges: DataFrame, known_identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    evidence = lookup_join(edges, known_identifiers, ["identifier"], "inner").groupBy(
        "pattern", "kind"
    )
    # Sum as decimals so the result does not depend on row order.
    confidence = F.sum(col("confidence").cast("decimal(12,10)")) / (
        F.max("degree") + 1.0
    )
    scored = evidence.agg(count("*").alias("support"), confidence.alias("confidence"))
    return scored.filter(
        (col("support") >= config.min_support)
        & (col("confidence") >= config.pattern_confidence)
    )


def _score_identifiers(
    edges: DataFrame, trusted_patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    evidence = lookup_join(edges, trusted_patterns, ["pattern"], "inner").groupBy(
        "identifier", "kind"
    )
    scored = evidence.agg(
        F.round(1 - product(1 - col("confidence")), 9).alias("confidence")
    )
    scored = scored.filter(col("confidence") >= config.identifier_confidence)
    best = scored.groupBy("identifier").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("identifier", "best.kind", "best.confidence")


def _build_span(
    mention: Column | DataFrame, confidence: Column, is_learned: bool
) -> Column:
    return struct(
        array_position(lit(list(PII_TYPES)), mention["kind"]).alias("order"),
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        confidence.alias("confidence"),
        lit(is_learned).alias("learned"),
    )


def _scan_texts(texts: pa.Array) -> list[list[tuple]]:
    hint_mask = pc.match_substring_regex(texts, _IDENTIFIER_HINT.pattern).to_pylist()
    return [
        _extract_mentions(text.as_py()) if has_hint else []
        for text, has_hint in zip(texts, hint_mask)
    ]


def _extract_mentions(text: str) -> list[tuple]:
    """Extract seeds and candidates. Identifiers are hashed so intermediate tables don't store them in plaintext."""
    seeds = list(_find_seeds(text))
    return [
        (
            pii_type,
            start,
            end,
            xxhash.xxh128_digest(text[start:end].lower().encode()),
            _extract_context_patterns(text, start, end),
        )
        for pii_type, start, end in [*seeds, *_find_candidates(text, seeds)]
    ]


def _find_seeds(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match["domain"]:
            yield "email", *match.span()
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_candidates(
    text: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[None, int, int]]:
    seed_spans = sorted((start, end) for _, start, end in seeds)
    running_max_end = [0, *accumulate((end for _, end in seed_spans), max)]
    for match in _CANDIDATE.finditer(text):
        if (
            len(word := match[0]) >= _MIN_CANDIDATE_CHARS
            and not word.isalpha()
            and _IDENTIFIER_HINT.search(word)
        ):
            if (
                running_max_end[bisect_left(seed_spans, (match.end(),))]
                <= match.start()
            ):
                yield None, *match.span()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the two tokens before a span and from one on each side, lowercased with numbers as 0."""
    before, after = (
        _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))
        for context in (
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + _CONTEXT_CHARS],
        )
    )
    windows = ([*before[-2:], "_"], [*before[-1:], "_", *after[:1]])
    return [
        " ".join(tokens)
        for tokens in windows
        if len(tokens) == 3 and any(map(str.isalpha, tokens))
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
