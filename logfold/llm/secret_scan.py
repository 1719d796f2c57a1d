"""Detect credentials in text with regex patterns and a pair of character-level Markov models.

The patterns match secrets in known formats. Any other long run of key characters is scored by its
log-likelihood ratio between a first-order model of random strings and one of ordinary identifiers.
Training is a single aggregation; scanning and redaction are column expressions that need no shuffle.
"""

from __future__ import annotations

import codecs
import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.arrays import prefix_sums
from logfold.functions.binding import bind_once
from logfold.llm.spread import draw
from logfold.llm.text import array_literal, null_to_empty

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
KINDS = (*PATTERN_KINDS, MODEL_KIND)

MIN_EVIDENCE_BITS = 12.0
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class _SecretPattern:
    """A regex whose `group` captures a secret of at least `min_length`. The group must end where the match ends."""

    regex: str
    min_length: int
    group: int = 0


_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
    ),
    "access": _SecretPattern("AKIA[A-Z0-9]+", 16),
    "hex": _SecretPattern("[0-9a-f]{32,}", 32),
}
_CANDIDATE_PATTERN = _SecretPattern("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}", 16)

# Character classes used in keys and identifiers. `_START_SYMBOL` marks the start of a string.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_START_SYMBOL = "^"
_CLASS_BY_CHAR = {
    char: char_class
    for char_class in (*_CHAR_CLASSES, _START_SYMBOL)
    for char in char_class
}
_SYMBOLS = "".join(_CLASS_BY_CHAR)


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each symbol transition in random strings versus ordinary identifiers."""

    log_ratios: Sequence[float]

    def evidence(self, candidate: Column) -> Column:
        """Return a string's log-likelihood ratio in bits. Transitions to or from unknown characters contribute 0."""
        table = array_literal(self.log_ratios, "DOUBLE")
        num_symbols = len(_SYMBOLS)

        def add_transition(acc: Column, char: Column) -> Column:
            symbol = F.nullif(F.instr(F.lit(_SYMBOLS), char), F.lit(0)) - 1
            bits = acc["bits"] + F.coalesce(
                F.get(table, acc["symbol"] * num_symbols + symbol), F.lit(0.0)
            )
            return F.struct(bits.alias("bits"), symbol.alias("symbol"))

        initial_state = F.struct(
            F.lit(0.0).alias("bits"),
            F.lit(_SYMBOLS.index(_START_SYMBOL)).alias("symbol"),
        )
        return F.aggregate(
            F.split(candidate, ""),
            initial_state,
            add_transition,
            lambda acc: acc["bits"],
        )


def _transition_log_probs(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Return log2 transition probabilities, averaging the symbol-level and class-level estimates.

    Class-level smoothing keeps words in an unseen language from scoring as random just because their bigrams are new.
    """
    symbol_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        symbol_totals[first] += count
        class_totals[_CLASS_BY_CHAR[first]] += count
        class_pair_counts[_CLASS_BY_CHAR[first], _CLASS_BY_CHAR[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        from_class = _CLASS_BY_CHAR[first]
        to_class = _CLASS_BY_CHAR[second]
        class_prob = (class_pair_counts[from_class, to_class] / len(to_class) + 1) / (
            class_totals[from_class] + len(_SYMBOLS)
        )
        symbol_prob = (counts.get((first, second), 0) + class_prob) / (
            symbol_totals[first] + 1
        )
        return (class_prob + symbol_prob) / 2

    return [
        math.log2(estimate_probability(first, second))
        for first in _SYMBOLS
        for second in _SYMBOLS
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to labelled strings (sample, is_random).

    Only transition counts are collected, at most two for each pair of the 67 symbols. Rows with a null are
    ignored and duplicate rows are each counted. Unless both labels are present, the model detects nothing.
    """
    bigrams = F.regexp_extract_all(
        F.concat(F.lit(_START_SYMBOL), "sample"), F.lit(r"(?=([\w+/^-][\w+/-]))"), 1
    )
    transitions_df = samples.dropna(subset="is_random").select(
        "is_random", F.explode(bigrams).alias("pair")
    )
    counts = {True: {}, False: {}}
    for is_random, bigram, count in (
        transitions_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][tuple(bigram)] = count
    if not all(counts.values()):
        return RandomnessModel([0.0] * len(_SYMBOLS) ** 2)
    log_prob_pairs = zip(
        _transition_log_probs(counts[True]),
        _transition_log_probs(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        [
            round(random_logp - ordinary_logp, 4)
            for random_logp, ordinary_logp in log_prob_pairs
        ]
    )


def _generate_negative_samples(phrase: Column, digest: Column) -> list[Column]:
    """Build non-secret samples: identifiers and paths from the phrase, and a number and filler from its digest."""
    number = F.crc32(digest).cast("string")
    camel_case = F.replace(F.initcap(phrase), F.lit(" "))
    fillers = F.left(F.base64(digest), F.lit(1)), F.translate(
        F.right(number, F.lit(1)), "01", "-_"
    )
    return [
        *(
            F.replace(phrase, F.lit(" "), F.lit(separator))
            for separator in ("", "_", "-", "/")
        ),
        camel_case,
        F.concat(camel_case, F.right(number, F.lit(2))),
        F.replace(F.upper(phrase), F.lit(" "), F.lit("_")),
        F.concat_ws(
            "-",
            F.substring_index(phrase, " ", 1),
            F.right(number, F.lit(4)),
            F.left(number, F.lit(2)),
        ),
        number,
        F.concat(*(F.repeat(filler, 8) for filler in fillers)),
    ]


def _generate_positive_samples(digest: Column) -> list[Column]:
    """Build secret-like samples by encoding the digest in common key formats."""
    base64 = F.base64(digest)
    alphanumeric = F.regexp_replace(base64, "[+/=]", "")
    case_variants = (
        to_case(text)
        for text in (F.hex(digest), alphanumeric)
        for to_case in (F.lower, F.upper)
    )
    return [base64, F.translate(base64, "+/", "-_"), alphanumeric, *case_variants]


def generate_training_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic training data (sample, is_random) from an unlabelled corpus.

    About `max_documents` documents are sampled by `doc_id`. Their phrases yield negative samples in common styles
    of identifiers, paths, numbers and filler. The phrases' digests, in common key encodings, are the positive samples.
    """

    def select_round_robin(variants: Sequence[Column], is_random: bool) -> Column:
        sample = F.elt(F.col("place") % len(variants) + 1, *variants)
        return F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))

    phrases = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![a-z])[a-z]{1,32}(?: [a-z]{1,32}){0,3}"), 0
    )
    negatives = _generate_negative_samples(F.col("phrase"), F.col("digest"))
    positives = _generate_positive_samples(F.col("digest"))
    return (
        docs.filter(draw("doc_id") < max_documents / max(docs.count(), 1))
        .select("doc_id", F.posexplode(phrases).alias("place", "phrase"))
        .withColumn(
            "digest",
            F.unhex(F.sha2(F.concat_ws(":", "doc_id", "place", "phrase"), 256)),
        )
        .select(
            F.inline(
                F.array(
                    select_round_robin(negatives, False),
                    select_round_robin(positives, True),
                )
            )
        )
    )


def _find_pattern_matches(text: Column, pattern: _SecretPattern, kind: str) -> Column:
    """Return the secrets that meet the pattern's `min_length` as (start, precedence, end, kind, secret, match_start).

    Spark's regex extraction returns no positions, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them. A text without a match is scanned only once.
    """

    def build_span(end: Column, match: Column) -> Column:
        secret = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return F.struct(
            (end - F.length(secret)).alias("start"),
            F.lit(KINDS.index(kind)).alias("precedence"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            secret.alias("secret"),
            (end - F.length(match)).alias("match_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.filter(
            F.zip_with(ends, matches, build_span),
            lambda span: span["end"] - span["start"] >= pattern.min_length,
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches
    )


def find_secrets(
    text: Column | str, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE_BITS
) -> Column:
    """Return a text's secrets as an array of (kind, start, end, match_start), sorted by start, then `KINDS` order.

    Positions are 0-based code point offsets, and the end is exclusive. The kinds are `assign`, a value of 8 or
    more characters assigned to a name such as `password`; `access`, a key id that begins with `AKIA`; `hex`,
    32 or more hex digits; and `random`, a run of 16 or more key characters that scores at least `min_evidence`
    bits. Spans of different kinds may overlap, but model spans that duplicate a regex span are dropped.
    `match_start` is where the whole match begins: at the name for `assign`, and at `start` for the other kinds.
    A null or empty text yields an empty array.
    """
    text = null_to_empty(text)

    def get_bounds(span: Column) -> Column:
        return F.struct(span["start"], span["end"])

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous_bounds = F.array(
                *(get_bounds(F.get(spans, index - lag)) for lag in range(1, len(KINDS)))
            )
            return (span["kind"] != MODEL_KIND) | ~F.array_contains(
                previous_bounds, get_bounds(span)
            )

        return F.filter(spans, should_keep)

    pattern_spans = (
        _find_pattern_matches(text, pattern, kind)
        for kind, pattern in _PATTERNS.items()
    )
    candidates = _find_pattern_matches(text, _CANDIDATE_PATTERN, MODEL_KIND)
    model_spans = F.filter(
        candidates, lambda span: model.evidence(span["secret"]) >= min_evidence
    )
    sorted_spans = bind_once(
        F.sort_array(F.concat(*pattern_spans, model_spans)), deduplicate_spans
    )
    fields = ("kind", "start", "end", "match_start")
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def redact(text: Column, spans: Column, marker: str = REDACTION_MARKER) -> Column:
    """Replace each span in the text with `marker`, merging overlapping spans. A null text stays null."""

    def replace_spans(secret_spans: Column) -> Column:
        # With starts and ends sorted separately, gaps occur exactly where the n-th end precedes the next start.
        starts = F.array_append(F.sort_array(secret_spans["start"]), F.length(text))
        ends = F.array_prepend(F.sort_array(secret_spans["end"]), 0)

        def join_gaps(utf32_bytes: Column) -> Column:
            def extract_gap(end: Column, start: Column) -> Column:
                gap_bytes = F.substring(utf32_bytes, 4 * end + 1, 4 * (start - end))
                return F.when(
                    end <= start,
                    F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"),
                )

            return F.array_join(F.zip_with(ends, starts, extract_gap), marker)

        # UTF-32 uses four bytes per code point, so each gap can be sliced without scanning from the start of the text.
        return F.when(
            F.size(secret_spans) > 0, bind_once(F.encode(text, "UTF-32"), join_gaps)
        ).otherwise(text)

    return bind_once(spans, replace_spans)


def scan_secrets(docs: DataFrame, model: RandomnessModel | None = None) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secrets` for each (doc_id, text) row, including duplicates.

    If no model is given, one is trained on the output of `generate_training_samples`. Other columns are ignored,
    and null ids are preserved.
    """
    model = model or train_randomness_model(generate_training_samples(docs))
    return docs.select("doc_id", find_secrets("text", model).alias("spans"))


def redact_secrets(docs: DataFrame, model: RandomnessModel | None = None) -> DataFrame:
    """Redact the secrets in `text`, keeping all rows and columns. Null and secret-free texts are unchanged."""
    model = model or train_randomness_model(generate_training_samples(docs))
    return docs.withColumn("text", redact(F.col("text"), find_secrets("text", model)))
