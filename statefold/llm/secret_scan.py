"""Detect and redact credentials in text using only built-in Spark functions.

Known credential formats are matched by regex. Others are detected by entropy: a window slides over
each long run of a character class, and the run is reported if the Shannon entropy of any window
reaches the class's threshold, unless the run matches the allow-list. Each row is processed
independently, so a scan requires no shuffle.
"""

import codecs
import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    instr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from statefold.functions.values import any_of, alias_columns, build_struct
from statefold.llm.columns import let, coalesce_text, prefix_scan

ENTROPY = "entropy"
REDACTED = "[REDACTED]"
# Fixed-point scale for sums of count * log2(count), to avoid accumulating floating-point error.
_SCALE = 2**32


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for a known secret format.

    The secret is the capture ``group`` of ``pattern``. It must end where the match ends and have
    at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet used in keys, with a window size and an entropy threshold in bits."""

    alphabet: str
    window: int
    min_entropy: float


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Hexadecimal, uppercase alphanumeric (as in base32), and standard or URL-safe base64.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=32, min_entropy=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_entropy=3.4),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_entropy=4.0
    ),
)

# Patterns for runs that are considered safe regardless of their entropy.
ALLOW_LIST = (
    # Words, names, paths and numbers: no letter after a digit, and no alternating case.
    r"^(?!.*(?:[0-9][A-Za-z]|[a-z][A-Z][a-z][A-Z]))",
    # UUIDs, including at the end of a path.
    r"(?i)(?:^|/)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Integrity hashes in web pages and lock files.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
)


def find_secrets(
    text: Column | str,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> Column:
    """Scan the full text and return its secrets as an array of ``(kind, start, end)`` spans.

    Offsets are zero-based code point indices, and ends are exclusive. Spans are sorted by start,
    then in ``rules`` order, with ``entropy`` last. Spans of different kinds may overlap. The
    allow-list suppresses only entropy spans. Null or empty text has no spans.

    By default a rule's span covers its capture group, the part to redact. With ``whole_matches`` it
    covers the full match, such as an assignment including its name. Both modes find the same
    matches.
    """

    def scan(full_text: Column) -> Column:
        match_arrays = [_rule_matches(full_text, rule, whole_matches) for rule in rules]
        match_arrays += [
            _find_high_entropy_runs(full_text, char_class, allow_list)
            for char_class in classes
        ]
        kinds = [*[rule.kind for rule in rules], *[ENTROPY] * len(classes)]
        spans = [
            _as_spans(matches, kind, kinds.index(kind))
            for matches, kind in zip(match_arrays, kinds, strict=True)
        ]
        return let(sort_array(concat(*spans)), _deduplicate_spans)

    return let(coalesce_text(text), scan)


def redact(text: Column, spans: Column, marker: str = REDACTED) -> Column:
    """Replace the ``spans`` from :func:`find_secrets` with ``marker``, merging any overlaps."""

    def replace_spans(secret_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that starts the slice.
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            start = span["start"]
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(marker))
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat_ws("", transform(secret_spans, redact_segment), suffix)

    def apply_redaction(secret_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing; UTF-8 would be scanned from the start for each span.
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(secret_spans["end"], greatest)
        redacted = let(
            utf32,
            lambda data: let(
                max_ends, lambda ends: replace_spans(secret_spans, ends, data)
            ),
        )
        return when(size(secret_spans) > 0, redacted).otherwise(text)

    return let(spans, apply_redaction)


def with_secrets(
    documents: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Add a ``secrets`` column computed by :func:`find_secrets` with the given options.

    An existing column of that name is replaced. Rows are scanned independently, so duplicate rows
    get the same spans. Empty input returns no rows.
    """
    return documents.withColumn("secrets", find_secrets(text_column, **options))


def redact_secrets(
    documents: DataFrame,
    text_column: str = "text",
    length_column: str | None = None,
    **options,
) -> DataFrame:
    """Redact the secrets in each row and update ``length_column``, if present, to the new length.

    Rows without secrets, including those with null text, are unchanged.
    """
    text = col(text_column)
    redacted = documents.select(
        struct("*").alias("row"),
        redact(text, find_secrets(text, **options)).alias("after"),
    )
    columns = {name: col("row")[name] for name in documents.columns}
    if length_column in columns:
        is_changed = col("after") != columns[text_column]
        new_length = when(is_changed, length("after"))
        columns[length_column] = coalesce(new_length, columns[length_column])
    return redacted.select(alias_columns(columns | {text_column: col("after")}))


def has_high_entropy_window(run: Column, char_class: CharacterClass) -> Column:
    """Check whether any window in a run of the class's characters meets its entropy threshold.

    A window of w characters with counts c has entropy ``log2(w) - sum(c * log2(c)) / w``. Each step
    updates two counts and their terms in that sum, which is tracked as ``weight``. The window is
    initialized with the padding symbol 0, which the first w characters evict.
    """
    window_size = char_class.window
    weights = [
        round(count * math.log2(count or 1) * _SCALE)
        for count in range(window_size + 1)
    ]
    increments = lit([curr - prev for prev, curr in pairwise(weights)]).cast(
        "array<long>"
    )
    max_weight = round(
        (math.log2(window_size) - char_class.min_entropy) * window_size * _SCALE
    )

    def update_state(state: Column, pos: Column, symbols: Column) -> Column:
        counts = state["counts"]
        incoming = symbols[0]
        outgoing = symbols[1]
        delta = get(increments, counts[incoming]) - get(
            increments, counts[outgoing] - 1
        )
        weight = state["weight"] + when(incoming == outgoing, 0).otherwise(delta)
        return build_struct(
            counts=transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            ),
            weight=weight,
            found=(pos >= window_size) & (weight <= max_weight),
        )

    def scan_windows(data: Column) -> Column:
        def get_symbol(pos: Column) -> Column:
            character = substring(data, pos, 1).cast("string")
            return when(pos > 0, instr(lit(char_class.alphabet), character)).otherwise(
                0
            )

        def step(state: Column, pos: Column) -> Column:
            pair = array(get_symbol(pos), get_symbol(pos - window_size))
            next_state = let(pair, lambda symbols: update_state(state, pos, symbols))
            return when(state["found"], state).otherwise(next_state)

        counts = array_prepend(
            array_repeat(lit(0), len(char_class.alphabet)), window_size
        )
        initial = build_struct(
            counts=counts, weight=lit(weights[window_size]).cast("long"), found=False
        )
        return aggregate(sequence(lit(1), length(data)), initial, step)["found"]

    return let(run.cast("binary"), scan_windows)


def _rule_matches(text: Column, rule: SecretRule, whole_matches: bool) -> Column:
    matches = _find_regex_matches(text, rule.pattern, rule.group, whole_matches)
    return F.filter(matches, lambda match: length(match["value"]) >= rule.min_length)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(run: Column) -> Column:
        is_allowed = any_of([lit(False), *map(run["value"].rlike, allow_list)])
        return ~is_allowed & has_high_entropy_window(run["value"], char_class)

    # The negative lookbehind avoids retrying the match at every character of a short word.
    charset = f"[{re.escape(char_class.alphabet)}]"
    return F.filter(
        _find_regex_matches(text, f"(?<!{charset}){charset}{{{char_class.window},}}"),
        is_secret,
    )


def _find_regex_matches(
    text: Column, pattern: str, group: int = 0, whole_matches: bool = False
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each leftmost, non-overlapping match.

    The value and start are those of ``group``; with ``whole_matches``, the start is that of the
    full match. Spark does not expose the offsets of all matches, so they are computed as a
    cumulative sum of match and gap lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches

        def build_match(value: Column, match: Column, end: Column) -> Column:
            return build_struct(
                value=value,
                start=end - length(match if whole_matches else value),
                end=end,
            )

        with_offsets = let(
            prefix_scan(strides, operator.add),
            lambda ends: transform(
                values, lambda value, i: build_match(value, matches[i], ends[i])
            ),
        )
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _as_spans(matches: Column, kind: str, precedence: int) -> Column:
    """Convert matches to span structs with their fields in sort key order."""

    def build_span(match: Column) -> Column:
        return build_struct(
            start=match["start"], precedence=precedence, end=match["end"], kind=kind
        )

    return transform(matches, build_span)


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate sorted spans and project them to ``(kind, start, end)``.

    A run matched by several character classes is reported once.
    """
    distinct = F.filter(spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1)))
    fields = ("kind", "start", "end")
    return transform(
        distinct, lambda span: build_struct(**{name: span[name] for name in fields})
    )
