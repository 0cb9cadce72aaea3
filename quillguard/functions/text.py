"""Column expressions for comment text.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so the same definition runs in batch and streaming plans and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 ASCII capital letters, counted by the batch uppercase ratio.
ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The 32 ASCII punctuation characters the model's normaliser deletes.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Unicode decimal digits (general category Nd).
DECIMAL_DIGIT_PATTERN = r"\p{Nd}+"

# Unicode white space: separators Zs, Zl, Zp, tab to carriage return,
# U+001C to U+001F and U+0085 (no-break spaces included).
WHITESPACE_RUN_PATTERN = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+"

# A model term: a run of two or more word characters (letters, digits, underscore).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters with the Unicode Uppercase property.
UNICODE_UPPERCASE_PATTERN = r"\p{javaUpperCase}"

# The insult word watched by the online feature job.
DEFAULT_WATCHED_WORD = "stupid"

# Prefix of the online feature store's keys.
FEATURE_KEY_PREFIX = "comment:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count_removed(text: Column, stripped: Column) -> Column:
    return (F.length(text) - F.length(stripped)).cast("int")


def content_id(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes; null for null text."""
    return F.sha2(_col(text), 256)


def comment_length(text: Column | str) -> Column:
    """Length in code points."""
    return F.length(_col(text)).cast("int")


def word_count(text: Column | str) -> Column:
    """Number of U+0020 spaces plus one: "" gives 1, "a  b " gives 4."""
    t = _col(text)
    return (_count_removed(t, F.replace(t, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def exclamation_count(text: Column | str) -> Column:
    """Number of "!" characters."""
    t = _col(text)
    return _count_removed(t, F.replace(t, F.lit("!"), F.lit("")))


def _ratio(count: Column, text: Column) -> Column:
    return (count / F.greatest(F.length(text), F.lit(1))).cast("double")


def uppercase_ratio_ascii(text: Column | str) -> Column:
    """ASCII A-Z over the length in code points; 0 for empty text."""
    t = _col(text)
    capitals = _count_removed(t, F.translate(t, ASCII_CAPITALS, ""))
    return _ratio(capitals, t)


def uppercase_ratio_unicode(text: Column | str) -> Column:
    """Code points with the Unicode Uppercase property over max(length, 1)."""
    t = _col(text)
    return _ratio(F.regexp_count(t, F.lit(UNICODE_UPPERCASE_PATTERN)), t)


def toxic_word_flag(text: Column | str, word: str = DEFAULT_WATCHED_WORD) -> Column:
    """1 if the lower-cased text contains ``word`` anywhere, else 0."""
    return F.lower(_col(text)).contains(word.lower()).cast("int")


def feature_key(comment_id: Column | str) -> Column:
    """Online feature store key: ``comment:`` followed by the id."""
    return F.concat(F.lit(FEATURE_KEY_PREFIX), _col(comment_id))


def text_lower(text: Column | str) -> Column:
    """Text as a string, lower-cased by Unicode rules."""
    return F.lower(_col(text).cast("string"))


def strip_punctuation(text: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters, leaving no gap."""
    return F.translate(_col(text), ASCII_PUNCTUATION, "")


def strip_digits(text: Column | str) -> Column:
    """Delete Unicode decimal digits."""
    return F.regexp_replace(_col(text), DECIMAL_DIGIT_PATTERN, "")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode white space by one space, then trim."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN_PATTERN, " "))


def text_normalize(text: Column | str) -> Column:
    """Lower case, no ASCII punctuation, no digits, single spaces, trimmed."""
    return collapse_whitespace(strip_digits(strip_punctuation(text_lower(text))))


def tokenize_normalized(normalized: Column | str) -> Column:
    """Maximal runs of two or more word characters, in order; [] for null."""
    n = _col(normalized)
    tokens = F.regexp_extract_all(n, F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def tokenize(text: Column | str) -> Column:
    """Model terms of raw text: the terms of its normalised form.

    Collapsing and trimming white space cannot join or split a run of word
    characters, so those two passes are skipped; the terms are the same.
    """
    return tokenize_normalized(strip_digits(strip_punctuation(text_lower(text))))


def run_ends(sorted_tokens: Column | str) -> Column:
    """1-based positions of the last copy of each distinct term in a sorted array.

    ``sorted_tokens`` should be a column reference: the lambda reads it by
    position, so an expression here would be evaluated once per element.
    """
    s = _col(sorted_tokens)
    n = F.size(s)
    ends = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == n) | (F.element_at(s, i) != F.try_element_at(s, i + 1)),
    )
    return F.when(n > 0, ends).otherwise(F.array().cast("array<int>"))


def counted_runs(sorted_tokens: Column | str, ends: Column | str) -> Column:
    """``array<struct<term, tf>>`` from a sorted array and its run ends (both column references)."""
    s, e = _col(sorted_tokens), _col(ends)
    return F.transform(
        e,
        lambda end, k: F.struct(
            F.element_at(s, end).alias("term"),
            (end - F.when(k == 0, F.lit(0)).otherwise(F.element_at(e, k))).cast("int").alias("tf"),
        ),
    )


def with_term_frequencies(df, tokens: Column, name: str = "term_counts"):
    """Add ``name``: each distinct term of ``tokens`` with its count, per row.

    The array is sorted once and cut where the term changes: O(n log n) per
    document and no shuffle. The steps are separate projections so that the
    sorted array is computed once per row, not once per element.
    """
    staged = df.withColumn("_sorted", F.sort_array(tokens))
    staged = staged.withColumn("_ends", run_ends("_sorted"))
    return staged.withColumn(name, counted_runs("_sorted", "_ends")).drop("_sorted", "_ends")


def short_id(seed: int | None = None, key: Column | None = None, length: int = 8) -> Column:
    """Short lower-case hex id.

    Without ``key``: random, from ``rand(seed)``, which Spark recomputes
    identically for a retried task over the same input partition. With
    ``key``: the first digits of a SHA-256 of the key, so retries and
    replays always agree.
    """
    if key is not None:
        salt = "" if seed is None else f"{seed}:"
        return F.substring(F.sha2(F.concat(F.lit(salt), key.cast("string")), 256), 1, length)
    bits = 4 * length
    value = F.floor(F.rand(seed) * F.lit(float(2 ** bits))).cast("bigint")
    return F.lower(F.lpad(F.hex(value), length, "0"))


def utc_wall_clock(ts: Column | str, session_time_zone: str) -> Column:
    """Shift an instant so that formatting it in the session zone shows UTC."""
    t = _col(ts)
    if session_time_zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return t
    return F.to_utc_timestamp(t, session_time_zone)


def event_time_text(ts: Column | str, session_time_zone: str = "UTC") -> Column:
    """An instant as UTC ``yyyy-MM-dd HH:mm:ss``, the fraction dropped."""
    return F.date_format(utc_wall_clock(ts, session_time_zone), "yyyy-MM-dd HH:mm:ss")


EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$"


def parse_event_time(text: Column | str, session_time_zone: str = "UTC") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` as a UTC instant; null if invalid."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]"))
    if session_time_zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        parsed = F.from_utc_timestamp(parsed, session_time_zone)
    return F.when(t.rlike(EVENT_TIME_PATTERN), parsed)
