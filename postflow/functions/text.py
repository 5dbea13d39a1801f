"""Text, tag, date and id expressions of the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# One innermost curly-bracketed span: an opening brace, no braces, a closing brace.
BRACED_SPAN = r"\{[^{}]*\}"


def decode_utf8(value: Column) -> Column:
    """Binary payload as UTF-8 text; each ill-formed subpart becomes U+FFFD.

    The cast never fails on bad bytes, and ``make_valid_utf8`` replaces each
    maximal ill-formed subsequence with one replacement character.
    """
    return F.make_valid_utf8(value.cast("string"))


def split_tags(tag_list: Column) -> Column:
    """Split at every comma, untrimmed, in order, repeats and empty tags kept."""
    return F.split(tag_list, ",", -1)


def tags_to_set(tags: Column) -> Column:
    """Distinct tags sorted by code point, as a stored text set holds them."""
    return F.array_sort(F.array_distinct(tags))


def strip_braces(text: Column) -> Column:
    """Remove every innermost ``{...}`` span with its braces, in one pass."""
    return F.regexp_replace(text, BRACED_SPAN, "")


def media_type(is_image_or_video: Column) -> Column:
    """'video' when the text contains lower-case ``video``, else 'image'; NULL stays NULL."""
    return F.when(is_image_or_video.isNull(), F.lit(None).cast("string")).when(
        is_image_or_video.contains("video"), F.lit("video")
    ).otherwise(F.lit("image"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def landing_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable id of a message: lower-case hex SHA-256 of ``topic:partition:offset``."""
    text = F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))
    return F.sha2(text, 256)
