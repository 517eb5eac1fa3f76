"""Deterministic point ids: the same video and timestamp always produce the same id."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.scalars import let


def point_id(video_id: Column, seconds: Column) -> Column:
    """Return the id of a chunk or keyframe: the UUID of '<video_id>:<seconds>'."""
    return url_uuid5(F.concat(video_id, F.lit(":"), format_plain_decimal(seconds)))


def url_uuid5(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace (RFC 4122)."""

    def format_uuid(digest: Column) -> Column:
        variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        return F.concat_ws(
            "-",
            digest.substr(1, 8),
            digest.substr(9, 4),
            F.concat(F.lit("5"), digest.substr(14, 3)),
            F.concat(variant, digest.substr(18, 3)),
            digest.substr(21, 12),
        )

    return let(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))),
        format_uuid,
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest plain decimal string that round-trips, such as '12.0'.

    Spark's cast does this from 0.001 up to ten million, but uses scientific notation elsewhere.
    """

    def expand_if_scientific(text: Column) -> Column:
        expanded = let(_format_shortest_scientific(number), _expand_exponent)
        return F.when(text.contains("E"), expanded).otherwise(text)

    return let(number.cast("string"), expand_if_scientific)


def _format_shortest_scientific(number: Column) -> Column:
    candidates = F.array(
        *(F.format_string(f"%.{places}e", number) for places in (14, 15, 16))
    )
    return F.filter(candidates, lambda text: text.cast("double") == number)[0]


def _expand_exponent(text: Column) -> Column:
    digits = F.regexp_replace(text, r"^-|\.|e.*", "")
    point_pos = F.substring_index(text, "e", -1).cast("int") + 1
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - point_pos), digits, F.repeat(F.lit("0"), point_pos)
    )
    decimal = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
    sign = F.regexp_extract(text, "^-?", 0)
    return F.concat(sign, F.regexp_replace(decimal, r"(\.\d+?)0*$", "$1"))
