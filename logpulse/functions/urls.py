"""URL, request-line and referrer parsing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.functions.text import is_ascii_digits, piece, tokenize

# The e-learning site whose pages the access logs record.
SITE_PREFIX = "http://www.coursehub.example/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_ref_from_pieces(under: Column, pieces: Column) -> Column:
    """Struct ``(cms_type, cms_id, malformed)`` from the prefix test and the '/'-pieces after it."""
    has_two = under & (F.size(pieces) >= 2)
    id_text = piece(pieces, 1)
    cms_id = id_text.try_cast("bigint")
    malformed = F.coalesce(has_two & ~(is_ascii_digits(id_text) & cms_id.isNotNull()), F.lit(False))
    return F.struct(
        F.when(malformed, F.lit(None).cast("string"))
        .when(has_two, piece(pieces, 0))
        .otherwise(F.lit(""))
        .alias("cms_type"),
        F.when(malformed, F.lit(None).cast("bigint"))
        .when(has_two, cms_id)
        .otherwise(F.lit(0).cast("bigint"))
        .alias("cms_id"),
        malformed.alias("malformed"),
    )


def url_pieces(url: Column | str, prefix: str = SITE_PREFIX) -> Column:
    """The '/'-pieces of a URL after ``prefix`` (trailing empty pieces dropped)."""
    return tokenize(F.substring(_col(url), len(prefix) + 1, 1 << 30), "/")


def content_ref(url: Column | str, prefix: str = SITE_PREFIX) -> Column:
    """Struct ``(cms_type, cms_id, malformed)`` from a page URL under ``prefix``.

    The rest of the URL after the prefix is split at '/' (trailing empty pieces
    dropped). With two or more pieces the first is the type and the second must
    be ASCII digits (else malformed, with NULL type and id). With fewer pieces, or
    a URL outside the prefix, the result is ``('', 0)``. On large tables prefer
    :func:`with_content_ref`, which splits each URL once.
    """
    u = _col(url)
    return content_ref_from_pieces(u.startswith(prefix), url_pieces(u, prefix))


def with_content_ref(df, url: str = "url", prefix: str = SITE_PREFIX):
    """Add ``cms_type``, ``cms_id`` and ``malformed`` to ``df``, splitting each URL once."""
    staged = df.withColumn("_cr_pieces", url_pieces(F.col(url), prefix))
    ref = content_ref_from_pieces(F.col(url).startswith(prefix), F.col("_cr_pieces"))
    return (
        staged.withColumn("_cr", ref)
        .withColumn("cms_type", F.col("_cr.cms_type"))
        .withColumn("cms_id", F.col("_cr.cms_id"))
        .withColumn("malformed", F.col("_cr.malformed"))
        .drop("_cr_pieces", "_cr")
    )


def request_path(request: Column | str) -> Column:
    """Second space-separated piece of an HTTP request line, NULL if absent."""
    return piece(tokenize(_col(request), " "), 1)


def course_id_from_path(path: Column | str) -> Column:
    """Course number from a request path.

    Paths starting with '/class' take their third '/'-piece up to its last '.',
    which must be ASCII digits fitting an int; a missing or empty piece, no '.',
    or other text gives NULL (malformed), as does a missing path. Every other
    path gives 0. A piece that
    is all digits before its last '.' is exactly ``digits '.' no-dots``.
    """
    p = _col(path)
    third = F.get(F.split(p, "/", -1), 2)
    stem = F.regexp_extract(third, r"^([0-9]+)\.[^.]*\z", 1)
    number = F.nullif(stem, F.lit("")).try_cast("int")
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p.startswith("/class"), number).otherwise(F.lit(0))


def course_id_from_request(request: Column | str) -> Column:
    """Course number from an HTTP request line; NULL when the path is missing or malformed."""
    return course_id_from_path(request_path(request))


def referer_host(referer: Column | str) -> Column:
    """Referring host by the slash rule.

    Each '//' is replaced by '/' (left to right), the text is split at '/' with
    trailing empty pieces dropped, and with three or more pieces the host is the
    second; otherwise ''. Ports and case are kept; raw spaces are fine.
    """
    pieces = tokenize(F.replace(_col(referer), F.lit("//"), F.lit("/")), "/")
    return F.when(F.size(pieces) >= 3, piece(pieces, 1)).otherwise(F.lit(""))


def composite_key(*parts: Column | str) -> Column:
    """Counter row key: the parts joined by '_'; NULL if any part is NULL."""
    cols = [_col(p).cast("string") for p in parts]
    joined: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            joined.append(F.lit("_"))
        joined.append(c)
    return F.concat(*joined)
