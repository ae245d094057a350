"""Column expressions for UUID text and deterministic record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_H = "[0-9a-fA-F]"
_PLAIN = f"{_H}{{32}}"
_HYPHENATED = f"{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}}"
# A UUID text: 32 hex digits in any case, plain or hyphenated 8-4-4-4-12,
# optionally wrapped in braces or after a 'urn:uuid:' prefix.
UUID_TEXT_PATTERN = (
    f"^(?:urn:uuid:)?(?:{_PLAIN}|{_HYPHENATED})\\z|^\\{{(?:{_PLAIN}|{_HYPHENATED})\\}}\\z"
)


def is_uuid_text(c: Column) -> Column:
    """True when the text is a UUID in one of the accepted forms; NULL for NULL."""
    return c.rlike(UUID_TEXT_PATTERN)


def canonical_uuid(c: Column) -> Column:
    """Lower-case hyphenated form of a UUID text, NULL when it is not one."""
    digits = F.lower(F.regexp_replace(c, r"^urn:uuid:|[{}\-]", ""))
    formatted = F.concat_ws(
        "-",
        F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.substring(digits, 13, 4),
        F.substring(digits, 17, 4), F.substring(digits, 21, 12),
    )
    return F.when(is_uuid_text(c), formatted)


def uuid_from_hash(*parts: Column) -> Column:
    """A UUID-shaped id hashed from the given parts, so replays get the same id."""
    digest = F.md5(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )
