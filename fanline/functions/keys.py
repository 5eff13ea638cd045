"""Route keys: reproducible, uniform buckets derived from an element id and a salt.

The key is the decimal text of (the first 8 hex digits of md5 of
``'<salt>:<element id>'`` read as an unsigned integer) mod n, plus 1.  It
depends only on the salt and the id, so a replayed or repartitioned batch
routes every element exactly as before, unlike a random draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARED_SALT = "shared"
WIDE_SALT = "a"
NARROW_SALT = "i"
DEVICE_SALT = "device"
DEFAULT_KEYS = 10


def key_number(element_id: Column, salt: str, n: int = DEFAULT_KEYS) -> Column:
    """Bucket 1..n of an element id as a BIGINT."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), element_id.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(int(n))) + F.lit(1)


def route_key(element_id: Column, salt: str = SHARED_SALT, n: int = DEFAULT_KEYS) -> Column:
    """Route key 1..n as text, e.g. ``'10'``; NULL for a NULL id."""
    return key_number(element_id, salt, n).cast("string")
