"""Column masks that depend on the reader's groups.

A mask is a projection, decided when the plan is built: for a reader who may see the
value the column passes through untouched, otherwise a masked expression replaces it.
Catalyst folds the choice away, so a masked dataset costs the same as an unmasked one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_GROUP = "pii"
KYC_GROUP = "kyc"

MASK_PREFIX = "****"
RESTRICTED = "RESTRICTED"


def mask_text(c: Column, allowed: bool) -> Column:
    """The value for allowed readers; otherwise ``****`` plus its last 2 characters.

    NULL gives ``****``; values of 2 characters or fewer show in full after the prefix.
    """
    if allowed:
        return c
    return F.concat(F.lit(MASK_PREFIX), F.coalesce(F.right(c, F.lit(2)), F.lit("")))


def mask_date(c: Column, allowed: bool) -> Column:
    """The value for allowed readers; otherwise a NULL date."""
    return c if allowed else F.lit(None).cast("date")


def mask_restricted(c: Column, allowed: bool) -> Column:
    """The value for allowed readers; otherwise ``RESTRICTED``, NULL included."""
    return c if allowed else F.lit(RESTRICTED)


def reader_in(groups: Iterable[str], group: str) -> bool:
    return group in set(groups)
