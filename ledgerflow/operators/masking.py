"""Masked publications of the party dimension and the KYC profile.

A mask policy maps columns to a mask and the group allowed to see the raw value. Applying
it is a single ``select``; each masked column also carries its tags in the column
metadata so downstream tools can tell personal data apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.masks import (
    KYC_GROUP,
    PII_GROUP,
    mask_date,
    mask_restricted,
    mask_text,
)


@dataclass(frozen=True)
class ColumnMask:
    mask: Callable[[Column, bool], Column] | None
    group: str
    tags: tuple[str, ...]


# Party dimension: identifiers and birth date are personal data.
PARTY_MASKS = {
    "tax_id": ColumnMask(mask_text, PII_GROUP, ("pii",)),
    "email": ColumnMask(mask_text, PII_GROUP, ("pii",)),
    "phone": ColumnMask(mask_text, PII_GROUP, ("pii",)),
    "date_of_birth": ColumnMask(mask_date, PII_GROUP, ("pii",)),
}

# KYC profile: the tax id is restricted to the KYC team; status, rating and PEP flag are
# tagged but readable.
KYC_MASKS = {
    "tax_id": ColumnMask(mask_restricted, KYC_GROUP, ("kyc",)),
    "kyc_status": ColumnMask(None, KYC_GROUP, ("kyc",)),
    "kyc_risk_rating": ColumnMask(None, KYC_GROUP, ("kyc",)),
    "pep_flag": ColumnMask(None, KYC_GROUP, ("kyc",)),
}


def apply_masking(df: DataFrame, policy: dict[str, ColumnMask], groups: Iterable[str]) -> DataFrame:
    """Masks every policy column the reader's groups do not cover; tags all of them.

    Raises ``ValueError`` when the policy names a column the frame does not have, so a
    renamed column can never slip through unmasked.
    """
    groups = set(groups)
    unknown = sorted(set(policy) - set(df.columns))
    if unknown:
        raise ValueError(f"mask policy names unknown columns: {', '.join(unknown)}")
    out = []
    for name in df.columns:
        rule = policy.get(name)
        if rule is None:
            out.append(F.col(name))
            continue
        allowed = rule.group in groups
        expr = rule.mask(F.col(name), allowed) if rule.mask else F.col(name)
        dtype = df.schema[name].dataType
        out.append(expr.cast(dtype).alias(name, metadata={"tags": list(rule.tags),
                                                          "mask_group": rule.group}))
    return df.select(*out)


MASKED_PARTY_COLUMNS = (
    "party_id", "legal_name", "tax_id", "email", "phone", "date_of_birth", "region",
    "kyc_status", "kyc_risk_rating", "is_high_risk", "mastered_from",
)

MASKED_KYC_COLUMNS = (
    "party_id", "legal_name", "tax_id", "kyc_status", "kyc_risk_rating", "pep_flag",
    "sanctions_checked", "kyc_review_required",
)


def masked_party_dimension(dim: DataFrame, groups: Iterable[str]) -> DataFrame:
    return apply_masking(dim.select(*MASKED_PARTY_COLUMNS), PARTY_MASKS, groups)


def masked_kyc_profile(profile: DataFrame, groups: Iterable[str]) -> DataFrame:
    return apply_masking(profile.select(*MASKED_KYC_COLUMNS), KYC_MASKS, groups)
