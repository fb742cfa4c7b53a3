from datetime import date

import pytest

from ledgerflow.operators.masking import (
    PARTY_MASKS,
    apply_masking,
    masked_kyc_profile,
    masked_party_dimension,
)

DIM = ("party_id string, legal_name string, tax_id string, email string, phone string, "
       "date_of_birth date, region string, kyc_status string, kyc_risk_rating string, "
       "is_high_risk boolean, mastered_from string")


def _dim(spark):
    # Made-up identifiers for the test.
    return spark.createDataFrame([
        ("P1", "Ann Example", "123456789", "ann@example.test", "+1 555 0100", date(1990, 1, 2),
         "US", "CLEARED", "LOW", False, "core"),
        ("P2", "Bo", None, "x", "12", None, "EMEA", "REVIEW", "HIGH", True, "core"),
    ], DIM)


def test_pii_masked_for_reader_without_group(spark):
    rows = {r["party_id"]: r for r in masked_party_dimension(_dim(spark), []).collect()}
    assert rows["P1"]["tax_id"] == "****89" and rows["P1"]["email"] == "****st"
    assert rows["P1"]["date_of_birth"] is None
    assert rows["P2"]["tax_id"] == "****" and rows["P2"]["email"] == "****x"
    assert rows["P2"]["phone"] == "****12" and rows["P1"]["legal_name"] == "Ann Example"


def test_pii_reader_sees_values_and_tags_are_kept(spark):
    out = masked_party_dimension(_dim(spark), ["pii"])
    assert out.collect() == _dim(spark).collect()
    assert out.schema["tax_id"].metadata["tags"] == ["pii"]


def test_kyc_tax_id_restricted(spark):
    profile = _dim(spark).selectExpr(
        "party_id", "legal_name", "tax_id", "kyc_status", "kyc_risk_rating",
        "cast(null as boolean) as pep_flag", "true as sanctions_checked",
        "false as kyc_review_required")
    masked = masked_kyc_profile(profile, ["pii"]).collect()
    assert {r["tax_id"] for r in masked} == {"RESTRICTED"}
    assert masked_kyc_profile(profile, ["kyc"]).collect()[0]["tax_id"] == "123456789"


def test_unknown_column_fails(spark):
    with pytest.raises(ValueError):
        apply_masking(_dim(spark).drop("email"), PARTY_MASKS, [])
