"""Edge cases of the column rules, with expected values worked out by hand.

All emails, phones, passports and ids below are made up for the tests.
"""

from helpers import one_column

from aerolith.functions import numeric, privacy, temporal, text


def test_mask_email_medallion(spark):
    got = one_column(spark, ["maria@x.org", "ab@x.org", "a@x.org", "@x.org", "a@b@c", "plain",
                             "", None, "  "], privacy.mask_email)
    assert got == ["m***@x.org", "a***@x.org", "a***@x.org", "***@x.org", "***", "***", "", None, "  "]


def test_partial_mask_email_audited(spark):
    got = one_column(spark, ["maria@x.org", "ab@x.org", "a@x.org", "@x.org", "a@b@c", "plain",
                             "", None], privacy.partial_mask_email)
    assert got == ["m***a@x.org", "a*@x.org", "a*@x.org", "*@x.org", "***", "***", "***", None]


def test_phone_and_passport_masks(spark):
    values = ["+91-9876545678", "123456789", "12345678", "1234", "123"]
    assert one_column(spark, values, privacy.mask_phone) == [
        "+91-XXXXX5678", "1234XXXXX6789", "1234XXXXX5678", "1234XXXXX1234", "XXXXX"]
    assert one_column(spark, values, privacy.partial_mask_phone) == [
        "+91-98******78", "123456*89", "********", "****", "***"]
    assert one_column(spark, values, privacy.mask_passport) == [
        "XXXXXXXXXX5678", "XXXXX6789", "XXXX5678", "1234", "XXXX"]
    assert one_column(spark, [None, " "], privacy.mask_passport) == [None, " "]


def test_hashes(spark):
    assert one_column(spark, ["abc"], privacy.hash_id)[0].startswith("ba7816bf8f01cfea")
    salted = one_column(spark, ["123456789012", None, ""], lambda c: privacy.salted_hash(c, "salt"))
    assert salted[0] == "3e478df46573f883"
    assert salted[1] is None and len(salted[2]) == 16


def test_salt_is_required(spark):
    import pytest
    with pytest.raises(ValueError):
        privacy.salted_hash("x", "")


def test_clock_durations(spark):
    df = spark.createDataFrame([
        ("11:30:00 PM", "1:15:00 AM"), ("9:05:00 PM", "23:05:00"), ("12:00:00 AM", "00:00:00"),
        ("10:00:00", "10:07:30"), ("21:05", "10:00:00"), ("24:00:00", "10:00:00"),
        ("2024-01-01 21:05:00", "10:00:00"), ("9:05:00 pm", "10:05:00 PM"), (None, "1:00:00 AM"),
    ], "d string, a string")
    got = [r[0] for r in df.select(temporal.overnight_duration_hours(
        temporal.parse_clock("d"), temporal.parse_clock("a"))).collect()]
    assert got == [1.75, 2.0, 0.0, 0.12, None, None, None, 1.0, None]


def test_repair_days(spark):
    hour = 3_600_000_000
    raws = [0, 8, -22, -16, -46, -70, -1, 9, -80]
    df = spark.createDataFrame([(r * hour,) for r in raws] + [(None,)], "m long")
    got = [r[0] for r in df.select(temporal.repair_days(df["m"])).collect()]
    assert got == [0, 0, 1, 1, 2, 3, None, None, None, None]


def test_text_rules(spark):
    assert one_column(spark, ["  ai-101\t", "nan", None], text.normalize_id) == ["AI-101", None, None]
    assert one_column(spark, ["o'brien mary-jane", "  IndiGo ", "1st"], text.normalize_name) == [
        "O'Brien Mary-Jane", "Indigo", "1St"]
    assert one_column(spark, [None, "", "  ", "nan", "UNKNOWN", "air india"],
                      text.normalize_category) == [
        "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Air India"]
    assert one_column(spark, ["invalid", " nan ", None, "", "confirmed"],
                      text.recode_status_medallion) == [
        "CANCELLED", "UNKNOWN", "UNKNOWN", "UNKNOWN", "CONFIRMED"]
    assert one_column(spark, ["invalid", "INVALID", None, " INVALID"],
                      lambda c: text.recode_flagged(c, "INVALID")) == [
        "invalid", "UNKNOWN", "UNKNOWN", " INVALID"]
    assert one_column(spark, ["fl-001 ", "??", None], text.sanitize_id) == ["FL001", None, None]


def test_coerce_numeric(spark):
    got = one_column(spark, ["1e3", "INVALID", "1,200", "12d", "NaN", "inf", " -5.5 ", ".5",
                             "0x1p3", "+7", None], numeric.coerce_numeric)
    assert got == [1000.0, None, None, None, None, None, -5.5, 0.5, None, 7.0, None]


def test_half_even_rounding_and_fixed_text(spark):
    got = one_column(spark, [0.125, 0.135, 2.675, None], lambda c: numeric.round_half_even(c, 2),
                     "double")
    assert got == [0.12, 0.14, 2.68, None]  # 2.675 * 100 is exactly 267.5 in binary
    assert one_column(spark, [1.005, None, 81.0], numeric.fixed2, "double") == ["1.00", "nan", "81.00"]


def test_long_haul_flag(spark):
    from aerolith.plans.medallion import long_haul_flag
    got = one_column(spark, [4.0, 4.01, None], lambda c: long_haul_flag("x"), "double")
    assert got == ["No", "Yes", "No"]


def test_privacy_policy_masks_replaces_and_drops(spark):
    # Made-up booking row for the test.
    df = spark.createDataFrame([("B1", "P1234567", "Ann Lee", "+99-7123456789")],
                               "booking_id string, passport_number string, "
                               "emergency_contact_name string, emergency_contact_phone string")
    policy = {"passport_number": ("replace", ("passport_number_hash",
                                              lambda c: privacy.salted_hash(c, "salt"))),
              "emergency_contact_name": ("drop", None),
              "emergency_contact_phone": ("mask", privacy.partial_mask_phone)}
    out = privacy.apply_privacy_policy(df, policy)
    assert out.columns == ["booking_id", "passport_number_hash", "emergency_contact_phone"]
    row = out.collect()[0]
    assert len(row["passport_number_hash"]) == 16
    assert row["emergency_contact_phone"] == "+99-71******89"
