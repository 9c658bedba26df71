"""Layout of the header that starts every report body."""

from bureaumill.layouts.fields import DATE, Field

# Start-of-report marker. Anything before it is transmission noise.
BODY_START = "FULL"

# Header column names and their offsets from the start of the body.
HEADER_FIELDS = (
    Field("report_type", 0, 4),
    Field("customer_reference_no", 5, 17),
    Field("member_no", 18, 28),
    Field("consumer_referral_no", 29, 32),
    Field("ecoa_inquiry_type", 34, 35),
    Field("output_format_code", 36, 37),
    Field("hit_no_hit_designator", 41, 42),
    Field("file_since_date", 43, 53, DATE),
    Field("last_activity_date", 54, 64, DATE),
    Field("this_report_date", 65, 75, DATE),
    Field("last_name", 80, 105),
    Field("first_name", 106, 121),
    Field("middle_name_or_initial", 122, 137),
    Field("suffixs", 138, 140),
    Field("spouses_name", 141, 156),
    Field("record_code_ss", 160, 162),
    Field("subjects_sin", 162, 171),
    Field("subjects_birth_age_date", 172, 182, DATE),
    Field("record_code_so", 190, 192),
    Field("total_no_of_inquiries", 202, 205),
    Field("warning_message", 208, 209),
    Field("alert_indicator_flag", 210, 211),
    Field("segment_counter", 240, 302),
    Field("alert_flag", 312, 314),
    Field("deposit_flag", 315, 316),
    Field("safescan_byte_1", 317, 318),
    Field("safescan_is_byte_2", 318, 319),
)

HEADER_WIDTH = max(field.end for field in HEADER_FIELDS)

COUNT_WIDTH = 2
# The segment code for each count in segment_counter, in order; "--" is an unused slot.
COUNTER_SLOTS = tuple(
    "CA FA F2 AK FN DT ES EF E2 -- -- OI BP CO FM LI FO NR MI TL FC GN TC NT CS "
    "FB FI LO IQ CD BS".split()
)
