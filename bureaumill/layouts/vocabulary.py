"""Allowed values for coded fields, shared by both profiles."""

from bureaumill.functions.checks import length_at_most, one_of

# The city field is 20 characters wide, but both profiles drop addresses whose city exceeds this.
MAX_CITY_LENGTH = 4
CITY = length_at_most(MAX_CITY_LENGTH)

# The allowed values of each coded field.
# A space means the field is blank; "" means the report was truncated before the field.
NAME_SUFFIX = one_of("SR", "JR", "1 ", "2 ", "3 ", "4 ", "XX", "  ", "")
LEGAL_NAME_CHANGE = one_of("L", " ")
BANKRUPTCY_FILER = one_of("S", "J", " ")
BANKRUPTCY_TYPE = one_of("B", "I", " ")
COLLECTION_TYPE = one_of("P", "U", " ")
LEGAL_TYPE = one_of("A", "J", "F")
LEGAL_STATUS = one_of("D", "S", "T")
NOTICE_FILER = one_of("S", "W", "B")
MARITAL_ACTION = one_of("S", " ")
COUNSELLING_STATUS = one_of("S", "I", "V")
AUTOMATIC_REPORTING = one_of("*")
ACCOUNT_DESIGNATOR = one_of("I", "J", "U")
DEPOSIT_ACCOUNT_TYPE = one_of(*"ABCDEFGHIJKLMNOPQSTUVWXY ", "")
DEPOSIT_ACCOUNT_STATUS = one_of(*"ABCDQTUXZ ", "")
