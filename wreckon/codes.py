"""Category codes used in police crash reports. Comparisons are case- and whitespace-sensitive."""

# Missing-value placeholders. They are loaded as is; each analysis decides how to handle them.
NOT_AVAILABLE = "NA"
UNKNOWN = "UNKNOWN"

# Sentinel values for an unknown age and an unknown model year.
UNKNOWN_AGE = 999
UNKNOWN_MODEL_YEAR = 9999

# Injury severities.
KILLED = "KILLED"
INCAPACITATING = "INCAPACITATING INJURY"
NON_INCAPACITATING = "NON-INCAPACITATING INJURY"
POSSIBLE_INJURY = "POSSIBLE INJURY"
NOT_INJURED = "NOT INJURED"
INJURIES = (KILLED, INCAPACITATING, NON_INCAPACITATING, POSSIBLE_INJURY)

# Genders.
MALE = "MALE"
FEMALE = "FEMALE"

# Restraint codes: full seat belt and no restraint.
BELTED = "BELTED"
NO_RESTRAINT = "NONE"

# Alcohol test results.
ALCOHOL_POSITIVE = "Positive"
ALCOHOL_NEGATIVE = "Negative"

# Valid driver license types, and the code for unlicensed drivers.
VALID_LICENSES = ("COMMERCIAL DRIVER LIC.", "OCCUPATIONAL", "DRIVER LICENSE")
UNLICENSED = "UNLICENSED"

# Body styles classified as two-wheelers and as cars.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
CAR_STYLES = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "POLICE CAR/TRUCK",
    "SPORT UTILITY VEHICLE",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    "VAN",
)

# Vehicle damage ratings above 4.
HEAVY_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Keywords matched case-insensitively in charges and property damage descriptions.
SPEEDING_KEYWORD = "SPEED"
NO_DAMAGE_KEYWORD = "NO DAMAGE"

# Placeholder that officers enter when a VIN is unreadable.
PLACEHOLDER_VIN = "99999999999999999"

# Change type of an amendment that deletes its unit.
DELETE = "DELETE"
