"""Domain constants and default settings for the study."""

FIRST_YEAR = 1992
LAST_YEAR = 2018
# Last year included in averages and models, because the final year's reports are incomplete.
LAST_FULL_YEAR = 2017

# Years whose report files have the suppression flag and units columns swapped.
SWAPPED_YEARS = (1995, 1998, 1999, 2000, 2002, 2007, 2008, 2010)

# State code for reports that are not attributed to a state.
PLACEHOLDER_STATE = "XX"

OPIOID = "opioid"
NONOPIOID = "nonopioid"
DRUG_CLASSES = (OPIOID, NONOPIOID)
CLASS_GROUP_KEYS = ("drug_class",)

NATIONAL = "national"
STATE = "state"
GRAIN_KEYS = {NATIONAL: ("ndc",), STATE: ("ndc", "state")}

REPORT_KEY = ("utilization_type", "state", "ndc", "year", "quarter")

TOP_K = 10
NEGATIVE_CORR_THRESHOLD = -0.89

# Unit totals this close to zero are floating-point noise and are never used as a denominator.
EPSILON = 1e-6
# Units are reported to three decimal places. Totals are ranked at that precision so that
# summation order cannot affect tie-breaking.
UNIT_DECIMALS = 3
