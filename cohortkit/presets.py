"""Study constants and the diagnosis column ("slot") lists of each claim table."""

from __future__ import annotations

# The default study: diabetes (ICD-9 codes starting 250) diagnosed in 2009,
# lovastatin filled within 12 months after the index date, aged 65 or more.
STUDY_YEAR = 2009
DIABETES_PREFIX = "250"
DRUG_LIST = "lovastatin"
WINDOW_MONTHS = 12
MIN_AGE = 65

# The last day that the claims cover.
DATA_END = "2010-12-31"

# Inpatient and outpatient claims: the admitting diagnosis, then ten slots.
HOSPITAL_SLOTS = ("ADMTNG_ICD9_DGNS_CD",) + tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 11))

# Carrier claims: eight claim-level slots, then thirteen line-level slots.
CARRIER_CLAIM_SLOTS = tuple(f"ICD9_DGNS_CD_{i}" for i in range(1, 9))
CARRIER_LINE_SLOTS = tuple(f"LINE_ICD9_DGNS_CD_{i}" for i in range(1, 14))
CARRIER_SLOTS_ALL = CARRIER_CLAIM_SLOTS + CARRIER_LINE_SLOTS

# The study's carrier list leaves LINE_ICD9_DGNS_CD_12 unread; the funnel keeps
# that rule by default so its counts stay comparable with the original study.
UNREAD_CARRIER_SLOT = "LINE_ICD9_DGNS_CD_12"
CARRIER_SLOTS_STUDY = tuple(s for s in CARRIER_SLOTS_ALL if s != UNREAD_CARRIER_SLOT)

SOURCES = ("inpatient", "outpatient", "carrier")
