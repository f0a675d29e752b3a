"""Code tables and labels used by the cleansing and segmentation rules."""

from __future__ import annotations

# Placeholder written for any categorical value that is missing or unknown.
NOT_AVAILABLE = "n/a"

# CRM gender codes (upper-cased, trimmed) and their labels.
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender values (upper-cased, trimmed): single letters or whole words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM marital status codes and their labels.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM product line codes and their labels.
PRODUCT_LINE = {"R": "Road", "M": "Mountain", "S": "Other Sales", "T": "Touring"}

# Country codes (upper-cased, trimmed) and the country names they stand for.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix some ERP demographics ids carry before the CRM customer number.
ERP_ID_PREFIX = "NAS"

# Customer segments: lifespan of at least 12 months splits VIP from Regular at this spend.
SEGMENT_MIN_LIFESPAN = 12
SEGMENT_VIP_SPEND = 5000
VIP_CUSTOMER = "VIP Customer"
REGULAR_CUSTOMER = "Regular Customer"
NEW_CUSTOMER = "New Customer"

# Product segments on total sales: above HIGH is high, at most LOW is low.
PRODUCT_HIGH_SALES = 50000
PRODUCT_LOW_SALES = 10000
HIGH_PERFORMER = "High Performer"
MID_RANGE = "Mid-Range"
LOW_PERFORMER = "Low Performer"

# Age bands of the customer report: (exclusive upper age, label); older is the last label.
AGE_BANDS = [(20, "Under 20"), (30, "20 - 29"), (40, "30 - 39"), (50, "40 - 49")]
OLDEST_AGE_BAND = "50 and above"

# Product cost bands: (inclusive upper cost, label) checked in order; the first is exclusive.
COST_BELOW_100 = "Below 100"
COST_BANDS = [(500, "100-500"), (1000, "500-1000")]
COST_ABOVE_1000 = "Above 1000"

# Year-over-year and versus-average labels.
ABOVE_AVERAGE, BELOW_AVERAGE, AVERAGE = "Above Average", "Below Average", "Average"
INCREASING, DECREASING, NO_CHANGE = "Increasing", "Decreasing", "No Change"

# Plausible birth dates start here; later than the reporting date is implausible too.
EARLIEST_BIRTHDATE = "1924-01-01"
