"""Code values in the donor database. Scores and reports use exact, case-sensitive matching."""

CONSTITUENT_ID = "constituent_id"

# The pooled record that anonymous gifts are credited to.
ANONYMOUS_DONOR_ID = "C000000100"

# Constituent and degree types.
ALUMNI_TYPES = ("Alumni UG", "Alumni Grad")
CONSTITUENT_TYPES = (*ALUMNI_TYPES, "Friend", "Parent", "Past Parent")
DEGREE_TYPES = ("UG", "GRAD", "CERT")

# Levels and types of gifts to the institution.
GIFT_LEVELS = ANNUAL, LEADERSHIP, MAJOR = ("Annual", "Leadership", "Major")
GIFT_TYPES = OUTRIGHT, PLEDGE, BEQUEST = ("Outright", "Pledge", "Bequest")

# Engagement types.
PERSONAL_VISIT = "Personal Visit"
DECLINED = "Declined Opp"
ENGAGEMENT_TYPES = (PERSONAL_VISIT, "Event", "Volunteer", "Board", DECLINED)

# External organization categories.
HIGHER_ED = "Higher Ed"
ORG_CATEGORIES = (HIGHER_ED, "Non-Profit", "Religious", "Other")

# Gift officer assignment statuses and stages, and prospect grades from best to worst.
STATUSES = ACTIVE, INACTIVE, PROSPECT = ("Active", "Inactive", "Prospect")
STAGES = ("Identification", "Cultivation", "Solicitation", "Stewardship")
GRADES = ("A", "B", "C", "D")
