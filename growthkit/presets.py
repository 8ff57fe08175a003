"""Survey coding rules and model constants, kept as data apart from the operators.

Every value here must stay exactly as written: the survey's code books and the
scoring contract depend on them.
"""

from __future__ import annotations

# Model input fields, in the order the model was trained on.
FEATURES: tuple[str, ...] = (
    "child_gender",
    "mother_education_level",
    "mother_employment_status",
    "mother_height_cm",
    "improved_water",
    "improved_sanitation",
    "home_ownership",
    "has_electricity",
    "has_refrigerator",
    "has_tv",
    "mother_age_at_birth",
    "is_teenage_mother",
    "is_high_risk_mother_age",
    "has_delivery_insurance",
    "anc_clinic_midwife",
    "anc_hospital",
    "anc_traditional_other",
    "anc_unknown",
)

# The only two features that may carry a fraction; all others are whole numbers.
FRACTIONAL_FEATURES: frozenset[str] = frozenset({"mother_height_cm", "mother_age_at_birth"})

# Features stored as doubles in the feature table; the rest are integers.
DOUBLE_FEATURES: frozenset[str] = FRACTIONAL_FEATURES

LABEL = "is_stunted"

# Household amenity recodes: flag -> (module, raw column, codes giving 1,
# codes giving 0, codes giving null). A zero-set of None means "every other
# code is 0"; otherwise codes in neither set give null. Null input gives null.
AMENITY_RULES: dict[str, tuple[str, str, tuple[int, ...], tuple[int, ...] | None, tuple[int, ...]]] = {
    "improved_water": ("b2_kr", "kr13", (1, 2, 3, 4, 5, 10), None, (95, 99)),
    "improved_sanitation": ("b2_kr", "kr20", (1,), None, (95, 99)),
    "home_ownership": ("b2_kr", "kr03", (1,), None, (98, 99)),
    "has_electricity": ("b2_kr", "kr11", (1,), (3,), ()),
    "has_refrigerator": ("b2_kr", "kr23", (1,), (3, 6), ()),
    "has_tv": ("b2_kr", "kr24a", (1,), (3,), ()),
    "quality_floor": ("bk_krk", "krk08", (1, 2, 3), (4, 5, 6), ()),
    "quality_wall": ("bk_krk", "krk09", (1,), (2, 3), ()),
    "quality_roof": ("bk_krk", "krk10", (1, 3, 4, 5), (2, 6), ()),
}

# Six household flags that enter the model (the three dwelling-quality flags do not).
HOUSEHOLD_MODEL_FLAGS: tuple[str, ...] = (
    "improved_water",
    "improved_sanitation",
    "home_ownership",
    "has_electricity",
    "has_refrigerator",
    "has_tv",
)

# Asset and dwelling flags described by the household feature inventory.
HOUSEHOLD_INVENTORY_FLAGS: tuple[tuple[str, str], ...] = (
    ("home_ownership", "b2_kr"),
    ("has_electricity", "b2_kr"),
    ("has_refrigerator", "b2_kr"),
    ("has_tv", "b2_kr"),
    ("quality_floor", "bk_krk"),
    ("quality_wall", "bk_krk"),
    ("quality_roof", "bk_krk"),
)

# Labelled answers that mean "no answer", matched on the whole text.
MISSING_LABELS: tuple[str, ...] = ("98:Don't know", "99:Missing", "9:Missing", "98:DK")
# Any text containing this, in any case, also means "no answer".
DONT_KNOW_FRAGMENT = "don't know"
# Any text starting with this is a missing-value code.
MISSING_PREFIX = "99:"

# Child sex labels for the model feature: boys 1, girls 0.
GENDER_CODES: dict[str, int] = {"1:Male": 1, "3:Female": 0}

# Mother's schooling: survey school code -> education level 0-5.
EDUCATION_LEVELS: dict[int, tuple[int, ...]] = {
    0: (1,),
    1: (2, 11, 12, 15, 72, 95),
    2: (3, 4, 14, 17, 73),
    3: (5, 6, 74),
    4: (13, 60),
    5: (61, 62, 63),
}

# Main-activity code that counts as working.
WORKING_CODES: tuple[int, ...] = (1,)

# Antenatal care place code -> care group; every other code (or none) is "unknown".
CARE_GROUPS: dict[str, tuple[int, ...]] = {
    "hospital": (1, 2, 3),
    "clinic_midwife": (4, 5, 6, 7),
    "traditional_other": (8, 95),
}
CARE_GROUP_DEFAULT = "unknown"
# One-hot columns of the care group, in model order.
CARE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("anc_clinic_midwife", "clinic_midwife"),
    ("anc_hospital", "hospital"),
    ("anc_traditional_other", "traditional_other"),
    ("anc_unknown", "unknown"),
)

# Rows missing any of these are not usable for modelling.
CRITICAL_FEATURES: tuple[str, ...] = (
    "mother_age_at_birth",
    "mother_education_level",
    "mother_height_cm",
    "child_gender",
    *HOUSEHOLD_MODEL_FLAGS,
)

# Inputs the feature step needs from the labelled cohort.
REQUIRED_COHORT_INPUTS: tuple[str, ...] = (
    "mother_age",
    "age_in_months",
    "mother_education_level",
    "mother_employment_status",
)

# Identifier and target-defining columns that must never reach the model.
LEAKAGE_COLUMNS: tuple[str, ...] = (
    "household_id",
    "child_id",
    "child_unique_id",
    "mother_pid14",
    "mother_pidlink",
    "haz_score",
    "height_cm",
    "age_in_months",
)

# Growth-standard and target constants.
POSTURE_ADJUST_CM = 0.7
POSTURE_CUTOVER_MONTHS = 24
STANDING_MARK = "Standing"
LYING_MARK = "Lying"
MONTH_CEILING = 98
YEAR_CEILING = 9000
LOW_HAZ_CUTOFF = -2.0
PLAUSIBLE_Z = (-6.0, 6.0)
ADULT_HEIGHT_RANGE = (100.0, 250.0)
COHORT_AGE_RANGE = (0.0, 4.0)
MOTHER_AGE_RANGE = (0.0, 60.0)
TEENAGE_BELOW = 20.0
HIGH_RISK_BELOW = 18.0
HIGH_RISK_ABOVE = 35.0

# Model families in listing order; the first wins a tie.
MODEL_ORDER: tuple[str, ...] = ("logistic_regression", "random_forest", "boosted_trees")

# Decision-threshold grids.
SWEEP_THRESHOLDS: tuple[str, ...] = tuple(f"{t / 100:.2f}" for t in range(20, 81, 5))
SAVED_THRESHOLD_GRID: tuple[str, ...] = ("0.30", "0.35", "0.40", "0.45", "0.50")
SCREENING_WEIGHTS = (0.6, 0.4)

# Scoring response wording.
RISK_LABELS = {1: "high_risk", 0: "low_risk"}
FACTOR_MESSAGE_JOIN = " berkontribusi terhadap "
EXPLANATION_METHOD = "SHAP"

# Keywords of the water and sanitation variable search (English and Indonesian).
WATER_SANITATION_KEYWORDS: tuple[str, ...] = ("water", "air", "toilet", "jamban", "sanitation", "wc", "feces")

# Cohort columns by which children who were lost on the way are compared with those kept.
ATTRITION_COLUMNS: tuple[str, ...] = (
    "child_age", "mother_age", "mother_height_cm", "improved_water", "improved_sanitation", "home_ownership",
    "has_electricity", "has_refrigerator", "has_tv", "quality_floor", "quality_wall", "quality_roof",
)
