"""Clinical dictionaries: item codes, unit rules, code chapters and column lists.

The values here define which readings become which features, so they are data, not logic. The
default preset follows the published feature definitions; ``CORRECTED`` reads the two
temperature items by their documented units.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Vital-sign chart items and the measure each feeds (two temperature items share one measure).
VITAL_ITEMS: dict[int, str] = {
    220045: "heart_rate",
    220210: "respiratory_rate",
    220052: "map",
    223761: "temperature",
    223762: "temperature",
    220179: "sbp",
    220180: "dbp",
    220277: "spo2",
}

# Measure names in output column order.
VITAL_NAMES: list[str] = ["heart_rate", "respiratory_rate", "map", "temperature", "sbp", "dbp", "spo2"]

# Summary statistics per vital measure, in column order.
VITAL_STATS: list[str] = ["mean", "min", "max", "std", "count"]

# Height items in tie-break order, with the factor to centimetres: cm as is, inches times 2.54.
HEIGHT_ITEMS: list[tuple[int, float]] = [(226730, 1.0), (226707, 2.54)]

# Weight items in tie-break order, with the factor to kilograms: kg, kg, pounds times 0.453592.
WEIGHT_ITEMS: list[tuple[int, float]] = [(226512, 1.0), (224639, 1.0), (226531, 0.453592)]

# Open plausibility ranges for height (cm) and weight (kg); closed range for the body-mass index.
HEIGHT_RANGE = (50.0, 250.0)
WEIGHT_RANGE = (20.0, 300.0)
BMI_RANGE = (10.0, 70.0)

# Laboratory items and the feature name each feeds, in column order.
LAB_ITEMS: dict[int, str] = {
    51006: "bun",
    50863: "alkaline_phosphatase",
    50885: "bilirubin_total",
    50912: "creatinine",
    50931: "glucose_lab",
    51265: "platelets",
    51222: "hemoglobin",
    51301: "wbc",
    50824: "sodium",
    50971: "potassium",
    50809: "glucose_bg",
    50818: "lactate",
    51221: "hematocrit",
    50902: "chloride",
    50882: "bicarbonate",
    50868: "anion_gap",
}

# Summary statistics per lab, in column order.
LAB_STATS: list[str] = ["mean", "min", "max", "std", "count", "first", "last", "delta"]

# Simplified ICD-9 chapters: inclusive ranges of the code's leading integer.
ICD9_RANGES: list[tuple[int, int, str]] = [
    (1, 139, "infectious_parasitic"),
    (140, 239, "neoplasms"),
    (240, 279, "endocrine_metabolic"),
    (290, 319, "mental_disorders"),
    (320, 389, "nervous_sensory"),
    (390, 459, "circulatory"),
    (460, 519, "respiratory"),
    (520, 579, "digestive"),
    (580, 629, "genitourinary"),
    (680, 709, "skin_subcutaneous"),
    (710, 739, "musculoskeletal_connective"),
    (780, 799, "symptoms_signs_illdefined"),
    (800, 999, "injury_poisoning"),
]

# Simplified ICD-10 chapters by first letter; C and D count as neoplasms only before a digit 0-4.
ICD10_LETTERS: list[tuple[str, str]] = [
    ("A", "infectious_parasitic"),
    ("B", "infectious_parasitic"),
    ("E", "endocrine_metabolic"),
    ("F", "mental_disorders"),
    ("G", "nervous_sensory"),
    ("I", "circulatory"),
    ("J", "respiratory"),
    ("K", "digestive"),
    ("N", "genitourinary"),
    ("L", "skin_subcutaneous"),
    ("M", "musculoskeletal_connective"),
    ("R", "symptoms_signs_illdefined"),
    ("S", "injury_poisoning"),
    ("T", "injury_poisoning"),
]

# Every chapter a diagnosis can receive, in feature column order.
CHAPTERS: list[str] = [
    "infectious_parasitic",
    "neoplasms",
    "endocrine_metabolic",
    "mental_disorders",
    "nervous_sensory",
    "circulatory",
    "respiratory",
    "digestive",
    "genitourinary",
    "skin_subcutaneous",
    "musculoskeletal_connective",
    "symptoms_signs_illdefined",
    "injury_poisoning",
    "other_icd9",
    "other_icd10",
    "unknown",
    "unknown_version",
]

# Identifier, time and outcome columns that never become model features.
NOT_FEATURES: list[str] = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "intime",
    "outtime",
    "deathtime",
    "los",
    "los_hours",
    "hospital_expire_flag",
    "first_careunit",
    "last_careunit",
    "anchor_year",
    "admittime_year",
    "admittime",
]


@dataclass(frozen=True)
class VitalPreset:
    """Which chart items feed which vital measure, and which are read in degrees Fahrenheit."""

    items: dict[int, str] = field(default_factory=lambda: dict(VITAL_ITEMS))
    fahrenheit_items: tuple[int, ...] = (223762,)
    names: tuple[str, ...] = tuple(VITAL_NAMES)


# The published reading of the temperature items (223762 converted from Fahrenheit).
PUBLISHED = VitalPreset()

# Temperature items read by their documented units: 223761 is Fahrenheit, 223762 Celsius.
CORRECTED = VitalPreset(fahrenheit_items=(223761,))


def vital_columns(names: list[str] | tuple[str, ...] = tuple(VITAL_NAMES)) -> list[str]:
    """The 35 vital feature columns ``{measure}_{stat}`` in order."""
    return [f"{n}_{s}" for n in names for s in VITAL_STATS]


def lab_columns() -> list[str]:
    """The 128 lab feature columns ``{lab}_{stat}`` in order."""
    return [f"{n}_{s}" for n in LAB_ITEMS.values() for s in LAB_STATS]


def diagnosis_columns() -> list[str]:
    """Diagnosis-history feature columns: the total, one count per chapter and the has-any flag."""
    return (
        ["prev_dx_count_total"]
        + [f"prev_dx_{c}_count" for c in CHAPTERS]
        + ["has_previous_admission_with_dx"]
    )


def design_features() -> list[str]:
    """Every design-table feature in column order (demographics, BMI, vitals, labs, history)."""
    return ["gender_numeric", "age", "bmi"] + vital_columns() + lab_columns() + diagnosis_columns()
