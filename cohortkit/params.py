"""Parameters of a cohort study."""

from __future__ import annotations

from dataclasses import dataclass, replace

from cohortkit import presets


@dataclass(frozen=True)
class StudyParams:
    """What defines the cohort.

    age_rule: 'calendar' counts completed calendar years; 'days365' divides
    whole days by 365. person_rule: 'any' lets any beneficiary row qualify a
    patient; 'latest' uses only the row with the greatest FILE_YEAR.
    """

    study_year: int = presets.STUDY_YEAR
    code_prefix: str = presets.DIABETES_PREFIX
    drug_list: str = presets.DRUG_LIST
    window_months: int = presets.WINDOW_MONTHS
    min_age: int = presets.MIN_AGE
    age_rule: str = "calendar"
    person_rule: str = "any"
    all_carrier_slots: bool = False

    def __post_init__(self):
        if self.age_rule not in ("calendar", "days365"):
            raise ValueError(f"unknown age_rule {self.age_rule!r}")
        if self.person_rule not in ("any", "latest"):
            raise ValueError(f"unknown person_rule {self.person_rule!r}")

    def with_(self, **changes) -> "StudyParams":
        return replace(self, **changes)
