"""Patient cohort analytics on healthcare claims, built on Spark DataFrames.

The library finds patients by diagnosis code across wide claim tables, gives
each an index date, keeps those who filled a listed drug inside a follow-up
window, restricts them by age on the index date and reports how many remain
after each step. Every operator takes and returns DataFrames; nothing is
collected to the Spark driver and nothing runs until the caller asks for a result.
"""

from cohortkit.params import StudyParams

__all__ = ["StudyParams"]
