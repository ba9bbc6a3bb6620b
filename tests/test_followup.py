"""Supply coverage and deaths in the follow-up window, with results worked out by hand."""

from datetime import date

from cohortkit.operators import followup

# Made-up patients for the tests; the window of 2009-01-31 runs from 2009-02-01 to 2010-01-30.
EXPOSED = [("A", date(2009, 1, 31)), ("B", date(2009, 1, 31)), ("C", date(2009, 1, 31))]


def exposed(spark):
    return spark.createDataFrame(EXPOSED, "patient_id string, index_date date")


def test_supply_coverage(spark):
    fills = [
        ("A", "20090125", "X", 10),  # from before the window: 1 to 3 February
        ("A", "20090301", "X", 30),
        ("A", "20090301", "X", 30),  # sent again
        ("A", "20090305", "X", 5),  # inside the one before
        ("A", "20090321", "X", 20),  # ten days overlap: adds 31 March to 9 April
        ("A", "20100129", "X", 90),  # two days are left
        ("A", "20090601", "Y", 30),  # not a listed drug
        ("B", "20090601", "X", 0),
        ("B", "20090601", "X", None),
        ("B", "2009", "X", 30),
    ]
    drugs = spark.createDataFrame(fills, "DESYNPUF_ID string, SRVC_DT string, PROD_SRVC_ID string, DAYS_SUPLY_NUM int")
    codes = spark.createDataFrame([("X",)], "code string")
    got = {r.patient_id: (r.covered_days, r.coverage) for r in followup.supply_coverage(exposed(spark), drugs, codes, 12).collect()}
    assert got == {"A": (3 + 30 + 10 + 2, 45 / 364), "B": (0, 0.0), "C": (0, 0.0)}


def test_deaths_in_window(spark):
    rows = [("A", "20090601"), ("A", "20090503"), ("A", None), ("B", "20100131"), ("C", "20090131"), ("D", "20090601"), ("B", "2009")]
    persons = spark.createDataFrame(rows, "DESYNPUF_ID string, BENE_DEATH_DT string")
    got = [tuple(r) for r in followup.deaths_in_window(exposed(spark), persons, 12).collect()]
    assert got == [("A", date(2009, 1, 31), date(2010, 1, 31), date(2009, 5, 3), 92)]
