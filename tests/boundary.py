"""A 16-patient boundary case built by hand, with results derived by hand.

Made-up patients and codes for tests: the drug list is '00000000011' and
'00000000022'; claims list one filled slot per line, lines of one claim form
one wide row with its other slots empty.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession

from cohortkit.sources.tables import SCHEMAS, ClaimInputs

CLAIM_LINES = """\
1,inpatient,P01,20090315,ICD9_DGNS_CD_1,25000
2,outpatient,P02,20090101,ADMTNG_ICD9_DGNS_CD,25001
3,carrier,P03,20091231,LINE_ICD9_DGNS_CD_13,2500
4,carrier,P04,20090610,ICD9_DGNS_CD_8,250
5,inpatient,P05,20090610,ICD9_DGNS_CD_10,25002
6,outpatient,P06,20090610,ICD9_DGNS_CD_2,25000
7,outpatient,P07,20090610,ICD9_DGNS_CD_2,25000
8,outpatient,P08,20090610,ICD9_DGNS_CD_2,25000
9,carrier,P09,20090401,LINE_ICD9_DGNS_CD_12,25000
10,inpatient,P10,20081231,ICD9_DGNS_CD_1,25000
11,inpatient,P10,20100101,ICD9_DGNS_CD_1,25000
12,outpatient,P11,20090505,ICD9_DGNS_CD_1,V250
12,outpatient,P11,20090505,ICD9_DGNS_CD_2,4250
13,inpatient,P12,20080501,ICD9_DGNS_CD_1,25000
14,carrier,P12,20090201,ICD9_DGNS_CD_1,25000
14,carrier,P12,20090201,LINE_ICD9_DGNS_CD_11,25000
15,outpatient,P12,20090901,ICD9_DGNS_CD_1,25000
16,inpatient,P13,20090315,ICD9_DGNS_CD_1,25000
17,inpatient,P14,20090315,ICD9_DGNS_CD_1,25000
18,inpatient,P15,20090315,ICD9_DGNS_CD_1,25000"""

FILL_LINES = """\
P01,20090601,00000000011
P03,20091230,00000000011
P03,20091231,00000000011
P04,20100610,00000000011
P05,20090611,00000000011
P05,20100609,00000000022
P06,20090701,00000000011
P07,20090701,00000000011
P08,20100609,00000000011
P09,20090701,00000000011
P12,20100301,00000000011
P13,20090601,11
P13,20090601,00000000099
P14,20090601,00000000011
P15,20090601,00000000011
P16,20090601,00000000011"""

PERSON_LINES = """\
P01,19300101
P02,19300101
P03,19300101
P04,19300101
P05,19440610
P06,19440611
P07,19440626
P08,19440627
P09,19300101
P10,19300101
P11,19300101
P12,19300101
P13,19300101
P15,19300101
P15,19600101
P16,19300101"""

TABLE_OF = {"inpatient": "inpatient_claims", "outpatient": "outpatient_claims", "carrier": "carrier_claims"}


def rows_for(schema, records):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in records]


def _value(text: str):
    """'-' in a line stands for a null field."""
    return None if text == "-" else text


def claims_tables(spark: SparkSession, lines: str = CLAIM_LINES):
    wide: dict[str, dict[str, dict]] = {t: defaultdict(dict) for t in TABLE_OF}
    for line in lines.splitlines():
        claim, source, pid, day, slot, code = line.split(",")
        row = wide[source][claim]
        row.update({"CLM_ID": int(claim), "SEGMENT": 1, "DESYNPUF_ID": _value(pid), "CLM_FROM_DT": _value(day)})
        if slot != "-":
            row[slot] = _value(code)
    return {
        s: spark.createDataFrame(rows_for(SCHEMAS[t], wide[s].values()), SCHEMAS[t]) for s, t in TABLE_OF.items()
    }


def make_inputs(
    spark: SparkSession,
    claim_lines: str,
    fill_lines: str,
    person_lines: str,
    codes=("00000000011", "00000000022"),
    latest: dict[int, int] | None = None,
) -> ClaimInputs:
    """Inputs from text lines; latest maps a person line index to a later FILE_YEAR."""
    claims = claims_tables(spark, claim_lines)
    fills = [
        {"DESYNPUF_ID": _value(p), "PDE_ID": i, "SRVC_DT": _value(d), "PROD_SRVC_ID": _value(c)}
        for i, (p, d, c) in enumerate(line.split(",") for line in fill_lines.splitlines())
    ]
    persons = []
    for i, line in enumerate(person_lines.splitlines()):
        p, b = line.split(",")
        persons.append({"DESYNPUF_ID": _value(p), "BENE_BIRTH_DT": _value(b), "FILE_YEAR": (latest or {}).get(i, 2009)})
    ndc = [{"list_name": "lovastatin", "code": c, "line_no": i + 1} for i, c in enumerate(codes)]
    return ClaimInputs(
        inpatient=claims["inpatient"],
        outpatient=claims["outpatient"],
        carrier=claims["carrier"],
        drugs=spark.createDataFrame(rows_for(SCHEMAS["drug_events"], fills), SCHEMAS["drug_events"]),
        persons=spark.createDataFrame(rows_for(SCHEMAS["beneficiary_summary"], persons), SCHEMAS["beneficiary_summary"]),
        ndc=spark.createDataFrame(rows_for(SCHEMAS["ndc_lists"], ndc), SCHEMAS["ndc_lists"]),
    )


def boundary_inputs(spark: SparkSession) -> ClaimInputs:
    # P15's second row (line 14) is its latest one, so it decides under the latest-row rule.
    return make_inputs(spark, CLAIM_LINES, FILL_LINES, PERSON_LINES, latest={14: 2010})
