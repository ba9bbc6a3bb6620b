"""How likely each patient was to be exposed, given age, sex and earlier diagnoses."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.comparison import latest_sex
from cohortkit.session import written

# Features that every patient can have besides diagnoses; categories have three characters at most.
CONSTANT, SEX_2 = "constant", "sex 2"


def exposure_propensity(flags: DataFrame, persons: DataFrame, first_diagnoses: DataFrame) -> DataFrame:
    """patient_id, exposed and propensity of every patient whose index date and age are known.

    flags is the patient table of the funnel; first_diagnoses has patient_id,
    category and first_day, the first day a patient was given a diagnosis of the
    category. Propensity comes from a logistic regression on a constant, age in
    tens of years, sex and every category from before the index date. Its weights
    maximise the log-likelihood less half the sum of their squares, so they are
    unique however rare a category is. Spark fits them over all patients.
    """
    patients = flags.where("patient_id IS NOT NULL AND index_date IS NOT NULL AND age_years IS NOT NULL")
    patients = patients.select("patient_id", "index_date", "exposed", (F.col("age_years") / 10).alias("age")).join(latest_sex(persons), "patient_id", "left")
    earlier = patients.select("patient_id", "index_date").join(first_diagnoses, "patient_id").where("first_day < index_date")
    earlier = earlier.groupBy("patient_id").agg(F.collect_set("category").alias("categories"))
    always = F.array_compact(F.array(F.lit(CONSTANT), F.when(F.col("sex_code") == "2", SEX_2)))
    rows = patients.join(earlier, "patient_id", "left").select(
        "patient_id", "exposed", F.col("exposed").cast("double").alias("label"), "age", F.concat(always, F.coalesce("categories", F.array().cast("array<string>"))).alias("terms")
    )
    rows = written(rows, "propensity")
    count = rows.count()
    if not count:
        return rows.select("patient_id", "exposed", F.lit(0.0).alias("propensity"))
    terms = CountVectorizer(inputCol="terms", outputCol="has", binary=True, minDF=1, vocabSize=2**31 - 1).fit(rows)
    features = VectorAssembler(inputCols=["has", "age"], outputCol="features").transform(terms.transform(rows)).select("patient_id", "exposed", "label", "features")
    # Spark gives columns that never vary no weight. Turning the signs of features and
    # outcome leaves a patient's likelihood as it is, so each patient comes both ways.
    turned = ElementwiseProduct(scalingVec=Vectors.dense([-1.0] * (len(terms.vocabulary) + 1)), inputCol="features", outputCol="turned").transform(features)
    both = features.select("features", "label").union(turned.select("turned", 1 - F.col("label")))
    # Spark takes the mean over patients, so the penalty is divided by their number.
    model = LogisticRegression(regParam=1 / count, elasticNetParam=0.0, fitIntercept=False, standardization=False, maxIter=1000, tol=1e-12).fit(both)
    return model.transform(features).select("patient_id", "exposed", vector_to_array("probability")[1].alias("propensity"))
