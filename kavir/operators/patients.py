"""Patient feature engineering: ages, body measures, treatment flags, list lengths, one-hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.profiling import long_values, number_before

# Stage at diagnosis as a number.
STAGE_NUMBERS = {"I": 1, "II": 2, "III": 3, "IV": 4}


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; impossible dates such as 1965-02-29 give null."""
    return F.try_to_date(text, "yyyy-MM-dd")


def age_at(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``; null if either is null or they are reversed."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    return F.when(born.isNotNull() & on.isNotNull() & (on >= born), age).cast("int")


def list_items(text: Column) -> Column:
    """Trimmed, non-empty items of a comma-separated list (null gives an empty list)."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def stage_number(stage: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, num in reversed(list(STAGE_NUMBERS.items())):
        expr = F.when(stage == name, F.lit(num)).otherwise(expr)
    return expr


def patient_features(patients: DataFrame) -> DataFrame:
    """Model features per patient: age, height, BMI, surgery delay, flags, counts, stage."""
    birth = parse_day(F.col("Birth_Date"))
    diag = parse_day(F.col("Diagnosis_Date"))
    surgery = parse_day(F.col("Surgery_Date"))
    height = number_before(F.col("Height"), "cm")
    return patients.select(
        "id",
        age_at(birth, diag).alias("age_at_diagnosis"),
        height.alias("height_cm"),
        F.bround(F.col("Weight") / F.pow(height / 100.0, 2), 2).alias("bmi"),
        F.datediff(surgery, diag).alias("surgery_delay_days"),
        F.col("Surgery_Date").isNotNull().alias("had_surgery"),
        F.col("Chemotherapy_Drugs").isNotNull().alias("had_chemo"),
        F.size(list_items(F.col("Symptoms"))).cast("int").alias("n_symptoms"),
        F.size(list_items(F.col("Chemotherapy_Drugs"))).cast("int").alias("n_drugs"),
        stage_number(F.col("Stage_at_Diagnosis")).alias("stage_num"),
    )


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str]]:
    """Distinct non-null ``(column, value)`` pairs, sorted; a bounded vocabulary for the driver."""
    long = long_values(df, {c: F.col(c) for c in cols}, "string").filter(F.col("value").isNotNull()).distinct()
    return sorted((r["column"], r["value"]) for r in long.collect())


def one_hot(df: DataFrame, key: str, vocabulary: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key and vocabulary entry: ``feature = column=value`` and a 0/1 ``value``.

    The vocabulary is a literal array, so this is a projection plus ``inline``: no join.
    Values never seen when fitting, and nulls, give 0 everywhere.
    """
    entries = [
        F.struct(F.lit(f"{c}={v}").alias("feature"), F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value"))
        for c, v in vocabulary
    ]
    return df.select(key, F.inline(F.array(*entries)))


def symptom_prevalence(patients: DataFrame, n: int = 15) -> DataFrame:
    """Share of survivors and non-survivors reporting each of the ``n`` commonest symptoms."""
    labelled = patients.filter(F.col("label").isNotNull())
    per = labelled.select("label", F.explode(F.array_distinct(list_items(F.col("Symptoms")))).alias("symptom"))
    counts = per.groupBy("symptom").agg(
        F.count(F.lit(1)).alias("_patients"),
        F.count_if(F.col("label") == 1).alias("_with_1"),
        F.count_if(F.col("label") == 0).alias("_with_0"),
    )
    top = counts.orderBy(F.col("_patients").desc(), F.col("symptom").asc()).limit(n)
    totals = labelled.agg(F.count_if(F.col("label") == 1).alias("_n1"), F.count_if(F.col("label") == 0).alias("_n0")).first()
    n1, n0 = totals["_n1"], totals["_n0"]
    rate1 = F.col("_with_1") / F.lit(n1) if n1 else F.lit(None).cast("double")
    rate0 = F.col("_with_0") / F.lit(n0) if n0 else F.lit(None).cast("double")
    return top.select("symptom", rate1.alias("rate_1"), rate0.alias("rate_0")).withColumn(
        "difference", F.col("rate_1") - F.col("rate_0")
    )


# Chemotherapy drugs reported as pivot columns, in report order ("none": no drug list).
PIVOT_DRUGS = ["Carboplatin", "Cisplatin", "Doxorubicin", "Fluorouracil", "Gemcitabine", "Paclitaxel", "none"]


def stage_drug_pivot(patients: DataFrame, drugs: Sequence[str] = PIVOT_DRUGS) -> DataFrame:
    """Mean survival label per stage (rows) and chemotherapy drug (columns)."""
    labelled = patients.filter(F.col("label").isNotNull())
    items = F.when(F.col("Chemotherapy_Drugs").isNull(), F.array(F.lit("none"))).otherwise(
        F.array_distinct(list_items(F.col("Chemotherapy_Drugs")))
    )
    per = labelled.select(F.col("Stage_at_Diagnosis").alias("stage"), "label", F.explode(items).alias("drug"))
    return per.groupBy("stage").pivot("drug", list(drugs)).agg(F.avg("label"))


def survival_trends(patients: DataFrame, years: int = 5) -> DataFrame:
    """Survival rate of labelled patients by birth year, diagnosis year and diagnosis month.

    ``rolling_rate`` is the plain mean of the rates of a birth year and those before it,
    ``years`` in all; null where fewer exist and for the diagnosis cohorts.
    """
    born, found = parse_day(F.col("Birth_Date")), parse_day(F.col("Diagnosis_Date"))
    cohorts = {"birth_year": F.year(born), "diagnosis_year": F.year(found), "diagnosis_month": F.month(found)}
    member = F.inline(F.array(*(F.struct(F.lit(c).alias("cohort"), p.alias("period")) for c, p in cohorts.items())))
    rates = patients.filter("label IS NOT NULL").select("label", member).filter("period IS NOT NULL")
    rates = rates.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("patients"), F.avg("label").alias("survival_rate"))
    last = Window.partitionBy("cohort").orderBy("period").rowsBetween(1 - years, 0)  # one row a period
    full = (F.col("cohort") == "birth_year") & (F.count(F.lit(1)).over(last) == years)
    return rates.withColumn("rolling_rate", F.when(full, F.avg("survival_rate").over(last)))
