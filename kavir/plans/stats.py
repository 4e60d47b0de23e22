"""Profiling and inference jobs over the patient, poll and order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import inference, profiling
from kavir.operators import patients as patient_ops
from kavir.operators.ordering import backfill
from kavir.sources import read_table

# The categorical columns of the patient table.
PATIENT_CATEGORIES = [
    "Stage_at_Diagnosis",
    "Urban_Rural",
    "Occupation",
    "Insurance_Type",
    "Family_History",
    "Cancer_Type",
    "Immunotherapy",
    "Targeted_Therapy",
    "Recurrence_Status",
    "Smoking_History",
    "Alcohol_Use",
]


def patients(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients")


def height_cm() -> F.Column:
    return profiling.number_before(F.col("Height"), "cm")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, nulls, moments, extremes and exact quartiles of the numeric patient columns."""
    cols = {c: F.col(c) for c in ["Weight", "Tumor_Size", "Radiation_Sessions", "label"]}
    cols["height"] = height_cm()
    return profiling.column_profile(patients(spark, base), cols)


HEIGHT_SQL = "TRY_CAST(regexp_extract(\"Height\", '^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*cm\\s*$', 1) AS DOUBLE)"

COLUMN_PROFILE_SQL = f"""
WITH v AS (
  SELECT 'Weight' AS "column", CAST("Weight" AS DOUBLE) AS value FROM patients
  UNION ALL SELECT 'Tumor_Size', CAST("Tumor_Size" AS DOUBLE) FROM patients
  UNION ALL SELECT 'Radiation_Sessions', CAST("Radiation_Sessions" AS DOUBLE) FROM patients
  UNION ALL SELECT 'label', CAST(label AS DOUBLE) FROM patients
  UNION ALL SELECT 'height', {HEIGHT_SQL} FROM patients)
SELECT "column", count(*) AS rows, count(*) - count(value) AS nulls, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS sd, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM v GROUP BY "column"
"""


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of every value of the eleven categorical patient columns."""
    return profiling.value_counts(patients(spark, base), PATIENT_CATEGORIES)


VALUE_COUNTS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS value FROM patients" for c in PATIENT_CATEGORIES)
    + """)
SELECT "column", value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY "column") AS share
FROM v GROUP BY "column", value
"""
)

CORRELATION_COLUMNS = ["Weight", "Tumor_Size", "Radiation_Sessions", "label"]


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of the numeric patient columns over pairwise-complete rows."""
    return profiling.correlation_matrix(patients(spark, base), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = (
    "WITH p AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CAST(\"{a}\" AS DOUBLE) AS a, CAST(\"{b}\" AS DOUBLE) AS b FROM patients"
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    )
    + """), c AS (SELECT * FROM p WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT x, y, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE corr(a, b) END END AS r
FROM c GROUP BY x, y
"""
)


def histogram(spark: SparkSession, base: str) -> DataFrame:
    """30 equal-width bins of tumour size per survival label."""
    return profiling.histogram(patients(spark, base), "Tumor_Size", 30, "label")


HISTOGRAM_SQL = """
WITH b AS (SELECT min("Tumor_Size") AS lo, max("Tumor_Size") AS hi FROM patients),
v AS (SELECT label AS "group", least(CAST(floor(("Tumor_Size" - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, lo, hi
      FROM patients, b WHERE "Tumor_Size" IS NOT NULL)
SELECT "group", bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_start, lo + bin * (hi - lo) / 30 AS bin_end, count(*) AS count
FROM v GROUP BY "group", bin, lo, hi
"""


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of tumour size per cancer type."""
    return profiling.box_stats(patients(spark, base), "Tumor_Size", "Cancer_Type")


BOX_STATS_SQL = """
WITH v AS (SELECT "Cancer_Type" AS g, "Tumor_Size" AS x FROM patients WHERE "Tumor_Size" IS NOT NULL),
q AS (SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS "group", q1, median, q3,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_low,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON v.g IS NOT DISTINCT FROM q.g GROUP BY q.g, q1, median, q3
"""

SKEW_COLUMNS = ["Weight", "Tumor_Size", "Radiation_Sessions"]


def skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median and population skewness of the numeric patient columns."""
    return profiling.skew_report(patients(spark, base), SKEW_COLUMNS)


SKEW_REPORT_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS DOUBLE) AS x FROM patients" for c in SKEW_COLUMNS)
    + """), m AS (SELECT "column", avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM v WHERE x IS NOT NULL GROUP BY "column"),
s AS (SELECT v."column", mean, median,
             avg(power(x - mean, 3)) / power(avg(power(x - mean, 2)), 1.5) AS skewness
      FROM v JOIN m USING ("column") WHERE x IS NOT NULL GROUP BY v."column", mean, median)
SELECT "column", mean, median, skewness,
       CASE WHEN abs(skewness) > 1 THEN 'high' WHEN abs(skewness) > 0.5 THEN 'moderate' ELSE 'low' END AS level
FROM s
"""
)


def prune_columns(spark: SparkSession, base: str) -> DataFrame:
    """Which patient columns to keep: constant and high-cardinality text columns are dropped."""
    return profiling.prune_columns(patients(spark, base), ["id"], 20)


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Patient weight, tumour size and height with nulls replaced by the column median."""
    return profiling.median_impute(
        patients(spark, base), "id", {"Weight": F.col("Weight"), "Tumor_Size": F.col("Tumor_Size"), "height": height_cm()}
    )


MEDIAN_IMPUTE_SQL = f"""
WITH m AS (SELECT quantile_cont("Weight", 0.5) AS w, quantile_cont("Tumor_Size", 0.5) AS t,
                  quantile_cont({HEIGHT_SQL}, 0.5) AS h FROM patients)
SELECT id, coalesce(CAST("Weight" AS DOUBLE), w) AS "Weight", coalesce(CAST("Tumor_Size" AS DOUBLE), t) AS "Tumor_Size",
       coalesce({HEIGHT_SQL}, h) AS height
FROM patients, m
"""


def density_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of tumour size on 50 grid points."""
    return profiling.density_estimate(patients(spark, base), "Tumor_Size", 50)


DENSITY_ESTIMATE_SQL = """
WITH s AS (SELECT count("Tumor_Size") AS n, stddev_samp("Tumor_Size") AS sd, min("Tumor_Size") AS lo, max("Tumor_Size") AS hi
           FROM patients),
g AS (SELECT i AS "index", lo + i * (hi - lo) / 49 AS x, sd * power(n, -0.2) AS h, n FROM s, range(50) t(i))
SELECT CAST("index" AS INTEGER) AS "index", x,
       sum(exp(-power((x - p."Tumor_Size") / h, 2) / 2)) / (h * sqrt(2 * pi())) / n AS density
FROM g, patients p WHERE p."Tumor_Size" IS NOT NULL GROUP BY "index", x, h, n
"""


def qq_points(spark: SparkSession, base: str) -> DataFrame:
    """Normal Q-Q points of patient weight at the 99 percentiles."""
    return profiling.qq_points(patients(spark, base), "Weight", 99)


def trim_upper_quantile(spark: SparkSession, base: str) -> DataFrame:
    """Orders priced strictly below the 99th percentile of order price."""
    orders = read_table(spark, base, "orders").select("o_orderkey", "o_totalprice")
    return profiling.trim_upper_quantile(orders, "o_totalprice", 0.99)


TRIM_UPPER_QUANTILE_SQL = """
SELECT o_orderkey, o_totalprice FROM orders
WHERE o_totalprice < (SELECT quantile_cont(o_totalprice, 0.99) FROM orders)
"""


def two_sample_t_test(spark: SparkSession, base: str) -> DataFrame:
    """Pooled t test of tumour size between immunotherapy Yes and No."""
    return inference.two_sample_t_test(patients(spark, base), "Tumor_Size", "Immunotherapy", "Yes", "No")


def mean_confidence_interval(spark: SparkSession, base: str) -> DataFrame:
    """95% Student-t interval of mean weight per cancer type."""
    return inference.mean_confidence_interval(patients(spark, base), "Weight", "Cancer_Type", 0.95)


def proportion_interval(spark: SparkSession, base: str) -> DataFrame:
    """Wald interval of the survival share per stage at diagnosis."""
    return inference.proportion_interval(patients(spark, base), "label", "Stage_at_Diagnosis", 1.96)


PROPORTION_INTERVAL_SQL = """
WITH g AS (SELECT "Stage_at_Diagnosis" AS "group", count(*) AS n, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS p
           FROM patients WHERE label IS NOT NULL GROUP BY 1)
SELECT "group", n, p, p - 1.96 * sqrt(p * (1 - p) / n) AS lower, p + 1.96 * sqrt(p * (1 - p) / n) AS upper FROM g
"""


def polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "polls")


def poll_confidence_interval(spark: SparkSession, base: str) -> DataFrame:
    """Average share of each candidate with the respondent-based interval."""
    return inference.poll_confidence_interval(polls(spark, base))


USABLE_POLLS_SQL = """u AS (SELECT * FROM polls WHERE affiliation IS NULL AND number_of_observations IS NOT NULL
                    AND share_a IS NOT NULL AND share_b IS NOT NULL)"""

POLL_CONFIDENCE_INTERVAL_SQL = f"""
WITH {USABLE_POLLS_SQL},
c AS (SELECT 'a' AS candidate, count(*) AS polls, sum(number_of_observations) AS respondents,
             avg(share_a / 100) AS mean_share, stddev_samp(share_a / 100) AS sd FROM u
      UNION ALL
      SELECT 'b', count(*), sum(number_of_observations), avg(share_b / 100), stddev_samp(share_b / 100) FROM u)
SELECT *, mean_share - 1.96 * sd / sqrt(respondents) AS lower, mean_share + 1.96 * sd / sqrt(respondents) AS upper FROM c
"""


def poll_spread_test(spark: SparkSession, base: str) -> DataFrame:
    """Z test of candidate A's spread against an even race."""
    return inference.poll_spread_test(polls(spark, base))


def poll_trend(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 30-poll moving averages of both shares."""
    return inference.poll_trend(polls(spark, base), 30)


POLL_TREND_SQL = f"""
WITH {USABLE_POLLS_SQL}
SELECT poll_id, start_date,
       avg(share_a) OVER w AS rolling_a, avg(share_b) OVER w AS rolling_b
FROM u WINDOW w AS (ORDER BY start_date, poll_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def monthly_poll_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean shares per month of poll start."""
    return inference.monthly_poll_means(polls(spark, base))


MONTHLY_POLL_MEANS_SQL = """
SELECT strftime(start_date, '%Y-%m') AS month, count(*) AS polls,
       round_even(avg(share_a), 2) AS mean_a, round_even(avg(share_b), 2) AS mean_b
FROM polls GROUP BY 1
"""


def poll_linear_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend of candidate A's share over poll order."""
    return inference.poll_linear_trend(polls(spark, base))


POLL_LINEAR_TREND_SQL = """
WITH o AS (SELECT start_date, share_a, row_number() OVER (ORDER BY start_date, poll_id) - 1 AS pos
           FROM polls WHERE share_a IS NOT NULL)
SELECT regr_slope(share_a, pos) AS slope, regr_intercept(share_a, pos) AS intercept,
       arg_min(start_date, (-share_a, pos)) AS max_date, arg_min(start_date, (share_a, pos)) AS min_date
FROM o
"""


def fill_poll_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Every poll with missing respondents and shares taken from the next later poll."""
    polls = read_table(spark, base, "polls")
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in ("number_of_observations", "share_a")}
    return backfill(polls.select("poll_id", "start_date", *(v.alias(c) for c, v in known.items())), ["start_date", "poll_id"], list(known))


FILL_POLL_GAPS_SQL = """
WITH p AS (SELECT poll_id, start_date, CASE WHEN NOT isnan(number_of_observations) THEN number_of_observations END AS n,
                  CASE WHEN NOT isnan(share_a) THEN share_a END AS a FROM polls)
SELECT poll_id, start_date, first_value(n IGNORE NULLS) OVER onward, first_value(a IGNORE NULLS) OVER onward
FROM p WINDOW onward AS (ORDER BY start_date, poll_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def patient_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Squares and products of weight, tumour size and height, missing values as medians."""
    weight, tumor, height = F.col("Weight"), F.col("Tumor_Size"), F.col("height")
    return median_impute(spark, base).select(
        "id",
        (weight * weight).alias("weight_squared"),
        (tumor * tumor).alias("tumor_squared"),
        (height * height).alias("height_squared"),
        (weight * tumor).alias("weight_tumor"),
        (weight * height).alias("weight_height"),
        (tumor * height).alias("tumor_height"),
    )


PATIENT_INTERACTIONS_SQL = f"""
WITH p AS ({MEDIAN_IMPUTE_SQL})
SELECT id, "Weight" * "Weight", "Tumor_Size" * "Tumor_Size", height * height,
       "Weight" * "Tumor_Size", "Weight" * height, "Tumor_Size" * height
FROM p
"""


def survival_trends(spark: SparkSession, base: str) -> DataFrame:
    """How survival differs between generations of patients and over the years of diagnosis."""
    return patient_ops.survival_trends(patients(spark, base))


SURVIVAL_TRENDS_SQL = """
WITH p AS (SELECT label, try_cast("Birth_Date" AS date) AS born, try_cast("Diagnosis_Date" AS date) AS found
           FROM patients WHERE label IS NOT NULL),
m AS (SELECT 'birth_year' AS cohort, year(born) AS period, label FROM p
      UNION ALL SELECT 'diagnosis_year', year(found), label FROM p
      UNION ALL SELECT 'diagnosis_month', month(found), label FROM p),
r AS (SELECT cohort, period, count(*) AS patients, avg(label) AS survival_rate
      FROM m WHERE period IS NOT NULL GROUP BY cohort, period)
SELECT *, CASE WHEN cohort = 'birth_year' AND row_number() OVER (PARTITION BY cohort ORDER BY period) >= 5
               THEN avg(survival_rate) OVER (PARTITION BY cohort ORDER BY period ROWS 4 PRECEDING) END AS rolling_rate
FROM r
"""
