"""Profiling jobs over the call records (``contacts``).

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame.  Where
a job's result can be stated in SQL, the statement sits beside it as a
``*_SQL`` constant written for DuckDB over the same tables registered as views;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.columns import clean, positive_indicator
from propensa.operators import frames, profile, sampling
from propensa.plans.common import (
    CATEGORICAL_ATTRIBUTES,
    CONTACT_COLUMNS,
    NUMERIC_ATTRIBUTES,
    contacts,
    labelled,
    outcome_col,
)
from propensa.sources.tables import CAMPAIGN_TABLES, read_table

# Columns behind the bar charts of the profiling report, in report order.
VALUE_COUNT_COLUMNS = ["y", "job", "marital", "education", "contact", "poutcome", "month", "age", "campaign"]

# Variables of the correlation report: the numeric attributes and the 0/1 outcome.
CORRELATION_VARIABLES = NUMERIC_ATTRIBUTES + ["outcome"]

# Categorical attributes crossed with the outcome.
CROSSTAB_FEATURES = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored value of each bar-chart column (text; NULL is its own value)."""
    return profile.value_counts(contacts(spark, tables_dir), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM contacts GROUP BY {c}"
    for c in VALUE_COUNT_COLUMNS
])


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored values of each categorical column; case and blanks matter."""
    return profile.distinct_values(contacts(spark, tables_dir), CATEGORICAL_ATTRIBUTES)


DISTINCT_VALUES_SQL = _union([
    f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM contacts" for c in CATEGORICAL_ATTRIBUTES
])


def group_counts_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by marital status, age and campaign calls against the outcome (NULL when unlabelled)."""
    return profile.group_counts(contacts(spark, tables_dir), ["marital", "age", "campaign"], outcome_col())


_OUTCOME_SQL = "CASE WHEN lower(trim(y)) IN ('yes', 'no') THEN lower(trim(y)) END"

GROUP_COUNTS_BY_OUTCOME_SQL = _union([
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, {_OUTCOME_SQL} AS outcome, count(*) AS n "
    f"FROM contacts GROUP BY 1, 2, 3"
    for c in ["marital", "age", "campaign"]
])


def outcome_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of all rows per outcome ('no', 'yes', NULL for unlabelled)."""
    return profile.group_share(contacts(spark, tables_dir), outcome_col(), "outcome")


OUTCOME_SHARE_SQL = f"""
SELECT outcome, n, n / sum(n) OVER () AS share
FROM (SELECT {_OUTCOME_SQL} AS outcome, count(*) AS n FROM contacts GROUP BY 1)
"""


def month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of all rows per calendar month (normalised spelling)."""
    return profile.group_share(contacts(spark, tables_dir), clean("month"), "month")


MONTH_SHARE_SQL = """
SELECT month, n, n / sum(n) OVER () AS share
FROM (SELECT lower(trim(month)) AS month, count(*) AS n FROM contacts GROUP BY 1)
"""


def missing_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts of every column."""
    return profile.missing_counts(contacts(spark, tables_dir))


MISSING_VALUE_AUDIT_SQL = _union([
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM contacts"
    for c in CONTACT_COLUMNS
])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of the numeric attributes, one row per statistic."""
    return profile.describe_numeric(contacts(spark, tables_dir), NUMERIC_ATTRIBUTES)


_NUMERIC_STATS_SQL = {
    "count": "CAST(count({c}) AS DOUBLE)",
    "mean": "avg({c})",
    "stddev": "stddev_samp({c})",
    "min": "CAST(min({c}) AS DOUBLE)",
    "max": "CAST(max({c}) AS DOUBLE)",
}

DESCRIBE_NUMERIC_SQL = _union([
    f"SELECT '{s}' AS summary, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in NUMERIC_ATTRIBUTES) + " FROM contacts"
    for s, e in _NUMERIC_STATS_SQL.items()
])


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count (text), min and max by code point of the categorical attributes."""
    return profile.describe_categorical(contacts(spark, tables_dir), CATEGORICAL_ATTRIBUTES)


DESCRIBE_CATEGORICAL_SQL = _union([
    f"SELECT '{s}' AS summary, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in CATEGORICAL_ATTRIBUTES)
    + " FROM contacts"
    for s, e in {"count": "CAST(count({c}) AS VARCHAR)", "min": "min({c})", "max": "max({c})"}.items()
])


def summary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe statistics plus exact quartiles (stored values) per numeric attribute."""
    return profile.summary_quartiles(contacts(spark, tables_dir), NUMERIC_ATTRIBUTES, exact=True)


SUMMARY_QUARTILES_SQL = _union([
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS p25, "
    f"CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS p75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM contacts"
    for c in NUMERIC_ATTRIBUTES
])


def summary_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact describe statistics with sketch-based quartiles, for very large tables."""
    return profile.summary_quartiles(contacts(spark, tables_dir), NUMERIC_ATTRIBUTES, exact=False)


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per column whose type is numeric (ids included)."""
    return profile.numeric_profile(contacts(spark, tables_dir))


_PROFILED_NUMERIC = ["contact_id", "customer_id", "campaign_id"] + NUMERIC_ATTRIBUTES

NUMERIC_PROFILE_SQL = _union([
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM contacts"
    for c in _PROFILED_NUMERIC
])


def crosstab_poutcome_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows per previous-campaign outcome: counts of 'no' and 'yes'."""
    df = labelled(contacts(spark, tables_dir))
    return profile.crosstab(df, clean("poutcome"), "poutcome", outcome_col(), ["no", "yes"])


CROSSTAB_POUTCOME_OUTCOME_SQL = f"""
SELECT lower(trim(poutcome)) AS poutcome,
       count(*) FILTER (WHERE {_OUTCOME_SQL} = 'no') AS no,
       count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS yes
FROM contacts WHERE {_OUTCOME_SQL} IS NOT NULL
GROUP BY 1
"""


def crosstab_all_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every categorical attribute (normalised) against the outcome, labelled rows only, long form."""
    df = labelled(contacts(spark, tables_dir))
    return profile.crosstab_all(df, CROSSTAB_FEATURES, outcome_col(), "no", "yes", value_of=clean)


CROSSTAB_ALL_CATEGORICAL_SQL = _union([
    f"SELECT '{c}' AS feature, lower(trim({c})) AS value, "
    f"count(*) FILTER (WHERE {_OUTCOME_SQL} = 'no') AS n_neg, "
    f"count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS n_pos "
    f"FROM contacts WHERE {_OUTCOME_SQL} IS NOT NULL GROUP BY 1, 2"
    for c in CROSSTAB_FEATURES
])


def _correlation_variables():
    return [(c, F.col(c)) for c in NUMERIC_ATTRIBUTES] + [("outcome", positive_indicator("y"))]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric attributes and the 0/1 outcome (64 rows)."""
    return profile.correlation_matrix(contacts(spark, tables_dir), _correlation_variables())


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unordered pair once (b before a in report order): 28 rows."""
    m = correlation_matrix(spark, tables_dir)
    return profile.correlation_pairs(m, CORRELATION_VARIABLES)


def _corr_sql(pairs: list[tuple[str, str]]) -> str:
    head = (
        "WITH v AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_ATTRIBUTES)
        + ", CAST(CASE WHEN lower(trim(y)) = 'yes' THEN 1 ELSE 0 END AS DOUBLE) AS outcome FROM contacts)\n"
    )
    parts = []
    for a, b in pairs:
        if a == b:
            r = f"CASE WHEN regr_sxx({a}, {b}) > 0 THEN 1.0 END"
        else:
            r = (f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN "
                 f"greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END")
        parts.append(f"SELECT '{a}' AS a, '{b}' AS b, CAST({r} AS DOUBLE) AS r FROM v")
    return head + _union(parts)


CORRELATION_MATRIX_SQL = _corr_sql([(a, b) for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES])

CORRELATION_PAIRS_SQL = _corr_sql([
    (a, b) for i, a in enumerate(CORRELATION_VARIABLES) for b in CORRELATION_VARIABLES[:i]
])


def histogram_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric attribute, empty bins included."""
    return profile.histogram(contacts(spark, tables_dir), NUMERIC_ATTRIBUTES, bins=10)


def _bin_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN r_{c}.mx = r_{c}.mn THEN 1 ELSE least(10, 1 + CAST(floor(10.0 * (CAST({c} AS DOUBLE) - r_{c}.mn)"
            f" / (r_{c}.mx - r_{c}.mn)) AS INTEGER)) END")


def _range_cte(cols: list[str]) -> str:
    return ", ".join(
        f"r_{c} AS (SELECT CAST(min({c}) AS DOUBLE) AS mn, CAST(max({c}) AS DOUBLE) AS mx FROM contacts)" for c in cols
    )


HISTOGRAM_NUMERIC_SQL = "WITH " + _range_cte(NUMERIC_ATTRIBUTES) + "\n" + _union([
    f"SELECT '{c}' AS feature, g.bin, r_{c}.mn + (g.bin - 1) * ((r_{c}.mx - r_{c}.mn) / 10) AS lo, "
    f"r_{c}.mn + g.bin * ((r_{c}.mx - r_{c}.mn) / 10) AS hi, "
    f"(SELECT count(*) FROM contacts, r_{c} WHERE {c} IS NOT NULL AND {_bin_sql(c)} = g.bin) AS n "
    f"FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) g, r_{c}"
    for c in NUMERIC_ATTRIBUTES
])


def pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint ten-by-ten bin counts of each pair of numeric attributes; empty cells omitted."""
    return profile.pair_density(contacts(spark, tables_dir), NUMERIC_ATTRIBUTES, bins=10)


PAIR_DENSITY_SQL = "WITH " + _range_cte(NUMERIC_ATTRIBUTES) + ",\nbinned AS (SELECT " + ", ".join(
    f"{_bin_sql(c)} AS {c}" for c in NUMERIC_ATTRIBUTES
) + " FROM contacts, " + ", ".join(f"r_{c}" for c in NUMERIC_ATTRIBUTES) + ")\n" + _union([
    f"SELECT '{a}' AS a, '{b}' AS b, {a} AS bin_a, {b} AS bin_b, count(*) AS n FROM binned "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 3, 4"
    for i, a in enumerate(NUMERIC_ATTRIBUTES) for b in NUMERIC_ATTRIBUTES[i + 1:]
])


def first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 records by contact_id, then loaded_at."""
    return frames.first_rows(contacts(spark, tables_dir), 20, ["contact_id", "loaded_at"])


FIRST_ROWS_SQL = "SELECT * FROM contacts ORDER BY contact_id, loaded_at LIMIT 20"


def classes_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised outcome values ranked by row count (ties by value, NULL last)."""
    return frames.classes_by_frequency(contacts(spark, tables_dir), clean("y"), "outcome")


CLASSES_BY_FREQUENCY_SQL = """
SELECT outcome, n, CAST(row_number() OVER (ORDER BY n DESC, outcome ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT lower(trim(y)) AS outcome, count(*) AS n FROM contacts GROUP BY 1)
"""


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority and minority outcome, their row counts and floor(n_major / n_minor)."""
    return sampling.imbalance_table(contacts(spark, tables_dir), outcome_col())


IMBALANCE_RATIO_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE {_OUTCOME_SQL} = 'no') AS neg,
                  count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS pos FROM contacts)
SELECT CASE WHEN neg >= pos THEN 'no' ELSE 'yes' END AS major,
       CASE WHEN neg >= pos THEN 'yes' ELSE 'no' END AS minor,
       greatest(neg, pos) AS n_major, least(neg, pos) AS n_minor,
       CAST(floor(greatest(neg, pos) / least(neg, pos)) AS BIGINT) AS ratio
FROM c
"""


def contacts_of_class(spark: SparkSession, tables_dir: str, value: str = "yes") -> DataFrame:
    """Every record whose normalised outcome equals ``value``, unchanged, copies included."""
    return frames.filter_class(contacts(spark, tables_dir), clean("y"), value)


CONTACTS_OF_CLASS_SQL = "SELECT * FROM contacts WHERE lower(trim(y)) = 'yes'"


def columns_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column of the records with its type name and kind (numeric, categorical, other)."""
    df = contacts(spark, tables_dir)
    rows = [(i, n, t.replace("timestamp_ntz", "timestamp"), k) for i, n, t, k in profile.column_kinds(df)]
    return spark.createDataFrame(rows, "ordinal int, name string, type string, kind string")


def encode_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """contact_id, loaded_at, y as stored and label 1 for 'yes', else 0."""
    df = contacts(spark, tables_dir)
    return frames.encode_outcome(df.select("contact_id", "loaded_at", "y"), positive_indicator("y"), "label")


ENCODE_OUTCOME_SQL = """
SELECT contact_id, loaded_at, y, CAST(CASE WHEN lower(trim(y)) = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM contacts
"""


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled records: contact_id, the twelve model features as stored, and target = normalised y."""
    df = labelled(contacts(spark, tables_dir))
    feats = ["age", "job", "marital", "education", "in_default", "balance", "housing", "loan", "campaign", "pdays",
             "previous", "poutcome"]
    renamed = frames.rename_column(df.withColumn("y", clean("y")), "y", "target")
    return frames.select_columns(renamed, ["contact_id", *feats, "target"])


SELECT_MODEL_FEATURES_SQL = """
SELECT contact_id, age, job, marital, education, in_default, balance, housing, loan, campaign, pdays, previous,
       poutcome, lower(trim(y)) AS target
FROM contacts WHERE lower(trim(y)) IN ('yes', 'no')
"""


def distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct non-null stored values of every column."""
    return profile.approx_distinct_counts(contacts(spark, tables_dir))


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct customers called per campaign."""
    df = contacts(spark, tables_dir)
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), 14)).cast("bigint")
    return df.groupBy("campaign_id").agg(est.alias("n_customers"))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every campaign table as stored."""
    parts = [
        read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in CAMPAIGN_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNTS_SQL = _union([f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in CAMPAIGN_TABLES])


def profile_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling run as one long report: section, feature, item, value.

    Sections: ``summary`` (numeric describe statistics), ``frequency`` (value
    counts), ``crosstab`` (labelled counts per categorical value and outcome),
    ``correlation`` (each pair once), ``histogram`` (ten equal-width bins) and
    ``downsample`` (class sizes after undersampling the majority).

    The records are read three times: for all pairs of numeric attributes, each
    attribute's own statistics and the classes' sizes; for all counts, whose
    cells share one aggregate; and for the down-sample.
    """
    df, outcome, text = contacts(spark, tables_dir), outcome_col(), lambda c: F.coalesce(c, F.lit("<null>"))
    variables = _correlation_variables()
    pairs = [(a, b, x, y) for i, (a, x) in enumerate(variables) for b, y in variables[: i + 1]]
    pairs.append(("labelled", "labelled", *[F.when(outcome.isNotNull(), positive_indicator("y"))] * 2))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), x.cast("double").alias("x"), y.cast("double").alias("y")) for a, b, x, y in pairs])))
    numbers = long.groupBy("a", "b").agg(*profile.numeric_aggregates(["x"]), F.sum("x").alias("sum"), profile.pearson("x", "y").alias("r"))
    numbers = {(r["a"], r["b"]): r for r in numbers.collect()}  # a row per pair of columns
    own = {c: numbers[c, c].asDict() if (c, c) in numbers else dict.fromkeys([f"{s}__x" for s in profile.STATS]) | {"count__x": 0}
           for c in NUMERIC_ATTRIBUTES}
    lines = [("summary", c, s, None if own[c][f"{s}__x"] is None else float(own[c][f"{s}__x"])) for c in NUMERIC_ATTRIBUTES for s in profile.STATS]
    lines += [("correlation", a, b, numbers[a, b]["r"] if (a, b) in numbers else None) for a, b, *_ in pairs if a != b]

    def cell(section: str, feature: str, item: F.Column, yes: F.Column | None = None) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(feature).alias("feature"), item.cast("string").alias("item"),
                        (F.lit(None) if yes is None else yes).cast("int").alias("yes"))

    cells = [cell("frequency", c, text(F.col(c).cast("string"))) for c in VALUE_COUNT_COLUMNS]
    cells += [cell("crosstab", c, F.when(outcome.isNotNull(), text(clean(c))), outcome == "yes") for c in CROSSTAB_FEATURES]
    cells += [cell("histogram", c, profile.bin_expr(F.col(c), own[c]["min__x"], own[c]["max__x"], 10)) for c in NUMERIC_ATTRIBUTES]
    counted = df.select(F.lit(1).alias("n"), F.inline(F.array(*cells))).filter("item IS NOT NULL")
    bins = spark.createDataFrame([("histogram", c, str(b), 0) for c in NUMERIC_ATTRIBUTES for b in range(1, 11)],
                                 "section string, feature string, item string, n int")  # empty ones are reported, too
    found = counted.unionByName(bins, allowMissingColumns=True).groupBy("section", "feature", "item").agg(
        F.sum("n").cast("double").alias("n"), F.sum("yes").cast("double").alias("yes"))
    one = lambda item, value: F.struct(item.alias("item"), value.alias("value"))
    of_classes = F.array(one(F.concat("item", F.lit(":no")), F.col("n") - F.col("yes")), one(F.concat("item", F.lit(":yes")), F.col("yes")))
    found = found.select("section", "feature", F.inline(
        F.when(F.col("section") == "crosstab", of_classes).otherwise(F.array(one(F.col("item"), F.col("n"))))))

    known = numbers["labelled", "labelled"] if numbers else {"count__x": 0, "sum": 0}
    n_yes = int(known["sum"] or 0)
    sizes = sampling.undersampled_sizes(df, outcome, 1, sampling.class_sizes(known["count__x"] - n_yes, n_yes))
    sizes = sizes.select(F.lit("downsample").alias("section"), F.lit("outcome").alias("feature"), F.col("outcome").alias("item"),
                         F.col("n").cast("double").alias("value"))
    return found.unionByName(spark.createDataFrame(lines, found.schema)).unionByName(sizes)
