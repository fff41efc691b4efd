"""Column roles of the bank campaign tables and the derived row sets jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.columns import labelled_outcome
from propensa.operators.frames import latest_version
from propensa.sources.tables import read_table, table_path
from propensa.sources.workspace import fresh_path

# Numeric call attributes profiled by the reports, in report order.
NUMERIC_ATTRIBUTES = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]

# Categorical call attributes, in report order (the outcome y last).
CATEGORICAL_ATTRIBUTES = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month",
                          "poutcome", "y"]

# Model inputs: categorical features, then numeric features, as the models see them.
MODEL_CATEGORICAL = ["job", "marital", "education", "in_default", "housing", "loan", "poutcome"]
MODEL_NUMERIC = ["age", "balance", "campaign", "pdays", "previous"]
MODEL_FEATURES = ["age", "job", "marital", "education", "in_default", "balance", "housing", "loan", "campaign",
                  "pdays", "previous", "poutcome"]

OUTCOME = "y"

# Columns of the call records, in stored order.
CONTACT_COLUMNS = ["contact_id", "customer_id", "campaign_id", "contacted_at", "loaded_at", "age", "job", "marital",
                   "education", "in_default", "balance", "housing", "loan", "contact", "day", "month", "duration",
                   "campaign", "pdays", "previous", "poutcome", "y", "agent_notes", "source_file"]


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contacts")


def outcome_col() -> F.Column:
    """The normalised outcome ('yes'/'no') or NULL for an unlabelled record."""
    return labelled_outcome(OUTCOME)


def labelled(df: DataFrame) -> DataFrame:
    """Records whose outcome is known."""
    return df.filter(outcome_col().isNotNull())


def current_contacts(df: DataFrame) -> DataFrame:
    """The current version of each contact: the row loaded last."""
    return latest_version(df, "contact_id", "loaded_at")


def model_rows(df: DataFrame) -> DataFrame:
    """Current, labelled records with the numbers the models need (age and balance)."""
    cur = current_contacts(df)
    return cur.filter(outcome_col().isNotNull() & F.col("age").isNotNull() & F.col("balance").isNotNull())


def label_col() -> F.Column:
    """1.0 for a 'yes' outcome, else 0.0."""
    return F.when(outcome_col() == "yes", F.lit(1.0)).otherwise(F.lit(0.0))


def table_version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """What tells one state of a stored table from another: its files, their sizes and their times."""
    # without their content, this only lists the files
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
    of_file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(of_file)).first())


_MODEL_ROWS: dict[tuple, str] = {}


def model_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with the columns the models use, plus ``label``, as a written table.

    Computed once per application and state of the stored contacts and written to the shared
    work folder, which cuts the lineage of the current-version aggregate: the
    feature, training and scoring jobs of the application all read the written
    table, and a lost executor costs no recomputation of the aggregate.
    """
    key = (spark.sparkContext.applicationId, tables_dir, table_version(spark, tables_dir, "contacts"))
    if key not in _MODEL_ROWS:
        cols = ["contact_id", "loaded_at", "contacted_at", "y", *MODEL_FEATURES]
        rows = model_rows(contacts(spark, tables_dir).select(*cols)).withColumn("label", label_col())
        path = fresh_path(spark, "tables", "model_rows")
        rows.write.mode("errorifexists").parquet(path)
        _MODEL_ROWS[key] = path
    return spark.read.parquet(_MODEL_ROWS[key])
