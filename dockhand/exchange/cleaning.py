"""Optional transformations for source columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.secrets import decrypt_hex, secret_key
from dockhand.operators.projection import clear_null_tokens
from dockhand.sources.tables import Source, open_source

# Dummy key used to encrypt the vendor account numbers in the sample data.
SAMPLE_KEY = "0123456789abcdef"


def null_token_to_null(spark: SparkSession, source: Source) -> DataFrame:
    """Replace the string `null` with NULL in document text columns and count the replacements."""
    text_columns = ["tranid", "external_ref_number", "memo", "billaddress"]
    versions = open_source(spark, source)["transaction_versions"]
    df = versions.select("transaction_id", "visible_at", *text_columns)
    return clear_null_tokens(df, text_columns, count_as="tokens_replaced")


def decrypt_column(
    spark: SparkSession, source: Source, key: str | bytes = SAMPLE_KEY
) -> DataFrame:
    """Decrypt vendor account numbers, flagging invalid values instead of failing the job."""
    account_number = decrypt_hex("accountnumber_enc", secret_key(spark, key))
    outcome = (
        F.when(F.col("accountnumber_enc").isNull(), "missing")
        .when(F.col("accountnumber").isNull(), "invalid")
        .otherwise("ok")
    )
    vendors = open_source(spark, source)["vendor_master"].withColumn(
        "accountnumber", account_number
    )
    return vendors.select("vendor_id", "accountnumber", outcome.alias("outcome"))
