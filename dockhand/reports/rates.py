"""Fill missing exchange rates on documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import cast_to_date
from dockhand.operators.ordered import as_of_join
from dockhand.runtime import materialize
from dockhand.sources.documents import get_current_documents
from dockhand.sources.tables import Source, open_source


def exchange_rate_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill missing rates from each currency's latest daily rate, with no lookback limit.

    The daily rate comes from the day's highest transaction id that has a rate. Filled rates are
    never used to fill other documents.
    """
    columns = ("transaction_id", "currency_id", "exchange_rate", "total_amount")
    documents = get_current_documents(open_source(spark, source))
    documents = materialize(
        documents.select(*columns, cast_to_date("trandate").alias("day"))
    )
    has_rate = F.col("exchange_rate").isNotNull()
    daily_rates = (
        documents.where(has_rate)
        .groupBy("currency_id", F.col("day").alias("rate_date"))
        .agg(F.max_by("exchange_rate", "transaction_id").alias("filled_rate"))
    )
    filled = as_of_join(
        documents.where(~has_rate),
        daily_rates,
        on={"currency_id": "currency_id"},
        time="day",
        since="rate_date",
        take=["rate_date", "filled_rate"],
    )
    amount = (F.col("total_amount") * F.col("filled_rate")).alias("reporting_amount")
    return filled.select(
        "transaction_id", "currency_id", "rate_date", "filled_rate", amount
    )
