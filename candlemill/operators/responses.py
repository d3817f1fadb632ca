"""Company metadata from raw JSON responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.json_text import json_integer, json_string, parse_object
from candlemill.operators.listing import with_metadata_defaults
from candlemill.operators.ordering import with_lead
from candlemill.sources.stored import materialize

# JSON keys for the industry and the share count in a response payload.
INDUSTRY_KEY = "industry"
SHARES_KEY = "sharesOutstanding"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract metadata from each payload, flagging it as ``usable`` if it parses as a JSON object.

    Only top-level keys are read, and values of the wrong type are treated as missing. The payload
    is kept only for unusable responses. The result is materialized so filters do not re-parse it.
    """
    parsed = F.col("answer")
    output_columns = {
        "usable": parsed.isNotNull(),
        "payload": F.when(parsed.isNull(), F.col("payload")),
        "industry": json_string(parsed[INDUSTRY_KEY]),
        "outstanding_shares": json_integer(parsed[SHARES_KEY]),
    }
    parse_expr = parse_object(F.col("payload"), [INDUSTRY_KEY, SHARES_KEY])
    return materialize(
        responses.withColumn("answer", parse_expr)
        .withColumns(output_columns)
        .drop("answer")
    )


def get_latest_metadata(responses: DataFrame) -> DataFrame:
    """Return the metadata from each ticker's latest usable response.

    Expects the output of ``parse_responses``. Ties are broken by the highest ``response_id``.
    """
    record = F.struct("fetched_at", "response_id", "industry", "outstanding_shares")
    latest = responses.groupBy("ticker").agg(
        F.max(F.when(F.col("usable"), record)).alias("latest")
    )
    return with_metadata_defaults(
        latest.filter("latest IS NOT NULL").select("ticker", "latest.*")
    )


def build_metadata_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per ticker and period of unchanged metadata.

    Uses the usable rows from ``parse_responses``. The current version has a null ``valid_until``.
    The number of responses per ticker is unbounded, so adjacent rows are looked up by position
    rather than with a window partitioned by ticker.
    """
    tracked_cols = ["industry", "outstanding_shares"]
    order_cols = ["fetched_at", "response_id"]
    metadata = with_metadata_defaults(responses.filter("usable")).select(
        "ticker", *order_cols, *tracked_cols
    )
    lagged = with_lead(
        metadata.distinct(),
        "earlier",
        F.struct(*tracked_cols),
        "ticker",
        order_cols,
        -1,
    )
    changes = lagged.filter(~F.col("earlier").eqNullSafe(F.struct(*tracked_cols))).drop(
        "earlier"
    )
    versions = with_lead(
        changes, "valid_until", F.col("fetched_at"), "ticker", order_cols, 1
    )
    return versions.selectExpr(
        "ticker",
        "response_id",
        *tracked_cols,
        "fetched_at AS valid_from",
        "valid_until"
    )


def get_metadata_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the ``latest`` rows that are new or newer than the stored row, with an ``outcome``.

    The outcome is ``inserted`` for new tickers and those originally inserted from a response, and
    ``updated`` for all others.
    """
    existing = stored.selectExpr(
        "ticker", "(fetched_at, response_id) AS held", "outcome AS origin"
    )
    outcome = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
    return (
        latest.join(existing, "ticker", "left")
        .filter("held IS NULL OR (fetched_at, response_id) > held")
        .select(*latest.columns, outcome.alias("outcome"))
    )
