"""Streaming view of crawl responses, arriving in fetched_at order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per UTC hour of fetching: rows, successes (status 200), HTTP errors
    (another status) and rows without a response. Copies, equal in (url,
    page, fetched_at), count once."""
    r = responses.dropDuplicates(["url", "page", "fetched_at"])
    status = F.col("status_code")
    out = r.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == 200).alias("n_ok"),
        F.count_if(status.isNotNull() & (status != 200)).alias("n_http_error"),
        F.count_if(status.isNull()).alias("n_no_response"))
    return out.select(F.col("window.start").alias("hour"), "n_rows", "n_ok",
                      "n_http_error", "n_no_response")


# Reference SQL (DuckDB): the final result as a batch query over ``api_responses``.
STREAM_FETCH_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT ON (url, page, fetched_at) * FROM api_responses)
SELECT date_trunc('hour', fetched_at) AS hour, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE status_code = 200)::BIGINT AS n_ok,
  count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS n_http_error,
  count(*) FILTER (WHERE status_code IS NULL)::BIGINT AS n_no_response
FROM r GROUP BY 1
"""
