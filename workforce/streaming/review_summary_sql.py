"""The streamed review summary ends equal to the batch summary."""

from workforce.operators.performance_sql import PERFORMANCE_SUMMARY_SQL

REVIEW_STREAM_SUMMARY_SQL = PERFORMANCE_SUMMARY_SQL
