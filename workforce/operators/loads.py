"""Loading raw HR extracts into the employee table, and keeping the stored
tables consistent: appends, idempotent inserts, cascade purges and an audit
of declared keys, required columns and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.dates import parse_date
from workforce.functions.text import strip_ws
from workforce.operators.joins import join_lookup
from workforce.sources.csv_extract import MissingColumnError
from workforce.sources.tables import EMPLOYEE_COLUMNS
from workforce.sources.versions import append_table, replace_table

FEED_REQUIRED = ("employee_id", "first_name", "last_name", "hiredate")
DATE_COLUMNS = ("birthdate", "hiredate", "termdate")

# Declared keys, required columns and employee references of the stored tables.
PRIMARY_KEYS = {
    "employees": "employee_id",
    "performance_ratings": "id",
    "salary_benchmarks": "id",
    "attrition_risk": "employee_id",
}
REQUIRED_COLUMNS = {
    "employees": ("first_name", "last_name", "hiredate"),
    "performance_ratings": ("employee_id", "review_date", "performance"),
    "salary_benchmarks": ("job_title", "as_of_date"),
    "attrition_risk": ("risk_score", "risk_label"),
}
REFERENCING_TABLES = ("performance_ratings", "attrition_risk")


def typed_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw all-text extract rows as typed employee rows.

    Ids lose leading and trailing white space and rows without an id are
    dropped; dates parse from the accepted layouts; salary is the text with
    commas removed read as a number; other text is copied.  ``keep`` names
    extra raw columns to carry along (such as the extract time).
    """
    missing = [c for c in FEED_REQUIRED if c not in feed.columns]
    if missing:
        raise MissingColumnError(f"extract lacks required columns: {missing}")
    raw = feed
    for c in EMPLOYEE_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw.where(has_id()).select(*(typed(c).alias(c) for c in EMPLOYEE_COLUMNS), *keep)


def has_id() -> Column:
    """Whether a raw extract row names an employee."""
    return F.coalesce(strip_ws(F.col("employee_id").cast("string")), F.lit("")) != ""


def typed(name: str) -> Column:
    """A raw text column as the employee table has it; null if it can't be read."""
    text = F.col(name).cast("string")
    if name == "employee_id":
        return strip_ws(text)
    if name in DATE_COLUMNS:
        return parse_date(text)
    if name == "salary":
        return F.regexp_replace(text, ",", "").try_cast("decimal(12,2)")
    return text


def load_extract(feed: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write the typed extract rows as the employee table at ``target``.

    ``mode`` is ``overwrite`` (replace the table) or ``append``.  Returns the
    written table as read back.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    return (append_table if mode == "append" else replace_table)(typed_feed(feed), target)


# Stored columns an extract row may change for an existing employee.
TRACKED_CHANGES = ("salary", "termdate", "department", "job_title", "state")


def extract_changes(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Typed extract rows of stored employees that change a tracked column.

    One row per such extract row (repeated landings included), with the
    stored and the extracted value of each tracked column and the names of
    the columns that differ (null-safe comparison).  Text that cannot be read
    as an amount or a date is no change; an empty value is one.  Both sides
    are keyed by employee id, so this is one shuffle join.
    """
    parsed = ("salary", "termdate")
    texts = {f"_{c}_text": strip_ws(F.col(c).cast("string")) for c in parsed}
    typed = typed_feed(feed.withColumns(texts), keep=("source_file", "extracted_at", *texts))

    def differs(c: str):
        other = ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
        return other & (F.col(c).isNotNull() | (F.coalesce(f"_{c}_text", F.lit("")) == "")) if c in parsed else other

    stored = employees.select("employee_id", *[F.col(c).alias(f"stored_{c}") for c in TRACKED_CHANGES])
    joined = typed.join(stored, "employee_id", "inner")
    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in TRACKED_CHANGES]), lambda x: x.isNotNull())
    out = joined.select("employee_id", "source_file", "extracted_at",
                        *[col for c in TRACKED_CHANGES for col in (F.col(f"stored_{c}"), F.col(c).alias(f"new_{c}"))],
                        F.array_join(changed, ",").alias("changed_columns"))
    return out.where(F.col("changed_columns") != "")


def append_rows(employees: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every stored row followed by every new row; nothing deduplicated."""
    return employees.select(*EMPLOYEE_COLUMNS).unionByName(new_rows.select(*EMPLOYEE_COLUMNS))


def insert_new_ids(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored rows unchanged plus one row per feed id not yet stored.

    Among feed rows of one new id the earliest extract wins, then the row
    whose converted columns are smallest in schema order with nulls last.
    ``min_by`` over that ordering is a mergeable aggregate, so an id repeated
    many times is combined map-side rather than gathered in one task.
    """
    typed = typed_feed(feed, keep=("extracted_at",))
    new = typed.join(employees.select("employee_id"), "employee_id", "left_anti")
    order = [F.col("extracted_at")]
    for c in EMPLOYEE_COLUMNS:
        order += [F.col(c).isNull(), F.col(c)]
    picked = new.groupBy("employee_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in EMPLOYEE_COLUMNS[1:]]), F.struct(*order)).alias("_r"))
    new_rows = picked.select("employee_id", *[F.col(f"_r.{c}").alias(c) for c in EMPLOYEE_COLUMNS[1:]])
    return append_rows(employees, new_rows)


def sync_employees(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored employees with the values of their latest extract row, and everyone who is new.

    Missing, unreadable and empty extract values leave the stored value as it
    is.  Where an id's latest rows tie, the one whose converted columns are
    smallest in schema order counts, nulls last.
    """
    rest = EMPLOYEE_COLUMNS[1:]
    order = F.struct(*[x for c in rest for x in (F.col(c).isNull(), F.col(c))])
    latest = (typed_feed(feed, keep=("extracted_at",)).groupBy("employee_id", "extracted_at").agg(F.min_by(F.struct(*rest), order).alias("new"))
              .groupBy("employee_id").agg(F.max_by("new", "extracted_at").alias("new")))
    stored = employees.select("employee_id", F.struct(*rest).alias("old"))

    def value(c: str):
        given = F.when(F.col(f"new.{c}").cast("string") != "", F.col(f"new.{c}"))
        return F.when(F.col("old").isNull(), F.col(f"new.{c}")).otherwise(F.coalesce(given, F.col(f"old.{c}"))).alias(c)

    return stored.join(latest, "employee_id", "full").select("employee_id", *map(value, rest))


def with_unknown(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows with a column `unknown`: whether no employee has their id (exact match; a missing id is unknown).

    Each id is looked up once.  The unknown ones are few as a rule, so the
    rows are marked where they lie, however many share one id.
    """
    unknown = (rows.select("employee_id").distinct().join(employees.select("employee_id"), "employee_id", "left_anti")
               .where(F.col("employee_id").isNotNull()).withColumn("unknown", F.lit(True)))
    marked = join_lookup(rows, unknown, "employee_id")
    return marked.select(*rows.columns, (F.col("unknown").isNotNull() | F.col("employee_id").isNull()).alias("unknown"))


def reconcile_reviews(reviews: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last submitted review of each known employee and day, and the reviews of unknown employees."""
    marked = with_unknown(reviews.withColumn("employee_id", strip_ws(F.col("employee_id"))), employees)
    own = ("id", "performance", "score", "reviewer", "notes")
    clean = (marked.where(~F.col("unknown")).groupBy("employee_id", "review_date")
             .agg(F.max_by(F.struct(*own), "id").alias("last"), F.count("*").alias("submissions"))
             .select("employee_id", "review_date", "last.*", "submissions"))
    return clean, marked.where("unknown").drop("unknown")


def purge_orphans(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows whose employee id exists in the employee table (exact match)."""
    return with_unknown(rows, employees).where(~F.col("unknown")).drop("unknown")


def dealt_by_key(rows: DataFrame, key: str, task_rows: int = 1_000_000) -> DataFrame:
    """Rows with a key, all rows of one key in the same task and about `task_rows` in each.

    Without a given number, Spark sizes tasks by compressed bytes, and numbered
    keys compress so well that many millions would be held in one.
    """
    keyed = rows.where(F.col(key).isNotNull()).select(key)
    return keyed.repartition(max(1, -(-rows.count() // task_rows)), key)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared keys, required columns and employee references."""
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        df = tables[table]
        parts.append(
            dealt_by_key(df, pk).groupBy(pk).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(pk).alias("column_name"),
                    F.lit("duplicate_key").alias("violation"), F.col(pk).cast("string").alias("key_value"), "rows"))
        for col in REQUIRED_COLUMNS[table]:
            parts.append(
                df.where(F.col(col).isNull()).groupBy(F.col(pk).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.lit("null_required").alias("violation"), "key_value", "rows"))
    known = tables["employees"].select("employee_id")
    for table in REFERENCING_TABLES:
        parts.append(
            # Counted first: the placeholder id of many reviews moves as one row per task.
            tables[table].groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "employee_id", "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit("employee_id").alias("column_name"),
                    F.lit("orphan").alias("violation"), F.col("employee_id").alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)
