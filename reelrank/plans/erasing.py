"""Erase what is stored about users who ask for it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import parse_int, strip_blanks
from reelrank.plans.storage import job_folder, leaves_only_output, stored, write_table
from reelrank.sources import tables

#: Whose row it is, for every table that holds rows of users.
OWNERS = {
    "ratings": "user_id",
    "personal_ratings": "user_id",
    "rating_lines": "line",
    "rating_events": "user_id",
    "rec_requests": "user_id",
    "user_factors": "id",
}


def _owner(column: str) -> Column:
    """The user of a row; of a text line the number before the first ``::``, whatever follows."""
    if column != "line":
        return F.col(column).cast("bigint")
    return parse_int(strip_blanks(F.substring_index("line", "::", 1))).cast("bigint")


@leaves_only_output
def erase_users(spark: SparkSession, folder: str, users: Iterable[int] = (7,), out: str | None = None) -> DataFrame:
    """Write every table that holds rows of users anew below ``out``, without the rows of ``users``.

    The new tables take the names they have in ``folder``, so ``out`` can take its
    place for them; the old ones stay until they are removed. Returns
    ``table_name, n_before, n_erased, n_left``, counted in the old and the new tables.
    Fails if a listed user is left in a new table. Lines without a user's number stay.
    """
    out = out or job_folder(spark, "erased", folder)
    listed = stored(spark.createDataFrame([(int(u),) for u in users], "_user bigint").distinct(), "users-to-erase")

    def erase(name: str, column: str) -> DataFrame:
        before = tables.table(spark, folder, name)
        left = write_table(before.join(listed, _owner(column) == F.col("_user"), "left_anti"), f"{out}/{name}.parquet")
        gone = before.join(listed, _owner(column) == F.col("_user"), "left_semi")
        counts = [before.agg(F.count(F.lit(1)).alias("n_before")), gone.agg(F.count(F.lit(1)).alias("n_erased")), left.agg(F.count(F.lit(1)).alias("n_left"))]
        if not left.join(listed, _owner(column) == F.col("_user"), "left_semi").isEmpty():
            raise RuntimeError(f"rows of erased users are left in {out}/{name}.parquet")
        row = {c.columns[0]: F.lit(c.first()[0]).cast("bigint") for c in counts}
        return spark.range(1).select(F.lit(name).alias("table_name"), *(value.alias(n) for n, value in row.items()))

    return reduce(DataFrame.union, [erase(name, column) for name, column in OWNERS.items()])


ERASE_USERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_before, count(*) FILTER (gone) AS n_erased, count(*) FILTER (NOT gone) AS n_left "
    f"FROM (SELECT coalesce({owner} = 7, false) AS gone FROM {name})"
    for name, owner in (
        (n, c if c != "line" else "TRY_CAST(regexp_extract(line, '^[ \\t\\r]*([+-]?[0-9]+)[ \\t\\r]*(::|$)', 1) AS INTEGER)") for n, c in OWNERS.items()
    )
)
