"""Commits that apply the same change again under another id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.functions.columns import clean_columns
from commitlake.operators.activity import MESSAGE
from commitlake.operators.history import commits_by_id, history_text, merge_schemas, parse_history
from commitlake.schemas import COORDINATES, RAW_COMMIT


def change_key():
    """Hash of a change: author, date, message and the set of changed files; null if one of the first four is.

    Files count by name, status and changed lines, in any order and once each;
    a null equals a null, and no files are an empty set.  The hashed text is
    JSON, which keeps the boundaries between values.
    """
    author = F.col("commit_author")
    files = F.transform(F.filter("files", lambda f: f.isNotNull()), lambda f: F.struct(
        *(f[c].alias(c) for c in ("filename", "status", "additions", "deletions"))))
    content = F.struct(author["name"].alias("name"), author["email"].alias("email"), F.unix_micros(author["date"]).alias("date"),
                       F.col("message"), F.coalesce(F.sort_array(F.array_distinct(files)), F.array()).alias("files"))
    known = author["name"].isNotNull() & author["email"].isNotNull() & author["date"].isNotNull() & F.col("message").isNotNull()
    return F.when(known, F.sha2(F.to_json(content), 256))


def reapplied_commits(records: DataFrame, archived: DataFrame) -> DataFrame:
    """Every commit whose change has two ids or more: rebased, picked onto another branch, or mirrored.

    ``records`` are topic records, ``archived`` archive rows; of a commit's
    copies the one at the least coordinate counts.  Documents become hashes
    before the first shuffle.  Columns: id, repo, change_id (the least id of the
    change), ids and repos (how many the change has).
    """
    schema = merge_schemas(RAW_COMMIT, StructType.fromDDL(MESSAGE["message"][0]))
    parsed = parse_history(history_text(records, archived), schema)
    cleaned = parsed.select(*COORDINATES, "timestamp", *clean_columns("doc"), MESSAGE["message"][1](F.col("doc")).alias("message"))
    narrow = cleaned.select(*COORDINATES, "timestamp", "id", "repo", change_key().alias("change"))
    commits = commits_by_id(narrow, ["repo", "change"]).select("id", "w.repo", "w.change").where(F.col("change").isNotNull())
    again = commits.groupBy("change").agg(
        F.min("id").alias("change_id"), F.count(F.lit(1)).alias("ids"), F.count_distinct("repo").alias("repos")).where("ids > 1")
    return commits.join(again, "change").select("id", "repo", "change_id", "ids", "repos")
