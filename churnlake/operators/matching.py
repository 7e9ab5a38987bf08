"""One person under several ids: ids written differently or mistyped.

Two ids are one typing error apart if one character was replaced, added or left out, or
two neighbours were swapped. Such ids always share a text with at most one character left
out, so these texts, together with what else must agree, find all candidates by an
ordinary join. Hardly any two ids share one by chance, and at most as many as there are
ways to insert a character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.text import month_start
from churnlake.operators.components import component_roots
from churnlake.session import staged

#: Longer ids, which are junk as a rule, are looked up by this many characters at either end
#: instead: one error leaves one of the ends as it was.
LONG_ID, END = 64, 31


def plain_id(c: str) -> Column:
    """An id without spaces and tabs, A to Z in lower case."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ \t", "abcdefghijklmnopqrstuvwxyz")


def one_error_apart(a: Column, b: Column) -> Column:
    """True when the texts differ by one character replaced, added or missing, or by two neighbours swapped."""
    # the first place where they differ, found by the length of what they share
    places = F.sequence(F.lit(1), F.least(F.length(a), F.length(b)))
    first = F.coalesce(F.get(F.filter(places, lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1))), F.lit(0)), F.least(F.length(a), F.length(b)) + 1)
    rest = lambda text, skipped: F.substring(text, first + skipped, F.length(text))
    swapped = F.concat(F.substring(b, first + 1, F.lit(1)), F.substring(b, first, F.lit(1))) == F.substring(a, first, F.lit(2))
    return (a != b) & (
        (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1)) | (swapped & (rest(a, 2) == rest(b, 2)))
    )


def _lookups(key: str) -> Column:
    """Texts of which ids that are one error apart share at least one."""
    text, size = F.col(key), F.length(key)
    shortened = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    short = F.when(size <= LONG_ID, F.array_append(shortened, text)).otherwise(F.array().cast("array<string>"))
    ends = F.array(F.concat(F.lit("\n"), F.left(text, F.lit(END))), F.concat(F.lit("\n\n"), F.right(text, F.lit(END))))
    return F.array_distinct(F.concat(short, F.when(size >= LONG_ID, ends).otherwise(F.array().cast("array<string>"))))


def match_people(rows: DataFrame) -> DataFrame:
    """(customerID, person_id, ids) of silver rows: the person's first id, and the number of their ids.

    Rows match if their plain ids are equal, or one typing error apart while gender, seniority
    and the month of joining (one month off at most) agree; null agrees with null. Matches
    carry over. An id without any character but spaces and tabs matches none.
    """
    joined = F.months_between(month_start("snapshot_at"), F.lit("2000-01-01").cast("date")).cast("int") - F.col("tenure")
    known = rows.select("customerID", plain_id("customerID").alias("id"), F.lower("gender").alias("gender"), F.col("SeniorCitizen").alias("senior"), joined.alias("joined"))
    # a blank id is a person of its own; no plain id has a space
    known = staged(known.withColumn("id", F.when(F.col("id") == "", F.concat(F.lit(" "), "customerID")).otherwise(F.col("id"))), "people")
    people = known.where("NOT startswith(id, ' ')").select("id", "gender", "senior", "joined").distinct()
    entries = people.select("id", "joined", F.to_json(F.struct("gender", "senior")).alias("traits"), F.explode(_lookups("id")).alias("shared"))
    # Hardly any text is shared, so those that are get picked out by a number for each before ids are paired.
    numbered = entries.select(F.xxhash64("shared", "traits").alias("entry"), "id", "joined", "traits")
    several = F.count(F.lit(1)).over(Window.partitionBy("entry")) > 1
    shared = staged(numbered.withColumn("several", several).where("several").drop("several"), "shared")
    others = shared.select("entry", "traits", F.col("id").alias("other"), F.col("joined").alias("other_joined"))
    near = F.col("joined").eqNullSafe(F.col("other_joined")) | (F.abs(F.col("joined") - F.col("other_joined")) <= 1)
    pairs = shared.join(others, ["entry", "traits"]).where("id < other").where(near)
    close = pairs.select("id", "other").distinct().where(one_error_apart(F.col("id"), F.col("other")))
    roots = component_roots(close.select(F.col("id").alias("a"), F.col("other").alias("b")))
    grouped = known.join(roots.withColumnRenamed("node", "id"), "id", "left").select("customerID", F.coalesce("root", "id").alias("root"))
    persons = grouped.groupBy("root").agg(F.min("customerID").alias("person_id"), F.count_distinct("customerID").alias("ids"))
    return grouped.join(persons, "root").select("customerID", "person_id", "ids")
