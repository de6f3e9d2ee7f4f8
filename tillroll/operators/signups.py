"""Finding the accounts that hand-written sign-up forms belong to, despite typing errors.

Two values are one slip apart if a character was inserted, removed or replaced, or two neighbours were swapped.
Then they are equal, or become so when each loses at most one character.  So
values meet on hashes of all their versions with one character less, and only pairs that meet are compared.

Two of three values must agree, so email or phone number must; names, which many people share, are never looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small

FIELDS = ("full_name", "email", "phone_number")


def cleaned(value: str) -> Column:
    """Lower case without outer blanks; null if nothing is left."""
    text = F.trim(F.lower(value))
    return F.when(text != "", text)


def one_slip_apart(a: Column, b: Column) -> Column:
    """True if the values are equal or one slip apart; false if either is null."""
    edits = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    near = edits.isin(0, 1) | F.when((edits == 2) & (F.length(a) == F.length(b)), swapped).otherwise(False)
    return F.coalesce(near, F.lit(False))


def _versions(rows: DataFrame, key: str) -> DataFrame:
    """``key`` with a hash for each version of its email and phone number."""
    def hashes(field: str) -> Column:
        value = F.col(field)
        shorter = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.concat(F.substr(value, F.lit(1), i - 1), F.substr(value, i + 1)))
        return F.coalesce(F.transform(F.array_append(shorter, value), lambda v: F.xxhash64(F.lit(field), v)), F.array().cast("array<bigint>"))

    return rows.select(key, F.explode(F.array_distinct(F.concat(hashes("email"), hashes("phone_number")))).alias("version"))


def match_signup_forms(forms: DataFrame, customers: DataFrame) -> DataFrame:
    """``form_id``, ``customer_id`` and ``fields_agreeing`` for each account that agrees on two of the three values or on all.

    Letter case and outer blanks don't matter.  Null and empty values agree with nothing.
    """
    wanted = stored(forms.select("form_id", *(cleaned(f).alias(f) for f in FIELDS)), "forms")
    name = F.concat(F.trim(F.lower("first_name")), F.lit(" "), F.trim(F.lower("last_name")))
    accounts = customers.select("customer_id", name.alias("full_name"), cleaned("email").alias("email"), cleaned("phone_number").alias("phone_number"))
    met = stored(
        _versions(accounts, "customer_id").join(broadcast_if_small(_versions(wanted, "form_id")), "version")
        .select("form_id", "customer_id").distinct(),
        "form-candidates",
    )
    agreeing = sum(one_slip_apart(F.col(f"f.{f}"), F.col(f"c.{f}")).cast("int") for f in FIELDS)
    return (
        accounts.alias("c").join(met.alias("m"), F.col("c.customer_id") == F.col("m.customer_id"))
        .join(wanted.alias("f"), F.col("f.form_id") == F.col("m.form_id"))
        .select("f.form_id", "c.customer_id", agreeing.alias("fields_agreeing")).where("fields_agreeing >= 2")
    )
