"""Clean customer records and the customers to invite."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opticart.functions.expressions import as_date, fold_gender
from opticart.plans.quality import normalise_contacts
from opticart.sources.schema import EARLIEST_PLAUSIBLE_DOB


def contact_of_each_person(db: Mapping[str, DataFrame]) -> DataFrame:
    """The smallest conformed phone and, separately, the smallest email of each person (``contact_id``)."""
    return normalise_contacts(db).groupBy(F.col("person_id").alias("contact_id")).agg(
        F.min("phone_digits").alias("phone"), F.min("email").alias("email"))


def tidy(text: Column) -> Column:
    """Trimmed text with single spaces; empty becomes null."""
    single = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.when(single != "", single)


def capitalised(text: Column) -> Column:
    """Tidy text whose words start in upper case and go on in lower case, in any script."""
    return F.array_join(F.transform(F.split(tidy(text), " "), lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.lower(F.substr(w, F.lit(2))))), " ")


def customer_master(db: Mapping[str, DataFrame], as_of="2026-01-15") -> DataFrame:
    """One clean record per customer, from the raw customer, person and contact tables.

    Copies of a person are equal but for their order in the file; the smallest row stands for all.  Birth dates
    before 1901 or after ``as_of`` are placeholders and become null.
    """
    fields = [c for c in db["person"].columns if c != "person_id"]
    persons = db["person"].groupBy("person_id").agg(F.min(F.struct(*fields)).alias("p"))
    code = F.regexp_extract(F.trim("p.zip"), r"^([0-9]{1,5})(-.*)?$", 1)
    plausible = F.col("p.dob").between(F.lit(EARLIEST_PLAUSIBLE_DOB).cast("date"), as_date(as_of))
    return db["shop_customer"].join(persons, F.col("cust_person_id") == F.col("person_id"), "left").join(
        contact_of_each_person(db), F.col("cust_person_id") == F.col("contact_id"), "left").select(
        "cust_person_id", "cust_id", capitalised(F.col("p.f_name")).alias("first_name"), capitalised(F.col("p.l_name")).alias("last_name"),
        F.when(plausible, F.col("p.dob")).alias("birth_date"), F.when(F.col("p").isNotNull(), fold_gender(F.col("p.gender"))).alias("gender"),
        tidy(F.col("p.street")).alias("street"), capitalised(F.col("p.city")).alias("city"), tidy(F.col("p.state")).alias("state"),
        F.when(code != "", F.lpad(code, 5, "0")).alias("zip5"), "phone", "email")


def eye_exam_recall(db: Mapping[str, DataFrame], issued_before="2024-01-15") -> DataFrame:
    """Customers whose latest dated prescription is older than ``issued_before``, with a phone and an email."""
    latest = db["prescription"].where("cust_person_id IS NOT NULL").groupBy("cust_person_id").agg(F.max("issue_date").alias("last_issue_date")).where(
        F.col("last_issue_date") < as_date(issued_before))
    return db["shop_customer"].join(latest, "cust_person_id").join(
        contact_of_each_person(db), F.col("cust_person_id") == F.col("contact_id"), "left").select(
        "cust_person_id", "cust_id", "last_issue_date", "phone", "email")
