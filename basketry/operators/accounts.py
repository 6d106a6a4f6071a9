"""Accounts that belong to one customer."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import line_value, sum_or_zero
from basketry.operators.graph import connected_components
from basketry.operators.relational import natural_join, project
from basketry.session import staged


def address_key(email: Column) -> Column:
    """What equal addresses share: no outer spaces, and A-Z as a-z.  Null for what is no address."""
    return F.when(email.contains("@"), F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase))


def linked_accounts(users: DataFrame) -> DataFrame:
    """``user_id, customer_id`` for each account; accounts linked by chains of equal addresses are one customer.

    The customer's id is its smallest ``user_id``.  Accounts without id have no row.
    """
    accounts = users.where("user_id is not null").select("user_id", address_key(F.col("email")).alias("address"))
    # Linking each account with the first of its address takes no pairs, however many share it.
    firsts = staged(accounts.where("address is not null").groupBy("address").agg(F.min("user_id").alias("first")), "first-accounts")
    links = connected_components(accounts.join(firsts, "address"), "user_id", "first")
    customer = F.coalesce("component", "user_id").alias("customer_id")
    return accounts.select("user_id").distinct().join(links.withColumnRenamed("vertex", "user_id"), "user_id", "left").select("user_id", customer)


def customer_values(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id, customer_id, account_value, customer_value``: what each account bought, and its customer with all accounts."""
    priced = natural_join(project(lines, ["user_id", "product_id", "quantity"]), project(products, ["product_id", "price"]))
    values = priced.groupBy("user_id").agg(sum_or_zero(line_value()).alias("account_value"))
    accounts = linked_accounts(users).join(values, "user_id", "left").fillna(0, "account_value")
    accounts = staged(accounts, "account-values")
    totals = accounts.groupBy("customer_id").agg(F.sum("account_value").alias("customer_value"))
    return accounts.join(totals, "customer_id").select("user_id", "customer_id", "account_value", "customer_value")
