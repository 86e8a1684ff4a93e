"""Raw export lines to ticket records.

Every rule is a column expression, so preparation is one narrow plan over the
export with no shuffle.  A cell equal to one of the null tokens counts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import normalize_timestamp as normalize_timestamp_expr
from ..functions.text import NULL_TOKENS, null_if_token, ustrip

# Export column -> ticket field.  Names the export lacks are skipped.
COLUMN_MAP = {
    "customer_name": "customer",
    "issue_description": "body",
    "ticket_created_date": "created_at",
    "category": "category",
}

# Free-text category aliases (whole value, after stripping and lower-casing).
CATEGORY_ALIASES = {
    "billing": "billing",
    "billing inquiry": "billing",
    "refund": "billing",
    "payment": "billing",
    "technical": "technical",
    "technical issue": "technical",
    "bug": "technical",
    "account": "account",
    "login": "account",
    "password": "account",
}

SUBJECT_FALLBACK = "Support Ticket"
UNKNOWN_CUSTOMER = "Unknown"


def map_columns(df: DataFrame, mapping: dict = COLUMN_MAP) -> DataFrame:
    """Rename export columns to ticket field names; absent names are ignored."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns and src != dst}
    return df.withColumnsRenamed(present) if present else df


def drop_null_body(df: DataFrame, body_col: str = "issue_description", tokens=NULL_TOKENS) -> DataFrame:
    """Drop lines whose body is null (or a null token); blank bodies stay."""
    return df.where(null_if_token(body_col, tokens).isNotNull())


def derive_subject(product, category, tokens=NULL_TOKENS) -> Column:
    """'product - category' without outer spaces and hyphens, else the fallback subject.

    Product is stripped of Unicode white space (null as empty); the raw category
    is used unchanged (null as 'other').
    """
    prod = F.coalesce(ustrip(null_if_token(product, tokens)), F.lit(""))
    cat = F.coalesce(null_if_token(category, tokens), F.lit("other"))
    joined = F.regexp_replace(F.concat(prod, F.lit(" - "), cat), r"^[ \-]+|[ \-]+\z", "")
    return F.when(joined == F.lit(""), F.lit(SUBJECT_FALLBACK)).otherwise(joined)


def derive_ticket_id(raw_id, order_col, tokens=NULL_TOKENS, hash_digits: int = 16) -> Column:
    """'T-' plus the raw id text; a missing id gets 'T-' and the first hex digits of md5(order).

    The hash input is the decimal text of the line's order column, so every
    rerun and task retry derives the same id.
    """
    rid = null_if_token(raw_id, tokens)
    hashed = F.upper(F.substring(F.md5(F.col(order_col).cast("string")), 1, hash_digits))
    return F.concat(F.lit("T-"), F.coalesce(rid, hashed))


def default_and_strip(customer, body, tokens=NULL_TOKENS) -> tuple[Column, Column]:
    """Customer and body without outer Unicode white space; a null customer becomes 'Unknown'."""
    cust = F.coalesce(ustrip(null_if_token(customer, tokens)), F.lit(UNKNOWN_CUSTOMER))
    return cust, ustrip(null_if_token(body, tokens))


def normalize_category(raw, aliases: dict = CATEGORY_ALIASES) -> Column:
    """One of account, billing, technical or other for a free-text category."""
    key = F.lower(ustrip(raw))
    lookup = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, key), F.lit("other"))


def prepare_tickets(export: DataFrame, order_col: str = "line_no", tokens=NULL_TOKENS) -> DataFrame:
    """Ticket records from export lines that have a body.

    Output: order column, ticket_id, customer, subject, body, category, created_at.
    """
    kept = drop_null_body(export, "issue_description", tokens)
    customer, body = default_and_strip("customer_name", "issue_description", tokens)
    product = F.col("product") if "product" in export.columns else F.lit(None).cast("string")
    return kept.select(
        order_col,
        derive_ticket_id("ticket_id", order_col, tokens).alias("ticket_id"),
        customer.alias("customer"),
        derive_subject(product, "category", tokens).alias("subject"),
        body.alias("body"),
        normalize_category(F.col("category")).alias("category"),
        normalize_timestamp_expr(null_if_token("ticket_created_date", tokens)).alias("created_at"),
    )


def head_sample(df: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """The n rows with the smallest order value (a distributed top-n)."""
    return df.orderBy(order_col).limit(n)
