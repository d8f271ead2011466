"""PII masking for access events. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_user(column: str) -> Column:
    """Mask the domain of an email address. Service accounts have no domain and are left unchanged."""
    masked = F.concat(F.substring_index(column, "@", 1), F.lit("@***"))
    return F.when(F.col(column).contains("@"), masked).otherwise(F.col(column))


def mask_ip_address(column: str) -> Column:
    """Mask all but the first two octets. Values without a dot become null."""
    masked = F.concat(F.substring_index(column, ".", 2), F.lit(".***.***"))
    return F.when(F.col(column).contains("."), masked)


def mask_user_agent(column: str) -> Column:
    """Mask all but the product token (the text before the first space)."""
    return F.concat(F.substring_index(column, " ", 1), F.lit(" ***"))
