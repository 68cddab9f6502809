"""Column expressions for the daily account export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pack code prefixes and pack types of paid subscriptions.
PAID_PACK_PREFIXES = ("MP", "TI")
PAID_PACK_TYPES = ("Digital", "Digi-Print", "Print")
DIGITAL_PACK_TYPES = ("Digital", "Digi-Print")

_ISO_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_paid_contract() -> Column:
    """Return whether the row has a customer id, a paid pack and a non-empty start date. The result may be null."""
    return (
        F.col("cpn").isNotNull()
        & F.substring("mpc", 1, 2).isin(*PAID_PACK_PREFIXES)
        & F.col("print_or_digi_flag").isin(*PAID_PACK_TYPES)
        & (F.col("contract_start_date") != "")
    )


def is_active() -> Column:
    return F.col("subscription_status_code").eqNullSafe("Active")


def start_date() -> Column:
    """The calendar date that ``contract_start_date`` begins with, or null if it is unreadable."""
    date_prefix = F.substring("contract_start_date", 1, 10)
    return F.when(
        date_prefix.rlike(_ISO_DATE_PREFIX_PATTERN), date_prefix.try_cast("date")
    )
