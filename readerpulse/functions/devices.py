"""Device classification for clickstream hits, based on the product name."""

from pyspark.sql import Column

from readerpulse.functions.phrases import first_match

DEVICES = ("Mobile", "Tablet", "Desktop", "Unknown")

# (substring, label) rules for lowercase product names. The first match wins.
DEVICE_RULES = (
    ("iphone app", "Mobile"),
    ("android app", "Mobile"),
    ("ios app", "Mobile"),
    ("ipad", "Tablet"),
    ("android tablet", "Tablet"),
    ("kindle", "Tablet"),
)
DEVICE_TYPE_RULES = (
    ("iphone", "IPhone"),
    ("android", "Android"),
    ("ios app", "IPhone"),
    ("ipad", "IPad"),
    ("kindle", "Kindle"),
)


def device(product_name_col: str) -> Column:
    """Classify lowercase product names as Mobile, Tablet or Desktop, or Unknown if empty."""
    return first_match(product_name_col, DEVICE_RULES, "Desktop", exact={"": "Unknown"})


def device_type(product_name_col: str) -> Column:
    """Classify lowercase product names as IPhone, Android, IPad, Kindle or Website, or Unknown if empty."""
    return first_match(
        product_name_col, DEVICE_TYPE_RULES, "Website", exact={"": "Unknown"}
    )
