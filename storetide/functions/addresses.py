"""MAC address validation, normalization and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value a sensor reports when it cannot read a MAC address, in raw and normalized form.
PLACEHOLDER_MAC = "00:00:00:00:00:00"
NORMALIZED_PLACEHOLDER_MAC = "000000000000"

# Values of the second hex digit that indicate a locally administered (randomized) address.
RANDOMIZED_MAC_DIGITS = ("2", "6", "A", "E")


def is_device_mac(mac: str = "mac") -> Column:
    """Return whether the MAC address is neither null nor the placeholder."""
    return F.col(mac).isNotNull() & (F.col(mac) != PLACEHOLDER_MAC)


def is_well_formed_mac(mac: str = "mac") -> Column:
    """Return whether the value is six colon-separated pairs of hex digits, ignoring case."""
    return F.col(mac).rlike(r"\A\p{XDigit}{2}(?::\p{XDigit}{2}){5}\z")


def normalize_mac(mac: str = "mac") -> Column:
    """Normalize a MAC address to 12 uppercase hex digits without separators; null if invalid."""
    digits = F.col(mac)
    for separator in " :-":
        digits = F.replace(digits, F.lit(separator))
    return F.when(digits.rlike(r"\A\p{XDigit}{12}\z"), F.upper(digits))


def is_randomized_mac(normalized_mac: Column | str) -> Column:
    """Return whether a normalized MAC address is randomized, and so may change at any time."""
    return F.substring(normalized_mac, 2, 1).isin(*RANDOMIZED_MAC_DIGITS)


def pseudonymize_mac(secret: str, mac: str = "mac") -> Column:
    """Hash a MAC address to a deterministic token that cannot be recomputed without the secret."""
    if not secret:
        raise ValueError("the secret must not be empty")
    return F.sha2(F.concat(F.lit(f"{secret}|"), F.col(mac)), 256)
