"""Hash fingerprints for comparing sets without collecting their elements."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into an order-independent ``(size, high, low)`` fingerprint.

    The fingerprint is fixed-size and supports map-side aggregation, so it scales to sets of any size. The
    probability that two different sets collide on the 128-bit hash is about 1e-38.
    """
    high, low = (
        bit_xor(xxhash64(lit(salt), *columns)).alias(salt) for salt in ("high", "low")
    )
    return struct(count("*").alias("size"), high, low)
