"""Escrow settlement for delivered orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.money import courier_share, owner_share


def settle_orders(escrows: DataFrame) -> DataFrame:
    """Split each delivered escrow 80/20 between owner and courier. Truncating the shares can leave a remainder of 1."""
    amount = col("amount")
    return escrows.where("delivered").select(
        "order_id",
        "owner_address",
        "courier_address",
        "amount",
        owner_share(amount).alias("owner_share"),
        courier_share(amount).alias("courier_share"),
        (amount - owner_share(amount) - courier_share(amount)).alias("remainder"),
    )
