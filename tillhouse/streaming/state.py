"""Bootstrap a stream's lookup tables sorted by key, so that micro-batches can skip irrelevant files."""

from tillhouse.plans.sizing import fits_broadcast
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store


def bootstrap_sorted_tables(
    store: Store, data_dir: str, sort_key: str, *tables: str
) -> Store:
    """Initialize missing ``tables`` from ``data_dir``, linking small ones and copying large ones in ``sort_key`` order."""
    shop = Shop.open(store.spark, data_dir)
    with store.transaction() as txn:
        for table in (table for table in tables if table not in store):
            if fits_broadcast(shop[table]):
                txn.link(table, data_dir)
            else:
                txn.replace(table, shop[table].orderBy(sort_key))
    return store
