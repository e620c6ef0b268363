"""Column groups shared by the whole library."""

SERIES_KEYS = ("sku", "store_id")
WEEK_KEYS = (*SERIES_KEYS, "date")
DEMAND_COLUMNS = (*WEEK_KEYS, "units", "promo_cat", "discount")
PANEL_COLUMNS = (
    *DEMAND_COLUMNS,
    "region_id",
    "subclass",
    "class",
    "dept",
    "base_price",
)

# Series keys plus their product and location hierarchy keys.
LISTING_KEYS = ("sku", "subclass", "store_id", "region_id")
FORECAST_COLUMNS = (*LISTING_KEYS, "date", "units", "prediction")
