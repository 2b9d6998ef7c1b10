"""A 14-row hand-checked feed and rate table (made up for the tests)."""

from pricelens.schema import RAW_COLUMNS

# id, snapshot_date, country_code, sku, product_name, category, subcategory,
# gender_segment, currency, price_local, sale_price_local, record_source
ROWS = [
    (1, "2025-01-06", "US", "A1", "Runner", "FOOTWEAR", "Road", "MEN", "USD", "100", "80", "feed_1"),
    (2, "2025-01-06", "US", "A1", "Runner", "FOOTWEAR", "Road", "MEN", "USD", "100", "70", "feed_2"),
    (3, "2025-01-06", "DE", "A1", "Racer", "FOOTWEAR", "Trail", "WOMEN", " eur ", "80", "96", "feed_1"),
    (4, "2025-01-06", "DE", "B2", "Tee", "APPAREL", "Tops", "MEN|WOMEN", "EUR", "40", "None", "feed_1"),
    (5, "2025-01-06", "KR", "B2", "Tee", "APPAREL", "Tops", "MEN|WOMEN", "KRW", "100000", "50000", "feed_1"),
    (6, "2025-01-06", "US", "C3", "Cap", None, "Hats", "MEN|BOYS", "USD", "None", "10", "feed_1"),
    (7, "2025-01-13", "US", "C3", "Cap", None, "Hats", "MEN|BOYS", "USD", None, "10", "feed_1"),
    (8, "2025-01-13", "US", "D4", "Sock", "APPAREL", "Socks", "men", "usd", "0", None, "feed_1"),
    (9, "2025-01-13", "XX", "D4", "Sock", "APPAREL", "Socks", None, "XXX", "20", "15", "feed_1"),
    (10, "2025-01-13", "ZZ", "D4", "Sock", "APPAREL", "Socks", " MEN ", "ZZZ", "20", None, "feed_1"),
    (11, "2025-01-13", "US", "A1", "Runner", "FOOTWEAR", "Road", "MEN", "USD", "100", "90", None),
    (12, "2025-01-13", "US", "A1", "Runner", "FOOTWEAR", "Road", "MEN", "USD", "100", "60", "feed_9"),
    (13, "2025-01-13", "DE", "B2", "Tee", "APPAREL", "Tops", "WOMEN|MEN", "EUR", "250000", None, "feed_9"),
    (14, "2025-01-13", "DE", "B2", "Tee", "APPAREL", "Tops", "WOMEN|MEN", "EUR", "40", "30", "feed_1"),
]

RATES = [("EUR", 1.25), ("KRW", 0.0005), ("ZZZ", 0.0)]


def raw_frame(spark):
    data = []
    for (i, date, cc, sku, name, cat, sub, seg, cur, price, sale, src) in ROWS:
        data.append((f"feed_{i}.csv", date, cc, sku, name, None, cat, sub, seg, cur, price, sale,
                     None, None, None, src))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def rates_frame(spark):
    return spark.createDataFrame(RATES, "currency_code string, to_usd_rate double")
