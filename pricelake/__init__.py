"""pricelake: daily asset price analytics on Spark DataFrames.

The package turns landed price-API responses and raw record batches into
validated tables (`coins`, `daily_prices`, `market_events`) and computes
coverage, return, risk, trend and event-study results over them.  Every
analytic is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole job; nothing is collected to the driver.
"""

__all__ = ["schemas"]
